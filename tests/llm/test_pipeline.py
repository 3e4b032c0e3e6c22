"""Test the corpus pipeline on synthetic documents with known outcomes. The card number is fake."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from repocatalog.llm.settings import get_tokenizer_path
from repocatalog.llm.tables import BENCHMARK, DOCUMENTS
from repocatalog.runtime.scratch import get_scratch_root, stage
from repocatalog.sources.tables import read_table, table_path
from tests.llm.corpus import make_edge_case_documents, generate_text
from tests.llm.test_packing import split_into_pieces
from tests.support import make_arrow_table, assert_same_rows, collect_sorted_rows

QUESTION = generate_text(50, 25)
CARD_NUMBER = "4111 1111 1111 1111"


def write_pipeline_inputs(input_dir, doc_rows, benchmark_rows):
    for table, rows in ((DOCUMENTS, doc_rows), (BENCHMARK, benchmark_rows)):
        pq.write_table(make_arrow_table(table, rows), table_path(input_dir, table))
    return str(input_dir)


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    texts = {
        1: generate_text(1, 3000),
        2: "12345 67890",
        3: f"{generate_text(1, 3000)} postscript",
        4: f"{generate_text(4, 50)} {QUESTION} {generate_text(5, 50)}",
        5: f"{generate_text(6, 50)} {CARD_NUMBER}",
        6: generate_text(7, 50),
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    input_dir = write_pipeline_inputs(tmp_path, rows, [(1, QUESTION)])
    docs_df, ids_per_stage = read_table(spark, input_dir, DOCUMENTS), []
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(apply(spark, docs_df, input_dir), name)
        assert dict(docs_df.dtypes) == DOCUMENTS.column_types
        ids_per_stage.append([row[0] for row in collect_sorted_rows(docs_df)])
    assert ids_per_stage == [[1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 5, 6], [1, 5, 6]]
    first, redacted, last = collect_sorted_rows(docs_df)
    assert (first, last) == (rows[0], rows[5]) and CARD_NUMBER not in redacted[1]

    expected = list(
        split_into_pieces(
            collect_sorted_rows(docs_df, "doc_id", "text"), get_tokenizer_path(), 4096
        )
    )
    scratch_dir = Path(urlsplit(get_scratch_root(spark)).path)
    paths_before = set(scratch_dir.iterdir())
    assert_same_rows(
        corpus_pipeline.run(spark, input_dir).drop("sequence_id", "offset"), expected
    )
    remaining_outputs = {
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.iterdir()) - paths_before
    }
    assert remaining_outputs - {"rdd"} == {"best_fit_packing"}


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, awkward, name, apply):
    result_df = apply(
        spark,
        awkward,
        write_pipeline_inputs(tmp_path, make_edge_case_documents(), [(1, None)]),
    )
    assert {(-9,), (6,), (7,), (2**62,)} <= set(
        collect_sorted_rows(result_df, "doc_id")
    )
    assert (result_df.columns == DOCUMENTS.columns) == (name != "best_fit_packing")

    rows = make_edge_case_documents()
    if name == "best_fit_packing":
        expected = list(
            split_into_pieces([row[:2] for row in rows], get_tokenizer_path(), 4096)
        )
        result_df = result_df.drop("sequence_id", "offset")
    else:
        # Document 4 is a single word, so it matches no language with enough confidence.
        rows_by_stage = {
            "language_id": [row for row in rows if row[0] not in (1, 2, 3, 4)],
            "simhash_near_dedup": {
                row for row in rows if row[0] not in (None, 2, 3, 8)
            },
        }
        expected = [
            dict(zip(DOCUMENTS.columns, row)) for row in rows_by_stage.get(name, rows)
        ]
    assert_same_rows(result_df, expected)


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_pipeline_inputs(tmp_path, [], [])).isEmpty()
