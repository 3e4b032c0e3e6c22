"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return the `documents` schema and
drop extra columns. Texts are never truncated, and empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from repocatalog.llm.decontamination import drop_contaminated
from repocatalog.llm.language_id import filter_by_language_score, train_profiles
from repocatalog.llm.packing import pack_pieces
from repocatalog.llm.pseudonyms import pseudonymize
from repocatalog.llm.settings import (
    END_ID,
    SEQUENCE_TOKENS,
    get_pseudonym_key,
    get_tokenizer_path,
)
from repocatalog.llm.simhash import drop_near_duplicates
from repocatalog.llm.tables import BENCHMARK, DOCUMENTS
from repocatalog.llm.tokens import tokenize_pieces
from repocatalog.runtime.scratch import stage, staged
from repocatalog.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no language profile trained on `lang`.

    If no row has a language label, no profiles are trained and the result is empty. Texts tied
    between two languages are kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(
        docs.select(DOCUMENTS.columns), train_profiles(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null and empty texts count as duplicates of each other. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs.select(DOCUMENTS.columns))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage or an entire short item from `benchmark` in `sf_dir`.

    Null and empty texts are kept. Rows sharing an id, including duplicates, are kept or dropped
    together.
    """
    return drop_contaminated(
        docs.select(DOCUMENTS.columns), read_table(spark, sf_dir, BENCHMARK)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute `n_chars` for the modified texts.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    pseudonymized = pseudonymize(
        docs.select(DOCUMENTS.columns), get_pseudonym_key(spark)
    )
    n_chars = "if(n_replaced > 0, length(text), n_chars) AS n_chars"
    return pseudonymized.selectExpr("doc_id", "text", "lang", "source", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids`, checksum and sequence position.

    A null or empty text yields one chunk containing only the end token. Duplicates are all packed.
    """
    chunks = tokenize_pieces(docs, get_tokenizer_path(), SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        chunks.selectExpr("*", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, staging each output as Parquet in scratch space.

    A stage's table is removed once the next one is written, so at most two exist at a time.
    """
    *intermediate_stages, (final_name, final_transform) = STAGES
    docs = read_table(spark, sf_dir, DOCUMENTS)
    with ExitStack() as previous_stack:
        for name, transform in intermediate_stages:
            current_stack = ExitStack()
            docs = current_stack.enter_context(
                staged(transform(spark, docs, sf_dir), name)
            )
            previous_stack.close()
            previous_stack.push(current_stack)
        return stage(final_transform(spark, docs, sf_dir), final_name)
