"""Tests for the table store and scratch space."""

import hashlib
import shutil
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from repocatalog.operators import prefilter
from repocatalog.plans.compaction import compact_tables
from repocatalog.queries.loading import create_catalog
from repocatalog.runtime import scratch
from repocatalog.sources import layout
from repocatalog.sources.catalog import (
    copy_into_catalog,
    open_catalog,
    register_catalog,
)
from repocatalog.sources.page_files import read_page_files, write_page_files
from repocatalog.sources.store import open_store
from repocatalog.sources.tables import (
    CACHED_PAGES,
    CATALOG_TABLES,
    PEOPLE,
    THESIS,
    THESIS_METADATA,
)
from tests.model.dataset import Dataset
from tests.support import get_executed_plan, make_df, collect_sorted_rows


@pytest.fixture
def catalog(spark, tmp_path):
    thesis_df = make_df(
        spark, THESIS, [(1, None, "one"), (2, None, "two"), (None, None, "no id")]
    )
    return copy_into_catalog(
        open_catalog(spark, tmp_path / "catalog"), {THESIS: thesis_df}
    )


def titles(snapshot):
    return [title for (title,) in collect_sorted_rows(snapshot.read(THESIS), "title")]


def commit_replacement(snapshot, keys, rows):
    transaction = snapshot.begin()
    spark = snapshot.spark
    transaction.replace(
        THESIS, make_df(spark, THESIS, keys), make_df(spark, THESIS, rows)
    )
    return transaction.commit()


def test_new_catalog_has_six_empty_typed_tables_and_two_views(spark, tmp_path):
    register_catalog(open_catalog(spark, tmp_path))
    for table in CATALOG_TABLES:
        assert dict(spark.table(table.name).dtypes) == table.column_types
    assert spark.sql(
        "SELECT * FROM v_thesis JOIN v_thesis_metadata ON id = thesis_id"
    ).isEmpty()


def test_populated_catalog_contains_all_rows(spark, data_dir):
    expected = {
        t.name: (len(Dataset(data_dir)[t.name]), t.columns) for t in CATALOG_TABLES
    }
    list_columns = ["authors", "advisors", "keywords"]
    expected["v_thesis"] = (expected["thesis"][0], [*THESIS.columns, "item_url"])
    n_records = expected["thesis_metadata"][0]
    expected["v_thesis_metadata"] = (n_records, THESIS_METADATA.columns + list_columns)
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(create_catalog(spark, data_dir))
    } == expected


def test_reopen_and_empty_append_create_no_new_version(spark, catalog):
    assert open_catalog(spark, catalog.folder) == catalog
    assert copy_into_catalog(catalog, {THESIS: make_df(spark, THESIS, [])}) == catalog


def test_rows_can_be_replaced_deleted_and_reinserted(spark, catalog):
    snapshot_v2 = commit_replacement(catalog, [(1,), (2,)], [(1, None, "uno")])
    snapshot_v3 = commit_replacement(snapshot_v2, [(1,)], [(1, None, "eins")])
    snapshot_v4 = copy_into_catalog(
        snapshot_v3, {THESIS: make_df(spark, THESIS, [(2, None, "zwei")])}
    )
    assert titles(catalog) == ["no id", "one", "two"]
    assert titles(snapshot_v2) == ["no id", "uno"]
    assert titles(snapshot_v4) == ["eins", "no id", "zwei"]
    assert open_store(spark, catalog.folder) == snapshot_v4


def test_compaction_preserves_rows(spark, catalog):
    fragmented = commit_replacement(catalog, [(1,)], [(1, None, "uno")])
    compaction = compact_tables(spark, catalog.folder)
    compacted = compaction.stored
    assert fragmented.is_scattered(THESIS) and not compacted.is_scattered(THESIS)
    assert titles(compacted) == titles(fragmented)
    lines = ("1|<null>|uno|<null>", "2|<null>|two|<null>", "<null>|<null>|no id|<null>")
    checksum = sum(
        int(hashlib.sha256(line.encode()).hexdigest()[:8], 16) for line in lines
    )
    *stats, files_before, files_after = collect_sorted_rows(
        compaction.summary.filter("rows_after > 0")
    )[0]
    assert (
        stats == ["thesis", 3, 3, checksum, checksum]
        and files_before > files_after == 1
    )
    assert compact_tables(spark, catalog.folder).stored == compacted


def test_compaction_is_not_committed_on_data_loss(spark, catalog, monkeypatch):
    fragmented = commit_replacement(catalog, [(1,)], [(1, None, "uno")])
    monkeypatch.setattr(layout, "clustered", lambda table, df, n_files: df.limit(2))
    with pytest.raises(RuntimeError, match="would change the rows of thesis"):
        compact_tables(spark, catalog.folder)
    assert open_store(spark, catalog.folder) == fragmented


def test_merge_recent_parts_preserves_rows_and_skips_large_parts(spark, tmp_path):
    expected = {n: "first" for n in range(100)}
    thesis_df = make_df(
        spark, THESIS, [(n, None, title) for n, title in expected.items()]
    )
    initial_snapshot = snapshot = copy_into_catalog(
        open_catalog(spark, tmp_path), {THESIS: thesis_df}
    )
    for n in range(1, 9):
        transaction = snapshot.begin()
        update_df = make_df(spark, THESIS, [(0, None, f"poll {n}")])
        transaction.replace(THESIS, make_df(spark, THESIS, [(0,), (n,)]), update_df)
        transaction.merge_recent_parts()
        snapshot, expected[0] = transaction.commit(), f"poll {n}"
        del expected[n]
        assert (
            len(snapshot.parts["thesis"]) <= 4 and len(snapshot.retired["thesis"]) <= 4
        )
    assert collect_sorted_rows(snapshot.read(THESIS), "id", "title") == sorted(
        expected.items()
    )
    assert snapshot.parts["thesis"][0] == initial_snapshot.parts["thesis"][0]


def test_key_lookup_skips_most_rows_of_large_table(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(prefilter, "SMALL_TABLE_BYTES", 1)
    configure({"spark.sql.adaptive.enabled": "false"})
    ids_df = spark.range(500_000, numPartitions=1).selectExpr(
        "id * 7919 % 500000 AS id"
    )
    thesis_df = ids_df.unionByName(make_df(spark, THESIS, []), allowMissingColumns=True)
    snapshot = copy_into_catalog(open_catalog(spark, tmp_path), {THESIS: thesis_df})
    lookup_keys = [(7,), (499_990,), (499_999,)]
    result_df = snapshot.read(THESIS, make_df(spark, THESIS, lookup_keys)).select("id")
    assert sorted(result_df.collect()) == lookup_keys
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 50_000


@pytest.mark.parametrize("ids", [[], [None], [1, 1], [-(2**63), -1, 2, 2**63 - 1]])
def test_prefilter_does_not_drop_keys(spark, catalog, monkeypatch, ids):
    monkeypatch.setattr(prefilter, "SMALL_TABLE_BYTES", 1)
    boundary_ids_df = make_df(spark, THESIS, [(-(2**63),), (2**63 - 1,)])
    snapshot = copy_into_catalog(catalog, {THESIS: boundary_ids_df})
    remaining_keys = [(n,) for n in (-(2**63), 1, 2, 2**63 - 1) if n not in ids]
    assert collect_sorted_rows(
        commit_replacement(snapshot, [(n,) for n in ids], []).read(THESIS), "id"
    ) == [(None,), *remaining_keys]


def test_multi_table_write_is_atomic(spark, catalog):
    failing_df = make_df(spark, PEOPLE, [(1, "x")]).selectExpr(
        "* EXCEPT (id)", "id DIV 0 AS id"
    )
    with pytest.raises(PySparkException):
        copy_into_catalog(
            catalog, {THESIS: make_df(spark, THESIS, [(3,)]), PEOPLE: failing_df}
        )
    assert open_store(spark, catalog.folder) == catalog


def test_commit_from_stale_snapshot_fails(spark, catalog):
    committed_snapshot = commit_replacement(catalog, [(1,)], [])
    with pytest.raises(FileExistsError):
        commit_replacement(catalog, [(2,)], [])
    assert open_store(spark, catalog.folder) == committed_snapshot


def test_copied_store_is_self_contained(spark, catalog, tmp_path):
    copy = open_store(spark, shutil.copytree(catalog.folder, tmp_path / "copy"))
    assert titles(copy) == titles(catalog)
    assert all("/copy/" in file for file in copy.read(THESIS).inputFiles())


def test_write_page_files_skips_unsafe_names_and_requires_new_folder(
    spark, tmp_path, caplog
):
    files_df = make_df(
        spark, CACHED_PAGES, [("7.html", "a\r\nð"), ("../8.html", "b"), ("", "c")]
    )
    folder = tmp_path / "síður 100%"
    assert write_page_files(files_df, folder) == 1
    assert "Leaving out 2 files" in caplog.text
    assert list(tmp_path.rglob("*.html")) == [folder / "7.html"]
    assert collect_sorted_rows(read_page_files(spark, folder), "thesis_id", "html") == [
        (7, "a\r\nð")
    ]
    with pytest.raises(FileExistsError):
        write_page_files(files_df, folder)


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_folder(
        spark, "anything"
    )


def test_cluster_requires_checkpoint_dir(spark):
    context = spark.sparkContext
    with (
        patch.object(spark.conf, "get", return_value=None),
        patch.object(context, "getCheckpointDir", return_value=None),
        patch.object(context, "master", "yarn"),
        pytest.raises(ValueError, match="spark.checkpoint.dir"),
    ):
        scratch.get_scratch_root(spark)


def test_only_small_numeric_checkpoints_are_broadcast(spark, as_if_large, monkeypatch):
    def is_broadcast(df):
        return "Broadcast" in get_executed_plan(
            spark.range(5).join(scratch.checkpoint(df).lookup, "id")
        )

    monkeypatch.setattr(scratch, "MAX_BROADCAST_NUMBERS", 10)
    assert is_broadcast(spark.range(10))
    assert not is_broadcast(spark.range(11))
    assert not is_broadcast(spark.range(1).selectExpr("id", "'text' AS of_any_length"))
