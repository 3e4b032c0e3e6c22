"""Test file pruning on unclustered page files and with too many keys or files to list."""

from dataclasses import replace
from hashlib import sha256

import pytest

from repocatalog.operators import file_pruning, prefilter
from repocatalog.operators.file_pruning import file_id_expr, filter_by_file_ids
from repocatalog.operators.prefilter import Keys
from repocatalog.plans import load
from repocatalog.sources import page_cache
from repocatalog.sources.catalog import copy_into_catalog
from repocatalog.sources.store import open_store
from repocatalog.sources.tables import ITEM_PAGES, LOAD_REQUESTS, read_table, table_path
from tests.support import make_df, item_url, collect_sorted_rows

N_PAGES = 100_000
N_FILES = 100
# Each file spans the whole item ID range, so min/max statistics cannot prune it.
ITEM_ID_EXPR = f"id * 7919 % {N_PAGES}"
HTML_EXPR = f"""'<meta name="Title" content="' || sha2(string({ITEM_ID_EXPR}), 256) || '">' AS html"""
REQUESTED_IDS = (7, 500, 70_000)


def expected_pages(item_ids):
    digests = (
        (item_id, sha256(str(item_id).encode()).hexdigest()) for item_id in item_ids
    )
    return [
        (item_id, f'<meta name="Title" content="{digest}">')
        for item_id, digest in digests
    ]


def make_work_list(spark, item_ids):
    return make_df(spark, "thesis_id bigint", [(item_id,) for item_id in item_ids])


@pytest.fixture(scope="module")
def adopted_cache(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("adopted cache")
    ids_df = spark.range(N_PAGES, numPartitions=N_FILES)
    ids_df.selectExpr(
        f"({ITEM_ID_EXPR}) || '.html' AS file_name", HTML_EXPR
    ).write.parquet(str(base_dir / "files"))
    return page_cache.adopt_files(spark, base_dir / "cache", base_dir / "files")


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("mixed log")
    url_expr = f"'{item_url('')}' || ({ITEM_ID_EXPR}) AS url"
    spark.range(N_PAGES, numPartitions=N_FILES).selectExpr(
        f"{ITEM_ID_EXPR} AS page_id",
        url_expr,
        "timestamp_seconds(id) AS fetched_at",
        HTML_EXPR,
    ).write.parquet(table_path(base_dir, ITEM_PAGES))
    return read_table(spark, base_dir, ITEM_PAGES)


@pytest.fixture
def nothing_is_listed(monkeypatch):
    """Lower the prefilter thresholds so a few keys get the same plan as millions."""
    for name, limit in {
        "SMALL_TABLE_BYTES": 0,
        "FEW_KEYS": 1,
        "MAX_LISTED_KEYS": 1,
    }.items():
        monkeypatch.setattr(prefilter, name, limit)


def test_reload_scans_only_adopted_files_with_requested_items(
    spark, adopted_cache, log, tmp_path, work_of
):
    request_df = make_df(spark, LOAD_REQUESTS, [(1, "77,6027")])
    run = work_of(
        lambda: load.reload_items(request_df, log, tmp_path, adopted_cache.folder)
    )
    assert run.result.n_loaded == run.pages_parsed == 2
    assert run.rows_read("/item_pages.parquet") == 0
    assert 0 < run.rows_read("/files", "html") < N_PAGES / 20


def test_cache_misses_read_no_adopted_pages(spark, adopted_cache, work_of):
    keys = Keys(make_work_list(spark, [N_PAGES + 7, None]), "thesis_id")
    run = work_of(
        lambda: collect_sorted_rows(page_cache.cached_pages(adopted_cache, keys))
    )
    assert run.result == [] and run.rows_read("/files", "html") == 0


def test_large_key_set_prunes_adopted_files(
    spark, adopted_cache, nothing_is_listed, work_of
):
    keys = Keys(
        make_work_list(spark, [*REQUESTED_IDS, *REQUESTED_IDS, N_PAGES, None]),
        "thesis_id",
    )
    run = work_of(
        lambda: collect_sorted_rows(page_cache.cached_pages(adopted_cache, keys))
    )
    assert run.result == expected_pages(REQUESTED_IDS)
    assert 0 < run.rows_read("/files", "html") < N_PAGES / 4


def test_large_key_set_prunes_buckets(spark, log, tmp_path, nothing_is_listed, work_of):
    table = replace(page_cache.ADDED_PAGES, file_rows=N_PAGES // N_FILES)
    pages_df = log.selectExpr("page_id AS thesis_id", "page_id", "html")
    store = copy_into_catalog(open_store(spark, tmp_path), {table: pages_df})
    requested_df = make_work_list(spark, REQUESTED_IDS)
    run = work_of(
        lambda: collect_sorted_rows(
            store.read(table, requested_df), "thesis_id", "html"
        )
    )
    assert run.result == expected_pages(REQUESTED_IDS)
    assert 0 < run.rows_read("/added_pages/", "html") < N_PAGES / 4


def test_large_capture_set_prunes_log_files(
    spark, log, tmp_path, nothing_is_listed, work_of
):
    args = (make_work_list(spark, REQUESTED_IDS), open_store(spark, tmp_path), log)
    run = work_of(
        lambda: collect_sorted_rows(page_cache.attach_pages(*args), "thesis_id", "html")
    )
    assert run.result == expected_pages(REQUESTED_IDS)
    assert 0 < run.rows_read("/item_pages.parquet", "html") < N_PAGES / 4


@pytest.mark.parametrize("max_words", [1, file_pruning.MAX_BITMAP_WORDS])
def test_file_bitmap_has_no_false_negatives(
    log, nothing_is_listed, monkeypatch, max_words
):
    monkeypatch.setattr(file_pruning, "MAX_BITMAP_WORDS", max_words)
    predicate = f"unix_seconds(fetched_at) < {N_PAGES * 7 // 10}"
    file_ids = Keys(log.filter(predicate), file_id_expr(log))
    assert (
        filter_by_file_ids(log, file_ids).filter(predicate).count() == N_PAGES * 7 // 10
    )
