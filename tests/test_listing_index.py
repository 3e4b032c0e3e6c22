"""Test incremental listing index updates and the harvests that use the index."""

import random

import pyarrow.parquet as pq
import pytest

from repocatalog.operators import reach
from repocatalog.operators.searches import resolve_searches
from repocatalog.plans import harvest
from repocatalog.queries.workspace import create_working_catalog
from repocatalog.sources.catalog import REJECTED_LISTINGS
from repocatalog.sources.listing_index import (
    INDEXED_PAGES,
    update_listing_index,
    walk_index,
)
from repocatalog.sources.store import open_store
from repocatalog.sources.tables import (
    COLLECTIONS,
    LISTING_PAGES,
    SEARCHES,
    THESIS,
    read_stream,
    read_table,
    read_tables,
    table_path,
)
from repocatalog.streaming.ingest import stream_listing_index
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_capture,
    expected_rows,
    make_df,
    make_result_page,
    make_result_row,
    collect_sorted_rows,
    write_data_dir,
)

N_PAGES = 60_000
# Like real search URLs, these differ only after a long common prefix.
SEARCH_URL_PREFIX = (
    "https://repo.test/simple-search?query=&rpp=25&sort_by=score&order=desc&location="
)
VISIT_COLUMNS = ("search_id", "page_no", "page_id", "url", "n_rows")


@pytest.fixture(scope="module")
def long_log(spark, tmp_path_factory):
    """Return a capture log of three-page chains, with one item per page, and its index."""
    base_dir = tmp_path_factory.mktemp("long log")
    html_template = make_result_page(
        make_result_row("%1$d"), next_url=f"{SEARCH_URL_PREFIX}%2$d"
    ).replace("&", "&amp;")
    spark.range(N_PAGES, numPartitions=60).selectExpr(
        "id AS page_id",
        f"'{SEARCH_URL_PREFIX}' || id AS url",
        "timestamp_seconds(id) AS fetched_at",
        f"format_string('{html_template}', id, if(id % 3 = 2, -1, id + 1)) AS html",
    ).write.parquet(table_path(base_dir, LISTING_PAGES))
    captures_df = read_table(spark, base_dir, LISTING_PAGES)
    return captures_df, update_listing_index(captures_df, base_dir / "index")


def test_only_earlier_usable_capture_replaces_index_entry(spark, tmp_path):
    def ingest_batch(*captures):
        index = update_listing_index(make_df(spark, LISTING_PAGES, captures), tmp_path)
        searches_df = resolve_searches(
            make_df(spark, SEARCHES, [{"search_id": 1, "url": "x:a"}])
        )
        return index.version, collect_sorted_rows(
            walk_index(searches_df, index), "page_no", "page_id", "row_ids"
        )

    first = make_capture(5, "x:a", make_result_page(1, make_result_row("no id"), 1), 5)
    second = make_capture(6, "x:b", make_result_page())
    assert ingest_batch(first, first, second) == (1, [(0, 5, [1, None, 1])])
    assert ingest_batch(first, make_capture(7, "x:a", make_result_page(2), 5)) == (
        1,
        [(0, 5, [1, None, 1])],
    )
    assert ingest_batch(make_capture(8, "x:a", "", 1), make_capture(9, "x:a", None))[
        1
    ] == [(0, 5, [1, None, 1])]
    late_arrival = make_capture(10, "x:a", make_result_page(3, next_url="x:b"), 2)
    assert (
        ingest_batch(late_arrival)
        == ingest_batch(first, late_arrival, second)
        == (3, [(0, 10, [3]), (1, 6, [])])
    )


def test_rerun_on_unchanged_log_reads_no_html(spark, data_dir, tmp_path, work_of):
    searches_df, captures_df = read_tables(spark, data_dir, SEARCHES, LISTING_PAGES)

    def update_and_walk_index():
        index = update_listing_index(captures_df, tmp_path)
        visits_df = walk_index(resolve_searches(searches_df), index).select(
            *VISIT_COLUMNS
        )
        assert_same_rows(visits_df, expected_rows("walk_listing_pages", data_dir))
        return index

    first_run = work_of(update_and_walk_index)
    second_run = work_of(update_and_walk_index)
    assert first_run.pages_parsed > 0 and first_run.result == second_run.result
    assert (
        second_run.pages_parsed
        == second_run.rows_read("/listing_pages.parquet", "html")
        == 0
    )


def test_indexed_search_prunes_log_and_index_scans(spark, long_log, tmp_path, work_of):
    captures_df, index = long_log
    search_df = make_df(
        spark, SEARCHES, [{"search_id": 1, "url": f"{SEARCH_URL_PREFIX}30000"}]
    )
    run = work_of(
        lambda: harvest.harvest_searches(search_df, captures_df, tmp_path, index=index)
    )
    assert collect_sorted_rows(run.result.catalog.read(THESIS), "id") == [
        (30_000,),
        (30_001,),
        (30_002,),
    ]
    assert run.pages_parsed == 3
    assert run.rows_read("/listing_pages.parquet") <= N_PAGES / 60
    assert run.rows_read("/indexed_pages/") < N_PAGES / 20


def test_unindexed_search_parses_only_reachable_pages(
    spark, long_log, tmp_path, work_of
):
    search_df = make_df(
        spark, SEARCHES, [{"search_id": 1, "url": f"{SEARCH_URL_PREFIX}30000"}]
    )
    run = work_of(lambda: harvest.harvest_searches(search_df, long_log[0], tmp_path))
    assert (run.result.n_added, run.pages_parsed) == (3, 6)
    assert run.rows_read("/listing_pages.parquet", "html") < N_PAGES / 10


@pytest.mark.parametrize("max_lookups", [2, 16])
def test_index_lookups_handle_offsets_and_cycles(
    spark, tmp_path, monkeypatch, max_lookups
):
    monkeypatch.setattr(reach, "MAX_LOOKUPS", max_lookups)
    urls = [f"x:s?start={offset}" for offset in range(5)]
    pages = [
        make_capture(n, url, make_result_page(1, 2)) for n, url in enumerate(urls[:-1])
    ]
    pages += [make_capture(4, urls[4], make_result_page(next_url=urls[1]))]
    searches = [(n, None, None, n, urls[0], n != 3) for n in (1, 2, 3)] + [(4,)]
    data_dir = write_data_dir(tmp_path, {LISTING_PAGES: pages, SEARCHES: searches})
    searches_df, captures_df = read_tables(spark, data_dir, SEARCHES, LISTING_PAGES)
    visits_df = walk_index(
        resolve_searches(searches_df), update_listing_index(captures_df, tmp_path / "i")
    )
    assert_same_rows(
        visits_df.select(*VISIT_COLUMNS), expected_rows("walk_listing_pages", data_dir)
    )


def test_indexed_collection_harvest_matches_unindexed_and_rerun_skips_parsing(
    spark, data_dir, tmp_path, work_of
):
    inputs = read_tables(spark, data_dir, COLLECTIONS, LISTING_PAGES)
    index = update_listing_index(inputs[1], tmp_path)
    baseline_dir, indexed_dir = (
        create_working_catalog(spark, data_dir, THESIS).folder for _ in range(2)
    )
    baseline = harvest.harvest_collections(*inputs, baseline_dir).harvest
    indexed = harvest.harvest_collections(*inputs, indexed_dir, index=index)
    assert_same_rows(indexed.yields, expected_rows("harvest_collections", data_dir))
    for table in (THESIS, REJECTED_LISTINGS):
        assert collect_sorted_rows(
            indexed.harvest.catalog.read(table)
        ) == collect_sorted_rows(baseline.catalog.read(table))

    rerun = work_of(
        lambda: harvest.harvest_collections(*inputs, indexed_dir, index=index).harvest
    )
    assert rerun.result == harvest.HarvestReport(
        indexed.harvest.catalog, baseline.n_found, 0, 0
    )
    assert rerun.pages_parsed == rerun.rows_read("/listing_pages.parquet") == 0


def test_streaming_out_of_order_batches_builds_same_index(spark, odd_dir, tmp_path):
    rows = random.Random(4).sample(
        EDGE_CASE_TABLES[LISTING_PAGES], len(EDGE_CASE_TABLES[LISTING_PAGES])
    )
    (tmp_path / "listing_pages.parquet").mkdir()
    for n in range(3):
        batch_path = tmp_path / "listing_pages.parquet" / f"{n}.parquet"
        pq.write_table(make_arrow_table(LISTING_PAGES, rows[n::3]), batch_path)
    captures_df = read_stream(spark, tmp_path, LISTING_PAGES, files_per_batch=1)
    stream_listing_index(captures_df, tmp_path / "index").awaitTermination()
    entries_df = (
        open_store(spark, tmp_path / "index").read(INDEXED_PAGES).drop("row_ids")
    )
    assert_same_rows(entries_df, expected_rows("index_listing_pages", odd_dir))
