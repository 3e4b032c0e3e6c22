"""Tests that jobs avoid redundant scans without changing results. All pages are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

from repocatalog.plans import load
from repocatalog.sources import url_store
from repocatalog.sources.catalog import MISSING_PAGES, adopt_into_catalog, open_catalog
from repocatalog.sources.tables import (
    ITEM_PAGES,
    KEYWORDS,
    LOAD_REQUESTS,
    PEOPLE,
    THESIS,
    THESIS_KEYWORDS,
    THESIS_PEOPLE,
)
from tests.support import (
    make_capture,
    make_df,
    make_item_page,
    collect_sorted_rows,
    write_data_dir,
)


def test_load_avoids_rescanning_records_and_dimension_tables(spark, tmp_path, work_of):
    dimension_tables = {
        PEOPLE: [(1, "Berg, Anna"), (2, "Berg, Anna"), (3, None), (None, "No, Id")],
        KEYWORDS: [(1, "Fish", "fish"), (2, "FISH", "fish"), (5, None, None)],
    }
    data_dir = write_data_dir(tmp_path, dimension_tables)
    folder = adopt_into_catalog(
        open_catalog(spark, tmp_path / "own"), data_dir, *dimension_tables
    ).folder
    page = make_item_page(
        "Author=Berg, Anna", "Advisor=New, One", "DCTERMS.subject=fish; Novel"
    )
    rows = [
        make_capture(1, 7, page),
        make_capture(1, 7, page),
        make_capture(2, 8, "<p>"),
        make_capture(3, 9, None),
    ]
    input_dfs = (
        make_df(spark, LOAD_REQUESTS, [(1, "7,8,9,7")]),
        make_df(spark, ITEM_PAGES, rows),
    )

    run = work_of(lambda: load.reload_items(*input_dfs, folder, tmp_path / "cache"))
    catalog = run.result.catalog
    assert collect_sorted_rows(catalog.read(THESIS_PEOPLE)) == [
        (7, 1, "author", 0),
        (7, 4, "advisor", 0),
    ]
    assert collect_sorted_rows(catalog.read(THESIS_KEYWORDS)) == [(7, 1, 0), (7, 6, 1)]
    assert collect_sorted_rows(catalog.read(MISSING_PAGES), "thesis_id") == [(9,)]
    assert (run.result.n_loaded, run.result.n_missing) == (2, 1)

    assert 0 < run.rows_read("/records-", "author_mentions") <= 3
    assert 0 < run.rows_read("/records-", ",keywords:") <= 3
    for table, stored_rows in dimension_tables.items():
        assert run.rows_read(f"/{table.name}.parquet", table.lookup) == len(stored_rows)
        # Computing the maximum id takes one additional scan.
        assert run.rows_read(f"/{table.name}.parquet") == 2 * len(stored_rows)


def make_parquet_requests(spark, path, rows):
    log_df = make_df(
        spark, "kind string, page_id bigint, url string, second int, html string", rows
    )
    timestamped_df = log_df.selectExpr(
        "* EXCEPT (second)", "timestamp_seconds(second) AS fetched_at"
    )
    timestamped_df.coalesce(1).write.parquet(str(path))
    return spark.read.parquet(str(path))


def collect_responses(requests_df, folder):
    result = url_store.serve_requests(requests_df, folder)
    responses_df = url_store.attach_stored_pages(result.outcomes, result.store)
    return Counter(
        map(tuple, responses_df.select("kind", "page_id", "outcome", "html").collect())
    )


def test_serve_requests_scans_log_html_once(spark, tmp_path, work_of):
    rows = [
        ("item", 1, "a", 1, ""),
        ("item", 1, "a", 2, "first"),
        ("item", 1, "a", 2, "first"),
        ("listing", 1, "a", 2, "second"),
        ("item", 2, "b", 1, None),
        ("item", 3, None, 1, "no URL"),
        (None, 8, "c", None, "no time"),
        ("item", 4, "c", 1, "later"),
        ("item", None, "e", 1, "no id"),
        ("item", 9, "e", 2, "with id"),
    ]
    requests_df = make_parquet_requests(spark, tmp_path / "requests", rows)
    folder = tmp_path / "store"

    run = work_of(lambda: collect_responses(requests_df, folder))
    assert run.result == {
        ("item", 1, "failed", "first"): 1,
        ("item", 1, "stored", "first"): 1,
        ("listing", 1, "hit", "first"): 1,
        ("item", 2, "failed", None): 1,
        ("item", 3, "hit", None): 1,
        (None, 8, "stored", "no time"): 1,
        ("item", 4, "hit", "no time"): 1,
        ("item", None, "failed", "with id"): 1,
        ("item", 9, "stored", "with id"): 1,
    }
    assert run.rows_read(tmp_path / "requests", "html") == len(rows)

    rows = [
        ("item", 5, "a", 0, "earlier"),
        ("item", 6, "b", 3, "now"),
        ("item", 7, "d", 3, ""),
    ]
    assert collect_responses(
        make_parquet_requests(spark, tmp_path / "more", rows), folder
    ) == {
        ("item", 5, "hit", "first"): 1,
        ("item", 6, "stored", "now"): 1,
        ("item", 7, "failed", None): 1,
    }
    assert not collect_responses(requests_df.filter("page_id < 0"), folder)
    assert not collect_responses(requests_df.limit(0), folder)
