"""Tests for reading only the result pages reachable from a search. All logs are synthetic."""

import random
from functools import partial

import pytest

from repocatalog.functions import urls
from repocatalog.operators import prefilter, reach
from repocatalog.operators.late_reads import EARLY_CAPTURES
from repocatalog.operators.paging import walk_pages
from repocatalog.operators.searches import resolve_searches
from repocatalog.plans.harvest import harvest_collections
from repocatalog.site_profile import DEFAULT_SITE
from repocatalog.sources.listing_index import INDEXED_PAGES, update_listing_index
from repocatalog.sources.tables import (
    COLLECTIONS,
    LISTING_PAGES,
    SEARCHES,
    THESIS,
    read_table,
    read_tables,
    table_path,
)
from tests.support import (
    assert_same_rows,
    make_capture,
    evaluate_expression,
    expected_rows,
    make_df,
    make_result_page,
    make_result_row,
    collect_sorted_rows,
    write_data_dir,
)

N_CHAINS = 300
CHAIN_PAGES = 70
N_POLLS = 10_000
YEAR = 2020
N_PAGES = N_CHAINS * CHAIN_PAGES
VISIT_COLUMNS = ("search_id", "page_no", "page_id", "url", "n_rows")


@pytest.fixture(scope="module")
def long_chains(spark, tmp_path_factory):
    """Build a capture log with one pagination chain per collection, where page n lists item n.

    The log is skewed: repeated captures of page 0 make up a third of its rows.
    """
    folder = tmp_path_factory.mktemp("long chains")
    first_url = urls.search_url(
        f"string(item DIV {CHAIN_PAGES})", str(YEAR), "25", DEFAULT_SITE
    )
    page_url, next_url = (
        urls.next_offset_url("first_url", f"25 * (step + {n})") for n in (0, 1)
    )
    html = make_result_page(make_result_row("%1$d"), next_url="%2$s")
    items_df = spark.range(N_PAGES + N_POLLS, numPartitions=31).selectExpr(
        "id", f"if(id < {N_PAGES}, id, 0) AS item"
    )
    items_df.selectExpr(
        "*", f"{first_url} AS first_url", f"item % {CHAIN_PAGES} AS step"
    ).selectExpr(
        "id AS page_id",
        f"if(step = 0, first_url, {page_url}) AS url",
        "timestamp_seconds(id) AS fetched_at",
        f"format_string('{html}', id, replace({next_url}, '&', '&amp;')) AS html",
    ).write.parquet(
        table_path(folder, LISTING_PAGES)
    )
    return read_table(spark, folder, LISTING_PAGES)


@pytest.fixture
def no_table_is_small(monkeypatch):
    monkeypatch.setattr(prefilter, "SMALL_TABLE_BYTES", 0)


def make_search_df(spark, chain_id, paginate=True):
    row = {
        "search_id": 1,
        "location": str(chain_id),
        "year": YEAR,
        "paginate": paginate,
    }
    return resolve_searches(make_df(spark, SEARCHES, [row]))


def make_edge_case_site(seed):
    """Generate page chains with gaps, cycles, failed and repeated captures, and cross-search links."""
    rng = random.Random(seed)
    templates = ["x:{0}?q=1&start={1}", "x:{0}?start={1}&q=1", "x:{0}?token={1}"]
    page_urls = [
        template.format(n, offset)
        for n in range(6)
        for template in templates
        for offset in range(-2, 14)
    ]
    page_urls += [f"x:{n}?q=1" for n in range(6)] + [f"x:0?q=1&start={2**63 - 2}"]

    def make_page(i):
        next_url = rng.choice(
            [None, None, page_urls[(i + 1) % len(page_urls)], rng.choice(page_urls)]
        )
        html = make_result_page(
            *range(rng.choice([0, 1, 3, 3, 3, 3])), next_url=next_url
        )
        return rng.choice([html.replace("&", "&amp;")] * 12 + ["", None])

    fetched_indices = [
        i
        for i in range(len(page_urls))
        for _ in range(rng.choice([0, *[1] * 9, 2, 12]))
    ]
    pages = [
        make_capture(n, page_urls[i], make_page(i), rng.randrange(5))
        for n, i in enumerate(fetched_indices)
    ]
    start_urls = [
        *rng.sample(page_urls, 12),
        page_urls[2],
        page_urls[18],
        *page_urls[-3:],
        "x:never captured",
        None,
    ]
    searches = [
        (n, None, None, rng.choice([-1, 0, 1, 1, 2, 3]), url, n % 5 > 0)
        for n, url in enumerate(start_urls)
    ]
    return {LISTING_PAGES: pages + pages[::20], SEARCHES: searches}


def test_changing_offset_preserves_base_url(spark):
    input_urls = [
        "x:a",
        "x:a?start=7",
        "x:a?start=-3b&start=1",
        "x:a?restart=1&filtername=c",
        "",
    ]
    next_base_url = urls.strip_offset(urls.next_offset_url("value", "-25"))
    assert all(
        evaluate_expression(
            spark, f"{next_base_url} = {urls.strip_offset('value')}", input_urls
        )
    )


def test_harvest_parses_only_chains_of_requested_collections(
    spark, long_chains, tmp_path, work_of, no_table_is_small
):
    collections_df = make_df(spark, COLLECTIONS, [(f"c{n}", str(n)) for n in range(10)])
    years = range(YEAR, YEAR + 2)
    run = work_of(
        lambda: harvest_collections(collections_df, long_chains, tmp_path, years)
    )
    n_reachable = 10 * CHAIN_PAGES
    assert collect_sorted_rows(run.result.harvest.catalog.read(THESIS), "id") == [
        (n,) for n in range(n_reachable)
    ]
    assert run.pages_parsed <= 2 * n_reachable + EARLY_CAPTURES
    assert run.rows_read("/listing_pages.parquet", "html") < (N_PAGES + N_POLLS) / 4


@pytest.mark.parametrize(("paginate", "n_pages"), [(True, CHAIN_PAGES), (False, 1)])
def test_chain_of_any_length_needs_one_log_lookup(
    spark, long_chains, work_of, monkeypatch, paginate, n_pages
):
    monkeypatch.setattr(reach, "MAX_LOOKUPS", 1)
    run = work_of(
        lambda: reach.read_pages_from_log(
            make_search_df(spark, 7, paginate), long_chains
        )
    )
    assert collect_sorted_rows(run.result, "page_id") == [
        (7 * CHAIN_PAGES + n,) for n in range(n_pages)
    ]
    assert run.pages_parsed == n_pages


def test_long_chain_needs_few_index_lookups(spark, long_chains, tmp_path):
    index = update_listing_index(long_chains, tmp_path)
    lookup_sizes = []

    def look_up(keys):
        lookup_sizes.extend([keys.n_keys] if keys else [])
        return index.read(INDEXED_PAGES, keys)

    pages_df = reach.read_pages_from_index(make_search_df(spark, 7), look_up)
    assert collect_sorted_rows(pages_df, "row_ids") == [
        ([7 * CHAIN_PAGES + n],) for n in range(CHAIN_PAGES)
    ]
    assert lookup_sizes == [1, 8, 64]


@pytest.mark.parametrize(("seed", "max_lookups"), [(4, 16), (2, 2)])
def test_mispredicted_urls_do_not_drop_pages(
    spark, tmp_path, monkeypatch, no_table_is_small, seed, max_lookups
):
    monkeypatch.setattr(reach, "MAX_LOOKUPS", max_lookups)
    data_dir = write_data_dir(tmp_path, make_edge_case_site(seed))
    raw_searches_df, captures_df = read_tables(spark, data_dir, SEARCHES, LISTING_PAGES)
    searches_df = resolve_searches(raw_searches_df)
    index = update_listing_index(captures_df, tmp_path / "i")
    expected = expected_rows("walk_listing_pages", data_dir)
    assert max(visit["page_no"] for visit in expected) > 3
    indexed_pages_df = reach.read_pages_from_index(
        searches_df, partial(index.read, INDEXED_PAGES)
    )
    for pages_df in (
        reach.read_pages_from_log(searches_df, captures_df),
        indexed_pages_df,
    ):
        visits_df = walk_pages(searches_df, pages_df).join(pages_df, "page_id")
        assert_same_rows(visits_df.select(*VISIT_COLUMNS), expected)


def test_no_pages_are_parsed_without_valid_searches(spark, long_chains, work_of):
    searches_df = resolve_searches(make_df(spark, SEARCHES, [{"search_id": 1}]))
    run = work_of(
        lambda: collect_sorted_rows(reach.read_pages_from_log(searches_df, long_chains))
    )
    assert (run.result, run.pages_parsed) == ([], 0)
