"""Pass one: add the theses listed on search result pages to the catalog.

This pass is insert-only. An existing thesis is never updated, even if its listing has changed.

In a large log, searches parse little more than the pages they visit. Given a listing `index` of the
captures, pagination is followed through the index, and only pages with rows that are new to the
catalog are read. The cost of a harvest is then proportional to the amount of new data.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions.sql import columns
from repocatalog.operators.balance import join_aggregate
from repocatalog.operators.late_reads import read_selected_captures
from repocatalog.operators.listings import (
    extract_listing_rows,
    get_first_listings,
    explode_results,
)
from repocatalog.operators.page_parts import extract_parts_per_capture, result_rows
from repocatalog.operators.paging import ROUTE_COLUMNS, walk_pages
from repocatalog.operators.prefilter import prune_for_join
from repocatalog.operators.reach import read_pages_from_index, read_pages_from_log
from repocatalog.operators.searches import resolve_searches, build_sweep_searches
from repocatalog.runtime.scratch import Checkpoint, checkpoint
from repocatalog.runtime.session import run_concurrently
from repocatalog.site_profile import DEFAULT_SITE, SWEEP_YEARS, Site
from repocatalog.sources.catalog import (
    REJECTED_LISTINGS,
    REJECTED_SEARCHES,
    open_catalog,
)
from repocatalog.sources.listing_index import INDEXED_PAGES
from repocatalog.sources.store import Change, Snapshot
from repocatalog.sources.tables import THESIS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HarvestReport:
    """The result of pass one. Rows on a page visited by several searches are counted once."""

    catalog: Snapshot
    n_found: int
    n_added: int
    n_set_aside: int


@dataclass(frozen=True)
class SweepReport:
    """The result of a sweep, with per-search counts of pages, rows, rejects and added theses."""

    harvest: HarvestReport
    yields: DataFrame


def ingest_listings(
    captures: DataFrame, catalog_folder: str, site: Site = DEFAULT_SITE
) -> HarvestReport:
    """Add every thesis listed in a capture log, keeping the earliest logged row for each id."""
    change = open_catalog(captures.sparkSession, catalog_folder).begin()
    rows = checkpoint(extract_listing_rows(captures, site)).rows
    return _commit_harvest(
        change,
        rows,
        _exclude_existing_theses(
            change, get_first_listings(rows, "page_id", "row_pos")
        ),
    )


def harvest_searches(
    searches: DataFrame,
    captures: DataFrame,
    catalog_folder: str,
    site: Site = DEFAULT_SITE,
    index: Snapshot | None = None,
) -> HarvestReport:
    """Add the theses listed by the given searches, as if the searches ran in `search_id` order.

    Searches with neither a URL nor a location are written to the `rejected_searches` table.
    """
    spark = captures.sparkSession
    change = open_catalog(spark, catalog_folder).begin()
    resolved = resolve_searches(searches, site)
    invalid = searches.join(resolved.filter("NOT valid"), "search_id", "left_semi")
    valid = resolved.filter("valid")
    distinct_searches, pages, n_invalid = run_concurrently(
        spark,
        partial(_deduplicate_searches, valid),
        partial(_read_search_pages, valid, captures, site, index),
        partial(
            change.append,
            REJECTED_SEARCHES,
            invalid.subtract(change.read(REJECTED_SEARCHES)),
        ),
    )
    if n_invalid:
        log.warning(
            "Rejected %d searches that have neither a URL nor a location", n_invalid
        )
    rows = _read_visited_rows(
        change, checkpoint(walk_pages(distinct_searches, pages)), pages, captures, site
    )
    return _commit_harvest(change, rows, _find_new_theses(change, rows))


def harvest_collections(
    collections: DataFrame,
    captures: DataFrame,
    catalog_folder: str,
    years: range = SWEEP_YEARS,
    site: Site = DEFAULT_SITE,
    index: Snapshot | None = None,
) -> SweepReport:
    """Harvest every collection for each year, as if the searches ran in name and year order."""
    change = open_catalog(captures.sparkSession, catalog_folder).begin()
    searches = build_sweep_searches(collections, years, site)
    distinct_searches, pages = run_concurrently(
        captures.sparkSession,
        partial(_deduplicate_searches, searches),
        partial(_read_search_pages, searches, captures, site, index),
    )
    visits = checkpoint(walk_pages(distinct_searches, pages))
    rows = _read_visited_rows(change, visits, pages, captures, site)
    additions = _find_new_theses(change, rows)
    report, search_stats = run_concurrently(
        captures.sparkSession,
        partial(_commit_harvest, change, rows, additions),
        lambda: checkpoint(
            _compute_search_stats(searches, visits.rows, rows, additions)
        ).rows,
    )
    return SweepReport(report, search_stats)


def set_aside_rejects(change: Change, rows: DataFrame) -> int:
    """Quarantine listing rows without an id in `rejected_listings`, skipping any already there."""
    return change.append(REJECTED_LISTINGS, _find_new_rejects(change, rows))


def _find_new_rejects(change: Change, rows: DataFrame) -> DataFrame:
    existing_rejects = prune_for_join(change.read(REJECTED_LISTINGS), rows, "page_id")
    return rows.filter("id IS NULL").join(
        existing_rejects, ["page_id", "row_pos"], "left_anti"
    )


def _read_search_pages(
    searches: DataFrame, captures: DataFrame, site: Site, index: Snapshot | None
) -> DataFrame:
    if index:
        return read_pages_from_index(searches, partial(index.read, INDEXED_PAGES))
    return read_pages_from_log(searches, captures, site)


def _deduplicate_searches(searches: DataFrame) -> DataFrame:
    """Keep the first of each set of duplicate searches, since the rest cannot find anything new."""
    return checkpoint(
        searches.groupBy(ROUTE_COLUMNS).agg(expr("min(search_id) AS search_id"))
    ).rows


def _read_visited_rows(
    change: Change,
    visits: Checkpoint,
    pages: DataFrame,
    captures: DataFrame,
    site: Site,
) -> DataFrame:
    """Return the listing rows of each visited page, tagged with the first visit to that page.

    Unvisited pages are not read. If `pages` has `row_ids`, pages with nothing new are skipped too,
    and their rows contain the ids but no listing details.
    """

    def parse_pages(selected: Checkpoint) -> DataFrame:
        return extract_parts_per_capture(
            read_selected_captures(selected, captures), results=result_rows(site)
        )

    first_visit = expr("min(struct(search_id, page_no)) AS visit")
    visited = (
        visits.rows.groupBy("page_id").agg(first_visit).select("page_id", "visit.*")
    )
    if "row_ids" not in pages.columns:
        return checkpoint(
            explode_results(parse_pages(visits).join(visited, "page_id"))
        ).rows

    ids = pages.selectExpr("page_id", "posexplode(row_ids) AS (row_pos, id)")
    rows = checkpoint(visited.join(ids, "page_id")).rows
    first_page = expr("min_by(page_id, struct(search_id, page_no)) AS page_id")
    new_theses = _exclude_existing_theses(
        change, rows.dropna(subset="id").groupBy("id").agg(first_page)
    )
    pages_to_parse = new_theses.select("page_id").union(
        _find_new_rejects(change, rows).select("page_id")
    )
    details = explode_results(parse_pages(checkpoint(pages_to_parse.distinct()))).drop(
        "id"
    )
    return checkpoint(
        rows.join(details.hint("merge"), ["page_id", "row_pos"], "left")
    ).rows


def _find_new_theses(change: Change, rows: DataFrame) -> DataFrame:
    return _exclude_existing_theses(
        change, get_first_listings(rows, "search_id", "page_no", "row_pos")
    )


def _exclude_existing_theses(change: Change, listings: DataFrame) -> DataFrame:
    return listings.join(change.read(THESIS, listings).select("id"), "id", "left_anti")


def _commit_harvest(
    change: Change, rows: DataFrame, additions: DataFrame
) -> HarvestReport:
    """Append the new theses, quarantine the rows without an id, and commit both."""
    counts = run_concurrently(
        rows.sparkSession,
        rows.count,
        partial(change.append, THESIS, additions),
        partial(set_aside_rejects, change, rows),
    )
    report = HarvestReport(change.commit(), *counts)
    log.info(
        "Found %d listed rows, added %d theses, set aside %d rows without an id",
        *counts
    )
    return report


def _compute_search_stats(
    searches: DataFrame, visits: DataFrame, rows: DataFrame, additions: DataFrame
) -> DataFrame:
    """Count the pages, rows, rejected rows and added theses for each search.

    Duplicate searches share page and row counts, but added theses count only towards the first.
    """
    search_aggs = columns(
        n_pages="count(*)", n_rows="sum(n_rows)", n_rejected="sum(n_rejected)"
    )
    page_aggs = columns(n_rows="count(*)", n_rejected="count_if(id IS NULL)")
    page_counts = rows.groupBy("page_id").agg(*page_aggs)
    search_counts = (
        join_aggregate(visits, page_counts, "page_id", "left")
        .groupBy("start_url")
        .agg(*search_aggs)
    )
    added_counts = additions.groupBy("search_id").agg(expr("count(*) AS n_added"))
    count_columns = ["n_pages", "n_rows", "n_rejected", "n_added"]
    return (
        join_aggregate(searches, search_counts, "start_url", "left")
        .join(added_counts, "search_id", "left")
        .select("search_id.*", *count_columns)
        .fillna(0, count_columns)
    )
