"""The end-to-end pipeline, from configured collections and raw pages to the degree trend."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from repocatalog.analytics.trends import degree_trend
from repocatalog.operators.captures import earliest_per_key
from repocatalog.operators.listings import (
    get_first_listings,
    extract_listing_rows_with_duplicates,
)
from repocatalog.operators.records import parse_item_records
from repocatalog.plans.harvest import SweepReport, harvest_collections
from repocatalog.plans.load import LoadReport, load_pending_items
from repocatalog.site_profile import DEFAULT_SITE, SWEEP_YEARS, Site
from repocatalog.sources.store import Snapshot
from repocatalog.sources.tables import THESIS, THESIS_METADATA


@dataclass(frozen=True)
class RefreshReport:
    """The harvest and load results, and the degree trend of the updated catalog."""

    sweep: SweepReport
    load: LoadReport
    trend: DataFrame


def refresh_catalog(
    collections: DataFrame,
    listing_pages: DataFrame,
    item_pages: DataFrame,
    catalog_folder: str,
    cache_folder: str,
    years: range = SWEEP_YEARS,
    site: Site = DEFAULT_SITE,
    index: Snapshot | None = None,
) -> RefreshReport:
    """Harvest the collections, then load all pending items, including newly listed ones."""
    sweep_report = harvest_collections(
        collections, listing_pages, catalog_folder, years, site, index
    )
    load_report = load_pending_items(item_pages, catalog_folder, cache_folder, site)
    trend = degree_trend(
        load_report.catalog.read(THESIS), load_report.catalog.read(THESIS_METADATA)
    )
    return RefreshReport(sweep_report, load_report, trend)


def degree_trend_from_pages(
    listing_pages: DataFrame, item_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute the degree trend a new catalog would show, in one query that persists nothing."""
    thesis = get_first_listings(
        extract_listing_rows_with_duplicates(listing_pages, site), "page_id", "row_pos"
    )
    records = parse_item_records(item_pages, ["degree_level", "university"], site)
    return degree_trend(thesis, earliest_per_key(records, "thesis_id"))
