"""Streaming ingestion of captures into the catalog, the page cache and the listing index."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from repocatalog.operators.captures import get_captured_item_ids, get_newer_captures
from repocatalog.operators.listings import extract_listing_rows, get_first_listings
from repocatalog.plans.expiry import DEFAULT_RETENTION
from repocatalog.plans.harvest import set_aside_rejects
from repocatalog.plans.load import prepare_load, parse_records_in_id_order
from repocatalog.runtime.scratch import checkpoint, staged
from repocatalog.runtime.session import run_concurrently
from repocatalog.site_profile import DEFAULT_SITE, Site
from repocatalog.sources import page_cache
from repocatalog.sources.catalog import open_catalog
from repocatalog.sources.listing_index import extend_index
from repocatalog.sources.store import Change, open_store
from repocatalog.sources.tables import THESIS, Table
from repocatalog.streaming.sink import start_stream

# The source listing row of each thesis inserted by the stream.
LISTING_ORIGINS = Table(
    "listing_origins", "id bigint, page_id bigint, row_pos int", key="id"
)
# The source capture of each item loaded by the stream.
LOADED_CAPTURES = Table(
    "loaded_captures",
    "thesis_id bigint, page_id bigint, fetched_at timestamp",
    key="thesis_id",
)


def stream_listing_ingest(
    captures: DataFrame,
    catalog_folder: str,
    site: Site = DEFAULT_SITE,
    every: str | None = None,
    retention: timedelta = DEFAULT_RETENTION,
) -> StreamingQuery:
    """Insert new theses into the catalog as listing pages arrive.

    Theses from other sources are never updated. A thesis inserted by this stream is updated if an
    earlier listing row arrives late, so the result matches a batch run over the whole log.
    """

    def ingest_batch(change: Change, batch: DataFrame) -> None:
        listings = checkpoint(extract_listing_rows(batch, site)).rows
        existing_ids = change.read(THESIS, listings).selectExpr(
            "id", "true AS is_stored"
        )
        origins = change.read(LISTING_ORIGINS, listings)
        upserts = checkpoint(
            get_first_listings(listings, "page_id", "row_pos")
            .join(existing_ids, "id", "left")
            .join(
                origins.selectExpr("id", "struct(page_id, row_pos) AS origin"),
                "id",
                "left",
            )
            .filter("is_stored IS NULL OR struct(page_id, row_pos) < origin")
        ).rows
        updates = upserts.filter("is_stored")
        run_concurrently(
            batch.sparkSession,
            partial(change.replace, THESIS, updates, upserts),
            partial(change.replace, LISTING_ORIGINS, updates, upserts),
            partial(set_aside_rejects, change, listings),
        )

    open_catalog(captures.sparkSession, catalog_folder)
    return start_stream(
        "listing_ingest", captures, catalog_folder, ingest_batch, every, retention
    )


def stream_item_load(
    captures: DataFrame,
    catalog_folder: str,
    site: Site = DEFAULT_SITE,
    every: str | None = None,
    retention: timedelta = DEFAULT_RETENTION,
) -> StreamingQuery:
    """Upsert each item's metadata, people and keywords from its latest capture.

    Only captures that are newer than the one already loaded are parsed.
    """

    def load_batch(change: Change, batch: DataFrame) -> None:
        pages = get_newer_captures(
            batch, change.read(LOADED_CAPTURES, get_captured_item_ids(batch))
        )
        with staged(parse_records_in_id_order(pages, site=site), "records") as records:
            upsert_origins = partial(change.replace, LOADED_CAPTURES, records, records)
            prepare_load(change, records, origins=upsert_origins).write()

    open_catalog(captures.sparkSession, catalog_folder)
    return start_stream(
        "item_load", captures, catalog_folder, load_batch, every, retention
    )


def stream_page_cache(
    captures: DataFrame,
    cache_folder: str,
    every: str | None = None,
    retention: timedelta = DEFAULT_RETENTION,
) -> StreamingQuery:
    """Cache one usable capture of each uncached item as captures arrive."""
    # Validating external (adopted) files requires reading them, so do it once, not per batch.
    external_pages = page_cache.read_adopted_pages(
        open_store(captures.sparkSession, cache_folder)
    )
    external_ids = checkpoint(external_pages.select("thesis_id")).rows

    def cache_batch(change: Change, batch: DataFrame) -> None:
        page_cache.add_first_captures(
            change, batch, get_captured_item_ids(batch), external_ids
        )

    return start_stream(
        "page_cache", captures, cache_folder, cache_batch, every, retention
    )


def stream_listing_index(
    captures: DataFrame,
    index_folder: str,
    site: Site = DEFAULT_SITE,
    every: str | None = None,
    retention: timedelta = DEFAULT_RETENTION,
) -> StreamingQuery:
    """Index listing pages as they arrive, so harvests do not have to scan the capture log."""
    index_batch = partial(extend_index, site=site)
    return start_stream(
        "listing_index", captures, index_folder, index_batch, every, retention
    )
