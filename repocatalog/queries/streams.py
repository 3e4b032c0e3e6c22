"""Run each streaming job over a capture log until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from repocatalog.operators.views import with_link_counts
from repocatalog.queries.workspace import (
    with_membership_flag,
    create_working_cache,
    create_working_catalog,
)
from repocatalog.runtime.scratch import new_scratch_folder
from repocatalog.sources.page_cache import read_added_pages
from repocatalog.sources.store import open_store
from repocatalog.sources.tables import (
    ITEM_PAGES,
    LISTING_PAGES,
    RECORD_TABLES,
    THESIS,
    THESIS_KEYWORDS,
    THESIS_METADATA,
    THESIS_PEOPLE,
    read_stream,
    read_tables,
)
from repocatalog.streaming import ingest, monitors


def stream_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new theses as result pages arrive and return `thesis` with new rows flagged."""
    folder = create_working_catalog(spark, data_dir, THESIS).folder
    captures = read_stream(spark, data_dir, LISTING_PAGES)
    ingest.stream_listing_ingest(captures, folder).awaitTermination()
    catalog = open_store(spark, folder)
    inserted_ids = catalog.read(ingest.LISTING_ORIGINS).select("id")
    return with_membership_flag(
        catalog.read(THESIS).filter("id IS NOT NULL"), inserted_ids, "is_new"
    )


def stream_item_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert items from their latest pages and return metadata with `page_id` and link counts."""
    folder = create_working_catalog(spark, data_dir, *RECORD_TABLES).folder
    ingest.stream_item_load(
        read_stream(spark, data_dir, ITEM_PAGES), folder
    ).awaitTermination()
    catalog = open_store(spark, folder)
    source_pages = catalog.read(ingest.LOADED_CAPTURES).select("thesis_id", "page_id")
    records = catalog.read(THESIS_METADATA).join(source_pages, "thesis_id", "left")
    return with_link_counts(
        records, catalog.read(THESIS_PEOPLE), catalog.read(THESIS_KEYWORDS)
    )


def stream_page_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the page cache as captures arrive and return the added pages."""
    folder = create_working_cache(spark, data_dir)
    ingest.stream_page_cache(
        read_stream(spark, data_dir, ITEM_PAGES), folder
    ).awaitTermination()
    return read_added_pages(open_store(spark, folder))


def stream_degree_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the degree trend as item pages arrive and return the final counts."""
    folder = new_scratch_folder(spark, "monitor")
    captures = read_stream(spark, data_dir, ITEM_PAGES)
    thesis, metadata = read_tables(spark, data_dir, THESIS, THESIS_METADATA)
    monitors.stream_degree_trend(captures, thesis, metadata, folder).awaitTermination()
    return open_store(spark, folder).read(monitors.DEGREE_TREND)


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor item page captures and return daily volume, failure and distinct item counts."""
    folder = new_scratch_folder(spark, "monitor")
    captures = read_stream(spark, data_dir, ITEM_PAGES)
    monitors.stream_capture_health(captures, folder).awaitTermination()
    return open_store(spark, folder).read(monitors.CAPTURE_HEALTH)


def stream_listing_to_page_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both capture streams and return each item's listing-to-capture lag, up to one week."""
    folder = new_scratch_folder(spark, "monitor")
    streams = (
        read_stream(spark, data_dir, table) for table in (LISTING_PAGES, ITEM_PAGES)
    )
    monitors.stream_listing_to_page_lag(*streams, folder).awaitTermination()
    return open_store(spark, folder).read(monitors.CAPTURE_LAGS)
