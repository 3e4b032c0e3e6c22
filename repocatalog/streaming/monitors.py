"""Metrics updated incrementally as captures arrive. Each is persisted in a table store."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from repocatalog.analytics.trends import (
    TREND_DEGREE_FILTER,
    TREND_KEYS,
    get_dated_theses,
    degree_trend,
)
from repocatalog.functions.sql import columns, alias_expressions
from repocatalog.operators.balance import join_aggregate, spread
from repocatalog.operators.captures import (
    IS_USABLE,
    filter_item_captures,
    get_captured_item_ids,
    get_newer_captures,
    with_item_id,
)
from repocatalog.operators.page_parts import extract_parts, result_rows
from repocatalog.operators.prefilter import prune_for_join
from repocatalog.operators.records import parse_records
from repocatalog.runtime.scratch import checkpoint
from repocatalog.runtime.session import run_concurrently, register_module_by_value
from repocatalog.site_profile import DEFAULT_SITE, Site
from repocatalog.sources.store import Change, open_store
from repocatalog.sources.tables import Table
from repocatalog.streaming.sink import start_stream

register_module_by_value(__name__)

DEGREE_TREND = Table(
    "degree_trend",
    "year int, university string, degree_level string, thesis_count bigint",
)
# The trend group of each item according to its latest capture.
PLACEMENTS = Table(
    "placements",
    "thesis_id bigint, page_id bigint, fetched_at timestamp, "
    "university string, degree_level string",
    key="thesis_id",
)
CAPTURE_HEALTH = Table(
    "capture_health",
    "day date, n_captures bigint, n_failed bigint, n_bad_url bigint, "
    "n_items bigint, n_bytes bigint",
    key="day",
)
CAPTURE_LAGS = Table(
    "capture_lags",
    "thesis_id bigint, listed_at timestamp, captured_at timestamp, lag_seconds bigint",
    key="thesis_id",
)
# All capture timestamps per item, since a late-arriving listing can match any of them.
CAPTURE_TIMES = Table(
    "capture_times", "thesis_id bigint, fetched_at timestamp", key="thesis_id"
)

_MICROSECOND = timedelta(microseconds=1)


def stream_degree_trend(
    captures: DataFrame,
    thesis: DataFrame,
    metadata: DataFrame,
    folder: str,
    site: Site = DEFAULT_SITE,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the `degree_trend` table from the latest capture of each thesis.

    Counts are initialized from `thesis` and `metadata`, which must not change between restarts.
    Each newer capture decrements the thesis's previous group and increments its new group.
    """
    spark = captures.sparkSession
    group_cols = ["thesis_id", "university", "degree_level"]

    def update_counts(change: Change, batch: DataFrame) -> None:
        state = change.read(PLACEMENTS, get_captured_item_ids(batch))
        pages = spread(get_newer_captures(batch, state))
        updates = checkpoint(parse_records(pages, group_cols[1:], site)).rows
        updated_ids = updates.select("thesis_id")
        previous_groups = state.select(group_cols).join(
            updated_ids, "thesis_id", "left_semi"
        )
        untracked_ids = updated_ids.join(state, "thesis_id", "left_anti")
        records = prune_for_join(metadata.select(group_cols), updated_ids, "thesis_id")
        initial_groups = records.join(untracked_ids, "thesis_id", "left_semi")
        retractions = previous_groups.union(initial_groups).selectExpr(
            "*", "-1L AS thesis_count"
        )
        deltas = retractions.union(updates.selectExpr(*group_cols, "1L"))
        updated_theses = prune_for_join(thesis, updated_ids.toDF("id"), "id")
        counts = (
            get_dated_theses(
                updated_theses, deltas.filter(TREND_DEGREE_FILTER), "thesis_count"
            )
            .select(DEGREE_TREND.columns)
            .union(change.read(DEGREE_TREND))
            .groupBy(TREND_KEYS)
            .agg(*columns(thesis_count="sum(thesis_count)"))
        )
        run_concurrently(
            spark,
            partial(change.overwrite, DEGREE_TREND, counts.filter("thesis_count > 0")),
            partial(change.replace, PLACEMENTS, updates, updates),
        )

    snapshot = open_store(spark, folder)
    if DEGREE_TREND not in snapshot.tables:
        initial_load = snapshot.begin()
        initial_load.create(DEGREE_TREND)
        initial_load.append(DEGREE_TREND, degree_trend(thesis, metadata))
        initial_load.commit()
    return start_stream("degree_trend", captures, folder, update_counts, every)


def stream_capture_health(
    captures: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `capture_health` table: captures, failures, items and bytes per UTC day.

    Each capture emits a capture event and an item event. Spark's state store deduplicates the
    events and holds the daily aggregates, so no batch rereads earlier captures.
    """
    is_item = f"thesis_id IS NOT NULL AND {IS_USABLE}"
    events = (
        with_item_id(captures)
        .selectExpr(
            "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400))) AS day",
            f"""stack(2,
                'capture', page_id, NOT {IS_USABLE}, thesis_id IS NULL, octet_length(html),
                'item', if({is_item}, thesis_id, NULL), false, false, 0
            ) AS (kind, key, is_failed, is_bad_url, size)""",
        )
        .filter("key IS NOT NULL")
    )
    daily_metrics = (
        events.mapInArrow(_deduplicate_within_batches, events.schema)
        .dropDuplicates(["day", "kind", "key"])
        .groupBy("day")
        .agg(
            *columns(
                n_captures="count_if(kind = 'capture')",
                n_failed="count_if(is_failed)",
                n_bad_url="count_if(is_bad_url)",
                n_items="count_if(kind = 'item')",
                n_bytes="sum(coalesce(size, 0))",
            )
        )
    )

    def upsert_metrics(change: Change, batch: DataFrame) -> None:
        changed_days = checkpoint(batch).rows.coalesce(1)
        change.replace(CAPTURE_HEALTH, changed_days, changed_days)

    return start_stream("capture_health", daily_metrics, folder, upsert_metrics, every)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate Arrow batches before the shuffle, which streaming `dropDuplicates` does not."""
    for batch in batches:
        yield from pa.table(batch).group_by(batch.schema.names).aggregate(
            []
        ).to_batches()


def stream_listing_to_page_lag(
    listing_pages: DataFrame,
    item_pages: DataFrame,
    folder: str,
    max_lag: timedelta = timedelta(weeks=1),
    site: Site = DEFAULT_SITE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `capture_lags` table: time from each item's first listing to its next capture.

    Only captures within `max_lag` after the listing count. Either side may arrive first; each
    batch recomputes the lag only for the items it contains.
    """
    captures = listing_pages.select("fetched_at", "html").unionByName(
        filter_item_captures(item_pages).select("fetched_at", "thesis_id"),
        allowMissingColumns=True,
    )

    def update_lags(change: Change, batch: DataFrame) -> None:
        events = checkpoint(_extract_item_events(batch, site)).rows
        new_times = events.filter("NOT is_listing").drop("is_listing")
        first_listings = (
            events.groupBy("thesis_id")
            .agg(*columns(newly_listed="min(if(is_listing, fetched_at, NULL))"))
            .join(change.read(CAPTURE_LAGS, events), "thesis_id", "left")
            .selectExpr("thesis_id", "least(listed_at, newly_listed) AS listed_at")
            .filter("listed_at IS NOT NULL")
        )
        lags = _compute_capture_lags(
            first_listings, change.read(CAPTURE_TIMES, events).union(new_times), max_lag
        )
        run_concurrently(
            batch.sparkSession,
            partial(change.append, CAPTURE_TIMES, new_times),
            partial(change.replace, CAPTURE_LAGS, first_listings, lags),
        )

    return start_stream("listing_to_page_lag", captures, folder, update_lags, every)


def _extract_item_events(captures: DataFrame, site: Site) -> DataFrame:
    """Extract listing and capture events. Listing pages have `html`; item captures have an ID."""
    pages = extract_parts(spread(captures), results=result_rows(site))
    item_expr = "explode(array_compact(array_append(results.id, thesis_id))) AS item"
    events = pages.selectExpr(
        item_expr, "fetched_at", "thesis_id IS NULL AS is_listing"
    )
    return events.withColumnRenamed("item", "thesis_id").distinct()


def _compute_capture_lags(
    first_listings: DataFrame, capture_times: DataFrame, max_lag: timedelta
) -> DataFrame:
    lag = "unix_micros(fetched_at) - unix_micros(listed_at)"
    captures_in_window = (
        join_aggregate(capture_times, first_listings, "thesis_id")
        .selectExpr("*", *alias_expressions(lag=lag))
        .filter(f"lag BETWEEN 0 AND {max_lag // _MICROSECOND}")
    )
    return (
        first_listings.unionByName(captures_in_window, allowMissingColumns=True)
        .groupBy("thesis_id", "listed_at")
        .agg(
            *columns(captured_at="min(fetched_at)", lag_seconds="min(lag) DIV 1000000")
        )
    )
