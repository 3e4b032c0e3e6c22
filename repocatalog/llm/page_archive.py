"""Archive web pages as WARC files, deduplicating identical payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from repocatalog.functions.sql import Sql, array_of, columns, alias_expressions, quote
from repocatalog.llm.warc_source import FILE_BYTES, read_warc, write_warc
from repocatalog.operators.balance import join_aggregate, spread
from repocatalog.runtime.scratch import checkpoint

# Below this size a revisit record would not be smaller than the payload it replaces.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IS_REVISIT = "page_id > first_id"
_STORED_PAYLOAD_EXPR = f"if({_IS_REVISIT}, X'', payload)"

# A digest and an ID take under 128 bytes, so this limit keeps the broadcast under 16 MB.
_MAX_BROADCAST_DIGESTS = 125_000


def archive_pages(
    pages_df: DataFrame,
    location: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append one WARC record per (`page_id`, `url`, `html`) row to an archive directory.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among pages with identical
    payloads of at least `min_revisit_bytes`, the smallest ID is written as a `response` and the
    rest as `revisit` records that refer to it. Rows with a null ID, and all rows tied for the
    smallest ID, are responses. A null ID or URL omits the corresponding header. Large pages are
    never split across records. Other columns are ignored, and empty input leaves an empty directory.
    """
    hashed_df = spread(pages_df.select("page_id", "url", "html")).selectExpr(
        "page_id",
        "url",
        "binary(coalesce(html, '')) AS payload",
        *alias_expressions(digest="sha2(payload, 256)", n_bytes="length(payload)"),
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    headers = {
        "WARC-Type": f"if({_IS_REVISIT}, 'revisit', 'response')",
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": quote(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": "url",
        "WARC-Payload-Digest": "concat('sha256:', digest)",
        "WARC-Refers-To": f"if({_IS_REVISIT}, {_record_id('first_id')}, NULL)",
        "WARC-Profile": f"if({_IS_REVISIT}, {quote(_REVISIT_PROFILE)}, NULL)",
        "Content-Type": "'application/http; msgtype=response'",
        "Page-ID": "string(page_id)",
    }
    http_head = f"binary(format_string({quote(_HTTP_HEAD)}, n_bytes))"
    records_df = _with_first_ids(
        hashed_df, f"n_bytes >= {min_revisit_bytes}"
    ).selectExpr(
        *alias_expressions(
            headers=f"map_from_arrays({array_of(headers)}, array({', '.join(headers.values())}))",
            block=f"concat({http_head}, {_STORED_PAYLOAD_EXPR})",
        )
    )
    write_warc(records_df, location, file_bytes)


def _with_first_ids(hashed_df: DataFrame, is_dedup_candidate: Sql) -> DataFrame:
    """Add `first_id`, the smallest page ID with the same payload, or null if there is no duplicate.

    The largest duplicate groups are always broadcast. If the rest need a shuffle join, revisits in
    the large groups drop their payloads first and are distributed across all tasks to avoid skew.
    """
    by_digest = hashed_df.filter(is_dedup_candidate).groupBy("digest")
    counts_df = by_digest.agg(*columns(first_id="min(page_id)", n_pages="count(*)"))
    groups = checkpoint(counts_df.filter("n_pages > 1"), n_copies="sum(n_pages)")
    if groups.n_rows <= _MAX_BROADCAST_DIGESTS:
        return hashed_df.join(broadcast(groups.rows.drop("n_pages")), "digest", "left")

    # Fewer than n groups can each hold more than 1/n of the duplicates, which bounds the broadcast.
    is_large = f"n_pages > {groups.measures['n_copies'] // _MAX_BROADCAST_DIGESTS}"
    large_groups_df = groups.rows.filter(is_large).drop("n_pages")
    small_groups_df = groups.rows.filter(f"NOT {is_large}").selectExpr(
        "digest AS route", "first_id AS found"
    )
    join_key = f"if({is_dedup_candidate} AND first_id IS NULL, digest, string(xxhash64(page_id, url)))"
    keyed_df = hashed_df.join(broadcast(large_groups_df), "digest", "left").selectExpr(
        "* EXCEPT (payload)",
        *alias_expressions(payload=_STORED_PAYLOAD_EXPR, route=join_key),
    )
    return keyed_df.join(small_groups_df, "route", "left").selectExpr(
        *hashed_df.columns, "coalesce(first_id, found) AS first_id"
    )


def _record_id(page_id: Sql) -> Sql:
    """Build a UUID from the page ID and payload digest, deterministic across task retries."""
    hash_expr = f"sha2(concat_ws(' ', {page_id}, digest), 256)"
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return (
        f"regexp_replace({hash_expr}, '{uuid_pattern}', '<urn:uuid:$1-$2-8$3-8$4-$5>')"
    )


def read_archive_inventory(spark: SparkSession, location: str) -> DataFrame:
    """List each record's `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`.

    Size and SHA-256 are computed from the stored payload. A revisit inherits both, along with the
    page ID in `refers_to`, from its response. All three are null if that response is missing.
    """
    stored_df = read_warc(
        spark,
        location,
        "warc_type string, warc_record_id string, page_id bigint, payload binary",
        where="warc_type = 'response'",
    )
    payload_exprs = alias_expressions(
        payload_bytes="bigint(length(payload))", payload_digest="sha2(payload, 256)"
    )
    responses_df = checkpoint(
        stored_df.selectExpr("warc_record_id", "page_id", *payload_exprs)
    ).rows
    originals_df = responses_df.distinct().withColumnsRenamed(
        {"warc_record_id": "warc_refers_to", "page_id": "refers_to"}
    )
    revisits_df = read_warc(
        spark,
        location,
        "warc_type string, warc_refers_to string, page_id bigint",
        where="warc_type = 'revisit'",
    )
    common_cols = ("page_id", "payload_bytes", "payload_digest")
    resolved_df = join_aggregate(revisits_df, originals_df, "warc_refers_to", "left")
    return resolved_df.selectExpr(
        *common_cols, "'revisit' AS record_type", "refers_to"
    ).union(responses_df.selectExpr(*common_cols, "'response'", "NULL"))
