"""Late materialization: select captures by their metadata columns, then read only their HTML.

This needs no index on the log. Spark prunes files that contain no selected capture and, because
IDs are assigned in arrival order, Parquet statistics on `page_id` skip most of the remaining data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from repocatalog.operators.captures import IS_USABLE, TIME_ORDER, get_earliest_captures
from repocatalog.operators.file_pruning import file_id_expr, filter_by_file_ids
from repocatalog.operators.prefilter import (
    Keys,
    is_small,
    bloom_prefilter,
    prune_by_keys,
)
from repocatalog.runtime.scratch import Checkpoint, checkpoint

# Read only this many of a frequently polled URL's earliest captures, unless all of them failed.
EARLY_CAPTURES = 8


def drop_html(captures: DataFrame) -> DataFrame:
    """Drop the `html` column and add `log_file`, the ID of each row's source file."""
    metadata_cols = [column for column in captures.columns if column != "html"]
    return captures.selectExpr(*metadata_cols, f"{file_id_expr(captures)} AS log_file")


def read_selected_captures(selected: Checkpoint, captures: DataFrame) -> DataFrame:
    """Read full rows for a superset of the selected `page_id`s, without shuffling any HTML.

    If the selected rows include `log_file`, most other files are pruned without being opened.
    """
    if "log_file" in selected.rows.columns:
        captures = filter_by_file_ids(captures, Keys(selected.rows, "log_file"))
    return prune_by_keys(
        captures, Keys(selected.rows, "page_id", selected.n_rows), "page_id"
    )


def get_earliest_usable_captures(
    captures: DataFrame,
    targets: Checkpoint,
    key: str,
    order_by: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return `key`, `order_by` columns and `html` for each target key's earliest usable capture."""
    pages = get_earliest_captures(
        get_candidate_captures(captures, targets, key, order_by), key, order_by
    )
    return pages.join(targets.lookup, key, "left_semi")


def get_candidate_captures(
    captures: DataFrame,
    targets: Checkpoint,
    key: str,
    order_by: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return a subset of the log that includes the earliest usable capture of each target key."""
    if not targets.n_rows:
        return captures.limit(0)
    if is_small(captures) and not Keys(targets.rows, key, targets.n_rows).are_few:
        return bloom_prefilter(captures, targets.rows, key)

    metadata = bloom_prefilter(drop_html(captures), targets.rows, key)
    capture_rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    ranked = metadata.withColumn("turn", capture_rank).filter(
        f"turn <= {EARLY_CAPTURES}"
    )
    is_at_limit = f"turn = {EARLY_CAPTURES}"
    matched = ranked.join(targets.lookup, key, "left_semi")
    earliest = checkpoint(matched, n_polled=f"count_if({is_at_limit})")
    if not earliest.measures["n_polled"]:
        return read_selected_captures(earliest, captures)

    hot_keys = earliest.rows.filter(is_at_limit).select(key)
    probes = checkpoint(earliest.rows.join(hot_keys, key, "left_semi"))
    usable = (
        read_selected_captures(probes, captures)
        .filter(IS_USABLE)
        .select(key, *order_by)
    )
    failed_keys = hot_keys.join(
        usable.join(probes.rows, [key, *order_by], "left_semi"), key, "left_anti"
    )
    fallback = metadata.join(failed_keys, key, "left_semi")
    return read_selected_captures(
        checkpoint(earliest.rows.drop("turn").unionByName(fallback)), captures
    )
