"""Partitioning and join helpers that balance task load for small inputs and skewed keys."""

from pyspark.sql import Column, DataFrame

from repocatalog.functions.sql import columns
from repocatalog.runtime.scratch import checkpoint

TILE_ROWS = 512

_SMALL_TASK_COUNT = 1000
_SHUFFLE_PARTITIONS_UPPER_BOUND = 1 << 24
# In bytes: Spark's default minimum split size, and the smallest input worth its own parsing task.
_SMALLEST_SPLIT = 4 << 20
_MIN_BYTES_PER_TASK = 64 << 10


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size from the statistics of the logical plan's leaf nodes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive processing.

    Text compresses so well that a single small partition can take many seconds to parse. Larger
    inputs already have enough partitions and are not shuffled.
    """
    if rows.isStreaming:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_input_bytes(rows)
    if not _MIN_BYTES_PER_TASK < n_bytes < n_cores * _SMALLEST_SPLIT:
        return rows
    return rows.repartition(min(n_cores, n_bytes // _MIN_BYTES_PER_TASK + 1), *keys)


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count for aggregations with large per-task state, like sketches or models.

    The amount of state to merge then scales with cluster size rather than data size.
    """
    return rows.coalesce(
        max(_SMALL_TASK_COUNT, rows.sparkSession.sparkContext.defaultParallelism)
    )


def join_aggregate(
    rows: DataFrame,
    aggregate_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join rows to an aggregate that has one row per join key.

    AQE splits a skewed key across tasks only if the join does not share its partitioning with an
    upstream or downstream aggregate. The two `coalesce` calls merge no partitions; they stop Spark
    from skipping a shuffle of the small aggregate at the cost of sending a whole key to one task.
    """
    joined = rows.join(aggregate_df.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND), on, how)
    return joined.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND)


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys on both sides.

    Spark balances joins by input size, but here the skew is in the output. Each hot key is split
    into a grid of tiles, with about `tile_rows` rows per side, that are joined independently.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    tile_counts = tagged_keys.groupBy(key).agg(
        *columns(
            left_tiles=f"ceil(count_if(is_left) / {tile_rows})",
            right_tiles=f"ceil(count_if(NOT is_left) / {tile_rows})",
        )
    )
    skewed_keys = checkpoint(tile_counts.filter("left_tiles * right_tiles > 1"))
    if not skewed_keys.n_rows:
        return left.join(right, key)

    join_keys = [key, "left_tile", "right_tile"]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = rows.join(skewed_keys.lookup, key, "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), coalesce({side}_tiles, 1)) AS {side}_tile",
            f"explode(sequence(0, coalesce({other_side}_tiles, 1) - 1)) AS {other_side}_tile",
        )
        return salted.repartition(n_partitions, *join_keys)

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), join_keys)
        .drop(*join_keys[1:])
    )
