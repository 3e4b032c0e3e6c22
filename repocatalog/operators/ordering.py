"""Global ordering and row numbering without moving large datasets into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from repocatalog.functions.sql import columns
from repocatalog.runtime.scratch import checkpoint

ROWS_FOR_ONE_TASK = 100_000


def range_partition(rows: DataFrame, *order_by: str | Column) -> DataFrame:
    """Split rows into sorted range partitions of similar size, numbered in order by `slice`.

    The sort key must be unique. `slice_row` is consecutive within a partition but starts at an
    arbitrary offset. Range boundaries are sampled, so the result is checkpointed to prevent a
    retry from moving rows between partitions.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = (
        "spark_partition_id() AS slice",
        "monotonically_increasing_id() AS slice_row",
    )
    return checkpoint(partitioned.selectExpr("*", *id_exprs)).rows


def with_row_number(rows: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add a consecutive, 1-based `row_no` column. The sort key must be unique."""
    checkpointed = checkpoint(rows)
    if checkpointed.n_rows <= ROWS_FOR_ONE_TASK:
        coalesced = checkpointed.rows.coalesce(1).selectExpr(
            "*", "spark_partition_id() AS slice"
        )
        row_no = row_number().over(Window.partitionBy("slice").orderBy(*order_by))
        return coalesced.select(*rows.columns, row_no.cast("bigint").alias("row_no"))
    partitioned = range_partition(checkpointed.rows, *order_by)
    # Safe to collect: one row per shuffle partition, regardless of data size.
    partition_stats = (
        partitioned.groupBy("slice")
        .agg(*columns(size="count(*)", last="max(slice_row)"))
        .collect()
    )
    offsets, n_rows = {}, 0
    for partition_id, size, last_row_id in sorted(partition_stats):
        n_rows += size
        offsets[partition_id] = n_rows - last_row_id
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return partitioned.selectExpr(
        *rows.columns, f"slice_row + array({offsets_sql})[slice] AS row_no"
    )
