"""Checkpointing and staging of intermediate results so that they survive executor loss.

All data is written under the shared directory configured in `spark.checkpoint.dir`.
"""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import NumericType

from repocatalog.functions.sql import Sql, columns
from repocatalog.runtime.folders import Folder

# Caps a broadcast checkpoint at 16 MB, assuming eight bytes per numeric value.
MAX_BROADCAST_NUMBERS = 2_000_000

_DEFAULT_PARTITIONING_MAX_ROWS = 20_000
_MIN_ROWS_PER_TASK = 1000
# Spark's default size estimate for a relation without statistics.
_UNKNOWN_BYTES = 2**63 - 1

_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder below `spark.checkpoint.dir`.

    Without that setting a local session gets a temporary folder, which goes when Python exits. A
    cluster does not, because its executors could not see it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _root_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and _is_child_path(current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            temp_dir = tempfile.mkdtemp(prefix="repocatalog-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def _is_child_path(location: str, parent_dir: str) -> bool:
    without_scheme = re.sub(r"^\w+:/+|^\./", "", parent_dir).rstrip("/")
    return location.rpartition("/")[0].endswith(without_scheme)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that downstream reads can prune columns."""
    return _materialize_as_parquet(rows, new_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `stage`, but delete the staged files when the context exits."""
    spark = rows.sparkSession
    with Folder(spark, new_scratch_folder(spark, purpose)).temporary() as location:
        yield _materialize_as_parquet(rows, f"{location}/rows")


def _materialize_as_parquet(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@dataclass(frozen=True)
class Checkpoint:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    measures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is guaranteed to be small enough to broadcast."""
        fields = self.rows.schema.fields
        is_fixed_width = all(
            isinstance(field.dataType, NumericType) for field in fields
        )
        return is_fixed_width and self.n_rows * len(fields) <= MAX_BROADCAST_NUMBERS

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame hinted for a broadcast join if small, or a sort-merge join if large.

        Without a hint, Spark would use the size of the source, which can be many times smaller.
        """
        if self.is_small:
            return broadcast(self.rows)
        return (
            self.rows.hint("merge")
            if self.n_rows > _DEFAULT_PARTITIONING_MAX_ROWS
            else self.rows
        )

    @property
    def spread(self) -> DataFrame:
        """The DataFrame repartitioned across cores if needed, for use before a fan-out step."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(parallelism, self.n_rows // _MIN_ROWS_PER_TASK)
        has_enough_partitions = self.rows.rdd.getNumPartitions() >= n_partitions
        return (
            self.rows if has_enough_partitions else self.rows.repartition(n_partitions)
        )


def checkpoint(rows: DataFrame, **metric_exprs: Sql) -> Checkpoint:
    """Checkpoint a narrow DataFrame, computing the `metric_exprs` aggregates in the same pass."""
    get_scratch_root(rows.sparkSession)
    observation = Observation()
    # Re-alias the columns to avoid ambiguous references when joining back to the source.
    aliased_df = rows.toDF(*rows.columns)
    checkpointed_df = aliased_df.observe(
        observation, *columns(n_rows="count(*)", **metric_exprs)
    ).checkpoint()
    metrics = observation.get
    return Checkpoint(
        _with_bounded_size_estimate(checkpointed_df), metrics.pop("n_rows"), metrics
    )


def _with_bounded_size_estimate(df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate to unknown if it exceeds `_UNKNOWN_BYTES`.

    A checkpoint inherits its plan's estimate, and a join is estimated as the product of its input
    sizes. In a loop, the number of digits in the estimate would multiply with every iteration.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().analyzed()
    if plan.computeStats().sizeInBytes() <= _UNKNOWN_BYTES:
        return df
    # Equivalent to `createDataFrame(df.rdd, df.schema)`, without the round-trip row conversion.
    jdf = spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False)
    return DataFrame(jdf, spark)
