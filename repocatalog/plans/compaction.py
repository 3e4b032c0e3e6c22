"""Compact tables fragmented by incremental writes and verify that their rows are unchanged."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from repocatalog.runtime.session import run_concurrently
from repocatalog.sources.layout import compute_file_count
from repocatalog.sources.store import Change, Snapshot, open_store
from repocatalog.sources.tables import Table

_SUMMARY_SCHEMA = (
    "relation string, rows_before bigint, rows_after bigint, checksum_before bigint,"
    " checksum_after bigint, files_before bigint, files_after bigint"
)


class TableStats(NamedTuple):
    """A table's row count, checksum and file count."""

    n_rows: int
    checksum: int
    n_files: int


@dataclass(frozen=True)
class CompactionReport:
    """The compacted snapshot, with per-table row counts, checksums and file counts before and after."""

    stored: Snapshot
    summary: DataFrame


def compact_tables(
    spark: SparkSession, folder: str, split_large: bool = False
) -> CompactionReport:
    """Compact each fragmented table in a folder into a few files, dropping superseded rows.

    Afterwards, no two files of a table have overlapping keys: they hold disjoint ranges of item
    ids, or disjoint hash buckets of pages, people or keywords. Imported files are copied into that
    layout. The new files are read back and committed only if every table's rows are unchanged;
    otherwise this raises `RuntimeError`. Old files are retained for readers until they expire.

    A table's file count never increases unless `split_large` is set. In that case, files with over
    twice the target row count, as in a table imported from a single file, are also split, using one
    task per output file.
    """
    change = open_store(spark, folder).begin()
    jobs = (
        partial(_compact_table, change, table, split_large)
        for table in change.base.tables
    )
    summary_rows = run_concurrently(spark, *jobs)
    return CompactionReport(
        change.commit(), spark.createDataFrame(summary_rows, _SUMMARY_SCHEMA)
    )


def _compact_table(change: Change, table: Table, split_large: bool) -> tuple:
    df = change.base.read(table)
    before = after = compute_table_stats(df)
    n_target_files = compute_file_count(table, before.n_rows)
    should_split = split_large and n_target_files > 2 * max(before.n_files, 1)
    if should_split or not change.base.is_clustered(table):
        max_files = n_target_files if should_split else max(before.n_files - 1, 1)
        change.cluster(table, df, before.n_rows, max_files)
        after = compute_table_stats(change.read(table))
    if (before.n_rows, before.checksum) != (after.n_rows, after.checksum):
        raise RuntimeError(f"Compacting would change the rows of {table.name}.")
    return table.name, *(stat for pair in zip(before, after) for stat in pair)


def compute_table_stats(df: DataFrame) -> TableStats:
    """Compute the row count, checksum and file count of a table.

    The checksum sums the first 32 bits of each row's SHA-256, so it is independent of row order.
    """
    values = ", ".join(
        f"coalesce(string(`{column}`), '<null>')" for column in df.columns
    )
    row_hash = f"CAST(conv(left(sha2(concat_ws('|', {values}), 256), 8), 16, 10) AS decimal(28))"
    n_rows, checksum = df.selectExpr(
        "count(*)", f"coalesce(sum({row_hash}), 0)"
    ).first()
    return TableStats(n_rows, int(checksum) % 2**63, len(df._jdf.inputFiles()))
