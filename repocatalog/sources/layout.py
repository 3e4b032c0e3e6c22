"""Physical Parquet layout of stored tables, optimized for data skipping on key lookups.

Files are sorted by the table's `order` and use small pages that Parquet's page index can skip.
Large parts of a table with a `lookup` column are instead sorted by that column's `key_hash` and
split into equal hash ranges, stored as `bucket=` directories for partition pruning. Their row
groups also get Parquet Bloom filters. The bucket count is recorded only in the part name.

When this layout does not help, because files are external or there are too many keys to list, page
tables are read in two passes: first the key column, then only the files with a requested key.
"""

import re
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from repocatalog.functions.sql import Sql, columns, alias_expressions
from repocatalog.operators.file_pruning import count_files, prune_files_by_keys
from repocatalog.operators.prefilter import Keys, build_in_predicate, prune_for_join
from repocatalog.sources.tables import Table

MAX_BUCKETS = 4096

_PAGES_PER_FILE = 1000
# Parquet only checks the page size at intervals of this many rows.
_MIN_PAGE_ROWS = 100
# With this many hash-distributed keys per file, almost no file can be pruned.
_KEYS_PER_FILE = 4
_BUCKETED_NAME_PATTERN = re.compile(r"-in([0-9]+)buckets\Z")


def compute_file_count(table: Table, n_rows: int) -> int:
    """Return the target number of output files for `n_rows` rows."""
    return max(round(n_rows / table.file_rows), 1)


def part_name_suffix(table: Table, n_files: int) -> str:
    """Return the required part name suffix: the encoded bucket count, or empty if unbucketed."""
    return (
        f"-in{min(n_files, MAX_BUCKETS)}buckets" if table.lookup and n_files > 1 else ""
    )


def clustered(table: Table, rows: DataFrame, n_files: int) -> DataFrame:
    """Repartition into at most `n_files` partitions, co-locating rows with the same key.

    Uses hash partitioning for a `lookup` column. A `key` is range-partitioned instead, which suits
    the IDs of a batch.
    """
    if n_files == 1 or not table.order:
        return rows.repartition(n_files)
    if not table.lookup:
        return rows.repartitionByRange(n_files, table.key)
    n_files -= n_files % min(n_files, MAX_BUCKETS)
    return rows.repartitionById(
        n_files, expr(f"int({_key_hash(table)} DIV {_hash_range_size(n_files)})")
    )


def write_part(
    table: Table, rows: DataFrame, location: str, n_expected_rows: int | None = None
) -> tuple[int, int | None]:
    """Write rows to a new location. Returns the row count and the maximum `id`, if any."""
    rows_per_file = min(n_expected_rows or table.file_rows, table.file_rows)
    options = {
        "parquet.page.row.count.limit": max(
            rows_per_file // _PAGES_PER_FILE, _MIN_PAGE_ROWS
        ),
        # URLs share a common prefix of about 100 bytes.
        "parquet.columnindex.truncate.length": 512,
    }
    sort_cols = [table.order] if table.order else []
    partition_cols = []
    if bucket_match := _BUCKETED_NAME_PATTERN.search(location):
        bucket_expr = f"key_hash DIV {_hash_range_size(int(bucket_match[1]))}"
        rows = rows.selectExpr(
            "*", *alias_expressions(key_hash=_key_hash(table), bucket=bucket_expr)
        )
        sort_cols = ["bucket", "key_hash"]
        partition_cols = ["bucket"]
        options["parquet.bloom.filter.expected.ndv#key_hash"] = table.file_rows
        # Keep false positives rare: a hit for any of thousands of keys forces a row group read.
        options["parquet.bloom.filter.fpp#key_hash"] = 1e-6
    if sort_cols:
        rows = rows.sortWithinPartitions(*sort_cols)

    observation = Observation()
    max_id_expr = "max(id)" if "id" in table.columns else "max(NULL)"
    observed_df = rows.observe(
        observation, *columns(n_rows="count(*)", largest_id=max_id_expr)
    )
    observed_df.write.options(**options).parquet(location, partitionBy=partition_cols)
    return observation.get["n_rows"], observation.get["largest_id"]


def scan_parts(
    spark: SparkSession,
    locations: list[str],
    schema: str,
    keys: Keys | None,
    key: str | None,
    keys_first: bool = False,
) -> DataFrame:
    """Read and union the given parts. If `keys` is set, rows with any other `key` may be pruned."""
    if not locations:
        return spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
        )
    hash_filtered_dfs, other_dfs = [], []
    for location in filter(_BUCKETED_NAME_PATTERN.search, locations):
        df = spark.read.schema(f"{schema}, key_hash bigint, bucket bigint").parquet(
            location
        )
        if keys and keys.hashes is not None:
            hashes = [value % 2**64 >> 1 for value in keys.hashes.values()]
            buckets = {
                value
                // _hash_range_size(int(_BUCKETED_NAME_PATTERN.search(location)[1]))
                for value in hashes
            }
            df = df.filter(build_in_predicate("bucket", buckets)).filter(
                build_in_predicate("key_hash", hashes)
            )
            hash_filtered_dfs.append(df.drop("key_hash", "bucket"))
        else:
            if (
                keys
                and keys_first
                and (keys.n_keys or 0) < _KEYS_PER_FILE * count_files(df)
            ):
                df = prune_files_by_keys(df, keys, key)
            other_dfs.append(df.drop("key_hash", "bucket"))
    if unbucketed_paths := [
        location
        for location in locations
        if not _BUCKETED_NAME_PATTERN.search(location)
    ]:
        df = spark.read.schema(schema).parquet(*unbucketed_paths)
        other_dfs.append(
            prune_files_by_keys(df, keys, key) if keys and keys_first else df
        )
    if other_dfs and keys:
        other_dfs = [prune_for_join(reduce(DataFrame.union, other_dfs), keys, key)]
    return reduce(DataFrame.union, hash_filtered_dfs + other_dfs)


def _key_hash(table: Table) -> Sql:
    return f"shiftrightunsigned(xxhash64({table.lookup}), 1)"


def _hash_range_size(n_ranges: int) -> int:
    """Return the size of each range when the hash space is split into `n_ranges` equal ranges."""
    return 2**63 // n_ranges + 1
