"""File-level pruning for page tables, independent of how their rows are sorted.

Spark evaluates file path predicates while planning the scan, so pruned files are never opened.
The predicate lists the target files explicitly or, if there are many, looks them up in a bitmap.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, expr, getbit, lit, substring

from repocatalog.functions.sql import Sql, columns
from repocatalog.operators.prefilter import Keys, build_in_predicate, prune_for_join
from repocatalog.runtime.scratch import checkpoint

# Below this file count, pruning costs more than it saves.
MIN_FILES = 10
# Caps the bitmap at 2 MB. The false positive rate is about 6% for up to a million target files.
MAX_BITMAP_WORDS = 1 << 18

_FILES_PER_WORD = 4


def file_id_expr(rows: DataFrame) -> Sql:
    """Return SQL for each row's source file ID, or a constant if not read directly from files."""
    metadata_columns = rows._jdf.queryExecution().analyzed().metadataOutput().toString()
    return "xxhash64(_metadata.file_path)" if "_metadata" in metadata_columns else "0L"


def count_files(rows: DataFrame) -> int:
    """Return the number of input files Spark has listed for the DataFrame."""
    return len(rows._jdf.inputFiles())


def filter_by_file_ids(table: DataFrame, files: Keys) -> DataFrame:
    """Filter to files with the given `file_id_expr` IDs. Large ID sets may give false positives."""
    if files.hashes is not None:
        return table.filter(build_in_predicate(file_id_expr(table), files.hashes))
    return table.filter(_is_in_bitmap(file_id_expr(table), _build_bitmap(files)))


def prune_files_by_keys(table: DataFrame, keys: Keys, key: str) -> DataFrame:
    """Prune to a superset of the files containing any of the keys. The lookup scans only `key`."""
    if count_files(table) < MIN_FILES:
        return table
    key_locations = table.selectExpr(key, f"{file_id_expr(table)} AS file")
    if (candidates := prune_for_join(key_locations, keys, key)) is key_locations:
        return table
    # Match exactly: even a 1% Bloom filter false positive rate would be enough to open every file.
    matches = candidates.join(keys.rows.toDF(key), key, "left_semi")
    files = checkpoint(matches.select("file").distinct())
    return filter_by_file_ids(table, Keys(files.rows, "file", files.n_rows))


def _build_bitmap(files: Keys) -> bytes:
    distinct_ids = checkpoint(files.rows.distinct())
    words = np.zeros(
        min(distinct_ids.n_rows // _FILES_PER_WORD + 1, MAX_BITMAP_WORDS), "<i8"
    )
    bit_positions = distinct_ids.rows.selectExpr(
        f"int(pmod(key, {64 * len(words)})) AS place"
    )
    word_masks = bit_positions.groupBy(*columns(word_no="place DIV 64")).agg(
        *columns(bits="bit_or(shiftleft(1L, place % 64))")
    )
    arrow_table = word_masks.toArrow()
    words[arrow_table["word_no"].to_numpy()] = arrow_table["bits"].to_numpy()
    return words.tobytes()


def _is_in_bitmap(file: Sql, bitmap: bytes) -> Column:
    bit_position = f"int(pmod({file}, {8 * len(bitmap)}))"
    byte = substring(lit(bitmap), expr(f"int({bit_position} DIV 8) + 1"), 1)
    return (
        getbit(conv(F.hex(byte), 16, 10).cast("int"), expr(f"{bit_position} % 8")) == 1
    )
