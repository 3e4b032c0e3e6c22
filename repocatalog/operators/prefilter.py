"""Filter out rows that a later join would drop, before they are read or shuffled.

The fewer keys a job needs, the more selective the predicate pushed down to the scan:

- a few keys: equality predicates, so Parquet's page index skips all non-matching pages;
- thousands: an IN list, which Parquet checks against each row group's Bloom filter;
- any more: ID range predicates, plus a fixed-size Bloom filter applied right after the scan.
"""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, shiftright

from repocatalog.functions.sql import Sql, columns, quote
from repocatalog.operators.balance import estimate_input_bytes
from repocatalog.runtime.scratch import checkpoint

# Caps the broadcast at this many rows of two longs (32 MB), regardless of the key count.
BLOOM_FILTER_WORDS = 1 << 21
# Up to this table size, a full scan is faster than pruning by a large key set.
SMALL_TABLE_BYTES = 32 << 20
FEW_KEYS = 200
MAX_LISTED_KEYS = 10_000

_MAX_KEY_BYTES = 1000
# Keys are bucketed by their high-order bits. This many bits yields at most 65 buckets.
_BUCKET_BITS = 6


class Keys:
    """A set of lookup keys. Null keys never match.

    The statistics needed for scan pruning are computed lazily and cached. Pass `n_keys`, the key
    count or an upper bound on it, to avoid counting the keys.
    """

    def __init__(self, rows: DataFrame, value: Sql, n_keys: int | None = None):
        self._source = rows
        self._value = value
        self.n_keys = n_keys

    @classmethod
    def of(cls, source: "DataFrame | Keys", column: str) -> "Keys":
        """Build keys from a DataFrame column, or return an existing `Keys` unchanged."""
        return source if isinstance(source, Keys) else cls(source, column)

    def mapped(self, value: Sql) -> "Keys":
        """Derive new keys by evaluating a SQL expression over `key`."""
        return Keys(self.rows, value, self.n_keys)

    @cached_property
    def rows(self) -> DataFrame:
        """The non-null keys as a single `key` column, which may contain duplicates."""
        rows = self._source.selectExpr(f"{self._value} AS key").filter(
            "key IS NOT NULL"
        )
        return (
            rows.selectExpr("bigint(key) AS key")
            if rows.dtypes[0][1] == "int"
            else rows
        )

    @property
    def kind(self) -> str:
        return self.rows.dtypes[0][1]

    @property
    def are_few(self) -> bool:
        if (self.n_keys or 0) > FEW_KEYS:
            return False
        return self.hashes is not None and len(self.hashes) <= FEW_KEYS

    @cached_property
    def hashes(self) -> dict[int | str, int] | None:
        """The `xxhash64` of each ID or string key, or None if too many or too long to collect."""
        if (self.n_keys or 0) > MAX_LISTED_KEYS or self.kind not in (
            "bigint",
            "string",
        ):
            return None
        can_inline = f"octet_length(string(key)) <= {_MAX_KEY_BYTES} AND is_valid_utf8(string(key))"
        hashed = self.rows.selectExpr(f"if({can_inline}, key, NULL)", "xxhash64(key)")
        key_hashes = dict(hashed.distinct().limit(MAX_LISTED_KEYS + 1).collect())
        return (
            None
            if None in key_hashes or len(key_hashes) > MAX_LISTED_KEYS
            else key_hashes
        )

    @cached_property
    def id_ranges(self) -> list[tuple[int, int]]:
        """The minimum and maximum ID in each bucket."""
        ids = checkpoint(
            self.rows, lowest="coalesce(min(key), 0)", highest="coalesce(max(key), 0)"
        )
        self.rows, span = ids.rows, ids.measures["highest"] - ids.measures["lowest"]
        bucket = shiftright("key", max(span.bit_length() - _BUCKET_BITS, 0))
        ranges = ids.rows.groupBy(bucket).agg(F.min("key"), F.max("key"))
        return [(low, high) for _, low, high in ranges.collect()]


def bloom_prefilter(
    rows: DataFrame, key_rows: DataFrame, key: str, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep all rows whose key is in `key_rows`, plus some false positives, without shuffling them.

    Uses a blocked Bloom filter in which each key sets three bits of one word. At 20 million keys
    the false positive rate is about 6%; far beyond that the filter stops helping but stays correct.
    """
    word_index = f"pmod(xxhash64({key}), {n_words})"
    mask = " | ".join(f"shiftleft(1L, pmod(hash({key}, {n}), 64))" for n in range(3))
    bloom_filter = key_rows.groupBy(*columns(word_no=word_index)).agg(
        *columns(word_bits=f"bit_or({mask})")
    )
    might_contain = expr(f"{word_index} = word_no AND (({mask}) & ~word_bits) = 0")
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def is_small(table: DataFrame) -> bool:
    """Return whether a full table scan is cheaper than pruning by a large key set."""
    return estimate_input_bytes(table) <= SMALL_TABLE_BYTES


def prune_by_keys(table: DataFrame, keys: Keys, key: str) -> DataFrame:
    """Like `bloom_prefilter`, but push down predicates to skip data in key-sorted Parquet files."""
    if keys.are_few:
        return table.filter(build_in_predicate(key, keys.hashes))
    if not is_small(table):
        if keys.kind == "bigint":
            table = table.filter(
                _any_of(
                    [
                        f"{key} BETWEEN {low}L AND {high}L"
                        for low, high in keys.id_ranges
                    ]
                )
            )
        if keys.hashes is not None:
            return table.filter(build_in_predicate(key, keys.hashes))
    key_rows = keys.rows.selectExpr(
        f"try_cast(key AS {dict(table.dtypes)[key]}) AS {key}"
    )
    return bloom_prefilter(table, key_rows, key)


def prune_for_join(
    table: DataFrame, join_keys: DataFrame | Keys, key: str
) -> DataFrame:
    """Like `prune_by_keys`, but for rows used only in a join, so small tables can skip pruning."""
    n_bytes = estimate_input_bytes(table)
    if n_bytes <= SMALL_TABLE_BYTES // 64:
        return table
    keys = Keys.of(join_keys, key)
    return (
        prune_by_keys(table, keys, key)
        if n_bytes > SMALL_TABLE_BYTES or keys.are_few
        else table
    )


def build_in_predicate(value: Sql, keys: Collection[int | str]) -> Sql:
    """Build a predicate for `value` being in `keys`, in the form best suited to Parquet pushdown."""
    literals = [quote(key) if isinstance(key, str) else f"{key}L" for key in keys]
    if len(literals) > FEW_KEYS:
        return f"{value} IN ({', '.join(literals)})"
    return _any_of([f"{value} = {literal}" for literal in literals])


def _any_of(conditions: list[Sql]) -> Sql:
    return " OR ".join(conditions) or "false"
