"""Collocation mining over n-gram count streams sorted in prefix and suffix order.

In prefix order, a phrase follows its prefixes and precedes its right extensions, so a single merge
pass over the streams of all n-gram lengths collects their counts. Suffix order sorts the reversed
phrases and does the same for suffixes and left extensions. A pass needs no hash table lookups and
holds one entry per length. Streams are range-partitioned into equal-sized slices to avoid skew, so
even a word that starts a third of all phrases is distributed evenly across tasks.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from repocatalog.functions.sql import Sql, columns, alias_expressions, struct
from repocatalog.llm.phrase_counts import count_phrases
from repocatalog.operators.ordering import range_partition
from repocatalog.runtime.scratch import checkpoint
from repocatalog.runtime.session import run_concurrently, register_module_by_value

register_module_by_value(__name__)

MAX_WORDS = 4
MIN_COUNT = 30
ABSORBED_PERCENT = 80

_MAX_BATCH_ENTRIES = 10_000
_MERGED_SCHEMA = "lang string, phrase binary, counts array<bigint>, extension bigint"


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
) -> DataFrame:
    """Score each `lang` and `phrase` of 2 to `max_words` words seen at least `min_count` times.

    `a` is the phrase count and `n` is the language's total word count. Each two-way split has left
    and right counts `l` and `r`, and a Dice `score` in millionths, rounded down. The lowest-scoring
    split is reported, with ties going to the first; `cut` is the number of words before it. A
    phrase is dropped if a longer phrase containing it has at least `absorbed_percent` of its count.

    Tokenization follows `count_phrases`. Texts are never truncated, null and empty texts are
    skipped, and duplicate rows are counted every time. A null language becomes `und`. Columns
    other than `lang` and `text` are ignored, and empty input produces empty output.
    """
    return score_phrases(count_phrases(docs, max_words, min_count), absorbed_percent)


def score_phrases(
    counts: DataFrame, absorbed_percent: int = ABSORBED_PERCENT
) -> DataFrame:
    """Score the output of `count_phrases` as described in `mine_collocations`.

    The input includes every subphrase of its phrases, since a subphrase is at least as frequent.
    For the same reason, the most frequent extension of a phrase is only one word longer.
    """
    checkpointed = checkpoint(counts).rows
    prefix_counts, suffix_counts = run_concurrently(
        counts.sparkSession,
        lambda: _scan_sorted_counts(
            checkpointed, "words", "beginnings", "right_extension"
        ),
        lambda: _scan_sorted_counts(
            checkpointed, "reverse(words)", "endings", "left_extension"
        ),
    )
    left_count = "beginnings[cut]"
    right_count = "endings[n_words - cut]"
    score = f"({_to_decimal('a')} * 2000000) DIV ({_to_decimal(left_count)} + {right_count})"
    split = struct(score=score, cut="cut", l=left_count, r=right_count)
    splits = f"transform(sequence(1, n_words - 1), cut -> {split})"
    max_extension_count = _to_decimal("greatest(left_extension, right_extension)")
    return (
        prefix_counts.join(suffix_counts.hint("merge"), ["lang", "phrase"])
        .selectExpr(
            "*",
            *alias_expressions(
                n_words="size(endings) - 1", a="element_at(endings, -1)"
            ),
        )
        .filter(
            f"100 * {max_extension_count} < {absorbed_percent} * {_to_decimal('a')}"
        )
        .selectExpr("*", "endings[0] AS n", f"inline(array(array_min({splits})))")
        .selectExpr(
            "lang", "string(phrase) AS phrase", "a", "l", "r", "n", "score", "cut"
        )
    )


def top_collocations(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` phrases per language with their `rank` by score, count, then UTF-8 bytes.

    The top phrases of each hash bucket are selected first, so no task sorts an entire language.
    """

    def top_per_group(df: DataFrame, *partition_keys: Sql) -> DataFrame:
        window = Window.partitionBy(*map(expr, partition_keys))
        rank = row_number().over(window.orderBy(desc("score"), desc("a"), "phrase"))
        return df.withColumn("rank", rank.cast("bigint")).filter(f"rank <= {top_n}")

    n_buckets = scored.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranked = top_per_group(
        top_per_group(scored, "lang", f"pmod(xxhash64(phrase), {n_buckets})"), "lang"
    )
    return ranked.selectExpr("lang", "rank", "* EXCEPT (lang, rank)")


def _to_decimal(count: Sql) -> Sql:
    return f"CAST({count} AS decimal(20))"


def _scan_sorted_counts(
    counts: DataFrame, sort_key: Sql, counts_col: str, extension_col: str
) -> DataFrame:
    """Scan the counts ordered by `sort_key`, the words of a phrase in forward or reverse order.

    For each multi-word phrase, `counts_col` holds the count of every prefix of the key, from empty
    to complete, and `extension_col` holds the highest count among its one-word extensions.
    """
    phrase = "binary(array_join(words, ' '))"
    entries = counts.selectExpr(
        "lang", *alias_expressions(path=sort_key, phrase=phrase), "count"
    )
    partitioned = range_partition(entries, "lang", "path").drop("slice_row")

    # The only rows a slice needs from earlier slices are the prefixes of its first key.
    first_keys = partitioned.groupBy("slice").agg(
        *columns(head="min(struct(lang, path))")
    )
    prefixes = (
        "explode(transform(head.path, (word, n) -> slice(head.path, 1, n))) AS path"
    )
    boundary_prefixes = first_keys.selectExpr("slice", "head.lang", prefixes).join(
        entries.hint("merge"), ["lang", "path"]
    )
    merged = (
        partitioned.unionByName(boundary_prefixes)
        .repartition("slice")
        .sortWithinPartitions("slice", "lang", "path")
        .selectExpr("lang", "phrase", "size(path) AS n_words", "count")
        .mapInArrow(_merge_batches, _MERGED_SCHEMA)
    )
    aggregations = {counts_col: "max(counts)", extension_col: "max(extension)"}
    return merged.groupBy("lang", "phrase").agg(*columns(**aggregations))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    phrases = (
        entry for entry in _merge_sorted_streams(rows) if len(entry["counts"]) > 2
    )
    for entries in batched(phrases, _MAX_BATCH_ENTRIES):
        yield pa.RecordBatch.from_pylist(entries)


def _merge_sorted_streams(
    rows: Iterable[tuple[str, bytes, int, int]],
) -> Iterator[dict]:
    """Yield each phrase with its prefix counts and highest extension count.

    `stack[n]` holds the current n-word entry, which is complete once it is popped.
    """
    stack: list[dict] = []
    for lang, phrase, n_words, count in rows:
        while len(stack) > n_words:
            yield stack.pop()
        counts = [count]
        if stack:
            stack[-1]["extension"] = max(stack[-1]["extension"], count)
            counts = stack[-1]["counts"] + counts
        stack.append({"lang": lang, "phrase": phrase, "counts": counts, "extension": 0})
    yield from stack
