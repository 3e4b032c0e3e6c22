"""Benchmark contamination detection using spaced seeds, which tolerate token substitutions.

A seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions. Documents are
joined to benchmark items on the seed, and the tokens around each hit are then compared. Everything
runs in Spark SQL. A fixed-size Bloom filter prunes document seeds during the scan, so only hits are
shuffled, regardless of benchmark size.

Common phrases produce hot seeds: skewed join keys shared by many items. To avoid comparing each hit
with all of those items, the surrounding windows are rehashed with higher-weight masks, one per
combination of substituted positions, so a document joins only to the items it actually overlaps.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from repocatalog.functions.sql import Sql, columns, alias_expressions
from repocatalog.llm.words import extract_words
from repocatalog.operators.balance import join_aggregate, spread
from repocatalog.operators.prefilter import bloom_prefilter
from repocatalog.runtime.scratch import MAX_BROADCAST_NUMBERS, checkpoint

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U000323af"
TOKEN = (
    rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
)
# A seed with more benchmark occurrences than this is hot. Affects the query plan, not the results.
CROWDED_PLACES = 16


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive item tokens with at most `max_substitutions`.

    Tokens are lowercased runs of letters and digits, or single letters in scripts without spaces.
    Any item shorter than the window must match over its full length, with proportionally fewer
    substitutions. Masks that could miss a full-window overlap are rejected.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self):
        if self.masks_for(self.window) != self.masks:
            raise ValueError("These masks would miss some overlaps.")

    def tolerance(self, width: int) -> int:
        """Return the number of substitutions allowed in `width` tokens."""
        return self.max_substitutions * width // self.window

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return masks that guarantee at least one seed hit for any overlap of `width` tokens."""
        tolerance = self.tolerance(width)
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(width - len(mask) + 1)
        ]
        substitution_sets = combinations(range(width), tolerance)
        if all(
            any(ones.isdisjoint(subs) for ones in placements)
            for subs in substitution_sets
        ):
            return self.masks
        # Pigeonhole principle: k substitutions leave at least two of k + 2 blocks unchanged.
        if tolerance and (block_size := width // (tolerance + 2)):
            return tuple(
                "1" * block_size + "0" * block_size * gap + "1" * block_size
                for gap in range(tolerance + 1)
            )
        return ("1" * (width // (tolerance + 1)),)


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping `doc_id` and `item_id` pair.

    The overlaps span the document's zero-based token range [`first_token`, `end_token`). Each is
    `match_tokens` long, and the closest match has `n_substitutions`. Items with identical tokens
    are deduplicated to the smallest ID. Null and empty texts never match, and long texts are not
    truncated. Rows sharing a `doc_id`, including null, are aggregated together. Columns other than
    the IDs and `text` are ignored, and an empty input produces no overlaps.
    """
    windows = _find_overlapping_windows(docs, benchmark, rule, every_item=True)
    return windows.groupBy("doc_id", "item_id").agg(
        *columns(
            first_token="min(start)",
            end_token="max(start + width)",
            match_tokens="max(width)",
            n_substitutions="min(n_substitutions)",
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the `doc_id`, a `contaminated` flag and match details for each row of `docs`.

    The details are the minimum `item_id` and maximum `match_tokens` from `find_benchmark_overlaps`.
    An item of only a few words may match by chance, so take the match length into account.
    """
    contaminated = checkpoint(_summarize_contamination(docs, benchmark, rule)).lookup
    return (
        docs.select("doc_id")
        .join(contaminated, expr("doc_id <=> leaking_id"), "left")
        .selectExpr(
            "doc_id",
            "isnotnull(match_tokens) AS contaminated",
            "item_id",
            "coalesce(match_tokens, 0) AS match_tokens",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    min_match_tokens: int = 1,
) -> DataFrame:
    """Drop rows whose `doc_id` has an overlap of at least `min_match_tokens`. Keeps all columns."""
    contaminated = _summarize_contamination(docs, benchmark, rule).filter(
        f"match_tokens >= {min_match_tokens}"
    )
    drop_ids = checkpoint(contaminated.select("leaking_id")).lookup
    return docs.join(
        drop_ids, docs["doc_id"].eqNullSafe(drop_ids["leaking_id"]), "left_anti"
    )


def _summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    windows = _find_overlapping_windows(docs, benchmark, rule, every_item=False)
    per_document = windows.groupBy(*columns(leaking_id="doc_id"))
    return per_document.agg(*columns(item_id="min(item_id)", match_tokens="max(width)"))


def _find_overlapping_windows(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, every_item: bool
) -> DataFrame:
    """Return the `start` and `width` of document windows that overlap an `item_id`.

    The result may contain duplicates. Unless `every_item` is set, items that share a higher-weight
    seed are deduplicated to the smallest ID. This avoids a Cartesian product even when all items
    and documents share a passage.
    """
    items = benchmark.groupBy(*columns(tokens=_hash_tokens(rule))).agg(
        F.min("item_id").alias("item_id")
    )
    width = f"least(size(tokens) - {2 * (rule.window - 1)}, {rule.window}) AS width"
    sized_items = checkpoint(
        items.selectExpr("*", width).filter("width > 0"), widths="collect_set(width)"
    )
    widths = sorted(sized_items.measures["widths"]) or [rule.window]
    masks = {mask for width in widths for mask in rule.masks_for(width)}
    mask_predicates = {
        mask: f"width IN ({', '.join(str(n) for n in widths if mask in rule.masks_for(n))})"
        for mask in sorted(masks)
    }
    seeded_items = _generate_seeds(sized_items.spread, rule, mask_predicates)
    item_seeds = checkpoint(
        seeded_items.selectExpr(*_seed_hit_columns(rule, "item_id", "width"))
    )

    doc_tokens = spread(docs.select("doc_id", "text")).selectExpr(
        "doc_id", f"{_hash_tokens(rule)} AS tokens"
    )
    prefiltered = bloom_prefilter(
        _generate_seeds(doc_tokens, rule, dict.fromkeys(mask_predicates, "true")),
        item_seeds.rows,
        "seed",
    )
    # Checkpoint the hits to keep the comparison out of the scan, where rows still hold full texts.
    hits = checkpoint(prefiltered.selectExpr(*_seed_hit_columns(rule, "doc_id"))).rows

    seed_counts = item_seeds.rows.groupBy("seed", "width").count()
    hot_seeds = checkpoint(
        seed_counts.filter(f"count > {CROWDED_PLACES}").drop("count")
    )
    rare_seeds = item_seeds.rows.join(hot_seeds.lookup, ["seed", "width"], "left_anti")
    item_side = rare_seeds.selectExpr(
        "seed", "item_id", "width", "context AS item_context"
    )
    # Pick the join strategy explicitly: Spark would estimate the seeds to be as small as the texts.
    can_broadcast = item_seeds.n_rows * (2 * rule.window + 2) <= MAX_BROADCAST_NUMBERS
    joined = hits.join(
        item_side.hint("broadcast" if can_broadcast else "merge"), "seed"
    )
    pairs = _expand_seed_windows(joined, rule).filter(_is_unpadded("item_context"))
    candidates = pairs.selectExpr(
        "*", "slice(item_context, shift + 1, width) AS item_tokens"
    )
    if hot_seeds.n_rows:
        doc_side = _expand_seed_windows(hits.join(hot_seeds.lookup, "seed"), rule)
        item_side = _expand_seed_windows(
            item_seeds.rows.join(hot_seeds.lookup, ["seed", "width"]), rule
        )
        hot_candidates = _join_similar_windows(
            doc_side, item_side, {n: rule.tolerance(n) for n in widths}, every_item
        )
        candidates = candidates.select(hot_candidates.columns).union(hot_candidates)

    mismatches = "filter(zip_with(tokens, item_tokens, (ours, theirs) -> ours != theirs), x -> x)"
    return candidates.selectExpr(
        "doc_id", "item_id", "start", "width", f"size({mismatches}) AS n_substitutions"
    ).filter(f"n_substitutions * {rule.window} <= {rule.max_substitutions} * width")


def _join_similar_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    tolerances: dict[int, int],
    every_item: bool,
) -> DataFrame:
    """Join document and item windows that differ in at most the tolerated number of positions."""
    when_clauses = ""
    for width, tolerance in tolerances.items():
        bitmasks = map(sum, combinations([1 << pos for pos in range(width)], tolerance))
        when_clauses += (
            f" WHEN {width} THEN array({', '.join(f'{bits}L' for bits in bitmasks)})"
        )
    masked_tokens = (
        f"if(getbit(ignored, {n}) = 0, get(tokens, {n}), NULL)"
        for n in range(max(tolerances))
    )
    seed = f"xxhash64(ignored, {', '.join(masked_tokens)}) AS seed"

    def add_seeds(windows: DataFrame) -> DataFrame:
        masked = windows.distinct().selectExpr(
            "*", f"explode(CASE width {when_clauses} END) AS ignored"
        )
        return masked.selectExpr("* EXCEPT (ignored)", seed)

    items = add_seeds(item_windows.select("item_id", "width", "tokens"))
    if not every_item:
        first_item = "min(struct(isnull(item_id), item_id, tokens)) AS first"
        items = items.groupBy("seed").agg(expr(first_item)).select("seed", "first.*")
    items = checkpoint(
        items.selectExpr("seed", "item_id", "tokens AS item_tokens")
    ).rows
    hits = bloom_prefilter(
        add_seeds(doc_windows.select("doc_id", "start", "width", "tokens")),
        items,
        "seed",
    )
    return join_aggregate(hits, items.hint("merge"), "seed").drop("seed")


def _hash_tokens(rule: OverlapRule) -> Sql:
    """Hash the tokens of `text`, padding both ends with nulls so each token has a full context."""
    padding = f"array_repeat(bigint(NULL), {rule.window - 1})"
    hashes = (
        f"transform({extract_words('lower(text)', TOKEN)}, token -> xxhash64(token))"
    )
    return f"concat({padding}, {hashes}, {padding})"


def _generate_seeds(
    texts: DataFrame, rule: OverlapRule, masks: dict[str, Sql]
) -> DataFrame:
    """Emit a `seed` per position (`place`) for each mask that fits and whose predicate holds."""
    padding, seeds = rule.window - 1, []
    for mask_idx, (mask, predicate) in enumerate(masks.items()):
        seed_tokens = ", ".join(
            f"get(tokens, place + {padding + shift})" for shift in _mask_positions(mask)
        )
        is_applicable = f"{predicate} AND place + {len(mask)} <= n_tokens"
        seeds.append(f"if({is_applicable}, xxhash64({mask_idx}, {seed_tokens}), NULL)")
    return (
        texts.selectExpr("*", f"size(tokens) - {2 * padding} AS n_tokens")
        .selectExpr("*", "explode(sequence(0, n_tokens)) AS place")
        .selectExpr("*", f"posexplode(array({', '.join(seeds)})) AS (mask_no, seed)")
        .filter("seed IS NOT NULL")
        .selectExpr(
            "*",
            f"array({', '.join(str(len(mask)) for mask in masks)})[mask_no] AS span",
        )
    )


def _seed_hit_columns(rule: OverlapRule, *extra_cols: str) -> list[Sql]:
    """Return the columns to select for a seed. `context` covers all windows containing `place`."""
    context = f"slice(tokens, place + 1, {2 * rule.window - 1}) AS context"
    return ["seed", "place", "span", context, *extra_cols]


def _expand_seed_windows(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode each hit into the `start` and `tokens` of every `width`-token window around it."""
    padding = rule.window - 1
    window_cols = alias_expressions(
        start=f"place - {padding} + shift", tokens="slice(context, shift + 1, width)"
    )
    return (
        hits.selectExpr(
            "*", f"explode(sequence({padding} - width + span, {padding})) AS shift"
        )
        .filter(_is_unpadded("context"))
        .selectExpr("*", *window_cols)
    )


def _is_unpadded(context: Sql) -> Sql:
    """Check that a window contains no null padding."""
    return f"isnotnull(get({context}, shift)) AND isnotnull(get({context}, shift + width - 1))"
