"""Token alignment between two tokenizers, used to learn a mapping between their ids.

A text is split into groups at the byte offsets where both tokenizers end a token. Every A token is
linked to every B token in its group, and an id pair is counted once per document that links it.

Documents are deduplicated by full text, with partial counts computed before the shuffle, so each
distinct text is encoded and aligned once. Its pairs are weighted by its number of copies, and its
metrics are joined back to the documents on the text's SHA-256.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from repocatalog.functions.sql import Sql, columns, alias_expressions
from repocatalog.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    find_runs,
)
from repocatalog.llm.tokenizer_pair import TokenizerPair
from repocatalog.operators.balance import join_aggregate, spread
from repocatalog.runtime.scratch import Checkpoint, checkpoint, stage
from repocatalog.runtime.session import broadcast_value, register_module_by_value

register_module_by_value(__name__)

MAX_BROADCAST_PAIRS = 1_000_000
GROUP_COLUMNS = ("groups", "group_ends")

# A `pair` packs two ids into one integer: A in the high bits and B in the low bits.
_ID_BITS = 21
_TEXT_EXPR = "coalesce(try_validate_utf8(text), '') AS text"
_TEXT_KEY_EXPR = "unhex(sha2(text, 256)) AS text_key"
_ALIGNED_SCHEMA = (
    "text_key binary, n_copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups string,"
    " group_ends array<int>, pairs array<bigint>, pair_links array<bigint>"
)


@dataclass(frozen=True)
class Alignment:
    """The result of aligning two tokenizers on a corpus.

    `pairs` has each linked `a_id` and `b_id`, their document frequency `n_documents`, and `is_best`,
    which flags the most frequent pair for each A id, including ties.

    `documents` has one row per input row: `doc_id`, token counts `n_a` and `n_b`, `n_groups`,
    `n_links`, `n_best` (links from best pairs), `count_sum` (`n_documents` summed over its links),
    and the requested details. These default to `groups`, the token ids of each group formatted as
    `a1,a2|b1;a3|b2,b3`, and `group_ends`, the UTF-8 byte offsets at which the groups end.
    """

    pairs: DataFrame
    documents: DataFrame


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    details: Sequence[Sql] = GROUP_COLUMNS,
) -> Alignment:
    """Align a byte-level `tokenizers` file (A) with a SentencePiece model (B) on whole texts.

    The group columns are several times larger than the text. `details` lists the expressions over
    them to keep; each is evaluated once per distinct text, before results are stored or shuffled.

    The files are only needed on the driver. A text has no tokens, zero counts and an empty digest if
    it is null, empty or invalid UTF-8, or if a tokenizer changes its bytes. Very long texts are not
    truncated, and the links of a long group are counted without being materialized. Duplicate rows
    and rows with a null id are treated as ordinary documents. Other columns are ignored, and empty
    input produces empty output. `max_broadcast_pairs` affects only the query plan.
    """
    definitions = (
        Path(byte_level_path).read_text("utf-8"),
        Path(sentencepiece_path).read_bytes(),
    )
    tokenizers = broadcast_value(docs.sparkSession, TokenizerPair(*definitions))

    texts = docs.selectExpr("doc_id", _TEXT_EXPR)
    distinct_texts = (
        spread(texts, "text").groupBy("text").agg(*columns(n_copies="count(*)"))
    )
    raw_alignments = distinct_texts.selectExpr(
        _TEXT_KEY_EXPR, "n_copies", "text"
    ).mapInArrow(
        lambda batches: _align_batches(batches, tokenizers.value), _ALIGNED_SCHEMA
    )
    details_expr = f"struct({', '.join(['n_groups', *details])}) AS details"
    alignments = stage(
        raw_alignments.selectExpr("*", details_expr).drop(*GROUP_COLUMNS), "alignments"
    )
    pair_counts = _count_pairs(alignments)
    link_totals = (
        _join_pair_counts(alignments, pair_counts, max_broadcast_pairs)
        .groupBy("text_key")
        .agg(
            *columns(
                n_links="sum(n_links)",
                n_best="sum(if(is_best, n_links, 0))",
                count_sum="sum(n_links * n_documents)",
            )
        )
    )
    metrics = alignments.drop("pairs", "pair_links").join(
        link_totals.hint("merge"), "text_key", "left"
    )
    doc_keys = texts.selectExpr("doc_id", _TEXT_KEY_EXPR)
    documents = join_aggregate(doc_keys, metrics.hint("merge"), "text_key")
    return Alignment(
        pairs=pair_counts.rows.selectExpr(
            "a_id", f"pair & {(1 << _ID_BITS) - 1} AS b_id", "n_documents", "is_best"
        ),
        documents=documents.selectExpr(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            *(f"coalesce({name}, 0) AS {name}" for name in link_totals.columns[1:]),
            "details.* EXCEPT (n_groups)",
        ),
    )


def explode_groups(documents: DataFrame) -> DataFrame:
    """Explode an alignment's `documents` into one row per group. Requires the default details.

    Each row has `doc_id`, a zero-based `group_no`, `a_ids`, `b_ids`, and the byte range from `start`
    to `end` (exclusive) that both decode to. The first group also includes the prefix space, and
    may contain nothing else. Documents without tokens produce no rows.
    """

    def build_ids_expr(side: int) -> Sql:
        return f"CAST(split(split_part(written, '|', {side}), ',') AS array<int>)"

    starts_expr = "slice(array_prepend(group_ends, 0), 1, size(group_ends))"
    array_exprs = alias_expressions(
        written="split(groups, ';')", start=starts_expr, end="group_ends"
    )
    return (
        documents.filter("groups != ''")
        .selectExpr("doc_id", *array_exprs)
        .selectExpr(
            "doc_id",
            "posexplode(arrays_zip(written, start, `end`)) AS (group_no, part)",
        )
        .select("doc_id", "group_no", "part.*")
        .selectExpr(
            "* EXCEPT (written)",
            *alias_expressions(a_ids=build_ids_expr(1), b_ids=build_ids_expr(2)),
        )
    )


def _count_pairs(alignments: DataFrame) -> Checkpoint:
    """Count documents per pair and flag the best. B's vocabulary size bounds each window partition."""
    text_pairs = alignments.selectExpr("explode(pairs) AS pair", "n_copies")
    pair_counts = text_pairs.groupBy("pair").agg(*columns(n_documents="sum(n_copies)"))
    ranked = pair_counts.selectExpr(
        "*", f"shiftright(pair, {_ID_BITS}) AS a_id"
    ).selectExpr(
        "*", "n_documents = max(n_documents) OVER (PARTITION BY a_id) AS is_best"
    )
    return checkpoint(ranked, total="sum(n_documents)")


def _join_pair_counts(
    alignments: DataFrame, pair_counts: Checkpoint, max_broadcast_pairs: int
) -> DataFrame:
    """Return each text's pairs with their per-text `n_links`, `n_documents` and `is_best`.

    Fewer than n pairs can each exceed 1/n of the total count. Those are broadcast, so only the links
    of rare pairs, which cannot be hot keys, are shuffled.
    """
    links = alignments.selectExpr(
        "text_key", "pair_links", "posexplode(pairs) AS (place, pair)"
    )
    links = links.selectExpr("text_key", "pair", "pair_links[place] AS n_links")
    pairs = pair_counts.rows.drop("a_id")
    if pair_counts.n_rows <= max_broadcast_pairs:
        return links.join(broadcast(pairs), "pair")
    is_hot = col("n_documents") > pair_counts.measures["total"] // max_broadcast_pairs
    hot_pairs = broadcast(pairs.filter(is_hot))
    rare_pairs = pairs.filter(~is_hot).hint("merge")
    rare_links = links.join(hot_pairs, "pair", "left_anti").join(rare_pairs, "pair")
    return links.join(hot_pairs, "pair").unionByName(rare_links)


class _Side:
    """One tokenizer's tokens for a batch, with `ends` as byte offsets into the concatenated texts."""

    def __init__(self, ids: pa.ListArray, token_sizes: np.ndarray):
        self.ids = ids.flatten().to_numpy()
        self.n_tokens = ids.value_lengths().to_numpy().astype(np.int64)
        self.ends = np.cumsum(token_sizes[self.ids], dtype=np.int64)

    def cut_with(self, other: "_Side") -> None:
        """Split at boundaries shared with `other`, setting `group` ids and token offsets `bounds`."""
        self.closes_group = np.isin(self.ends, other.ends, kind="table")
        self.bounds = np.append(0, np.flatnonzero(self.closes_group) + 1)
        self.group = np.cumsum(self.closes_group) - self.closes_group

    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, token id and count for each distinct id in each group."""
        packed_keys, counts = np.unique(
            (self.group << _ID_BITS) | self.ids, return_counts=True
        )
        return packed_keys >> _ID_BITS, packed_keys & ((1 << _ID_BITS) - 1), counts


def _align_batches(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[pa.RecordBatch]:
    vocab_size = max(map(len, tokenizers.token_sizes))
    if vocab_size >> _ID_BITS:
        raise ValueError(f"Token ids must fit {_ID_BITS} bits.")
    labels = pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(vocab_size)
            for delimiter in (",", "|", ";", "")
        ]
    )
    for batch, *ids in tokenizers.encode(batches):
        a, b = map(_Side, ids, tokenizers.token_sizes)
        a.cut_with(b)
        b.cut_with(a)
        n_groups = np.diff(a.bounds.searchsorted(lengths_to_offsets(a.n_tokens)))
        pairs, pair_links = _count_links(a, b, n_groups)
        yield pa.record_batch(
            {
                "text_key": batch["text_key"],
                "n_copies": batch["n_copies"],
                "n_a": a.n_tokens,
                "n_b": b.n_tokens,
                "n_groups": n_groups,
                "groups": _format_groups(a, b, labels),
                "group_ends": _group_end_offsets(a, n_groups),
                "pairs": pairs,
                "pair_links": pair_links,
            }
        )


def _count_links(
    a: _Side, b: _Side, n_groups: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's distinct pairs and their link counts."""
    (a_group, a_ids, a_counts), (b_group, b_ids, b_counts) = a.members(), b.members()
    b_sizes = np.bincount(b_group)
    a_indices = lengths_to_segment_ids(b_sizes[a_group])
    b_indices = expand_ranges(lengths_to_offsets(b_sizes)[a_group], b_sizes[a_group])
    packed_keys = (
        ((lengths_to_segment_ids(n_groups)[a_group] << _ID_BITS) | a_ids) << _ID_BITS
    )[a_indices] | b_ids[b_indices]
    order = np.argsort(packed_keys)
    starts, _ = find_runs(packed_keys := packed_keys[order])
    n_links = np.add.reduceat(
        (a_counts[a_indices] * b_counts[b_indices])[order], starts
    )
    text_ids, pairs = np.divmod(packed_keys[starts], 1 << 2 * _ID_BITS)
    offsets = text_ids.searchsorted(np.arange(len(n_groups) + 1))
    return pa.ListArray.from_arrays(offsets, pairs), pa.ListArray.from_arrays(
        offsets, n_links
    )


def _format_groups(a: _Side, b: _Side, labels: pa.Array) -> pa.StringArray:
    """Serialize groups. `labels` has four entries per id: mid-list, end of A, end of B, end of text."""
    is_text_end = np.zeros(len(b.ids), bool)
    is_text_end[np.cumsum(b.n_tokens)[b.n_tokens > 0] - 1] = True
    label_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
    label_indices[np.arange(len(a.ids)) + b.bounds[a.group]] = (
        4 * a.ids + a.closes_group
    )
    b_delimiters = 2 * b.closes_group + is_text_end
    label_indices[np.arange(len(b.ids)) + a.bounds[b.group + 1]] = (
        4 * b.ids + b_delimiters
    )
    _, offsets, data_buffer = labels.take(label_indices).buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        lengths_to_offsets(a.n_tokens + b.n_tokens)
    ]
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), data_buffer
    )


def _group_end_offsets(side: _Side, n_groups: np.ndarray) -> pa.ListArray:
    """Return each group's end byte offset within its text, excluding the prefix space."""
    ends = side.ends[side.closes_group]
    offsets = lengths_to_offsets(n_groups)
    text_starts = np.append(0, ends)[offsets[:-1]] + 1
    relative_ends = ends - np.repeat(text_starts, n_groups)
    return pa.ListArray.from_arrays(offsets, relative_ends.astype(np.int32))
