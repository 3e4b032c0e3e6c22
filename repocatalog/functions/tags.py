"""Tokenize a batch of HTML pages into tags and text, and match start tags with end tags.

Nesting follows the markup literally: no element is implied or closed by a start tag, and an end tag
closes everything up to the nearest matching open tag. The contents of comments, scripts and styles
are ignored. Common cases are vectorized; only irregular markup falls back to Python loops.
"""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

# Tags guaranteed to end at the first `>`, and tags whose contents must be skipped.
_PLAIN_TAG = r"""^<(?:\?|[/!]?[a-zA-Z][^=]*(?:="[^"]*"[^=]*)*)>$"""
_SCRIPT_OR_STYLE_TAG = r"^<(?i:script|style)"

# Matches any markup without backtracking. A tag truncated by the end of the page is dropped.
_TAG_REST = rb"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+"""
_MARKUP = re.compile(
    rb"""<(?: (script|style)(?=[\s/>]) %b (?<!/)> .*? (?:</\1\s*>|\Z)
            | (?P<tag> /?[a-z] %b >)
            | [a-z].*
            | !-- .*? (?:-->|\Z)
            | [!?/][^>]*+>? )""" % (_TAG_REST, _TAG_REST),
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


def split_tags(pages: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return all tags in order, the text after each tag, and the start index of each page.

    Each page starts with a placeholder root tag. Comments, scripts and styles become empty strings.
    """
    page_bytes = [b"<?>" + page for page in pages.cast(pa.large_binary()).to_pylist()]
    data = b"".join(page_bytes)
    page_offsets = np.cumsum([0, *map(len, page_bytes)])

    # Fast path: assume every `<` starts a tag that ends at the next `>`.
    buffer = np.frombuffer(data + b"<>", np.uint8)
    lt_offsets = np.flatnonzero(buffer == ord("<"))
    gt_offsets = np.flatnonzero(buffer == ord(">"))
    starts = lt_offsets[:-1]
    stops = np.minimum(
        gt_offsets[np.searchsorted(gt_offsets, starts)] + 1, lt_offsets[1:]
    )

    # Slow path: reparse ambiguous candidates with the full regex. A match may consume later ones.
    candidates = _split_at_spans(data, starts, stops)[0].dictionary_encode()
    is_plain = match_mask(candidates.dictionary, _PLAIN_TAG) & ~match_mask(
        candidates.dictionary, _SCRIPT_OR_STYLE_TAG
    )
    is_tag = is_plain[candidates.indices.to_numpy()]
    is_markup = np.ones(len(starts), bool)
    for i in np.flatnonzero(~is_tag):
        page_end = page_offsets[page_offsets.searchsorted(starts[i], "right")]
        if is_markup[i] and (match := _MARKUP.match(data, starts[i], page_end)):
            stops[i], is_tag[i] = match.end(), bool(match["tag"])
            is_markup[i + 1 : starts.searchsorted(match.end())] = False
        else:
            is_markup[i] = False

    starts = starts[is_markup]
    stops = stops[is_markup]
    is_tag = is_tag[is_markup]
    tags, texts = _split_at_spans(data, starts, stops)
    return pc.if_else(is_tag, tags, ""), texts, starts.searchsorted(page_offsets[:-1])


def match_mask(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for the regex."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _split_at_spans(
    data: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Split the data into the given spans and the text between each span and the next."""
    offsets = np.append(np.column_stack([starts, stops]), len(data))
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
    return segments[0::2], segments[1::2]


def find_element_ends(
    name_codes: np.ndarray, depth_deltas: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Return the end tag index for each tag that starts an element or a page.

    `name_codes` holds the dictionary-encoded tag names. `depth_deltas` is 1 for a start tag, -1 for
    an end tag and 0 for any other tag, which ends at its own index.
    """
    ends = np.arange(len(name_codes))
    is_root = np.zeros(len(name_codes), bool)
    ends[roots], is_root[roots] = np.append(roots, len(name_codes))[1:], True

    # Fast path: remove adjacent start/end pairs until a pass matches too few to be worthwhile.
    unmatched = np.flatnonzero((depth_deltas != 0) | is_root)
    while len(unmatched):
        current_tags = unmatched[:-1]
        next_tags = unmatched[1:]
        is_start_end_pair = (depth_deltas[current_tags] == 1) & (
            depth_deltas[next_tags] == -1
        )
        pairs = np.flatnonzero(
            is_start_end_pair & (name_codes[current_tags] == name_codes[next_tags])
        )
        ends[current_tags[pairs]] = next_tags[pairs]
        unmatched = np.delete(unmatched, np.append(pairs, pairs + 1))
        if 32 * len(pairs) < len(unmatched):
            break

    # Use a stack for unbalanced or deeply nested tags. A delta of 0 now marks the start of a page.
    for i, name_code, delta in zip(
        unmatched.tolist(),
        name_codes[unmatched].tolist(),
        depth_deltas[unmatched].tolist(),
    ):
        if delta == 0:
            page_end = ends[i]
            stack = []
            open_tags = defaultdict(list)
        elif delta == 1:
            ends[i] = page_end
            stack.append(name_code)
            open_tags[name_code].append(i)
        elif n_open := len(open_tags[name_code]):
            while len(open_tags[name_code]) == n_open:
                ends[open_tags[stack.pop()].pop()] = i
    return ends


def find_parents(elements: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent, the nearest preceding container one level up."""
    n_tags = len(ends)
    containers = np.flatnonzero(ends > np.arange(n_tags))
    sorted_ends = np.sort(ends[containers])

    def depth_sort_keys(tags: np.ndarray) -> np.ndarray:
        depths = containers.searchsorted(tags) - sorted_ends.searchsorted(tags, "right")
        return depths * n_tags + tags

    sorted_keys = np.sort(depth_sort_keys(containers))
    return (
        sorted_keys[sorted_keys.searchsorted(depth_sort_keys(elements) - n_tags) - 1]
        % n_tags
    )
