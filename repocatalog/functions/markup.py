"""HTML parsing: extract the requested elements from each page as nested arrays.

This is the only step that parses HTML. Spark cannot match unbalanced tags, so parsing runs in a
UDF over Arrow batches. It is site-agnostic: downstream Spark expressions interpret the elements.
"""

import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import suppress
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from repocatalog.functions.tags import (
    find_element_ends,
    match_mask,
    find_parents,
    split_tags,
)
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

_MAX_BATCH_PAGES = 512
# A batch is split if its pages, or any one array of extracted text, exceed this size.
_BYTES_AT_A_TIME = 16 << 20

_SELECTOR = re.compile(r"([a-z0-9]*)(?:\.([\w-]+)|\[([a-z-]+)(?:~=(.+))?\])?")
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
# In `<a href=x/>` the slash is part of the attribute value, so the tag is not self-closing.
_SELF_CLOSING_TAG = rf"""^<(?i:{_VOID_TAGS})[\s/>]|(?:^|[\s"'])[^\s"'=]*/>$"""
_ATTRIBUTE = re.compile(
    r"""[\s/]*([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_TEXT_ENTITY = re.compile(r"&#?\w{1,32};?")
# In an attribute `&copy=1` is a query parameter, not an entity with a missing semicolon.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w{1,32};?|\w+;|\w++(?!=))")


class Pick:
    """Specifies which elements to select, in document order, and which fields to extract.

    `selectors` is a space-separated list of alternatives. Each has a tag name, a qualifier
    (`.class`, `[attribute]` or `[attribute~=word]`), or both. `limit` keeps the first N matches, or
    the last N if negative. Each field is `text` (whitespace-normalized; null if blank), `position`
    (increasing in document order), `parent` (the parent's position) or an attribute name. `tidy`
    also normalizes non-blank attribute values. `within` applies nested picks to descendants.

    An unclosed element spans the rest of its page, so materializing the text of all such elements
    takes quadratic space. To limit this, `clip` materializes only the first N characters of each
    text, and four filters drop elements before their text is extracted.

    Applied before `limit`:

    - `having` keeps elements in which each given pick finds at least its limit (minimum one).
    - `beside` keeps elements that share a parent with a match of the given pick.

    Applied after `limit`:

    - `linking` keeps elements whose href contains the given substring.
    - `reading` keeps elements whose text equals a given label, ignoring case and trailing colons.
    """

    def __init__(
        self,
        selectors: str,
        *fields: str,
        limit: int = 0,
        tidy: bool = False,
        clip: int = 0,
        having: Collection["Pick | None"] = (),
        beside: "Pick | None" = None,
        linking: str = "",
        reading: Collection[str] | None = None,
        **within: "Pick",
    ):
        self.selectors = [_parse_selector(selector) for selector in selectors.split()]
        self.facts = fields
        self.limit = limit
        self.tidy = tidy
        self.within = within
        self.having = having
        self.beside = beside
        self.linking = linking
        self.reading = reading
        self.clip = clip


def _parse_selector(selector: str) -> tuple[str, str | None, str | None]:
    """Parse a selector into (tag name, required attribute, required token in its value)."""
    if not (match := _SELECTOR.fullmatch(selector)):
        raise ValueError(f"Unsupported selector: {selector}")
    tag_name, css_class, attribute, token = match.groups()
    return (tag_name, "class", css_class) if css_class else (tag_name, attribute, token)


def extract_elements(html_col: str, picks: Mapping[str, Pick]) -> Column:
    """Parse the nullable column `html_col` into a struct with one array per pick."""

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for start in range(0, len(pages), _MAX_BATCH_PAGES):
                yield from parse_pages(pages.slice(start, _MAX_BATCH_PAGES), picks)

    result_type = from_arrow_type(next(parse_pages(pa.array([""]), picks)).type)
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    return arrow_udf(parse_batches, result_type).asNondeterministic()(html_col)


def parse_pages(pages: pa.Array, picks: Mapping[str, Pick]) -> Iterator[pa.StructArray]:
    """Yield extracted elements in page order, recursively splitting oversized batches."""
    encoded_pages = pages.fill_null("").dictionary_encode()
    with suppress(_BatchTooLargeError):
        yield _ElementIndex(_ensure_valid_utf8(encoded_pages.dictionary)).per_page(
            picks
        ).take(encoded_pages.indices)
        return
    for half in (pages[: len(pages) // 2], pages[len(pages) // 2 :]):
        yield from parse_pages(half, picks)


class _BatchTooLargeError(Exception):
    """Raised when a multi-page batch exceeds the size limit and must be split."""


class _ElementIndex:
    """Index of the elements in a batch of pages, keyed by start tag position.

    Most tags repeat, so they are dictionary-encoded and each distinct tag is inspected once.
    `tags` holds the dictionary and `codes` holds the indices into it.
    """

    def __init__(self, pages: pa.Array):
        self.n_pages = len(pages)
        self._reserve(pages.nbytes)
        all_tags, self.texts, self.roots = split_tags(pages)
        encoded_tags = all_tags.dictionary_encode()
        self.tags = encoded_tags.dictionary
        self.codes = encoded_tags.indices.to_numpy()
        tag_names = pc.extract_regex(self.tags, r"^<?/?(?P<name>[^\s/>]*)").field(
            "name"
        )
        self.names = pc.ascii_lower(tag_names).dictionary_encode()
        self.is_start = match_mask(self.tags, "^<[a-zA-Z]")
        needs_end_tag = self.is_start & ~match_mask(self.tags, _SELF_CLOSING_TAG)
        depth_deltas = needs_end_tag.astype(np.int8) - match_mask(self.tags, "^</")
        name_codes = self.names.indices.to_numpy()
        self.ends = find_element_ends(
            name_codes[self.codes], depth_deltas[self.codes], self.roots
        )
        self.attributes = cache(_parse_attributes)

    def per_page(self, picks: Mapping[str, Pick]) -> pa.StructArray:
        return self._describe(self.roots, Pick("", **picks))

    def _describe(self, elements: np.ndarray, pick: Pick) -> pa.StructArray:
        fields = {field: self._fact(elements, field, pick) for field in pick.facts}
        for name, nested_pick in pick.within.items():
            fields[name] = self._inside(elements, nested_pick)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _reserve(self, n_bytes: int) -> None:
        if n_bytes > _BYTES_AT_A_TIME and self.n_pages > 1:
            raise _BatchTooLargeError

    def _inside(self, containers: np.ndarray, pick: Pick) -> pa.ListArray:
        offsets, elements = self._find(containers, pick)
        return pa.ListArray.from_arrays(offsets, self._describe(elements, pick))

    def _find(
        self, containers: np.ndarray, pick: Pick
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the list offsets and element indices of the pick's matches in each container."""
        selector_mask = np.any(
            [self._fits(*selector) for selector in pick.selectors], axis=0
        )
        matches = np.flatnonzero(selector_mask[self.codes])
        for nested_pick in filter(None, pick.having):
            matches = matches[
                np.diff(self._find(matches, nested_pick)[0])
                >= max(nested_pick.limit, 1)
            ]
        if pick.beside:
            sibling_parents = find_parents(
                self._find(self.roots, pick.beside)[1], self.ends
            )
            matches = matches[
                np.isin(find_parents(matches, self.ends), sibling_parents)
            ]
        starts = matches.searchsorted(containers, "right")
        stops = matches.searchsorted(self.ends[containers])
        if pick.limit > 0:
            stops = np.minimum(stops, starts + pick.limit)
        elif pick.limit < 0:
            starts = np.maximum(starts, stops + pick.limit)
        offsets, indices = _expand_ranges(starts, stops)
        matches = matches[indices]
        keep_mask = np.ones(len(indices), bool)
        if pick.linking:
            codes, inverse = np.unique(self.codes[matches], return_inverse=True)
            hrefs = self._attribute(codes, "href")
            keep_mask &= np.array(
                [pick.linking in (href or "") for href in hrefs], bool
            )[inverse]
        if pick.reading is not None:
            keep_mask &= self._reads(matches, pick.reading)
        return np.append(0, np.cumsum(keep_mask))[offsets], matches[keep_mask]

    def _fits(
        self, tag_name: str, attribute: str | None, token: str | None
    ) -> np.ndarray:
        mask = self.is_start.copy()
        if tag_name:
            mask &= (
                self.names.indices.to_numpy()
                == self.names.dictionary.index(tag_name).as_py()
            )
        if token:
            # Also keep tags containing `&`, since the token may be entity-encoded.
            mask &= match_mask(self.tags, f"{re.escape(token)}|&")
        if attribute:
            values = self._attribute(np.flatnonzero(mask), attribute)
            mask[mask] = [
                v is not None and (not token or token in v.split()) for v in values
            ]
        return mask

    def _fact(self, elements: np.ndarray, field: str, pick: Pick) -> pa.Array:
        if field == "text":
            return self._text(elements, pick.clip)
        if field == "position":
            return pa.array(elements)
        if field == "parent":
            return pa.array(find_parents(elements, self.ends))
        codes, inverse = np.unique(self.codes[elements], return_inverse=True)
        values = pa.array(self._attribute(codes, field), pa.string())
        return (
            pc.coalesce(_clean_texts(values), values) if pick.tidy else values
        ).take(inverse)

    def _attribute(self, codes: np.ndarray, name: str) -> list[str | None]:
        return [
            self.attributes(tag).get(name)
            for tag in self.tags.take(codes).to_numpy(False)
        ]

    def _reads(self, elements: np.ndarray, labels: Collection[str]) -> np.ndarray:
        """Return a mask of the elements whose text matches one of the labels.

        Text that is too long to match any label is never materialized.
        """
        folded_labels = {label.casefold() for label in labels}
        text_nodes, starts, stops = self._pieces(elements)
        lengths = pc.subtract(
            pc.utf8_length(text_nodes), pc.count_substring(text_nodes, ":")
        )
        mask = _joined_lengths(lengths, starts, stops) <= max(
            map(len, folded_labels), default=0
        )
        texts = _join_ranges(text_nodes, starts[mask], stops[mask]).dictionary_encode()
        is_label = [
            text.rstrip(":").casefold() in folded_labels
            for text in texts.dictionary.to_pylist()
        ]
        mask[mask] = np.array(is_label, bool)[texts.indices.to_numpy()]
        return mask

    def _text(self, elements: np.ndarray, clip: int) -> pa.Array:
        text_nodes, starts, stops = self._pieces(elements)
        if clip:
            text_nodes = pc.utf8_slice_codeunits(text_nodes, 0, clip)
            stops = np.minimum(stops, starts + clip // 2 + 1)
        self._reserve(
            _joined_lengths(pc.binary_length(text_nodes), starts, stops).sum()
        )
        texts = pc.if_else(
            stops > starts, _join_ranges(text_nodes, starts, stops), None
        )
        return pc.utf8_slice_codeunits(texts, 0, clip) if clip else texts

    def _pieces(self, elements: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the cleaned text nodes, each stored once, and each element's range within them."""
        ends = self.ends[elements]
        n_tags = len(self.ends) + 1
        open_counts, close_counts = (
            np.bincount(tags, minlength=n_tags) for tags in (elements, ends)
        )
        depth = np.cumsum(open_counts - close_counts)
        text_indices = np.flatnonzero(depth)
        raw_texts = self.texts.take(text_indices).cast(pa.string())
        has_entity = pc.match_substring(raw_texts, "&")
        decoded = [
            _decode_entities(text, _TEXT_ENTITY)
            for text in raw_texts.filter(has_entity).to_pylist()
        ]
        text_nodes = _clean_texts(
            pc.replace_with_mask(raw_texts, has_entity, pa.array(decoded, pa.string()))
        )
        nonblank_indices = text_indices[
            text_nodes.is_valid().to_numpy(zero_copy_only=False)
        ]
        return (
            text_nodes.drop_null(),
            nonblank_indices.searchsorted(elements),
            nonblank_indices.searchsorted(ends),
        )


def _join_ranges(
    text_nodes: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    offsets, indices = _expand_ranges(starts, stops)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, text_nodes.take(indices)), " "
    )


def _joined_lengths(
    lengths: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefix_sums = np.append(0, np.cumsum(lengths.to_numpy() + 1))
    return prefix_sums[stops] - prefix_sums[starts] - 1


def _ensure_valid_utf8(pages: pa.Array) -> pa.Array:
    try:
        pages.validate(full=True)
        return pages
    except pa.ArrowInvalid:
        raw_pages = pages.cast(pa.binary()).to_pylist()
        return pa.array([page.decode(errors="replace") for page in raw_pages])


def _clean_texts(texts: pa.Array) -> pa.Array:
    normalized = pc.binary_join(
        pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts)), " "
    )
    return pc.if_else(pc.equal(normalized, ""), None, normalized)


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand `[start, stop)` ranges into list offsets and a flat array of indices."""
    sizes = np.maximum(stops - starts, 0)
    offsets = np.append(0, np.cumsum(sizes))
    return offsets, np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _parse_attributes(tag: str) -> dict[str, str]:
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(tag[1:-1])[
        1:
    ]:
        value = double_quoted or single_quoted or unquoted
        attributes[name.lower()] = (
            _decode_entities(value, _ATTRIBUTE_ENTITY) if "&" in value else value
        )
    return attributes


def _decode_entities(text: str, entity_pattern: re.Pattern) -> str:
    return entity_pattern.sub(lambda match: unescape(match[0]), text)
