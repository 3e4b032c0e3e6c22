"""Split web pages into blocks of visible text, annotated with their position in the page layout."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, pairwise
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa

from repocatalog.functions.tags import split_tags
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

# `slot` hashes the element path, so it is the same for the same position in a site's template. A
# block's container (its article, if it has one) spans the block indices [`first`, `end`).
BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "slot": pa.int64(),
        "first": pa.int32(),
        "end": pa.int32(),
        "is_title": pa.bool_(),
        "is_declared": pa.bool_(),
        "is_marked": pa.bool_(),
    }
)

# HTML tags by category, and the role and class keywords that indicate boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist iframe noscript object select svg template textarea title video".split()
)
_PARAGRAPH_TAGS = set("p h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = set("dd dt li td th".split())
_BODY_TEXT_TAGS = (
    _PARAGRAPH_TAGS
    | _ITEM_TAGS
    | set(
        "blockquote br caption dl figcaption figure hgroup hr ol pre table tbody tfoot thead tr ul".split()
    )
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav search".split())
_BLOCK_TAGS = (
    _BODY_TEXT_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "address article center details div fieldset header legend main section summary".split()
    )
)
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

_TAG_NAME = re.compile(r"</?([^\s/>]+)")
_ATTRIBUTE = re.compile(r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_CLASS_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ENTITY = re.compile(r"&#?\w{1,32};?")


class _Tag(NamedTuple):
    name: str
    is_end: bool = False
    is_void: bool = False
    is_unseen: bool = False
    is_marked: bool = False
    is_header: bool = False
    declares: str = ""
    label: bytes = b""


@dataclass(slots=True)
class _Element:
    name: str
    first: int = 0
    end: int = 0
    slot: int = 0
    container: "_Element | None" = None
    declared: str = ""
    is_unseen: bool = False


def extract_page_blocks(pages: pa.Array) -> Iterator[list[dict]]:
    """Yield each page's `BLOCK_TYPE` records, with entities decoded and whitespace collapsed.

    `is_declared` is set for blocks inside `article` or `main`. `is_marked` flags boilerplate: link
    lists and blocks whose markup identifies them as a menu, ad, comment or similar.
    """
    tags, texts, page_starts = split_tags(pages.fill_null(""))
    encoded = tags.dictionary_encode()
    parsed_tags = [
        tag and _parse_tag(tag) for tag in encoded.dictionary.to_numpy(False)
    ]
    tags = [parsed_tags[code] for code in encoded.indices.to_numpy().tolist()]
    texts = texts.to_numpy(False)
    for start, end in pairwise([*page_starts.tolist(), len(tags)]):
        yield _PageParser().read(zip(tags[start:end], texts[start:end]))


def _parse_tag(tag: str) -> _Tag:
    name_match = _TAG_NAME.match(tag)
    name = name_match[1].lower()
    if tag.startswith("</"):
        return _Tag(name, is_end=True)
    attribute_matches = _ATTRIBUTE.findall(tag, name_match.end())
    attributes = {key.lower(): "".join(values) for key, *values in attribute_matches}
    identifiers = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    words = {word.lower() for word in _CLASS_WORD.findall(identifiers)}
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    base_tag = _Tag(
        name,
        False,
        name in _VOID_TAGS or tag.endswith("/>"),
        is_hidden or name in _HIDDEN_TAGS,
    )
    if name not in _BLOCK_TAGS:
        return base_tag
    identifier = re.sub(r"\d", "", (identifiers.split() or [""])[0])
    is_main = "main" in (name, attributes.get("role"))
    content_role = "article" if name == "article" else "main" if is_main else ""
    # Ignore an article's additional classes, which usually name its topics.
    keywords = {identifier.lower().strip("-_")} if content_role else words
    return base_tag._replace(
        is_marked=name in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_BOILERPLATE_WORDS),
        is_header="header" in (name, *keywords) and words.isdisjoint(_ARTICLE_WORDS),
        declares=content_role,
        label=(
            f"<{name} {identifier}".encode()
            if identifier or name not in _BODY_TEXT_TAGS
            else b""
        ),
    )


class _PageParser:
    """A lenient HTML parser that collects the text blocks of one page.

    An end tag closes every element up to its matching start tag. A block-level tag implicitly
    closes an open paragraph, and a list item or table cell closes the previous one.
    """

    def __init__(self):
        root = _Element("")
        root.container = root
        self.path, self.n_open = [root], Counter()
        self.blocks = []
        self.containers = []
        self.marked = []
        # Current block state: text fragments, link text lengths and the last link's start index.
        self.pieces = []
        self.linked = []
        self.link_start = 0

    def read(self, tags_and_texts: Iterable[tuple[_Tag | str, str]]) -> list[dict]:
        for tag, text in tags_and_texts:
            if tag:
                if tag.name in _BLOCK_TAGS and not (
                    self.path[-1].is_unseen or tag.is_unseen
                ):
                    self._end_block()
                if tag.is_end:
                    self._close(tag.name)
                elif not tag.is_void:
                    self._open(tag)
            if text and not self.path[-1].is_unseen:
                self.pieces.append(
                    _ENTITY.sub(_decode_entity, text) if "&" in text else text
                )
        self._end_block()
        for element in self.path:
            element.end = len(self.blocks)
        for block, container, depth in zip(
            self.blocks, self.containers, self._marked_depths()
        ):
            block["first"], block["end"] = container.first, container.end
            block["is_marked"] |= depth > 0
        return self.blocks

    def _open(self, tag: _Tag) -> None:
        if tag.name in _BLOCK_TAGS and not self.path[-1].is_unseen:
            self._close("p")
        if tag.name in _ITEM_TAGS and self.path[-1].name in _ITEM_TAGS:
            self._close(self.path[-1].name)
        if tag.name == "a":
            self.link_start = len(self.pieces)
        parent = self.path[-1]
        element = _Element(
            tag.name,
            first=len(self.blocks),
            slot=crc32(tag.label, parent.slot),
            declared=tag.declares or parent.declared,
            is_unseen=parent.is_unseen
            or (tag.is_unseen and tag.name not in ("html", "body")),
        )
        is_container = tag.declares or (tag.label and parent.declared != "article")
        element.container = element if is_container else parent.container
        if tag.is_marked or (tag.is_header and not parent.declared):
            self.marked.append(element)
        self.path.append(element)
        self.n_open[tag.name] += 1

    def _close(self, name: str) -> None:
        n_open_before = self.n_open[name]
        while n_open_before and self.n_open[name] == n_open_before:
            if self.path[-1].name in _BLOCK_TAGS and not self.path[-1].is_unseen:
                self._end_block()
            element = self.path.pop()
            element.end = len(self.blocks)
            if name == element.name == "a":
                self.linked.append(sum(map(len, self.pieces[self.link_start :])))
                self.link_start = len(self.pieces)
            self.n_open[element.name] -= 1

    def _end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            is_link_list = 5 * sum(self.linked) > 3 * len(text) and (
                len(self.linked) > 2
                or not any(self.n_open[name] for name in _PARAGRAPH_TAGS)
            )
            self.containers.append(self.path[-1].container)
            self.blocks.append(
                {
                    "text": text,
                    "slot": self.path[-1].slot,
                    "is_title": self.n_open["h1"] > 0,
                    "is_declared": bool(self.path[-1].declared),
                    "is_marked": is_link_list,
                }
            )
        self.pieces, self.linked, self.link_start = [], [], 0

    def _marked_depths(self) -> Iterator[int]:
        """Count the boilerplate elements enclosing each block.

        An element containing the title and most of the text is a page wrapper and is not counted.
        """
        cum_chars = [0, *accumulate(len(block["text"]) for block in self.blocks)]
        cum_titles = [0, *accumulate(block["is_title"] for block in self.blocks)]
        depth_deltas = [0] * len(cum_chars)
        for element in self.marked:
            has_most_text = (
                2 * (cum_chars[element.end] - cum_chars[element.first]) > cum_chars[-1]
            )
            if not (
                has_most_text and cum_titles[element.end] > cum_titles[element.first]
            ):
                depth_deltas[element.first] += 1
                depth_deltas[element.end] -= 1
        return accumulate(depth_deltas)


def _decode_entity(entity: re.Match) -> str:
    return unescape(entity[0])
