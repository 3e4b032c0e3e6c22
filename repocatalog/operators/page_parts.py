"""Extraction definitions for result pages and item pages.

A `PagePart` declares the HTML elements it needs and the expression that reads them from the `page`
struct. `extract_parts` evaluates any number of parts in a single pass over the HTML.
"""

from collections.abc import Collection
from copy import copy
from typing import NamedTuple

from pyspark.sql import DataFrame

from repocatalog.functions import urls
from repocatalog.functions.markup import Pick, extract_elements
from repocatalog.functions.sql import Sql, array_of, let, alias_expressions, struct
from repocatalog.functions.text import first_value, parse_date
from repocatalog.operators.balance import spread
from repocatalog.operators.captures import deduplicate_captures
from repocatalog.site_profile import Site

# The labels to extract pairs for, matched case-insensitively. None selects all labels.
Wanted = Collection[str] | None


class PagePart(NamedTuple):
    """The elements to select from a page and the SQL expression that derives a value from them."""

    picks: dict[str, Pick]
    value: Sql


def extract_parts(pages: DataFrame, **parts: PagePart) -> DataFrame:
    """Add one column per part to a DataFrame of pages."""
    picks = {name: pick for part in parts.values() for name, pick in part.picks.items()}
    part_exprs = {name: part.value for name, part in parts.items()}
    parsed = pages.withColumn("page", extract_elements("html", picks))
    return parsed.selectExpr("* EXCEPT (page)", *alias_expressions(**part_exprs))


def extract_parts_per_capture(
    captures: DataFrame, *keep_cols: str, **parts: PagePart
) -> DataFrame:
    """Return one row per deduplicated capture, with its `page_id`, `keep_cols` and the parts."""
    pages = extract_parts(spread(captures, "page_id"), **parts)
    return deduplicate_captures(pages.select("page_id", *keep_cols, *parts))


def hrefs() -> PagePart:
    """Extract the raw href of every link."""
    return PagePart({"targets": Pick("a[href]", "href")}, "page.targets.href")


def next_url(site: Site) -> PagePart:
    """Extract the URL of the next result page. Link text takes precedence over `rel`."""
    # One character more than the longest label is enough to rule out a match.
    max_chars = max(map(len, site.wording.next_link_texts), default=0) + 1
    picks = {
        "links": Pick("a[href]", "text", "href", clip=max_chars),
        "related": Pick("a[rel]", "rel", "href"),
    }
    has_next_text = (
        f"array_contains({array_of(site.wording.next_link_texts)}, lower(a.text))"
    )
    by_text = first_value(f"filter(page.links, a -> {has_next_text}).href")
    by_rel = first_value("filter(page.related, a -> contains(a.rel, 'next')).href")
    href = f"coalesce({by_text}, nullif({by_rel}, ''))"
    return PagePart(picks, let("href", href, urls.resolve_url("href", site)))


def _pick_result_rows(*properties: str, **within: Pick) -> Pick:
    """Select table rows that have at least three cells and whose first link points to a handle."""
    conditions = (Pick("th td", limit=3), Pick("a[href]", limit=1, linking="/handle/"))
    return Pick("tr", *properties, having=conditions, **within)


def n_results() -> PagePart:
    """Count the `result_rows` without extracting any text."""
    return PagePart(
        {"counted": _pick_result_rows("position")}, "bigint(size(page.counted))"
    )


def result_ids(site: Site) -> PagePart:
    """Extract the nullable `id` of each of the `result_rows` without extracting any text."""
    picks = {"linked": _pick_result_rows(links=Pick("a[href]", "href", limit=1))}
    item_url = urls.resolve_url("tr.links[0].href", site)
    item_id = let("address", item_url, urls.listed_item_id("address"))
    return PagePart(picks, f"transform(page.linked, tr -> {item_id})")


def result_rows(site: Site) -> PagePart:
    """Extract the listed theses as typed structs, skipping text extraction for other table rows."""
    cells = Pick("th td", "text", limit=3)
    links = Pick("a[href]", "text", "href", limit=1)
    picks = {"listed": _pick_result_rows(cells=cells, links=links)}
    results = f"transform(page.listed, tr -> {struct(cells='tr.cells.text', link='tr.links[0]')})"
    listing = struct(
        id=urls.listed_item_id("address"),
        date_text="result.cells[0]",
        date_accepted=parse_date("result.cells[0]"),
        title="result.link.text",
        authors="result.cells[2]",
        item_url="address",
    )
    typed_row = let("address", urls.resolve_url("result.link.href", site), listing)
    return PagePart(picks, f"transform({results}, result -> {typed_row})")


def _build_label_value_pairs(source: int, candidates: Sql) -> Sql:
    """Build pairs from arrays starting with a label and a value, trimming trailing label colons."""
    is_complete = "get(texts, 0) IS NOT NULL AND get(texts, 1) IS NOT NULL"
    pair = struct(
        source=str(source), label="trim(TRAILING ':' FROM texts[0])", value="texts[1]"
    )
    return f"transform(filter({candidates}, texts -> {is_complete}), texts -> {pair})"


def _pick_label(selectors: str, labels: Wanted, limit: int = 1) -> Pick | None:
    return None if labels is None else Pick(selectors, limit=limit, reading=labels)


def table_pairs(labels: Wanted = None) -> PagePart:
    """Extract pairs from the first two cells of every table row (source 0)."""
    rows = Pick(
        "tr",
        having=[_pick_label("th td", labels)],
        cells=Pick("th td", "text", limit=2),
    )
    return PagePart(
        {"rows": rows},
        _build_label_value_pairs(0, "transform(page.rows, tr -> tr.cells.text)"),
    )


def definition_pairs(labels: Wanted = None) -> PagePart:
    """Pair every `dt` with its next `dd` sibling (source 1)."""
    properties = ("parent", "position", "text")
    picks = {
        "terms": Pick("dt", *properties, reading=labels),
        "definitions": Pick(
            "dd", *properties, beside=_pick_label("dt", labels, limit=0)
        ),
    }
    # Once siblings are sorted together, the number of definitions preceding a term is the index of
    # its next definition. This needs only a sort, whereas a search per term would be quadratic.
    siblings = """sort_array(concat(
        transform(page.terms, dt -> struct(dt AS element, true AS is_term)),
        transform(page.definitions, dd -> struct(dd AS element, false AS is_term))))"""
    ranked = f"if(sibling.is_term, {struct(dt='sibling.element', rank='rank')}, NULL)"
    terms = f"array_compact(transform({siblings}, (sibling, rank) -> {ranked}))"
    texts = let(
        "dd",
        "get(definitions, term.rank - terms_before)",
        "array(term.dt.text, if(dd.parent = term.dt.parent, dd.text, NULL))",
    )
    matched = struct(position="term.dt.position", texts=texts)
    candidates = let(
        "definitions",
        "sort_array(page.definitions)",
        f"sort_array(transform({terms}, (term, terms_before) -> {matched})).texts",
    )
    return PagePart(picks, _build_label_value_pairs(1, candidates))


def meta_pairs() -> PagePart:
    """Pair every `meta` tag's name or property with its content, even if blank (source 2)."""
    picks = {"metas": Pick("meta", "name", "property", "content", tidy=True)}
    label = "if(meta.name != '', meta.name, meta.property)"
    valid_tags = f"filter(page.metas, meta -> {label} != '' AND meta.content != '')"
    pair = struct(source="2", label=label, value="meta.content")
    return PagePart(picks, f"transform({valid_tags}, meta -> {pair})")


def attribute_pairs(site: Site, labels: Wanted = None) -> PagePart:
    """Pair each field block's label with each list item, or else its full content (source 3)."""
    blocks = Pick(
        site.layout.field_block,
        having=[_pick_label(site.layout.field_label, labels)],
        labels=Pick(site.layout.field_label, "text", limit=1),
        bodies=Pick(
            site.layout.field_content, "text", limit=1, items=Pick("li", "text")
        ),
    )
    label = first_value("block.labels")
    body = first_value("block.bodies")
    values = f"if(size({body}.items) > 0, {body}.items.text, array({body}.text))"
    block_pairs = f"transform({values}, shown -> array({label}.text, shown))"
    candidates = f"flatten(transform(page.blocks, block -> {block_pairs}))"
    return PagePart({"blocks": blocks}, _build_label_value_pairs(3, candidates))


def pairs(site: Site, labels: Wanted = None) -> PagePart:
    """Extract every `(source, label, value)` of an item page, by source and then document order.

    Pairs whose label is not in `labels` may be skipped, in which case their values are never
    extracted.
    """
    sources = (
        table_pairs(labels),
        definition_pairs(labels),
        meta_pairs(),
        attribute_pairs(site, labels),
    )
    picks = {name: pick for source in sources for name, pick in source.picks.items()}
    return PagePart(picks, f"concat({', '.join(source.value for source in sources)})")


def has_pairs(site: Site) -> PagePart:
    """Check whether a page has any `pairs`, extracting only the first character of each text."""

    def truncate_text(pick: Pick) -> Pick:
        clone = copy(pick)
        clone.clip, clone.within = 1, {
            name: truncate_text(child) for name, child in pick.within.items()
        }
        return clone

    all_pairs = pairs(site)
    page = struct(**{name: f"page.brief_{name}" for name in all_pairs.picks})
    picks = {
        f"brief_{name}": truncate_text(pick) for name, pick in all_pairs.picks.items()
    }
    return PagePart(picks, let("page", page, f"size({all_pairs.value}) > 0"))


def _flatten_distinct(arrays: Sql) -> Sql:
    """Flatten and deduplicate elements of possibly nested containers. Each needs a `position`."""
    return f"if(size({arrays}) = 1, {arrays}[0], array_distinct(flatten({arrays})))"


def trail(site: Site) -> PagePart:
    """Extract the text of each breadcrumb link, skipping blanks."""
    picks = {"trails": Pick(site.layout.trail, links=Pick("a", "position", "text"))}
    return PagePart(
        picks, f"array_compact({_flatten_distinct('page.trails.links')}.text)"
    )


def files(site: Site) -> PagePart:
    """Extract `(label, file_type, href)` from every body row of the first file table."""
    rows = Pick(
        "tr",
        "position",
        labels=Pick(f"td[headers~={site.layout.file_label_header}]", "text", limit=-1),
        types=Pick(f"td[headers~={site.layout.file_type_header}]", "text", limit=-1),
        links=Pick("a[href]", "href", limit=1),
    )
    picks = {
        "grids": Pick(site.layout.file_table, limit=1, bodies=Pick("tbody", rows=rows))
    }
    file = struct(
        label=first_value("tr.labels.text"),
        file_type=first_value("tr.types.text"),
        href=first_value("tr.links.href"),
    )
    body_rows = _flatten_distinct("flatten(page.grids.bodies).rows")
    return PagePart(picks, f"transform({body_rows}, tr -> {file})")
