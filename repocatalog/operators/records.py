"""Parse item pages into records: metadata columns, people and keywords."""

from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from repocatalog.functions import names, record_rules
from repocatalog.functions.sql import Sql, alias_expressions
from repocatalog.functions.text import first_value, fold_case, joined_values
from repocatalog.operators import page_parts
from repocatalog.operators.balance import spread
from repocatalog.operators.captures import filter_item_captures, deduplicate_captures
from repocatalog.operators.fields import with_field_values
from repocatalog.operators.page_parts import extract_parts
from repocatalog.site_profile import DEFAULT_SITE, Site
from repocatalog.sources.tables import RECORD_FIELDS

# The breadcrumb levels of an item page, top level first.
HIERARCHY_COLUMNS = ("university", "faculty", "study_category", "thesis_type_label")


class _ColumnSpec(NamedTuple):
    """A column definition. `inputs` are `Labels` fields or the page parts `trail` and `files`."""

    inputs: tuple[str, ...]
    value: Sql


def _build_column_specs(site: Site) -> dict[str, _ColumnSpec]:
    wording = site.wording

    def from_rule(rule, *inputs: str) -> _ColumnSpec:
        return _ColumnSpec(inputs, rule(*inputs, wording))

    def from_first_value(field: str) -> _ColumnSpec:
        return _ColumnSpec((field,), first_value(field))

    abstracts = ("icelandic_abstracts", "english_abstracts")
    degree_level = from_rule(record_rules.degree_level, "degrees", "types")
    keywords = from_rule(record_rules.keywords, "subjects")
    labelled_note = _ColumnSpec(("notes",), joined_values("notes"))
    described_note = from_rule(record_rules.described_note, "descriptions")
    breadcrumbs = {
        name: _ColumnSpec(("trail",), f"get(trail, {i})")
        for i, name in enumerate(HIERARCHY_COLUMNS)
    }
    return {
        "title_is": from_rule(
            record_rules.icelandic_title, "titles", "alternative_titles"
        ),
        "title_en": from_rule(record_rules.english_title, "titles"),
        "abstract_is": from_rule(
            record_rules.icelandic_abstract, *abstracts, "descriptions"
        ),
        "abstract_en": from_rule(record_rules.english_abstract, *abstracts),
        "described_abstract": from_rule(
            record_rules.described_abstract, "descriptions"
        ),
        "degree_text": from_first_value("degrees"),
        "degree_level": degree_level,
        "thesis_type": _ColumnSpec(
            degree_level.inputs, record_rules.thesis_type("types", degree_level.value)
        ),
        "sponsor": from_first_value("sponsors"),
        "labelled_note": labelled_note,
        "described_note": described_note,
        "note": _ColumnSpec(
            ("notes", "descriptions"),
            record_rules.merge_notes(labelled_note.value, described_note.value),
        ),
        "related_url": from_first_value("related_urls"),
        "keywords": keywords,
        "raw_keywords": _ColumnSpec(keywords.inputs, joined_values(keywords.value)),
        "pdf_url": _ColumnSpec(
            ("files", "pdf_urls"), record_rules.pdf_url("files", "pdf_urls", site)
        ),
        "trail": _ColumnSpec(("trail",), "trail"),
        **breadcrumbs,
        "institution": breadcrumbs["university"],
        "school": breadcrumbs["faculty"],
        "author_mentions": from_rule(names.mentions, "authors"),
        "advisor_mentions": from_rule(names.mentions, "advisors"),
    }


def parse_records(
    pages: DataFrame, columns: Sequence[str], site: Site = DEFAULT_SITE
) -> DataFrame:
    """Replace the `html` of each page with the given record columns, without a shuffle.

    Supported columns are those of `thesis_metadata`, the arrays `trail`, `keywords`,
    `author_mentions` and `advisor_mentions`, and the intermediate values `degree_text`,
    `described_abstract`, `labelled_note` and `described_note`. Only the elements and labels needed
    for the requested columns are extracted.
    """
    specs = _build_column_specs(site)
    inputs = {name for column in columns for name in specs[column].inputs}
    fields = {
        name: labels for name, labels in asdict(site.labels).items() if name in inputs
    }
    parts = {"trail": page_parts.trail(site), "files": page_parts.files(site)}
    parts = {name: part for name, part in parts.items() if name in inputs}
    if fields:
        pairs = page_parts.pairs(
            site, {label for labels in fields.values() for label in labels}
        )
        extracted = with_field_values(
            extract_parts(pages, pairs=pairs, **parts), fields
        )
    else:
        extracted = extract_parts(pages, **parts)
    passthrough_columns = [column for column in pages.columns if column != "html"]
    return extracted.selectExpr(
        *passthrough_columns,
        *alias_expressions(**{column: specs[column].value for column in columns}),
    )


def parse_capture_records(
    captures: DataFrame, columns: Sequence[str], site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return `page_id` and the given record columns for each capture, including failed ones."""
    pages = spread(captures.select("page_id", "html"), "page_id")
    return deduplicate_captures(parse_records(pages, columns, site))


def parse_item_records(
    captures: DataFrame, columns: Sequence[str], site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return `thesis_id`, `page_id`, `fetched_at` and the record columns for each usable log row.

    Deduplicating an item's captures after this step shuffles parsed records rather than raw HTML.
    """
    pages = filter_item_captures(captures).select(
        "thesis_id", "page_id", "fetched_at", "html"
    )
    return parse_records(spread(pages, "thesis_id"), columns, site)


def build_metadata(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build the full metadata record for each usable item capture."""
    pages = spread(
        filter_item_captures(captures).select("page_id", "thesis_id", "html"), "page_id"
    )
    return deduplicate_captures(parse_records(pages, RECORD_FIELDS, site))


def explode_person_mentions(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per person mention, including duplicates, numbered within record and role."""
    roles_expr = "stack(2, 'author', author_mentions, 'advisor', advisor_mentions) AS (role, mentions)"
    person_exprs = alias_expressions(
        name=names.strip_life_years("mention"),
        year_born=names.year_born("mention"),
        year_died=names.year_died("mention"),
    )
    return (
        records.selectExpr(*passthrough_columns, roles_expr)
        .selectExpr(
            *passthrough_columns,
            "role",
            "posexplode(mentions) AS (sort_order, mention)",
        )
        .selectExpr(*passthrough_columns, "role", "sort_order", *person_exprs)
    )


def explode_keyword_mentions(
    records: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per keyword of each record, with its position and case-folded key."""
    mentions = records.selectExpr(
        *passthrough_columns, "posexplode(keywords) AS (sort_order, keyword)"
    )
    return mentions.selectExpr(
        "*", *alias_expressions(keyword_norm=fold_case("keyword"))
    )
