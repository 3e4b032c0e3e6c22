"""Extract label-value pairs and file attachments from item pages.

Label matching is case-insensitive, but case variants are not merged: if a page has both `Title`
and `title`, the variant whose first occurrence comes later overrides the other.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions import names
from repocatalog.functions.sql import array_of, let, alias_expressions
from repocatalog.functions.text import first_value, joined_values
from repocatalog.operators import page_parts
from repocatalog.operators.page_parts import PagePart, extract_parts_per_capture
from repocatalog.site_profile import DEFAULT_SITE, Site, Words


def extract_entries(captures: DataFrame, part: PagePart, *keep_cols: str) -> DataFrame:
    """Explode an array-of-structs part into one row per capture and entry, indexed by `pos`."""
    return (
        extract_parts_per_capture(captures, *keep_cols, entries=part)
        .selectExpr("page_id", *keep_cols, "posexplode(entries) AS (pos, entry)")
        .select("page_id", *keep_cols, "pos", "entry.*")
    )


def extract_field_pairs(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per capture and label-value pair, with the markup type it came from."""
    return extract_entries(captures, page_parts.pairs(site))


def extract_file_rows(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per capture and attached file."""
    return extract_entries(captures, page_parts.files(site))


def collect_fields(pairs: DataFrame) -> DataFrame:
    """Aggregate the ordered values, first value and joined values per page and lowercased label."""
    variants = pairs.groupBy("page_id", "label").agg(
        expr("min(pos) AS starts_at"),
        expr("sort_array(collect_list(struct(pos, value))).value AS field_values"),
    )
    fields = variants.groupBy("page_id", expr("lower(label) AS label_key")).agg(
        expr("max_by(struct(label, field_values), starts_at) AS field")
    )
    values = "field.field_values"
    summary_exprs = alias_expressions(
        first_value=first_value(values), joined_values=joined_values(values)
    )
    return fields.selectExpr("page_id", "label_key", "field.*", *summary_exprs)


def flag_person_candidates(pairs: DataFrame) -> DataFrame:
    """Flag the pairs whose value looks like a person's name."""
    flag = alias_expressions(is_candidate=names.looks_like_person("value"))
    return pairs.selectExpr("page_id", "pos", "label", *flag)


def with_field_values(pages: DataFrame, fields: Mapping[str, Words]) -> DataFrame:
    """Add one array column per field with its labels' values from `pairs`, in label order."""
    # Reverse the case variants so that the first match for a key is the one that takes precedence.
    variants = "reverse(array_distinct(labelled.label))"
    key_values = let(
        "spelling",
        "spellings[array_position(keys, key) - 1]",
        "filter(labelled, pair -> pair.label = spelling).value",
    )
    values_per_key = f"transform(filter(wanted, key -> array_contains(keys, key)), key -> {key_values})"
    key_arrays = ", ".join(
        array_of(map(str.lower, labels)) for labels in fields.values()
    )
    values = f"transform(array({key_arrays}), wanted -> flatten({values_per_key}))"
    values = let("keys", "transform(spellings, label -> lower(label))", values)
    # Bind the column too, to prevent Spark from inlining its expression into the lambdas above.
    values = let("labelled", "pairs", let("spellings", variants, values))

    field_exprs = {name: f"field_values[{index}]" for index, name in enumerate(fields)}
    with_values = pages.selectExpr("*", *alias_expressions(field_values=values))
    return with_values.selectExpr(
        "* EXCEPT (field_values)", *alias_expressions(**field_exprs)
    )
