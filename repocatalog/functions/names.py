"""Parse person names with optional birth and death years, such as `Anna Berg 1940-2020`."""

from repocatalog.functions.sql import Sql, extract_number, let, matches, quote
from repocatalog.functions.text import clean_values, match_key
from repocatalog.site_profile import Wording

_LIFE_YEARS = r"([0-9]{4})-([0-9]{4})?\z"
_STANDALONE_YEAR = r"(?:^|[^\p{L}\p{N}_])[0-9]{4}(?![\p{L}\p{N}_])"
_LAST_COMMA_FIRST = r"^[^,]++,[^,]++\z"
_SINGLE_COMMA_PARTS = r"^([^,]*+),([^,]*+)\z"


def mentions(values: Sql, wording: Wording) -> Sql:
    """Extract one mention per person, in order. A value with no match is treated as one person."""
    extracted = f"regexp_extract_all(value, {quote(wording.person_pattern)}, 0)"
    people = let("found", extracted, "if(size(found) > 0, found, array(value))")
    return clean_values(f"flatten(transform({values}, value -> {people}))")


def strip_life_years(mention: Sql) -> Sql:
    """Remove the trailing birth and death years from a cleaned mention."""
    return f"regexp_replace({mention}, {quote(' ' + _LIFE_YEARS)}, '')"


def year_born(mention: Sql) -> Sql:
    """Extract the birth year from the end of a cleaned mention, or null if absent."""
    return extract_number(mention, " " + _LIFE_YEARS, 1, "int")


def year_died(mention: Sql) -> Sql:
    """Extract the death year from the end of a cleaned mention, or null if absent."""
    return extract_number(mention, " " + _LIFE_YEARS, 2, "int")


def looks_like_person(text: Sql) -> Sql:
    """Check whether the text looks like a person's name.

    Matches text that ends in a year range, is short and contains a year, or has the form
    `Last, First`.
    """
    is_short_with_year = (
        f"(length({text}) <= 120 AND {matches(text, _STANDALONE_YEAR)})"
    )
    conditions = [
        is_short_with_year,
        matches(text, _LAST_COMMA_FIRST),
        matches(text, _LIFE_YEARS),
    ]
    return f"({' OR '.join(conditions)})"


def normalize_name(name: Sql) -> Sql:
    """Build a person's match key: given name first, with case and whitespace normalized."""
    return match_key(f"regexp_replace({name}, {quote(_SINGLE_COMMA_PARTS)}, '$2 $1')")
