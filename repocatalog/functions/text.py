"""SQL expressions for whitespace normalization, case folding, date parsing and string arrays."""

from repocatalog.functions.sql import Sql, let, matches, quote

# Unicode whitespace, including the no-break space and U+001C to U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Fast path: most strings are Latin-1 without `µ` or `ß` and only need lowercasing.
_SIMPLE_CASEFOLD_PATTERN = r"^[\x00-\xb4\xb6-\xde\xe0-\xff]*+\z"
# Final sigma and the Cherokee letters are the only ones that do not case-fold to lowercase.
_CHEROKEE = "".join(map(chr, range(0x13A0, 0x13F6)))
_UNFOLDED = "ς" + _CHEROKEE.lower()
_FOLDED = "σ" + _CHEROKEE

_WORD = r"[\p{L}\p{M}\p{N}]+"
_DAY_MONTH_YEAR = r"^([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})\z"


def trim_whitespace(text: Sql) -> Sql:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {quote(_WHITESPACE)})"


def normalize_whitespace(text: Sql) -> Sql:
    """Trim the text and collapse each run of whitespace to a single space."""
    return f"trim(regexp_replace({text}, {quote(WHITESPACE_RUN)}, ' '))"


def clean_text(text: Sql) -> Sql:
    """Normalize whitespace, returning null if the result is empty."""
    return f"nullif({normalize_whitespace(text)}, '')"


def fold_case(text: Sql) -> Sql:
    """Apply full Unicode case folding, so that `Straße` equals `STRASSE`.

    A round trip through uppercase expands `ß` and ligatures. It would also turn dotless `ı` into
    `i`, so that letter is swapped for the placeholder `ẞ`, which never occurs in lowercased text.
    """
    expanded = f"replace(upper(replace(lower({text}), 'ı', 'ẞ')), 'ẞ', 'ı')"
    fully_folded = f"translate(lower({expanded}), {quote(_UNFOLDED)}, {quote(_FOLDED)})"
    return (
        f"if({matches(text, _SIMPLE_CASEFOLD_PATTERN)}, lower({text}), {fully_folded})"
    )


def match_key(text: Sql) -> Sql:
    """Build a comparison key by normalizing whitespace and case. Blank text yields null."""
    return let(
        "tidy", normalize_whitespace(text), f"if(tidy = '', NULL, {fold_case('tidy')})"
    )


def has_any_letter(text: Sql, letters: str) -> Sql:
    """Check whether the text contains any of the letters, ignoring case."""
    return matches(text, f"(?iu)[{letters}]")


def words(*texts: Sql) -> Sql:
    """Tokenize the texts into lowercase words, preserving order and skipping null texts."""
    combined = f"lower(concat_ws(' ', {', '.join(texts)}))"
    return f"regexp_extract_all({combined}, {quote(_WORD)}, 0)"


def parse_date(text: Sql) -> Sql:
    """Parse the entire text as a day.month.year date, returning null if it is invalid."""
    iso_date = f"regexp_replace({text}, {quote(_DAY_MONTH_YEAR)}, '$3-$2-$1')"
    return f"if({matches(text, _DAY_MONTH_YEAR)}, try_cast({iso_date} AS date), NULL)"


def clean_values(values: Sql) -> Sql:
    """Normalize whitespace in each array element and drop blank elements."""
    return f"filter(transform({values}, raw -> {normalize_whitespace('raw')}), tidy -> tidy != '')"


def deduplicate_values(values: Sql) -> Sql:
    """Clean and deduplicate an array case-insensitively, keeping first occurrences in order."""
    first_occurrences = "transform(array_distinct(folds), fold -> spellings[array_position(folds, fold) - 1])"
    folded_values = f"transform(spellings, spelling -> {fold_case('spelling')})"
    return let(
        "spellings",
        clean_values(values),
        let("folds", folded_values, first_occurrences),
    )


def first_value(values: Sql) -> Sql:
    """Return the first element of an array, or null if the array is empty."""
    return f"get({values}, 0)"


def joined_values(values: Sql) -> Sql:
    """Join the non-null elements of an array with `; `, returning null if the result is empty."""
    return let("joined", f"array_join({values}, '; ')", "nullif(joined, '')")
