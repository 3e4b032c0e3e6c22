"""Rules for deriving record columns from the values extracted from an item page.

Array arguments hold all values of a field, in descending order of priority.
"""

from repocatalog.functions.sql import (
    Sql,
    any_word_pattern,
    array_of,
    extract,
    let,
    matches,
    quote,
    struct,
)
from repocatalog.functions.text import (
    clean_values,
    deduplicate_values,
    first_value,
    fold_case,
    has_any_letter,
    joined_values,
)
from repocatalog.functions.urls import resolve_url
from repocatalog.site_profile import Site, Wording

_MASTERS = quote("Master's")


def icelandic_title(titles: Sql, alternatives: Sql, wording: Wording) -> Sql:
    """Concatenate the distinct Icelandic titles, falling back to the alternative titles."""
    is_icelandic = has_any_letter("title", wording.icelandic_letters)
    selected_titles = let(
        "icelandic",
        f"filter({titles}, title -> {is_icelandic})",
        f"if(size(icelandic) > 0, icelandic, {alternatives})",
    )
    return joined_values(deduplicate_values(selected_titles))


def english_title(titles: Sql, wording: Wording) -> Sql:
    """Return the first non-Icelandic title."""
    is_icelandic = has_any_letter("title", wording.icelandic_letters)
    return first_value(clean_values(f"filter({titles}, title -> NOT {is_icelandic})"))


def _is_abstract_mislabeled(icelandic: Sql, english: Sql, wording: Wording) -> Sql:
    """Check whether there is no English abstract and the Icelandic one lacks Icelandic letters."""
    is_icelandic = has_any_letter(first_value(icelandic), wording.icelandic_letters)
    return f"(size({english}) = 0 AND NOT {is_icelandic})"


def icelandic_abstract(
    icelandic: Sql, english: Sql, descriptions: Sql, wording: Wording
) -> Sql:
    """Return the Icelandic abstract, falling back to the descriptions if missing or mislabeled."""
    labeled_abstract = f"if({_is_abstract_mislabeled(icelandic, english, wording)}, NULL, {first_value(icelandic)})"
    return f"coalesce({labeled_abstract}, {described_abstract(descriptions, wording)})"


def english_abstract(icelandic: Sql, english: Sql, wording: Wording) -> Sql:
    """Return the English abstract, falling back to one mislabeled as Icelandic."""
    return first_value(
        f"if({_is_abstract_mislabeled(icelandic, english, wording)}, {icelandic}, {english})"
    )


def described_abstract(descriptions: Sql, wording: Wording) -> Sql:
    """Return the body of the last description with an abstract prefix and a non-empty body."""
    prefix = extract(
        fold_case("description"), f"^{any_word_pattern(wording.abstract_prefixes)}:?", 0
    )
    body = let(
        "heading",
        prefix,
        "if(heading = '', NULL, nullif(trim(substr(description, length(heading) + 1)), ''))",
    )
    bodies = f"transform({clean_values(descriptions)}, description -> {body})"
    return f"try_element_at(array_compact({bodies}), -1)"


def described_note(descriptions: Sql, wording: Wording) -> Sql:
    """Concatenate the descriptions that have a note prefix or mention access restrictions."""
    after_colon = f"nullif(trim({extract('description', '(?s):(.*)')}), '')"
    note = f"""CASE
        WHEN {matches("fold", "^" + any_word_pattern(wording.abstract_prefixes))} THEN NULL
        WHEN {matches("fold", "^" + any_word_pattern(wording.note_prefixes))}
            THEN coalesce({after_colon}, description)
        WHEN {matches("fold", any_word_pattern(wording.note_phrases))} THEN description END"""
    description_note = let("fold", fold_case("description"), note)
    return joined_values(
        f"transform({clean_values(descriptions)}, description -> {description_note})"
    )


def merge_notes(*notes: Sql) -> Sql:
    """Clean and concatenate the notes, dropping exact duplicates."""
    notes_array = f"array({', '.join(notes)})"
    return joined_values(f"array_distinct({clean_values(notes_array)})")


def degree_level(degrees: Sql, types: Sql, wording: Wording) -> Sql:
    """Infer the level from the first degree value, falling back to the first matching type."""
    when_clauses = " ".join(
        f"WHEN {matches('lower(clue)', any_word_pattern(terms))} THEN {quote(level)}"
        for level, terms in wording.degree_cues
    )
    candidates = f"concat(slice({degrees}, 1, 1), {types})"
    return first_value(
        f"array_compact(transform({candidates}, clue -> CASE {when_clauses} END))"
    )


def thesis_type(types: Sql, level: Sql) -> Sql:
    """Concatenate the distinct types. Returns null if there are none, or '' if all are dropped.

    For a master's thesis, the thesis and master's types are normalized to `Thesis; Master's` and
    placed first, and graduate diploma types are dropped.
    """
    type_struct = struct(spelling="kind", fold=fold_case("kind"))
    masters_types = let(
        "kept",
        f"""filter(transform(kinds, kind -> {type_struct}),
                   kind -> NOT contains(kind.fold, 'graduate diploma'))""",
        f"""concat(
            array(if(array_contains(kept.fold, 'thesis'), 'Thesis', NULL),
                  if(exists(kept, kind -> contains(kind.fold, 'master')), {_MASTERS}, NULL)),
            filter(kept, kind -> kind.fold != 'thesis' AND NOT contains(kind.fold, 'master'))
                .spelling)""",
    )
    normalized_types = let(
        "kinds",
        deduplicate_values(types),
        f"if({level} = 'master', {masters_types}, kinds)",
    )
    return f"if(size({types}) > 0, array_join({normalized_types}, '; '), NULL)"


def split_keywords(text: Sql) -> Sql:
    """Split the text on `;` and `,`."""
    return f"split(replace({text}, ',', ';'), ';')"


def keywords(subjects: Sql, wording: Wording) -> Sql:
    """Extract distinct keywords from the subjects, in order, excluding ignored keywords."""
    raw_keywords = (
        f"flatten(transform({subjects}, subject -> {split_keywords('subject')}))"
    )
    is_ignored = (
        f"array_contains({array_of(wording.ignored_keywords)}, {fold_case('keyword')})"
    )
    return f"filter({deduplicate_values(raw_keywords)}, keyword -> NOT {is_ignored})"


def pdf_url(files: Sql, pdf_urls: Sql, site: Site) -> Sql:
    """Return the URL of the most likely full-text PDF attachment, or the first of `pdf_urls`."""
    pdfs = f"filter({files}, file -> file.href IS NOT NULL AND {fold_case('file.file_type')} = 'pdf')"
    candidates = [
        first_value(
            f"filter(pdfs, pdf -> contains({fold_case('pdf.label')}, {quote(label)})).href"
        )
        for label in site.wording.full_text_labels
    ]
    best_href = let(
        "pdfs", pdfs, f"coalesce({', '.join([*candidates, first_value('pdfs.href')])})"
    )
    return f"coalesce({let('href', best_href, resolve_url('href', site))}, {first_value(pdf_urls)})"
