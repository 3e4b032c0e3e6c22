"""Test row-level expressions against the standard library and known examples."""

import sys
import unicodedata
from dataclasses import replace
from datetime import date
from urllib.parse import quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repocatalog import DEFAULT_SITE
from repocatalog.functions import names, record_rules, text, urls
from repocatalog.functions.sql import quote
from tests.model.items import is_person_candidate
from tests.support import evaluate_expression

WORDING = DEFAULT_SITE.wording
CHARACTERS = [
    character
    for character in map(chr, range(sys.maxunicode))
    if unicodedata.category(character) not in ("Cn", "Cs", "Co")
]

batch_test_settings = settings(max_examples=5, deadline=None, derandomize=True)


def text_batch_strategy(alphabet):
    return st.lists(st.text(alphabet, max_size=12), min_size=50, max_size=50)


def assert_expression_results(spark, expression, cases, input_type="string"):
    values, expected = zip(*cases)
    assert evaluate_expression(spark, expression, values, input_type) == list(expected)


def test_case_folding_matches_python_for_every_character(spark):
    texts = [
        "".join(CHARACTERS[start : start + 50])
        for start in range(0, len(CHARACTERS), 50)
    ]
    texts += ["ΟΔΟΣ ΟΔΟΣ", "ẞıIİ", "ﬁnal"]
    assert_expression_results(
        spark, text.fold_case("value"), [(value, value.casefold()) for value in texts]
    )


def test_whitespace_handling_matches_python(spark):
    texts = [f"{c}a{c}b{c} c{c}" for c in CHARACTERS if ord(c) < 0x3100] + ["", " \t"]
    assert_expression_results(
        spark,
        text.clean_text("value"),
        [(v, " ".join(v.split()) or None) for v in texts],
    )
    assert_expression_results(
        spark,
        text.trim_whitespace("value"),
        [(value, value.strip()) for value in texts],
    )


@batch_test_settings
@given(
    values=text_batch_strategy(st.characters(codec="utf-8") | st.sampled_from("*~ +%/"))
)
def test_form_encoding_matches_python(spark, values):
    assert_expression_results(
        spark,
        urls.form_encode("value"),
        [(value, quote_plus(value)) for value in values],
    )


@batch_test_settings
@given(values=text_batch_strategy("'\"\\%_${}`;-\na"))
def test_quoted_sql_literals_round_trip(spark, values):
    values = [*values, "${spark.app.name}"]
    array_expr = f"array({', '.join(map(quote, values))})"
    assert spark.range(1).selectExpr(array_expr).first()[0] == values


@batch_test_settings
@given(values=text_batch_strategy("#-, _a𝛑₂\n"))
def test_person_candidates_match_reference_model(spark, values):
    values = [value.replace("#", "1985") for value in values]
    values += ["1985 " + "𝛑" * n for n in (115, 116)]
    assert_expression_results(
        spark,
        names.looks_like_person("value"),
        [(v, is_person_candidate(v)) for v in values],
    )


def test_parse_date_handles_valid_and_invalid_input(spark):
    invalid_values = [
        "31.02.2020",
        "5.6.19",
        "5.6.2019\n",
        "2019-06-05",
        "5.13.2019",
        "005.6.2019",
        "",
        None,
    ]
    valid_cases = [("5.6.2019", date(2019, 6, 5)), ("29.02.2020", date(2020, 2, 29))]
    assert_expression_results(
        spark,
        text.parse_date("value"),
        valid_cases + [(value, None) for value in invalid_values],
    )


def test_url_resolution_follows_rfc_3986(spark):
    cases = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "/g": "http://a/g",
        "//g/x/../y": "http://g/y",
        "?y": "http://a/b/c/?y",
        "": "http://a/b/c/",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "g.": "http://a/b/c/g.",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g//../h": "http://a/b/c/g/h",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/./x": "http://a/b/c/g#s/./x",
        "HTTP://B/A b/../Þ": "HTTP://B/Þ",
        "mailto:a/../b@c": "mailto:a/../b@c",
        None: None,
    }
    site = replace(DEFAULT_SITE, base_url="http://a/b/c//")
    assert_expression_results(spark, urls.resolve_url("value", site), cases.items())


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (urls.item_id, [7, None, None, None, None, None]),
        (urls.listed_item_id, [7, None, 7, None, None, 7]),
        (urls.handle, ["1/007", "1/7/", "7", "1/7", None, None]),
    ],
)
def test_extracts_ids_and_handles_from_urls(spark, rule, expected):
    paths = (
        "/handle/1/007 /handle/1/7/ /handle/7 /handle/1/7?x /handle/ ?/handle/7".split()
    )
    assert_expression_results(
        spark,
        rule("value"),
        zip([f"https://repo.test{path}" for path in paths], expected),
    )


def test_extracts_person_mentions(spark):
    cases = [
        (
            ["Anna Berg 1985-, Jón Pálsson 1990-"],
            ["Anna Berg 1985-", "Jón Pálsson 1990-"],
        ),
        (
            ["Ari Þór 1985-, Jón 1990-, Eva 1991-"],
            ["Ari Þór 1985-", "Jón 1990-, Eva 1991-"],
        ),
        (["Úlfar Berg 1980-"], ["lfar Berg 1980-"]),
        (["Smith, John, 1970-", " ", "Anna  Berg"], ["Smith, John", "Anna Berg"]),
        ([], []),
    ]
    assert_expression_results(
        spark, names.mentions("value", WORDING), cases, "array<string>"
    )


@pytest.mark.parametrize(
    ("rule", "values", "expected"),
    [
        (
            record_rules.keywords,
            ["Straße; THESIS,", "STRASSE, Thesis 2"],
            ["Straße", "Thesis 2"],
        ),
        (
            record_rules.described_abstract,
            ["Ágrip: eitt", "ÁGRIP tvö", "Ágrip:", "x"],
            "tvö",
        ),
        (
            record_rules.described_note,
            ["Athugsemd: a: b", "Enclosed", "x"],
            "a: b; Enclosed",
        ),
        (record_rules.english_title, ["Café", " ", "Hestar", "Horses"], "Hestar"),
    ],
)
def test_record_rules(spark, rule, values, expected):
    assert_expression_results(
        spark, rule("value", WORDING), [(values, expected)], "array<string>"
    )


def test_thesis_type_is_null_without_values_and_empty_when_all_are_dropped(spark):
    cases = [
        ([], None),
        (["Undergraduate diploma"], ""),
        (["x", "MASTER", "X"], "Master's; x"),
    ]
    assert_expression_results(
        spark, record_rules.thesis_type("value", "'master'"), cases, "array<string>"
    )


def test_merge_notes_deduplicates_only_full_matches(spark):
    cases = [("A; B", "A; B; A"), (" A ", "A"), ("a", "a; A"), (None, "A")]
    assert_expression_results(spark, record_rules.merge_notes("value", "'A'"), cases)
