"""Test HTML parsing with random tag soup against the reference model, and with pathological pages."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest

from repocatalog import DEFAULT_SITE, Layout
from repocatalog.functions import markup
from repocatalog.operators import page_parts
from repocatalog.sources.tables import ITEM_PAGES, THESIS
from tests.model.pages import page
from tests.odd_tables import WIND_THESIS_HTML
from tests.support import (
    QUERIES,
    make_capture,
    make_df,
    collect_records,
    collect_sorted_rows,
    write_data_dir,
)

# Synthetic fragments, sampled at random to generate badly nested HTML.
HTML_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in "tr td TH dl dt dd li b tbody".split()
        for slash in ("", "/")
    ),
    *[
        "</div>",
        "</span>",
        "</a>",
        "</table>",
        "</td >",
        "<br>",
        "</br>",
        "<td/>",
        "<dd />",
    ],
    *[
        '<div class="attr">',
        "<div class='x\tattr'>",
        "<span class=attrLabel>",
        "<div class=Attr>",
    ],
    *[
        '<td class="attrContent">',
        '<div class="attrLabel attrContent">',
        '<span class="trail">',
    ],
    *[
        '<table class="t-data-grid">',
        '<td headers="t4">',
        '<td HEADERS="t3 t5">',
        "<a>",
    ],
    *[
        '<a href="/handle/1/2">',
        "<a title='>' href = x&amp;y>",
        '<a href="" href="b" rel=next>',
    ],
    *[
        '<meta name="Title" content=" a  b ">',
        "<meta property=p content='<tr>'/>",
        "<meta name=n>",
    ],
    *[
        "<!-- <tr> -->",
        "<script>'</td>'</script>",
        "<STYLE>a</STYLE>",
        "<!DOCTYPE html>",
    ],
    *[
        "Title:",
        "next",
        " ",
        "\u00a0",
        "x",
        "1 < 2",
        "&lt;b&gt;",
        "&#240;",
        "&amp;amp;",
        ">",
        "ð𝛑",
    ],
]


def read(spark, pages, **parts):
    pages_df = make_df(spark, "html string", [(html,) for html in pages])
    return collect_records(page_parts.extract_parts(pages_df, **parts))


def test_malformed_html_parsing_matches_reference_model(spark):
    rng = random.Random(1)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(90))) for _ in range(3000)
    ] + [None]
    part_names = ("pairs", "trail", "files", "next_url", "result_rows")
    parts = {name: getattr(page_parts, name)(DEFAULT_SITE) for name in part_names}
    for row in read(spark, pages, **parts):
        expected = page(row["html"])
        assert [tuple(pair.values()) for pair in row["pairs"]] == expected.pairs, row[
            "html"
        ]
        assert [tuple(file.values()) for file in row["files"]] == expected.files, row[
            "html"
        ]
        assert (row["trail"], row["next_url"]) == (
            expected.trail,
            expected.next_url,
        ), row["html"]
        results = [
            result | {"row_pos": position}
            for position, result in enumerate(row["result_rows"])
        ]
        assert results == expected.results, row["html"]


def test_truncated_page_retains_complete_meta_tags(spark):
    for row in read(
        spark,
        [WIND_THESIS_HTML[:end] for end in range(len(WIND_THESIS_HTML))],
        pairs=page_parts.meta_pairs(),
    ):
        complete_prefix = row["html"][: row["html"].rfind(">") + 1]
        assert len(row["pairs"]) == complete_prefix.count("<meta")


def test_query_parameters_are_not_decoded_as_entities(spark):
    (row,) = read(
        spark, ['<a href="?a&copy=1&section=2&amp;b&lt">'], hrefs=page_parts.hrefs()
    )
    assert row["hrefs"] == ["?a&copy=1&section=2&b<"]


def test_invalid_bytes_and_out_of_range_entities_do_not_fail_job(spark):
    # Synthetic, deliberately corrupted input.
    html_expr = "'<dt>a</dt><dd>' || string(X'FF') || '&#' || repeat('9', 5000) AS html"
    parsed_df = page_parts.extract_parts(
        spark.sql(f"SELECT {html_expr}"), pairs=page_parts.definition_pairs()
    )
    (pair,) = parsed_df.select("pairs").first().pairs
    assert pair.value.startswith("\ufffd\ufffd")


def test_deeply_nested_long_and_truncated_pages_are_fully_parsed(spark):
    n = 20_000
    pages = [
        "<b>" * n + "</i>" * n + "<dt>a</dt><dd>" + "word " * n,
        "<dt>a</dt><dd>word</dd><tr><td>a</td><td>word</td></tr>" * (n // 2),
        "<dt>a</dt><dd>" + "word " * n + "<a b='" * n,
    ]
    for row in read(spark, pages, pairs=page_parts.pairs(DEFAULT_SITE)):
        assert sum(pair["value"].count("word") for pair in row["pairs"]) == n


def test_parses_long_table_without_end_tags(spark):
    html = (
        "<table>"
        + '<tr><td>1.2.2020<td><a href="/handle/1/2">Title</a><td>Anna Berg' * 1000
    )
    (row,) = read(spark, [html], results=page_parts.result_rows(DEFAULT_SITE))
    assert [result["title"] for result in row["results"]] == ["Title"] * 1000


def test_label_filter_retains_all_matching_pairs(spark):
    rng = random.Random(2)
    fragments = (
        HTML_FRAGMENTS
        + ["<dt>title::</dt>", "<td>X</td>", "<b class=attrLabel>&#120;:</b>"] * 3
    )
    pages = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(3000)]
    n_matches = 0
    for row in read(spark, pages, pairs=page_parts.pairs(DEFAULT_SITE, ["Title", "x"])):
        actual, expected = (
            [pair for pair in pairs if pair[1].lower() in ("title", "x")]
            for pairs in (
                [tuple(pair.values()) for pair in row["pairs"]],
                page(row["html"]).pairs,
            )
        )
        assert actual == expected, row["html"]
        n_matches += sum(source != 2 for source, _, _ in actual)
    assert n_matches > 200


def make_unclosed_table(item_id, n_rows=2400):
    rows = "".join(
        f"<tr><td>Reading {n}<td>{item_id} metres and more" for n in range(n_rows)
    )
    return f"<table>{rows}<tr><th>Title</th><td>Soil {item_id}"


@pytest.mark.parametrize("name", ["load_pending_items"])
def test_loads_records_from_large_pages_with_unclosed_cells(spark, tmp_path, name):
    captures = [make_capture(n, n, make_unclosed_table(n)) for n in range(50)]
    data_dir = write_data_dir(
        tmp_path, {ITEM_PAGES: captures, THESIS: [(n,) for n in range(50)]}
    )
    titles = collect_sorted_rows(
        QUERIES[name](spark, data_dir), "thesis_id", "title_en"
    )
    assert titles == [(n, f"Soil {n}") for n in range(50)]


def test_text_of_unselected_unclosed_cells_is_not_materialized():
    pages = pa.array([make_unclosed_table(n) for n in range(50)])
    batches = list(
        markup.parse_pages(pages, page_parts.pairs(DEFAULT_SITE, ["Title"]).picks)
    )
    assert (
        pages.nbytes > 50 * 95_000 and sum(batch.nbytes for batch in batches) < 10_000
    )


def test_large_parse_output_is_split_into_bounded_batches():
    pages = pa.array([make_unclosed_table(n, n_rows=400) for n in range(16)])
    batches = list(markup.parse_pages(pages, page_parts.table_pairs().picks))
    assert (
        sum(map(len, batches)) == 16
        and max(batch.nbytes for batch in batches) < 17 << 20
    )


def test_decodes_entities_in_class_and_headers_attributes(spark):
    html = (
        '<span class="tr&#97;il"><a>Uni</a></span><table class="t&#45;data&#45;grid"><tbody><tr>'
        '<td headers="t&#53;">PDF</td></tr></tbody></table><div class="&#x61;ttr">'
        '<b class="attr&#76;abel">Title</b><i class="attrContent">Maps</i></div>'
    )
    parts = {
        name: getattr(page_parts, name)(DEFAULT_SITE)
        for name in ("trail", "files", "pairs")
    }
    (row,) = read(spark, [html], **parts)
    assert row["trail"] == ["Uni"]
    assert row["files"] == [{"label": None, "file_type": "PDF", "href": None}]
    assert row["pairs"] == [{"source": 3, "label": "Title", "value": "Maps"}]


def test_rejects_unsupported_selectors():
    with pytest.raises(ValueError, match="nav>a"):
        page_parts.trail(replace(DEFAULT_SITE, layout=Layout(trail="nav>a")))


PARTIAL_PARSE_PARTS = ("result_rows", "result_ids", "next_url", "has_pairs")


@pytest.mark.parametrize(
    "row",
    [
        "<tr><td>{n}.2.2020<td>No link<td>Anna Berg",
        "<tr><td>{n}<td><a href=/search>Other</a><a href=/handle/1/{n}>link</a><td>first",
        "<a href=/page/{n}>Page {n} of the results",
        "<a href=/{n}>:::::::::",
    ],
)
def test_result_pages_without_end_tags_materialize_only_result_text(row):
    pages = pa.array(["".join(row.format(n=n) for n in range(9000))[:100_000]])
    parts = [getattr(page_parts, name)(DEFAULT_SITE) for name in PARTIAL_PARSE_PARTS]
    for part in (*parts, page_parts.n_results()):
        assert (
            sum(batch.nbytes for batch in markup.parse_pages(pages, part.picks))
            < pages.nbytes
        )


def test_partial_parsing_matches_full_parsing(spark):
    rng = random.Random(3)
    fragments = (
        HTML_FRAGMENTS
        + ["<tr><td>1<td><a href=/handle/1/2>", "<a href=/n>", "Ne", "xt", "Næsta", ":"]
        * 2
    )
    pages = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    parts = {
        name: getattr(page_parts, name)(DEFAULT_SITE) for name in PARTIAL_PARSE_PARTS
    }
    rows = read(spark, pages, n_results=page_parts.n_results(), **parts)
    for row in rows:
        expected = page(row["html"])
        ids = [result["id"] for result in expected.results]
        assert (row["n_results"], row["result_ids"]) == (len(ids), ids), row["html"]
        assert (row["next_url"], row["has_pairs"]) == (
            expected.next_url,
            bool(expected.pairs),
        )
    assert all(sum(bool(row[name]) for row in rows) > 20 for name in parts)
