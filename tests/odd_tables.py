"""A small test dataset in which nearly every row is an edge case.

All data is synthetic, including the names and the intentionally malformed HTML.
"""

from datetime import date

from repocatalog.sources import tables
from tests.model.harvest import increment_page_offset, search_url
from tests.support import (
    make_capture,
    make_item_page,
    item_url,
    make_result_page,
    make_result_row,
)

LARGE_ID = 2**40

WIND_THESIS_HTML = """<html><head>
<meta name="DCTERMS.title" content="Vindorka á Íslandi">
<meta name="DCTERMS.alternative" content="Wind power in Iceland">
<meta name="citation_title" content="VINDORKA Á ÍSLANDI">
<meta name="DCTERMS.abstract" content="We model wind.">
<meta name="DCTERMS.description" content="Ágrip: Við skoðum vind.">
<meta name="DCTERMS.description" content="Athugasemd: Lokuð til 2030">
<meta name="DCTERMS.type" content="Master of Science">
<meta name="DCTERMS.type" content="Graduate diploma">
<meta name="DCTERMS.type" content="thesis">
<meta name="DCTERMS.subject" content="Orka; Wind, Thesis">
<meta name="citation_keywords" content="wind; Grid">
<meta name="DCTERMS.creator" content="Anna Berg 1985-">
<meta name="citation_author" content="Anna Berg 1985-">
<meta name="citation_author" content="Smith, John">
</head><body>
<span class="trail"><a>North University</a><a> </a><a>Engineering</a><a>Energy</a>
<a>Final projects</a></span>
<table><tr><th>Sponsor:</th><td>Energy Fund</td></tr></table>
<dl><dt>Related URL</dt><dd>https://example.org/wind</dd></dl>
<div class="attr"><b class="attrLabel">Námsstig:</b><p class="attrContent">Meistara</p></div>
<div class="attr"><b class="attrLabel">Notes:</b><p class="attrContent">Lokuð til 2030</p></div>
<div class="attr"><b class="attrLabel">Leiðbeinandi:</b>
<div class="attrContent"><ul><li>Jón Pálsson 1940-2020</li></ul></div></div>
<table class="t-data-grid"><tbody>
<tr><td headers="t4">Forsíða</td><td headers="t5">PDF</td><td><a href="/cover.pdf">x</a></td></tr>
<tr><td headers="t4">Heildartexti</td><td headers="t5">PDF</td><td><a href="/full.pdf">x</a></tr>
</tbody></table></body></html>"""

MALFORMED_HTML = """<!DOCTYPE html><META NAME='Title' CONTENT='a > b'><meta property="Sponsor" content=" ">
<meta name="" property="Notes" content="\u00a0"><meta name="title" content="later &amp; lower">
<!-- <meta name="Degree" content="PhD"> --><script>"<tr><td>Degree</td><td>PhD</td></tr>"</script>
<table><tr><td><b>Titill</b>:</td><td>no such label</td></tr><tr><td>::</td><td>no label</td></tr>
<TR><TD>Type</TD><td><table><tr><td>Undergraduate diploma</td><td>x</td></tr></table></td></TR>
<tr><td>Degree<td>MSc</tr></table></div></span>
<dl><dt>Note</dt><dt>Efnisorð::</dt><dd>Straße; STRASSE,<br/>ΟΔΟΣ<dl><dt>Author</dt></dl></dd>
<dd>ignored</dd><div><dt>Advisor</dt></div><dd>not a sibling</dd><dt>PDF</dt><dd>a.pdf</dd></dl>
<div class="x attr attrLabel"><p class="attrLabel attrContent">Höfundur<li> </li></p></div>
<div class="attr"><i class="attrLabel">Höfundar</i><p class="attrContent">Úlfar Berg 1980-,
Eva Dís 1991-, Ari Þór 1992-2001<p>Smith, John, 1970-</div>
<span class="trail"><a>U</a><span class="trail"><a>U</a></span><a href=x/>F<style>x</style>y
<table class="t-data-grid"><tr><td headers="t5">pdf</td><td><a href="no-tbody.pdf">"""

FILE_TABLE_HTML = """<table class="a t-data-grid"><thead><tr><td headers="t5">PDF</td></tr></thead><tbody>
<tr><td headers="t4 t5">pdf</td><td><a>locked</a></td></tr>
<tr><td headers="t44">Heildartexti</td><td headers="t5">Pdf</td><td><a href="">x</a></td></tr>
<tr><td headers="t4">MEGINMÁL 1</td><td headers="t5">pdf</td>
<td><a href="../a/./b?c&amp;d">x</a></tr>
<tr><td headers="t4">Heildartexti</td><td headers="t5">pdf</td><td headers="t5"><a href=z></a></tr>
</tbody></table><table class="t-data-grid"><tbody><tr><td>second table</td></tr></tbody></table>"""

DESCRIPTION_FIELDS_HTML = make_item_page(
    "DCTERMS.alternative=Soil maps",
    "DCTERMS.abstract= ",
    "DCTERMS.description=Ágrip: eitt",
    "DCTERMS.description=ÍSLENSKT ÁGRIPtvö closed",
    "DCTERMS.description=Ágrip:",
    "DCTERMS.description=Athugsemd: a: b",
    "DCTERMS.description=Athugasemdir:",
    "DCTERMS.description=An enclosed space",
    "Degree=M.Sc.",
    "Type= ",
    "Type=B.Sc.",
    "Author=Anna Berg 1985-2024",
    "Advisor=Anna Berg 1985-",
    "Advisor=Anna Berg",
    "dc.subject=GRID, Soil",
    "Year=𝛑2020 and 2021₂",
    trail=["Unknown"],
)

_FIRST_SEARCH_URL = search_url("99901/1", 2019, 25)
_SMALL_PAGE_SEARCH_URL = search_url("99901/2", None, 2)
_FULL_PAGE_SEARCH_URL = search_url("99901/1", 2020, 25)
_FIRST_REL_WITHOUT_HREF_HTML = '<a rel="next"></a><a rel=next href=a>'
_TEXT_OVERRIDES_REL_HTML = '<a rel="next" href=b></a><a href>&gt;'

EDGE_CASE_TABLES = {
    tables.COLLECTIONS: [
        ("b", "99901/1"),
        ("a", " 99901\u2009 1\t"),
        ("blank", " "),
        ("empty", ""),
        ("none", None),
        ("signs", "a*b~c/ð +%"),
    ],
    tables.SEARCHES: [
        (9, "99901/1", 2019),
        (8, "99901 1", 2019, 25, "", False),
        (LARGE_ID, "99901/1", 2019, None, None, True),
        (3, "99901/2", None, 2),
        (4, "ignored", 2001, 1, _SMALL_PAGE_SEARCH_URL),
        (5, None, None, 0, _SMALL_PAGE_SEARCH_URL),
        (6, "", 2019, None, ""),
        (7,),
        (1, "never/captured"),
        (2, None, None, None, "https://repo.test/loop"),
    ],
    tables.LISTING_PAGES: [
        make_capture(1, _FIRST_SEARCH_URL, None),
        make_capture(
            9,
            _FIRST_SEARCH_URL,
            make_result_page(
                101, 102, 103, "x", make_result_row("9/"), next_url="loop"
            ),
            1,
        ),
        make_capture(
            2,
            _FIRST_SEARCH_URL,
            make_result_page(make_result_row(103, "31.02.2020", " ", "&nbsp;"), 110),
            2,
        ),
        *[
            make_capture(
                3,
                "https://repo.test/loop",
                make_result_page(104, 104, LARGE_ID, next_url=_FIRST_SEARCH_URL),
            )
        ]
        * 3,
        make_capture(
            4,
            _SMALL_PAGE_SEARCH_URL,
            make_result_page(
                make_result_row(102, "1.1.0000"), make_result_row(2**63, "5.6.19")
            ),
        ),
        make_capture(
            5,
            increment_page_offset(_SMALL_PAGE_SEARCH_URL, 2),
            make_result_page(105, make_result_row(106, "01.10.0999")),
        ),
        make_capture(
            6,
            increment_page_offset(_SMALL_PAGE_SEARCH_URL, 4),
            make_result_page(107) + _FIRST_REL_WITHOUT_HREF_HTML,
        ),
        make_capture(
            7,
            increment_page_offset(_SMALL_PAGE_SEARCH_URL, 1),
            make_result_page(108) + _TEXT_OVERRIDES_REL_HTML,
        ),
        make_capture(
            8,
            increment_page_offset(_SMALL_PAGE_SEARCH_URL, 0),
            make_result_page(make_result_row("007", "5.6.2019 x")),
        ),
        make_capture(10, _FULL_PAGE_SEARCH_URL, make_result_page(*range(200, 225))),
        make_capture(
            11,
            increment_page_offset(_FULL_PAGE_SEARCH_URL, 25),
            make_result_page(101, 225),
            -700,
        ),
        make_capture(12, "https://repo.test/empty", ""),
    ],
    tables.ITEM_PAGES: [
        make_capture(1, 101, ""),
        *[make_capture(5, 101, WIND_THESIS_HTML, 1)] * 2,
        make_capture(6, 101, WIND_THESIS_HTML, 1),
        make_capture(2, "http://other.test/handle/1/0101", DESCRIPTION_FIELDS_HTML, 30),
        make_capture(3, 101, WIND_THESIS_HTML, 31),
        make_capture(4, 103, DESCRIPTION_FIELDS_HTML, 169),
        make_capture(7, 104, MALFORMED_HTML, 168.001),
        make_capture(8, LARGE_ID, FILE_TABLE_HTML, 0.0004),
        make_capture(9, 105, "<h1>Error</h1>", -1),
        make_capture(10, 102, None, -(10**6)),
        make_capture(11, item_url("106/"), WIND_THESIS_HTML),
        make_capture(12, item_url("106\n"), WIND_THESIS_HTML),
        make_capture(13, item_url(2**63), WIND_THESIS_HTML),
        make_capture(14, 1, make_item_page("Title= ", "Degree=doktor"), 23.999),
    ],
    tables.CACHED_PAGES: [
        ("101.html", ""),
        (
            "103.html",
            "\ufeff" + make_item_page("Title=Þak", "Type=master") + "\r\n\r\n",
        ),
        ("0.html", WIND_THESIS_HTML),
        ("2.html", DESCRIPTION_FIELDS_HTML),
        ("3.html", ""),
        ("0104.html", WIND_THESIS_HTML),
        ("104.html.gz", WIND_THESIS_HTML),
        ("104 (1).html", WIND_THESIS_HTML),
        ("104.HTML", WIND_THESIS_HTML),
        ("../105.html", WIND_THESIS_HTML),
        ("%31.html", WIND_THESIS_HTML),
        (f"{2**63}.html", WIND_THESIS_HTML),
    ],
    tables.LOAD_REQUESTS: [
        (2, " 101 ,,007,+7,x,1,\u00a0103,101"),
        (1, "101", f"{item_url(104)}, {item_url('2/')},{item_url(2)}"),
        (3, "105", " "),
        (4, f"102,{LARGE_ID}", ""),
        (5,),
    ],
    tables.THESIS: [
        (1, date(2010, 1, 1), "Straße  maps", "Anna Berg 1985-; ;Jón  Pálsson"),
        (2, None, "STRASSE\u00a0MAPS ", "anna berg 1985-; ;jón pálsson"),
        (3, date(2013, 5, 5), "Cafe\u0301", None),
        (4, date(2027, 1, 1), " ", "Berg, Anna"),
        (101, date(2019, 6, 5), "CAFÉ", "Anna Berg"),
        (103, date(2019, 1, 1)),
        (104, date(2020, 1, 1), "A title", "Anna Berg"),
        (LARGE_ID, None, " ", "Berg, Anna"),
        (999,),
        *[(None, date(2010, 1, 1), "Straße maps", "Anna Berg 1985-; ;Jón Pálsson")] * 2,
    ],
    tables.THESIS_METADATA: [
        {
            "thesis_id": 1,
            "degree_level": "master",
            "sponsor": "Straße  Fund",
            "title_is": "",
        },
        {
            "thesis_id": 2,
            "degree_level": "master",
            "sponsor": "STRASSE FUND",
            "university": "U",
        },
        {
            "thesis_id": 3,
            "degree_level": "master",
            "university": "Unknown",
            "sponsor": " ",
        },
        {"thesis_id": 4, "degree_level": "bachelor", "university": "", "faculty": "F"},
        {
            "thesis_id": 5,
            "degree_level": "Master",
            "sponsor": "Other",
            "raw_keywords": "a;A,, b",
        },
        {"thesis_id": 6, "title_en": "Soil maps", "abstract_en": " Maps\tof soil "},
    ],
    tables.PEOPLE: [
        (2, "Anna Berg", 1985),
        (3, "Berg, Anna"),
        (4, "ANNA BERG", 1950, 2000),
        (5, "nna Berg", 1985),
        (6, "Anna Borg", 1985),
        (7, "Anna Borg"),
        (8, "Annna Berg", 1950),
        (9, "Anna  Berg"),
        (10, ","),
        (11, " "),
        (12, "𝛑", 1),
        (LARGE_ID, "x", 1),
    ],
    tables.THESIS_PEOPLE: [
        (1, 2, "author", 3),
        (1, 3, "author", 3),
        (1, 2, "advisor", 0),
        (1, 77, "advisor", 1),
        (2, 3, "advisor", 0),
        (2, 2, "author", 0),
        (3, 4, "editor", 0),
        (4, 3, "author", 0),
        (50, 8, "author", 0),
        (50, 9, "advisor", 0),
        (51, 9, "author", 0),
        (51, 8, "advisor", 0),
        (101, 12, "author", 0),
        (999, 12, "advisor", 0),
    ],
    tables.KEYWORDS: [
        (1, "Grid", "grid"),
        (2, " Straße ", "strasse"),
        (3, "A", "b"),
        (7, "c", "c"),
    ],
    tables.THESIS_KEYWORDS: [
        *[
            (thesis_id, keyword_id, 0)
            for thesis_id in (1, 2, 3, 101)
            for keyword_id in (1, 2, 99)
        ],
        (3, 3, 1),
    ],
}
