"""Tests for parsing page fields into records, using the reference model and worked examples."""

import random
from dataclasses import asdict, replace

from repocatalog import DEFAULT_SITE, Labels, Layout
from repocatalog.operators.records import parse_records
from repocatalog.sources.tables import ITEM_PAGES, RECORD_FIELDS
from tests.model.vocabulary import LABELS, WORDING
from tests.odd_tables import WIND_THESIS_HTML
from tests.support import (
    make_df,
    collect_records,
)

# Synthetic fragments for generating random field values.
TEXT_FRAGMENTS = [
    *[
        "Ágrip",
        "ÍSLENSKT ÁGRIP",
        "íſlenſkt ágrip",
        "Athugasemdir",
        "athugsemd",
        "ENCLOSED",
    ],
    *[
        "Vantar forsíðu",
        "Thesis",
        "THESIS",
        "Master's",
        "MSc",
        "B.Sc",
        "Ph.D.",
        "doktor",
    ],
    *[
        "Graduate diploma",
        "Straße",
        "STRASSE",
        "ΟΔΟΣ",
        "οδος",
        "İ",
        "ı",
        "Þak",
        "Cafe\u0301",
        "𝛑",
    ],
    *[
        "Anna Berg",
        "Úlfar",
        " 1985-",
        "2001",
        ":",
        ":",
        ";",
        ",",
        ",",
        " ",
        " ",
        "\u00a0",
        "\n",
    ],
]


def test_default_site_has_expected_vocabulary():
    assert asdict(DEFAULT_SITE.labels) == vars(LABELS)
    assert asdict(DEFAULT_SITE.wording) == vars(WORDING)


def test_each_label_is_parsed_and_takes_precedence_over_later_labels(spark):
    output_column_by_field = {
        "titles": "title_en",
        "alternative_titles": "title_is",
        "icelandic_abstracts": "abstract_en",
        "english_abstracts": "abstract_en",
        "descriptions": "described_note",
        "degrees": "degree_text",
        "types": "thesis_type",
        "sponsors": "sponsor",
        "notes": "labelled_note",
        "related_urls": "related_url",
        "pdf_urls": "pdf_url",
        "subjects": "raw_keywords",
        "authors": "author_mentions",
        "advisors": "advisor_mentions",
    }

    def make_page(preferred_label, *fallback_labels):
        rows = [
            *((label, "other") for label in fallback_labels),
            (preferred_label, "closed"),
        ]
        return "".join(
            f"<tr><th>{label}:</th><td>{value}</td></tr>" for label, value in rows
        )

    pages = [
        (output_column_by_field[field], make_page(*labels[rank:]))
        for field, labels in vars(LABELS).items()
        for rank in range(len(labels))
    ]
    columns = sorted(set(output_column_by_field.values()))
    pages_df = make_df(spark, "shown_in string, html string", pages)
    records = collect_records(parse_records(pages_df, columns))
    assert len(records) == 46
    for record in records:
        assert "".join(record[record["shown_in"]]).startswith("closed"), record


def test_parses_all_record_fields(spark):
    (record,) = collect_records(
        parse_records(
            make_df(spark, "html string", [(WIND_THESIS_HTML,)]), RECORD_FIELDS
        )
    )
    assert record == {
        "title_is": "Vindorka á Íslandi",
        "title_en": "Wind power in Iceland",
        "abstract_is": "Við skoðum vind.",
        "abstract_en": "We model wind.",
        "degree_level": "master",
        "thesis_type": "Thesis; Master's",
        "sponsor": "Energy Fund",
        "note": "Lokuð til 2030",
        "related_url": "https://example.org/wind",
        "raw_keywords": "Orka; Wind; Grid",
        "pdf_url": "https://repo.test/full.pdf",
        "institution": "North University",
        "school": "Engineering",
        "university": "North University",
        "faculty": "Engineering",
        "study_category": "Energy",
        "thesis_type_label": "Final projects",
    }


def test_parses_records_with_custom_site_profile(spark):
    site = replace(
        DEFAULT_SITE,
        labels=Labels(titles=("L'intitulé",), sponsors=()),
        layout=Layout(
            field_block="p.row", field_label="b", field_content="i", trail="nav"
        ),
    )
    html = "<nav><a>Uni</a></nav><p class=row><b>L'INTITULÉ:</b><i>Maps</i></p>"
    pages_df = make_df(spark, "html string", [(html,)])
    records_df = parse_records(pages_df, ["title_en", "sponsor", "university"], site)
    assert tuple(records_df.first()) == ("Maps", None, "Uni")
