"""Site labels and phrases, defined separately from the library so tests catch errors in either."""

from types import SimpleNamespace

# Source labels for each field, highest priority first.
_LABELS = {
    "titles": "DCTERMS.title | DCTERMS.alternative | citation_title | Titill | Title | dc.title"
    " | dc_title_alternative",
    "alternative_titles": "DCTERMS.alternative | dc_title_alternative",
    "icelandic_abstracts": "DCTERMS.abstract | Útdráttur",
    "english_abstracts": "Abstract | dc.description.abstract",
    "descriptions": "DCTERMS.description",
    "degrees": "Námsstig | Degree | dc.description.degree",
    "types": "DCTERMS.type | Type | dc.type",
    "sponsors": "Styrktaraðili | Sponsor",
    "notes": "Athugasemdir | Athugasemd | Notes | Note",
    "related_urls": "Tengd vefslóð | Related URL | DCTERMS.relation",
    "pdf_urls": "citation_pdf_url | PDF | Bitstream",
    "subjects": "DCTERMS.subject | citation_keywords | Efnisorð | dc.subject",
    "authors": "DCTERMS.creator | citation_author | Höfundur | Höfundar | Author"
    " | dc.contributor.author",
    "advisors": "Leiðbeinandi | Leiðbeinendur | Advisor | dc.contributor.advisor",
}
LABELS = SimpleNamespace(
    **{field: tuple(text.split(" | ")) for field, text in _LABELS.items()}
)

# Keywords and the person name regex used by the record extraction rules.
WORDING = SimpleNamespace(
    next_link_texts=("next", "naesta", "næsta", ">"),
    icelandic_letters="áðéíóúýþæö",
    abstract_prefixes=("íslenskt ágrip", "ágrip"),
    note_prefixes=("athugasemd", "athugsemd"),
    note_phrases=("ritgerðin er lokuð", "vantar forsíðu", "closed"),
    ignored_keywords=("thesis",),
    full_text_labels=("heildartexti", "meginmál"),
    degree_cues=(
        ("phd", ("doktor", "phd")),
        ("master", ("meist", "master", "msc")),
        ("bachelor", ("bachelor", "b.sc", "bsc")),
    ),
    person_pattern="[A-Za-zÁ-ÖÞáðéíóúýþæö][^,0-9]{2,}[0-9]{4}-([0-9]{4})?|[^,]+,[^,]+",
)
