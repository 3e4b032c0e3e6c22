"""Site-specific configuration for a repository: base URL, selectors, labels and text patterns.

Jobs take a `Site`. To harvest another repository, derive one from the default:
`dataclasses.replace(DEFAULT_SITE, base_url="https://example.org", handle_prefix="123")`.
"""

from dataclasses import dataclass

Words = tuple[str, ...]


@dataclass(frozen=True)
class Labels:
    """Labels that identify each metadata field on item pages, in priority order."""

    titles: Words = (
        "DCTERMS.title",
        "DCTERMS.alternative",
        "citation_title",
        "Titill",
        "Title",
        "dc.title",
        "dc_title_alternative",
    )
    alternative_titles: Words = ("DCTERMS.alternative", "dc_title_alternative")
    icelandic_abstracts: Words = ("DCTERMS.abstract", "Útdráttur")
    english_abstracts: Words = ("Abstract", "dc.description.abstract")
    descriptions: Words = ("DCTERMS.description",)
    degrees: Words = ("Námsstig", "Degree", "dc.description.degree")
    types: Words = ("DCTERMS.type", "Type", "dc.type")
    sponsors: Words = ("Styrktaraðili", "Sponsor")
    notes: Words = ("Athugasemdir", "Athugasemd", "Notes", "Note")
    related_urls: Words = ("Tengd vefslóð", "Related URL", "DCTERMS.relation")
    pdf_urls: Words = ("citation_pdf_url", "PDF", "Bitstream")
    subjects: Words = ("DCTERMS.subject", "citation_keywords", "Efnisorð", "dc.subject")
    authors: Words = (
        "DCTERMS.creator",
        "citation_author",
        "Höfundur",
        "Höfundar",
        "Author",
        "dc.contributor.author",
    )
    advisors: Words = (
        "Leiðbeinandi",
        "Leiðbeinendur",
        "Advisor",
        "dc.contributor.advisor",
    )


@dataclass(frozen=True)
class Layout:
    """Locators for HTML elements. Selectors are `tag`, `.class` or `tag.class`."""

    field_block: str = "div.attr"
    field_label: str = ".attrLabel"
    field_content: str = ".attrContent"
    trail: str = "span.trail"
    file_table: str = "table.t-data-grid"
    file_label_header: str = "t4"
    file_type_header: str = "t5"


@dataclass(frozen=True)
class Wording:
    """Terms and patterns matched by the record parsing rules. Terms are lowercase."""

    next_link_texts: Words = ("next", "naesta", "næsta", ">")
    icelandic_letters: str = "áðéíóúýþæö"
    abstract_prefixes: Words = ("íslenskt ágrip", "ágrip")
    note_prefixes: Words = ("athugasemd", "athugsemd")
    note_phrases: Words = ("ritgerðin er lokuð", "vantar forsíðu", "closed")
    ignored_keywords: Words = ("thesis",)
    # File labels that identify the full text, in priority order.
    full_text_labels: Words = ("heildartexti", "meginmál")
    # Degree levels and the substrings that identify them. The first matching level is used.
    degree_cues: tuple[tuple[str, Words], ...] = (
        ("phd", ("doktor", "phd")),
        ("master", ("meist", "master", "msc")),
        ("bachelor", ("bachelor", "b.sc", "bsc")),
    )
    # Matches one person in a longer value: a name with birth/death years, or "Last, First".
    person_pattern: str = (
        "[A-Za-zÁ-ÖÞáðéíóúýþæö][^,0-9]{2,}[0-9]{4}-([0-9]{4})?|[^,]+,[^,]+"
    )


@dataclass(frozen=True)
class Site:
    """Configuration for one repository site."""

    base_url: str = "https://repo.test"
    handle_prefix: str = "99901"
    results_per_page: int = 25
    labels: Labels = Labels()
    layout: Layout = Layout()
    wording: Wording = Wording()

    @property
    def home_url(self) -> str:
        """The base URL with exactly one trailing slash; links are resolved against it."""
        return self.base_url.rstrip("/") + "/"


DEFAULT_SITE = Site()

# Default range of acceptance years covered by a sweep.
SWEEP_YEARS = range(2010, 2027)
