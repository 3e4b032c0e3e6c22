"""Reference parser for a single search result page or item page."""

import re
from datetime import date
from functools import cache, cached_property
from urllib.parse import urljoin

from tests.model.markup import parse_html, squeeze
from tests.model.vocabulary import LABELS, WORDING

BASE_URL = "https://repo.test/"
PERSON_PATTERN = re.compile(WORDING.person_pattern)
BREADCRUMB_FIELDS = ("university", "faculty", "study_category", "thesis_type_label")


def head(values):
    return next(iter(values), None)


def join_with_semicolons(values):
    return "; ".join(filter(None, values)) or None


def as_bigint(text):
    return int(text) if re.fullmatch("[0-9]+", text) and int(text) < 2**63 else None


def item_id(url):
    *_, marker, prefix, suffix = ["", "", "", *url.split("/")[1:]]
    return (
        as_bigint(suffix)
        if marker == "handle" and re.fullmatch("[0-9]+", prefix)
        else None
    )


def parse_date(text):
    if not re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", text or ""):
        return None
    try:
        return date(*map(int, reversed(text.split("."))))
    except ValueError:
        return None


def first_spellings(values):
    spellings = {}
    for text in filter(None, map(squeeze, values)):
        spellings.setdefault(text.casefold(), text)
    return spellings


def has_special_letter(text):
    return not set(WORDING.icelandic_letters).isdisjoint(text.lower())


@cache
def page(html):
    return Page(html)


class Page:
    def __init__(self, html):
        self.root = parse_html(html)

    @cached_property
    def results(self):
        rows = [
            (head(row.links), row.below("th", "td")) for row in self.root.below("tr")
        ]
        item_rows = [
            (a, cells) for a, cells in rows if a and "/handle/" in a.attrs["href"]
        ]
        valid_rows = [(a, cells) for a, cells in item_rows if cells[2:]]
        return [
            {
                "row_pos": pos,
                "item_url": (url := urljoin(BASE_URL, a.attrs["href"])),
                "id": as_bigint(url.rpartition("/")[2]) if "/handle/" in url else None,
                "date_text": cells[0].text,
                "date_accepted": parse_date(cells[0].text),
                "title": a.text,
                "authors": cells[2].text,
            }
            for pos, (a, cells) in enumerate(valid_rows)
        ]

    @cached_property
    def next_url(self):
        text_links = [
            a
            for a in self.root.links
            if (a.text or "").lower() in WORDING.next_link_texts
        ]
        rel_links = [
            a for a in self.root.below("a") if "next" in a.attrs.get("rel", "")
        ]
        candidates = text_links + [a for a in rel_links[:1] if a.attrs.get("href")]
        return head(urljoin(BASE_URL, a.attrs["href"]) for a in candidates)

    @cached_property
    def pairs(self):
        return [
            (source, label if source == 2 else label.rstrip(":"), value)
            for source, label, value in self._candidate_pairs()
            if label and value
        ]

    def _candidate_pairs(self):
        find_all = self.root.below
        cell_pairs = (row.below("th", "td")[:2] for row in find_all("tr"))
        yield from (
            (0, cells[0].text, cells[1].text) for cells in cell_pairs if cells[1:]
        )
        yield from (
            (1, dt.text, dd.text)
            for dt in find_all("dt")
            for dd in dt.later_siblings("dd")[:1]
        )
        for get in (node.attrs.get for node in find_all("meta")):
            yield 2, get("name") or get("property"), squeeze(get("content")) or get(
                "content"
            )
        for block in find_all("div", css="attr"):
            labels = block.below(css="attrLabel")
            bodies = block.below(css="attrContent")
            for label, body in zip(labels[:1], bodies):
                yield from (
                    (3, label.text, node.text) for node in body.below("li") or [body]
                )

    @cached_property
    def fields(self):
        """Map each lowercase label to its last distinct spelling and that spelling's values."""
        spellings = dict.fromkeys(label for _, label, _ in self.pairs)
        return {
            spelling.lower(): (
                spelling,
                [v for _, label, v in self.pairs if label == spelling],
            )
            for spelling in spellings
        }

    def values(self, labels):
        return [
            value
            for label in labels
            for value in self.fields.get(label.lower(), ("", []))[1]
        ]

    def tidy_values(self, labels):
        return list(filter(None, map(squeeze, self.values(labels))))

    @cached_property
    def trail(self):
        breadcrumbs = {
            a for span in self.root.below("span", css="trail") for a in span.below("a")
        }
        return [a.text for a in self.root.below("a") if a in breadcrumbs and a.text]

    @cached_property
    def files(self):
        def get_cell_text(row, header):
            return head(
                td.text for td in row.below("td")[::-1] if header in td.words("headers")
            )

        return [
            (
                get_cell_text(row, "t4"),
                get_cell_text(row, "t5"),
                head(a.attrs["href"] for a in row.links),
            )
            for table in self.root.below("table", css="t-data-grid")[:1]
            for row in table.below("tr")
            if any(row in body.below("tr") for body in table.below("tbody"))
        ]

    @cached_property
    def keywords(self):
        """Map each case-folded keyword to its first spelling, preserving order."""
        terms = re.split("[;,]", ";".join(self.values(LABELS.subjects)))
        return {
            key: text for key, text in first_spellings(terms).items() if key != "thesis"
        }

    @cached_property
    def mentions(self):
        """Return (role, position, name, birth year, death year) for each author and advisor."""
        mentions = []
        for role, labels in (("author", LABELS.authors), ("advisor", LABELS.advisors)):
            texts = [
                squeeze(text)
                for value in self.values(labels)
                for text in [match[0] for match in PERSON_PATTERN.finditer(value)]
                or [value]
            ]
            for pos, text in enumerate(filter(None, texts)):
                name, _, last_token = text.rpartition(" ")
                if name and re.fullmatch("[0-9]{4}-([0-9]{4})?", last_token):
                    mentions.append(
                        (role, pos, name, *map(as_bigint, last_token.split("-")))
                    )
                else:
                    mentions.append((role, pos, text, None, None))
        return mentions

    @cached_property
    def record(self):
        breadcrumbs = dict(
            zip(BREADCRUMB_FIELDS, self.trail + [None] * len(BREADCRUMB_FIELDS))
        )
        return {
            **self._titles(),
            **self._abstracts(),
            **self._notes(),
            **self._degree(),
            **breadcrumbs,
            "trail": self.trail,
            "institution": breadcrumbs["university"],
            "school": breadcrumbs["faculty"],
            "sponsor": head(self.values(LABELS.sponsors)),
            "related_url": head(self.values(LABELS.related_urls)),
            "raw_keywords": join_with_semicolons(self.keywords.values()),
            "pdf_url": self._pdf_url(),
        }

    def _titles(self):
        titles = self.tidy_values(LABELS.titles)
        titles_is = list(filter(has_special_letter, titles)) or self.values(
            LABELS.alternative_titles
        )
        return {
            "title_is": join_with_semicolons(first_spellings(titles_is).values()),
            "title_en": head(
                title for title in titles if not has_special_letter(title)
            ),
        }

    def _abstracts(self):
        abstract_is = head(self.values(LABELS.icelandic_abstracts))
        abstract_en = head(self.values(LABELS.english_abstracts))
        if (
            abstract_is is not None
            and abstract_en is None
            and not has_special_letter(abstract_is)
        ):
            abstract_is, abstract_en = abstract_en, abstract_is
        fallbacks = [
            text[len(prefix) :].removeprefix(":").strip()
            for text in self.tidy_values(LABELS.descriptions)
            for prefix in WORDING.abstract_prefixes
            if text.casefold().startswith(prefix)
        ]
        return {
            "abstract_is": head(filter(None, [abstract_is, *reversed(fallbacks)])),
            "abstract_en": abstract_en,
        }

    def _notes(self):
        def extract_note(text):
            normalized = text.casefold()
            if normalized.startswith(WORDING.note_prefixes):
                return text.partition(":")[2].strip() or text
            match = re.search("|".join(WORDING.note_phrases), normalized)
            return (
                text
                if match and not normalized.startswith(WORDING.abstract_prefixes)
                else None
            )

        notes = {
            "labelled_note": join_with_semicolons(self.values(LABELS.notes)),
            "described_note": join_with_semicolons(
                map(extract_note, self.tidy_values(LABELS.descriptions))
            ),
        }
        return notes | {
            "note": join_with_semicolons(dict.fromkeys(map(squeeze, notes.values())))
        }

    def _degree(self):
        degrees = self.values(LABELS.degrees)[:1]
        types = self.values(LABELS.types)
        level = head(
            level
            for text in degrees + types
            for level, keywords in WORDING.degree_cues
            if any(keyword in text.lower() for keyword in keywords)
        )
        distinct_types = first_spellings(types)
        type_labels = list(distinct_types.values())
        if level == "master":
            normalized = dict.fromkeys(
                "Thesis" if key == "thesis" else "Master's" if "master" in key else text
                for key, text in distinct_types.items()
                if "graduate diploma" not in key
            )
            type_labels = sorted(
                normalized, key=lambda text: (text != "Thesis", text != "Master's")
            )
        thesis_type = "; ".join(type_labels) if types else None
        return {
            "degree_text": head(degrees),
            "degree_level": level,
            "thesis_type": thesis_type,
        }

    def _pdf_url(self):
        ranked = sorted(
            (
                [
                    word not in (label or "").casefold()
                    for word in WORDING.full_text_labels
                ],
                pos,
                href,
            )
            for pos, (label, file_type, href) in enumerate(self.files)
            if href is not None and (file_type or "").casefold() == "pdf"
        )
        return head(
            [urljoin(BASE_URL, href) for *_, href in ranked]
            + self.values(LABELS.pdf_urls)
        )
