"""Reference implementations of the read-only item page queries."""

import re

from repocatalog.sources.tables import RECORD_FIELDS
from tests.model.dataset import group_by_key
from tests.model.pages import item_id, page
from tests.model.vocabulary import LABELS


def _pages(data):
    for capture in data.captures("item_pages"):
        yield capture | {"thesis_id": item_id(capture["url"])}, page(capture["html"])


def _extract_records(data):
    return [capture | parsed.record for capture, parsed in _pages(data)]


pick_pdf = resolve_hierarchy = resolve_titles = resolve_abstracts = _extract_records
resolve_notes = classify_degrees = normalize_types = _extract_records


def build_metadata(data):
    return [
        row
        for row in _extract_records(data)
        if row["html"] and row["thesis_id"] is not None
    ]


def extract_field_pairs(data):
    for capture, parsed in _pages(data):
        for pos, (source, label, value) in enumerate(parsed.pairs):
            yield capture | {
                "pos": pos,
                "source": source,
                "label": label,
                "value": value,
            }


def collect_fields(data):
    for capture, parsed in _pages(data):
        for key, (label, values) in parsed.fields.items():
            summary = {"first_value": values[0], "joined_values": "; ".join(values)}
            yield capture | {
                "label_key": key,
                "label": label,
                "field_values": values,
            } | summary


def extract_file_rows(data):
    for capture, parsed in _pages(data):
        for pos, (label, file_type, href) in enumerate(parsed.files):
            yield capture | {
                "pos": pos,
                "label": label,
                "file_type": file_type,
                "href": href,
            }


def split_keywords(data):
    for capture, parsed in _pages(data):
        for pos, (normalized, keyword) in enumerate(parsed.keywords.items()):
            yield capture | {
                "sort_order": pos,
                "keyword": keyword,
                "keyword_norm": normalized,
            }


def split_people(data):
    columns = ("role", "sort_order", "name", "year_born", "year_died")
    for capture, parsed in _pages(data):
        yield from (
            capture | dict(zip(columns, mention)) for mention in parsed.mentions
        )


def is_person_candidate(text):
    masked = re.sub("[0-9]", "9", text)
    return (
        masked.endswith(("9999-", "9999-9999"))
        or (len(masked) <= 120 and "9999" in re.split(r"\W", masked))
        or (masked.count(",") == 1 and "," in masked[1:-1])
    )


def flag_person_candidates(data):
    return [
        p | {"is_candidate": is_person_candidate(p["value"])}
        for p in extract_field_pairs(data)
    ]


def quarantine_item_pages(data):
    for capture, parsed in _pages(data):
        checks = {
            "bad_url": capture["thesis_id"] is None,
            "failed": not capture["html"],
            "no_fields": not parsed.pairs,
            "no_title": not parsed.tidy_values(LABELS.titles),
            "ok": True,
        }
        yield capture | {"verdict": next(filter(checks.get, checks))}


def profile_field_labels(data):
    groups = group_by_key(
        ((p["source"], p["label"].lower()), p) for p in extract_field_pairs(data)
    )
    for (source, key), pairs in groups.items():
        yield {
            "source": source,
            "label_key": key,
            "n_pairs": len(pairs),
            "n_pages": len({pair["page_id"] for pair in pairs}),
            "n_items": len({pair["thesis_id"] for pair in pairs} - {None}),
            "n_values": len({pair["value"] for pair in pairs}),
            "first_seen": min(pair["fetched_at"] for pair in pairs),
            "last_seen": max(pair["fetched_at"] for pair in pairs),
        }


def unmapped_labels(data):
    mapped_labels = {
        label.lower() for labels in vars(LABELS).values() for label in labels
    }
    groups = group_by_key(
        (pair["label"].lower(), pair) for pair in flag_person_candidates(data)
    )
    for key, pairs in groups.items():
        if key not in mapped_labels:
            yield {
                "label_key": key,
                "n_pairs": len(pairs),
                "n_pages": len({pair["page_id"] for pair in pairs}),
                "person_share": sum(pair["is_candidate"] for pair in pairs)
                / len(pairs),
                "example": pairs[0]["value"],
            }


def metadata_changes(data):
    stored = data.by("thesis_metadata", "thesis_id")
    histories = data.histories("item_pages")
    for thesis_id in stored.keys() & histories.keys():
        capture = histories[thesis_id][-1] | {"thesis_id": thesis_id}
        for field in RECORD_FIELDS:
            old = stored[thesis_id][field]
            new = page(capture["html"]).record[field]
            if old != new:
                yield capture | {"field": field, "stored_value": old, "page_value": new}
