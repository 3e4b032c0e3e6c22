"""Expected results of the load jobs, computed one item at a time with an in-memory catalog."""

from collections import Counter
from itertools import count

from tests.model import harvest
from tests.model.dataset import group_by_key
from tests.model.pages import BASE_URL, item_id, page

ITEM_URL_PREFIX = f"{BASE_URL}handle/99901/"


def or_unknown(name):
    return "Unknown" if name is None else name


class DimensionTable:
    """Rows with a surrogate id and a unique natural key. New keys are assigned the next id."""

    def __init__(self, rows, *key_columns):
        self.identity = key_columns
        self.rows = {row["id"]: row | {"is_new": False} for row in rows}
        rows_by_id_desc = (
            self.rows[row_id] for row_id in sorted(self.rows, reverse=True)
        )
        self.ids = {
            tuple(map(row.get, key_columns)): row["id"] for row in rows_by_id_desc
        }
        self.unused_ids = count(max(self.rows, default=0) + 1)

    def id_of(self, **row):
        key = tuple(map(row.get, self.identity))
        if key not in self.ids:
            self.ids[key] = new_id = next(self.unused_ids)
            self.rows[new_id] = row | {"id": new_id, "is_new": True}
        return self.ids[key]


class Catalog:
    def __init__(self, data=None):
        data = data or group_by_key([])
        self.metadata = {row["thesis_id"]: row for row in data["thesis_metadata"]}
        self.people = DimensionTable(data["people"], "name", "year_born")
        self.keywords = DimensionTable(data["keywords"], "keyword_norm")
        self.credits = group_by_key(
            (row["thesis_id"], row) for row in data["thesis_people"]
        )
        self.subjects = group_by_key(
            (row["thesis_id"], row) for row in data["thesis_keywords"]
        )
        self.loaded = set()

    def load(self, pages, items=None):
        for item in filter(pages.get, pages if items is None else items):
            parsed = page(pages[item])
            key = {"thesis_id": item}
            person_links = {}
            for role, position, name, birth_year, death_year in parsed.mentions:
                person_id = self.people.id_of(
                    name=name, year_born=birth_year, year_died=death_year
                )
                link = key | {
                    "person_id": person_id,
                    "role": role,
                    "sort_order": position,
                }
                person_links.setdefault((person_id, role), link)
            self.metadata[item] = key | parsed.record
            self.credits[item] = list(person_links.values())
            self.subjects[item] = []
            for position, (normalized, keyword) in enumerate(parsed.keywords.items()):
                keyword_id = self.keywords.id_of(
                    keyword_norm=normalized, keyword=keyword
                )
                self.subjects[item].append(
                    key | {"keyword_id": keyword_id, "sort_order": position}
                )
            self.loaded.add(item)
        return self

    def links(self, item):
        return self.credits[item] + self.subjects[item]

    def links_of(self, item):
        return {
            "authors": [
                link for link in self.credits[item] if link["role"] == "author"
            ],
            "advisors": [
                link for link in self.credits[item] if link["role"] == "advisor"
            ],
            "keywords": self.subjects[item],
        }

    def counts(self, item):
        return {f"n_{kind}": len(links) for kind, links in self.links_of(item).items()}

    def names(self, item):
        def lookup_names(links, dimension, key, column):
            ordered = sorted((link["sort_order"], link[key]) for link in links)
            return [
                dimension.rows[i][column] for _, i in ordered if i in dimension.rows
            ] or None

        links = self.links_of(item)
        return {
            "authors": lookup_names(links["authors"], self.people, "person_id", "name"),
            "advisors": lookup_names(
                links["advisors"], self.people, "person_id", "name"
            ),
            "keywords": lookup_names(
                links["keywords"], self.keywords, "keyword_id", "keyword"
            ),
        }

    def flags(self, item):
        return dict.fromkeys(("is_new", "reloaded"), item in self.loaded)

    def wide(self):
        return [
            row | self.names(item) | self.counts(item) | self.flags(item)
            for item, row in self.metadata.items()
        ]

    def flagged(self, links):
        return [link | self.flags(item) for item in links for link in links[item]]

    def trend(self, thesis):
        groups = Counter(
            (date_accepted.year, or_unknown(row["university"]), row["degree_level"])
            for item, row in self.metadata.items()
            if row["degree_level"] in ("bachelor", "master")
            and (date_accepted := thesis.get(item, {}).get("date_accepted"))
        )
        columns = ("year", "university", "degree_level", "thesis_count")
        return [dict(zip(columns, (*group, n))) for group, n in groups.items()]


def after_pending_load(data, thesis=None):
    catalog = Catalog(data)
    pending = (thesis or data.by("thesis", "id")).keys() - catalog.metadata.keys()
    return catalog.load(data.first_pages() | data.cached_pages(), sorted(pending))


def _load_latest_pages(data):
    latest_captures = {
        item: rows[-1] for item, rows in data.histories("item_pages").items()
    }
    return latest_captures, Catalog(data).load(
        {item: row["html"] for item, row in latest_captures.items()}
    )


def load_pending_items(data):
    return after_pending_load(data).wide()


def get_requested_items(data):
    urls = []
    for _, request in sorted(data.by("load_requests", "request_id").items()):
        prefix = "" if request["urls"] else ITEM_URL_PREFIX
        urls += [
            prefix + entry.strip()
            for entry in (request["urls"] or request["ids"] or "").split(",")
        ]
    return dict.fromkeys(map(item_id, urls))


def reload_requested_items(data):
    pages = data.first_pages() | data.cached_pages()
    return Catalog(data).load(pages, get_requested_items(data)).wide()


def resume_interrupted_load(data):
    catalog = after_pending_load(data)
    statuses = dict.fromkeys(catalog.metadata, "stored") | dict.fromkeys(
        catalog.loaded, "loaded"
    )
    for item in data.by("thesis", "id"):
        yield {
            "thesis_id": item,
            "status": statuses.get(item, "missing"),
            **catalog.counts(item),
        }


def rebuild_catalog_from_cache(data):
    return Catalog().load(data.cached_pages()).wide()


def refresh_catalog(data):
    thesis, _ = harvest.sweep(data)
    return after_pending_load(data, thesis).trend(thesis)


def degree_trend_from_pages(data):
    thesis = {row["id"]: row for row in reversed(harvest.extract_listing_rows(data))}
    return Catalog().load(data.first_pages()).trend(thesis)


def upsert_people(data):
    return Catalog(data).load(data.first_pages()).people.rows.values()


def upsert_keywords(data):
    return Catalog(data).load(data.first_pages()).keywords.rows.values()


def replace_people_links(data):
    catalog = Catalog(data).load(data.first_pages())
    return catalog.flagged(catalog.credits)


def replace_keyword_links(data):
    catalog = Catalog(data).load(data.first_pages())
    return catalog.flagged(catalog.subjects)


def stream_item_load(data):
    latest_captures, catalog = _load_latest_pages(data)
    for row in catalog.wide():
        yield row | {
            "page_id": latest_captures.get(row["thesis_id"], {}).get("page_id")
        }


def stream_degree_trend(data):
    return _load_latest_pages(data)[1].trend(data.by("thesis", "id"))


def repair_catalog(data):
    catalog = Catalog(data)
    dimensions = [
        ("people", catalog.people, "thesis_people", catalog.credits, "person_id"),
        (
            "keywords",
            catalog.keywords,
            "thesis_keywords",
            catalog.subjects,
            "keyword_id",
        ),
    ]
    actions = Counter(
        ("thesis", None, "null_id") for row in data["thesis"] if row["id"] is None
    )
    for _, dimension, table, links, foreign_key in dimensions:
        for link in data[table]:
            if (
                link["thesis_id"] not in catalog.metadata
                or link[foreign_key] not in dimension.rows
            ):
                links[link["thesis_id"]].remove(link)
                actions[table, link["thesis_id"], "dangling"] += 1
    unlinked = [
        item for item in sorted(catalog.metadata) if not any(catalog.links(item))
    ]
    catalog.load(data.first_pages() | data.cached_pages(), unlinked)
    for item in unlinked:
        action = "reloaded" if item in catalog.loaded else "needs_page"
        actions["thesis_metadata", item, action] = len(catalog.links(item))
    for table, dimension, _, links, foreign_key in dimensions:
        referenced_ids = {link[foreign_key] for item in links for link in links[item]}
        actions.update(
            (table, key, "unused") for key in dimension.rows.keys() - referenced_ids
        )
    columns = ("relation", "id", "action", "n_rows")
    return [dict(zip(columns, (*action, n_rows))) for action, n_rows in actions.items()]


def run_catalog_reports(data):
    catalog = after_pending_load(data)
    thesis_rows = data["thesis"]
    missing_ids = [
        row["id"] for row in thesis_rows if row["id"] not in catalog.metadata
    ]
    fields = (
        "title_is",
        "title_en",
        "abstract_is",
        "abstract_en",
        "sponsor",
        "pdf_url",
    )
    year_counts = Counter(
        row["date_accepted"] and row["date_accepted"].year for row in thesis_rows
    )
    reports = {
        "counts_per_year": year_counts.items(),
        "metadata_coverage": [
            (len(thesis_rows), len(thesis_rows) - len(missing_ids), len(missing_ids))
        ],
        "missing_metadata": [
            (n, None if n is None else f"{ITEM_URL_PREFIX}{n}") for n in missing_ids
        ],
        "completeness_flags": [
            (item, *("false" if row[field] is None else "true" for field in fields))
            for item, row in catalog.metadata.items()
        ],
        "degree_trend": [
            row.values() for row in catalog.trend(data.by("thesis", "id"))
        ],
    }
    for name, rows in reports.items():
        for row_no, row in enumerate(
            sorted(rows, key=lambda row: [(v is None, v) for v in row])
        ):
            cells = [None if value is None else str(value) for value in row]
            yield {"report": name, "row_no": row_no, "cells": cells}
