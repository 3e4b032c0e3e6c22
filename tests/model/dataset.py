"""Read the Parquet tables in a data directory as lists of dictionaries."""

from collections import defaultdict
from functools import cache
from operator import itemgetter

import pyarrow.parquet as pq

from tests.model.pages import as_bigint, item_id

capture_sort_key = itemgetter("fetched_at", "page_id")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@cache
def _rows(path):
    return pq.read_table(path).to_pylist()


class Dataset:
    def __init__(self, data_dir):
        self.folder = data_dir

    def __getitem__(self, table):
        return _rows(f"{self.folder}/{table}.parquet")

    def by(self, table, key):
        return {row[key]: row for row in self[table] if row[key] is not None}

    def captures(self, log_table):
        """Return the rows of a capture log, deduplicated by `page_id`, in arrival order."""
        return [row for _, row in sorted(self.by(log_table, "page_id").items())]

    def histories(self, log_table, url_to_key=item_id):
        """Group captures with non-empty HTML by key, ordered from earliest to latest."""
        valid_captures = sorted(
            filter(itemgetter("html"), self.captures(log_table)), key=capture_sort_key
        )
        histories = group_by_key(
            (url_to_key(row["url"]), row) for row in valid_captures
        )
        return {key: rows for key, rows in histories.items() if key is not None}

    def first_pages(self):
        histories = self.histories("item_pages")
        return {item: histories[item][0]["html"] for item in sorted(histories)}

    def cached_pages(self):
        files = {
            row["file_name"]: row["html"] for row in self["cached_pages"] if row["html"]
        }
        item_ids = {as_bigint(name.removesuffix(".html")) for name in files} - {None}
        return {
            item: files[f"{item}.html"]
            for item in sorted(item_ids)
            if f"{item}.html" in files
        }

    def links(self, table, column, role=None):
        """Return the people or keywords linked to each thesis."""
        rows = (row for row in self[table] if role is None or row["role"] == role)
        return group_by_key((row["thesis_id"], row[column]) for row in rows)
