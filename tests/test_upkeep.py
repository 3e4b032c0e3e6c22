"""Tests for clustered compaction, file retention, and dataset publishing."""

import csv
import os
import random
import shutil
import time
from dataclasses import replace
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from repocatalog.plans import publishing
from repocatalog.plans.compaction import compact_tables
from repocatalog.runtime.folders import Folder
from repocatalog.sources import tables
from repocatalog.sources.catalog import copy_into_catalog, open_catalog
from repocatalog.sources.store import open_store
from repocatalog.sources.tables import ITEM_PAGES, KEYWORDS, THESIS, THESIS_METADATA
from repocatalog.streaming.ingest import stream_item_load
from tests.support import (
    make_arrow_table,
    make_capture,
    make_df,
    make_item_page,
    collect_sorted_rows,
)

ZERO_RETENTION = timedelta(0)


def stage_title_update(snapshot, title):
    """Return an uncommitted transaction that updates the title of thesis 1."""
    transaction = snapshot.begin()
    update_df = make_df(snapshot.spark, THESIS, [(1, None, title)])
    transaction.replace(THESIS, update_df, update_df)
    return transaction


def list_files_recursively(folder):
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def backdate_files(folder, hours):
    for path in Path(folder).rglob("*"):
        os.utime(path, (time.time(), path.stat().st_mtime - 3600 * hours))


def test_compacted_files_have_disjoint_keys(spark, tmp_path):
    range_table = replace(THESIS, file_rows=2000)
    hash_table = replace(KEYWORDS, file_rows=2000)
    snapshot = open_store(spark, tmp_path)
    for start in range(3):
        ids_df = spark.range(start, 10_000, 3).repartition(4)
        column_exprs = (
            "NULL date_accepted",
            "'t' title",
            "'a' authors",
            "id keyword",
            "id keyword_norm",
        )
        batch_df = ids_df.selectExpr("*", *column_exprs)
        snapshot = copy_into_catalog(
            snapshot, {range_table: batch_df, hash_table: batch_df}
        )
    compacted = compact_tables(spark, tmp_path).stored

    ids_by_file_df = compacted.read(range_table).selectExpr(
        "id", "input_file_name() AS file"
    )
    id_ranges = collect_sorted_rows(
        ids_by_file_df.groupBy("file").agg({"id": "min", "*": "count"}),
        "min(id)",
        "count(1)",
    )
    assert len(id_ranges) == 5 and all(
        min_id + n == next_min_id
        for (min_id, n), (next_min_id, _) in pairwise(id_ranges)
    )
    buckets = [
        Path(file).parent.name for file in compacted.read(hash_table).inputFiles()
    ]
    assert sorted(buckets) == [f"bucket={n}" for n in range(5)]


def test_streaming_load_disk_usage_is_bounded(spark, tmp_path):
    (tmp_path / "item_pages.parquet").mkdir()
    captures_df = tables.read_stream(spark, tmp_path, ITEM_PAGES)
    folder, sizes = tmp_path / "catalog", []
    for n in range(10):
        batch = make_arrow_table(
            ITEM_PAGES,
            [make_capture(n, 7, make_item_page(f"Title=Version {n}"), hours=n)],
        )
        pq.write_table(batch, tmp_path / "item_pages.parquet" / f"{n}.parquet")
        stream_item_load(
            captures_df, folder, retention=ZERO_RETENTION
        ).awaitTermination()
        catalog_files = list_files_recursively(folder) - list_files_recursively(
            folder / "streams"
        )
        sizes.append(sum(file.stat().st_size for file in catalog_files))
    assert max(sizes[5:]) <= 1.1 * max(sizes[:5])
    assert collect_sorted_rows(
        open_store(spark, folder).read(THESIS_METADATA), "title_en"
    ) == [("Version 9",)]


def test_published_values_round_trip_through_spark_and_csv_readers(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*'"\\,\n\r \ta#😀\0\ufeff\uffff\u2028\x85', '""', "\r\n", "null"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=n % 5)) for n in range(2000)),
        "word " * 50_000,
    ]
    dates = [None, date(19, 6, 5), date(2020, 2, 29)]
    rows_by_table = {
        THESIS: [(n, dates[n % 3]) for n in range(1500)],
        THESIS_METADATA: [(n, text, text) for n, text in enumerate(texts)],
        KEYWORDS: [(n, text, str(n)) for n, text in enumerate(texts)],
        tables.THESIS_KEYWORDS: [(n, n, 0) for n in range(len(texts))],
    }
    dfs_by_table = {
        table: make_df(spark, table, rows) for table, rows in rows_by_table.items()
    }
    catalog = copy_into_catalog(open_catalog(spark, tmp_path / "catalog"), dfs_by_table)
    edition_dir = Path(
        publishing.publish_dataset(spark, catalog.folder, tmp_path / "out")
    )

    published_df = publishing.read_dataset(spark, tmp_path / "out")
    expected_dates = [dates[n % 3] if n < 1500 else None for n in range(len(texts))]
    assert collect_sorted_rows(
        published_df, "thesis_id", "year", "date_accepted", "title_en", "keywords"
    ) == [
        (n, day and day.year, day, text, [text])
        for n, (day, text) in enumerate(zip(expected_dates, texts))
    ]
    assert {path.name[5:] for path in edition_dir.glob("year=*")} == {
        "19",
        "2020",
        "undated",
    }
    csv.field_size_limit(1 << 20)
    titles = {}
    for path in edition_dir.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records = csv.DictReader(file, strict=True)
            titles |= {
                int(record["thesis_id"]): record["title_is"] for record in records
            }
    assert titles == {n: text or "" for n, text in enumerate(texts)}


def test_republishing_replaces_edition_atomically(spark, tmp_path, monkeypatch, caplog):
    def publish(thesis_id, output_dir):
        dfs_by_table = {
            THESIS_METADATA: make_df(spark, THESIS_METADATA, [(thesis_id,)])
        }
        catalog = copy_into_catalog(
            open_catalog(spark, tmp_path / "catalog"), dfs_by_table
        )
        return Path(publishing.publish_dataset(spark, catalog.folder, output_dir))

    def read_published_ids(output_dir):
        return [
            thesis_id
            for (thesis_id,) in collect_sorted_rows(
                publishing.read_dataset(spark, output_dir), "thesis_id"
            )
        ]

    output_dir = publish(1, tmp_path / "out").parent
    with monkeypatch.context() as patches:
        patches.setattr(publishing, "_WHOLE", "_NEVER_FINISHED")
        patches.setattr(Folder, "remove_own", lambda *_: True)
        publish(2, output_dir)
    assert read_published_ids(output_dir) == [1]
    assert [publish(3, output_dir)] == list(
        output_dir.iterdir()
    ) and read_published_ids(output_dir) == [1, 2, 3]

    previous_run_dir = shutil.copytree(output_dir, tmp_path / "of an earlier run")
    publish(4, previous_run_dir)
    assert (
        read_published_ids(previous_run_dir) == [1, 2, 3, 4]
        and len(list(previous_run_dir.iterdir())) == 2
    )
    assert "superseded: edition-000003" in caplog.text
