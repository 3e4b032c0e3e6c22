"""End-to-end tests of typical CLI workflows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from repocatalog.cli import main
from repocatalog.plans.reports import REPORTS, run_reports
from repocatalog.queries.workspace import create_working_catalog
from repocatalog.sources.listing_index import INDEXED_PAGES
from repocatalog.sources.page_cache import ADDED_PAGES
from repocatalog.sources.store import open_store
from repocatalog.sources.tables import (
    CATALOG_TABLES,
    ITEM_PAGES,
    LISTING_PAGES,
    THESIS,
    THESIS_METADATA,
    table_path,
)
from tests.odd_tables import LARGE_ID, WIND_THESIS_HTML
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_capture,
    expected_rows,
    make_result_page,
    collect_sorted_rows,
)


def run(*args):
    main([str(arg) for arg in args])


def test_search_load_export_and_query(spark, odd_dir, tmp_path, capsys):
    data_args = ("--data", odd_dir)
    catalog_args = ("--catalog", tmp_path / "catalog")
    run("init", *catalog_args)
    assert "CREATE TABLE keywords (id bigint," in capsys.readouterr().out

    run("search", *data_args, *catalog_args, "--location", "99901 1", "--year", 2019)
    run(
        "load",
        *data_args,
        *catalog_args,
        "--cache",
        tmp_path / "cache",
        "--ids",
        "101, 7",
    )
    store = open_store(spark, tmp_path / "catalog")
    assert collect_sorted_rows(store.read(THESIS), "id") == [
        (101,),
        (102,),
        (103,),
        (104,),
        (LARGE_ID,),
    ]

    run("export", tmp_path / "plain", *catalog_args)
    run(
        "query",
        "metadata_coverage",
        "--data",
        tmp_path / "plain",
        "--output",
        tmp_path / "out",
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(5, 1, 4)]

    report_args = ("--output", tmp_path / "reports", "--base-url", "https://other.test")
    run("report", "metadata_coverage", "missing_metadata", *catalog_args, *report_args)
    coverage, missing = (
        collect_sorted_rows(spark.read.parquet(str(path)))
        for path in sorted(report_args[1].iterdir())
    )
    assert coverage == [(5, 1, 4)] and missing[0] == (
        102,
        "https://other.test/handle/99901/102",
    )
    assert open_store(spark, tmp_path / "catalog") == store


def test_each_report_matches_its_query(spark, odd_dir):
    catalog = create_working_catalog(spark, odd_dir, *CATALOG_TABLES)
    for name, report_df in run_reports(spark, catalog.folder, REPORTS).items():
        assert_same_rows(report_df, expected_rows(name, odd_dir))


def test_rebuild_from_imported_pages_with_custom_base_url(spark, tmp_path, capsys):
    (tmp_path / "7.html").write_text(WIND_THESIS_HTML, encoding="utf-8")
    cache_args = ("--cache", tmp_path / "cache")
    catalog_args = ("--catalog", tmp_path / "catalog")
    run("import-pages", tmp_path, *cache_args)
    run("rebuild", *catalog_args, *cache_args, "--base-url", "https://other.test")
    run("sql", "SELECT advisors FROM v_thesis_metadata", *catalog_args)
    assert "[Jón Pálsson]" in capsys.readouterr().out
    metadata_df = open_store(spark, tmp_path / "catalog").read(THESIS_METADATA)
    assert collect_sorted_rows(metadata_df, "thesis_id", "pdf_url") == [
        (7, "https://other.test/full.pdf")
    ]


def test_sql_fails_when_catalog_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no stored tables"):
        run("sql", "SELECT 1", "--catalog", tmp_path)


def test_index_refresh_publish_and_list_expired(spark, odd_dir, tmp_path, capsys):
    data_args = ("--data", odd_dir)
    catalog_args = ("--catalog", tmp_path / "catalog")
    run("index", tmp_path / "index", *data_args)
    run(
        "refresh",
        *data_args,
        *catalog_args,
        "--cache",
        tmp_path / "cache",
        "--index",
        tmp_path / "index",
    )
    capsys.readouterr()
    run("publish", tmp_path / "dataset", *catalog_args)
    assert list(Path(capsys.readouterr().out.strip()).glob("year=2019/*.csv"))

    run("list-expired", tmp_path / "catalog")
    assert capsys.readouterr().out == ""
    run("list-expired", tmp_path / "catalog", "--retain-hours", 0)
    expired_paths = capsys.readouterr().out.splitlines()
    assert expired_paths and all(Path(path).exists() for path in expired_paths)


@pytest.mark.parametrize(
    ("job", "log", "table", "column"),
    [
        ("index", LISTING_PAGES, INDEXED_PAGES, "page_id"),
        ("listings", LISTING_PAGES, THESIS, "id"),
        ("cache", ITEM_PAGES, ADDED_PAGES, "thesis_id"),
        ("items", ITEM_PAGES, THESIS_METADATA, "thesis_id"),
    ],
)
def test_follow_does_not_reread_processed_files(
    spark, tmp_path, job, log, table, column
):
    log_dir = Path(table_path(tmp_path, log))
    store_dir = tmp_path / job
    log_dir.mkdir()
    for item_id in (1, 2):
        log_file = log_dir / f"{item_id}.parquet"
        pq.write_table(
            make_arrow_table(
                log,
                [
                    make_capture(
                        item_id, item_id, make_result_page(item_id) + WIND_THESIS_HTML
                    )
                ],
            ),
            log_file,
        )
        run("follow", job, store_dir, "--data", tmp_path)
        # Intentionally corrupt the processed file so that any attempt to reread it fails.
        log_file.write_bytes(b"not Parquet")
    store = open_store(spark, store_dir)
    assert collect_sorted_rows(store.read(table), column) == [(1,), (2,)]
    run("follow", job, store_dir, "--data", tmp_path)
    assert open_store(spark, store_dir) == store
