"""Test reading page files by name. All pages are synthetic."""

from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from repocatalog.cli import main
from repocatalog.functions import urls
from repocatalog.plans.load import load_pending_items
from repocatalog.runtime.scratch import checkpoint
from repocatalog.sources.catalog import MISSING_PAGES, open_catalog
from repocatalog.sources.page_cache import cached_pages
from repocatalog.sources.page_files import (
    add_url_files,
    load_requested_page_files,
    read_page_files,
)
from repocatalog.sources.store import open_store
from repocatalog.sources.tables import ITEM_PAGES, THESIS, THESIS_METADATA
from repocatalog.sources.url_store import attach_stored_pages, serve_requests
from tests.support import (
    make_capture,
    make_df,
    make_item_page,
    collect_sorted_rows,
    write_data_dir,
)


def write_folder(directory, files):
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return directory


def make_page_with_title(title):
    return make_item_page(f"Title={title}")


def load_item_files(spark, item_ids, pages_dir):
    requested_ids = checkpoint(
        make_df(spark, "thesis_id bigint", [(item_id,) for item_id in item_ids])
    )
    return load_requested_page_files(
        requested_ids, urls.page_file_name("thesis_id"), pages_dir
    )


def collect_titles(catalog):
    title_expr = "coalesce(title_is, title_en)"
    return dict(
        collect_sorted_rows(
            catalog.read(THESIS_METADATA).selectExpr("thesis_id", title_expr)
        )
    )


def test_lookup_by_name_matches_directory_scan(spark, tmp_path):
    files = {f"{n}.html": f"<p>{n}\r\n" for n in range(10, 1500, 2)}
    files |= {
        "1.html": "",
        "02.html": "x",
        "3.html.tmp": "x",
        "5.html": "þ" * 2_000_000,
    }
    # Deliberately invalid UTF-8.
    pages_dir = write_folder(tmp_path / "page files", files | {"4.html": b"a\xffb"})
    scanned_rows = collect_sorted_rows(
        read_page_files(spark, pages_dir), "thesis_id", "html"
    )
    (pages_dir / "6.html").mkdir()
    assert (
        collect_sorted_rows(load_item_files(spark, [None, *range(1600)], pages_dir))
        == scanned_rows
    )
    assert len(scanned_rows) == 747 and scanned_rows[0] == (4, "a�b")
    assert collect_sorted_rows(load_item_files(spark, [], pages_dir)) == []


def test_ignores_path_traversal_and_invalid_file_names(spark, tmp_path):
    write_folder(tmp_path, {"outside": "x"})
    pages_dir = write_folder(tmp_path / "pages", {"inside": "y"})
    names_df = make_df(
        spark, "name string", [("../outside",), ("inside",), ("n" * 300,), ("",)]
    )
    assert collect_sorted_rows(
        load_requested_page_files(checkpoint(names_df), "name", pages_dir)
    ) == [("inside", "y")]


def test_missing_directory_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_item_files(spark, [1], tmp_path / "pages")
    pages_df = load_item_files(spark, [1], write_folder(tmp_path / "pages", {}))
    (tmp_path / "pages").rmdir()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        pages_df.collect()


def test_load_prefers_cache_then_file_then_capture(spark, tmp_path, work_of):
    files = {
        f"{n}.html": make_page_with_title(f"file {n}")
        for n in (1, 2, *range(100, 2000))
    } | {"3.html": ""}
    pages_dir = write_folder(tmp_path / "pages", files)
    captures = [
        make_capture(n, n, make_page_with_title(f"capture {n}")) for n in (2, 3, 4)
    ]
    transaction = open_catalog(spark, tmp_path / "catalog").begin()
    transaction.append(THESIS, make_df(spark, THESIS, [(n,) for n in range(1, 6)]))
    catalog_dir = transaction.commit().folder
    cache_dir = tmp_path / "cache"

    captures_df = make_df(spark, ITEM_PAGES, captures)
    run = work_of(
        lambda: load_pending_items(
            captures_df, catalog_dir, cache_dir, page_files=pages_dir
        )
    )
    expected_titles = {1: "file 1", 2: "file 2", 3: "capture 3", 4: "capture 4"}
    assert collect_titles(run.result.catalog) == expected_titles
    assert collect_sorted_rows(run.result.catalog.read(MISSING_PAGES), "thesis_id") == [
        (5,)
    ]
    assert (run.rows_from("MapInArrow"), run.rows_from("binaryFile")) == (5, 0)

    write_folder(
        pages_dir,
        {
            "1.html": make_page_with_title("edited"),
            "5.html": make_page_with_title("late"),
        },
    )
    options = {
        "data": write_data_dir(tmp_path, {}),
        "catalog": catalog_dir,
        "cache": cache_dir,
    }
    cli_args = (f"--{name}={value}" for name, value in options.items())
    main(["load", *cli_args, f"--page-files={pages_dir}", "--ids=1,5"])
    assert collect_titles(open_store(spark, catalog_dir)) == expected_titles | {
        5: "late"
    }
    assert cached_pages(open_store(spark, cache_dir)).count() == 5


def test_files_named_by_url_hash_populate_url_store(spark, tmp_path):
    def get_file_name(url):
        return f"{sha256(url.encode()).hexdigest()}.html"

    def ingest_files():
        transaction = open_store(spark, tmp_path / "store").begin()
        return (
            add_url_files(transaction, urls_df, pages_dir),
            transaction.commit().version,
        )

    pages_dir = write_folder(
        tmp_path / "pages",
        {get_file_name(url): url * 2 for url in ("x:á", "x:b", "x:c")},
    )
    urls_df = make_df(
        spark, "url string", [("x:á",), ("x:á",), ("x:b",), ("x:d",), (None,)]
    )
    assert (ingest_files(), ingest_files()) == ((2, 1), (0, 1))
    requests_df = make_df(
        spark,
        ITEM_PAGES,
        [make_capture(1, "x:á", "new"), make_capture(2, "x:d", "new")],
    )
    served = serve_requests(requests_df, tmp_path / "store")
    responses_df = attach_stored_pages(served.outcomes, served.store)
    assert collect_sorted_rows(responses_df, "outcome", "html") == [
        ("hit", "x:áx:á"),
        ("stored", "new"),
    ]
