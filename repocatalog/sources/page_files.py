"""Readers and writers for directories with one file per page, as used by single-machine fetchers.

Files are named `<id>.html` for items and by `store_key` for arbitrary URLs. When the required keys
are known, tasks can therefore open the files by name without listing the directory.
"""

import logging
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from repocatalog.functions import urls
from repocatalog.functions.sql import Sql, matches, alias_expressions
from repocatalog.operators.balance import spread
from repocatalog.operators.captures import IS_USABLE
from repocatalog.operators.prefilter import Keys
from repocatalog.runtime.folders import Folder
from repocatalog.runtime.scratch import Checkpoint
from repocatalog.site_profile import DEFAULT_SITE, Site
from repocatalog.sources.page_cache import (
    ADDED_PAGES,
    extract_pages_from_files,
    find_uncached_items,
)
from repocatalog.sources.store import Change
from repocatalog.sources.tables import PAGES_PER_FILE, Table
from repocatalog.sources.url_store import STORED_PAGES, find_unstored_urls

log = logging.getLogger(__name__)

IMPORTED_PAGES = Table("imported_pages", "thesis_id bigint, url string, html string")

# Spark assumes an open cost of 4 MB per file, which limits a task to just 32 small files.
_SPLITS_PER_TASK = 128
# Files read concurrently per task, since reads from a remote file system are I/O-bound.
_MAX_CONCURRENT_FILES = 16
_MIN_FILES_PER_TASK = 500

# Rejects path traversal, hidden files and names that Hadoop cannot list.
_SAFE_FILE_NAME_PATTERN = r"^(?!\.)[^/\\:\p{Cntrl}]+\z"
_IS_SAFE_FILE_NAME = f"{matches('file_name', _SAFE_FILE_NAME_PATTERN)} AND octet_length(file_name) <= 255"
_HTML_EXPR = "make_valid_utf8(CAST(content AS string)) AS html"


def write_page_files(files_df: DataFrame, output_dir: str) -> int:
    """Write each row's `html` to a UTF-8 file `file_name` in a new directory; return the count.

    Rows with unsafe file names are skipped and their count is logged as a warning. Task retries
    are idempotent.
    """
    target = Folder(files_df.sparkSession, output_dir)
    target.create()
    uri = target.uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, html in zip(*batch.to_pydict().values()):
                with file_system.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    file.write(html.encode())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    if n_skipped := files_df.filter(f"({_IS_SAFE_FILE_NAME}) IS NOT TRUE").count():
        log.warning(
            "Leaving out %d files whose names are not plain file names", n_skipped
        )
    valid_df = files_df.filter(_IS_SAFE_FILE_NAME).selectExpr(
        "file_name", "coalesce(html, '') AS html"
    )
    counts_df = spread(valid_df).mapInArrow(write_batches, "n_files bigint")
    return counts_df.selectExpr("coalesce(sum(n_files), 0)").first()[0]


def read_page_files(
    spark: SparkSession, input_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Read one row per page file: `thesis_id`, `url` and the full `html`. Skips non-page files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.html")
        .load(str(input_dir))
    )
    files_df = files_df.selectExpr("_metadata.file_name", _HTML_EXPR)
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        files_df.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    url_exprs = alias_expressions(url=urls.item_url("thesis_id", site))
    return extract_pages_from_files(files_df.coalesce(n_partitions)).selectExpr(
        "thesis_id", *url_exprs, "html"
    )


def load_requested_page_files(
    requested: Checkpoint, file_name_expr: Sql, input_dir: str
) -> DataFrame:
    """Return the requested rows with the full contents of their page file as `html`.

    Rows are dropped if the file name is unsafe or the file is missing, empty or a directory.
    Invalid UTF-8 is replaced. A missing `input_dir` or an unreadable file raises an error, so that
    inaccessible pages are not mistaken for pages that were never fetched.
    """
    spark = requested.rows.sparkSession
    source = Folder(spark, input_dir)
    if not source.exists():
        raise FileNotFoundError(source.location)
    uri = source.uri

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)

        def read_file(name: str) -> bytes | None:
            try:
                with file_system.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    return file.readall()
            except OSError:
                dir_info, file_info = file_system.get_file_info(
                    [root, f"{root}/{name}"]
                )
                if dir_info.type != FileType.Directory or file_info.is_file:
                    raise
                return None

        with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
            for batch in batches:
                for offset in range(0, len(batch), _MAX_CONCURRENT_FILES):
                    chunk = batch.slice(offset, _MAX_CONCURRENT_FILES)
                    contents = list(pool.map(read_file, chunk["file_name"].to_pylist()))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

    # Repartition explicitly: Spark would size tasks by the file names, not the far larger pages.
    parallelism = spark.sparkContext.defaultParallelism
    min_partitions = min(parallelism, requested.n_rows // _MIN_FILES_PER_TASK + 1)
    n_partitions = max(math.ceil(requested.n_rows / PAGES_PER_FILE), min_partitions)
    file_names_df = requested.rows.selectExpr(
        "*", *alias_expressions(file_name=file_name_expr)
    ).filter(_IS_SAFE_FILE_NAME)
    schema = file_names_df.selectExpr("*", "binary(NULL) AS content").schema
    files_df = file_names_df.repartition(n_partitions).mapInArrow(read_batches, schema)
    return files_df.selectExpr(*requested.rows.columns, _HTML_EXPR).filter(IS_USABLE)


def add_item_files(txn: Change, item_ids: Keys, input_dir: str) -> int:
    """Copy the files for the given distinct items into a page cache, and return the count.

    Files of items that are already cached are not opened, so each file is read at most once.
    """
    cache_misses = find_uncached_items(txn, item_ids)
    pages_df = load_requested_page_files(
        cache_misses, urls.page_file_name("thesis_id"), input_dir
    )
    return txn.append(
        ADDED_PAGES, pages_df.selectExpr("*", "NULL AS page_id"), cache_misses.n_rows
    )


def add_url_files(txn: Change, urls_df: DataFrame, input_dir: str) -> int:
    """Like `add_item_files`, but for a URL store. The `url` column may contain duplicates.

    Listing the directory would not work, because a URL cannot be recovered from its file name.
    """
    missing_urls = find_unstored_urls(txn, urls_df)
    store_key_expr = urls.store_key("url")
    pages_df = load_requested_page_files(missing_urls, store_key_expr, input_dir)
    keyed_df = pages_df.selectExpr(
        "*", *alias_expressions(store_key=store_key_expr, page_id="NULL")
    )
    return txn.append(STORED_PAGES, keyed_df, missing_urls.n_rows)


def import_page_files(
    spark: SparkSession, input_dir: str, output_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Import a directory of page files into a new Parquet table, and return that table."""
    read_page_files(spark, input_dir, site).write.parquet(str(output_dir))
    return spark.read.schema(IMPORTED_PAGES.schema).parquet(str(output_dir))
