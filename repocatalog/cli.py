"""CLI entry point. Run `python -m repocatalog <command>`, or pass this file to `spark-submit`."""

import argparse
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from repocatalog.plans import (
    compaction,
    expiry,
    harvest,
    load,
    maintenance,
    merge,
    publishing,
    refresh,
    repair,
    reports,
)
from repocatalog.queries import all_queries
from repocatalog.runtime.session import start_session
from repocatalog.site_profile import DEFAULT_SITE, SWEEP_YEARS, Site
from repocatalog.sources import page_cache, tables
from repocatalog.sources.catalog import export_catalog, open_catalog, register_catalog
from repocatalog.sources.listing_index import update_listing_index
from repocatalog.sources.page_files import read_page_files
from repocatalog.sources.store import Snapshot, open_store
from repocatalog.sources.tables import read_stream, read_table, read_tables
from repocatalog.streaming import ingest

Options = argparse.Namespace

_OPTIONS = {
    "--catalog": {"required": True, "help": "folder of the catalog"},
    "--cache": {"required": True, "help": "folder of the page cache"},
    "--data": {
        "required": True,
        "help": "folder of the input tables, as <table>.parquet",
    },
    "--index": {
        "help": "folder of a listing index to walk from; `index` keeps it current"
    },
    "--page-files": {
        "help": "folder of <id>.html files, opened by name for uncached items"
    },
    "--split-large": {
        "action": "store_true",
        "help": "also split files that have too many rows",
    },
    "--retain-hours": {
        "type": float,
        "default": 24,
        "help": "how long readers may take",
    },
    "--every": {
        "help": "look for new files at this interval, such as '5 minutes'; else once"
    },
    "--base-url": {
        "default": DEFAULT_SITE.base_url,
        "help": "address of the repository site",
    },
    "--handle-prefix": {
        "default": DEFAULT_SITE.handle_prefix,
        "help": "as in /handle/<prefix>/7",
    },
    "--first-year": {"type": int, "default": SWEEP_YEARS[0]},
    "--last-year": {"type": int, "default": SWEEP_YEARS[-1]},
    "--location": {"help": "handle of the collection to search"},
    "--url": {"help": "first result page; overrides --location"},
    "--year": {"type": int, "help": "year of acceptance; all years by default"},
    "--rpp": {"type": int, "help": "results per page"},
    "--no-paginate": {
        "action": "store_true",
        "help": "read the first result page only",
    },
    "--ids": {"help": "comma-separated item ids"},
    "--urls": {"help": "comma-separated item URLs; overrides --ids"},
    "--output": {
        "help": "new folder for the result as Parquet; without it the top is shown"
    },
}
_SITE_OPTIONS = ("--base-url", "--handle-prefix")
_YEAR_OPTIONS = ("--first-year", "--last-year")
# Streaming jobs for `follow`, as (start function, source capture log).
_STREAMS = {
    "index": (ingest.stream_listing_index, tables.LISTING_PAGES),
    "listings": (ingest.stream_listing_ingest, tables.LISTING_PAGES),
    "cache": (ingest.stream_page_cache, tables.ITEM_PAGES),
    "items": (ingest.stream_item_load, tables.ITEM_PAGES),
}


def _init_catalog(spark: SparkSession, options: Options) -> None:
    """Create the catalog's missing tables and print its schema."""
    for table in open_catalog(spark, options.catalog).tables:
        print(f"CREATE TABLE {table.name} ({table.schema});")


def _update_index(spark: SparkSession, options: Options) -> None:
    """Add the result pages captured since the last run to the listing index in a folder."""
    captures_df = read_table(spark, options.data, tables.LISTING_PAGES)
    update_listing_index(captures_df, options.folder, _get_site(options))


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Incrementally update an index, page cache or catalog from new capture log files."""
    start_stream, source_table = _STREAMS[options.job]
    settings = {
        "every": options.every,
        "retention": timedelta(hours=options.retain_hours),
    }
    if start_stream is not ingest.stream_page_cache:
        settings["site"] = _get_site(options)
    start_stream(
        read_stream(spark, options.data, source_table), options.folder, **settings
    ).awaitTermination()


def _ingest_searches(spark: SparkSession, options: Options) -> None:
    """Ingest listings (pass 1) for the given search, or for all in the `searches` table."""
    if options.url or options.location:
        paginate = not options.no_paginate
        search_row = (
            0,
            options.location,
            options.year,
            options.rpp,
            options.url,
            paginate,
        )
        searches_df = spark.createDataFrame([search_row], tables.SEARCHES.schema)
    else:
        searches_df = read_table(spark, options.data, tables.SEARCHES)
    captures_df = read_table(spark, options.data, tables.LISTING_PAGES)
    settings = (
        options.catalog,
        _get_site(options),
        _load_optional_index(spark, options),
    )
    harvest.harvest_searches(searches_df, captures_df, *settings)


def _ingest_collections(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest listings (pass 1) for every collection and year."""
    input_dfs = read_tables(
        spark, options.data, tables.COLLECTIONS, tables.LISTING_PAGES
    )
    settings = (
        options.catalog,
        _get_year_range(options),
        _get_site(options),
        _load_optional_index(spark, options),
    )
    return harvest.harvest_collections(*input_dfs, *settings).yields


def _load_items(spark: SparkSession, options: Options) -> None:
    """Load item pages (pass 2) for the given items, or for all pending items."""
    captures_df = read_table(spark, options.data, tables.ITEM_PAGES)
    load_args = (
        captures_df,
        options.catalog,
        options.cache,
        _get_site(options),
        options.page_files,
    )
    if options.ids or options.urls:
        request_row = (0, options.ids, options.urls)
        load.reload_items(
            spark.createDataFrame([request_row], tables.LOAD_REQUESTS.schema),
            *load_args,
        )
    else:
        load.load_pending_items(*load_args)


def _refresh_catalog(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest listings, load item pages, then compute the degree trend."""
    capture_tables = (tables.LISTING_PAGES, tables.ITEM_PAGES)
    input_dfs = read_tables(spark, options.data, tables.COLLECTIONS, *capture_tables)
    settings = (
        options.catalog,
        options.cache,
        _get_year_range(options),
        _get_site(options),
    )
    return refresh.refresh_catalog(
        *input_dfs, *settings, _load_optional_index(spark, options)
    ).trend


def _import_pages(spark: SparkSession, options: Options) -> None:
    """Add a folder of <id>.html files to the page cache."""
    transaction = open_store(spark, options.cache).begin()
    page_cache.add_pages(transaction, read_page_files(spark, options.folder))
    transaction.commit()


def _rebuild_catalog(spark: SparkSession, options: Options) -> None:
    """Reprocess every cached page, for example after the parsing rules change."""
    pages_df = page_cache.cached_pages(_require_snapshot(spark, options.cache))
    load.load_pages(pages_df, options.catalog, _get_site(options))


def _merge_people(spark: SparkSession, options: Options) -> DataFrame:
    """Deduplicate people by merging spelling variants of the same name."""
    groups_df = maintenance.merge_duplicate_people(spark, options.catalog).groups
    return groups_df.filter("group_size > 1")


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge another catalog into this one, adding only the missing data."""
    merge.merge_catalogs(
        spark, _require_snapshot(spark, options.folder).folder, options.catalog
    )


def _repair_catalog(spark: SparkSession, options: Options) -> DataFrame:
    """Reload items without links, and remove dangling links and unused people and keywords."""
    captures_df = read_table(spark, options.data, tables.ITEM_PAGES)
    return repair.repair_catalog(
        captures_df, options.catalog, options.cache, _get_site(options)
    ).actions


def _compact_tables(spark: SparkSession, options: Options) -> DataFrame:
    """Compact tables that have become fragmented by many commits."""
    folder = _require_snapshot(spark, options.folder).folder
    return compaction.compact_tables(spark, folder, options.split_large).summary


def _list_expired(spark: SparkSession, options: Options) -> None:
    """Print the expired paths in a table store, one per line."""
    folder = _require_snapshot(spark, options.folder).folder
    for path in expiry.expired_files(
        spark, folder, timedelta(hours=options.retain_hours)
    ):
        print(path)


def _publish_csv(spark: SparkSession, options: Options) -> None:
    """Publish the loaded theses as yearly CSV files and print the output folder."""
    catalog = _require_snapshot(spark, options.catalog)
    print(publishing.publish_dataset(spark, catalog.folder, options.folder))


def _export_parquet(spark: SparkSession, options: Options) -> None:
    """Export the six catalog tables as plain Parquet for the named queries or external tools."""
    export_catalog(_require_snapshot(spark, options.catalog), options.folder)


def _run_sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run Spark SQL over the catalog's tables and views."""
    register_catalog(_require_snapshot(spark, options.catalog), site=_get_site(options))
    return spark.sql(options.statement)


def _run_reports(spark: SparkSession, options: Options) -> None:
    """Run named reports directly on the catalog. With --output, write each to a subfolder."""
    folder = _require_snapshot(spark, options.catalog).folder
    for name, report_df in reports.run_reports(
        spark, folder, options.reports, _get_site(options)
    ).items():
        print(name)
        _write_or_show(report_df, options.output and f"{options.output}/{name}")


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the named queries over a data folder."""
    return all_queries()[options.name](spark, options.data)


_SEARCH_OPTIONS = ("--location", "--url", "--year", "--rpp", "--no-paginate")
_COMMANDS = {
    "init": (_init_catalog, "--catalog"),
    "index": (_update_index, "folder", "--data", *_SITE_OPTIONS),
    "follow": (
        _run_stream,
        "job",
        "folder",
        "--data",
        "--every",
        "--retain-hours",
        *_SITE_OPTIONS,
    ),
    "search": (
        _ingest_searches,
        "--data",
        "--catalog",
        "--index",
        *_SEARCH_OPTIONS,
        *_SITE_OPTIONS,
    ),
    "sweep": (
        _ingest_collections,
        "--data",
        "--catalog",
        "--index",
        *_YEAR_OPTIONS,
        *_SITE_OPTIONS,
        "--output",
    ),
    "load": (
        _load_items,
        "--data",
        "--catalog",
        "--cache",
        "--page-files",
        "--ids",
        "--urls",
        *_SITE_OPTIONS,
    ),
    "refresh": (
        _refresh_catalog,
        "--data",
        "--catalog",
        "--cache",
        "--index",
        *_YEAR_OPTIONS,
        *_SITE_OPTIONS,
        "--output",
    ),
    "import-pages": (_import_pages, "folder", "--cache"),
    "rebuild": (_rebuild_catalog, "--catalog", "--cache", *_SITE_OPTIONS),
    "merge-people": (_merge_people, "--catalog", "--output"),
    "merge": (_merge, "folder", "--catalog"),
    "repair": (
        _repair_catalog,
        "--data",
        "--catalog",
        "--cache",
        *_SITE_OPTIONS,
        "--output",
    ),
    "compact": (_compact_tables, "folder", "--split-large", "--output"),
    "list-expired": (_list_expired, "folder", "--retain-hours"),
    "publish": (_publish_csv, "folder", "--catalog"),
    "export": (_export_parquet, "folder", "--catalog"),
    "sql": (_run_sql, "statement", "--catalog", *_SITE_OPTIONS, "--output"),
    "report": (_run_reports, "reports", "--catalog", *_SITE_OPTIONS, "--output"),
    "query": (_run_query, "name", "--data", "--output"),
}


def _get_site(options: Options) -> Site:
    return Site(options.base_url, options.handle_prefix)


def _get_year_range(options: Options) -> range:
    return range(options.first_year, options.last_year + 1)


def _require_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    snapshot = open_store(spark, folder)
    if not snapshot.version:
        raise SystemExit(f"There are no stored tables in {folder}.")
    return snapshot


def _load_optional_index(spark: SparkSession, options: Options) -> Snapshot | None:
    return _require_snapshot(spark, options.index) if options.index else None


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(100, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="repocatalog")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    argument_specs = _OPTIONS | {
        "name": {"choices": sorted(all_queries()), "metavar": "name"},
        "job": {"choices": list(_STREAMS)},
        "reports": {
            "choices": sorted(reports.REPORTS),
            "metavar": "name",
            "nargs": "+",
        },
    }
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **argument_specs.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("repocatalog").setLevel(logging.INFO)
    result_df = options.run(
        SparkSession.getActiveSession() or start_session("repocatalog"), options
    )
    if result_df is not None:
        _write_or_show(result_df, options.output)


if __name__ == "__main__":
    main()
