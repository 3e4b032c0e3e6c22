"""Publish the loaded theses as CSV files for analysis outside Spark.

Each run writes a new numbered release to the output folder, partitioned by year of acceptance
(`year=<year>` or `year=undated`). A release supersedes the previous one only once it is complete,
so an interrupted job never exposes a partial dataset to readers.
"""

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from repocatalog.runtime.folders import Folder
from repocatalog.sources.catalog import build_wide_view
from repocatalog.sources.store import open_store
from repocatalog.sources.tables import RECORD_FIELDS, THESIS

log = logging.getLogger(__name__)

# Multiline CSV files are not splittable, so keep each file small.
RECORDS_PER_FILE = 50_000

_LIST_COLUMNS = ("authors", "advisors", "keywords")
_RELEASE_NAME_PATTERN = re.compile(r"edition-([0-9]+)-[0-9a-f]{32}")
_WHOLE = "_PUBLISHED"
# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_dataset(
    spark: SparkSession, catalog_folder: str, output_folder: str
) -> str:
    """Write the wide view with acceptance dates as UTF-8 CSV and return the release folder.

    Lists are serialized as JSON arrays. Nulls are written as empty fields, and empty strings as
    quoted empty fields. Previous releases written by this run are deleted; those left by other
    runs are logged in a warning.
    """
    catalog = open_store(spark, catalog_folder)
    dates = catalog.read(THESIS).selectExpr("id AS thesis_id", "date_accepted")
    records = (
        build_wide_view(catalog)
        .join(dates, "thesis_id", "left")
        .selectExpr(
            "thesis_id",
            "date_accepted",
            *RECORD_FIELDS,
            *(f"to_json({name}) AS {name}" for name in _LIST_COLUMNS),
            "coalesce(string(year(date_accepted)), 'undated') AS year",
        )
    )
    output = Folder(spark, output_folder)
    previous_releases = _list_releases(output)
    release_name = output.claim(
        f"edition-{max(previous_releases.values(), default=0) + 1:06d}"
    )
    release = Folder(spark, f"{output.location}/{release_name}")
    writer = records.hint("rebalance", "year").write.partitionBy("year")
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        release.location
    )
    release.publish_text(_WHOLE, f"Version {catalog.version} of the catalog\n")

    if stale_releases := [
        name for name in previous_releases if not output.remove_own(name)
    ]:
        log.warning(
            "These editions in %s are superseded: %s",
            output.location,
            ", ".join(stale_releases),
        )
    return release.location


def read_dataset(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the latest complete release with typed columns and the `year` partition column."""
    output = Folder(spark, output_folder)
    published = {
        name: n
        for name, n in _list_releases(output).items()
        if output.has(f"{name}/{_WHOLE}")
    }
    if not published:
        raise FileNotFoundError(f"Nothing has been published in {output.location}.")
    string_fields = ", ".join(
        f"{name} string" for name in (*RECORD_FIELDS, *_LIST_COLUMNS, "year")
    )
    # By default, the reader drops NUL characters and also parses quoted empty fields as null.
    lossless_options = {
        "charToEscapeQuoteEscaping": '"',
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    reader = spark.read.schema(f"thesis_id bigint, date_accepted date, {string_fields}")
    latest_path = f"{output.location}/{max(published, key=published.get)}"
    return (
        reader.options(**_CSV_OPTIONS, **lossless_options)
        .csv(latest_path)
        .selectExpr(
            "thesis_id",
            "try_cast(year AS int) AS year",
            "date_accepted",
            *RECORD_FIELDS,
            *(
                f"from_json({name}, 'array<string>') AS {name}"
                for name in _LIST_COLUMNS
            ),
        )
    )


def _list_releases(output: Folder) -> dict[str, int]:
    matches = map(_RELEASE_NAME_PATTERN.fullmatch, output.names())
    return {match[0]: int(match[1]) for match in matches if match}
