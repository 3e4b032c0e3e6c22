"""Metadata coverage of listed theses and field completeness of loaded records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from repocatalog.analytics.trends import fill_unknown
from repocatalog.functions.sql import columns, alias_expressions
from repocatalog.operators.views import thesis_view
from repocatalog.operators.work_lists import filter_missing_metadata
from repocatalog.site_profile import DEFAULT_SITE, Site

KEY_FIELDS = [
    "title_is",
    "title_en",
    "abstract_is",
    "abstract_en",
    "sponsor",
    "pdf_url",
]


def metadata_coverage(thesis: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return a single row counting listed theses in total, with metadata and without it."""
    return thesis.join(metadata, expr("id = thesis_id"), "left").selectExpr(
        "count(*) AS total_thesis",
        "count(thesis_id) AS with_metadata",
        "count(*) - count(thesis_id) AS missing_metadata",
    )


def missing_metadata(
    thesis: DataFrame, metadata: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the id and URL of each listed thesis without metadata, ordered by id."""
    missing = (
        filter_missing_metadata(thesis, metadata)
        .select("id")
        .orderBy(asc_nulls_last("id"))
    )
    return thesis_view(missing, site)


def completeness_flags(metadata: DataFrame) -> DataFrame:
    """Return a non-null flag per key field for each record, ordered by id."""
    flags = alias_expressions(
        **{f"has_{field}": f"{field} IS NOT NULL" for field in KEY_FIELDS}
    )
    return metadata.selectExpr("thesis_id", *flags).orderBy("thesis_id")


def completeness_by_faculty(metadata: DataFrame) -> DataFrame:
    """Compute the non-null rate of each key field per university and faculty."""
    non_null_counts = {field: f"count({field})" for field in KEY_FIELDS}
    return (
        metadata.groupBy(*columns(**fill_unknown("university", "faculty")))
        .agg(*columns(n_theses="count(*)", **non_null_counts))
        .unpivot(["university", "faculty", "n_theses"], KEY_FIELDS, "field", "n_filled")
        .selectExpr(
            "university",
            "faculty",
            "field",
            "n_theses",
            "n_filled",
            "n_filled / n_theses AS share",
        )
    )
