"""Views and reports over the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from repocatalog.analytics import coverage, sketches, trends
from repocatalog.operators import views
from repocatalog.sources.tables import (
    RECORD_TABLES,
    THESIS,
    THESIS_KEYWORDS,
    THESIS_METADATA,
    THESIS_PEOPLE,
    read_table,
    read_tables,
)


def thesis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed theses with their canonical item URL."""
    return views.thesis_view(read_table(spark, data_dir, THESIS))


def metadata_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its ordered lists of authors, advisors and keywords."""
    return views.metadata_view(*read_tables(spark, data_dir, *RECORD_TABLES))


def counts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed theses per year of acceptance."""
    return trends.counts_per_year(read_table(spark, data_dir, THESIS))


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed theses with and without metadata."""
    return coverage.metadata_coverage(
        *read_tables(spark, data_dir, THESIS, THESIS_METADATA)
    )


def missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and URLs of the listed theses that have no metadata."""
    return coverage.missing_metadata(
        *read_tables(spark, data_dir, THESIS, THESIS_METADATA)
    )


def completeness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of six core fields are populated in each record."""
    return coverage.completeness_flags(read_table(spark, data_dir, THESIS_METADATA))


def completeness_by_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of the core fields per university and faculty."""
    return coverage.completeness_by_faculty(
        read_table(spark, data_dir, THESIS_METADATA)
    )


def degree_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bachelor's and master's theses per year and university."""
    return trends.degree_trend(*read_tables(spark, data_dir, THESIS, THESIS_METADATA))


def degree_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly change and running total per university and degree, including empty years."""
    return trends.degree_growth(*read_tables(spark, data_dir, THESIS, THESIS_METADATA))


def forecast_thesis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line from 2010 to 2026 per university and degree, and extrapolate to 2027."""
    return trends.forecast_thesis_counts(
        *read_tables(spark, data_dir, THESIS, THESIS_METADATA)
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up thesis counts by degree over university, faculty and study category."""
    return trends.hierarchy_rollup(read_table(spark, data_dir, THESIS_METADATA))


def sponsor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count theses per sponsor, normalizing case and whitespace in sponsor names."""
    return trends.sponsor_summary(
        *read_tables(spark, data_dir, THESIS_METADATA, THESIS)
    )


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author, advisor and keyword counts per university, by year and overall."""
    tables = read_tables(
        spark, data_dir, THESIS, THESIS_METADATA, THESIS_PEOPLE, THESIS_KEYWORDS
    )
    return sketches.approx_distinct_entities(*tables)


def approx_abstract_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate abstract length percentiles to detect truncated or oversized extractions."""
    return sketches.approx_abstract_lengths(
        read_table(spark, data_dir, THESIS_METADATA)
    )
