"""Thesis acceptance trends by year, institution, degree level and sponsor."""

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from repocatalog.functions.sql import Sql, columns, alias_expressions
from repocatalog.functions.text import clean_text, fold_case
from repocatalog.site_profile import SWEEP_YEARS

DEGREE_LEVELS = ("bachelor", "master", "phd")
TREND_KEYS = ["year", "university", "degree_level"]
TREND_DEGREE_FILTER = "degree_level IN ('bachelor', 'master')"

# Aggregate expressions shared by several reports.
COUNTS_BY_DEGREE = {
    f"n_{level}": f"count_if(degree_level = '{level}')" for level in DEGREE_LEVELS
}
ACTIVE_YEARS = {
    "first_year": "year(min(date_accepted))",
    "last_year": "year(max(date_accepted))",
}

_SERIES_WINDOW = "PARTITION BY university, degree_level ORDER BY year"


def fill_unknown(*col_names: str) -> dict[str, Sql]:
    """Map each column name to an expression that replaces null with `Unknown`."""
    return {name: f"coalesce({name}, 'Unknown')" for name in col_names}


def get_dated_theses(
    thesis: DataFrame, metadata: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner join theses that have an acceptance date to their metadata.

    Returns `thesis_id`, `year`, `university`, `degree_level` and any `extra_cols`.
    """
    dated_df = thesis.filter("date_accepted IS NOT NULL").join(
        metadata, expr("id = thesis_id")
    )
    dimension_exprs = alias_expressions(
        year="year(date_accepted)", **fill_unknown("university")
    )
    return dated_df.selectExpr(
        "thesis_id", *dimension_exprs, "degree_level", *extra_cols
    )


def counts_per_year(thesis: DataFrame) -> DataFrame:
    """Count listed theses per acceptance year, sorted by year with nulls last."""
    counts_df = thesis.groupBy(*columns(year="year(date_accepted)")).agg(
        *columns(n="count(*)")
    )
    return counts_df.orderBy(asc_nulls_last("year"))


def _count_theses_by_degree(thesis: DataFrame, metadata: DataFrame) -> DataFrame:
    filtered_df = get_dated_theses(thesis, metadata).filter(TREND_DEGREE_FILTER)
    return filtered_df.groupBy(TREND_KEYS).agg(*columns(thesis_count="count(*)"))


def degree_trend(thesis: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count bachelor's and master's theses per year and university."""
    return _count_theses_by_degree(thesis, metadata).orderBy(TREND_KEYS)


def degree_growth(thesis: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the year-over-year change and running total per university and degree level.

    Missing years within a series are filled with a count of zero.
    """
    end_year = f"coalesce(lead(year) OVER ({_SERIES_WINDOW}) - 1, year)"
    gap_filled_df = (
        _count_theses_by_degree(thesis, metadata)
        .selectExpr("* EXCEPT (year)", "year AS since", f"{end_year} AS until")
        .selectExpr("*", "explode(sequence(since, until)) AS year")
        .withColumn("thesis_count", expr("if(year = since, thesis_count, 0)"))
    )
    prev_count = f"lag(thesis_count) OVER ({_SERIES_WINDOW})"
    growth_exprs = alias_expressions(
        change=f"thesis_count - {prev_count}",
        growth=f"try_divide(thesis_count - {prev_count}, {prev_count})",
        running_total=f"sum(thesis_count) OVER ({_SERIES_WINDOW})",
    )
    return gap_filled_df.selectExpr(
        "university", "degree_level", "year", "thesis_count", *growth_exprs
    )


def forecast_thesis_counts(
    thesis: DataFrame, metadata: DataFrame, years: range = SWEEP_YEARS
) -> DataFrame:
    """Fit a least-squares trend per university and degree level, and forecast the next year.

    Years without theses count as zero. They do not affect the sums, so no gap filling is needed.
    """
    mean_year = fmean(years)
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)
    slope = f"sum((year - {mean_year}D) * thesis_count) / {sum_of_squares}D"
    forecast = f"n_theses / {len(years)} + slope * {years[-1] + 1 - mean_year}D"
    return (
        _count_theses_by_degree(thesis, metadata)
        .filter(f"year BETWEEN {years[0]} AND {years[-1]}")
        .groupBy("university", "degree_level")
        .agg(*columns(n_theses="sum(thesis_count)", slope=slope))
        .selectExpr("*", *alias_expressions(forecast=forecast))
    )


def hierarchy_rollup(metadata: DataFrame) -> DataFrame:
    """Roll up thesis counts by degree level over university, faculty and study category.

    The row with `depth` 0 is the grand total.
    """
    levels = ["university", "faculty", "study_category"]
    count_exprs = {"n_theses": "count(*)", **COUNTS_BY_DEGREE}
    leaf_counts_df = metadata.groupBy(*columns(**fill_unknown(*levels))).agg(
        *columns(**count_exprs)
    )
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    depth = f"{len(levels)} - bit_count(grouping_id())"
    rollup_df = leaf_counts_df.rollup(levels).agg(*columns(depth=depth, **sum_exprs))
    return rollup_df.select("depth", *levels, *count_exprs)


def sponsor_summary(metadata: DataFrame, thesis: DataFrame) -> DataFrame:
    """Aggregate theses per sponsor, ignoring differences in case and whitespace.

    Each sponsor is reported under its most frequent spelling.
    """
    sponsored_df = (
        metadata.selectExpr(
            "thesis_id", "university", *alias_expressions(sponsor=clean_text("sponsor"))
        )
        .filter("sponsor IS NOT NULL")
        .selectExpr("*", *alias_expressions(sponsor_key=fold_case("sponsor")))
    )
    sponsor_counts_df = (
        sponsored_df.groupBy("sponsor_key", "sponsor")
        .count()
        .groupBy("sponsor_key")
        .agg(
            *columns(
                sponsor="min_by(sponsor, struct(-count, sponsor))",
                n_theses="sum(count)",
            )
        )
    )
    activity_df = (
        sponsored_df.join(thesis, expr("thesis_id = id"), "left")
        .groupBy("sponsor_key")
        .agg(*columns(n_universities="count(DISTINCT university)", **ACTIVE_YEARS))
    )
    return sponsor_counts_df.join(activity_df, "sponsor_key")
