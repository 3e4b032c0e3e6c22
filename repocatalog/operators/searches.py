"""Plan listing searches and resolve their start URLs."""

from pyspark.sql import DataFrame

from repocatalog.functions import urls
from repocatalog.functions.sql import alias_expressions
from repocatalog.site_profile import DEFAULT_SITE, SWEEP_YEARS, Site


def plan_searches(
    collections: DataFrame, years: range = SWEEP_YEARS, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return one search, with its `url`, per year for each collection that has a location."""
    year_expr = (
        f"explode(CAST(array({', '.join(map(str, years))}) AS array<int>)) AS year"
    )
    search_exprs = alias_expressions(
        location=urls.normalize_collection_handle("given"),
        url=urls.search_url("given", "year", str(site.results_per_page), site),
    )
    return (
        collections.filter("location != ''")
        .selectExpr("name", "location AS given", year_expr)
        .selectExpr("name", "year", *search_exprs)
    )


def build_sweep_searches(
    collections: DataFrame, years: range = SWEEP_YEARS, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the planned searches in resolved form, with (`name`, `year`) as the `search_id`."""
    return plan_searches(collections, years, site).selectExpr(
        "struct(name, year) AS search_id",
        "url AS start_url",
        f"{site.results_per_page} AS rpp",
        "true AS paginate",
    )


def resolve_searches(searches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Apply defaults to each search and derive its `start_url`.

    An explicit URL takes precedence over the location. A search with neither is not `valid`.
    """
    rpp = f"coalesce(rpp, {site.results_per_page})"
    location_url = urls.search_url("nullif(location, '')", "year", rpp, site)
    resolved_exprs = alias_expressions(
        valid="coalesce(url != '' OR location != '', false)",
        start_url=f"coalesce(nullif(url, ''), {location_url})",
        rpp=rpp,
        paginate="coalesce(paginate, true)",
    )
    return searches.selectExpr("search_id", *resolved_exprs)
