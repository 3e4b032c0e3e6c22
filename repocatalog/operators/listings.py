"""Extract thesis listings and links from search result pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions import urls
from repocatalog.operators import page_parts
from repocatalog.operators.balance import spread
from repocatalog.operators.page_parts import extract_parts, extract_parts_per_capture
from repocatalog.site_profile import DEFAULT_SITE, Site


def extract_listing_rows(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return a typed row per capture and thesis, with `page_id`, `fetched_at` and `row_pos`."""
    pages = extract_parts_per_capture(
        captures, "fetched_at", results=page_parts.result_rows(site)
    )
    return explode_results(pages)


def extract_listing_rows_with_duplicates(
    captures: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Like `extract_listing_rows`, but skip the shuffle that deduplicates captures."""
    pages = extract_parts(spread(captures), results=page_parts.result_rows(site))
    return explode_results(pages.select("page_id", "fetched_at", "results"))


def explode_results(pages: DataFrame) -> DataFrame:
    """Explode each page's `results` array into rows, indexed by `row_pos`."""
    exploded = pages.selectExpr(
        "* EXCEPT (results)", "posexplode(results) AS (row_pos, result)"
    )
    return exploded.selectExpr("* EXCEPT (result)", "result.*")


def get_first_listings(listings: DataFrame, *order_by: str) -> DataFrame:
    """Return the `thesis` columns and the `order_by` columns of the first listing for each ID."""
    columns = ", ".join([*order_by, "date_accepted", "title", "authors"])
    first = expr(f"min(struct({columns})) AS listing")
    return (
        listings.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(first)
        .select("id", "listing.*")
    )


def extract_next_links(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each capture's `next_url`, or null if it has no next-page link."""
    return extract_parts_per_capture(captures, next_url=page_parts.next_url(site))


def resolve_links(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per capture and link, with the raw href, absolute URL and target handle."""
    return (
        extract_parts_per_capture(captures, hrefs=page_parts.hrefs())
        .selectExpr("page_id", "posexplode(hrefs) AS (pos, href)")
        .withColumn("url", expr(urls.resolve_url("href", site)))
        .withColumn("handle", expr(urls.handle("url")))
    )
