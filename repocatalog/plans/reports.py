"""Run reports by name directly against a stored catalog."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from repocatalog.analytics import (
    advisors,
    audit,
    coverage,
    keywords,
    namesakes,
    related,
    trends,
)
from repocatalog.operators import views
from repocatalog.site_profile import DEFAULT_SITE, Site
from repocatalog.sources.store import open_store
from repocatalog.sources.tables import (
    CATALOG_TABLES,
    KEYWORDS,
    PEOPLE,
    RECORD_TABLES,
    THESIS,
    THESIS_KEYWORDS,
    THESIS_METADATA,
    THESIS_PEOPLE,
)

# Each report's arguments: catalog tables, plus the site for reports that build URLs.
_REPORT_INPUTS = {
    trends.counts_per_year: (THESIS,),
    coverage.metadata_coverage: (THESIS, THESIS_METADATA),
    coverage.missing_metadata: (THESIS, THESIS_METADATA, Site),
    coverage.completeness_flags: (THESIS_METADATA,),
    trends.degree_trend: (THESIS, THESIS_METADATA),
    views.thesis_view: (THESIS, Site),
    views.metadata_view: RECORD_TABLES,
    coverage.completeness_by_faculty: (THESIS_METADATA,),
    trends.degree_growth: (THESIS, THESIS_METADATA),
    trends.forecast_thesis_counts: (THESIS, THESIS_METADATA),
    trends.hierarchy_rollup: (THESIS_METADATA,),
    trends.sponsor_summary: (THESIS_METADATA, THESIS),
    audit.audit_catalog: CATALOG_TABLES,
    audit.duplicate_deposits: (THESIS,),
    audit.reconcile_listing_authors: (THESIS, THESIS_METADATA, PEOPLE, THESIS_PEOPLE),
    namesakes.similar_person_names: (PEOPLE,),
    advisors.advisor_workload: (THESIS_PEOPLE, PEOPLE, THESIS, THESIS_METADATA),
    advisors.co_advisor_pairs: (THESIS_PEOPLE, THESIS_METADATA),
    keywords.top_keywords_per_year: (
        THESIS,
        THESIS_METADATA,
        KEYWORDS,
        THESIS_KEYWORDS,
    ),
    keywords.keyword_cooccurrence: (KEYWORDS, THESIS_KEYWORDS),
    related.related_theses: (THESIS_KEYWORDS,),
}
REPORTS = {report.__name__: report for report in _REPORT_INPUTS}


def run_reports(
    spark: SparkSession,
    catalog_folder: str,
    names: Iterable[str],
    site: Site = DEFAULT_SITE,
) -> dict[str, DataFrame]:
    """Return the named reports, reading the catalog in place without modifying it.

    All reports use the snapshot that is current at call time, whenever they are evaluated.
    """
    catalog = open_store(spark, catalog_folder)
    inputs = {Site: site} | {table: catalog.read(table) for table in CATALOG_TABLES}
    return {
        name: REPORTS[name](*map(inputs.get, _REPORT_INPUTS[REPORTS[name]]))
        for name in names
    }
