"""Author and advisor queries: deduplication, workloads and graph analytics."""

from pyspark.sql import DataFrame, SparkSession

from repocatalog.analytics import advisors, namesakes
from repocatalog.plans import maintenance
from repocatalog.queries.workspace import create_working_catalog
from repocatalog.sources.tables import (
    PEOPLE,
    THESIS,
    THESIS_METADATA,
    THESIS_PEOPLE,
    read_table,
    read_tables,
)


def similar_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate pairs of people whose names differ by order, dates, case or a typo."""
    return namesakes.similar_person_names(read_table(spark, data_dir, PEOPLE))


def merge_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge similar people, remap their links and map each original row to its canonical row."""
    catalog = create_working_catalog(spark, data_dir, PEOPLE, THESIS_PEOPLE)
    return maintenance.merge_duplicate_people(spark, catalog.folder).groups


def advisor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each advisor's theses by degree, students and active years."""
    tables = read_tables(
        spark, data_dir, THESIS_PEOPLE, PEOPLE, THESIS, THESIS_METADATA
    )
    return advisors.advisor_workload(*tables)


def co_advisor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of advisors who co-supervise theses, with the number of universities involved."""
    return advisors.co_advisor_pairs(
        *read_tables(spark, data_dir, THESIS_PEOPLE, THESIS_METADATA)
    )


def advisor_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's distance from a root advisor in the academic genealogy graph."""
    return advisors.advisor_lineage(read_table(spark, data_dir, THESIS_PEOPLE))


def advisor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank people by PageRank on the student-to-advisor graph."""
    return advisors.advisor_influence(read_table(spark, data_dir, THESIS_PEOPLE))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of people linked by shared theses."""
    return advisors.find_collaboration_components(
        read_table(spark, data_dir, THESIS_PEOPLE)
    )
