"""Advisor-student relationships and graph analytics built on them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.analytics.trends import ACTIVE_YEARS, COUNTS_BY_DEGREE
from repocatalog.functions.sql import columns
from repocatalog.operators.balance import join_in_tiles, join_aggregate
from repocatalog.operators.graphs import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from repocatalog.runtime.scratch import checkpoint


def _select_people_by_role(
    thesis_people: DataFrame, role: str, alias: str
) -> DataFrame:
    return thesis_people.filter(f"role = '{role}'").selectExpr(
        "thesis_id", f"person_id AS {alias}"
    )


def get_advisor_student_pairs(thesis_people: DataFrame) -> DataFrame:
    """Return distinct (`advisor`, `student`) pairs that share a thesis, excluding self-pairs."""
    advisors = _select_people_by_role(thesis_people, "advisor", "advisor")
    students = _select_people_by_role(thesis_people, "author", "student")
    pairs = join_in_tiles(advisors, students, "thesis_id")
    return pairs.filter("advisor != student").select("advisor", "student").distinct()


def advisor_workload(
    thesis_people: DataFrame, people: DataFrame, thesis: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return each advisor's thesis counts by degree, student count, active years and `shared_load`.

    `shared_load` splits each thesis equally among its advisors.
    """
    advisor_links = _select_people_by_role(thesis_people, "advisor", "person_id")
    theses = (
        advisor_links.groupBy("thesis_id")
        .agg(*columns(share="1 / count(*)"))
        .join(metadata.select("thesis_id", "degree_level"), "thesis_id", "left")
        .join(
            thesis.selectExpr("id AS thesis_id", "date_accepted"), "thesis_id", "left"
        )
    )
    count_aggs = {"n_theses": "count(*)", **COUNTS_BY_DEGREE}
    activity_aggs = {"shared_load": "sum(share)", **ACTIVE_YEARS}
    workloads = (
        join_aggregate(advisor_links, theses, "thesis_id")
        .groupBy("person_id")
        .agg(*columns(**count_aggs, **activity_aggs))
    )
    student_counts = (
        get_advisor_student_pairs(thesis_people)
        .groupBy(*columns(person_id="advisor"))
        .count()
    )
    return (
        workloads.join(student_counts, "person_id", "left")
        .join(people.selectExpr("id AS person_id", "name"), "person_id")
        .selectExpr(
            "person_id",
            "name",
            *count_aggs,
            "coalesce(count, 0) AS n_students",
            *activity_aggs,
        )
    )


def co_advisor_pairs(thesis_people: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return co-advisor pairs with shared thesis count, Jaccard overlap and university count."""
    left = _select_people_by_role(thesis_people, "advisor", "person_a")
    right = _select_people_by_role(thesis_people, "advisor", "person_b")
    with_university = left.join(
        metadata.select("thesis_id", "university"), "thesis_id", "left"
    )
    pairs = (
        join_in_tiles(with_university, right, "thesis_id")
        .filter("person_a < person_b")
        .groupBy("person_a", "person_b")
        .agg(*columns(n_theses="count(*)", n_universities="count(DISTINCT university)"))
    )
    thesis_counts = left.groupBy("person_a").count()
    pairs = join_aggregate(pairs, thesis_counts.toDF("person_a", "n_a"), "person_a")
    pairs = join_aggregate(pairs, thesis_counts.toDF("person_b", "n_b"), "person_b")
    overlap = "n_theses / (n_a + n_b - n_theses) AS overlap"
    return pairs.selectExpr(
        "person_a", "person_b", "n_theses", overlap, "n_universities"
    )


def advisor_lineage(thesis_people: DataFrame) -> DataFrame:
    """Compute each person's `generation`: the distance from the nearest founder.

    A founder is a root of the advisor graph, i.e. an advisor with no advisor of their own.
    """
    edges = checkpoint(get_advisor_student_pairs(thesis_people).toDF("src", "dst")).rows
    nodes = (
        edges.selectExpr("stack(2, src, true, dst, false) AS (node, advises)")
        .groupBy("node")
        .agg(*columns(n_students="count_if(advises)", is_founder="every(advises)"))
    )
    nearest_founders = find_nearest_sources(edges, nodes.filter("is_founder"))
    return nodes.join(nearest_founders, "node", "left").selectExpr(
        "node AS person_id",
        "int(distance) AS generation",
        "source AS founder_id",
        "n_students",
    )


def advisor_influence(thesis_people: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over student-to-advisor edges. The scores sum to one."""
    edges = get_advisor_student_pairs(thesis_people).selectExpr(
        "student AS src", "advisor AS dst"
    )
    return page_rank(edges, iterations).toDF("person_id", "score")


def find_collaboration_components(thesis_people: DataFrame) -> DataFrame:
    """Return each person's connected component in the graph of people who share a thesis."""
    # Linking everyone on a thesis to one anchor gives the same components as linking all pairs.
    anchors = thesis_people.groupBy("thesis_id").agg(*columns(anchor="min(person_id)"))
    edges = join_aggregate(thesis_people, anchors, "thesis_id")
    components = connected_components(
        edges.selectExpr("person_id AS src", "anchor AS dst")
    )
    members = (
        thesis_people.selectExpr("person_id", "0 AS anchors")
        .union(anchors.selectExpr("anchor", "1"))
        .groupBy("person_id")
        .agg(*columns(n_anchored="sum(anchors)"))
        .join(components, expr("person_id = node"), "left")
        .selectExpr(
            "person_id", "coalesce(component, person_id) AS component_id", "n_anchored"
        )
    )
    component_sizes = members.groupBy("component_id").agg(
        *columns(n_people="count(*)", n_theses="sum(n_anchored)")
    )
    with_sizes = join_aggregate(members, component_sizes, "component_id")
    return with_sizes.select("person_id", "component_id", "n_people", "n_theses")
