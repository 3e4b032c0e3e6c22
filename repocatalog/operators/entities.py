"""Build deduplicated people and keyword rows and link them to theses.

Mentions come from `records.explode_person_mentions` and `records.explode_keyword_mentions` and
include their item's `thesis_id` and `item_seq`. Callers only need to pass the existing people and
keywords whose names are mentioned. In that case, assigning new ids requires `last_ids`, a subset of
the existing ids that includes the maximum.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from repocatalog.functions.sql import columns
from repocatalog.operators.ordering import with_row_number
from repocatalog.sources.tables import KEYWORDS, PEOPLE, THESIS_KEYWORDS, THESIS_PEOPLE

_PERSON_JOIN_CONDITION = "name = stored_name AND year_born <=> stored_year"


def build_new_people(
    mentions: DataFrame, people: DataFrame, last_ids: DataFrame | None = None
) -> DataFrame:
    """Return the rows to insert into `people`, with ids assigned in order of first mention.

    People are identified by an exact match on name and birth year. Within an item, authors sort
    before advisors. The death year is taken from the first mention.
    """
    first_mention = (
        "min(struct(item_seq, role != 'author' AS advises, sort_order, year_died))"
    )
    new_people = (
        mentions.groupBy("name", "year_born")
        .agg(expr(f"{first_mention} AS mention"))
        .join(_select_person_keys(people), expr(_PERSON_JOIN_CONDITION), "left_anti")
        .select("name", "year_born", "mention.*")
    )
    with_ids = assign_next_ids(
        new_people, last_ids or people, "item_seq", "advises", "sort_order"
    )
    return with_ids.select(PEOPLE.columns)


def build_new_keywords(
    mentions: DataFrame, keywords: DataFrame, last_ids: DataFrame | None = None
) -> DataFrame:
    """Return the rows to insert into `keywords`. The first mention sets id order and spelling."""
    new_keywords = (
        mentions.groupBy("keyword_norm")
        .agg(expr("min(struct(item_seq, sort_order, keyword)) AS mention"))
        .join(keywords.select("keyword_norm"), "keyword_norm", "left_anti")
        .select("keyword_norm", "mention.*")
    )
    with_ids = assign_next_ids(
        new_keywords, last_ids or keywords, "item_seq", "sort_order"
    )
    return with_ids.select(KEYWORDS.columns)


def link_people(mentions: DataFrame, people: DataFrame) -> DataFrame:
    """Build one `thesis_people` row per item, person and role, with the first mention's sort order.

    If `people` contains duplicates, the lowest id is used.
    """
    return (
        mentions.join(_select_person_keys(people), expr(_PERSON_JOIN_CONDITION))
        .groupBy("thesis_id", "role", "name", "year_born")
        .agg(*columns(person_id="min(person_id)", sort_order="min(sort_order)"))
        .select(THESIS_PEOPLE.columns)
    )


def link_keywords(mentions: DataFrame, keywords: DataFrame) -> DataFrame:
    """Build one `thesis_keywords` row per mention, using the lowest id for duplicate keywords."""
    return (
        mentions.join(keywords.select("id", "keyword_norm"), "keyword_norm")
        .groupBy("thesis_id", "sort_order")
        .agg(*columns(keyword_id="min(id)"))
        .select(THESIS_KEYWORDS.columns)
    )


def _select_person_keys(people: DataFrame) -> DataFrame:
    return people.selectExpr(
        "id AS person_id", "name AS stored_name", "year_born AS stored_year"
    )


def assign_next_ids(
    new_df: DataFrame, existing_df: DataFrame, *order_by: str
) -> DataFrame:
    """Assign consecutive ids in `order_by` order, starting after the maximum existing id."""
    max_id = existing_df.selectExpr("coalesce(max(id), 0)").scalar()
    return with_row_number(new_df, *order_by).withColumn("id", col("row_no") + max_id)
