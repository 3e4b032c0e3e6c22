"""The thesis and metadata views of the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions import urls
from repocatalog.functions.sql import columns, alias_expressions, quote
from repocatalog.site_profile import DEFAULT_SITE, Site

_LIST_COLUMNS = {"authors": "author", "advisors": "advisor", "keywords": "keyword"}
_IS_AUTHOR_OR_ADVISOR = "role IN ('author', 'advisor')"


def thesis_view(thesis: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the listed theses with their canonical `item_url`."""
    return thesis.selectExpr(
        "*", *alias_expressions(item_url=urls.item_url("id", site))
    )


def collect_ordered_names(
    people: DataFrame,
    thesis_people: DataFrame,
    keywords: DataFrame,
    thesis_keywords: DataFrame,
) -> DataFrame:
    """Collect `authors`, `advisors` and `keywords` per linked thesis in page order; null if empty."""
    person_entries = (
        thesis_people.filter(_IS_AUTHOR_OR_ADVISOR)
        .join(people, expr("person_id = id"))
        .selectExpr("thesis_id", "role", "struct(sort_order, id, name) AS entry")
    )
    keyword_entries = thesis_keywords.join(
        keywords, expr("keyword_id = id")
    ).selectExpr(
        "thesis_id",
        "'keyword' AS role",
        "struct(sort_order, id, keyword AS name) AS entry",
    )
    list_aggs = {
        column: f"sort_array(collect_list(entry) FILTER (WHERE role = {quote(role)})).name"
        for column, role in _LIST_COLUMNS.items()
    }
    name_lists = (
        person_entries.unionByName(keyword_entries)
        .groupBy("thesis_id")
        .agg(*columns(**list_aggs))
    )
    null_if_empty = {
        column: f"if(size({column}) > 0, {column}, NULL)" for column in _LIST_COLUMNS
    }
    return name_lists.selectExpr("thesis_id", *alias_expressions(**null_if_empty))


def metadata_view(
    metadata: DataFrame,
    people: DataFrame,
    thesis_people: DataFrame,
    keywords: DataFrame,
    thesis_keywords: DataFrame,
) -> DataFrame:
    """Return every metadata row with its lists of authors, advisors and keywords."""
    name_lists = collect_ordered_names(people, thesis_people, keywords, thesis_keywords)
    return metadata.join(name_lists, "thesis_id", "left")


def with_link_counts(
    items: DataFrame, thesis_people: DataFrame, thesis_keywords: DataFrame
) -> DataFrame:
    """Add `n_authors`, `n_advisors` and `n_keywords` to rows that have a `thesis_id`."""
    person_links = thesis_people.filter(_IS_AUTHOR_OR_ADVISOR).select(
        "thesis_id", "role"
    )
    links = person_links.unionByName(
        thesis_keywords.selectExpr("thesis_id", "'keyword' AS role")
    )
    count_aggs = {
        f"n_{column}": f"count_if(role = {quote(role)})"
        for column, role in _LIST_COLUMNS.items()
    }
    link_counts = links.groupBy("thesis_id").agg(*columns(**count_aggs))
    return items.join(link_counts, "thesis_id", "left").fillna(0, list(count_aggs))
