"""Data quality checks for the catalog: key uniqueness, referential integrity and consistency."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocatalog.functions import names
from repocatalog.functions.sql import Sql, columns, alias_expressions, quote
from repocatalog.functions.text import (
    clean_text,
    clean_values,
    fold_case,
    has_any_letter,
    match_key,
    trim_whitespace,
)
from repocatalog.operators.balance import join_aggregate
from repocatalog.runtime.scratch import checkpoint
from repocatalog.site_profile import DEFAULT_SITE, Site


def audit_catalog(
    thesis: DataFrame,
    metadata: DataFrame,
    people: DataFrame,
    thesis_people: DataFrame,
    keywords: DataFrame,
    thesis_keywords: DataFrame,
) -> DataFrame:
    """Return one row per integrity `rule` with the number of rows that violate it."""
    thesis_counts = _count_key_occurrences(
        listed=thesis.select("id"),
        described=metadata.select("thesis_id"),
        linked=thesis_people.select("thesis_id").union(
            thesis_keywords.select("thesis_id")
        ),
    )
    person_counts = _count_key_occurrences(
        stored=people.select("id"), linked=thesis_people.select("person_id")
    )
    keyword_counts = _count_key_occurrences(
        stored=keywords.select("id"), linked=thesis_keywords.select("keyword_id")
    )
    unique_key_groups = [
        people.groupBy("name", "year_born"),
        keywords.groupBy("keyword_norm"),
        thesis_people.groupBy("thesis_id", "person_id", "role"),
        thesis_keywords.groupBy("thesis_id", "keyword_id"),
    ]
    orphaned = "if(stored = 0, linked, 0)"
    unused = "if(linked = 0, stored, 0)"
    expected_norm = trim_whitespace(fold_case("keyword"))
    violations = [
        _count_violations(
            thesis_counts,
            null_thesis_id="if(key IS NULL, listed, 0)",
            repeated_key="if(key IS NULL, 0, greatest(listed - 1, 0)) + greatest(described - 1, 0)",
            metadata_without_thesis="if(listed = 0, described, 0)",
            metadata_without_links="if(linked = 0, described, 0)",
            link_without_metadata="if(described = 0, linked, 0)",
        ),
        _count_violations(
            person_counts,
            repeated_key="greatest(stored - 1, 0)",
            link_without_person=orphaned,
            unused_person=unused,
        ),
        _count_violations(
            keyword_counts, link_without_keyword=orphaned, unused_keyword=unused
        ),
        _count_violations(
            keywords, wrong_keyword_norm=f"if(keyword_norm <=> {expected_norm}, 0, 1)"
        ),
        *(
            _count_violations(grouped.count(), repeated_key="count - 1")
            for grouped in unique_key_groups
        ),
    ]
    return (
        reduce(DataFrame.union, violations)
        .groupBy("rule")
        .agg(*columns(n_rows="sum(n_rows)"))
    )


def _count_key_occurrences(**key_dfs: DataFrame) -> DataFrame:
    """Count the occurrences of each `key` in each of the given single-column DataFrames."""
    tagged = (
        df.toDF("key").selectExpr("key", f"{quote(name)} AS side")
        for name, df in key_dfs.items()
    )
    count_aggs = {name: f"count_if(side = {quote(name)})" for name in key_dfs}
    return reduce(DataFrame.union, tagged).groupBy("key").agg(*columns(**count_aggs))


def _count_violations(df: DataFrame, **rules: Sql) -> DataFrame:
    totals = alias_expressions(
        **{rule: f"coalesce(sum({expr}), 0)" for rule, expr in rules.items()}
    )
    return df.selectExpr(*totals).unpivot([], list(rules), "rule", "n_rows")


def flag_title_language(thesis: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Clean each listed title and flag those that contain an Icelandic-specific letter."""
    titles = thesis.filter("id IS NOT NULL").selectExpr(
        "id", *alias_expressions(title=clean_text("title"))
    )
    is_icelandic = has_any_letter("title", site.wording.icelandic_letters)
    return titles.selectExpr("*", *alias_expressions(is_icelandic=is_icelandic))


def duplicate_deposits(thesis: DataFrame) -> DataFrame:
    """Return duplicate theses by title and authors, each with its group's earliest deposit."""
    dedup_key = (
        f"sha2(concat_ws('\\n', {match_key('title')}, {match_key('authors')}), 256)"
    )
    is_complete = f"id IS NOT NULL AND {trim_whitespace('title')} != '' AND {trim_whitespace('authors')} != ''"
    keyed = thesis.filter(is_complete).selectExpr(
        "id", "date_accepted", *alias_expressions(work=dedup_key)
    )
    deposits = checkpoint(keyed).rows
    earliest_id = "min_by(id, struct(date_accepted IS NULL, date_accepted, id))"
    groups = deposits.groupBy("work").agg(
        *columns(original_id=earliest_id, n_copies="count(*)")
    )
    duplicates = join_aggregate(deposits, groups.filter("n_copies > 1"), "work")
    return duplicates.select("id", "original_id", "n_copies")


def reconcile_listing_authors(
    thesis: DataFrame, metadata: DataFrame, people: DataFrame, thesis_people: DataFrame
) -> DataFrame:
    """Return loaded theses whose listing authors differ from those linked from the item page."""
    author_entries = clean_values("split(coalesce(authors, ''), ';')")
    listed_names = (
        f"transform({author_entries}, piece -> {names.strip_life_years('piece')})"
    )
    listed = thesis.selectExpr(
        "id AS thesis_id", *alias_expressions(listed=listed_names)
    )
    linked = (
        thesis_people.filter("role = 'author'")
        .join(people, F.expr("person_id = id"))
        .groupBy("thesis_id")
        .agg(*columns(linked="collect_set(name)"))
    )
    return (
        listed.join(metadata, "thesis_id", "left_semi")
        .join(linked, "thesis_id", "left")
        .withColumn("linked", F.expr("coalesce(linked, array())"))
        .selectExpr(
            "thesis_id",
            "sort_array(array_except(listed, linked)) AS only_listed",
            "sort_array(array_except(linked, listed)) AS only_linked",
            "size(array_intersect(listed, linked)) AS n_shared",
        )
        .filter("size(only_listed) > 0 OR size(only_linked) > 0")
    )
