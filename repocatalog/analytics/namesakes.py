"""Entity resolution for `people` rows that are spelling variants of the same person.

Two rows match if their normalized names are equal and their birth years do not conflict, or if they
have the same birth year and their normalized names are at edit distance 1. Fuzzy matches are found
by equi-joins on single-character deletion variants, so unrelated names are never compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions.names import normalize_name
from repocatalog.functions.sql import columns, alias_expressions
from repocatalog.operators.balance import join_in_tiles, join_aggregate, spread
from repocatalog.operators.graphs import connected_components
from repocatalog.runtime.scratch import Checkpoint, checkpoint


def similar_person_names(people: DataFrame) -> DataFrame:
    """Return matching person pairs with the edit `distance` (0 or 1) of their normalized names."""
    members = _assign_spelling_ids(people)
    self_edges = members.rows.filter("id = spelling AND n_members > 1").selectExpr(
        "spelling AS src", "spelling AS dst", "0 AS distance"
    )
    edges = checkpoint(_find_similar_spellings(members).unionByName(self_edges)).lookup
    left = members.rows.join(edges, expr("spelling = src")).selectExpr(
        "id AS one", "src", "dst", "distance"
    )
    right = members.rows.selectExpr("id AS other", "spelling AS dst")
    return (
        join_in_tiles(left, right, "dst")
        .filter("src != dst OR one < other")
        .selectExpr(
            "least(one, other) AS person_a",
            "greatest(one, other) AS person_b",
            "distance",
        )
    )


def resolve_survivor_ids(people: DataFrame) -> DataFrame:
    """Map each `person_id` to a `survivor_id`: the lowest id in its connected component of matches.

    People with the same spelling are represented by their lowest id, which avoids enumerating
    their pairs.
    """
    members = _assign_spelling_ids(people)
    components = connected_components(_find_similar_spellings(members))
    return members.rows.join(components, expr("spelling = node"), "left").selectExpr(
        "id AS person_id", "coalesce(component, spelling, id) AS survivor_id"
    )


def relink_to_survivors(thesis_people: DataFrame, survivors: DataFrame) -> DataFrame:
    """Remap links to survivor ids and deduplicate them, keeping the lowest `sort_order`."""
    return (
        thesis_people.join(survivors, "person_id", "left")
        .groupBy(
            "thesis_id", *columns(person_id="coalesce(survivor_id, person_id)"), "role"
        )
        .agg(*columns(sort_order="min(sort_order)"))
    )


def _assign_spelling_ids(people: DataFrame) -> Checkpoint:
    """Assign each person a `spelling`: the lowest id with their normalized name and birth year."""
    key_exprs = alias_expressions(form=normalize_name("name"), born="struct(year_born)")
    normalized = spread(people).selectExpr("id", *key_exprs)
    spellings = normalized.groupBy("form", "born").agg(
        *columns(spelling="min(id)", n_members="count(*)")
    )
    members = join_aggregate(normalized, spellings, ["form", "born"], "left")
    return checkpoint(members.selectExpr("* EXCEPT (born)", "born.year_born"))


def _find_similar_spellings(members: Checkpoint) -> DataFrame:
    """Return each pair of similar spellings once, as `src`, `dst` and `distance`."""
    spellings = members.spread.filter("id = spelling")
    with_year = spellings.filter("year_born IS NOT NULL")
    without_year = spellings.filter("year_born IS NULL").selectExpr(
        "form", "spelling AS dst"
    )
    exact_matches = with_year.join(without_year, "form").selectExpr(
        "spelling AS src", "dst", "0 AS distance"
    )
    return exact_matches.unionByName(
        _find_single_edit_pairs(with_year).selectExpr("*", "1 AS distance")
    )


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return spelling pairs with the same birth year and normalized names at edit distance 1.

    For a substitution, the names are equal after deleting that position from both. For an
    insertion, they are equal after deleting the extra character. Distinct names that share a join
    key differ only in the deleted character, so the alphabet size bounds each key's group.
    """
    variant_expr = "concat(left(form, gap - 1), substr(form, gap + 1))"
    # A 128-bit hash keeps join keys short for long names. Gap 0 means no character is deleted.
    join_keys = {
        "high": f"xxhash64(year_born, {variant_expr})",
        "low": f"xxhash64({variant_expr}, year_born)",
    }
    deletions = spellings.selectExpr("*", "explode(sequence(0, length(form))) AS gap")
    variants = deletions.selectExpr(
        *alias_expressions(**join_keys), "spelling", "gap"
    ).hint("merge")
    return (
        variants.toDF(*join_keys, "src", "src_gap")
        .join(variants.toDF(*join_keys, "dst", "dst_gap"), list(join_keys))
        .filter("src < dst AND (src_gap = dst_gap OR least(src_gap, dst_gap) = 0)")
        .select("src", "dst")
        .distinct()
    )
