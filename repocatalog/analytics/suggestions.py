"""Keyword suggestions from association rules.

Each rule has the form feature -> keyword, where a feature (the `clue` column) is a faculty, a study
category, a linked person or a title word. A keyword's score for a thesis is the highest confidence
among the matching rules. Each of a thesis's top N keywords is therefore in the top N of one of its
features, so pruning to the top N rules per feature does not change the result.
"""

from pyspark.sql import DataFrame

from repocatalog.analytics.classifiers import holdout_split
from repocatalog.functions.sql import columns, alias_expressions
from repocatalog.functions.text import words
from repocatalog.operators.balance import join_in_tiles, join_aggregate, spread
from repocatalog.runtime.scratch import checkpoint

# Pseudocount of theses without the keyword, added to each feature so that a rule seen only once
# does not outrank one with high support.
_SCORE_SMOOTHING = 5


def suggest_keywords(
    metadata: DataFrame,
    thesis_people: DataFrame,
    thesis_keywords: DataFrame,
    top_n: int = 5,
) -> DataFrame:
    """Return the `top_n` keywords, with their `rank`, for each untagged or held-out thesis."""
    features = checkpoint(
        _extract_features(metadata, thesis_people, thesis_keywords)
    ).rows
    train_features = features.filter("split = 'train'")
    examples = join_in_tiles(train_features, thesis_keywords, "thesis_id")
    support = examples.groupBy("clue", "keyword_id").agg(*columns(score="count(*)"))
    rules = (
        _top_n_per_group(support, "clue", top_n)
        .join(train_features.groupBy("clue").count(), "clue")
        .selectExpr(
            "clue", "keyword_id", f"score / (count + {_SCORE_SMOOTHING}) AS confidence"
        )
    )
    scores = (
        join_aggregate(features.filter("split != 'train'"), rules, "clue")
        .groupBy("thesis_id", "split", "keyword_id")
        .agg(*columns(score="max(confidence)"))
    )
    return _top_n_per_group(scores, "thesis_id", top_n).select(
        "thesis_id", "rank", "split", "keyword_id"
    )


def _extract_features(
    metadata: DataFrame, thesis_people: DataFrame, thesis_keywords: DataFrame
) -> DataFrame:
    tagged = thesis_keywords.selectExpr("thesis_id", "true AS is_tagged").distinct()
    theses = spread(metadata).join(tagged, "thesis_id", "left")
    theses = theses.selectExpr(
        "*", *alias_expressions(split=holdout_split("is_tagged", "untagged"))
    )
    # Every thesis gets the constant feature "any thesis", which suggests the most frequent keywords.
    base_features = (
        "array('any thesis', 'faculty ' || faculty, 'category ' || study_category)"
    )
    features = f"array_distinct(array_compact(concat({base_features}, {words('title_is', 'title_en')})))"
    person_features = thesis_people.selectExpr(
        "thesis_id", "'person ' || person_id AS clue"
    ).distinct()
    return theses.selectExpr(
        "thesis_id", "split", f"explode({features}) AS clue"
    ).union(theses.select("thesis_id", "split").join(person_features, "thesis_id"))


def _top_n_per_group(scores: DataFrame, group_col: str, top_n: int) -> DataFrame:
    # Spark applies the rank limit per task first, so the window never processes a full group.
    rank = f"row_number() OVER (PARTITION BY {group_col} ORDER BY score DESC, keyword_id) AS rank"
    return scores.selectExpr("*", rank).filter(f"rank <= {top_n}")
