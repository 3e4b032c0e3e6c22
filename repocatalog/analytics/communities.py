"""Keyword community (subject area) detection by label propagation on the keyword-thesis graph.

Every keyword starts with its own label. In each iteration, every thesis takes the label that wins a
weighted vote among its keywords, then every keyword does the same among its theses. Labels
propagate only along existing links, so keyword pairs are never generated.

All joins are sort-merge joins. The labels change with every vote, so a broadcast join would collect
one row per keyword or thesis on the driver each time.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions.sql import columns
from repocatalog.operators.balance import join_aggregate
from repocatalog.runtime.scratch import checkpoint

# Vote weights are fixed-point integers, so summation order cannot affect which label wins.
_VOTE_WEIGHT_SCALE = 1_000_000

log = logging.getLogger(__name__)


def detect_keyword_communities(
    keywords: DataFrame, thesis_keywords: DataFrame
) -> DataFrame:
    """Assign each keyword in use to a community, named after its most frequent specific keyword.

    Iterates until the label assignment repeats, either at a fixed point or in a cycle.
    """
    keyword_lookup = keywords.selectExpr("id AS keyword_id", "keyword").hint("merge")
    links = checkpoint(
        thesis_keywords.join(keyword_lookup, "keyword_id", "left_semi")
    ).rows
    state_hash = "bit_xor(xxhash64(keyword_id, area))"
    labels = checkpoint(_init_communities(links), state=state_hash)
    seen_states = []
    while labels.measures["state"] not in seen_states:
        seen_states.append(labels.measures["state"])
        labels = checkpoint(
            _propagate_labels(links, labels.rows.hint("merge")), state=state_hash
        )
    period = len(seen_states) - seen_states.index(labels.measures["state"])
    log.info(
        "Subject areas repeat with period %d after %d votes", period, len(seen_states)
    )
    return _name_communities(labels.rows.join(keyword_lookup, "keyword_id"))


def _init_communities(links: DataFrame) -> DataFrame:
    """Initialize each keyword with its own label (`area`), vote `weight` and tiebreaker (`pull`).

    Very rare and near-universal keywords are down-weighted, as neither identifies a subject well.
    """
    weight = f"ceil({_VOTE_WEIGHT_SCALE} * n_theses / (n_theses + 1) * (1 - n_theses / n_all)) AS weight"
    return (
        links.groupBy("keyword_id")
        .agg(*columns(n_theses="count(*)"))
        .withColumn("n_all", links.selectExpr("count(DISTINCT thesis_id)").scalar())
        .selectExpr(
            "keyword_id", "n_theses", weight, "keyword_id AS area", "n_theses AS pull"
        )
    )


def _propagate_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate labels from keywords to theses and back, and return the updated keyword labels."""
    thesis_labels = _select_top_label(
        links.join(labels, "keyword_id"), "thesis_id"
    ).hint("merge")
    keyword_labels = _select_top_label(
        join_aggregate(links, thesis_labels, "thesis_id"), "keyword_id"
    )
    return keyword_labels.drop("weight").join(labels.drop("area", "pull"), "keyword_id")


def _select_top_label(votes: DataFrame, node_col: str) -> DataFrame:
    """Select the label with the most weight per node, breaking ties by keyword frequency."""
    totals = votes.groupBy(node_col, "area", "pull").agg(*columns(votes="sum(weight)"))
    top_labels = totals.groupBy(node_col).agg(
        expr("max(struct(votes, pull, area)) AS winner")
    )
    weight = f"least(winner.votes, {_VOTE_WEIGHT_SCALE // 2}) AS weight"
    return top_labels.selectExpr(node_col, "winner.area", "winner.pull", weight)


def _name_communities(members: DataFrame) -> DataFrame:
    top_keyword = (
        "max_by(struct(keyword_id, keyword), struct(weight * n_theses, ~keyword_id))"
    )
    communities = members.groupBy("area").agg(
        *columns(leader=top_keyword, community_size="count(*)")
    )
    return join_aggregate(members, communities.hint("merge"), "area").selectExpr(
        "keyword_id",
        "keyword",
        "n_theses",
        "leader.keyword_id AS community_id",
        "leader.keyword AS community_name",
        "community_size",
    )
