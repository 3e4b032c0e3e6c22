"""Test the ML jobs on held-out data, planted communities and inputs with no signal."""

import random
from collections import Counter

import pytest

from repocatalog.analytics import communities, suggestions
from repocatalog.sources.tables import (
    KEYWORDS,
    THESIS_KEYWORDS,
    THESIS_METADATA,
    THESIS_PEOPLE,
)
from tests.model.dataset import group_by_key
from tests.support import make_df, collect_sorted_rows


def cluster_purity(pairs):
    """Return the fraction of (cluster, label) pairs that have their cluster's most common label."""
    clusters = group_by_key(pairs).values()
    return sum(max(Counter(labels).values()) for labels in clusters) / sum(
        map(len, clusters)
    )


def test_held_out_links_do_not_leak_into_suggestions(spark):
    metadata_df = make_df(spark, THESIS_METADATA, [(1,), (5,), (7,)])
    links_df = make_df(spark, THESIS_KEYWORDS, [(1, 10, 0), (5, 20, 0), (99, 30, 0)])
    suggestions_df = suggestions.suggest_keywords(
        metadata_df, make_df(spark, THESIS_PEOPLE, []), links_df
    )
    assert collect_sorted_rows(suggestions_df) == [
        (5, 1, "test", 10),
        (7, 1, "untagged", 10),
    ]


def test_hub_keyword_does_not_merge_communities(spark):
    rng = random.Random(2)
    links = [
        (n, 10 * (n % 4) + k, 0) for n in range(200) for k in rng.sample(range(10), 4)
    ]
    links += [(n, 99, 0) for n in range(201)] + [(300, 50, 0), (300, 1234, 0)]
    keywords_df = make_df(spark, KEYWORDS, [(n, f"k{n}", f"k{n}") for n in range(100)])
    communities_df = communities.detect_keyword_communities(
        keywords_df, make_df(spark, THESIS_KEYWORDS, links)
    )
    members_by_community = group_by_key(
        collect_sorted_rows(
            communities_df.filter("keyword_id != 99"), "community_id", "keyword_id"
        )
    )
    assert sorted(members_by_community.values()) == [
        *(list(range(n, n + 10)) for n in range(0, 40, 10)),
        [50],
    ]
    assert all(
        community_id in members
        for community_id, members in members_by_community.items()
    )


def test_label_propagation_converges_on_long_chain(spark, caplog):
    # Each keyword co-occurs more often with its predecessor than with its successor.
    pairs = [(n, n + 1) for n in range(13) for _ in range(14 - n)]
    links = [
        (thesis, keyword, 0) for thesis, pair in enumerate(pairs) for keyword in pair
    ]
    links += [(1000 + n, 99, 0) for n in range(900)]
    keywords_df = make_df(spark, KEYWORDS, [(n, f"k{n}", f"k{n}") for n in range(100)])
    with caplog.at_level("INFO", communities.__name__):
        communities_df = communities.detect_keyword_communities(
            keywords_df, make_df(spark, THESIS_KEYWORDS, links)
        )
    assert (
        len(
            set(
                collect_sorted_rows(
                    communities_df.filter("keyword_id < 99"), "community_id"
                )
            )
        )
        == 1
    )
    period, n_iterations = caplog.records[-1].args
    assert period == 1 and n_iterations > 10
