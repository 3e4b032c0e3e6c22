"""Test distributed operators on long chains and skewed keys against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from repocatalog.analytics import related
from repocatalog.analytics.keywords import keyword_cooccurrence
from repocatalog.operators import graphs, ordering
from repocatalog.operators.balance import (
    estimate_input_bytes,
    join_in_tiles,
    join_aggregate,
)
from repocatalog.operators.ordering import with_row_number
from repocatalog.operators.prefilter import bloom_prefilter
from repocatalog.runtime.scratch import checkpoint
from repocatalog.sources import tables
from tests.model import networks
from tests.model.harvest import increment_page_offset
from tests.support import (
    QUERIES,
    assert_same_rows,
    make_capture,
    expected_rows,
    get_executed_plan,
    make_df,
    make_result_page,
    collect_sorted_rows,
    write_data_dir,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

EDGES_SCHEMA = "src bigint, dst bigint"


@pytest.fixture
def draw():
    return random.Random(3)


@pytest.fixture
def check(spark, tmp_path):
    def check_query(name, table_rows):
        data_dir = write_data_dir(tmp_path, table_rows)
        expected = expected_rows(name, data_dir)
        assert expected
        assert_same_rows(QUERIES[name](spark, data_dir), expected)

    return check_query


@pytest.mark.parametrize("rows_for_one_task", [0, 2000])
def test_rows_are_numbered_without_gaps(spark, draw, monkeypatch, rows_for_one_task):
    monkeypatch.setattr(ordering, "ROWS_FOR_ONE_TASK", rows_for_one_task)
    keys = [(draw.choice([-5, 2**60, n]), n) for n in range(2000)]
    numbered_df = with_row_number(make_df(spark, EDGES_SCHEMA, keys), "src", "dst")
    assert collect_sorted_rows(numbered_df) == [
        (*key, n) for n, key in enumerate(sorted(keys), 1)
    ]


@pytest.mark.parametrize(
    ("n_words", "most_others"), [(1, 1), (210, 0.08), (100_000, 0.001)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, n_words, most_others
):
    filtered_df = bloom_prefilter(
        spark.range(-2000, 20_000), spark.range(-2000, 0), "id", n_words
    )
    n_matches, n_false_positives = filtered_df.selectExpr(
        "count_if(id < 0)", "count_if(id >= 0)"
    ).first()
    assert n_matches == 2000
    assert n_false_positives <= most_others * 20_000


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    rows = [(max(n - 60, 0) // 2, n) for n in range(100)]
    left_df, right_df = (make_df(spark, f"key int, {side} int", rows) for side in "ab")
    tiled_df = join_in_tiles(left_df, right_df, "key", tile_rows=8)
    joined_rows = collect_sorted_rows(
        tiled_df.selectExpr("a", "b", "spark_partition_id()")
    )
    assert [row[:2] for row in joined_rows] == [
        (a, b) for j, a in rows for k, b in rows if j == k
    ]
    assert max(Counter(row[2] for row in joined_rows).values()) < len(joined_rows) / 3


def test_join_aggregate_uses_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, -1, id) AS key", "id"
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").sum("count", "id"))


def test_connected_components_on_chain_star_and_random_graphs(spark, draw):
    nodes = draw.sample(range(-1000, 10**12), 900)
    edges = [
        *pairwise(nodes[:300]),
        *((max(nodes[300:600]), node) for node in nodes[300:600]),
    ]
    edges += [tuple(draw.choices(nodes[600:], k=2)) for _ in range(200)]
    components_df = graphs.connected_components(
        make_df(spark, EDGES_SCHEMA, edges), edges_per_chunk=50
    )
    linked_nodes = {node for a, b in edges if a != b for node in (a, b)}
    assert dict(
        collect_sorted_rows(components_df)
    ) == networks.label_connected_components(linked_nodes, edges)


def test_nearest_sources_on_long_chains_and_cycles(spark, draw):
    edges = {*pairwise(range(1000, 1400)), (1399, 1200), (2000, 2001), (2001, 2000)}
    edges |= {(n, n + step) for n in range(500, 530) for step in (1, 2)}
    edges |= {tuple(draw.sample(range(100), 2)) for _ in range(130)}
    expected = networks.find_nearest_roots(edges)
    sources = [(node,) for node, (distance, _) in expected.items() if distance == 0]
    sources_df = make_df(spark, "node bigint", sources)
    nearest_df = graphs.find_nearest_sources(
        make_df(spark, EDGES_SCHEMA, edges), sources_df
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(nearest_df)} == expected


@pytest.mark.parametrize(
    "edges", [[(1, 2), (3, 2)], [(1, 2), (2, 3), (3, 1), (3, 4)], []]
)
def test_page_rank_with_and_without_cycles(spark, edges):
    scores = dict(
        collect_sorted_rows(graphs.page_rank(make_df(spark, EDGES_SCHEMA, edges), 7))
    )
    assert scores == pytest.approx(networks.page_rank(edges, 7), rel=1e-12)


def test_pagination_handles_long_chains_with_merges_and_cycles(check, draw):
    def make_url(offset):
        return increment_page_offset("https://repo.test/s?q=", offset)

    def make_html(offset):
        next_offset = 100 if offset == 399 else draw.choice([None, None, offset + 1])
        return make_result_page(1, 2, 3, next_url=next_offset and make_url(next_offset))

    pages = [
        make_capture(offset, make_url(offset), make_html(offset))
        for offset in range(400)
    ]
    searches = [
        (n, None, None, n % 5, make_url(draw.randrange(120)), n != 7) for n in range(15)
    ]
    check(
        "walk_listing_pages", {tables.LISTING_PAGES: pages, tables.SEARCHES: searches}
    )


def test_harvest_reaches_end_of_long_pagination_chain(check):
    urls = [f"https://repo.test/s?q=&start={n}" for n in range(1101)]
    pages = [
        make_capture(n, urls[n], make_result_page(n + 1, next_url=urls[n + 1]))
        for n in range(1100)
    ]
    searches = [(1, None, None, 1, urls[0], True)]
    check("harvest_searches", {tables.LISTING_PAGES: pages, tables.SEARCHES: searches})


def test_size_estimates_do_not_compound_across_checkpoints(spark):
    df = spark.range(100)
    for _ in range(6):
        df = checkpoint(df.join(df, "id")).rows
        assert estimate_input_bytes(df) < 2**63
    assert collect_sorted_rows(df) == [(n,) for n in range(100)]
    assert estimate_input_bytes(
        checkpoint(spark.range(100)).rows
    ) == estimate_input_bytes(spark.range(100))


def test_unrelated_large_sets_generate_few_candidate_pairs(spark, draw):
    n_theses = 8000
    links = [
        (n, keyword, 0)
        for n in range(n_theses)
        for keyword in draw.sample(range(2000), 15)
    ]
    keyword_sets_df = related._build_keyword_sets(
        make_df(spark, tables.THESIS_KEYWORDS, links)
    ).rows
    candidates_df = related._generate_candidate_pairs(
        keyword_sets_df.selectExpr("*", "size(keywords) AS size")
    )
    assert candidates_df.filter("small != large").count() < 10 * n_theses


@pytest.mark.parametrize("name", ["similar_person_names", "merge_duplicate_people"])
def test_name_matching_with_small_alphabet(check, draw, name):
    random_names = (
        "".join(draw.choices("aAbß ,", k=draw.randint(1, 5))) for _ in range(400)
    )
    people = dict.fromkeys(
        (text, draw.choice([None, 1, 11, 1980])) for text in random_names
    )
    check(name, {tables.PEOPLE: [(n, *person) for n, person in enumerate(people)]})


def test_cooccurrence_counts_large_keyword_sets_without_pair_expansion(spark, draw):
    keyword_sets = [
        draw.sample(range(40), size) for size in [3, 5] * 30 + [10, 20, 20, 30, 40]
    ]
    links = [
        (thesis, keyword, 0)
        for thesis, keywords in enumerate(keyword_sets)
        for keyword in keywords
    ]
    keywords_df = make_df(
        spark, tables.KEYWORDS, [(n, str(n), str(n)) for n in range(40)]
    )
    cooccurrence_df = keyword_cooccurrence(
        keywords_df, make_df(spark, tables.THESIS_KEYWORDS, links), 3, 10
    )
    counts = Counter(
        pair for keywords in keyword_sets for pair in combinations(sorted(keywords), 2)
    )
    expected = sorted((*pair, n) for pair, n in counts.items() if n >= 3)
    assert (
        collect_sorted_rows(cooccurrence_df, "keyword_a", "keyword_b", "n_theses")
        == expected
    )
