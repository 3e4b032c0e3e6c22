"""Test sketch-based estimates against exact results."""

import random
import re
from collections import Counter

import pytest

from repocatalog.analytics import sketches
from repocatalog.queries import reports
from repocatalog.sources.tables import THESIS_METADATA
from tests.model.catalog import or_unknown
from tests.model.dataset import Dataset, group_by_key
from tests.model.markup import squeeze
from tests.model.pages import first_spellings
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_frequent_keywords(estimates_df, texts):
    keyword_lists = (re.split("[;,]", text or "") for text in texts)
    exact = Counter(
        norm for norms in map(first_spellings, keyword_lists) for norm in norms
    )
    error_bound = exact.total() / 2000
    estimates = dict(collect_sorted_rows(estimates_df))
    assert estimates.keys() >= {
        norm for norm, n in exact.items() if n >= 2 * error_bound
    }
    for norm, estimate in estimates.items():
        assert exact[norm] >= error_bound >= abs(estimate - exact[norm])


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    dataset = Dataset(folder)
    metadata = dataset.by("thesis_metadata", "thesis_id")
    groups = group_by_key(
        ((or_unknown(metadata[thesis_id]["university"]), year), thesis_id)
        for thesis_id, row in dataset.by("thesis", "id").items()
        if row["date_accepted"] and thesis_id in metadata
        for year in (row["date_accepted"].year, None)
    )
    link_maps = [
        dataset.links("thesis_people", "person_id", role)
        for role in ("author", "advisor")
    ]
    link_maps.append(dataset.links("thesis_keywords", "keyword_id"))
    rows = collect_sorted_rows(reports.approx_distinct_entities(spark, folder))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(thesis_ids) for key, thesis_ids in groups.items()
    }
    for row in rows:
        thesis_ids = groups[row[:2]]
        exact = [
            len({entity for thesis_id in thesis_ids for entity in links[thesis_id]})
            for links in link_maps
        ]
        assert row[3:] == pytest.approx(exact, rel=0.05)


def test_abstract_length_quantiles_are_within_one_percent_rank_error(spark, folder):
    groups = group_by_key(
        ((row["degree_level"] or "unknown", lang), len(text))
        for row in Dataset(folder)["thesis_metadata"]
        for lang in ("is", "en")
        if (text := squeeze(row[f"abstract_{lang}"]))
    )
    rows = collect_sorted_rows(reports.approx_abstract_lengths(spark, folder))
    exact = {key: (len(lengths), max(lengths)) for key, lengths in groups.items()}
    assert {row[:2]: row[2:4] for row in rows} == exact
    for row in rows:
        lengths = groups[row[:2]]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in lengths
            assert sum(length <= estimate for length in lengths) >= (
                quantile - 0.01
            ) * len(lengths)
            assert sum(length < estimate for length in lengths) <= (
                quantile + 0.01
            ) * len(lengths)


def test_frequent_keywords_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(5)
    texts = [f"a{n}; b{n}, c{n}; {int(rng.paretovariate(0.5))}" for n in range(50_000)]
    metadata_df = make_df(
        spark, THESIS_METADATA, [{"raw_keywords": text} for text in texts]
    )
    assert_frequent_keywords(
        sketches.approx_frequent_keywords(metadata_df.repartition(3)), texts
    )
