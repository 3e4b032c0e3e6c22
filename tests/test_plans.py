"""Tests for the physical plans generated for large inputs."""

import random
import re
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from repocatalog.operators import balance, prefilter
from repocatalog.runtime import scratch
from repocatalog.sources.page_cache import update_page_cache
from repocatalog.sources.tables import ITEM_PAGES, LISTING_PAGES, read_table
from repocatalog.sources.url_store import update_url_store
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    QUERIES,
    assert_same_rows,
    expected_rows,
    get_executed_plan,
    write_data_dir,
)

PADDING_BYTES = 100_000


@pytest.fixture(autouse=True)
def nothing_counts_as_small(as_if_large, monkeypatch):
    monkeypatch.setattr(balance, "_SMALLEST_SPLIT", 0)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_NUMBERS", 0)


def get_shuffled_columns(df, capsys):
    df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchanges]


@pytest.mark.parametrize(
    "name",
    ["extract_listing_rows", "resolve_links"],
)
def test_pages_are_parsed_once_and_never_shuffled(spark, odd_dir, capsys, name):
    result_df = QUERIES[name](spark, odd_dir)
    (shuffled_columns,) = get_shuffled_columns(result_df, capsys)
    assert "page_id" in shuffled_columns and "html" not in shuffled_columns
    plan = get_executed_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("Exchange") < plan.index("ArrowEvalPython")


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory):
    """Write the edge-case tables with an incompressible HTML comment prepended to each page."""

    def pad_capture(page_id, url, fetched_at, html):
        padding = random.Random(page_id).randbytes(PADDING_BYTES).hex()
        return page_id, url, fetched_at, html and f"<!--{padding}-->{html}"

    logs = {
        log: [pad_capture(*row) for row in EDGE_CASE_TABLES[log]]
        for log in (LISTING_PAGES, ITEM_PAGES)
    }
    return write_data_dir(tmp_path_factory.mktemp("padded"), EDGE_CASE_TABLES | logs)


@pytest.fixture
def shuffled_bytes(work_of):
    return lambda job: work_of(job).shuffled_bytes


@pytest.mark.parametrize(
    "name",
    [
        "walk_listing_pages",
        "harvest_searches",
        "degree_trend_from_pages",
        "upsert_keywords",
    ],
)
def test_page_html_is_never_shuffled(spark, padded_dir, shuffled_bytes, name):
    n_bytes = shuffled_bytes(lambda: QUERIES[name](spark, padded_dir).collect())
    assert 0 < n_bytes < PADDING_BYTES


@pytest.mark.parametrize("update", [update_url_store, update_page_cache])
def test_stored_pages_are_not_shuffled_again(
    spark, padded_dir, tmp_path, shuffled_bytes, update
):
    run_update = partial(update, read_table(spark, padded_dir, ITEM_PAGES), tmp_path)
    assert shuffled_bytes(run_update) > PADDING_BYTES > shuffled_bytes(run_update)


def test_reports_use_column_pruning_and_predicate_pushdown(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(QUERIES["degree_trend"](spark, odd_dir))
    assert "ReadSchema: struct<id:bigint,date_accepted:date>" in plan
    assert (
        "ReadSchema: struct<thesis_id:bigint,degree_level:string,university:string>"
        in plan
    )
    assert "In(degree_level, [bachelor,master])" in plan
    assert "html:string" not in get_executed_plan(
        QUERIES["fingerprint_urls"](spark, odd_dir)
    )


def test_work_list_prefilters_pages_before_shuffle(spark, odd_dir):
    result_df = QUERIES["attach_pages"](spark, odd_dir)
    assert_same_rows(result_df, expected_rows("attach_pages", odd_dir))
    post_shuffle_plan, _, pre_shuffle_plan = get_executed_plan(result_df).partition(
        "partial_min_by"
    )
    broadcast_joins = re.findall("BroadcastHashJoin.*", pre_shuffle_plan)
    assert "Broadcast" not in post_shuffle_plan
    assert broadcast_joins and all("word_no" in join for join in broadcast_joins)


@pytest.mark.parametrize(
    "name",
    [
        "harvest_collections",
        "reload_requested_items",
        "advisor_lineage",
        "advisor_influence",
    ],
)
def test_results_match_with_broadcast_disabled(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    assert_same_rows(result_df, expected_rows(name, odd_dir))
    assert not re.search("Broadcast|Cartesian", get_executed_plan(result_df))


@pytest.mark.parametrize("name", ["ingest_listing_pages", "harvest_collections"])
def test_harvest_adds_same_theses_with_catalog_prefilter(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(prefilter, "SMALL_TABLE_BYTES", 0)
    assert_same_rows(QUERIES[name](spark, odd_dir), expected_rows(name, odd_dir))


@pytest.mark.parametrize("name", ["walk_listing_pages", "upsert_people"])
def test_results_match_with_adaptive_execution_disabled(
    spark, odd_dir, configure, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert_same_rows(QUERIES[name](spark, odd_dir), expected_rows(name, odd_dir))


@pytest.mark.parametrize("name", ["load_pending_items", "harvest_collections"])
def test_job_leaves_no_page_copies_in_scratch_space(spark, odd_dir, name):
    root = Path(urlsplit(scratch.get_scratch_root(spark)).path)
    existing_folders = set(root.iterdir())
    QUERIES[name](spark, odd_dir)
    new_prefixes = {
        folder.name.rpartition("-")[0]
        for folder in set(root.iterdir()) - existing_folders
    }
    assert new_prefixes <= {"catalog", "page-cache", "rdd"}
