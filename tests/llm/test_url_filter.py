"""Test URL rules against a Python reference, and reputation scoring on synthetic hosts."""

import random
import re

import pyarrow.parquet as pq
import pytest

from repocatalog.llm import queries, url_filter
from repocatalog.llm.queries import URL_RULES
from repocatalog.llm.tables import PAGES
from repocatalog.llm.url_filter import Rule, classify_urls
from repocatalog.sources.tables import table_path
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_arrow_table, make_df, collect_sorted_rows


def expected_rule_row(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = (rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}"))
    matching_rules = (rule for rule in host_rules if path.startswith(rule.path))
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return page_id, host, path, rule and rule.name, rule and rule.verdict


def collect_rule_rows(df):
    return collect_sorted_rows(
        df.selectExpr("page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)")
    )


def make_outcomes_df(spark, counts):
    rows = [
        (f"x://{host}", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return make_df(
        spark, "url string, is_bad boolean", [*rows, ("http://good0.test/", None)]
    )


def test_query_matches_reference_on_shared_pages(spark, data_dir, shared_rows):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    expected = sorted(
        expected_rule_row(page["page_id"], page["url"]) for page in shared_rows("pages")
    )
    assert collect_rule_rows(verdicts_df) == expected
    unmatched_rows = collect_sorted_rows(
        verdicts_df.filter("rule IS NULL"), "verdict", "bad_rate_low"
    )
    assert all(
        verdict == ("block" if lower_bound > 0.5 else "allow")
        for verdict, lower_bound in unmatched_rows
    )
    assert len({lower_bound for _, lower_bound in unmatched_rows}) > 10


def test_query_distinguishes_hosts_in_same_domain_by_page_quality(spark, tmp_path):
    def make_html(host, n):
        is_junk = (host == "junk") != (n % 10 == 0)
        text = (
            "Buy now &amp; win " * 40 if is_junk else generate_text(f"{host}{n}", 150)
        )
        return f"<nav>{generate_text(1, 30)}</nav><script>{'x = 1; ' * 90}</script><p>{text}"

    hosts = ["junk", *(f"site{n}" for n in range(8))]
    rows = [
        (n, f"https://{h}.example.org/{n}", make_html(h, n))
        for h in hosts
        for n in range(30)
    ]
    rows += [(30, None, "<p>"), (31, "https://site0.example.org/", None)]
    pq.write_table(make_arrow_table(PAGES, rows), table_path(tmp_path, PAGES))
    verdicts = dict(
        collect_sorted_rows(
            queries.url_verdicts(spark, str(tmp_path)), "host", "verdict"
        )
    )
    assert [host for host in verdicts if verdicts[host] == "block"] == [
        "junk.example.org"
    ]


def test_posterior_mean_and_lower_bound_match_reference(spark, monkeypatch):
    rng = random.Random(4)
    prior_strengths = {"web": 40, "suffix": 12, "domain": 5}
    monkeypatch.setattr(
        url_filter, "_prior_weight", lambda nodes, parent: prior_strengths[parent]
    )
    hosts = [f"h{n}.d{n % 7}.{('com', 'org', 'is')[n % 3]}" for n in range(40)]
    counts = {host: sorted(rng.choices(range(1, 40), k=2)) for host in hosts}

    def count_outcomes(suffix):
        host_counts = [
            count for host, count in counts.items() if f".{host}".endswith(suffix)
        ]
        return sum(bad for bad, _ in host_counts), sum(
            n - bad for bad, n in host_counts
        )

    def compute_posterior(host):
        labels = host.split(".")
        suffixes = [*(f".{'.'.join(labels[n:])}" for n in (2, 1, 0)), "no page"]
        alpha, beta = (1 + count for count in count_outcomes(""))
        for strength, node, child in zip(
            prior_strengths.values(), suffixes, suffixes[1:]
        ):
            # Moment-match a beta distribution to the child's rate given the parent's distribution.
            mean = alpha / (alpha + beta)
            weight = alpha + beta
            variance = mean * (1 - mean) * (1 + weight / (strength + 1)) / (weight + 1)
            prior_weight = mean * (1 - mean) / variance - 1
            bad, good = (
                n_node - n_child
                for n_node, n_child in zip(count_outcomes(node), count_outcomes(child))
            )
            alpha = prior_weight * mean + bad
            beta = prior_weight * (1 - mean) + good
        return alpha, beta

    pages_df = make_df(
        spark, PAGES, [(n, f"http://{host}/") for n, host in enumerate(hosts)]
    )
    verdicts_df = classify_urls(pages_df, [], make_outcomes_df(spark, counts))
    for host, rate, lower_bound in collect_sorted_rows(
        verdicts_df, "host", "bad_rate", "bad_rate_low"
    ):
        alpha, beta = compute_posterior(host)
        samples = sorted(rng.betavariate(alpha, beta) for _ in range(10_000))
        assert rate == pytest.approx(alpha / (alpha + beta))
        assert lower_bound == pytest.approx(samples[500], abs=0.02)


def test_classifies_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://COM/",
            "http://telecom/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/a?b#c",
            "http://a.www.example.com/en/",
            "x://example.com/EN/",
        ),
        *(
            "http://awww.example.com/en/",
            "http://É.net/es/\n",
            "a://a.net?/es/",
            "a://b.net#/fr/",
        ),
        *(
            "http://u@a.net:80/es/",
            "/go?to=http://a.net/fr/://b",
            f"http://{'a.' * 50_000}net/fr/",
        ),
    ]
    rows = [(None, urls[7]), (0, None), *enumerate(urls)]
    verdicts_df = classify_urls(
        with_conflicting_columns(make_df(spark, PAGES, rows)), URL_RULES
    )
    assert collect_rule_rows(verdicts_df) == [expected_rule_row(*row) for row in rows]
    assert verdicts_df.filter(
        "verdict IS NULL OR (host = '' AND verdict = 'block')"
    ).isEmpty()


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/xy")]
    verdicts_df = classify_urls(make_df(spark, PAGES, [(1, "http://a.test/xy")]), rules)
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [("test/xy", "block")]


def test_hosts_with_few_observations_shrink_toward_parent_rate(spark):
    counts = {f"{sub}.good{n}.co.uk": (n % 3, 20) for n in range(10) for sub in "ab"}
    counts |= {f"h{n}.spam.co.uk": (18 + n % 3, 20) for n in range(30)}
    counts |= {"honest.spam.co.uk": (6, 20), "unlucky.good1.co.uk": (1, 1)}
    expected = {
        "user@H1.spam.co.uk.:8080": "block",
        "new.spam.co.uk": "block",
        "honest.spam.co.uk": "allow",
        "unlucky.good1.co.uk": "allow",
        "unknown.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = make_df(
        spark, PAGES, [(n, f"http://{host}/") for n, host in enumerate(expected)]
    )
    verdicts_df = classify_urls(pages_df, [], make_outcomes_df(spark, counts))
    rows = collect_sorted_rows(
        verdicts_df, "page_id", "verdict", "bad_rate_low", "bad_rate"
    )
    assert [row[1] for row in rows] == list(expected.values())
    assert all(0 <= lower_bound < rate < 1 for _, _, lower_bound, rate in rows)
    assert 0.3 < rows[2][3] < rows[1][3] and rows[3][3] < 0.4


def test_estimates_prior_weight_from_simulated_counts(spark):
    rng = random.Random(3)
    sizes = [rng.randint(1, 60) for _ in range(3000)]
    rows = [
        (str(n % 5), n, rng.binomialvariate(n, rng.betavariate(2, 6))) for n in sizes
    ]
    nodes_df = make_df(spark, "domain string, n bigint, bad bigint", rows)
    assert url_filter._prior_weight(nodes_df, "domain") == pytest.approx(8, rel=0.15)


def test_defaults_to_allow_without_observations(spark):
    assert classify_urls(make_df(spark, PAGES, []), URL_RULES).isEmpty()
    verdicts_df = classify_urls(make_df(spark, PAGES, [(1, "http://a.test/")]), [])
    assert collect_sorted_rows(verdicts_df, "verdict", "bad_rate") == [("allow", 0.5)]
