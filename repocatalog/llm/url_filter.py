"""Classify URLs using allow and block rules, falling back to host reputation.

Reputation is an empirical Bayes estimate of the bad-page rate. Each suffix provides a beta prior
for its registered domains, and each domain for its hosts. Hosts with few labelled pages shrink
towards related hosts, while hosts with many are scored mostly on their own data. The implementation
uses only Spark SQL and aggregates page counts before shuffling.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import DataFrame

from repocatalog.functions.sql import (
    Sql,
    any_word_pattern,
    columns,
    extract,
    let,
    matches,
    alias_expressions,
    quote,
    struct,
)
from repocatalog.operators.balance import join_aggregate
from repocatalog.runtime.scratch import checkpoint

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.uk",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"\A.*@|\.?(?::\d*)?\z"
_HIERARCHY_LEVELS = ("web", "suffix", "domain", "site", "page")
# Prior weight as a pseudo-count of pages. The default applies when no siblings can be compared.
_WEAKEST_PRIOR = 1
_DEFAULT_PRIOR = 10
_STRONGEST_PRIOR = 1000


@dataclass(frozen=True)
class Rule:
    """An allow or block rule that matches a path prefix on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationPolicy:
    """Blocks hosts whose bad-page rate exceeds `max_bad_rate` with posterior `confidence`."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, longest matching `rule` and its `verdict`.

    The host follows the first `://` and is ASCII-lowercased. A URL that is null or lacks `://`
    has an empty host and path. Block rules take precedence over allow rules of equal length.
    If no rule matches, `rule` and `verdict` are null.
    """
    path = extract("coalesce(url, '')", _HOST_AND_PATH_PATTERN, 2)
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    match_exprs = (
        f"if(endswith(concat('.', host), {quote('.' + rule.host)})"
        f" AND startswith(path, {quote(rule.path)}),"
        f" {struct(rule=quote(rule.name), verdict=quote(rule.verdict))}, NULL)"
        for rule in sorted_rules
    )
    no_match = struct(rule="string(NULL)", verdict="string(NULL)")
    return (
        pages.selectExpr(
            "page_id", *alias_expressions(host=extract_host("url"), path=path)
        )
        .selectExpr("*", f"coalesce({', '.join([*match_exprs, no_match])}) AS winner")
        .select("page_id", "host", "path", "winner.*")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    outcomes: DataFrame | None = None,
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Run `apply_rules`, using host reputation for the `verdict` when no rule matches.

    `outcomes` holds labelled pages as `url` and `is_bad`; `evaluate_page_outcomes` derives it from
    page content. If omitted, rule verdicts are used as labels. `bad_rate` is the host's posterior
    mean and `bad_rate_low` is its lower bound.

    Null outcomes are ignored. Pages are allowed if they have no host or there are no outcomes at
    all. Duplicate rows are counted and preserved. URLs are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    rule_results = apply_rules(pages, rules)
    if outcomes is None:
        labelled = rule_results.selectExpr("host", "verdict = 'block' AS is_bad")
    else:
        unlabelled = rule_results.selectExpr("host", "NULL")
        labelled = outcomes.selectExpr(
            f"{extract_host('url')} AS host", "is_bad"
        ).union(unlabelled)
    should_block = f"host != '' AND bad_rate_low > {policy.max_bad_rate}"
    return join_aggregate(
        rule_results, compute_host_reputation(labelled, policy), "host", "left"
    ).selectExpr(
        *rule_results.columns[:-1],
        f"coalesce(verdict, if({should_block}, 'block', 'allow')) AS verdict",
        "bad_rate",
        "bad_rate_low",
    )


def compute_host_reputation(
    labelled: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Estimate `bad_rate` and `bad_rate_low` per `host` from nullable `is_bad` labels.

    Each node's prior excludes its own pages to avoid double counting.
    """
    host_counts = labelled.groupBy("host").agg(
        *columns(n="count(is_bad)", bad="count_if(is_bad)")
    )
    hosts = checkpoint(
        host_counts.selectExpr(
            "*", *alias_expressions(**_host_hierarchy("host", policy.compound_suffixes))
        ),
        web_weight="coalesce(sum(n), 0) + 2",
        web_rate="(coalesce(sum(bad), 0) + 1) / (coalesce(sum(n), 0) + 2)",
    )
    joined = hosts.rows.selectExpr("*", "0 AS page_n", "0 AS page_bad")
    prior_weights = {}
    for parent, level in zip(_HIERARCHY_LEVELS, _HIERARCHY_LEVELS[1:-1]):
        node_counts = hosts.rows.groupBy(parent, level).agg(
            *columns(n="sum(n)", bad="sum(bad)")
        )
        prior_weights[level] = _prior_weight(node_counts, parent)
        totals = node_counts.withColumnsRenamed(
            {"n": f"{level}_n", "bad": f"{level}_bad"}
        )
        joined = join_aggregate(joined, totals, [parent, level])

    # Parameterize each level's beta distribution by its mean (`rate`) and alpha + beta (`weight`).
    beta_params = {name: f"{value}D" for name, value in hosts.measures.items()}
    for parent, level, child in zip(
        _HIERARCHY_LEVELS, _HIERARCHY_LEVELS[1:], _HIERARCHY_LEVELS[2:]
    ):
        # The prior combines uncertainty in the parent's rate with the variance among its children.
        prior = f"{prior_weights[level]}D / (1 + {prior_weights[level] + 1}D / {parent}_weight)"
        beta_params[f"{level}_weight"] = f"{prior} + {level}_n - {child}_n"
        alpha = f"{prior} * {parent}_rate + {level}_bad - {child}_bad"
        beta_params[f"{level}_rate"] = f"({alpha}) / {level}_weight"
    lower_bound = _beta_lower_bound("site_rate", "site_weight", policy.confidence)
    estimates = joined.selectExpr("host", *alias_expressions(**beta_params))
    return estimates.selectExpr(
        "host", *alias_expressions(bad_rate="site_rate", bad_rate_low=lower_bound)
    )


def extract_host(url: Sql) -> Sql:
    """Extract the ASCII-lowercased authority after the first `://`, or an empty string if none."""
    raw_host = extract(f"coalesce({url}, '')", _HOST_AND_PATH_PATTERN, 1)
    return f"translate({raw_host}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _host_hierarchy(host: Sql, compound_suffixes: Sequence[str]) -> dict[str, Sql]:
    """Build an expression for each level of a host's hierarchy.

    User info, port and trailing dot are stripped. An IP address is its own domain, with no suffix.
    """
    suffix_pattern = rf"(?:{any_word_pattern(compound_suffixes)}|[^.]*+)\z"
    domain_pattern = rf"(?<![^.])(?:[^.]*+\.)?{suffix_pattern}"
    is_ip_address = matches("site", r"\A(?:\[.*|[\d.]*)\z")
    return {
        "site": f"regexp_replace({host}, {quote(_HOST_STRIP_PATTERN)}, '')",
        "domain": f"if({is_ip_address}, site, {extract('site', domain_pattern, 0)})",
        "suffix": f"if({is_ip_address}, '', {extract('domain', f'(?<![^.]){suffix_pattern}', 0)})",
        "web": "''",
    }


def _prior_weight(node_counts: DataFrame, parent: str) -> float:
    """Estimate a beta prior's concentration (alpha + beta) from overdispersion among siblings.

    Uses the ANOVA estimator of the intraclass correlation between pages of the same node.
    """
    parent_stats = (
        node_counts.filter("n > 0")
        .groupBy(parent)
        .agg(
            *columns(
                between="sum(bad / n * bad) - sum(bad) / sum(n) * sum(bad)",
                within="sum(bad - bad / n * bad)",
                between_degrees="count(*) - 1",
                within_degrees="sum(n - 1)",
                size="sum(n) - sum(pow(n, 2)) / sum(n)",
            )
        )
    )
    totals = (
        parent_stats.filter("between_degrees > 0").drop(parent).groupBy().sum().first()
    )
    ss_between, ss_within, dof_between, dof_within, effective_size = totals
    if not (dof_between and dof_within):
        return _DEFAULT_PRIOR
    within_variance = ss_within / dof_within
    between_variance = (ss_between - dof_between * within_variance) / effective_size
    if between_variance * _STRONGEST_PRIOR <= within_variance:
        return _STRONGEST_PRIOR
    return max(within_variance / between_variance, _WEAKEST_PRIOR)


def _beta_lower_bound(mean: Sql, weight: Sql, confidence: float) -> Sql:
    """Estimate a lower beta quantile using Paulson's cube-root approximation of the odds.

    The bound errs on the low side when either pseudo-count (alpha or beta) is below one.
    """
    z = NormalDist().inv_cdf(confidence)
    alpha = f"({mean} * {weight})"
    beta = f"greatest((1 - {mean}) * {weight}, 1)"
    # The odds are a ratio of two gamma variables whose cube roots are approximately normal.
    variances = struct(
        bad=f"1 / (9 * greatest({alpha}, 1e-9))", good=f"1 / (9 * {beta})"
    )
    leading_coeff = f"(pow(1 - v.good, 2) - {z * z}D * v.good)"
    margin = f"{z}D * sqrt(v.bad * {leading_coeff} + v.good * pow(1 - v.bad, 2))"
    root = f"greatest(((1 - v.bad) * (1 - v.good) - {margin}) / {leading_coeff}, 0)"
    return let(
        "odds",
        let("v", variances, f"pow({root}, 3) * {alpha} / {beta}"),
        "odds / (1 + odds)",
    )
