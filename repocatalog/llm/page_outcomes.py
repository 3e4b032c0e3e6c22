"""Derive host reputation labels from page content, using only Spark SQL."""

from pyspark.sql import DataFrame

from repocatalog.functions.sql import quote
from repocatalog.llm.quality_rules import QualityRules, evaluate_quality

# Matches tags, comments and entire non-content elements such as scripts and navigation.
_NON_CONTENT_MARKUP = (
    r"(?is)<(?:(script|style|title|nav|header|footer|aside)\b.*?(?:</\1\s*>|\z)"
    r"|!--.*?(?:-->|\z)|[a-z/!][^>]*+>?)"
)
_SYMBOL_ENTITY = "&(?:amp|lt|gt);"
_OTHER_ENTITY = r"&#?\w++;"


def evaluate_page_outcomes(
    pages_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the quality rules across all pages and return each `url` with an `is_bad` label.

    Empty pages are labeled bad. Pages with null HTML were never fetched and are excluded. Pages are
    not truncated, and rows are not deduplicated.
    """
    text_expr = "html"
    for pattern, replacement in {
        _NON_CONTENT_MARKUP: "\n",
        _SYMBOL_ENTITY: "&",
        _OTHER_ENTITY: "'",
    }.items():
        text_expr = (
            f"regexp_replace({text_expr}, {quote(pattern)}, {quote(replacement)})"
        )
    docs_df = pages_df.filter("html IS NOT NULL").selectExpr(
        "url AS doc_id", f"{text_expr} AS text"
    )
    return evaluate_quality(docs_df, (), rules).selectExpr(
        "doc_id AS url", "NOT kept AS is_bad"
    )
