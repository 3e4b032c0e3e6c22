"""Building blocks for composing Spark SQL expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A Spark SQL expression string, which may be a plain column name.
Sql = str


def quote(value: str) -> Sql:
    """Build a SQL string literal. Also escapes `${` to prevent Spark variable substitution."""
    escaped = value.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{")
    return f"'{escaped}'"


def array_of(values: Iterable[str]) -> Sql:
    """Build an array of string literals."""
    return f"CAST(array({', '.join(map(quote, values))}) AS array<string>)"


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words. It never matches if `words` is empty."""
    return "(?:" + ("|".join(map(re.escape, words)) or "(?!)") + ")"


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether the regex matches anywhere in the text."""
    return f"rlike({text}, {quote(pattern)})"


def extract(text: Sql, pattern: str, group: int = 1) -> Sql:
    """Extract a capture group from the first match, or an empty string if there is no match."""
    return f"regexp_extract({text}, {quote(pattern)}, {group})"


def extract_number(
    text: Sql, pattern: str, group: int = 1, data_type: str = "bigint"
) -> Sql:
    """Extract a capture group as a number, or null if there is no match or the value overflows."""
    return f"try_cast(nullif({extract(text, pattern, group)}, '') AS {data_type})"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate `value` once and bind it to `name` within `body`.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive value would
    otherwise be recomputed for every reference and every array element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def alias_expressions(**expressions: Sql) -> list[Sql]:
    """Alias each expression with its keyword name, for use in `selectExpr`."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def columns(**expressions: Sql) -> list[Column]:
    """Convert expressions to aliased columns, for use in `agg`, `groupBy` and `observe`."""
    return [expr(expression) for expression in alias_expressions(**expressions)]


def struct(**fields: Sql) -> Sql:
    """Build a `named_struct` expression from the given fields."""
    field_args = (f"{quote(name)}, {expression}" for name, expression in fields.items())
    return f"named_struct({', '.join(field_args)})"
