"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb

from repocatalog.llm.tables import DOCUMENTS, PAGES
from repocatalog.sources.tables import table_path
from tests.support import make_df

SYLLABLES = {
    "en": "th he in er an re on at nd ti es or".split(),
    "fi": "kk ää ll ui ss yö ja tä aa ok ku ii".split(),
    "el": "κα το πο λη με σι να ρο γι θε ου μα".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score lang_pred fingerprint component_id bucket doc result n_replaced words lines cohort seed"
    " tokens place anchor block start digest payload host path rule verdict label draw salt rank"
    " value found n_rows kept item_id sequence_id offset"
).split()


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_documents():
    """Build rows with nulls in every column, blank and long text, odd spacing, ties and duplicates."""
    duplicate_row = (7, generate_text(7, 60), "en", "a", 1)
    return [
        (1, None, "en", "a", None),
        (2, "", None, None, 0),
        (3, " \t\r\n\x0b\x0c ", "en", "a", 7),
        (4, "One", "en", None, 3),
        (
            5,
            "ÁRIÐ\u00a0Two\u2003words\x1cHERE 😀 12 <|endoftext|> e\u0301 \u0301x",
            "en",
            "b",
            1,
        ),
        (6, generate_text(6, 70_000), "en", "b", 1),
        duplicate_row,
        duplicate_row,
        (8, generate_text(7, 60), "en", "b", 1),
        (-9, generate_text(9, 40, "fi").replace(" ", " \n\n", 5) + "\n", "fi", "a", 1),
        (2**62, generate_text(10, 40, "el"), "el", "a", 1),
        (None, generate_text(11, 30), "en", "a", 1),
    ]


def documents(spark, rows):
    return make_df(spark, DOCUMENTS, rows).repartition(3)


def with_conflicting_columns(df):
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in (DOCUMENTS, PAGES):
            path = table_path(data_dir, table)
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
