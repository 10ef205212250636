"""Helpers for generating synthetic text and small document DataFrames."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "key",
    "size",
    "salt",
    "count",
    "seed",
    "words",
    "n_rows",
    "label",
    "a.b",
)


def random_words(n_words: int, seed: int, vocabulary: int = 10**8) -> list[str]:
    """Generate random words. With the default vocabulary size, different seeds rarely share a word."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replace_words(words: list[str], *positions: int) -> list[str]:
    """Return a copy of the list with the words at the given positions replaced."""
    return [
        f"x{pos}{word}" if pos in positions else word for pos, word in enumerate(words)
    ]


def make_documents_df(spark: SparkSession, texts: dict | list) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame from IDs paired with strings or word lists."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in pairs
    ]
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with intermediate column names, plus a non-comparable map column."""
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS spans",
    )
