"""Corpus table schemas, and helpers for joining results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.operators.joins import is_broadcastable, lookup_join, salted_join
from reviewrank.sources.scratch import stage
from reviewrank.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Rows may contain full document texts, so salting starts at a fairly small group size.
_ROWS_PER_SALT = 100


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Build the join key ``doc``, which distinguishes documents even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid clashes with intermediate columns."""
    return F.struct("*").alias("row")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each document, as ``row``, to a table with at most one row per ``document_key``."""
    results = stage(results)
    return lookup_join(
        docs.select(document_key(), pack_row()), results, "doc", how, bound=results
    )


def replace_text(packed_docs: DataFrame, text: Column) -> DataFrame:
    """Unpack ``row`` with its text replaced, updating ``n_chars`` where the text changed."""
    rewritten = packed_docs.select("row", text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    row_schema = packed_docs.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        changed = F.col("text") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return rewritten.select(row.alias("row")).select("row.*")


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    n_tasks: int | None = None,
) -> DataFrame:
    """Join rows to a staged table of their groups, salting large groups to avoid skew.

    ``groups`` has one row per ``key``, with the group's size in ``n_rows``. Rows in a large group
    are salted by the ``salt_by`` column. Set ``n_tasks`` if expensive per-row work follows.
    """
    counts = groups.select(key, F.col("n_rows").alias("count"))
    return salted_join(
        df, groups, [key], how, counts, _ROWS_PER_SALT, [salt_by], n_tasks=n_tasks
    )


def broadcast_or_salted_join(
    df: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join the usually small ``groups`` if its file size allows, else use ``join_groups``."""
    if is_broadcastable(groups):
        return df.join(F.broadcast(groups), key, how)
    return join_groups(df, groups, key, salt_by, how)
