"""Training data sampling and prediction helpers for the classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.corpus import document_key
from reviewrank.sources.scratch import stage


class Examples(NamedTuple):
    """Texts and their binary labels, in a deterministic order based only on the texts."""

    texts: pa.Array
    labels: np.ndarray


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of the corpus held out for evaluation."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Examples:
    """Collect a reproducible stratified sample of the texts labelled 0 or 1 in ``(doc_id, label)``.

    Each class gets half of ``max_rows`` and ``max_bytes``, so a rare class is not underrepresented.
    Texts are deduplicated per label and never truncated. Rows with a null id, text or label, or
    with any other label value, are excluded.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .selectExpr("doc_id", "int(label) AS label")
        .distinct()
    )
    doc_sizes = docs.select(
        "doc_id", document_key(), F.octet_length("text").alias("n_bytes")
    )
    deduplicated = stage(
        doc_sizes.filter(F.col("n_bytes") <= max_bytes // 2)
        .join(valid_labels, "doc_id")
        .groupBy("label", "doc.text_hash", "n_bytes")
        .agg(F.expr("min(doc) AS doc"))
    )
    negatives, positives = (
        deduplicated.filter(f"label = {label}")
        .orderBy("text_hash")
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    cumulative_bytes = F.expr(
        "sum(n_bytes) OVER (PARTITION BY label ORDER BY text_hash)"
    )
    selected = (
        negatives.union(positives)
        .withColumn("so_far", cumulative_bytes)
        .filter(f"so_far <= {max_bytes // 2}")
    )
    sample = (
        docs.select(document_key(), "text")
        .join(F.broadcast(selected), "doc")
        .select("text_hash", "label", "text")
        .distinct()
        .toArrow()
        .sort_by([("text_hash", "ascending"), ("label", "ascending")])
    )
    return Examples(sample["text"].combine_chunks(), sample["label"].to_numpy())


def predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return ``(doc_id, held_out, score, predicted)`` for every row. Null ids are not held out.

    A score equal to the threshold predicts 1. Texts are scored without truncation, and duplicate
    rows each get the same score. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
