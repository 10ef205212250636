"""Prefix filtering: prune texts that cannot have a near duplicate, without pairwise comparisons.

Given a global shingle ordering, two sets with Jaccard similarity of at least t share a shingle among
the first ``n - ceil(t * n) + 1`` of each (Chaudhuri et al., 2006). This holds for any ordering, so it
is safe to derive one from a sample, with frequent shingles sorted last. Texts that share only a
template then have disjoint prefixes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.corpus import broadcast_or_salted_join
from reviewrank.llm.minhash import JaccardConfig, sort_and_deduplicate_shingles
from reviewrank.llm.words import enumerate_runs, iter_text_batches
from reviewrank.sources.scratch import release_staged, short_lived_shuffles, stage

# Sample size for deriving the ordering, and the maximum number of frequent shingles to sort last.
_SAMPLE_TEXTS, _FREQUENT_SHINGLES = 2000, 500_000


def apply_prefix_filter(
    texts: DataFrame, high_overlap_texts: DataFrame, test: JaccardConfig
) -> DataFrame:
    """Return the ``text_id`` of each ``(text_id, text)`` row whose prefix overlaps another row's.

    The shingle ordering is derived from ``high_overlap_texts``, which are known to overlap heavily
    with many other texts.
    """
    spark = texts.sparkSession
    frequent_broadcast = spark.sparkContext.broadcast(
        _frequent_shingles(high_overlap_texts, test)
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = frequent_broadcast.value
        for ids, shingles, text_idx in _shingle_sets(batches, test):
            lookup_idx = frequent[:-1].searchsorted(shingles)
            order = np.lexsort(
                (
                    np.where(frequent[lookup_idx] == shingles, counts[lookup_idx], 0),
                    text_idx,
                )
            )
            sizes = np.bincount(text_idx)
            set_idx, rank = enumerate_runs(sizes)
            prefix_idx = order[
                rank <= (sizes - np.ceil(test.threshold * sizes - 1e-9))[set_idx]
            ]
            yield pa.record_batch(
                [ids.take(text_idx[prefix_idx]), shingles[prefix_idx]],
                ["text_id", "key"],
            )

    with short_lived_shuffles(spark):
        prefix_keys = stage(
            _select_id_and_text(texts).mapInArrow(
                extract_prefixes, "text_id bigint, key bigint"
            )
        )
        shared_keys = stage(
            prefix_keys.groupBy("key")
            .agg(F.count("*").alias("n_rows"))
            .filter("n_rows > 1")
        )
        candidates = stage(
            broadcast_or_salted_join(prefix_keys, shared_keys, "key", "text_id")
            .select("text_id")
            .distinct()
        )
    release_staged(prefix_keys, shared_keys)
    return candidates


def _frequent_shingles(
    texts: DataFrame, test: JaccardConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sample's most frequent shingles, sorted by hash, and their counts.

    Both arrays end with a sentinel 0.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch([shingles], ["key"])
            for _, shingles, _ in _shingle_sets(batches, test)
        )

    sample_ids = (
        texts.select("text_id").orderBy(F.xxhash64("text_id")).limit(_SAMPLE_TEXTS)
    )
    sample = _select_id_and_text(texts.join(F.broadcast(sample_ids), "text_id", "semi"))
    counts = (
        sample.mapInArrow(explode_shingles, "key bigint")
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    top = (
        counts.orderBy(F.desc("count"), "key")
        .limit(_FREQUENT_SHINGLES)
        .toArrow()
        .sort_by("key")
    )
    return np.append(top["key"].to_numpy(), 0), np.append(top["count"].to_numpy(), 0)


def _select_id_and_text(texts: DataFrame) -> DataFrame:
    return texts.selectExpr("bigint(text_id) AS text_id", "text")


def _shingle_sets(
    batches: Iterator[pa.RecordBatch], test: JaccardConfig
) -> Iterator[tuple]:
    """Yield each chunk's text ids, distinct shingles in a fixed order, and each shingle's text index."""
    for batch in batches:
        for chunk in iter_text_batches(batch["text"]):
            shingles, text_idx = sort_and_deduplicate_shingles(
                *test.shingles(batch["text"][chunk])
            )
            yield batch["text_id"][chunk], shingles.view(np.int64), text_idx
