"""Topic modeling of reviews with latent Dirichlet allocation, fitted by expectation maximization.

The model is a table of each term's expected count per topic, so it scales to any vocabulary size.
Each iteration fits every review's mixture to the current topics and sums the resulting counts into
the next model. Reviews are processed in blocks of bounded size but fitted independently, so block
size does not affect the model. The blocks are staged once; an iteration streams the model to them
and shuffles only their per-term sums. Iteration continues until the likelihood stops improving.
"""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reviewrank.functions.text import word_terms
from reviewrank.operators.blocks import (
    iter_rows,
    from_block,
    block_nested_loop_join,
    serialize_block,
)
from reviewrank.operators.matrices import TALL_MATRIX_SCHEMA, to_record_batch, as_matrix
from reviewrank.operators.ordering import top_k
from reviewrank.session import get_parallelism, get_limit
from reviewrank.sources.scratch import release_staged, stage, stage_and_aggregate

# The fit has converged once an iteration improves the per-word log-likelihood by less than this.
_TOLERANCE = 0.002

# Number of inner iterations used to fit a review's mixture to fixed topics.
_STEPS = 16

# Minimum block size when splitting only to increase parallelism.
_MIN_BLOCK_TERMS = 25_000

# Whole reviews are fitted in batches of about this many words, so a batch stays in the CPU cache.
_WORDS_PER_BATCH = 8192

# The model is streamed to the blocks in chunks of this many Arrow batches.
_BATCHES_PER_CHUNK = 25

# Dirichlet priors, as pseudocounts per topic: for each term, and for each review or place.
_TERM_PRIOR, _MIX_PRIOR = 0.01, 0.1

# How strongly the ranking of a topic's top words favors lift over frequency within the topic.
_DISTINCTIVENESS = 0.6


def fit_topic_mixtures(
    texts: DataFrame,
    places: DataFrame,
    n_topics: int,
    n_words: int = 8,
    seed: int = 42,
    tolerance: float = _TOLERANCE,
) -> DataFrame:
    """Fit the model and return ``(offering_id, topic, share, top_words)`` per place and topic.

    ``texts`` has any number of cleaned ``(review_id, offering_id, text)`` rows per review. A
    place's shares sum to 1, and are uniform if it has no terms.
    """
    spark = texts.sparkSession
    topics = range(n_topics)
    texts = stage(
        texts.select("review_id", "offering_id", word_terms("text").alias("terms"))
    )
    term_counts = texts.selectExpr("explode(terms) AS term").groupBy("term").count()
    terms, (n_tokens,) = stage_and_aggregate(
        term_counts.withColumn("id", F.xxhash64("term")),
        "coalesce(sum(count), 0) AS n_uses",
    )
    blocks_for_cores = min(get_parallelism(spark), n_tokens // _MIN_BLOCK_TERMS)
    n_blocks = max(
        1, blocks_for_cores, ceil(n_tokens / get_limit(spark, "topicBlockTerms"))
    )
    reviews = (
        texts.where("size(terms) > 0")
        .repartition(n_blocks, "review_id")
        .sortWithinPartitions("review_id")
        .withColumn("terms", F.expr("transform(terms, term -> xxhash64(term))"))
    )
    blocks = reviews.mapInArrow(
        _pack_reviews, "first bigint, ids binary, reviews binary"
    )
    blocks = stage(blocks, replaces=texts)

    def run_iteration(model: DataFrame, totals: Row, per: str) -> DataFrame:
        chunks = (
            model.select("id", "vector")
            .coalesce(1)
            .mapInArrow(_pack_model, "piece binary")
        )
        fit = partial(_fit_blocks, totals=np.array(totals[:n_topics]), per=per)
        *counts, log_likelihood = (
            F.sum(F.col("vector")[i]) for i in range(n_topics + 1)
        )
        fitted = block_nested_loop_join(chunks, blocks).mapInArrow(
            fit, TALL_MATRIX_SCHEMA
        )
        return fitted.groupBy("id").agg(
            F.array(*counts).alias("vector"), log_likelihood.alias("fitness")
        )

    def stage_model(model: DataFrame) -> tuple[DataFrame, Row]:
        sums = (
            f"coalesce(sum(vector[{topic}]), 0) AS uses_{topic}" for topic in topics
        )
        return stage_and_aggregate(model, *sums, "coalesce(sum(fitness), 0) AS fitness")

    noise_exprs = (f"xxhash64({seed}, {topic}, id) / pow(2, 63)" for topic in topics)
    noisy_counts = (f"sum(count) * (1 + {noise}) / {n_topics}" for noise in noise_exprs)
    initial_aggs = F.array(*map(F.expr, noisy_counts)).alias("vector"), F.lit(
        0.0
    ).alias("fitness")
    model, totals = stage_model(terms.groupBy("id").agg(*initial_aggs))
    log_likelihoods = []
    while n_tokens and not _has_converged(log_likelihoods, tolerance):
        previous_model, (model, totals) = model, stage_model(
            run_iteration(model, totals, per="id")
        )
        log_likelihoods.append(totals.fitness / sum(totals[:n_topics]))
        release_staged(previous_model)
    logging.getLogger(__name__).info(
        "The topics converged in %d passes", len(log_likelihoods)
    )

    topic_counts = run_iteration(model, totals, per="offering_id").selectExpr(
        "id offering_id", "vector uses"
    )
    smoothed = [f"(coalesce(uses[{topic}], 0) + {_MIX_PRIOR})" for topic in topics]
    top_words = _get_top_words(model.join(terms.drop("count"), "id"), n_topics, n_words)
    return (
        places.join(topic_counts, "offering_id", "left")
        .selectExpr("*", f"posexplode(array({', '.join(smoothed)})) AS (topic, weight)")
        .selectExpr(
            "offering_id", "topic", f"weight / ({' + '.join(smoothed)}) AS share"
        )
        .withColumn("top_words", F.get(top_words, "topic"))
    )


def _has_converged(log_likelihoods: list[float], tolerance: float) -> bool:
    """Return whether the latest gain is within ``tolerance`` and no longer growing.

    Gains are also small early on, while the topics are still similar, but then they are growing.
    """
    gains = np.diff(log_likelihoods).round(9)
    return len(gains) > 1 and gains[-1] <= min(tolerance, max(gains[-2], 0))


def _pack_reviews(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's reviews as one block, keyed by its first ``review_id``.

    Terms are encoded as indices into the block's ``ids``.
    """
    ids, encoded = pd.Index([], np.int64), []
    for batch in batches:
        codes, batch_ids = pd.factorize(pc.list_flatten(batch["terms"]).to_numpy())
        ids = ids.append(pd.Index(batch_ids[ids.get_indexer(batch_ids) < 0]))
        offsets = (
            np.append(0, pc.list_value_length(batch["terms"])).cumsum().astype(np.int32)
        )
        terms = pa.ListArray.from_arrays(
            offsets, ids.get_indexer(batch_ids).astype(np.int32)[codes]
        )
        encoded.append(batch.drop_columns("terms").append_column("terms", terms))
    if encoded:
        tables = {
            "ids": pa.table({"id": ids.to_numpy()}),
            "reviews": pa.Table.from_batches(encoded),
        }
        serialized = {
            name: [serialize_block(table, "zstd")] for name, table in tables.items()
        }
        yield pa.record_batch({"first": encoded[0]["review_id"][:1], **serialized})


def _pack_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        yield pa.record_batch(
            {"piece": [serialize_block(pa.Table.from_batches(chunk), None)]}
        )


def _fit_blocks(
    batches: Iterator[pa.RecordBatch], totals: np.ndarray, per: str
) -> Iterator[pa.RecordBatch]:
    """Fit a partition's blocks after looking up their term probabilities in all model chunks."""
    blocks = {}
    for block_id, ids, reviews, chunk in iter_rows(
        batches, "first", "ids", "reviews", "piece"
    ):
        if block_id not in blocks:
            ids = pd.Index(from_block(ids)["id"].to_numpy())
            blocks[block_id] = (
                pa.scalar(reviews.as_py()),
                ids,
                np.zeros((len(ids), len(totals))),
            )
        (_, ids, term_probs), model = blocks[block_id], from_block(chunk)
        idx = ids.get_indexer(model["id"].to_numpy())
        term_probs[idx[idx >= 0]] = (as_matrix(model)[idx >= 0] + _TERM_PRIOR) / (
            totals + 1
        )
    for reviews, ids, term_probs in blocks.values():
        yield _fit_block(from_block(reviews), ids.to_numpy(), term_probs, per)


def _fit_block(
    reviews: pa.Table, ids: np.ndarray, term_probs: np.ndarray, per: str
) -> pa.RecordBatch:
    """Return a block's expected topic counts, then its log-likelihood, aggregated by ``per``."""
    group_idx = term = pc.list_flatten(reviews["terms"]).to_numpy()
    sizes = pc.list_value_length(reviews["terms"]).to_numpy()
    ids = pa.array(ids)
    if per != "id":
        encoded = pc.dictionary_encode(
            reviews[per].combine_chunks(), null_encoding="encode"
        )
        ids = encoded.dictionary
        group_idx = encoded.indices.to_numpy().repeat(sizes)
    _, first_rows = np.unique(reviews["review_id"].to_numpy(), return_index=True)
    offsets = np.append((np.cumsum(sizes) - sizes)[first_rows], len(term))
    batch_bounds = np.flatnonzero(
        np.diff(offsets[:-1] // _WORDS_PER_BATCH, prepend=-1, append=-1)
    )

    sums = np.zeros((term_probs.shape[1] + 1, len(ids)))
    for start, stop in pairwise(batch_bounds):
        words = slice(offsets[start], offsets[stop])
        fitted = _fit_reviews(
            term_probs[term[words]].T.copy(), np.diff(offsets[start : stop + 1])
        )
        for total, per_word in zip(sums, fitted):
            np.add.at(total, group_idx[words], per_word)
    return to_record_batch(ids, sums.T).drop_null()


def _fit_reviews(word_probs: np.ndarray, n_words: np.ndarray) -> list[np.ndarray]:
    """Return per-word topic posteriors, then log-likelihoods, for reviews of lengths ``n_words``."""
    starts = np.cumsum(n_words) - n_words
    mixtures = np.ones((len(word_probs), len(n_words)))
    for _ in range(_STEPS):
        posteriors = (mixtures / mixtures.sum(0)).repeat(n_words, 1)
        posteriors *= word_probs
        likelihood = posteriors.sum(0)
        posteriors *= 1 / likelihood
        mixtures = np.add.reduceat(posteriors, starts, 1) + _MIX_PRIOR
    return [*posteriors, np.log(likelihood)]


def _get_top_words(model: DataFrame, n_topics: int, n_words: int) -> Column:
    """Return an array of each topic's most relevant words (Sievert and Shirley, 2014)."""
    relevance = (
        f"ln(uses) - {_DISTINCTIVENESS} * ln(aggregate(vector, 0D, (a, b) -> a + b))"
    )
    topic_terms = model.selectExpr(
        "term", "vector", "posexplode(vector) AS (topic, uses)"
    )
    top_terms = (
        top_k(topic_terms, ["topic"], n_words, relevance, "term")
        .orderBy("rank")
        .collect()
    )
    words = [
        [row.term for row in top_terms if row.topic == topic]
        for topic in range(n_topics)
    ]
    return F.lit(words).cast("array<array<string>>")
