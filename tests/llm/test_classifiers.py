"""Tests for toxicity and quality classifiers: held-out recall, scoring formulas and edge cases."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewrank.llm import jobs, neighbour_quality, toxicity
from reviewrank.llm.training import Examples, predict, sample_examples
from tests.llm.texts import make_documents_df, random_words, with_conflicting_columns
from tests.support import as_rows, make_df, read_rows, sample_data_dir

FIT_FUNCTIONS = [toxicity.fit_toxicity, neighbour_quality.fit_quality]


def make_labels_df(spark, labels: list[tuple]):
    return make_df(spark, labels, "doc_id bigint, label bigint")


def score_with_spark(spark, model, texts: pa.Array) -> list[float]:
    docs = make_documents_df(spark, list(enumerate(texts.to_pylist())))
    return [
        row[2]
        for row in sorted(as_rows(predict(docs, model.score(F.col("text")), 0.5)))
    ]


@pytest.mark.parametrize(
    ("job", "column", "threshold", "least_recall"),
    [(jobs.quality_scores, 1, 0.5, 0.98), (jobs.toxicity_scores, 2, 0.7, 0.85)],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, job, column, threshold, least_recall
):
    data_dir = sample_data_dir("sf0.1")
    true_labels = {row[0]: row[column] for row in read_rows(data_dir, "labels")}
    rows = as_rows(job(spark, data_dir))
    assert len(rows) == len(read_rows(data_dir, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    for label in (0, 1):
        is_correct = [
            row[3] == label
            for row in rows
            if row[1] and true_labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) >= least_recall


def test_held_out_labels_are_excluded_from_training(spark):
    labels = spark.range(300).selectExpr("id AS doc_id", "1 AS toxic")
    training_ids = {
        row[0] for row in as_rows(jobs.get_training_labels(labels, "toxic"))
    }
    assert training_ids == {
        n for n in range(300) if zlib.crc32(str(n).encode()) % 3 != 1
    }


def make_interaction_examples(n_examples: int, seed: int) -> Examples:
    """Generate synthetic examples where word pairs predict toxicity but individual words do not."""
    rng = random.Random(seed)
    phrase_labels = {
        "rotten people": 1,
        "crushed them": 1,
        "rotten them": 0,
        "crushed people": 0,
    }
    phrases = rng.choices(list(phrase_labels), k=n_examples)
    texts = [
        " ".join([*random_words(25, rng.random(), 300), phrase]) for phrase in phrases
    ]
    return Examples(
        pa.array(texts), np.array([phrase_labels[phrase] for phrase in phrases])
    )


def test_factors_learn_interactions_that_linear_weights_cannot():
    train_set, (texts, true_labels) = make_interaction_examples(
        600, 1
    ), make_interaction_examples(300, 2)

    def compute_accuracy(rank: int) -> float:
        scores = toxicity.train(train_set, rank, 400).predict(texts).to_numpy()
        return np.mean((scores >= 0.5) == true_labels)

    assert compute_accuracy(4) > 0.95 and compute_accuracy(0) < 0.65


def make_rare_pair_examples(
    n_per_pair: int, n_groups: int, n_others: int, seed: int
) -> Examples:
    """Generate synthetic XOR-labelled word pairs, mixed with examples labelled by a single word."""
    rng = random.Random(seed)
    groups = [random_words(4, group_id) for group_id in range(n_groups)]
    cases = [
        (f"{w[i]} {w[2 + j]}", i ^ j) for w in groups for i in (0, 1) for j in (0, 1)
    ] * n_per_pair
    cases += [("grr" * (n % 4 == 0), int(n % 4 == 0)) for n in range(n_others)]
    texts = [
        " ".join([*random_words(25, rng.random(), 300), phrase]) for phrase, _ in cases
    ]
    return Examples(pa.array(texts), np.array([label for _, label in cases]))


@pytest.mark.parametrize(("n_kinds", "n_others"), [(1, 7968), (20, 7360), (250, 0)])
def test_learns_rare_word_pairs(n_kinds, n_others):
    model = toxicity.train(
        make_rare_pair_examples(8, n_kinds, n_others, 1), rank=4, n_steps=400
    )
    texts, true_labels = make_rare_pair_examples(10, n_kinds, 0, 2)
    assert np.mean((model.predict(texts).to_numpy() >= 0.7) == true_labels) > 0.9


def test_toxicity_score_matches_factorization_machine_formula(spark):
    texts = pa.array(["Some words, some more words — and «others»"])
    _, terms = toxicity.hash_terms(texts)
    params = np.random.default_rng(0).normal(0, 0.3, (len(terms), 4))
    model = toxicity.ToxicityModel(terms, params[:, 0], params[:, 1:], -0.5)
    interactions = (
        sum(a @ b for a, b in combinations(model.factors, 2)) / len(terms) ** 0.5
    )
    logit = model.bias + model.weights.sum() + interactions
    assert model.predict(texts)[0].as_py() == pytest.approx(1 / (1 + np.exp(-logit)))
    assert score_with_spark(spark, model, texts) == pytest.approx(
        [1 / (1 + np.exp(-logit))]
    )


def test_quality_score_is_weighted_knn_vote_including_ties(spark):
    texts = {n: random_words(30, n // 2, 40) for n in range(60)}
    labels = make_labels_df(spark, [(n, int(n % 3 == 0)) for n in texts])
    model = neighbour_quality.fit_quality(
        make_documents_df(spark, texts), labels, n_neighbours=4
    )
    queries = pa.array([" ".join(random_words(30, 100 + n, 40)) for n in range(20)])
    for vector, score in zip(
        model.embed(queries), score_with_spark(spark, model, queries), strict=True
    ):
        cosines = model.vectors.astype(float) @ vector
        knn_mask = cosines >= sorted(cosines)[-4]
        assert score == pytest.approx(
            np.average(model.labels[knn_mask], weights=cosines[knn_mask])
        )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_edge_case_rows_are_scored_on_full_text(spark, fit):
    # "grr!!" is a synthetic token that indicates label 1.
    texts = {n: random_words(20, n, 50) + ["grr!!"] * 20 * (n % 2) for n in range(80)}
    labels = make_labels_df(
        spark, [(n, n % 2) for n in texts] + [(1, 1), (None, 0), (2, None), (90, 1)]
    )
    long_text = random_words(5000, 0, 50) + ["grr!!"] * 5000
    edge_cases = [
        (90, None),
        (91, ""),
        (91, ""),
        (None, texts[1]),
        (92, long_text),
        (93, long_text[:5000]),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts.items(), *edge_cases])
    )
    rows = as_rows(predict(docs, fit(docs, labels).score(F.col("text")), 0.5))
    scores = {row[0]: row[2] for row in rows}
    assert len(rows) == 86 and (None, False, scores[1], 1) in rows
    assert scores[90] == scores[91] < 0.5 and scores[93] < 0.5 < scores[92]


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_handles_empty_and_single_class_training_sets(spark, fit):
    docs = make_documents_df(spark, {1: "some words", 2: "some other words"})

    def fit_and_score(df, labels: list[tuple]) -> list[float]:
        score = fit(df, make_labels_df(spark, labels)).score(F.col("text"))
        return [row[0] for row in as_rows(df.select(score))]

    assert fit_and_score(docs, []) == [0.5, 0.5]
    assert min(fit_and_score(docs, [(1, 1), (2, 1)])) > 0.9
    assert fit_and_score(docs.limit(0), [(1, 1)]) == []


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = make_documents_df(spark, {n: f"{n:0100d}" for n in range(100)})
    labels = make_labels_df(spark, [(n, int(n < 3)) for n in range(100)])
    row_limited = sample_examples(docs, labels, max_rows=10, max_bytes=10**6)
    byte_limited = sample_examples(
        docs.repartition(5), labels, max_rows=100, max_bytes=1000
    )
    assert sorted(row_limited.labels) == [0] * 5 + [1] * 3
    assert row_limited.texts == byte_limited.texts
