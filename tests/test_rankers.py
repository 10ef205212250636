"""Test BM25 and TF-IDF against hand-computed results and a per-query refit."""

import random

import pytest

from reviewrank.functions.text import whitespace_terms, word_terms
from reviewrank.operators.bm25 import Bm25
from reviewrank.operators.fusion import fuse_rankings, compute_fusion_depth
from reviewrank.operators.tfidf import TfIdf
from reviewrank.plans.bm25 import build_bm25_index, recommend_bm25
from reviewrank.plans.bm25_sql import BM25_RECOMMENDATIONS
from reviewrank.schemas import TABLE_SCHEMAS
from reviewrank.session import map_concurrently
from tests import naive
from tests.corpora import WORKED_EXAMPLE, random_texts
from tests.support import (
    LARGE_DATA_LIMITS,
    assert_same_rows,
    make_df,
    make_term_index,
    physical_plan,
)

MODELS = {
    "bm25": (Bm25, whitespace_terms, naive.bm25_scores),
    "tfidf": (TfIdf, word_terms, naive.tfidf_scores),
}

LIMITS_BY_PLAN = {
    "small": {},
    "shuffled": LARGE_DATA_LIMITS,
    "tiles": {"joinQueryTerms": 0, "tilePlaces": 7, "tileQueryTerms": 40},
}

_RANDOM_TEXTS = random_texts(seed=1, n_texts=30, n_words=60, longest=40)

CORPORA = {
    "a hot place and copies": [
        *_RANDOM_TEXTS,
        " ".join(_RANDOM_TEXTS[:18]),
        *[_RANDOM_TEXTS[4]] * 12,
    ],
    "negative scores": ["w0 w1"] * 9 + ["w0", "w9", "", "w0 w1 w1", ""],
    "a term in half the places": ["w0 w1", "w0", "w2", "w3 w3", "w4"],
    "only one place with text": ["", "w0 w1", ""],
    "a single place": ["w0"],
}


def assign_ids(texts: list[str]) -> dict[int, str]:
    return {3 * position - 7: text for position, text in enumerate(texts)}


def make_queries(documents: dict[int, str]) -> list[tuple]:
    texts = [
        *random_texts(seed=2, n_texts=45, n_words=70, longest=12),
        "w0",
        "W0 w1,",
        "",
        None,
    ]
    places = [*documents, 404, None]
    return [
        (row_id, places[row_id % len(places)], text)
        for row_id, text in enumerate(texts * 2)
    ]


def test_bm25_matches_worked_example(spark, worked_example):
    recommendations_df = recommend_bm25(spark, worked_example)
    expected = [
        (0, 10, 30, 0.552283, 0.178571),
        (1, 10, 30, 1.789830, 0.178571),
        (2, 20, 60, 0.672525, 8.0),
        (3, 30, 40, 1.217725, 1.428571),
        (4, 40, 30, 1.408145, 1.428571),
        (5, 50, 20, 2.430745, 0.857143),
        (6, 60, 10, 0.0, 2.035714),
        (7, 70, 10, 0.0, 2.178571),
    ]
    assert_same_rows(recommendations_df, expected, tolerance=1e-6)
    for operator in ("Cartesian", "NestedLoop", "Python", "Arrow"):
        assert operator not in physical_plan(recommendations_df)


@pytest.mark.parametrize(
    ("model", "plan"),
    [
        *(("bm25", plan) for plan in LIMITS_BY_PLAN),
        ("tfidf", "small"),
        ("tfidf", "shuffled"),
    ],
)
def test_shared_index_matches_per_query_refit(spark, set_limits, model, plan):
    set_limits(**LIMITS_BY_PLAN[plan])
    ranker_cls, tokenizer, score_fn = MODELS[model]

    def check_corpus(corpus: str) -> None:
        documents = assign_ids(CORPORA[corpus])
        queries = make_queries(documents)
        queries_df = make_df(spark, queries, TABLE_SCHEMAS["eval_queries"])
        matches_df = ranker_cls(
            make_term_index(spark, documents, tokenizer)
        ).top_matches(queries_df, 3)
        assert_same_rows(matches_df, naive.top_matches(score_fn, documents, queries, 3))

    map_concurrently(spark, check_corpus, CORPORA)


def test_bulk_search_matches_per_query_refit(spark):
    def check_corpus(corpus: str) -> None:
        documents = assign_ids(CORPORA[corpus])
        queries = make_queries(documents)
        queries_df = make_df(spark, queries, TABLE_SCHEMAS["eval_queries"])
        matches_df = TfIdf(
            make_term_index(spark, documents, word_terms)
        ).bulk_top_matches(queries_df, 2)
        assert_same_rows(
            matches_df, naive.top_matches(naive.tfidf_scores, documents, queries, 2)
        )

    map_concurrently(spark, check_corpus, CORPORA)


def test_empty_document_ranks_above_negative_scores(spark):
    model = Bm25(
        make_term_index(spark, {1: "x", 2: "a b", 3: "a b", 4: ""}, whitespace_terms)
    )
    matches_df = model.top_matches(
        make_df(spark, [(0, 1, "a")], TABLE_SCHEMAS["eval_queries"]), 2
    )
    assert_same_rows(
        matches_df, [(0, 1, 4, 0.0, 1), (0, 1, 2, -0.104250, 2)], tolerance=1e-6
    )


@pytest.mark.parametrize("offset", [1, 60])
def test_reciprocal_rank_fusion_matches_brute_force(spark, offset):
    rng = random.Random(offset)
    places = range(-10, 390)
    depth = compute_fusion_depth(2, offset)
    rows_by_model, expected = {"a": [], "b": []}, []
    for row_id in range(60):
        query_place, ranks = rng.choice(places[: depth * 2]), {}
        candidates = [place for place in places if place != query_place]
        for model, rows in rows_by_model.items():
            allow_negative = rng.random() < 0.2
            matched = rng.sample(candidates, rng.choice([0, 2, 70, 300]))
            scores = dict.fromkeys(
                candidates if allow_negative else candidates[:depth], 0.0
            )
            scores |= {
                place: rng.randint(-20 if allow_negative else 0, 20) / 4
                for place in matched
            }
            rows += [
                (row_id, query_place, place, score) for place, score in scores.items()
            ]
            ranking = naive.rank_places(dict.fromkeys(candidates, 0.0) | scores)
            ranks[model] = {place: rank for rank, place in enumerate(ranking, start=1)}
        fused = {
            p: 1 / (offset + ranks["a"][p]) + 1 / (offset + ranks["b"][p])
            for p in candidates
        }
        best = min(candidates, key=lambda place: (-round(fused[place], 12), place))
        expected.append(
            (row_id, query_place, best, ranks["a"][best], ranks["b"][best], fused[best])
        )

    schema = "row_id bigint, offering_id bigint, candidate_id bigint, score double"
    scores = {
        model: make_df(spark, rows, schema) for model, rows in rows_by_model.items()
    }
    place_ids_df = make_df(spark, [(place,) for place in places], "offering_id bigint")
    assert_same_rows(fuse_rankings(scores, place_ids_df, len(places), offset), expected)
