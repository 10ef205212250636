"""Tests that tiled search is exact and approximate search stays within its tolerance."""

import shutil
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from reviewrank.functions.scoring import saturated_tf
from reviewrank.functions.text import whitespace_terms, word_terms
from reviewrank.operators import tiles
from reviewrank.operators.bm25 import Bm25
from reviewrank.operators.ranking import get_top_matches
from reviewrank.operators.tile_kernel import best_of_tile
from reviewrank.plans.bm25 import approx_recommend_bm25, build_candidate_index
from reviewrank.plans.bm25_sql import ALL_REVIEWS, BM25_INDEX, bm25_ctes
from reviewrank.plans.profiles_sql import PROFILE_CTES
from tests import naive
from tests.support import (
    as_rows,
    assert_same_rows,
    make_df,
    make_term_index,
    run_sql,
    sample_data_dir,
)


@pytest.mark.parametrize("k", [1, 4, 500])
@pytest.mark.parametrize("kind", ["bm25", "negative weights", "negative values"])
def test_tile_kernel_matches_dense_product(kind, k):
    rng = np.random.default_rng(k)
    n_terms, n_queries, n_places = 80, 300, 200
    density = 0.9 / np.arange(1, n_terms + 1)[:, None]
    weights = (
        rng.integers(-3 * (kind == "negative weights"), 4, (n_terms, n_queries)) / 2
    )
    values = rng.choice(
        [-2, -1, 1] if kind == "negative values" else [1, 2, 9], (n_terms, n_places)
    )
    query_mask = rng.random(weights.shape) < density
    place_mask = rng.random(values.shape) < density
    query_mask[:, 0] = place_mask[:, 0] = query_mask[0] = place_mask[0] = True
    values[:, 150:], place_mask[:, 150:] = values[:, [7]], place_mask[:, [7]]
    offering_ids = rng.integers(-2, n_places, n_queries)
    dl = (values * place_mask).sum(axis=0)
    avgdl = rng.choice([5.0, 20.0], n_queries) * rng.uniform(1, 1.02, n_queries)
    impact = (
        partial(saturated_tf, k1=1.5, b=1.0) if values.min() > 0 else tiles.plain_value
    )

    tile = pa.Table.from_pylist(
        [
            {
                "row_id": np.flatnonzero(q),
                "offering_id": offering_ids[q],
                "weight": w[q],
                "avgdl": avgdl[q],
            }
            | {"candidate_id": np.flatnonzero(p), "value": v[p], "dl": dl[p]}
            for q, w, p, v in zip(query_mask, weights, place_mask, values)
        ]
    )
    expected = []
    for query in range(n_queries):
        product = (weights * query_mask)[:, query] @ impact(
            values * place_mask, np.maximum(dl, 1), avgdl[query]
        )
        scores = {
            p: score
            for p, score in enumerate(product.tolist())
            if p != offering_ids[query]
        }
        expected += [
            (query, int(offering_ids[query]), p, scores[p])
            for p in naive.rank_places(scores)[:k]
        ]
    assert_same_rows(best_of_tile(tile, k, impact), expected)


@pytest.fixture
def in_tiles(monkeypatch) -> set[int]:
    """Record the IDs of queries that fall back to a tiled search of all shards."""
    query_ids = set()
    in_all_shards = tiles.TileSearch.in_all_shards

    def spy_in_all_shards(search, k):
        query_ids.update(row.row_id for row in search.weights.collect())
        return in_all_shards(search, k)

    monkeypatch.setattr(tiles.TileSearch, "in_all_shards", spy_in_all_shards)
    return query_ids


def test_essential_term_pruning_resolves_most_queries_exactly(
    spark, set_limits, in_tiles
):
    # Each group of three places shares a rare term, producing ties. Common terms occur in every shard.
    documents = {
        n: f"town{n // 3} common{n // 3 % 3} {'pad ' * (n % 2)}" for n in range(600)
    }
    model = Bm25(make_term_index(spark, documents, whitespace_terms))
    rows = [(n, n, f"town{n // 3} common0 common1") for n in range(0, 180, 2)]
    rows += [
        (1, 1, "common2"),
        (3, 3, "unknown"),
        (5, 5, None),
        (7, 7, "town8 town20 town30 pad"),
    ]
    queries = make_df(spark, rows, "row_id bigint, offering_id bigint, text string")

    set_limits(tilePlaces=100, pruningShards=0, broadcastBytes=-1)
    actual = get_top_matches(model.tile_search(queries, 2).contenders(2), 2)
    assert_same_rows(actual, naive.top_matches(naive.bm25_scores, documents, rows, 2))
    assert in_tiles == {1, 3, 5, 7}


def test_pruning_bounds_hold_for_negative_weights_and_values(
    spark, set_limits, in_tiles
):
    set_limits(tilePlaces=4, pruningShards=0)
    rng = np.random.default_rng(0)
    weights, values = rng.standard_cauchy((2, 40, 6))
    weights[:20, 4:] /= 1000
    indices = list(np.ndindex(weights.shape))
    query_terms = [(n, n, str(term), weights[n, term]) for n, term in indices]
    postings = [(n, str(term), values[n, term]) for n, term in indices]
    search = tiles.TileSearch(
        make_df(
            spark,
            query_terms,
            "row_id bigint, offering_id bigint, term string, weight double",
        ),
        make_df(spark, postings, "candidate_id bigint, term string, value double"),
        *(len(indices), len(indices), len(values)),
    )
    expected = []
    for offering_id, products in enumerate((weights @ values.T).tolist()):
        scores = {p: score for p, score in enumerate(products) if p != offering_id}
        top_places = enumerate(naive.rank_places(scores)[:3], start=1)
        expected += [
            (offering_id, offering_id, p, scores[p], rank) for rank, p in top_places
        ]
    assert_same_rows(get_top_matches(search.contenders(3), 3), expected)
    assert 0 < len(in_tiles) < 40


def test_approx_bm25_returns_near_optimal_matches_with_exact_scores(spark):
    data_dir = sample_data_dir("sf0.01")
    ctes = f"{PROFILE_CTES}, {bm25_ctes(ALL_REVIEWS)}"
    sql = f"WITH {ctes} SELECT row_id, match_id, score, mse FROM ranked"
    ground_truth = defaultdict(dict)
    for review_id, match_id, score, mse in as_rows(run_sql(sql, data_dir)):
        ground_truth[review_id][match_id] = (score, mse)

    matches = as_rows(approx_recommend_bm25(spark, data_dir))
    assert sorted(row[0] for row in matches) == sorted(ground_truth)
    assert_same_rows(
        matches, [(*row[:3], *ground_truth[row[0]][row[2]]) for row in matches]
    )
    actual_scores = np.array([row[3] for row in matches])
    best_scores = np.array(
        [max(score for score, _ in ground_truth[row[0]].values()) for row in matches]
    )
    assert np.mean(actual_scores >= 0.9 * best_scores) >= 0.9
    assert np.any(actual_scores < best_scores - 1e-6), "no shard was skipped"
