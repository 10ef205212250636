"""Test graph metrics, nearest-neighbor rating baselines and clustering against brute force."""

import random

import numpy as np
import pytest

from reviewrank.operators.baselines import compute_rating_baselines
from reviewrank.operators.clustering import COSINE_DISTANCE, Clustering, cluster_dense
from reviewrank.plans.profiles_sql import ASPECT_MEANS
from reviewrank.schemas import ASPECTS
from tests import naive
from tests.support import (
    as_rows,
    assert_same_rows,
    make_df,
    stars,
)

MEANS_SCHEMA = ", ".join(
    ["offering_id bigint", *(f"{aspect} double" for aspect in ASPECTS)]
)


def make_graph(spark, nodes, edges):
    nodes_df = make_df(spark, [(node,) for node in nodes], "offering_id bigint")
    return nodes_df, make_df(spark, edges, "offering_id bigint, match_id bigint")


def solve_page_rank(nodes: list[int], edges: list[tuple]) -> list[tuple]:
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(target), nodes.index(source)] = 1
    transitions = np.where(adjacency.any(axis=0), adjacency, 1)
    system = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    ranks = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))
    return list(zip(nodes, adjacency.sum(axis=1).astype(int).tolist(), ranks.tolist()))


def assert_clusters_converged(rows, ids, vectors, k: int, distance_fn) -> None:
    """Assert that ``rows`` hold converged assignments and each place's distance to its centroid."""
    actual_ids, labels, actual_distances = map(np.array, zip(*sorted(rows)))
    cluster_ids = np.unique(labels)
    assert actual_ids.tolist() == ids
    assert cluster_ids.tolist() == [
        actual_ids[labels == label].min() for label in cluster_ids
    ]
    assert len(cluster_ids) == min(k, len(np.unique(vectors.round(12), axis=0)))
    distances = distance_fn(
        vectors,
        np.array([vectors[labels == label].mean(axis=0) for label in cluster_ids]),
    )
    assert actual_distances == pytest.approx(
        distances[labels[:, None] == cluster_ids], abs=1e-9
    )
    assert np.mean(actual_distances - distances.min(axis=1) <= 1e-6) >= 0.99


def squared_distances(vectors, centers):
    return ((vectors[:, None] - centers) ** 2).sum(axis=2)


def cosine_distances(vectors, centers):
    return 1 - naive.normalize(vectors) @ naive.normalize(centers).T


@pytest.mark.parametrize(
    "limits", [{"cellPlaces": 40}, {"cellPlaces": 150, "broadcastBytes": -1}]
)
def test_baselines_match_brute_force(spark, set_limits, limits):
    set_limits(**limits, rowsPerSalt=50)
    rng = np.random.default_rng(1)
    tied = rng.integers(2, 5, (200, 7))
    near_duplicates = 3 + rng.normal(size=(20, 7)) * 1e-7
    duplicates = np.full((200, 7), 3)
    outlier = np.full((1, 7), 99)
    rating_groups = [
        rng.normal(3, 1, (200, 7)),
        tied,
        near_duplicates,
        duplicates,
        outlier,
    ]
    means = rng.permutation(np.vstack(rating_groups))
    pairwise_mse = squared_distances(means, means) / 7
    nearest_ids = (
        np.where(np.eye(len(means)), np.inf, pairwise_mse.round(9))
        .argmin(axis=1)
        .tolist()
    )
    random_mse = pairwise_mse.sum(axis=1) / (len(means) - 1)
    expected = [
        (i, random_mse[i], j, pairwise_mse[i, j]) for i, j in enumerate(nearest_ids)
    ]

    rows = [(i, *row) for i, row in enumerate(means.tolist())] + [
        (-1, *[3.0] * 6, None)
    ]
    assert_same_rows(
        compute_rating_baselines(make_df(spark, rows, MEANS_SCHEMA)), expected
    )


def test_single_place_has_no_baseline(spark):
    assert compute_rating_baselines(
        make_df(spark, [(1, *[3.0] * 7)], MEANS_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("n_distinct", [1, 3, 6])
def test_duplicate_vectors_share_cluster_and_no_cluster_is_empty(spark, n_distinct):
    distinct = naive.normalize(np.eye(7)[:n_distinct] + 0.1)
    vectors = np.vstack([distinct[[0] * 60], distinct, distinct])
    ids = list(range(len(vectors)))
    means_df = make_df(
        spark, [(i, *row) for i, row in zip(ids, vectors.tolist())], MEANS_SCHEMA
    )
    entries_df = means_df.unpivot("offering_id", ASPECTS, "term", "weight")
    cosine_rows = as_rows(Clustering(entries_df, 4, COSINE_DISTANCE).from_seeds())
    assert_clusters_converged(cosine_rows, ids, vectors, 4, cosine_distances)
    euclidean_rows = as_rows(cluster_dense(means_df, ASPECTS, 4))
    assert_clusters_converged(euclidean_rows, ids, vectors, 4, squared_distances)
    for rows in (cosine_rows, euclidean_rows):
        assert (
            len({(*vectors[place], cluster) for place, cluster, _ in rows})
            == n_distinct
        )
