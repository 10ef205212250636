"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reviewrank.llm import jaccard_join, jobs
from reviewrank.llm.components import connected_components
from reviewrank.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from reviewrank.llm.minhash import JaccardConfig, prune_pairs
from reviewrank.llm.words import WORD_PATTERN
from tests.llm.texts import (
    make_documents_df,
    replace_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import as_rows, assert_same_rows, make_df, read_rows, sample_data_dir


def shingles(text: str) -> set:
    words = re.findall(WORD_PATTERN, text.lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_pairs(texts: dict[int, str]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_near_duplicate(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return (
            texts[a] == texts[b]
            or 5 * overlap
            >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            > 0
        )

    adjacency = {
        a: {b for b in texts if b != a and is_near_duplicate(a, b)} for a in texts
    }
    rows = []
    for doc_id, neighbours in adjacency.items():
        component = {doc_id}
        while frontier := set().union(*map(adjacency.get, component)) - component:
            component |= frontier
        variant_texts = [
            texts[other_id]
            for other_id in neighbours
            if texts[other_id] != texts[doc_id]
        ]
        rows.append(
            (
                doc_id,
                min(component),
                len(neighbours),
                len(neighbours) - len(variant_texts),
                len(set(variant_texts)),
            )
        )
    return rows


def test_clusters_and_edge_counts_match_brute_force_on_generated_corpus(spark):
    data_dir = sample_data_dir("sf0.001")
    texts = {row[0]: row[1] for row in read_rows(data_dir, "documents")}
    assert_same_rows(jobs.near_duplicates(spark, data_dir), brute_force_pairs(texts))


def test_small_tiles_find_all_pairs_in_large_clusters_chains_and_edge_cases(spark):
    rng = random.Random(0)
    base_words = random_words(120, 1)
    long_doc = random_words(30_000, 3)
    variants = [
        replace_words(base_words, *rng.sample(range(120), rng.randrange(4)))
        for _ in range(150)
    ]
    chain = [random_words(600, 2)[start : start + 100] for start in range(0, 500, 8)]
    at_threshold = [random_words(14, 4), random_words(12, 4), random_words(11, 4)]
    texts = list(
        map(
            " ".join,
            [
                *variants,
                *chain,
                *at_threshold,
                long_doc,
                replace_words(long_doc, 29_999),
            ],
        )
    )
    texts += ["", "", " ", "one two", "One\ntwo", "two one"]
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, corpus), block_bytes=60_000
    )
    assert_same_rows(clusters_df, brute_force_pairs(corpus))


def test_texts_sharing_only_a_template_are_pruned_before_tile_comparison(
    spark, monkeypatch
):
    compared_ids = set()
    original_compare_tiles = jaccard_join._compare_tiles

    def compare_tiles_spy(tiles_df, config):
        compared_ids.update(
            text_id for (text_id,) in as_rows(tiles_df.select("text_id"))
        )
        return original_compare_tiles(tiles_df, config)

    monkeypatch.setattr(jaccard_join, "_compare_tiles", compare_tiles_spy)
    words = {n: random_words(100, 0) + random_words(60, n) for n in range(1, 500)}
    words |= {
        1000: replace_words(words[7], 130),
        1001: words[8][:129],
        1002: words[9][:128],
    }
    corpus = {doc_id: " ".join(text) for doc_id, text in words.items()}
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, corpus), block_bytes=60_000
    )
    assert_same_rows(clusters_df, brute_force_pairs(corpus))
    assert {7, 8, 1000, 1001} <= compared_ids <= {7, 8, 9, 1000, 1001, 1002}


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_conflicting_columns(spark):
    a, b = random_words(100, 1), random_words(100, 2)
    rows = [
        (1, a),
        (1, a),
        (2, replace_words(a, 0)),
        (3, b),
        (None, b),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "row"),
        [(doc_id, "mine") for doc_id in (1, 3, None, 4)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert as_rows(cluster_near_duplicates(make_documents_df(spark, {}))) == []


def test_pairs_are_pruned_exactly_when_posterior_is_below_tolerance():
    config = JaccardConfig(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(n_matches: int, n_hashes: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_hashes - n_matches)
        return density[grid >= config.threshold].sum() / density.sum()

    for n_hashes, min_matches in config.checkpoints().items():
        assert (
            compute_posterior(min_matches - 1, n_hashes)
            < config.tolerance
            <= compute_posterior(min_matches, n_hashes)
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config = JaccardConfig()

    def make_signatures(n_words: int) -> np.ndarray:
        texts = pa.array([" ".join(random_words(n_words, seed)) for seed in range(300)])
        return np.array(
            [np.frombuffer(row, "<u2") for row in config.signatures(texts).to_pylist()]
        )

    full_signatures = make_signatures(104)
    all_pairs = np.ones((300, 300), bool)
    assert (
        prune_pairs(
            all_pairs, full_signatures, make_signatures(84), config.checkpoints()
        )
        == np.eye(300)
    ).all()
    assert not prune_pairs(
        all_pairs, full_signatures, make_signatures(44), config.checkpoints()
    ).any()


def test_block_similarities_are_exact_for_common_and_rare_shingles():
    texts = [
        " ".join(
            random_words(30, 0) + random_words(20, 1 + n // 2) + random_words(n, 99 + n)
        )
        for n in range(60)
    ]
    shingle_sets = list(map(shingles, texts))
    expected = np.array(
        [[len(a & b) / len(a | b) for b in shingle_sets[5:]] for a in shingle_sets]
    )
    actual = JaccardConfig().similarities(pa.array(texts), pa.array(texts[5:]))
    assert actual == pytest.approx(expected)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(20), 20)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(100, 400)]
    components_df = connected_components(
        make_df(spark, edges, "high bigint, low bigint")
    )
    assert dict(as_rows(components_df)) == {
        node: 100 * (node >= 100) for edge in edges for node in edge
    }
