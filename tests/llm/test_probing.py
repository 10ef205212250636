"""Test probe keys against all-pairs alignment on synthetic repeated-word runs and boilerplate."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from reviewrank.llm.chaining import PassageConfig
from reviewrank.llm.probing import Seeds, generate_probes, hash_seeds_at, source_keys
from reviewrank.llm.seeding import is_outside_spans
from tests.llm import plain

PASSAGE_TEST = PassageConfig()


def shared_seeds(texts: list[list[int]]) -> list[Seeds]:
    """Return the seeds of each text that also occur in another text."""
    hashes_per_text = [
        hash_seeds_at(np.array(text, "<u4"), np.arange(len(text) - 3)) for text in texts
    ]
    seed_counts = Counter(
        seed for hashes in hashes_per_text for seed in hashes.tolist()
    )
    doc_freq = Counter(
        seed for hashes in hashes_per_text for seed in set(hashes.tolist())
    )
    result = []
    for hashes in hashes_per_text:
        positions = np.flatnonzero([doc_freq[seed] > 1 for seed in hashes.tolist()])
        result.append(
            Seeds(
                positions,
                hashes[positions],
                np.array([seed_counts[seed] for seed in hashes[positions].tolist()]),
            )
        )
    return result


def keys_of(
    seeds: Seeds, spans: list | None = None, first_spans: list | None = None
) -> set[int]:
    uncovered_masks = (
        is_outside_spans(seeds.at, covered_spans)
        for covered_spans in (spans, first_spans)
    )
    return {
        key
        for batch in generate_probes(seeds, *uncovered_masks, PASSAGE_TEST)
        for key in batch["seed"].tolist()
    }


def find_candidate_pairs(texts: list[list[int]]) -> set[tuple[int, int]]:
    seeds = shared_seeds(texts)
    index_keys = [
        set(source_keys(text_seeds, PASSAGE_TEST).tolist()) for text_seeds in seeds
    ]
    probe_keys = [*map(keys_of, seeds)]
    return {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if index_keys[a] & probe_keys[b]
    }


def random_repetitive_words(rng: random.Random, vocab_size: int) -> list[int]:
    boilerplate_lines = [list(range(100 * n, 100 * n + 9)) for n in (1, 2)]
    runs = [[rng.randrange(vocab_size)] * rng.choice([1, 6, 14, 27]) for _ in range(5)]
    return sum(
        (rng.choice(boilerplate_lines) if rng.random() < 0.2 else run for run in runs),
        [],
    )


def test_candidates_include_every_pair_sharing_a_passage():
    texts = [random_repetitive_words(random.Random(n), 4) for n in range(14)]
    texts += [[7] * 60, [7] * 52, [8] * 30 + [9] * 30, [8] * 28 + [500] + [9] * 28]
    all_pairs = set(combinations(range(len(texts)), 2))
    candidate_pairs = find_candidate_pairs(texts)
    assert {(14, 15), (16, 17)} <= candidate_pairs < all_pairs
    for a, b in all_pairs - candidate_pairs:
        assert not plain.find_duplicate_word_positions({a: texts[a], b: texts[b]})


def test_single_common_run_or_boilerplate_line_does_not_create_candidates():
    boilerplate = list(range(1000, 1013))
    common_run = [0] * 30
    texts = [boilerplate + common_run + [1 + n // 2] * 30 for n in range(200)]
    assert find_candidate_pairs(texts) == {(n, n + 1) for n in range(0, 200, 2)}


def test_long_repeated_word_run_pairs_only_with_sufficiently_long_sources():
    texts = [[0] * 20 + [1 + n // 2] * 25 for n in range(100)] + [[0] * 70, [0] * 300]
    assert find_candidate_pairs(texts) == {(100, 101)}


def test_increasing_span_coverage_adds_no_probe_keys():
    texts = [
        sum(
            (random_repetitive_words(random.Random(5 * n + k), 9) for k in range(5)), []
        )
        for n in range(60)
    ]
    for n, seeds in enumerate(shared_seeds(texts)):
        first_spans = [[n, n + 50]]
        extended_spans = [[n, n + 50], [n + 40, 3 * n + 90]]
        assert keys_of(seeds, extended_spans, first_spans) <= keys_of(
            seeds, first_spans, first_spans
        )


def test_seed_coverage_merges_adjacent_and_overlapping_spans():
    spans = [[30, 40], [2, 10], [10, 15], [4, 8], [13, 20]]
    covered = {pos for start, end in spans for pos in range(start, end)}
    expected = [not covered.issuperset(range(pos, pos + 4)) for pos in range(45)]
    assert is_outside_spans(np.arange(45), spans).tolist() == expected
