"""Tests for benchmark decontamination, using injected leaks and a brute-force window search."""

import math
import random
import re
from collections import Counter

from reviewrank.llm import jobs
from reviewrank.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    join_within_radius,
)
from tests.llm.texts import (
    make_documents_df,
    replace_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_LIMITS,
    as_rows,
    assert_same_rows,
    make_df,
    read_rows,
    sample_data_dir,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).toDF("item_id", "text")


def brute_force_window_matches(texts: dict, items: dict) -> list[tuple]:
    def get_shingles(words: list[str]) -> list[tuple]:
        return list(zip(words, words[1:], words[2:]))

    doc_freq = Counter(
        shingle for item in items.values() for shingle in set(get_shingles(item))
    )

    def sum_idf_weights(bag: Counter) -> int:
        idfs = (
            1 + math.log(len(items) / max(doc_freq[shingle], 1))
            for shingle in bag.elements()
        )
        return sum(round(100 * idf) for idf in idfs)

    def score_best_window(text: list, item: list) -> float:
        starts = range(1 - len(item), len(text))
        windows = (Counter(text[max(start, 0) : start + len(item)]) for start in starts)
        return max(
            sum_idf_weights(bag & Counter(item)) / sum_idf_weights(bag | Counter(item))
            for bag in windows
        )

    scores = (
        (d, i, score_best_window(get_shingles(texts[d]), get_shingles(items[i])))
        for d in texts
        for i in items
    )
    return [row for row in scores if row[2] >= 0.6]


def test_finds_exactly_the_verbatim_leaks_in_generated_corpus(spark):
    data_dir = sample_data_dir("sf0.01")

    def read_normalized_texts(table: str) -> list[tuple]:
        rows = read_rows(data_dir, table)
        return [(row[0], " ".join(re.findall(r"\w+", row[1].lower()))) for row in rows]

    docs = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in items
        if item_text in text
    ]
    assert expected
    assert_same_rows(
        jobs.benchmark_leaks(spark, data_dir).select("doc_id", "item_id"), expected
    )


def test_edited_and_truncated_items_get_best_window_score_without_broadcast(
    spark, set_limits
):
    set_limits(**LARGE_DATA_LIMITS)
    template = "which of the following is".split()
    items = {n: template + random_words(10 + 9 * n, n) for n in range(5)} | {
        5: random_words(6, 5) * 3
    }
    texts = {
        1: random_words(40, 11) + items[0] + random_words(9, 12) + items[5],
        2: random_words(3, 13) + replace_words(items[4], 25) + random_words(50, 14),
        3: items[3][4:],
        4: random_words(30, 15) + items[2][:-3],
        5: template + random_words(60, 16) + items[4][:20],
    }
    config = ContaminationConfig(probes_per_pass=40)
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), config
    )
    expected = brute_force_window_matches(texts, items)
    assert len(expected) == 5
    assert_same_rows(leaks_df.select("doc_id", "item_id", "similarity"), expected)


def test_finds_items_with_single_window_just_above_threshold(spark):
    # Synthetic items, each copied with its middle word deliberately corrupted.
    items = {n: random_words(15, n) for n in range(200)}
    texts = {
        n: random_words(9, 1000 + n)
        + replace_words(items[n], 7)
        + random_words(9, 2000 + n)
        for n in items
    }
    leaks = as_rows(
        find_leaks(make_documents_df(spark, texts), make_benchmark_df(spark, items))
    )
    assert all(
        doc_id == item_id and similarity == 0.625
        for doc_id, item_id, _, _, similarity in leaks
    )
    assert len(leaks) >= 198


def test_finds_cjk_and_short_items_at_first_occurrence(spark):
    items = {
        1: "今天天气很好。我们去公园吧。",
        2: "Lorem ipsum",
        3: random_words(10, 1),
    }
    texts = {
        1: items[1],
        2: "他说今天天气很好，我们去公园吧，然后就走了",
        3: "so lorem, IPSUM and lorem ipsum",
        4: "ipsum lorem 今天天气",
        5: random_words(7, 2) + items[3] + random_words(30, 3) + items[3],
    }
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    expected = [(1, 1, 0), (2, 1, 2), (3, 2, 1), (5, 3, 7)]
    assert_same_rows(leaks_df, [(*row, 0, 1.0) for row in expected])


def test_block_join_returns_each_pair_within_hamming_radius_once(spark):
    rng = random.Random(0)
    items = [rng.getrandbits(64) for _ in range(20)]
    queries = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for item in items
        for n in range(21)
    ]

    def make_fingerprints_df(fingerprints: list[int], id_col: str):
        rows = [
            (n, 1, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
        ]
        return make_df(spark, rows, f"{id_col} bigint, size bigint, fingerprint bigint")

    matches_df = join_within_radius(
        make_fingerprints_df(queries, "query"),
        make_fingerprints_df(items, "item"),
        radius=17,
        n_blocks=6,
    )
    pairs = (
        (q, i, (query ^ item).bit_count())
        for q, query in enumerate(queries)
        for i, item in enumerate(items)
    )
    assert_same_rows(
        matches_df.select("query", "item", "distance"), [p for p in pairs if p[2] <= 17]
    )


def test_drops_only_contaminated_rows_regardless_of_ids_and_columns(spark):
    item = random_words(20, 1)
    contaminated_rows = [
        (1, random_words(30_000, 2) + item),
        (2, item),
        (2, item),
        (None, "!, ".join(item).upper()),
    ]
    clean_rows = [(2, "same id, other text"), (3, None), (4, ""), (None, "no id")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, contaminated_rows + clean_rows)
    )
    benchmark_df = make_benchmark_df(
        spark, [(None, item), (None, item), (1, None), (2, "?!")]
    )
    clean_df = drop_contaminated(docs_df, with_conflicting_columns(benchmark_df))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_finds_no_leaks_when_either_input_is_empty(spark):
    non_empty = {1: random_words(20, 1)}
    for texts, items in (({}, non_empty), (non_empty, {})):
        assert (
            as_rows(
                find_leaks(
                    make_documents_df(spark, texts), make_benchmark_df(spark, items)
                )
            )
            == []
        )
