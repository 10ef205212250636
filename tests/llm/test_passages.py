"""Test repeated-passage detection against synthetic duplicates and a brute-force n-gram check."""

import random
from collections import defaultdict
from itertools import pairwise, product
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewrank.llm import jobs
from reviewrank.llm.chaining import (
    Anchor,
    PassageConfig,
    HashedSequence,
    chain_anchors,
    edit_distance,
    match_passages,
    find_maximal_matches,
)
from reviewrank.llm.passages import find_passages, remove_passages
from tests.llm import plain
from tests.llm.texts import (
    make_documents_df,
    replace_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import as_rows, assert_same_rows, read_rows, sample_data_dir, traffic


def assert_sound_and_complete(
    texts: dict[int, list[str]], passages: list[tuple]
) -> None:
    """Assert that each passage is a valid match and no two documents share an uncovered 50-gram."""
    covered = defaultdict(set)
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        source_end,
        n_edits,
        identity,
    ) in passages:
        passage_words = texts[doc_id][start:end]
        source_words = texts[source_id][source_start:source_end]
        assert source_id < doc_id and len(passage_words) >= 50 and identity >= 0.8
        assert (
            passage_words == source_words
            or len(passage_words) > 500
            or edit_distance(passage_words, source_words) <= n_edits
        )
        covered[doc_id].update(range(start, end))
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in texts.items():
        for pos in range(len(words) - 49):
            if covered[doc_id].isdisjoint(range(pos, pos + 50)):
                doc_ids_by_ngram[tuple(words[pos : pos + 50])].add(doc_id)
    assert all(len(doc_ids) == 1 for doc_ids in doc_ids_by_ngram.values())


def test_passages_cover_all_long_duplicates_in_sample_corpus(spark):
    data_dir = sample_data_dir("sf0.001")
    texts = {row[0]: row[1].lower().split() for row in read_rows(data_dir, "documents")}
    assert_sound_and_complete(texts, as_rows(jobs.repeated_passages(spark, data_dir)))


def test_finds_edge_case_passages_and_ignores_short_matches(spark):
    fuzzy = random_words(120, 1)
    partially_shared = random_words(60, 2)
    frequent = random_words(50, 3)
    short = random_words(49, 4)
    edited = replace_words(fuzzy, 30, 31)[:60] + ["extra"] + fuzzy[60:90] + fuzzy[92:]
    texts = {
        1: partially_shared[:40] + random_words(30, 5),
        2: random_words(30, 6) + partially_shared[20:],
        3: random_words(10, 7) + fuzzy + random_words(30, 8) + short,
        4: random_words(25, 9) + edited + random_words(9, 10),
        5: random_words(5, 11) + partially_shared,
        6: partially_shared + random_words(5, 12),
        7: short + random_words(40, 13),
        8: ["la"] * 3000,
        9: ["la"] * 2000,
        **{
            doc_id: random_words(7, doc_id)
            + frequent
            + random_words(30, -doc_id + 9000)
            for doc_id in range(100, 330)
        },
        999: random_words(30_000, 14) + frequent,
    }
    actual = as_rows(find_passages(make_documents_df(spark, texts)))
    expected = [
        (4, 25, 144, 3, 10, 130, 5),
        (6, 0, 60, 5, 5, 65, 0),
        (9, 0, 2000, 8, 0, 2000, 0),
    ]
    expected += [(doc_id, 7, 57, 100, 7, 57, 0) for doc_id in range(101, 330)]
    assert_same_rows(
        [row[:7] for row in actual], [*expected, (999, 30_000, 30_050, 100, 7, 57, 0)]
    )
    assert_sound_and_complete(texts, actual)


def test_finds_all_edited_passages_that_align_with_source(spark):
    # Synthetic passages with deliberate edits at regular intervals or random positions.
    texts = {}
    expected = []
    within_max_gap = set()
    token_ids = defaultdict(lambda: len(token_ids))
    for n, (length, step, trial) in enumerate(
        product((50, 60, 100), (5, 7, 10, 20), range(10))
    ):
        passage, rng = random_words(length, n), random.Random(n)
        random_positions = rng.sample(range(4, length - 4), length // step)
        edited = replace_words(
            passage, *(random_positions if trial % 2 else range(4, length - 4, step))
        )
        seed_positions = [
            pos
            for pos in range(length - 3)
            if edited[pos : pos + 4] == passage[pos : pos + 4]
        ]
        if all(
            b - a - 4 <= PassageConfig().max_gap for a, b in pairwise(seed_positions)
        ):
            within_max_gap.add((2 * n + 1, 9, 9 + length))
        pair = {
            2 * n + 1: random_words(9, 1000 + n) + edited,
            2 * n: passage + random_words(30, 2000 + n),
        }
        texts |= pair
        sequences = (
            HashedSequence(np.array([token_ids[word] for word in text]))
            for text in pair.values()
        )
        for match in match_passages(*sequences, PassageConfig()):
            expected.append((2 * n + 1, *match[:2], 2 * n, *match[2:]))
    assert within_max_gap and within_max_gap <= {row[:3] for row in expected}
    assert_same_rows(find_passages(make_documents_df(spark, texts)), expected)


def test_finds_edited_passages_despite_earlier_partial_matches(spark):
    # Synthetic passages with deliberate edits.
    partially_shared = random_words(60, 1)
    widely_shared = random_words(60, 2)
    original = random_words(60, 3)
    edited = replace_words(original, *range(10, 17))
    texts = {
        1: partially_shared[:40] + random_words(30, 5),
        2: random_words(30, 6) + partially_shared[20:],
        5: random_words(5, 11) + partially_shared,
        6: replace_words(partially_shared, 30) + random_words(5, 12),
        10: original,
        11: edited,
        12: replace_words(edited, *range(40, 47), 10, 13, 16),
        **{
            doc_id: widely_shared[30:] + widely_shared[:30]
            for doc_id in range(100, 140)
        },
        200: widely_shared,
        201: replace_words(widely_shared, 30),
    }
    actual = as_rows(find_passages(make_documents_df(spark, texts)))
    expected = [(6, 0, 60, 5, 5, 65, 1), (201, 0, 60, 200, 0, 60, 1)]
    expected += [(11, 0, 60, 10, 0, 60, 7), (12, 0, 60, 11, 0, 60, 10)]
    expected += [(doc_id, 0, 60, 100, 0, 60, 0) for doc_id in range(101, 140)]
    assert_same_rows([row[:7] for row in actual], expected)


def test_finds_passage_when_source_repeats_a_fragment(spark):
    # Synthetic passages with deliberate edits at three positions.
    texts, expected = {}, []
    for n in range(200):
        rng, passage = random.Random(n), random_words(60, n)
        edit_positions = [rng.randrange(pos, pos + 9) for pos in (8, 25, 42)]
        fragment = passage[(offset := rng.randrange(30)) : offset + 30]
        parts = [
            replace_words(passage, *edit_positions),
            random_words(40, 1000 + n),
            fragment,
        ][:: 1 if n % 2 else -1]
        texts |= {2 * n: sum(parts, []), 2 * n + 1: passage}
        start = 0 if n % 2 else 70
        expected.append((2 * n + 1, 0, 60, 2 * n, start, start + 60, 3, 0.95))
    assert_same_rows(find_passages(make_documents_df(spark, texts)), expected)


def test_duplicate_word_positions_match_all_pairs_alignment(spark):
    # Synthetic texts built from a few deliberately edited passages plus repeated fragments.
    texts = {}
    for doc_id in range(60):
        rng, filler_words = random.Random(doc_id), iter(
            random_words(200, 1000 + doc_id)
        )
        passage = random_words(42 + 6 * (doc_id % 10), doc_id % 10)
        fragment = passage[
            (offset := rng.randrange(20)) : offset + rng.randrange(8, 30)
        ]
        for pos in sorted(
            rng.sample(range(4, len(passage) - 4), rng.randrange(9)), reverse=True
        ):
            passage[pos : pos + rng.randrange(2)] = [
                next(filler_words) for _ in range(rng.randrange(3))
            ]
        parts = [passage, [next(filler_words) for _ in range(25)], fragment]
        texts[doc_id] = sum(parts[:: rng.choice([1, -1])], [])
    short = random_words(44, 99)
    texts |= {100: short, 101: [*short[:20], *random_words(6, 98), *short[20:]]}

    actual = as_rows(find_passages(make_documents_df(spark, texts)))
    expected = plain.find_duplicate_word_positions(texts)
    assert 20 < len({doc_id for doc_id, _ in expected}) < 50 and (101, 0) in expected
    assert {
        (doc_id, pos) for doc_id, start, end, *_ in actual for pos in range(start, end)
    } == expected


def test_periodic_text_is_covered_by_few_passages():
    text, source = (HashedSequence(np.arange(n) % 2) for n in (3000, 600))
    passages = list(match_passages(text, source, PassageConfig()))
    assert len(passages) <= 7 and (passages[0].start, passages[-1].end) == (0, 3000)
    assert all(current.start < previous.end for previous, current in pairwise(passages))


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 1), max_size=40)] * 2)
def test_finds_all_maximal_matches_on_every_diagonal(text, source):
    expected = []
    for i, j in product(range(len(text)), range(len(source))):
        length = len(commonprefix([text[i:], source[j:]]))
        if length >= 4 and not (i and j and text[i - 1] == source[j - 1]):
            expected.append([i, j, length])
    actual = find_maximal_matches(
        HashedSequence(np.array(text, int)), HashedSequence(np.array(source, int))
    )
    assert sorted(actual.tolist()) == expected


def test_removes_only_later_occurrences_and_preserves_edge_case_rows(spark):
    shared_text = " ".join(random_words(60, 1))
    duplicate_text = f"Intro line.\n{shared_text.upper()}\nThe end."
    rows = [
        (1, shared_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, None),
        (4, ""),
        (None, shared_text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "-1 AS n_chars"
    )
    cleaned_df = remove_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    cleaned_text = "Intro line.\nThe end."
    expected = [
        (doc_id, cleaned_text, len(cleaned_text)) if doc_id == 2 else (doc_id, text, -1)
        for doc_id, text in rows
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_no_passages(spark):
    assert as_rows(find_passages(make_documents_df(spark, {}))) == []


def test_first_chain_score_matches_quadratic_dp_optimum():
    def gap_penalty(a: Anchor, b: Anchor) -> float:
        return 0.5 * (b.start - a.end + b.source_start - a.source_end)

    for seed in range(50):
        rng, anchors, scores = random.Random(seed), [], []
        for _ in range(30):
            start = (anchors[-1].end if anchors else 20) + rng.randrange(4)
            anchor = Anchor(start, start + rng.randrange(-15, 15), rng.randrange(4, 12))
            candidate_scores = [
                s - gap_penalty(a, anchor)
                for a, s in zip(anchors, scores)
                if a.source_end - 3 <= anchor[1]
            ]
            anchors.append(anchor)
            scores.append(anchor.length + max([0, *candidate_scores]))
        best_chain = next(chain_anchors(anchors, 0.5))
        assert sum(a.length for a in best_chain) - sum(
            map(gap_penalty, best_chain, best_chain[1:])
        ) == max(scores)


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=80)] * 4, st.integers(0, 99))
def test_finds_exact_match_in_repetitive_text(
    prefix, suffix, source_prefix, source_suffix, seed
):
    shared_words = random.Random(seed).choices(range(4), k=50)
    text, source = (
        HashedSequence(np.array(x))
        for x in (
            prefix + shared_words + suffix,
            source_prefix + shared_words + source_suffix,
        )
    )
    passages = match_passages(text, source, PassageConfig())
    assert any(p.start < len(prefix) + 50 and p.end > len(prefix) for p in passages)


def test_words_are_not_reshuffled_when_broadcast_joins_are_disabled(spark):
    # Pairs of long texts share one short passage.
    texts = {
        n: random_words(8000, n) + random_words(60, 1000 + n // 2) for n in range(40)
    }
    docs_df = make_documents_df(spark, texts)
    with traffic(spark) as broadcast_metrics:
        expected = as_rows(find_passages(docs_df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with traffic(spark) as shuffle_metrics:
            assert_same_rows(find_passages(docs_df), expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(expected) == 20
    assert shuffle_metrics["bytes"] - broadcast_metrics["bytes"] < sum(
        map(len, texts.values())
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
