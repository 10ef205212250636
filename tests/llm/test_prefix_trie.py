"""Test the trie and its subtree totals against a reference implementation, using synthetic chats."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewrank.llm import centroids
from reviewrank.llm.prefix_trie import build_trie
from tests.llm import plain
from tests.llm.texts import with_conflicting_columns
from tests.support import LARGE_DATA_LIMITS, assert_same_rows, make_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *COUNT_COLUMNS, "ends_sha256")

EDGE_CASE_ROWS = [
    (None, 0, "user", "of no conversation"),
    *[
        (-5, None, None, None),
        (-5, 3, "user", "b"),
        (-5, 3, "user", "a"),
        (-5, 3, "bot", "z"),
    ],
    *[(2**62, 9, "", ""), (2**62, 10, "bot", "z"), (2**62, 11, "user", "a")],
    *[(900, 1, "user", "twice")] * 2,
    *[(901, 0, "ab", "c"), (902, 0, "a", "bc")],
    *[(903, 0, "u", "x"), (903, 1, "u", "y"), (904, 0, "u", "y"), (904, 1, "u", "x")],
    *[
        (i, 0, "user", "long one " * 100_000 + suffix)
        for i, suffix in enumerate("aab", 905)
    ],
]


def random_conversations(n_conversations: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["hello there", "hello there", "hello there", "tell me\tmore now", ""]
    turns = (
        (i * 3, turn)
        for i in range(n_conversations)
        for turn in range(rng.randint(1, 6))
    )
    return [(i, turn * 2, "user", rng.choice(texts)) for i, turn in turns]


def test_nodes_match_reference_trie_on_edge_cases(spark):
    rows = random_conversations(40, 1) + EDGE_CASE_ROWS
    turns_df = with_conflicting_columns(make_df(spark, rows, SCHEMA)).selectExpr(
        "*", "1 node", "2 depth"
    )
    conv_ids_df = make_df(
        spark, [(10,), (10,), (-9,), (2,), (0,), (None,)], "conv_id bigint"
    )
    actual_df = (
        build_trie(turns_df, conv_ids_df).with_ending_digests().select(*NODE_COLUMNS)
    )
    conversations = {10: [], -9: [], 2: []} | plain.group_conversations(rows)
    assert_same_rows(actual_df, plain.trie_nodes(conversations))


def test_large_components_are_halved_until_they_fit_in_a_task(
    spark, set_limits, monkeypatch
):
    set_limits(**LARGE_DATA_LIMITS)
    max_sizes, original_split = [], centroids._split

    def spy_split(steps_df, paths_df):
        max_sizes.append(max(row.n_nodes for row in paths_df.collect()))
        return original_split(steps_df, paths_df)

    monkeypatch.setattr(centroids, "_split", spy_split)
    long_conv_rows = [
        (i, turn, "user", f"step {turn}")
        for i, n in ((1, 50), (2, 90))
        for turn in range(n)
    ]
    rows = (
        random_conversations(60, 2)
        + long_conv_rows
        + [(4, *row[1:]) for row in long_conv_rows[:30]]
        + [(4, 99, "user", "aside")]
    )
    trie = build_trie(make_df(spark, rows, SCHEMA), block_turns=8, task_nodes=20)
    expected = plain.trie_nodes(plain.group_conversations(rows))
    assert_same_rows(trie.with_ending_digests().select(*NODE_COLUMNS), expected)
    assert max_sizes[0] == len(expected) and len(max_sizes) >= 2
    assert all(2 * after <= before for before, after in zip(max_sizes, max_sizes[1:]))
    assert max(len(row.conv_ids) for row in trie.endings.collect()) <= 8


@pytest.mark.parametrize("ids", [[], [3, 1]])
def test_trie_without_turns_has_at_most_a_root_node(spark, ids):
    conv_ids_df = make_df(spark, [(i,) for i in ids], "conv_id bigint")
    actual_df = (
        build_trie(make_df(spark, [], SCHEMA), conv_ids_df)
        .with_ending_digests()
        .select(*NODE_COLUMNS)
    )
    assert_same_rows(actual_df, plain.trie_nodes({i: [] for i in ids}))


@given(
    st.lists(
        st.tuples(st.integers(1, 6), st.integers(-9, 2**55)), min_size=1, max_size=80
    )
)
def test_decompose_computes_exact_subtree_totals_for_any_forest(nodes):
    parents = [max(i - parent_offset, -1) for i, (parent_offset, _) in enumerate(nodes)]
    totals = [weight for _, weight in nodes]
    actual = centroids._decompose(np.array(parents), np.array(totals)[:, None])
    for i in reversed(range(len(nodes))):
        if parents[i] >= 0:
            totals[parents[i]] += totals[i]
    assert actual[:, 0].tolist() == totals
