"""Tests for source mixing against a reference water-filling implementation."""

import random
from collections import Counter

import pytest

from reviewrank.llm.mixing import cycled_weights, mix_sources, named_weights, plan_mix
from tests.llm.texts import with_conflicting_columns
from tests.support import LARGE_DATA_LIMITS, as_rows, assert_same_rows, make_df

SCHEMA = "doc_id bigint, source string, text string"

# Document count per source, with sources listed in code point order.
SOURCE_SIZES = {
    "": 2,
    "B": 25,
    "a10": 400,
    "a2": 45,
    "\uff5e": 150,
    "\U0001f600": 90,
    None: 300,
}


def water_fill(sizes: dict, weights: dict) -> dict:
    targets, uncapped_weights = {}, dict(weights)
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source in uncapped_weights
            if level * uncapped_weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: level * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def test_sources_reach_capped_targets_regardless_of_execution_plan(spark, set_limits):
    rng = random.Random(0)
    doc_sources = [source for source, n in SOURCE_SIZES.items() for _ in range(n)]
    rows = [
        (n, source, "a\xa0b\t" * rng.randint(1, 40))
        for n, source in enumerate(doc_sources)
    ]
    docs_df = make_df(spark, rows, SCHEMA)
    weight_fn = cycled_weights([5, 2, 1])
    plan = plan_mix(docs_df, weight_fn).collect()

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert (
            row.size == rows[row.doc_id][2].count("\t")
            and row.taken == row.copies * row.size
        )
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = water_fill(sizes, dict(zip(SOURCE_SIZES, [5, 2, 1] * 3)))
    assert (
        len(plan) == len(rows)
        and sum(targets[s] == 3 * sizes[s] for s in SOURCE_SIZES) == 3
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=20)

    set_limits(**LARGE_DATA_LIMITS)
    assert_same_rows(plan_mix(docs_df.repartition(5), weight_fn), plan)
    mixed_df = mix_sources(docs_df, weight_fn).select("doc_id", "epoch")
    assert_same_rows(
        mixed_df, [(row.doc_id, epoch) for row in plan for epoch in range(row.copies)]
    )


def test_mix_preserves_columns_and_drops_blank_or_unweighted_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "blank", " "),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, (4, "unnamed", "w " * 50_000)], SCHEMA)
    )
    mixed_df = mix_sources(docs_df, named_weights({"a": 1, "blank": 9}))
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert_same_rows(
        mixed_df.select("doc_id", "key"), [(1, "mine")] * 6 + [(None, "mine")] * 3
    )


def test_empty_input_returns_empty_plan(spark):
    assert as_rows(plan_mix(make_df(spark, [], SCHEMA), cycled_weights([1]))) == []


def test_plan_includes_edge_case_rows_and_mix_overwrites_epoch_column(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, None, ""),
        (3, "b", "w " * 8),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, SCHEMA)).selectExpr(
        "*", "'old' AS epoch"
    )
    weight_fn = named_weights({"a": 1})
    expected = [(1, 2, 4, 12.0, 6)] * 2 + [(None, 0, 4, 12.0, 0), (2, 0, 0, 0.0, 0)]
    plan_df = plan_mix(docs_df, weight_fn).drop("copies", "source")
    assert_same_rows(plan_df, [*expected, (3, 8, 8, 0.0, 0)])
    mixed_df = mix_sources(docs_df, weight_fn)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(mixed_df.select("epoch"), [(0,), (1,), (2,)] * 2)
