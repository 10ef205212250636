"""Tests for operators that avoid single-task bottlenecks in skewed joins and global ordering."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewrank.operators.index import join_on_shared_terms
from reviewrank.operators.joins import lookup_join, skew_join
from reviewrank.operators.ordering import (
    with_row_numbers_ordered_by,
    with_row_numbers,
    top_k,
)
from reviewrank.operators.reviews import sample_reviews
from reviewrank.sources.scratch import stage
from tests.support import assert_same_rows, make_df, physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with key 0 in a third of its rows, and a lookup table missing a few keys."""
    df = stage(
        spark.range(3000).selectExpr(
            "id", "if(id % 3 = 0, 0, nullif(id % 50, 1)) AS key"
        )
    )
    return df, stage(df.groupBy("key").count().filter("key < 45"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(skewed, set_limits, how):
    df, lookup = skewed
    set_limits(broadcastBytes=-1, rowsPerSalt=100)
    salted = lookup_join(df, lookup, "key", how, bound=lookup, load="count")
    assert_same_rows(salted, df.join(lookup, "key", how))


def test_skew_join_matches_plain_join_without_precomputed_key_counts(
    skewed, set_limits
):
    df, lookup = skewed
    set_limits(broadcastBytes=-1, rowsPerSalt=100)
    assert_same_rows(
        skew_join(df, lookup, ["key"], bound=lookup), df.join(lookup, "key")
    )


def test_large_lookup_uses_salted_join_instead_of_broadcast(spark, skewed):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.reviewrank.rowsPerSalt", 50)
    df, lookup = (session.read.parquet(*staged.inputFiles()) for staged in skewed)
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(df, lookup, "key", bound=lookup)
    )

    session.conf.set("spark.reviewrank.broadcastBytes", 100)
    joined = lookup_join(df, lookup, "key", bound=lookup, load="count")
    assert "SortMergeJoin" in physical_plan(joined)
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows if row.key == 0).values()) < 400


def test_join_on_shared_terms_spreads_hot_term_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.reviewrank.broadcastBytes", -1)
    session.conf.set("spark.reviewrank.rowsPerSalt", 1000)
    postings = session.range(400).selectExpr("id AS candidate_id", "'room' AS term")
    query_terms = stage(
        session.range(100).selectExpr("id AS offering_id", "'room' AS term")
    )
    partition_sizes = dict(
        join_on_shared_terms(postings, query_terms)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == 399 * 100
        and max(partition_sizes.values()) < 0.3 * 399 * 100
    )


def test_row_numbers_follow_key_order_with_clustered_keys(spark):
    keys = [-(2**63), *range(-5, 2000, 3), *range(2**63 - 700, 2**63)]
    df = make_df(
        spark,
        [(key,) for key in random.Random(1).sample(keys, len(keys))],
        "key bigint",
    )
    numbered = with_row_numbers(df.repartition(5), "key", "position")
    assert "SinglePartition" not in physical_plan(numbered)
    assert_same_rows(numbered, [(key, position) for position, key in enumerate(keys)])


@pytest.mark.parametrize(("size", "seed"), [(7, 42), (64, 1), (500, 42)])
def test_sample_is_selected_by_seeded_hash(spark, size, seed):
    ids = [*range(-20, 600, 4), 2**63 - 2, 2**63 - 1]
    expected_ids = sorted(
        ids, key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).hexdigest()
    )[:size]
    reviews = make_df(
        spark, [(i,) for i in reversed(ids)], "review_id bigint"
    ).repartition(3)
    assert_same_rows(
        sample_reviews(reviews, size, seed), [(i, ids.index(i)) for i in expected_ids]
    )


def test_top_k_treats_scores_equal_to_nine_decimals_as_ties(spark):
    score_by_id = {30: 0.3 + 1e-12, 20: 0.3, 40: 0.3 + 2e-9, 10: -1e-12, 11: 0.0}
    scores = [(1, place, score) for place, score in score_by_id.items()]
    ranked = top_k(
        make_df(spark, scores, "q bigint, id bigint, s double"), ["q"], 4, "s", "id"
    )
    assert_same_rows(ranked.select("rank", "id"), [(1, 40), (2, 20), (3, 30), (4, 10)])


def test_row_numbers_ordered_by_columns_handle_nulls_and_ties(spark):
    keys = [None, "", *["hot"] * 300, *(f"k{i}" for i in range(200))]
    df = make_df(spark, [(key,) for key in reversed(keys)], "key string").repartition(3)
    sorted_keys = [None, *sorted(keys[1:])]
    assert_same_rows(
        with_row_numbers_ordered_by(df, ["key"], "n"),
        list(zip(sorted_keys, range(len(keys)))),
    )
    assert with_row_numbers_ordered_by(df.limit(0), ["key"], "n").count() == 0
