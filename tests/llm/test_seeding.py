"""Test that packs round-trip and the seed filter drops random matches without losing passages."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewrank.llm import seeding
from reviewrank.llm.chaining import PassageConfig
from reviewrank.llm.packs import decode_packs, encode_packs
from reviewrank.llm.seeding import ASKED, HELD, seed_roles
from reviewrank.sources.scratch import stage
from tests.llm.texts import make_documents_df, random_words
from tests.support import traffic

RECORDS = st.tuples(
    st.integers(0, 3),
    st.integers(-(2**63), 2**63 - 1),
    st.integers(0, 2**40),
    st.integers(0, 2**64 - 1),
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(RECORDS), min_size=1, max_size=3))
def test_pack_round_trip_preserves_records(batches):
    def encode_batch(records: list[tuple]) -> pa.RecordBatch:
        dtypes = enumerate((np.int32, np.int64, np.int64, np.uint64))
        return encode_packs(
            *(np.array([record[n] for record in records], dtype) for n, dtype in dtypes)
        )

    columns = decode_packs(pa.Table.from_batches(map(encode_batch, batches)))
    expected = [
        row[1:]
        for records in batches
        for row in sorted(records, key=lambda row: row[0])
    ]
    assert list(zip(*(column.tolist() for column in columns))) == expected


def test_retains_seeds_of_passages_with_max_allowed_edits(spark):
    # Synthetic 50-word passages with ten substitutions, insertions or deletions, mostly evenly spaced.
    texts, expected_seeds = {}, {}
    for n in range(600):
        rng = random.Random(n)
        run_lengths = [4, *[0, 0, 0, 4] * 2, 0, 4]
        if n % 3:
            run_lengths = (
                [4, 3, 3, 3, 4, 3, 3, 3, 4, 3, 4] if n % 3 == 1 else [6, 0] * 5 + [6]
            )
        for i in rng.choices(range(11), k=40 - sum(run_lengths)):
            run_lengths[i] += 1
        word_iter, source, edited, seed_positions = (
            iter(random_words(100, n)),
            [],
            [],
            [],
        )
        for length in run_lengths:
            seed_positions += [
                (len(edited) + offset, len(source) + offset)
                for offset in range(length - 3)
            ]
            run = [next(word_iter) for _ in range(length)]
            edited += [*run, next(word_iter)]
            source += run + [next(word_iter)] * rng.randrange(2)
        if (
            all(b - a <= 24 for (a, _), (b, _) in pairwise(seed_positions))
            and len(source) > 40
        ):
            texts |= {2 * n: source, 2 * n + 1: edited}
            expected_seeds[n] = seed_positions
    roles = dict(seed_roles(make_documents_df(spark, texts), PassageConfig()).collect())
    assert len(expected_seeds) > 500
    for n, seed_positions in expected_seeds.items():
        assert all(
            roles[2 * n + 1][a] & ASKED and roles[2 * n][b] & HELD
            for a, b in seed_positions
        )


def test_filters_out_most_random_seed_matches(spark):
    texts = {n: random_words(500, n, vocabulary=20) for n in range(600)}
    seeds = [
        tuple(words[pos : pos + 4]) for words in texts.values() for pos in range(497)
    ]
    assert len(set(seeds)) < len(seeds) / 2
    roles = seed_roles(make_documents_df(spark, texts), PassageConfig()).collect()
    assert sum(np.count_nonzero(list(row.roles)) for row in roles) < len(seeds) / 20


def test_pack_count_is_independent_of_shuffle_partitions(spark):
    docs_df = make_documents_df(
        spark, {n: random_words(200, n // 2) for n in range(200)}
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    row_counts = []
    try:
        for n_partitions in (4, 50):
            spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
            with traffic(spark) as metrics:
                assert len(seed_roles(docs_df, PassageConfig()).collect()) == 200
            row_counts.append(metrics["rows"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert row_counts[0] == row_counts[1] > 0


def test_large_corpus_shuffles_seeds_in_two_passes(spark, set_limits, monkeypatch):
    docs_df = make_documents_df(
        spark, {n: random_words(500, n % 190) for n in range(200)}
    )
    with traffic(spark) as single_pass_metrics:
        expected = dict(seed_roles(docs_df, PassageConfig()).collect())
    metrics_per_pass = []

    def stage_with_metrics(df):
        with traffic(spark) as metrics:
            metrics_per_pass.append(metrics)
            return stage(df)

    monkeypatch.setattr(seeding, "stage", stage_with_metrics)
    set_limits(seedPassBytes=1000)
    assert dict(seed_roles(docs_df, PassageConfig()).collect()) == expected != {}
    assert [
        0 < metrics["bytes"] < 0.6 * single_pass_metrics["bytes"]
        for metrics in metrics_per_pass
    ] == [True, True]
