"""Tests that range-partitioned tables keep the latest row per key and rewrite only affected ranges."""

import random
from pathlib import Path

import pytest

from reviewrank.operators.key_ranges import RangePartitionedTable
from reviewrank.operators.results import ResultsTable
from reviewrank.plans.evaluation import upsert_recent_results
from reviewrank.plans.evaluation_sql import RECENTLY_MEASURED_RESULTS
from reviewrank.sources import files
from reviewrank.streaming.measurements import stream_daily_model_error
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    sample_data_dir,
    utc,
)

ERROR_SCHEMA_TEMPLATE = "row_id bigint, offering_id bigint, {}_mse double"


def get_rewritten_ranges(table: RangePartitionedTable) -> list[int]:
    latest_version = table.store.newest().rpartition("/")[2]
    return [
        lower_bound
        for lower_bound, path in table.ranges().items()
        if path.startswith(latest_version)
    ]


def test_upsert_keeps_latest_row_across_range_splits(spark, tmp_path, set_limits):
    set_limits(rangeBytes=4000)
    rng = random.Random(0)
    table = RangePartitionedTable(spark, str(tmp_path), ["id"])
    expected = {}
    random_keys = [rng.randrange(-(2**62), 2**62) for _ in range(1000)]
    batches = [
        [],
        random_keys,
        [-(2**63), 2**63 - 1, random_keys[0]],
        [],
        range(2**62, 2**62 + 1500),
    ]
    range_counts = []
    for batch_id, keys in enumerate(batches):
        updates = {key: None if batch_id == 2 else batch_id for key in keys}
        table.upsert(
            make_df(spark, list(updates.items()), "id bigint, batch bigint"), batch_id
        )
        expected |= updates
        assert_same_rows(table.read(), list(expected.items()))
        range_counts.append(len(table.ranges()))
    assert range_counts[0] == 1 and 4 < range_counts[1] < range_counts[-1]
    assert table.store.has_batch(4) and not table.store.has_batch(5)


def test_merge_reads_and_rewrites_only_affected_ranges(spark, tmp_path, set_limits):
    set_limits(rangeBytes=20_000)
    initial_rows = [(i * i, i % 7, i / 8) for i in range(10_000)]
    results = ResultsTable(spark, str(tmp_path))
    results.merge(make_df(spark, initial_rows, ERROR_SCHEMA_TEMPLATE.format("bm25")))
    initial_ranges = results.table.ranges()

    updates = make_df(
        spark, [(25, 99, 0.5), (26, 99, 1.5)], ERROR_SCHEMA_TEMPLATE.format("em1")
    )
    assert (
        len({Path(file).parent for file in results.read(around=updates).inputFiles()})
        == 1
    )
    results.merge(updates)
    assert len(initial_ranges) > 8 and get_rewritten_ranges(results.table) == [
        min(initial_ranges)
    ]
    rows_with_em1 = [(*row, 0.5 if row[0] == 25 else None) for row in initial_rows]
    assert_same_rows(results.read(), [*rows_with_em1, (26, 99, None, 1.5)])


def test_failure_before_commit_preserves_existing_ranges(spark, tmp_path, monkeypatch):
    table = RangePartitionedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(3).selectExpr("id", "0 AS value"))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "create_marker")
        table.upsert(spark.range(2).selectExpr("id", "1 AS value"))
    table.upsert(spark.range(1).selectExpr("id", "2 AS value"))
    assert_same_rows(table.read(), [(0, 2), (1, 0), (2, 0)])


def test_upsert_recent_results_matches_sql_with_many_ranges(spark, set_limits):
    set_limits(rangeBytes=5000)
    data_dir = sample_data_dir("sf0.01")
    actual = upsert_recent_results(spark, data_dir).toArrow()
    assert len(actual) > 50
    assert_matches_sql(actual, RECENTLY_MEASURED_RESULTS, data_dir)


def test_duplicate_updates_do_not_rewrite_id_ranges(spark, tmp_path, set_limits):
    set_limits(rangeBytes=4000)
    updates = [(i, 1, 1, "bm25", 0.5, utc(2024, 3, 1 + i % 3)) for i in range(5001)]
    for batch in (updates[:5000], [updates[3], updates[2500], updates[5000]]):
        add_file(tmp_path, "metric_updates", batch)
        daily_errors = stream_daily_model_error(spark, str(tmp_path), f"{tmp_path}/out")
    id_table = RangePartitionedTable(
        spark, f"{tmp_path}/out/daily_errors", ["update_id"]
    )
    assert len(id_table.ranges()) > 5 and get_rewritten_ranges(id_table) == [
        max(id_table.ranges())
    ]
    assert sorted(row.n for row in daily_errors.collect()) == [1667] * 3
