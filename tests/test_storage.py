"""Test recovery from interrupted writes and staging in the shared checkpoint directory."""

from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reviewrank.session import map_concurrently
from reviewrank.sources import files
from reviewrank.sources.scratch import (
    release_staged,
    scratch_scope,
    get_checkpoint_dir,
    stage,
    stage_and_aggregate,
    stage_result,
)
from reviewrank.sources.store import Store
from tests.support import assert_same_rows


def get_staged_dir(staged_df) -> Path:
    return Path(urlparse(staged_df.inputFiles()[0]).path).parent


def test_failed_write_leaves_existing_tables_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(2).selectExpr(
        "if(id = 1, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        store.replace({"a": spark.range(5), "b": failing_df})
    assert [df.count() for df in store.read_together("a", "b")] == [1, 1]

    store.append({"a": spark.range(2), "b": spark.range(3)})
    assert [df.count() for df in store.read_together("a", "b")] == [3, 4]


def test_store_without_committed_version_does_not_exist(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/00000001-full/a")
    store = Store(spark, str(tmp_path))
    assert not store.exists()
    with pytest.raises(FileNotFoundError):
        store.read("a")


def test_appended_versions_are_visible_only_after_commit(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    store.replace({"a": spark.range(-1, 0)})
    for batch_id in range(3):
        with monkeypatch.context() as patch, suppress(AttributeError):
            patch.delattr(files, "create_marker")
            store.append({"a": spark.range(50, 60)}, batch_id)
        assert not store.has_batch(batch_id)
        store.append({"a": spark.range(batch_id, batch_id + 1)}, batch_id)
        assert_same_rows(store.read("a"), [(n,) for n in range(-1, batch_id + 1)])
        assert store.has_batch(batch_id)


def test_staging_computes_aggregates_and_writes_to_checkpoint_dir(spark):
    staged_df, metrics = stage_and_aggregate(
        spark.range(5), "count(*) AS n", "max(id) AS highest"
    )
    assert (metrics.n, metrics.highest) == (5, 4)
    assert get_staged_dir(staged_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_tables_staged_inside_it(spark):
    outer_dir = get_staged_dir(stage(spark.range(1)))
    with scratch_scope(spark):
        scoped_dirs = [
            get_staged_dir(df)
            for df in map_concurrently(spark, stage, [spark.range(1)] * 2)
        ]
    assert outer_dir.exists()
    assert not any(path.exists() for path in scoped_dirs)


def test_stage_result_deletes_intermediates_and_release_ignores_unstaged_tables(spark):
    intermediate_dirs = []

    def build_result():
        intermediate_dirs.append(get_staged_dir(df := stage(spark.range(3))))
        return df.filter("id > 0")

    result_df = stage_result(spark, build_result)
    release_staged(spark.read.parquet(str(result_dir := get_staged_dir(result_df))))
    assert result_df.count() == 2 and not intermediate_dirs[0].exists()
    release_staged(result_df)
    assert not result_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
