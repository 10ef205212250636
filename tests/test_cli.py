"""Tests that the CLI exposes every job and its parameters."""

import pytest

from reviewrank import cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {"run_model_comparison", "import_reviews_csv", "stream_term_index"} <= set(
        cli.discover_jobs()
    )
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_accepts_options_and_saves_result(
    spark, worked_example, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    cli.main(
        [
            "sample_queries",
            worked_example,
            "--size",
            "3",
            "--save",
            f"{tmp_path}/sample",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/sample").count() == 3
