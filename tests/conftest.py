"""Shared fixtures: a Spark session and small test datasets."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reviewrank.session import build_session
from tests import corpora
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_limits(spark) -> Iterator[Callable[..., None]]:
    """Override size limits for one test so small inputs exercise the large-data query plans."""
    overridden_keys = set()

    def apply_limits(**limits: int) -> None:
        for name, value in limits.items():
            overridden_keys.add(f"spark.reviewrank.{name}")
            spark.conf.set(f"spark.reviewrank.{name}", str(value))

    yield apply_limits
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **corpora.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def odd_rows(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **corpora.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
