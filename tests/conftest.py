"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_dataset
from turnout.queries.folder import DataFolder
from turnout.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a daylight saving time zone. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def cleaned_once() -> Iterator[None]:
    """Cache ``DataFolder.model_input`` so that a module's queries run their common preprocessing once per dataset."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFolder, "model_input", cache(DataFolder.model_input))
        yield


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-table code paths by lowering every size threshold that does not affect random sampling."""
    thresholds = {
        "scale.joins.BROADCAST_BYTES": -1,
        "scale.joins.ROWS_PER_SALT": 20,
        "scale.quantiles.FEW_VALUES": 0,
        "scale.workspace.MIN_TASK_ROWS": 100,
        "model.totals.HEAVY_KEYS_PER_TASK": 3,
        "model.branches.MAX_TOTALS_IN_TASK": 50,
        "operators.clashes.MAX_USES_TOGETHER": 40,
        "operators.summaries.MAX_SESSIONS_TOGETHER": 8,
        "operators.summaries.SHARD_ROWS": 50,
        "operators.summaries.ROWS_PER_SALT": 0,
        "operators.large_groups.SAMPLES_PER_PART": 16,
    }
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
    }
    for name, value in thresholds.items():
        monkeypatch.setattr(f"turnout.{name}", value)
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    yield
    for name in spark_conf:
        spark.conf.unset(name)
