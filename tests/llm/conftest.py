"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from turnout.llm.piece_model import PieceModel
from turnout.llm.queries import PIECE_MODEL, tokenizer_path


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(tokenizer_path(PIECE_MODEL))


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    """Keep small tables split across multiple partitions and Arrow batches to mimic large inputs."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    yield
    for name in spark_conf:
        spark.conf.unset(name)
