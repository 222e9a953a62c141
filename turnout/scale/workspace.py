"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive any executor."""

import atexit
import math
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from turnout.errors import SettingsError
from turnout.files import locate

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MIN_TASK_ROWS = 5_000
MAX_TASK_ROWS = 1_000_000
MAX_TASKS = 100_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured when running on a cluster.

    In local mode it defaults to a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = temp_dir = tempfile.mkdtemp(prefix="turnout-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/turnout-{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage, preserving partitions and the order within them."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory. It is removed when the application exits."""
    scratch_dir = make_unique_path(spark, label)
    file_system, hadoop_path = locate(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use instead of ``checkpoint`` for wide tables that need column pruning."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the number of partitions for a resampling stage from its row count.

    Adaptive query execution sizes partitions by shuffle bytes, which underestimates a stage that expands each row
    into a hundred values. Sizing by rows uses all cores once there is enough data, and more partitions as needed.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_TASK_ROWS)
    )
    return min(max(1, usable_cores, math.ceil(rows / MAX_TASK_ROWS)), MAX_TASKS)
