"""Read incoming files as a stream, or replay a stored table as one."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnout.files import locate
from turnout.sources.tables import read_table

BATCH_BYTES_PER_CORE = 256 << 20


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = 1_000,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files that land in ``folder``, at most ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .load(folder, maxFilesPerTrigger=files_per_batch)
    )


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a Parquet table as a stream of roughly ``num_batches`` micro-batches, for a backfill.

    A file cannot span batches, so a table with too few files is first repartitioned into ``staging_dir``.
    A large table uses more batches, each capped at ``BATCH_BYTES_PER_CORE`` per core.
    """
    df = read_table(spark, path, schema)
    file_count = len(df.inputFiles())
    if file_count < num_batches:
        file_count = num_batches * df.rdd.getNumPartitions() or num_batches
        df.repartition(file_count).write.parquet(staging_dir)
        path = staging_dir
    file_system, hadoop_path = locate(spark, path)
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    if (
        file_system.getContentSummary(hadoop_path).getLength()
        > num_batches * max_batch_bytes
    ):
        return (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(path)
        )
    return read_file_stream(spark, path, schema, math.ceil(file_count / num_batches))
