"""Read tables and validate them against declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.errors import SchemaError

SELF_DESCRIBING_FORMATS = ("parquet", "orc")

# Maps each declared type to the stored types that can be widened to it on read.
COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


def check_schema(
    actual_schema: StructType, expected_schema: StructType, table_name: str
) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has an incompatible type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != expected and actual not in COMPATIBLE_TYPES.get(expected, ()):
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    location_option: str | None = None,
) -> DataFrame:
    """Read the declared columns of a table in any format that Spark supports.

    Spark fills missing columns with nulls, which would silently produce an empty report, so self-describing
    formats are validated first. In schemaless formats such as JSON, a missing field is read as null.
    ``location`` is a path, or the value of the reader option named by ``location_option``.
    """
    reader = (
        spark.read.format(file_format)
        .options(**(options or {}))
        .option(location_option or "path", location)
    )
    if file_format in SELF_DESCRIBING_FORMATS:
        check_schema(reader.load().schema, schema, location)
    return reader.schema(schema).load()


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune. Using an empty list would run a Python task per core."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def ensure_min_partitions(
    df: DataFrame, partition_key: str, min_splits: int = 2
) -> DataFrame:
    """Repartition a newly read DataFrame across all cores if it has too few splits for expensive per-row work.

    Inputs that already have enough partitions, or are too small to fill ``min_splits``, are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if min_splits <= df.rdd.getNumPartitions() <= num_cores // 2
        else df
    )
