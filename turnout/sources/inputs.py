"""Read job inputs using a configurable storage format and field name mapping."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.scale.joins import lookup_join
from turnout.scale.ranking import running_total
from turnout.scale.workspace import checkpoint
from turnout.schemas import DOCUMENT_LINES, SESSION_DOCUMENT, build_schema
from turnout.sources.documents import DOCUMENT_FIELDS
from turnout.sources.schedule import schedule_table
from turnout.sources.tables import read_table, ensure_min_partitions

# Maps schedule, catalogue and cleaning rule columns to document store field names.
STORE_FIELDS = {column: name for name, column in DOCUMENT_FIELDS.items()} | {
    "cal_performance": "CalPerformance",
    "rule_id": "_id",
    "rule_key": "key",
}


@dataclass(frozen=True)
class Source:
    """A Spark data source and its reader ``options``.

    For connectors, ``located_by`` names the reader option that identifies the table, such as "collection" or
    "dbtable"; if unset, locations are paths. Set ``store_fields`` if the source uses the names in ``STORE_FIELDS``.
    """

    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    located_by: str | None = None
    store_fields: bool = False

    def read(self, spark: SparkSession, location: str, schema: StructType) -> DataFrame:
        """Read the columns declared in ``schema`` from ``location``."""
        field_mapping = STORE_FIELDS if self.store_fields else {}
        source_schema = build_schema(
            **{
                field_mapping.get(column.name, column.name): column.dataType
                for column in schema
            }
        )
        df = read_table(
            spark,
            location,
            source_schema,
            self.file_format,
            self.options,
            self.located_by,
        )
        return df.toDF(*schema.names) if self.store_fields else df

    def read_schedule(self, spark: SparkSession, location: str) -> DataFrame:
        """Read sessions from ``location``, which may be a plain input or the schedule upsert table."""
        if self.located_by:
            return self.read(spark, location, SESSION_DOCUMENT)
        upsert_table = schedule_table(spark, location)
        if upsert_table.exists():
            return upsert_table.read().selectExpr(*SESSION_DOCUMENT.names)
        return ensure_min_partitions(
            self.read(spark, location, SESSION_DOCUMENT), "session_id"
        )

    def read_lines(self, spark: SparkSession, location: str) -> DataFrame:
        """Read an export as ``line_no`` and ``line_text``, from a table or from raw files if the format is "text"."""
        if self.file_format == "text":
            return add_line_numbers(spark.read.options(**self.options).text(location))
        return ensure_min_partitions(
            self.read(spark, location, DOCUMENT_LINES), "line_no", min_splits=1
        )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number the lines of text files from 1, ordered by file name.

    A first pass counts the lines in each input split to compute its offset, which avoids sorting or
    shuffling the text itself.
    """
    split_keys = ["file_path", "file_block_start"]
    metadata_columns = [f"_metadata.{key}" for key in split_keys]
    lines = text_df.selectExpr(
        "value", *metadata_columns, "monotonically_increasing_id() AS place"
    )
    split_stats = lines.groupBy(*split_keys).agg(
        F.expr("count(*) AS lines"), F.expr("max(place) AS last_place")
    )
    offsets = checkpoint(
        running_total(split_stats, "lines", split_keys).selectExpr(
            *split_keys, "running_total - last_place AS shift"
        )
    )
    lines_with_offsets = lookup_join(
        lines, offsets, split_keys, "left", spread_by=["place"]
    )
    return lines_with_offsets.selectExpr(
        "place + shift AS line_no", "value AS line_text"
    )
