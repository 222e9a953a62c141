"""Keep the schedule table up to date from streams of exports and updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.sources.documents import parse_documents, split_valid_and_invalid_lines
from turnout.sources.inputs import add_line_numbers
from turnout.sources.schedule import (
    to_versioned_sessions,
    quarantine_table,
    schedule_table,
)
from turnout.sources.upserts import COMPACTION_RATIO
from turnout.streaming.runner import start

LINE_NUMBER_BITS = 40


def ingest_documents(
    lines: DataFrame,
    schedule_path: str,
    quarantine_path: str,
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert valid lines into the schedule (highest line number wins) and quarantine each invalid line once.

    ``lines`` either has the columns ``line_no`` and ``line_text`` or comes directly from Spark's text source. Raw
    lines are numbered in order of batch, file name and position in the file.
    """
    is_raw = lines.columns == ["value"]

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_raw:
            batch_df = add_line_numbers(batch_df).withColumn(
                "line_no", F.col("line_no") + (batch_id << LINE_NUMBER_BITS)
            )
        required_line_no = F.coalesce(
            "line_no",
            F.raise_error(F.lit("a line has no line_no; read raw exports as text")),
        )
        parsed_df = parse_documents(
            batch_df.withColumn("line_no", required_line_no)
        ).persist()
        sessions, invalid_lines = split_valid_and_invalid_lines(parsed_df)
        try:
            schedule_table(parsed_df.sparkSession, schedule_path).upsert(
                to_versioned_sessions(sessions), COMPACTION_RATIO
            )
            quarantine_table(parsed_df.sparkSession, quarantine_path).upsert(
                invalid_lines, COMPACTION_RATIO
            )
        finally:
            parsed_df.unpersist()

    source_df = lines.select("value", "_metadata") if is_raw else lines
    return start(
        source_df.writeStream.foreachBatch(ingest_batch),
        checkpoint_location,
        trigger_interval,
    )


def upsert_sessions(
    updates: DataFrame,
    schedule_path: str,
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert session versions into the schedule. Late data is always accepted but never overwrites a newer version."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        schedule_table(batch_df.sparkSession, schedule_path).upsert(
            to_versioned_sessions(batch_df), COMPACTION_RATIO
        )

    return start(
        updates.writeStream.foreachBatch(upsert_batch),
        checkpoint_location,
        trigger_interval,
    )
