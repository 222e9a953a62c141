"""Clean sessions incrementally, so that later runs can read their window already prepared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnout.operators.cleaning import (
    ControlTables,
    clean_sessions,
    scan_schedule_window,
)
from turnout.schemas import PREPARED, SESSION_DOCUMENT, build_schema, select_fields
from turnout.settings import RunWindow, WeekMode
from turnout.sources.snapshots import SnapshotTable
from turnout.streaming.runner import start

PREPARED_HISTORY_SCHEMA = build_schema(
    select_fields(
        SESSION_DOCUMENT, ["session_id", "start_time_local", "end_time_local"]
    ),
    PREPARED[1:],
)


def read_prepared(
    spark: SparkSession, path: str, window: RunWindow | None = None
) -> DataFrame:
    """Read all prepared sessions, or only those in ``window``, exactly as a batch run would have prepared them."""
    history = SnapshotTable(spark, path, PREPARED_HISTORY_SCHEMA)
    if window is None:
        return history.read()
    first_month = f"{window.start.year:04d}{window.start.month:02d}"
    recent_sessions = history.read(
        folder
        for name, folder in history.snapshot().parts.items()
        if name >= first_month
    )
    return scan_schedule_window(recent_sessions, window).selectExpr(*PREPARED.names)


def prepare_session_stream(
    sessions: DataFrame,
    controls: ControlTables,
    output_path: str,
    checkpoint_location: str,
    trigger_interval: str | None = None,
    week_mode: WeekMode = WeekMode.CALENDAR,
) -> StreamingQuery:
    """Clean sessions of any date and append them to the table at ``output_path`` exactly once.

    The output is partitioned by month, so reading a window prunes earlier history. Each commit records its batch ID,
    which makes replays idempotent.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = SnapshotTable(
            batch_df.sparkSession, output_path, PREPARED_HISTORY_SCHEMA
        )
        base = history.snapshot()
        if base.notes.get(checkpoint_location) != batch_id:
            cleaned_df = clean_sessions(batch_df, controls, week_mode).hint(
                "rebalance", "model_month"
            )
            folders_by_month = history.stage(cleaned_df, split_by="model_month")
            new_parts = {
                f"{month}/{base.version}": folder
                for month, folder in folders_by_month.items()
            }
            history.commit(
                base,
                base.parts | new_parts,
                base.notes | {checkpoint_location: batch_id},
            )

    dated_sessions = sessions.filter(
        "start_time_local IS NOT NULL AND end_time_local IS NOT NULL"
    )
    return start(
        dated_sessions.writeStream.foreachBatch(append_batch),
        checkpoint_location,
        trigger_interval,
    )
