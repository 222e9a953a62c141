"""Batch jobs that load and maintain the schedule table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from turnout.operators.spellings import name_spellings, canonicalise_spellings
from turnout.scale.concurrency import run_concurrently
from turnout.scale.ranking import get_latest_versions
from turnout.scale.workspace import materialize_as_parquet
from turnout.sources.documents import parse_documents, split_valid_and_invalid_lines
from turnout.sources.schedule import (
    to_versioned_sessions,
    quarantine_table,
    schedule_table,
)
from turnout.sources.snapshots import publish
from turnout.sources.upserts import UpsertTable
from turnout.sources.version_history import VersionHistory

log = logging.getLogger(__name__)


def load_documents(
    lines: DataFrame,
    schedule_path: str,
    quarantine_path: str,
    store_notation: bool = False,
) -> UpsertTable:
    """Overwrite the schedule table with an export's sessions and the quarantine table with its invalid lines.

    Each line is parsed once. Sessions are deduplicated by ``session_id``, keeping the last line.
    """
    spark = lines.sparkSession
    sessions, invalid_lines = split_valid_and_invalid_lines(
        materialize_as_parquet(parse_documents(lines, store_notation), "parsed")
    )
    latest = to_versioned_sessions(
        get_latest_versions(sessions, ["session_id"], ["line_no"])
    )
    table = schedule_table(spark, schedule_path)
    quarantine = quarantine_table(spark, quarantine_path)
    list(
        run_concurrently(
            spark,
            [lambda: table.replace(latest), lambda: quarantine.replace(invalid_lines)],
        )
    )
    log.info(
        "sessions loaded into %s; bad lines are in %s", schedule_path, quarantine_path
    )
    return table


def get_or_create_schedule(
    initial_sessions: DataFrame, schedule_path: str
) -> UpsertTable:
    """Return the schedule table, creating it from ``initial_sessions`` if it does not exist."""
    table = schedule_table(initial_sessions.sparkSession, schedule_path)
    if not table.exists():
        table.replace(to_versioned_sessions(initial_sessions))
    return table


def merge_session_updates(
    initial_sessions: DataFrame, updates: DataFrame, schedule_path: str
) -> UpsertTable:
    """Upsert full session records. The merge is idempotent and ignores updates older than the stored version."""
    table = schedule_table(initial_sessions.sparkSession, schedule_path)
    if table.exists():
        table.upsert(to_versioned_sessions(updates))
    else:
        table.create(
            to_versioned_sessions(initial_sessions), to_versioned_sessions(updates)
        )
    return table


def load_history(
    initial_sessions: DataFrame, updates: DataFrame, history_path: str
) -> VersionHistory:
    """Idempotently load session versions into the history, initialising it from ``initial_sessions`` if needed."""
    history = VersionHistory(initial_sessions.sparkSession, history_path)
    history.open(initial_sessions)
    history.load(updates)
    return history


def restore_schedule(
    history: VersionHistory, timestamp: datetime, schedule_path: str
) -> UpsertTable:
    """Write a point-in-time schedule table as of ``timestamp``, so that a past run can be reproduced."""
    table = schedule_table(history.spark, schedule_path)
    table.replace(to_versioned_sessions(history.as_of(timestamp)))
    return table


def unify_spellings(
    sessions: DataFrame, catalog: DataFrame, spellings_path: str, schedule_path: str
) -> DataFrame:
    """Overwrite and return the spellings table, and overwrite a schedule table using the canonical spellings."""
    spellings = publish(name_spellings(sessions, catalog), spellings_path)
    schedule_table(sessions.sparkSession, schedule_path).replace(
        to_versioned_sessions(canonicalise_spellings(sessions, spellings))
    )
    return spellings
