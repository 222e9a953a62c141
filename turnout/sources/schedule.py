"""The schedule upsert table and the quarantine table for malformed export lines."""

from pyspark.sql import DataFrame, SparkSession

from turnout.scale.ranking import get_latest_versions
from turnout.schemas import (
    DOCUMENT_LINES,
    LONG,
    SESSION_DOCUMENT,
    SESSION_UPDATES,
    build_schema,
)
from turnout.sources.snapshots import SnapshotTable
from turnout.sources.tables import check_schema
from turnout.sources.upserts import UpsertTable

VERSIONED_SESSIONS_SCHEMA = build_schema(SESSION_UPDATES, line_no=LONG)

# Saved updates take precedence over exported lines, and later lines over earlier ones.
SESSION_VERSION_COLUMNS = ("saved_at", "update_id", "line_no")


def schedule_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that holds the latest version of each session, across updates and exports."""
    return UpsertTable(
        SnapshotTable(spark, path, VERSIONED_SESSIONS_SCHEMA),
        ("session_id",),
        SESSION_VERSION_COLUMNS,
    )


def to_versioned_sessions(sessions: DataFrame) -> DataFrame:
    """Conform sessions to the schedule table's schema, filling missing version columns with null."""
    check_schema(sessions.schema, SESSION_DOCUMENT, "sessions")
    return sessions.to(VERSIONED_SESSIONS_SCHEMA)


def merge_bookings(schedule: DataFrame, bookings: DataFrame) -> DataFrame:
    """Upsert external venue bookings into the schedule. A session's latest booking replaces its other rows."""
    latest_bookings = get_latest_versions(
        bookings, ["session_id"], ["booking_id"]
    ).select(*schedule.columns)
    return schedule.join(
        bookings.select("session_id").distinct(), "session_id", "left_anti"
    ).unionByName(latest_bookings)


def quarantine_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of malformed export lines, deduplicated by line number."""
    return UpsertTable(
        SnapshotTable(spark, path, DOCUMENT_LINES), ("line_no",), ("line_no",)
    )
