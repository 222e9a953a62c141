"""Ingestion and export queries: schedule exports, session updates and report documents."""

from pyspark.sql import DataFrame, SparkSession

from turnout.plans import ingest
from turnout.queries.folder import DataFolder, read
from turnout.scale.workspace import make_unique_path
from turnout.schemas import SCHEDULE, SESSION_DOCUMENT
from turnout.sources import documents, export


def scan_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Load the schedule export into a typed table, quarantine invalid lines, and return the table."""
    lines = DataFolder(spark, folder).export_lines()
    output_path = make_unique_path(spark, "output")
    table = ingest.load_documents(
        lines, f"{output_path}/schedule", f"{output_path}/quarantine"
    )
    return table.read().selectExpr(*SESSION_DOCUMENT.names)


def scan_store_export(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``scan_collection``, for the document store's extended JSON with type-wrapped IDs, numbers and timestamps."""
    lines = DataFolder(spark, folder).export_lines("store_export")
    output_path = make_unique_path(spark, "output")
    table = ingest.load_documents(
        lines,
        f"{output_path}/schedule",
        f"{output_path}/quarantine",
        store_notation=True,
    )
    return table.read().selectExpr(*SESSION_DOCUMENT.names)


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and value types in the export to detect schema drift."""
    return documents.document_field_profile(DataFolder(spark, folder).export_lines())


def merge_session_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the schedule table, upsert the updates, and return each session's latest version with its ``update_id``."""
    sessions = read(spark, folder, "class_sessions")
    updates = read(spark, folder, "session_updates")
    table = ingest.merge_session_updates(
        sessions, updates, make_unique_path(spark, "schedule")
    )
    return table.read().selectExpr(*SCHEDULE.names, "update_id")


def export_report_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored report as JSON lines, and return the documents as read back."""
    path = make_unique_path(spark, "export")
    export.export_report(read(spark, folder, "stored_report"), path)
    exported = export.read_export(spark, path)
    return exported.select(
        "report_id", "report_type", "week_key", "mar", "field_count", "document"
    )
