"""Schedule maintenance queries: version history, name normalization and double-booking detection."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import clashes, edits
from turnout.plans import ingest
from turnout.queries.folder import read
from turnout.scale.workspace import make_unique_path


def session_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the schedule history table, load the updates into it, and return all versions of each session."""
    sessions_df = read(spark, folder, "class_sessions")
    updates_df = read(spark, folder, "session_updates")
    return ingest.load_history(
        sessions_df, updates_df, make_unique_path(spark, "history")
    ).read()


def head_count_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize head count changes between session versions per branch and instructor."""
    return edits.head_count_edits(session_version_history(spark, folder))


def unify_name_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Write each name's spelling variants and a copy of the schedule with canonical names, and return the variants."""
    sessions_df = read(spark, folder, "class_sessions")
    catalog_df = read(spark, folder, "class_catalog")
    output_dir = make_unique_path(spark, "output")
    return ingest.unify_spellings(
        sessions_df, catalog_df, f"{output_dir}/spellings", f"{output_dir}/schedule"
    )


def schedule_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping sessions that share a room or an instructor."""
    return clashes.schedule_clashes(read(spark, folder, "class_sessions"))
