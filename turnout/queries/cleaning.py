"""Cleaning queries: which sessions a run keeps and why the others are filtered out."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import cleaning, keyword_rules, validation
from turnout.plans.modelling import removed_classes
from turnout.queries.folder import DEFAULT_RUN_SETTINGS, DataFolder, read
from turnout.scale.workspace import make_unique_path
from turnout.settings import RunSettings, RunWindow
from turnout.sources.snapshots import publish


def validate_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the schedule's validation errors, one row per session and error."""
    return publish(
        validation.validate_schedule(read(spark, folder, "class_sessions")),
        make_unique_path(spark, "faults"),
    )


def scan_live_sessions(
    spark: SparkSession,
    folder: str,
    run_date: str = DEFAULT_RUN_SETTINGS.window.run_date,
    weeks: int = DEFAULT_RUN_SETTINGS.window.weeks,
) -> DataFrame:
    """Return the sessions held as scheduled in the ``weeks`` up to ``run_date`` (yyyyMMdd)."""
    window = RunWindow(run_date, weeks)
    live_sessions = cleaning.filter_live_sessions(
        cleaning.scan_schedule_window(read(spark, folder, "class_sessions"), window)
    )
    return live_sessions.selectExpr(
        "session_id",
        "branch_id",
        "start_time_local",
        "end_time_local",
        "class_name",
        "instructor",
        "nanvl(head_count, NULL) AS head_count",
    )


def scan_excluded_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class names that the catalog excludes from rating, with the session count of each."""
    return cleaning.excluded_class_impact(
        read(spark, folder, "class_catalog"), read(spark, folder, "class_sessions")
    )


def apply_keyword_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions that match no exclusion pattern."""
    data = DataFolder(spark, folder)
    filtered = keyword_rules.apply_keyword_rules(
        data.schedule(), data.read("cleaning_rules")
    )
    return filtered.select(
        "session_id", "class_name", "instructor", "classroom", "class_type"
    )


def keyword_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions that each exclusion pattern matches, to find unused, redundant or overly broad rules."""
    data = DataFolder(spark, folder)
    return keyword_rules.keyword_rule_impact(
        data.schedule(), data.read("cleaning_rules")
    )


def prepare_sessions(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return a run's cleaned sessions with their features."""
    data = DataFolder(spark, folder)
    return cleaning.prepare_sessions(data.schedule(), data.controls(), settings)


def model_sessions(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the sessions used to fit the model, and write the removed classes with the counts as commit metadata."""
    model_input = DataFolder(spark, folder).model_input(settings)
    publish(
        model_input.removed,
        make_unique_path(spark, "removed-classes"),
        model_input.describe(),
    )
    return model_input.sessions


def cleaning_funnel(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Count, per branch, the sessions dropped by each cleaning step and those that reach the model."""
    data = DataFolder(spark, folder)
    removed = removed_classes(data.prepared(settings), settings)
    outcomes = cleaning.session_outcomes(
        data.schedule(), data.controls(), removed, settings.window
    )
    return cleaning.cleaning_funnel(outcomes)
