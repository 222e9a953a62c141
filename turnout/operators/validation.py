"""Data quality checks for schedule errors that would distort a report without failing any job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.timeslots import day_name
from turnout.scale.joins import lookup_join
from turnout.scale.workspace import checkpoint

DUPLICATE_KEYS = (
    "branch_id",
    "classroom",
    "class_name",
    "instructor",
    "start_time_local",
)

VALIDATION_RULES = {
    "missing_time": "start_time_local IS NULL OR end_time_local IS NULL",
    "bad_duration": "end_time_local <= start_time_local",
    "hour_mismatch": "start_time_local IS NOT NULL AND NOT start_hour <=> hour(start_time_local)",
    "weekday_mismatch": "start_time_local IS NOT NULL AND NOT weekday_name <=> true_weekday",
    "missing_room": "branch_id IS NULL OR classroom IS NULL",
    "missing_name": "class_name IS NULL OR class_type IS NULL OR instructor IS NULL",
    "bad_head_count": "NOT isnan(head_count) AND (head_count < 0 OR head_count % 1 != 0)",
    "double_entry": "session_id > first_entry",
}


def validate_schedule(schedule: DataFrame) -> DataFrame:
    """Return one row per session and failed rule (``problem``). Among duplicates, all but the lowest ID are flagged."""
    duplicates = checkpoint(
        schedule.dropna(subset=list(DUPLICATE_KEYS))
        .groupBy(*DUPLICATE_KEYS)
        .agg(F.expr("min(session_id) AS first_entry"), F.expr("count(*) AS count"))
        .filter("count > 1")
    )
    violations_sql = ", ".join(
        f"IF({condition}, {rule_name!r}, NULL)"
        for rule_name, condition in VALIDATION_RULES.items()
    )
    return (
        lookup_join(schedule, duplicates, DUPLICATE_KEYS, "left", key_counts=duplicates)
        .withColumn("true_weekday", day_name("start_time_local"))
        .selectExpr(
            "session_id", f"explode(array({violations_sql})) AS problem", "branch_id"
        )
        .filter("problem IS NOT NULL")
    )
