"""Calendar, time-slot and numeric features of every session."""

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.dates import minutes_between
from turnout.model import factors
from turnout.operators import features
from turnout.operators.cleaning import CLOSED_DAY_ZERO
from turnout.queries.folder import read


def add_calendar_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's date key, model month, report week and report month."""
    sessions = features.add_calendar_keys(read(spark, folder, "class_sessions"))
    return sessions.select(
        "session_id", "date_key", "model_month", "week_key", "report_month"
    )


def week_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates whose report week or month would change under ISO week keys."""
    return features.week_key_conflicts(read(spark, folder, "class_sessions"))


def add_business_day(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each session fell on a business day and whether its zero head count is due to a closure."""
    flagged = features.add_business_day(
        read(spark, folder, "class_sessions"), read(spark, folder, "holiday_calendar")
    )
    return flagged.selectExpr(
        "session_id", "is_business_day", f"{CLOSED_DAY_ZERO} AS closed_day_zero"
    )


def add_time_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's hour group, weekday group, report slot and room."""
    sessions = features.add_time_slots(read(spark, folder, "class_sessions"))
    return sessions.select("session_id", "hour_group", "weekday_group", "slot", "room")


def add_weekday_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's weekday with a label that sorts in day-of-week order."""
    labelled = features.add_weekday_label(read(spark, folder, "class_sessions"))
    return labelled.select("session_id", "weekday_name", "weekday_label")


def parse_date_column(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each session's free-text ``entered_on`` value as a date, where valid."""
    parsed = features.parse_date_column(
        read(spark, folder, "class_sessions"), "entered_on", "entered_date"
    )
    return parsed.select("session_id", "entered_on", "entered_date")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's start hour, head count and duration, imputing missing values with the column median."""
    duration = minutes_between("start_time_local", "end_time_local").alias(
        "duration_minutes"
    )
    numeric_features = read(spark, folder, "class_sessions").select(
        "session_id", "start_hour", "head_count", duration
    )
    return factors.impute_median(
        numeric_features, ["start_hour", "head_count", "duration_minutes"]
    )
