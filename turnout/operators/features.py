"""Calendar and time-slot features of a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions import dates, timeslots
from turnout.settings import WeekMode

START = "start_time_local"


def add_calendar_keys(
    sessions: DataFrame, week_mode: WeekMode = WeekMode.CALENDAR
) -> DataFrame:
    """Add ``date_key``, ``model_month``, ``week_key`` and ``report_month``, derived from the start time."""
    return sessions.withColumns(
        {
            "date_key": dates.date_key(START),
            "model_month": dates.month_key(START),
            "week_key": dates.week_key(START, week_mode),
            "report_month": dates.report_month(START, week_mode),
        }
    )


def add_time_slots(sessions: DataFrame) -> DataFrame:
    """Add ``hour_group``, ``weekday_group`` and ``slot`` from the stored hour and day name, plus the ``room`` key."""
    return sessions.withColumns(
        {
            "hour_group": timeslots.hour_group("start_hour"),
            "weekday_group": timeslots.weekday_group("weekday_name"),
            "slot": timeslots.slot("start_hour", "weekday_name"),
            "room": timeslots.room_key("branch_id", "classroom"),
        }
    )


def add_business_day(sessions: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_business_day``: true for Monday to Friday except holidays, and null if the start time is null.

    The distinct holiday dates are bounded by the calendar, so they are broadcast.
    """
    holiday_dates = F.broadcast(
        holidays.selectExpr("holiday_date AS _holiday").distinct()
    )
    return (
        sessions.join(
            holiday_dates, F.expr(f"CAST({START} AS DATE) = _holiday"), "left"
        )
        .withColumn(
            "is_business_day", F.expr(f"weekday({START}) < 5 AND _holiday IS NULL")
        )
        .drop("_holiday")
    )


def add_weekday_label(sessions: DataFrame) -> DataFrame:
    """Add ``weekday_label``, which sorts from Monday to Sunday."""
    return sessions.withColumn("weekday_label", timeslots.weekday_label("weekday_name"))


def parse_date_column(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse manually entered month-day-year text in ``input_col`` into ``output_col``; null if no date is found."""
    return df.withColumn(output_col, dates.parse_month_day_year(input_col))


def week_key_conflicts(sessions: DataFrame) -> DataFrame:
    """Return the dates whose report week or month would change under ISO week keys, with their session counts."""
    daily_counts = (
        sessions.filter(f"{START} IS NOT NULL")
        .groupBy(F.expr(f"CAST({START} AS DATE) AS held_on"))
        .count()
    )
    return daily_counts.select(
        dates.date_key("held_on").alias("date_key"),
        dates.week_key("held_on").alias("week_key"),
        dates.report_month("held_on").alias("report_month"),
        dates.week_key("held_on", WeekMode.ISO).alias("iso_week_key"),
        dates.report_month("held_on", WeekMode.ISO).alias("iso_report_month"),
        F.expr("count AS sessions"),
    ).filter("week_key != iso_week_key OR report_month != iso_report_month")
