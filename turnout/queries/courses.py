"""Weekly attendance trends for each course in a run's window. Always uses ISO week keys, which sort chronologically."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import courses
from turnout.operators.diagnostics import score_without_typos
from turnout.queries.folder import DEFAULT_RUN_SETTINGS, modelled
from turnout.settings import RunSettings, WeekMode


def _load_course_weeks(
    spark: SparkSession, folder: str, settings: RunSettings
) -> DataFrame:
    return courses.course_weeks(
        score_without_typos(
            modelled(spark, folder, replace(settings, week_mode=WeekMode.ISO))
        )
    )


def attendance_shifts(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the courses with a sustained shift in seasonally adjusted attendance, and the week of the change point."""
    return courses.attendance_shifts(_load_course_weeks(spark, folder, settings))


def instructor_handovers(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Compare observed with expected attendance before and after a course changed instructor."""
    return courses.instructor_handovers(_load_course_weeks(spark, folder, settings))
