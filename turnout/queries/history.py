"""Audits, rankings and trends from the stored report."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import history
from turnout.queries.folder import read


def audit_stored_report(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the stored report per branch and week for missing or duplicate data from interrupted or repeated runs."""
    return history.audit_stored_report(read(spark, folder, "stored_report"))


def instructor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank instructors within each branch by how much observed attendance exceeds expected attendance."""
    return history.instructor_ranking(read(spark, folder, "stored_report"))


def instructor_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the week-over-week trend in each instructor's score."""
    return history.instructor_weekly_trend(read(spark, folder, "stored_report"))


def weak_class_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find classes significantly below expected attendance at a branch for at least two consecutive weeks."""
    return history.weak_class_streaks(read(spark, folder, "stored_report"))
