"""Class and attendance volume queries over the full history."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import volume
from turnout.queries.folder import read


def weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly class counts and attendance at the chain, branch, instructor and class grains."""
    return volume.weekly_volume(read(spark, folder, "class_sessions"))


def late_update_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the branch weeks changed by late-arriving updates, which a one-week refresh would leave stale."""
    return volume.late_update_impact(
        read(spark, folder, "class_sessions"), read(spark, folder, "session_updates")
    )


def instructors_per_class_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of instructors and branches for each class."""
    return volume.instructors_per_class_approx(read(spark, folder, "class_sessions"))
