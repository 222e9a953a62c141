"""Queries that assess the statistical reliability of a run's ratings."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import credibility, reliability
from turnout.operators.diagnostics import score_without_typos
from turnout.queries.folder import DEFAULT_RUN_SETTINGS, modelled
from turnout.settings import RunSettings


def rating_reliability(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Measure split-half reliability of class and instructor ratings by fitting odd and even weeks separately."""
    return reliability.rating_reliability(
        reliability.split_half_ratings(modelled(spark, folder, settings))
    )


def instructor_comparison_groups(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Group instructors connected by shared room-time cells and measure how much each contributes to their own baseline."""
    return reliability.instructor_comparison_groups(modelled(spark, folder, settings))


def credible_ratings(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Shrink class and instructor lifts towards the chain-wide lift, with more shrinkage for smaller samples."""
    return credibility.credible_ratings(
        score_without_typos(modelled(spark, folder, settings))
    )
