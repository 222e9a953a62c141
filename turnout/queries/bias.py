"""Queries for class bias in the published report, and the refit that removes it from instructor ratings."""

from pyspark.sql import DataFrame, SparkSession

from turnout.model.fit import fit_poisson, select_replicate
from turnout.operators import bias
from turnout.operators.history import filter_report_type
from turnout.operators.reports import DETAIL, union_reports
from turnout.plans import modelling
from turnout.queries.folder import DEFAULT_RUN_SETTINGS, modelled, read
from turnout.schemas import REPORT
from turnout.settings import BiasRule, RunSettings


def class_bias_profile(
    spark: SparkSession, folder: str, rule: BiasRule = DEFAULT_RUN_SETTINGS.bias
) -> DataFrame:
    """Return the residual bias profile of each class in the stored report."""
    return bias.class_bias_profile(
        filter_report_type(read(spark, folder, "stored_report"), DETAIL), rule
    )


def refit_decision(
    spark: SparkSession, folder: str, rule: BiasRule = DEFAULT_RUN_SETTINGS.bias
) -> DataFrame:
    """Determine whether the stored report has enough biased classes to require a refit."""
    return bias.refit_decision(class_bias_profile(spark, folder, rule), rule)


def adjusted_attendance(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return each modelled session's expected head count, with the stored report's class bias as a factor."""
    profile = class_bias_profile(spark, folder, settings.bias)
    sessions, fit = modelling.refit_with_adjustment(
        modelled(spark, folder, settings), profile, resampling=None
    )
    return select_replicate(sessions, fit).select(
        "session_id", "adjustment", "head_count", "expected", "residual"
    )


def refit_with_adjustment(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build all three reports from new resamples, with the stored report's class bias as a factor."""
    profile = class_bias_profile(spark, folder, settings.bias)
    sessions, fit = modelling.refit_with_adjustment(
        modelled(spark, folder, settings), profile, settings.resampling
    )
    return union_reports(sessions, fit).selectExpr(*REPORT.names)


def refit_bias_change(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Compare each class's bias before and after the adjustment, without resampling."""
    sessions = modelled(spark, folder, settings)
    before = modelling.compute_bias_profile(
        sessions, fit_poisson(sessions), settings.bias
    )
    after = modelling.compute_bias_profile(
        *modelling.refit_with_adjustment(sessions, before, resampling=None),
        settings.bias
    )
    return bias.bias_change(before, after)
