"""Queries for the bootstrapped model and its reports. Given the same seed, they all use the same samples."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from turnout.model import bootstrap, fit, inference
from turnout.model.design import BASE_MODEL
from turnout.operators import performance, reports
from turnout.plans.modelling import fit_model, select_model_input
from turnout.queries.folder import DEFAULT_RUN_SETTINGS, DataFolder, modelled
from turnout.scale.workspace import make_unique_path
from turnout.schemas import REPORT
from turnout.settings import RunSettings
from turnout.sources.schedule import merge_bookings
from turnout.sources.snapshots import publish


def _fit_resampled_model(
    spark: SparkSession, folder: str, settings: RunSettings
) -> tuple[DataFrame, fit.PoissonFit]:
    sessions_df = modelled(spark, folder, settings)
    return sessions_df, fit_model(sessions_df, settings.resampling)


def bootstrap_weights(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the number of times each modelled session is sampled in each bootstrap replicate."""
    return _weights_by_iteration(modelled(spark, folder, settings), settings)


def bootstrap_weights_many_rare_rooms(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return bootstrap weights including sessions at pop-up venues, most of which are rooms used only once or twice.

    Full-size bootstrap samples have no retry limit, regardless of how many factor levels are rare.
    """
    if settings.resampling.fraction == 1:
        settings = replace(
            settings, resampling=replace(settings.resampling, max_tries=None)
        )
    data_folder = DataFolder(spark, folder)
    schedule_df = merge_bookings(
        data_folder.schedule(), data_folder.read("popup_sessions")
    )
    return _weights_by_iteration(
        select_model_input(schedule_df, data_folder.controls(), settings).sessions,
        settings,
    )


def _weights_by_iteration(sessions_df: DataFrame, settings: RunSettings) -> DataFrame:
    weighted_df = bootstrap.bootstrap_weights(
        sessions_df.select("session_id", *BASE_MODEL.keys), settings.resampling
    )
    exploded_df = weighted_df.selectExpr(
        "session_id", "posexplode(weights) AS (iteration, weight)"
    )
    return exploded_df.select("iteration", "session_id", "weight")


def fit_poisson_replicates(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Save and return the coefficients of all bootstrap replicates as one table."""
    _, model = _fit_resampled_model(spark, folder, settings)
    coefficients_df = inference.coefficients(model).select(
        "iteration", "term_kind", "term", "drawn", "coefficient", "p_value"
    )
    return publish(coefficients_df, make_unique_path(spark, "coefficients"))


def coefficient_summary(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Average each term's coefficient and p-value across bootstrap replicates."""
    _, model = _fit_resampled_model(spark, folder, settings)
    return inference.coefficient_summary(inference.coefficients(model))


def score_residuals(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the expected head count and residual for each modelled session and bootstrap replicate."""
    scored_df = fit.score_residuals(*_fit_resampled_model(spark, folder, settings))
    return scored_df.select(
        "iteration", "session_id", "head_count", "expected", "residual"
    )


def select_replicate(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    iteration: int = 0,
) -> DataFrame:
    """Return one bootstrap replicate's residuals with session attributes. Later replicates are not sampled."""
    truncated_settings = replace(
        settings, resampling=replace(settings.resampling, replicates=iteration + 1)
    )
    return fit.select_replicate(
        *_fit_resampled_model(spark, folder, truncated_settings), iteration
    ).selectExpr(
        "session_id",
        "branch_id",
        "report_month",
        "week_key",
        "slot",
        "weekday_group",
        "classroom",
        "class_name",
        "class_type",
        "instructor",
        "head_count",
        "residual",
    )


def report_class_detail(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Report observed versus expected attendance per branch, week, slot, class and instructor."""
    return reports.report_class_detail(*_fit_resampled_model(spark, folder, settings))


def report_instructor(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Report observed versus expected attendance per branch, week and instructor."""
    return reports.report_instructor(*_fit_resampled_model(spark, folder, settings))


def report_class(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Report observed versus expected attendance per branch, week and class."""
    return reports.report_class(*_fit_resampled_model(spark, folder, settings))


def report_overall(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Report chain-wide observed versus expected attendance per week."""
    return reports.report_overall(*_fit_resampled_model(spark, folder, settings))


def report_overall_approx(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Approximate the chain-wide weekly residual quantiles in a single pass."""
    return performance.report_overall_approx(
        *_fit_resampled_model(spark, folder, settings)
    )


def bootstrap_reports(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Union the base model's detail, instructor and class reports into one table."""
    return reports.union_reports(
        *_fit_resampled_model(spark, folder, settings)
    ).selectExpr(*REPORT.names)


def instructor_scorecard(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return one summary row per instructor, with a performance verdict for the full run window."""
    return reports.instructor_scorecard(
        *_fit_resampled_model(spark, folder, settings), settings.bias.noise
    )
