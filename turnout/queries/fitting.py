"""Queries that fit the attendance model without bootstrap resampling."""

import logging

from pyspark.sql import DataFrame, SparkSession

from turnout.model import branches, comparison, factors, fit, forecast
from turnout.model.class_effects import fit_class_effects
from turnout.model.design import BASE_MODEL
from turnout.model.inference import ESTIMATES, coefficients
from turnout.operators import diagnostics, performance
from turnout.operators.cleaning import substitute_sessions, upcoming_sessions
from turnout.operators.features import add_calendar_keys, add_time_slots
from turnout.operators.outliers import drop_removed_classes
from turnout.queries.folder import DEFAULT_RUN_SETTINGS, DataFolder, modelled, read
from turnout.scale.workspace import checkpoint, make_unique_path
from turnout.settings import RunSettings
from turnout.sources.snapshots import publish

log = logging.getLogger(__name__)


def encode_factors(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Encode each modelled session's month, room, time and cell as level indices, with 0 as the reference level."""
    encoded_df = factors.encode_factors(modelled(spark, folder, settings))
    return encoded_df.select(
        "session_id", "month_code", "room_code", "time_code", "cell_code"
    )


def rare_factor_levels(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the probability that each room, month and time group is missing from a bootstrap sample."""
    return factors.rare_factor_levels(
        modelled(spark, folder, settings), BASE_MODEL.keys
    )


def expected_attendance(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the expected head count and residual for each modelled session."""
    sessions_df = modelled(spark, folder, settings)
    scored_df = fit.select_replicate(sessions_df, fit.fit_poisson(sessions_df))
    return scored_df.select("session_id", "head_count", "expected", "residual")


def fit_poisson(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Save and return the coefficients of all months and cells, with standard errors and p-values."""
    coefficients_df = coefficients(fit.fit_poisson(modelled(spark, folder, settings)))
    return publish(
        coefficients_df.select("term_kind", "term", "sessions", *ESTIMATES),
        make_unique_path(spark, "coefficients"),
    )


def compare_models(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Compare goodness of fit across nested models that add month, room, time and the room-time interaction."""
    return comparison.compare_models(modelled(spark, folder, settings))


def fit_poisson_by_branch(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Every branch's own month effects. Estimates that did not converge are also written as a table, with a warning."""
    effects_df = checkpoint(
        branches.fit_poisson_by_branch(modelled(spark, folder, settings))
    )
    if not (unconverged_df := effects_df.filter("NOT converged")).isEmpty():
        path = make_unique_path(spark, "unconverged")
        log.warning(
            "%d month effects did not converge; they are listed in %s",
            publish(unconverged_df, path).count(),
            path,
        )
    return effects_df.drop("converged")


def class_slot_performance(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Compare observed and expected attendance per class and time slot to inform scheduling."""
    sessions_df = modelled(spark, folder, settings)
    return performance.class_slot_performance(sessions_df, fit.fit_poisson(sessions_df))


def class_adjusted_instructor_lift(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Compute each instructor's lift (observed / expected attendance), controlling for class popularity.

    The result is written to a table whose metadata records the largest gap between observed and fitted totals.
    """
    sessions_df = modelled(spark, folder, settings)
    model = fit_class_effects(sessions_df)
    metadata = {"largest_gap": model.largest_gap, "passes": model.passes}
    return publish(
        performance.instructor_lift(model.score(sessions_df)),
        make_unique_path(spark, "lift"),
        metadata,
    )


def holdout_week_accuracy(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Evaluate prediction accuracy per branch, using the week of the run date as the holdout set."""
    week_key = settings.window.week_key(settings.week_mode)
    return forecast.holdout_week_accuracy(modelled(spark, folder, settings), week_key)


def forecast_upcoming_sessions(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Fit, save and reload the model, then predict attendance for every active session after the run date."""
    model_path = make_unique_path(spark, "model")
    forecast.save_model(fit.fit_poisson(modelled(spark, folder, settings)), model_path)
    upcoming_df = upcoming_sessions(
        read(spark, folder, "class_sessions"), settings.window
    )
    predictions_df = forecast.predict(
        add_time_slots(add_calendar_keys(upcoming_df)),
        forecast.load_model(spark, model_path),
    )
    return predictions_df.select("session_id", "basis", "expected")


def stand_in_attendance(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Score substitute-taught sessions, which the report excludes, and return the lift per absent instructor."""
    data_folder = DataFolder(spark, folder)
    model_input = data_folder.model_input(settings)
    model_df = checkpoint(forecast.model_table(fit.fit_poisson(model_input.sessions)))
    substitute_df = drop_removed_classes(
        substitute_sessions(data_folder.schedule(), data_folder.controls(), settings),
        model_input.removed,
    )
    return performance.instructor_lift(
        forecast.predict(checkpoint(substitute_df), model_df), instructor="stood_in_for"
    )


def branch_dispersion(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Estimate overdispersion per branch, which indicates how much the p-values overstate significance."""
    sessions_df = modelled(spark, folder, settings)
    return diagnostics.branch_dispersion(
        fit.select_replicate(sessions_df, fit.fit_poisson(sessions_df))
    )


def suspect_head_counts(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Find likely data entry errors in the modelled head counts so they can be corrected before publishing a report."""
    sessions_df = modelled(spark, folder, settings)
    return diagnostics.suspect_head_counts(
        fit.select_replicate(sessions_df, fit.fit_poisson(sessions_df))
    )
