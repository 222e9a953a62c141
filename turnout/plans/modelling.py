"""Modelling pipeline: clean the raw schedule, fit the model and build the report."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.model.bootstrap import bootstrap_weights
from turnout.model.design import ADJUSTED_MODEL, BASE_MODEL, ModelSpec
from turnout.model.fit import PoissonFit, fit_poisson, fit_totals
from turnout.model.totals import block_totals, require_every_level, resampled_totals
from turnout.operators.bias import (
    assign_adjustment_group,
    class_bias_profile,
    refit_decision,
)
from turnout.operators.cleaning import (
    SCORABLE,
    ControlTables,
    prepare_sessions,
    scan_schedule_window,
)
from turnout.operators.outliers import drop_removed_classes, vote_removal
from turnout.operators.reports import report_class_detail, union_reports
from turnout.scale.concurrency import run_concurrently
from turnout.scale.workspace import checkpoint, materialize_as_parquet
from turnout.schemas import REPORT, SINGLE_FIT_REPORT
from turnout.settings import BiasRule, Resampling, RunSettings, RunWindow

log = logging.getLogger(__name__)

MAX_LOGGED_NAMES = 25


@dataclass(frozen=True)
class ModelInput:
    """The materialized ``sessions`` to model and the class names ``removed`` by the outlier vote."""

    sessions: DataFrame
    removed: DataFrame

    def describe(self) -> dict[str, int]:
        """Log and return the counts of modelled sessions and removed classes."""
        counts = {
            "modelled_sessions": self.sessions.count(),
            "removed_classes": self.removed.count(),
        }
        names = [
            row.class_name
            for row in self.removed.orderBy(F.desc("sessions"), "class_name").take(
                MAX_LOGGED_NAMES
            )
        ]
        log.info(
            "%d sessions to model; %d rare classes removed, the most often held being %s",
            *counts.values(),
            names
        )
        return counts


def materialize_prepared_sessions(
    schedule: DataFrame, controls: ControlTables, settings: RunSettings
) -> DataFrame:
    """Clean and materialize the sessions, so that the wide schedule is scanned and pattern-matched only once."""
    return materialize_as_parquet(
        prepare_sessions(schedule, controls, settings), "prepared"
    )


def prepare_windows(
    schedule: DataFrame,
    controls: ControlTables,
    settings: RunSettings,
    windows: Sequence[RunWindow],
) -> list[DataFrame]:
    """Return each window's materialized, cleaned sessions. Cleaning is row-wise, so overlaps can share one pass."""
    start = min(window.start for window in windows)
    last_window = max(windows, key=lambda window: window.end)
    covering_window = replace(
        last_window, weeks=math.ceil((last_window.end - start) / timedelta(weeks=1))
    )
    if covering_window.weeks >= sum(window.weeks for window in windows):
        return [
            materialize_prepared_sessions(
                schedule, controls, replace(settings, window=window)
            )
            for window in windows
        ]
    time_columns = ("start_time_local", "end_time_local")
    prepared = materialize_as_parquet(
        prepare_sessions(
            schedule, controls, replace(settings, window=covering_window), time_columns
        ),
        "prepared",
    )
    return [
        scan_schedule_window(prepared, window).drop(*time_columns) for window in windows
    ]


def removed_classes(prepared: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the class names removed by the outlier vote, with their session and vote counts."""
    return checkpoint(
        vote_removal(prepared, settings.vote)
        .filter("removed")
        .select("class_name", "sessions", "votes")
    )


def select_model_input(
    schedule: DataFrame,
    controls: ControlTables,
    settings: RunSettings,
    prepared: DataFrame | None = None,
) -> ModelInput:
    """Clean the schedule, unless materialized ``prepared`` sessions are given, and remove outlier classes."""
    if prepared is None:
        prepared = materialize_prepared_sessions(schedule, controls, settings)
    return prune_sessions(prepared, settings)


def prune_sessions(prepared: DataFrame, settings: RunSettings) -> ModelInput:
    """Run the outlier vote once on all cleaned sessions, then drop removed classes and unscorable sessions."""
    removed = removed_classes(prepared, settings)
    return ModelInput(
        materialize_as_parquet(
            drop_removed_classes(prepared.filter(SCORABLE), removed), "modelled"
        ),
        removed,
    )


def fit_model(
    sessions: DataFrame, resampling: Resampling | None, spec: ModelSpec = BASE_MODEL
) -> PoissonFit:
    """Fit one model per bootstrap replicate, or a single model if ``resampling`` is None."""
    if resampling is None:
        return fit_poisson(sessions, spec)
    projected = sessions.selectExpr("session_id", "head_count", *spec.keys)
    weighted = bootstrap_weights(
        projected, resampling, spec.keys, tally=block_totals(projected, spec)
    )
    totals = resampled_totals(weighted, spec)
    tasks = [
        lambda: require_every_level(totals, spec),
        lambda: fit_totals(totals, spec, resampling.replicates),
    ]
    _, fit = run_concurrently(sessions.sparkSession, tasks)
    return fit


def compute_bias_profile(
    sessions: DataFrame, fit: PoissonFit, rule: BiasRule
) -> DataFrame:
    """Compute and checkpoint a fit's bias profile. Of the three reports, only the detail report is needed."""
    return checkpoint(class_bias_profile(report_class_detail(sessions, fit), rule))


def refit_with_adjustment(
    sessions: DataFrame, profile: DataFrame, resampling: Resampling | None
) -> tuple[DataFrame, PoissonFit]:
    """Label sessions by class bias and refit with that factor, using a new resampling seed."""
    labelled = materialize_as_parquet(
        assign_adjustment_group(sessions, profile), "labelled"
    )
    refit_resampling = resampling and replace(resampling, seed=resampling.seed + 1)
    return labelled, fit_model(labelled, refit_resampling, ADJUSTED_MODEL)


@dataclass(frozen=True)
class Analysis:
    """A run's final ``fit``, with the initial fit's bias ``profile`` and the resulting refit ``decision``."""

    settings: RunSettings
    sessions: DataFrame
    fit: PoissonFit
    profile: DataFrame
    decision: dict

    def report(self, week_keys: Sequence[str] | None = None) -> DataFrame:
        """Build the report for ``week_keys`` (default: all weeks). Residuals are computed only for those weeks."""
        sessions = (
            self.sessions
            if week_keys is None
            else filter_weeks(self.sessions, week_keys)
        )
        rows = union_reports(sessions, self.fit).withColumn(
            "refitted", F.lit(self.decision["refit"])
        )
        return rows.selectExpr(
            *(REPORT if self.settings.resampling else SINGLE_FIT_REPORT).names
        )


def filter_weeks(rows: DataFrame, week_keys: Sequence[str]) -> DataFrame:
    """Filter sessions or report rows to the given weeks."""
    return rows.filter(F.col("week_key").isin(*week_keys))


def analyse(sessions: DataFrame, settings: RunSettings) -> Analysis:
    """Fit the model and refit once if enough classes are biased. The refit is not checked for bias."""
    fit = fit_model(sessions, settings.resampling)
    profile = compute_bias_profile(sessions, fit, settings.bias)
    decision = refit_decision(profile, settings.bias).collect()[0].asDict()
    log.info("refit decision: %s", decision)
    if decision["refit"]:
        sessions, fit = refit_with_adjustment(sessions, profile, settings.resampling)
    return Analysis(settings, sessions, fit, profile, decision)


def attendance_report(
    schedule: DataFrame, controls: ControlTables, settings: RunSettings
) -> DataFrame:
    """Return the full report as a DataFrame without publishing it."""
    return analyse(
        select_model_input(schedule, controls, settings).sessions, settings
    ).report()
