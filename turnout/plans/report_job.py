"""Publishing jobs: full rebuild, weekly refresh, and backfill of missed or stale weeks.

A job writes under its output folder::

    report/            the published report
    runs/<run date>/   the classes that the run removed or flagged; its settings, counts and refit
                       decision are stored in that table's commit metadata

If a documents folder is configured, the published weeks are also exported there as JSON for downstream consumers.
"""

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from enum import StrEnum
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from turnout import schemas
from turnout.errors import NoSessionsError
from turnout.model.fit import fit_poisson
from turnout.model.forecast import save_model
from turnout.operators.cleaning import ControlTables
from turnout.operators.keyword_rules import scan_cleaning_rules
from turnout.plans.modelling import (
    Analysis,
    ModelInput,
    analyse,
    prepare_windows,
    select_model_input,
)
from turnout.scale.concurrency import run_concurrently
from turnout.settings import RunSettings, WeekMode
from turnout.sources.holidays import us_federal_holidays
from turnout.sources.inputs import Source
from turnout.sources.report_store import ReportStore
from turnout.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

FINDINGS_SCHEMA = schemas.build_schema(
    finding=schemas.STRING, subject=schemas.STRING, detail=schemas.STRING
)


class PublishMode(StrEnum):
    """Whether a run overwrites the full report or only the week of its run date."""

    FULL = "full"
    WEEK = "week"


@dataclass(frozen=True)
class Locations:
    """Input and output paths of a job. US federal holidays are used if ``holidays`` is not set.

    ``documents`` is the folder that the published report is exported to for downstream consumers.
    """

    schedule: str
    catalog: str
    rules: str
    output: str
    holidays: str | None = None
    source: Source = field(default_factory=Source)
    documents: str | None = None

    def controls(self, spark: SparkSession) -> ControlTables:
        if self.holidays is None:
            holidays = us_federal_holidays(spark)
        else:
            holidays = self.source.read(spark, self.holidays, schemas.HOLIDAYS)
        return ControlTables(
            catalog=self.source.read(spark, self.catalog, schemas.CATALOG),
            rules=self.source.read(spark, self.rules, schemas.CLEANING_RULES),
            holidays=holidays,
        )

    def report_store(self, spark: SparkSession, settings: RunSettings) -> ReportStore:
        schema = schemas.REPORT if settings.resampling else schemas.SINGLE_FIT_REPORT
        return ReportStore(spark, f"{self.output}/report", schema, self.documents)

    def run_record(self, spark: SparkSession, run_date: str) -> SnapshotTable:
        return SnapshotTable(spark, f"{self.output}/runs/{run_date}", FINDINGS_SCHEMA)


def run_report(
    spark: SparkSession,
    locations: Locations,
    settings: RunSettings,
    mode: PublishMode = PublishMode.FULL,
) -> DataFrame:
    """Model the full window, publish all weeks or a single week, and return the updated report.

    The report is updated in a single commit at the end, so an interrupted run is safe to retry.
    """
    week_key = (
        settings.window.replaceable_week(settings.week_mode)
        if PublishMode(mode) == PublishMode.WEEK
        else None
    )
    analysis = _analyse_and_record(spark, locations, settings)
    store = locations.report_store(spark, settings)
    if week_key is None:
        store.write_report_full(analysis.report())
    else:
        store.write_report_weeks(
            analysis.report([week_key]), [week_key], settings.window.run_date
        )
    return store.deliver()


def catch_up(
    spark: SparkSession,
    locations: Locations,
    settings: RunSettings,
    run_dates: Iterable[str],
    at_once: int = 3,
) -> DataFrame:
    """Backfill the week of each run date from that date's own window, and return the report.

    All dates are validated up front. Windows are cleaned in batches of up to ``at_once`` and modelled
    concurrently, and their weeks are published sequentially in date order. A date is skipped if it, or a later
    date in the same week, is already published, so a restart resumes with the remaining weeks.
    """
    windows = [
        replace(settings.window, run_date=run_date)
        for run_date in sorted(set(run_dates))
    ]
    latest_window_by_week = {
        window.replaceable_week(settings.week_mode): window for window in windows
    }
    store = locations.report_store(spark, settings)
    published_run_dates = store.run_date_by_week()
    pending = [
        (week, window)
        for week, window in latest_window_by_week.items()
        if window.run_date > published_run_dates.get(week, "")
    ]
    log.info(
        "%d of %d weeks are still to be published",
        len(pending),
        len(latest_window_by_week),
    )

    for batch in batched(pending, at_once):
        schedule = locations.source.read_schedule(spark, locations.schedule)
        prepared_dfs = prepare_windows(
            schedule,
            locations.controls(spark),
            settings,
            [window for _, window in batch],
        )
        tasks = [
            partial(
                _analyse_and_record,
                spark,
                locations,
                replace(settings, window=window),
                prepared,
            )
            for (_, window), prepared in zip(batch, prepared_dfs, strict=True)
        ]
        for (week_key, window), analysis in zip(
            batch, run_concurrently(spark, tasks), strict=True
        ):
            store.write_report_weeks(
                analysis.report([week_key]), [week_key], window.run_date
            )
    return store.deliver()


def refresh_weeks(
    spark: SparkSession,
    locations: Locations,
    settings: RunSettings,
    week_keys: Iterable[str],
) -> DataFrame:
    """Model the window once and overwrite the ``week_keys`` that it fully covers in a single commit.

    This republishes weeks made stale by late-arriving updates and leaves all other weeks unchanged. A calendar
    week key can map to days at both ends of a year; it is skipped if the report already contains the other end.
    """
    requested = set(week_keys)
    covered = set(settings.window.whole_weeks(settings.week_mode))
    if requested - covered:
        log.warning(
            "the weeks %s lie outside the window and stay as they are",
            sorted(requested - covered),
        )
    store = locations.report_store(spark, settings)
    if colliding := {
        week_key
        for week_key in requested & covered
        if _has_week_key_collision(store, week_key, settings)
    }:
        log.warning(
            "the weeks %s also name published days a year away and stay as they are",
            sorted(colliding),
        )
    if stale_weeks := sorted(requested & covered - colliding):
        analysis = _analyse_and_record(spark, locations, settings)
        store.write_report_weeks(
            analysis.report(stale_weeks), stale_weeks, settings.window.run_date
        )
    return store.deliver()


def _has_week_key_collision(
    store: ReportStore, week_key: str, settings: RunSettings
) -> bool:
    """Infer a key collision from adjacent published weeks and the run date, as report rows have no source dates."""
    window = settings.window
    week_mode = WeekMode(settings.week_mode)
    other_days = window.days_elsewhere(week_key, week_mode)
    adjacent_weeks = {
        week_mode.key_of(day + timedelta(weeks=offset))
        for day in other_days
        for offset in (-1, 1)
    }
    run_date_matches = store.run_date_by_week().get(week_key) in {
        f"{day:%Y%m%d}" for day in other_days
    }
    return run_date_matches or not adjacent_weeks.isdisjoint(
        store.table.snapshot().parts
    )


def publish_model(
    spark: SparkSession, locations: Locations, settings: RunSettings
) -> None:
    """Fit a single model on the window and save it to the output path, for scoring sessions between runs."""
    model_input, _ = _build_validated_input(
        spark, locations, locations.controls(spark), settings
    )
    save_model(fit_poisson(model_input.sessions), locations.output)


def _build_validated_input(
    spark: SparkSession,
    locations: Locations,
    controls: ControlTables,
    settings: RunSettings,
    prepared: DataFrame | None = None,
) -> tuple[ModelInput, dict[str, int]]:
    schedule = locations.source.read_schedule(spark, locations.schedule)
    model_input = select_model_input(schedule, controls, settings, prepared)
    counts = model_input.describe()
    if counts["modelled_sessions"] == 0:
        raise NoSessionsError(
            f"no session between {settings.window.start} and {settings.window.end} can be modelled"
        )
    return model_input, counts


def _analyse_and_record(
    spark: SparkSession,
    locations: Locations,
    settings: RunSettings,
    prepared: DataFrame | None = None,
) -> Analysis:
    controls = locations.controls(spark)
    model_input, counts = _build_validated_input(
        spark, locations, controls, settings, prepared
    )
    analysis = analyse(model_input.sessions, settings)
    metadata = {
        "settings": asdict(settings),
        **counts,
        "refit_decision": analysis.decision,
    }
    locations.run_record(spark, settings.window.run_date).replace(
        _build_findings(controls, model_input, analysis), metadata
    )
    return analysis


def _build_findings(
    controls: ControlTables, model_input: ModelInput, analysis: Analysis
) -> DataFrame:
    """Return a run's ignored rules, removed classes and flagged classes, each with its details as JSON."""

    def to_findings(
        df: DataFrame, finding_expr: str, subject_column: str, detail_columns: str
    ) -> DataFrame:
        return df.selectExpr(
            finding_expr, subject_column, f"to_json(struct({detail_columns}))"
        ).toDF(*FINDINGS_SCHEMA.names)

    ignored_rules = scan_cleaning_rules(controls.rules).filter("status != 'ok'")
    flagged_classes = analysis.profile.filter("bias IS NOT NULL")
    return (
        to_findings(
            ignored_rules, "'ignored_rule'", "rule_id", "status, category, rule_key"
        )
        .union(
            to_findings(
                model_input.removed, "'removed_class'", "class_name", "sessions, votes"
            )
        )
        .union(
            to_findings(
                flagged_classes,
                "concat(bias, '_class')",
                "class_name",
                "positive_ratio, detail_rows, instructors",
            )
        )
    )
