"""Filter the schedule to the sessions that are eligible for rating."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.numbers import is_finite
from turnout.operators.features import (
    add_business_day,
    add_calendar_keys,
    add_time_slots,
)
from turnout.operators.keyword_rules import add_matched_rules, apply_keyword_rules
from turnout.scale.joins import lookup_join
from turnout.scale.workspace import checkpoint
from turnout.schemas import PREPARED
from turnout.settings import RunSettings, RunWindow, WeekMode

LIVE = "canceled IS NOT TRUE AND deleted IS NOT TRUE AND sub_for IS NULL"
CLOSED_DAY_ZERO = "is_business_day <=> false AND head_count <=> 0D"
SCORABLE = "room IS NOT NULL AND head_count >= 0"


@dataclass(frozen=True)
class ControlTables:
    """User-maintained tables that configure cleaning."""

    catalog: DataFrame
    rules: DataFrame
    holidays: DataFrame


def _window_predicate(window: RunWindow) -> str:
    return f"start_time_local > TIMESTAMP_NTZ '{window.start}' AND end_time_local < TIMESTAMP_NTZ '{window.end}'"


def scan_schedule_window(schedule: DataFrame, window: RunWindow) -> DataFrame:
    """Return sessions that start and end strictly inside the window."""
    return schedule.filter(_window_predicate(window))


def filter_live_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions that were canceled, deleted or taught by a substitute. Null flags count as false."""
    return sessions.filter(LIVE)


def upcoming_sessions(schedule: DataFrame, window: RunWindow) -> DataFrame:
    """Return live sessions that start after the window."""
    return filter_live_sessions(schedule).filter(
        f"start_time_local > TIMESTAMP_NTZ '{window.end}'"
    )


def drop_missing_headcount(sessions: DataFrame) -> DataFrame:
    """Keep only sessions with a finite head count."""
    return sessions.filter(is_finite("head_count"))


def counted_sessions(schedule: DataFrame) -> DataFrame:
    """Return live sessions with a finite head count, regardless of date."""
    return drop_missing_headcount(filter_live_sessions(schedule))


def drop_closed_day_zeros(sessions: DataFrame) -> DataFrame:
    """Drop zero attendance on weekends and holidays, where it only means that the gym was closed."""
    return sessions.filter(f"NOT ({CLOSED_DAY_ZERO})")


def scan_excluded_classes(catalog: DataFrame) -> DataFrame:
    """Checkpoint and return the exact class names that at least one catalog entry excludes from rating."""
    return checkpoint(
        catalog.filter("NOT cal_performance AND class_name IS NOT NULL")
        .select("class_name")
        .distinct()
    )


def _flag_classes(
    sessions: DataFrame, classes: DataFrame, flag: str, name_counts: DataFrame | None
) -> DataFrame:
    flags = classes.selectExpr("class_name", f"true AS {flag}")
    return lookup_join(sessions, flags, ["class_name"], "left", key_counts=name_counts)


def mask_excluded_headcount(
    sessions: DataFrame, excluded: DataFrame, name_counts: DataFrame | None = None
) -> DataFrame:
    """Set the head count of excluded classes to null, so that they stay on the schedule but are not rated."""
    flagged = _flag_classes(sessions, excluded, "_excluded", name_counts)
    return flagged.withColumn(
        "head_count", F.expr("IF(_excluded, NULL, head_count)")
    ).drop("_excluded")


def clean_sessions(
    sessions: DataFrame,
    controls: ControlTables,
    week_mode: WeekMode = WeekMode.CALENDAR,
) -> DataFrame:
    """Apply all filters except the run window and add features. The steps are stateless, so streams are supported.

    The catalog join follows the keyword rules: the catalog may be too large to broadcast, and by then
    the long descriptions can be pruned before the shuffle.
    """
    name_counts = sessions.groupBy("class_name").count()
    return (
        sessions.transform(filter_live_sessions)
        .transform(add_business_day, controls.holidays)
        .transform(drop_closed_day_zeros)
        .transform(apply_keyword_rules, controls.rules)
        .transform(
            mask_excluded_headcount,
            scan_excluded_classes(controls.catalog),
            name_counts,
        )
        .transform(drop_missing_headcount)
        .transform(add_calendar_keys, week_mode)
        .transform(add_time_slots)
    )


def prepare_sessions(
    schedule: DataFrame,
    controls: ControlTables,
    settings: RunSettings,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return a run's cleaned sessions with calendar and time-slot features, passing through the ``carry`` columns."""
    in_window = scan_schedule_window(schedule, settings.window)
    return clean_sessions(in_window, controls, settings.week_mode).selectExpr(
        *PREPARED.names, *carry
    )


def substitute_sessions(
    schedule: DataFrame, controls: ControlTables, settings: RunSettings
) -> DataFrame:
    """Return a run's sessions excluded from the model only because a substitute taught them, with ``stood_in_for``."""
    substituted = scan_schedule_window(schedule, settings.window).filter(
        "sub_for IS NOT NULL"
    )
    sub_for_cleared = substituted.withColumnRenamed(
        "sub_for", "stood_in_for"
    ).selectExpr("*", "string(NULL) AS sub_for")
    return clean_sessions(sub_for_cleared, controls, settings.week_mode).filter(
        SCORABLE
    )


def excluded_class_impact(catalog: DataFrame, schedule: DataFrame) -> DataFrame:
    """For each excluded class name, count its sessions and the catalog entries that enable or disable rating."""
    excluded = (
        catalog.filter("class_name IS NOT NULL")
        .groupBy("class_name")
        .agg(
            F.expr("count_if(NOT cal_performance) AS false_entries"),
            F.expr("count_if(cal_performance) AS true_entries"),
        )
        .filter("false_entries > 0")
    )
    session_counts = schedule.groupBy("class_name").agg(F.expr("count(*) AS sessions"))
    return excluded.join(session_counts, "class_name", "left").fillna(0, ["sessions"])


def session_outcomes(
    schedule: DataFrame,
    controls: ControlTables,
    rare_classes: DataFrame,
    window: RunWindow,
) -> DataFrame:
    """Add ``outcome``: the first filter that excludes a session from the model, or ``modelled`` if none does."""
    is_candidate = f"({_window_predicate(window)}) IS TRUE AND {LIVE}"
    candidates = schedule.filter(is_candidate)
    name_counts = candidates.groupBy("class_name").count()
    classified = (
        candidates.transform(add_business_day, controls.holidays)
        .transform(add_time_slots)
        .transform(add_matched_rules, controls.rules)
        .transform(
            _flag_classes,
            scan_excluded_classes(controls.catalog),
            "excluded",
            name_counts,
        )
        .transform(_flag_classes, rare_classes, "removed", name_counts)
        .withColumn("counted", is_finite("head_count"))
        .selectExpr(
            *schedule.columns,
            f"""CASE WHEN {CLOSED_DAY_ZERO} THEN 'closed_day'
                     WHEN excluded THEN 'catalog'
                     WHEN NOT counted THEN 'head_count'
                     WHEN size(matched_rules) > 0 THEN 'keyword'
                     WHEN removed THEN 'rare_class'
                     WHEN NOT ({SCORABLE}) THEN 'unscorable'
                     ELSE 'modelled' END AS outcome""",
        )
    )
    # Most rows in a long history fail the window or live filter, so they skip regex matching and joins.
    rejected = schedule.filter(f"NOT ({is_candidate})").selectExpr(
        "*", f"IF({_window_predicate(window)}, 'live', 'window') AS outcome"
    )
    return classified.unionByName(rejected)


def cleaning_funnel(outcomes: DataFrame) -> DataFrame:
    """Count sessions per branch and outcome, with each outcome's share of the branch total."""
    counts = outcomes.groupBy("branch_id", "outcome").agg(
        F.expr("count(*) AS sessions")
    )
    return counts.selectExpr(
        "*", "sessions / sum(sessions) OVER (PARTITION BY branch_id) AS share"
    )
