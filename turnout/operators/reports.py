"""Reports that summarise a fit's residuals per branch and week, or over a whole reporting window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnout.model.fit import PoissonFit
from turnout.operators.summaries import summarise_residuals
from turnout.schemas import REPORT_MEASURES

BRANCH_WEEK = ("branch_id", "report_month", "week_key")

# Row types of the published report and their grouping keys.
DETAIL = "classDetail"
INSTRUCTOR = "instructor"
CLASS = "class"
REPORT_GRAINS = {
    DETAIL: (*BRANCH_WEEK, "slot", "class_name", "class_type", "instructor"),
    INSTRUCTOR: (*BRANCH_WEEK, "instructor"),
    CLASS: (*BRANCH_WEEK, "class_name"),
}


def _build_report(
    sessions: DataFrame, fit: PoissonFit, keys: Sequence[str]
) -> DataFrame:
    return summarise_residuals(sessions, fit, {"report": keys}).selectExpr(
        *keys, *REPORT_MEASURES.names
    )


def report_class_detail(sessions: DataFrame, fit: PoissonFit) -> DataFrame:
    """Summarise residuals by branch, week, time slot, class and instructor."""
    return _build_report(sessions, fit, REPORT_GRAINS[DETAIL])


def report_instructor(sessions: DataFrame, fit: PoissonFit) -> DataFrame:
    """Summarise residuals by branch, week and instructor."""
    return _build_report(sessions, fit, REPORT_GRAINS[INSTRUCTOR])


def report_class(sessions: DataFrame, fit: PoissonFit) -> DataFrame:
    """Summarise residuals by branch, week and class."""
    return _build_report(sessions, fit, REPORT_GRAINS[CLASS])


def report_overall(sessions: DataFrame, fit: PoissonFit) -> DataFrame:
    """Summarise residuals by week across the whole chain."""
    return _build_report(sessions, fit, ["week_key"])


def tag_report(summary: DataFrame) -> DataFrame:
    """Rename ``grain`` to ``report_type`` and add ``branch_name``, the branch ID cast to a string."""
    return summary.selectExpr(
        "*", "grain AS report_type", "CAST(branch_id AS STRING) AS branch_name"
    ).drop("grain")


def union_reports(sessions: DataFrame, fit: PoissonFit) -> DataFrame:
    """Build all three report types as one table in a single pass. Keys outside a row's grain are null."""
    return tag_report(summarise_residuals(sessions, fit, REPORT_GRAINS))


def instructor_scorecard(
    sessions: DataFrame, fit: PoissonFit, tolerance: float = 1e-6
) -> DataFrame:
    """Summarise residuals by branch and instructor over all weeks.

    ``verdict`` is ``above`` or ``below`` when the interval excludes zero, and ``unclear`` otherwise.
    """
    verdict_sql = f"CASE WHEN mar_p05 > {tolerance!r}D THEN 'above' WHEN mar_p95 < -{tolerance!r}D THEN 'below' ELSE 'unclear' END"
    return _build_report(sessions, fit, ["branch_id", "instructor"]).selectExpr(
        "*", f"{verdict_sql} AS verdict"
    )
