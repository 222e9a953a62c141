"""Audits, rankings and trends computed solely from the published report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.dates import iso_week_start
from turnout.functions.numbers import is_finite
from turnout.operators.reports import CLASS, DETAIL, INSTRUCTOR
from turnout.scale.ranking import get_latest_versions, add_row_numbers


def filter_report_type(report: DataFrame, report_type: str) -> DataFrame:
    """Return the report rows of the given type."""
    return report.filter(F.col("report_type") == report_type)


def _deduplicate_weekly_rows(
    report: DataFrame, report_type: str, entity_col: str
) -> DataFrame:
    """Deduplicate by branch, entity and week, keeping the row with the highest ``report_id``.

    Each entity then has at most one row per calendar week, which bounds the size of downstream window partitions.
    """
    entity_rows = filter_report_type(report, report_type).filter(
        f"{entity_col} IS NOT NULL"
    )
    return get_latest_versions(
        entity_rows, ["branch_id", entity_col, "week_key"], ["report_id"]
    )


def _with_week_start(df: DataFrame) -> DataFrame:
    return df.withColumn("week_start", iso_week_start("week_key")).filter(
        "week_start IS NOT NULL"
    )


def audit_stored_report(report: DataFrame) -> DataFrame:
    """Count rows by type, duplicates and missing ``mar`` values per branch and week. ``sound`` flags valid weeks."""
    per_group = report.groupBy(
        "branch_id",
        "week_key",
        "report_type",
        "slot",
        "class_name",
        "class_type",
        "instructor",
    )
    types = {"detail_rows": DETAIL, "instructor_rows": INSTRUCTOR, "class_rows": CLASS}
    return (
        per_group.agg(
            F.expr("count(*) AS copies"),
            F.expr("count_if(mar IS NULL OR isnan(mar)) AS blanks"),
        )
        .groupBy("branch_id", "week_key")
        .agg(
            *(
                F.expr(f"sum(IF(report_type = {kind!r}, copies, 0)) AS {name}")
                for name, kind in types.items()
            ),
            F.expr("sum(copies - 1) AS repeated_rows"),
            F.expr("sum(blanks) AS blank_rows"),
        )
        .selectExpr(
            "*",
            f"least({', '.join(types)}) > 0 AND repeated_rows = 0 AND blank_rows = 0 AS sound",
        )
    )


def instructor_ranking(report: DataFrame) -> DataFrame:
    """Rank instructors within each branch by ``score``, the mean weekly ``mar`` weighted by class count."""
    scores = (
        _deduplicate_weekly_rows(report, INSTRUCTOR, "instructor")
        .filter(is_finite("mar"))
        .filter("num_classes > 0")
        .groupBy("branch_id", "instructor")
        .agg(
            F.expr("count(*) AS weeks"),
            F.expr("sum(num_classes) AS sessions"),
            F.expr("sum(mar * num_classes) / sum(num_classes) AS score"),
        )
    )
    ranked = add_row_numbers(
        scores,
        "place",
        [F.expr("round(score, 6)").desc(), "instructor"],
        within=["branch_id"],
    )
    return ranked.selectExpr(*scores.columns, "int(place) AS branch_rank")


def instructor_weekly_trend(report: DataFrame) -> DataFrame:
    """Return each instructor's weekly ``mar`` with its week-over-week change and four-week moving average.

    The window frames are date ranges, so a missing week is skipped rather than replaced by an older one.
    """

    def build_range_window(start_days: int, end_days: int) -> str:
        window_spec = (
            "PARTITION BY branch_id, instructor ORDER BY unix_date(week_start)"
        )
        return f"OVER ({window_spec} RANGE BETWEEN {start_days} PRECEDING AND {end_days} PRECEDING)"

    return _with_week_start(
        _deduplicate_weekly_rows(report, INSTRUCTOR, "instructor").filter(
            is_finite("mar")
        )
    ).selectExpr(
        "branch_id",
        "instructor",
        "week_key",
        "week_start",
        "mar",
        f"mar - max(mar) {build_range_window(7, 7)} AS mar_change",
        f"avg(mar) {build_range_window(21, 0)} AS mar_4_weeks",
        f"int(count(*) {build_range_window(21, 0)}) AS weeks_in_mean",
    )


def weak_class_streaks(report: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Find streaks of consecutive weeks in which a class's entire ``mar`` interval was below zero at a branch."""
    underperforming = _with_week_start(
        _deduplicate_weekly_rows(report, CLASS, "class_name").filter("mar_p95 < 0")
    )
    row_number = (
        "row_number() OVER (PARTITION BY branch_id, class_name ORDER BY week_start)"
    )
    return (
        underperforming.selectExpr(
            "*", f"unix_date(week_start) - 7 * {row_number} AS streak"
        )
        .groupBy("branch_id", "class_name", "streak")
        .agg(
            F.expr("min(week_key) AS first_week"),
            F.expr("max(week_key) AS last_week"),
            F.expr("int(count(*)) AS weeks"),
            F.expr("coalesce(sum(num_classes), 0) AS sessions"),
        )
        .filter(f"weeks >= {min_weeks}")
        .drop("streak")
    )
