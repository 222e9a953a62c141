"""Detect attendance change points and instructor changes in each course's weekly history.

A *course* is a combination of class, room, time of day and part of the week. Comparing it with its own history
controls for class, room and time, unlike a comparison between courses. Sessions are aggregated by course and week
before any window function, so each window partition has one row per week regardless of the session count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.errors import SettingsError
from turnout.model.design import CELL
from turnout.operators.diagnostics import HAS_EXPECTED_ATTENDANCE

COURSE = ("branch_id", *CELL, "class_name")
COURSE_PARTITION = f"PARTITION BY {', '.join(COURSE)}"


def course_weeks(scored: DataFrame) -> DataFrame:
    """Aggregate ``observed`` and ``expected`` attendance per course and ``week_key``, with the week's instructor.

    ``instructor`` is null if the week had several, or an unknown one. Week keys must sort chronologically, as ISO keys
    do. Sessions with no class name or near-zero expected attendance are skipped.
    """
    has_single_instructor = (
        "count(instructor) = count(*) AND min(instructor) = max(instructor)"
    )
    return (
        scored.filter(f"class_name IS NOT NULL AND {HAS_EXPECTED_ATTENDANCE}")
        .groupBy(*COURSE, "week_key")
        .agg(
            F.expr("sum(head_count) AS observed"),
            F.expr("sum(expected) AS expected"),
            F.expr(f"IF({has_single_instructor}, min(instructor), NULL) AS instructor"),
        )
    )


def attendance_shifts(
    weeks: DataFrame, min_weeks: int = 3, min_score: float = 4.0
) -> DataFrame:
    """Find courses in ``course_weeks`` with a sustained level shift in lift, starting at ``first_week``.

    Each course is split where a two-level fit has the lowest residual sum of squares, with at least ``min_weeks`` on
    each side; ties go to the earliest split. ``score`` is the shift in standard errors, estimated from the residual
    variance and floored at the Poisson variance. ``min_score`` should exceed 3 to allow for multiple comparisons.
    """
    if min_weeks < 2:
        raise SettingsError(
            "a level needs at least two weeks, or its scatter cannot be measured"
        )
    course_window = f"OVER ({COURSE_PARTITION})"
    prior_window = f"OVER ({COURSE_PARTITION} ORDER BY week_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    aggregates = {
        "weeks": "count(*)",
        "observed": "sum(observed)",
        "expected": "sum(expected)",
    }
    splits = weeks.selectExpr(
        *COURSE,
        "week_key AS first_week",
        f"sum(observed * observed / expected) {course_window} AS squares",
        f"sum(observed) {course_window} / sum(expected) {course_window} AS lift",
        *(f"{agg} {prior_window} AS {name}_before" for name, agg in aggregates.items()),
        *(
            f"{agg} {course_window} - {agg} {prior_window} AS {name}_after"
            for name, agg in aggregates.items()
        ),
    )
    rss = "squares - observed_before * lift_before - observed_after * lift_after"
    variance = f"greatest(lift, ({rss}) / (weeks_before + weeks_after - 2))"
    score = f"try_divide(lift_after - lift_before, sqrt({variance} * (1 / expected_before + 1 / expected_after)))"
    return (
        _with_lifts(splits, min_weeks)
        .withColumn(
            "place",
            F.expr(
                f"row_number() OVER ({COURSE_PARTITION} ORDER BY round({rss}, 6), first_week)"
            ),
        )
        .filter("place = 1")
        .withColumn("score", F.expr(score))
        .filter(F.abs("score") >= min_score)
        .select(
            *COURSE,
            "first_week",
            "weeks_before",
            "weeks_after",
            "lift_before",
            "lift_after",
            "score",
        )
    )


def instructor_handovers(weeks: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Return each instructor change in ``course_weeks``, with the course's lift before and after.

    A *stint* is a sequence of course weeks with the same instructor; weeks without sessions do not end it. Both stints
    must have at least ``min_weeks``, and no week with multiple or unknown instructors may lie between them.
    """
    by_week, by_stint = (
        f"OVER ({COURSE_PARTITION} ORDER BY {sort_key})"
        for sort_key in ("week_key", "stint")
    )
    stints = (
        weeks.withColumn(
            "begins", F.expr(f"NOT instructor <=> lag(instructor) {by_week}")
        )
        .withColumn("stint", F.expr(f"count_if(begins) {by_week}"))
        .groupBy(*COURSE, "stint", "instructor")
        .agg(
            F.expr("min(week_key) AS first_week"),
            F.expr("count(*) AS weeks"),
            F.expr("sum(observed) AS observed"),
            F.expr("sum(expected) AS expected"),
        )
    )
    comparison_cols = ("instructor", "weeks", "observed", "expected")
    changes = stints.selectExpr(
        *COURSE,
        "first_week",
        *(f"lag({name}) {by_stint} AS {name}_before" for name in comparison_cols),
        *(f"{name} AS {name}_after" for name in comparison_cols),
    )
    output_cols = [
        f"{name}_{side}"
        for name in ("instructor", "weeks", "lift")
        for side in ("before", "after")
    ]
    handovers = changes.dropna(subset=["instructor_before", "instructor_after"])
    return _with_lifts(handovers, min_weeks).select(*COURSE, "first_week", *output_cols)


def _with_lifts(splits: DataFrame, min_weeks: int) -> DataFrame:
    lifts = (
        f"try_divide(observed_{side}, expected_{side}) AS lift_{side}"
        for side in ("before", "after")
    )
    return splits.filter(
        f"weeks_before >= {min_weeks} AND weeks_after >= {min_weeks}"
    ).selectExpr("*", *lifts)
