"""Test attendance shifts and instructor handovers against hand-computed results. All data is synthetic."""

import math
from datetime import datetime

import numpy as np
import pytest

from tests.building import collect_by_key, table, make_schedule_rows, write_dataset
from tests.comparing import assert_same_rows, run_sql
from turnout.errors import SettingsError
from turnout.operators.courses import (
    attendance_shifts,
    course_weeks,
    instructor_handovers,
)
from turnout.queries import courses as queries
from turnout.queries.courses_sql import ATTENDANCE_SHIFTS


def make_weekly_sessions(spark, rows):
    """Build course weeks from (class, week number, instructor, head count) rows.

    All sessions share one room and time slot, with an expected head count of 10.
    """
    sessions = table(
        spark,
        "class_name string, week int, instructor string, head_count double",
        *rows,
    )
    cell_exprs = (
        "1L AS branch_id",
        "'1_Studio' AS room",
        "'Noon' AS hour_group",
        "'M-W' AS weekday_group",
    )
    return course_weeks(
        sessions.selectExpr(
            "*", *cell_exprs, "string(202501 + week) AS week_key", "10D AS expected"
        )
    )


def counted(spark, courses):
    rows = [
        (name, week, "Ada", count)
        for name, counts in courses.items()
        for week, count in enumerate(counts)
    ]
    return make_weekly_sessions(spark, rows)


def test_detects_sustained_shifts_and_ignores_spikes(spark):
    courses = {
        "rise": [5, 5, 5, 5, 15, 15, 15, 15],
        "emptied": [20, 20, 20, 0, 0, 0],
        "spike": [10, 10, 10, 10, 10, 90, 10, 10],
        "short": [1, 1, 30, 30, 30],
        "deserted": [0] * 8,
        None: [1, 1, 1, 30, 30, 30],
    }
    shifts = collect_by_key(
        attendance_shifts(counted(spark, courses)),
        "first_week",
        "lift_after",
        "score",
        key="class_name",
    )
    assert shifts == {
        "rise": ("202505", 1.5, pytest.approx(math.sqrt(20))),
        "emptied": ("202504", 0, pytest.approx(-math.sqrt(60))),
    }


def test_tied_change_points_resolve_to_earliest_week(spark):
    weeks = counted(spark, {"hump": [5, 5, 9, 9, 5, 5]})
    assert [
        row.first_week
        for row in attendance_shifts(weeks, min_weeks=2, min_score=0).collect()
    ] == ["202503"]
    with pytest.raises(SettingsError):
        attendance_shifts(weeks, min_weeks=1)


def test_detects_injected_shifts_with_few_false_positives(spark):
    means = np.full((1_000, 14), 10)
    means[:100, 6:] = 25
    counts = np.random.default_rng(0).poisson(means).tolist()
    shifts = attendance_shifts(
        counted(spark, {str(course): series for course, series in enumerate(counts)})
    ).collect()
    assert (
        sum(int(row.class_name) < 100 and row.first_week == "202507" for row in shifts)
        >= 80
    )
    assert sum(int(row.class_name) >= 100 for row in shifts) <= 2


def test_shift_at_year_boundary_uses_iso_week_key(spark, tmp_path):
    sessions = make_schedule_rows(14)
    for row in sessions:
        if (row["branch_id"], row["class_name"]) == (1, "Box") and row[
            "start_time_local"
        ] >= datetime(2024, 12, 30):
            row["head_count"] = 2.0
    data_dir = write_dataset(tmp_path, class_sessions=sessions)
    shifts = queries.attendance_shifts(spark, data_dir).toArrow()
    drops = [
        (row["branch_id"], row["class_name"], row["first_week"])
        for row in shifts.to_pylist()
        if row["score"] < 0
    ]
    assert drops == [(1, "Box", "202501")] * 5
    assert_same_rows(shifts, run_sql(ATTENDANCE_SHIFTS, data_dir))


def test_handover_requires_adjacent_runs_with_one_known_instructor_each(
    spark, as_if_huge
):
    # Each token is one week, with one letter per instructor. "?" is an unknown instructor and "-" means no sessions.
    schedules = {
        "back": "A A - A B B A A",
        "shared": "A A AB B B",
        "unknown": "A A B? B B",
        "guest": "A A B A A",
    }
    rows = [
        (name, week, None if code == "?" else code, 15 if code == "B" else 10)
        for name, schedule in schedules.items()
        for week, instructor_codes in enumerate(schedule.split())
        for code in instructor_codes.strip("-")
    ]
    handovers = instructor_handovers(make_weekly_sessions(spark, rows)).drop(
        "branch_id", "room", "hour_group", "weekday_group"
    )
    assert sorted(map(tuple, handovers.collect())) == [
        ("back", "202505", "A", "B", 3, 2, 1.0, 1.5),
        ("back", "202507", "B", "A", 2, 2, 1.5, 1.0),
    ]
