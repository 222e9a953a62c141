import math
from datetime import date

import pytest

from tests.building import collect_by_key, make_dataframe, make_report_row
from turnout.operators import history
from turnout.schemas import STORED_REPORT


def stored(spark, *rows):
    return make_dataframe(spark, rows, STORED_REPORT)


def test_audit_detects_missing_duplicate_and_blank_rows(spark):
    report_types = ("classDetail", "instructor", "class")
    valid_rows = [
        make_report_row(f"{week}{report_type}", report_type, week)
        for week in "abc"
        for report_type in report_types
    ]
    invalid_rows = [
        make_report_row("repeated", "class", "b"),
        make_report_row("blank", "class", "c", class_name="Box", mar=math.nan),
        make_report_row("lonely", "class", "d"),
    ]
    audit = history.audit_stored_report(stored(spark, *valid_rows, *invalid_rows))
    assert collect_by_key(
        audit, "class_rows", "repeated_rows", "blank_rows", "sound", key="week_key"
    ) == {
        "a": (1, 0, 0, True),
        "b": (2, 1, 0, False),
        "c": (2, 0, 1, False),
        "d": (1, 0, 0, False),
    }


def test_ranking_weights_by_class_count_and_breaks_ties_by_name(spark, as_if_huge):
    def make_instructor_row(report_id, instructor, week, mar, classes=1, branch=1):
        fields = {
            "instructor": instructor,
            "mar": mar,
            "num_classes": classes,
            "branch_id": branch,
        }
        return make_report_row(report_id, "instructor", week, **fields)

    report = stored(
        spark,
        make_instructor_row("1", "Bo", "202501", 4.0, classes=3),
        make_instructor_row("2", "Bo", "202502", 1e-9),
        make_instructor_row("3", "Ada", "202501", 3.0),
        make_instructor_row("4", "Cy", "202501", 9.0),
        make_instructor_row("5", "Cy", "202501", None),
        make_instructor_row("6", "Di", "202501", -1.0, branch=2),
    )
    ranking = collect_by_key(
        history.instructor_ranking(report), "score", "branch_rank", key="instructor"
    )
    assert ranking == {"Ada": (3, 1), "Bo": (pytest.approx(3), 2), "Di": (-1, 1)}


def test_trend_skips_missing_weeks_without_extending_window(spark):
    scores = {"202452": 1.0, "202501": 3.0, "202503": 8.0, "202505": 2.0, "202553": 9.0}
    rows = (
        make_report_row(week, "instructor", week, instructor="Ada", mar=mar)
        for week, mar in scores.items()
    )
    report = stored(spark, *rows)
    trend = history.instructor_weekly_trend(report)
    assert collect_by_key(
        trend,
        "week_start",
        "mar_change",
        "mar_4_weeks",
        "weeks_in_mean",
        key="week_key",
    ) == {
        "202452": (date(2024, 12, 23), None, 1, 1),
        "202501": (date(2024, 12, 30), 2, 2, 2),
        "202503": (date(2025, 1, 13), None, 4, 3),
        "202505": (date(2025, 1, 27), None, 5, 2),
    }


def test_streaks_span_year_boundary_and_end_at_gaps(spark):
    upper_bounds = {
        "202401": -1,
        "202452": -1,
        "202501": -1,
        "202502": math.nan,
        "202503": -1,
    }
    upper_bounds |= {"202505": -1, "202506": -2, "202507": 0}
    rows = (
        make_report_row(week, "class", week, class_name="Box", mar_p95=bound)
        for week, bound in upper_bounds.items()
    )
    report = stored(spark, *rows)
    streaks = collect_by_key(
        history.weak_class_streaks(report), "last_week", "weeks", key="first_week"
    )
    assert streaks == {"202452": ("202501", 2), "202505": ("202506", 2)}
