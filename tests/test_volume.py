from datetime import datetime

import pytest

from tests.building import collect_by_key, make_dataframe, session, update
from turnout.operators import volume
from turnout.schemas import SESSION_UPDATES


def test_null_instructor_is_excluded_from_instructor_grain_only(spark):
    rows = [session("a", head_count=-1.0), session("b", instructor=None)]
    rows += [session("unplaced", branch_id=None), session("undated", None)]
    weekly_df = volume.weekly_volume(make_dataframe(spark, rows))
    assert collect_by_key(
        weekly_df, "num_classes", "total_attendance", "median_attendance", key="grain"
    ) == {
        "chain": (2, 9, 4.5),
        "branch": (2, 9, 4.5),
        "class": (2, 9, 4.5),
        "instructor": (1, -1, -1),
    }


def test_late_update_impact_reports_cross_week_moves_and_ignores_same_week_moves(spark):
    schedule_df = make_dataframe(
        spark, [session("moved"), session("saved", datetime(2025, 2, 4))]
    )
    moved = update(1, 5, "moved", start=datetime(2025, 1, 21))
    versions = [
        moved,
        moved,
        update(2, 0, "moved"),
        update(3, 0, "saved", start=datetime(2025, 2, 5)),
    ]
    impact_df = volume.late_update_impact(
        schedule_df, make_dataframe(spark, versions, SESSION_UPDATES)
    )
    assert sorted(map(tuple, impact_df.collect())) == [
        (1, "202503", 1, 0, 10, 0),
        (1, "202504", 0, 1, 0, 10),
    ]


def test_approx_distinct_counts_are_within_tolerance_and_exact_at_zero(spark):
    bulk_rows = [
        session(str(i), instructor=f"coach{i}", branch_id=i % 900)
        for i in range(30_000)
    ]
    edge_case_rows = [
        session("a", class_name="Unstaffed", instructor=None, branch_id=None),
        session("b", class_name="Blank", instructor=""),
    ]
    estimates_df = volume.instructors_per_class_approx(
        make_dataframe(spark, bulk_rows + edge_case_rows)
    )
    counts = collect_by_key(estimates_df, "instructors", "branches", key="class_name")
    assert counts == {
        "Yoga": pytest.approx((30_000, 900), rel=0.03),
        "Unstaffed": (0, 0),
        "Blank": (1, 1),
    }
