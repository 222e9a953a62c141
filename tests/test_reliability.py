"""Test split-half reliability and comparison groups against hand-computed values."""

import pytest

from tests.building import collect_by_key, chain, make_dataframe, modelled
from turnout.errors import ConvergenceError
from turnout.operators.reliability import (
    instructor_comparison_groups,
    rating_reliability,
    split_half_ratings,
)
from turnout.schemas import PREPARED


def held(spark, rows):
    """Build a sessions DataFrame from (room, instructor, week, head count) tuples."""
    defaults = {
        "branch_id": 1,
        "hour_group": "Noon",
        "weekday_group": "M-W",
        "model_month": "202501",
    }
    columns = ("session_id", "room", "instructor", "week_key", "head_count")
    return make_dataframe(
        spark,
        [
            defaults | dict(zip(columns, (str(n), *row), strict=True))
            for n, row in enumerate(rows)
        ],
        PREPARED,
    )


def test_each_half_is_rated_against_its_own_mean(spark):
    counts_by_week = {
        "202501": {"Ada": 7, "Bo": 10, "Cy": 13, "Di": 10},
        "202502": {"Ada": 19, "Bo": 21, "Cy": 20},
    }
    sessions = held(
        spark,
        [
            ("r", name, week, count)
            for week, counts in counts_by_week.items()
            for name, count in counts.items()
        ],
    )
    ratings = split_half_ratings(sessions)
    assert collect_by_key(ratings, "odd", key="instructor") == pytest.approx(
        {"Ada": -3, "Bo": 0, "Cy": 3}
    )
    agreement = collect_by_key(
        rating_reliability(ratings),
        "units",
        "correlation",
        "mean_abs_gap",
        key="branch_id",
    )
    assert agreement == dict.fromkeys([1, None], pytest.approx((3, 0.5, 2)))
    assert {
        row.correlation
        for row in rating_reliability(ratings.filter("instructor != 'Bo'")).collect()
    } == {None}


def test_split_half_ratings_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("turnout.model.likelihood.MAX_PASSES", 1)
    with pytest.raises(ConvergenceError, match="half"):
        split_half_ratings(modelled(spark, chain()))


def test_long_chain_forms_one_connected_component_and_null_instructors_add_no_edges(
    spark, as_if_huge
):
    chained_rows = [
        (f"room{step}", f"i{40 - step - offset:02d}")
        for step in range(40)
        for offset in (0, 1)
    ]
    isolated_rows = [
        ("a", "Solo"),
        ("a", "Solo"),
        ("b", "Solo"),
        ("b", None),
        ("c", None),
        ("c", ""),
    ]
    groups_df = instructor_comparison_groups(
        held(spark, [(*row, "202501", 1) for row in chained_rows + isolated_rows])
    )
    metrics = collect_by_key(
        groups_df,
        "sessions",
        "own_share",
        "solo_sessions",
        "comparison_group",
        "group_size",
        key="instructor",
    )
    assert metrics.pop("Solo") == (
        3,
        pytest.approx(2.5 / 3),
        2,
        "Solo",
        1,
    ) and metrics.pop("") == (1, 0.5, 0, "", 1)
    assert {row[1:] for row in metrics.values()} == {(0.5, 0, "i00", 41)}
