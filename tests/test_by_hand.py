"""Test queries against hand-computed results on small tables."""

import math
from datetime import datetime

import pytest

from tests.building import (
    collect_by_key,
    chain,
    controls,
    make_dataframe,
    modelled,
    make_report_row,
    session,
    table,
)
from turnout import schemas
from turnout.model.comparison import compare_models
from turnout.model.fit import fit_poisson, select_replicate
from turnout.model.forecast import holdout_week_accuracy, model_table, predict
from turnout.operators import cleaning, diagnostics, performance
from turnout.operators.features import add_calendar_keys, add_time_slots
from turnout.operators.reconciliation import reconcile_reports
from turnout.operators.reports import report_instructor
from turnout.plans.modelling import (
    compute_bias_profile,
    fit_model,
    refit_with_adjustment,
)
from turnout.settings import Resampling, RunSettings, RunWindow
from turnout.sources.schedule import merge_bookings


@pytest.fixture(scope="module")
def sessions(spark):
    """One month of sessions with mean head counts of 20 (studio) and 4 (pool). Only each room's last is in week 4."""
    head_counts = {"Studio": [5.0, 5.0, 5.0, 65.0], "Pool": [2.0, 6.0]}
    rows = [
        session(
            f"{room}{n}",
            datetime(2025, 1, 21 if n == len(room_counts) else 14, 9),
            classroom=room,
            class_name=room,
            head_count=count,
        )
        for room, room_counts in head_counts.items()
        for n, count in enumerate(room_counts, 1)
    ]
    return add_time_slots(add_calendar_keys(make_dataframe(spark, rows)))


@pytest.fixture(scope="module")
def fit(sessions):
    return fit_poisson(sessions)


def test_branch_dispersion_and_suspect_head_counts(sessions, fit):
    scored_df = select_replicate(sessions, fit)
    chi2 = (3 * 15**2 + 45**2) / 20 + 2 * 2**2 / 4
    assert tuple(diagnostics.branch_dispersion(scored_df).first()) == pytest.approx(
        (1, 6, 2, chi2, chi2 / 4)
    )
    assert collect_by_key(
        diagnostics.suspect_head_counts(scored_df), "usual", "peers"
    ) == {"Studio4": pytest.approx((5, 3))}


def test_class_slot_performance(sessions, fit):
    actual = collect_by_key(
        performance.class_slot_performance(sessions, fit),
        "expected_total",
        "lift",
        "median_residual",
        key="class_name",
    )
    assert actual == {
        "Studio": pytest.approx((80, 1, -15)),
        "Pool": pytest.approx((8, 1, 0)),
    }


def test_nested_model_errors(sessions):
    errors = collect_by_key(compare_models(sessions), "mean_abs_error", key="model")
    pooled = 2 * (65 - 88 / 6) / 6
    by_room = (3 * 15 + 45 + 2 * 2) / 6
    assert (
        errors
        == pytest.approx({name: by_room if "_" in name else pooled for name in errors})
        and len(errors) == 5
    )


def test_holdout_week_accuracy(sessions):
    # Excluding week 4, the room means are 5 and 2, and the branch mean is 4.25.
    expected = (1, 2, 2, 32, 32, math.sqrt((60**2 + 4**2) / 2), (60.75 + 1.75) / 2)
    assert tuple(holdout_week_accuracy(sessions, "202504").first()) == pytest.approx(
        expected
    )


def test_substitute_session_lift(spark, fit):
    schedule = make_dataframe(
        spark,
        [
            session("a", sub_for="Bo"),
            session("b", sub_for="Bo", classroom="Pool", head_count=2.0),
            session("c"),
        ],
    )
    substitutes_df = cleaning.substitute_sessions(
        schedule, controls(spark), RunSettings(RunWindow("20250216"))
    )
    lifts = performance.instructor_lift(
        predict(substitutes_df, model_table(fit)), "stood_in_for"
    )
    assert collect_by_key(
        lifts, "observed_total", "expected_total", "lift", key="stood_in_for"
    ) == {"Bo": (12, 24, 0.5)}


def test_exclusion_counts_and_funnel_shares(spark, sessions):
    catalog = controls(
        spark,
        [
            ("Pool", False),
            ("Pool", False),
            ("Pool", True),
            ("Gone", False),
            ("Studio", None),
        ],
    ).catalog
    assert sorted(cleaning.excluded_class_impact(catalog, sessions).collect()) == [
        ("Gone", 1, 0, 0),
        ("Pool", 2, 1, 2),
    ]
    outcomes = table(
        spark,
        "branch_id long, outcome string",
        *[(1, "modelled")] * 3,
        (1, "window"),
        (2, "live"),
    )
    assert collect_by_key(
        cleaning.cleaning_funnel(outcomes), "share", key="outcome"
    ) == {"modelled": 0.75, "window": 0.25, "live": 1}


def test_bootstrap_report_agrees_with_point_estimates(spark):
    df = modelled(spark, chain())
    keys = ["branch_id", "week_key", "instructor"]
    point_estimates = (
        select_replicate(df, fit_poisson(df))
        .toPandas()
        .groupby(keys)
        .residual.agg(["mean", "median"])
    )
    report = (
        report_instructor(df, fit_model(df, Resampling(100)))
        .toPandas()
        .join(point_estimates, keys)
    )
    assert (
        report["mean"].between(report.mar_p05 - 1e-6, report.mar_p95 + 1e-6).mean()
        >= 0.95
    )
    assert ((report.mar - report["median"]).abs() <= 2).mean() >= 0.75


def test_reconciliation(spark):
    def make_report_df(*entries):
        defaults = {"total_attendance": 9.0, "mar_p05": 0.0, "mar_p95": 1.0}
        rows = [
            make_report_row(
                report_id, "class", "202501", class_name=name, **defaults | overrides
            )
            for report_id, name, overrides in entries
        ]
        return make_dataframe(spark, rows, schemas.STORED_REPORT)

    higher_ci = {"mar_p05": 2.0, "mar_p95": 3.0}
    stored = make_report_df(
        ("1", "a", {"num_classes": 7}),
        ("2", "a", {}),
        ("3", "b", {"total_attendance": math.nan, "mar_p05": math.nan}),
        ("4", None, higher_ci),
        ("5", "d", {}),
    )
    rebuilt = make_report_df(
        ("", "a", higher_ci),
        ("", "b", {}),
        ("", None, {"num_classes": 2}),
        ("", "e", {}),
    ).drop("report_id")
    assert collect_by_key(
        reconcile_reports(stored, rebuilt),
        "stored_rows",
        "change",
        "shift",
        key="class_name",
    ) == {
        "a": (2, "kept", "up"),
        "b": (1, "recounted", None),
        None: (1, "recounted", "down"),
        "d": (1, "dropped", None),
        "e": (0, "added", None),
    }


def test_latest_booking_determines_classroom(spark):
    venues = [("a", "Park"), ("a", "Beach"), ("new", "Roof")]
    bookings = [
        session(session_id, classroom=venue, booking_id=i)
        for i, (session_id, venue) in enumerate(venues)
    ]
    merged_df = merge_bookings(
        make_dataframe(spark, [session("a"), session("b")]),
        make_dataframe(spark, bookings, schemas.POPUP_SESSIONS),
    )
    assert collect_by_key(merged_df, "classroom") == {
        "a": "Beach",
        "b": "Studio",
        "new": "Roof",
    }
