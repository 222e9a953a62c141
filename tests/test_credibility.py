"""Test credibility-weighted ratings. All data is synthetic."""

import math

import numpy as np
import pytest

from tests.building import collect_by_key, chain, modelled, table
from turnout.operators.credibility import credible_ratings
from turnout.operators.diagnostics import score_without_typos

RATING_COLUMNS = ("credibility", "credible_lift", "standard_error")


def compute_instructor_ratings(spark, rows, *columns):
    scored_df = table(
        spark, "instructor string, head_count double, expected double", *rows
    )
    return collect_by_key(
        credible_ratings(scored_df, {"instructor": ["instructor"]}),
        *columns,
        key="instructor",
    )


def test_ratings_match_hand_computed_values(spark):
    rows = [
        ("Ada", 12, 10),
        ("Ada", 16, 10),
        ("Bo", 4, 10),
        ("Bo", 8, 10),
        (None, 99, 10),
        ("Cy", 0, 0),
    ]
    assert compute_instructor_ratings(spark, rows, *RATING_COLUMNS) == {
        "Ada": pytest.approx((0.875, 1.35, math.sqrt(0.035))),
        "Bo": pytest.approx((0.875, 0.65, math.sqrt(0.035))),
    }


@pytest.mark.parametrize(
    "counts",
    [{"Ada": [2, 20], "Bo": [0, 18]}, {"Ada": [15], "Bo": [5]}, {"Ada": [15, 5]}],
    ids=["only noise", "no second session", "nobody else"],
)
def test_ratings_shrink_to_overall_lift_without_evidence_of_difference(spark, counts):
    rows = [
        (name, count, 10)
        for name, head_counts in counts.items()
        for count in head_counts
    ]
    assert compute_instructor_ratings(spark, rows, *RATING_COLUMNS) == dict.fromkeys(
        counts, (0, 1, None)
    )


def test_credible_lifts_reduce_mse_and_have_calibrated_standard_errors(spark):
    rng = np.random.default_rng(0)
    true_lifts = rng.gamma(50, 1 / 50, 2_000)
    session_counts = rng.choice([1, 2, 30], 2_000)
    instructor_ids = np.repeat(np.arange(len(true_lifts)), session_counts)
    rows = [
        (f"{i:04d}", int(rng.poisson(10 * true_lifts[i])), 10) for i in instructor_ids
    ]
    ratings = compute_instructor_ratings(
        spark, rows, "lift", "credible_lift", "standard_error"
    )
    raw_lifts, credible_lifts, standard_errors = np.array(
        [metrics for _, metrics in sorted(ratings.items())]
    ).T
    assert np.mean((credible_lifts - true_lifts) ** 2) < 0.3 * np.mean(
        (raw_lifts - true_lifts) ** 2
    )
    assert np.mean(
        np.abs(credible_lifts - true_lifts) < 1.645 * standard_errors
    ) == pytest.approx(0.9, abs=0.03)


def test_outlier_is_excluded_and_does_not_inflate_expected_counts(spark):
    sessions = chain()
    sessions.loc[0, "head_count"] = 9_999.0
    scored_pdf = score_without_typos(modelled(spark, sessions)).toPandas()
    assert sorted(scored_pdf.session_id) == sessions.session_id[1:].tolist()
    assert scored_pdf.expected.sum() == pytest.approx(sessions.head_count[1:].sum())
