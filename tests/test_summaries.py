import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.building import collect_by_key, chain, modelled, table
from tests.comparing import assert_same_rows
from turnout.model.fit import attach_expected
from turnout.operators import reports, summaries
from turnout.operators.large_groups import summarise_large_groups
from turnout.operators.performance import report_overall_approx
from turnout.operators.summaries import INTERVAL, MEASURES, summarise_residuals
from turnout.plans.modelling import fit_model
from turnout.settings import Resampling


@pytest.fixture(scope="module")
def resampled(spark):
    """Return the sessions in pandas and Spark, their model fit, and the fitted means (sessions x resamples)."""
    sessions_pdf = chain()
    sessions_df = modelled(spark, sessions_pdf)
    fit = fit_model(sessions_df, Resampling(20))
    fitted_means = np.array(
        [
            means
            for _, means in sorted(
                collect_by_key(attach_expected(sessions_df, fit), "expected").items()
            )
        ]
    )
    return sessions_pdf, sessions_df, fit, fitted_means


@pytest.mark.parametrize("huge", [False, True])
@pytest.mark.parametrize(
    "grains",
    [reports.REPORT_GRAINS, {"week": ["week_key"], "class": ["class_name", "slot"]}],
)
def test_measures_match_brute_force(resampled, request, huge, grains):
    if huge:
        request.getfixturevalue("as_if_huge")
    sessions_pdf, sessions_df, fit, fitted_means = resampled
    actual_pdf = summarise_residuals(sessions_df, fit, grains).toPandas()
    for grain, keys in grains.items():
        grain_pdf = actual_pdf[actual_pdf.grain == grain]
        assert_same_rows(
            grain_pdf[[*keys, *MEASURES.names]],
            brute_force.summarize_by_group(sessions_pdf, fitted_means, keys),
            tolerance=1e-10,
        )
        assert (
            grain_pdf.drop(columns=["grain", *keys, *MEASURES.names])
            .isna()
            .all(axis=None)
        )


def make_grouped_df(spark, rows):
    schema = "session_id int, group_no long, head_count double, expected array<double>"
    return table(
        spark, schema, *((session_id, *row) for session_id, row in enumerate(rows))
    )


def test_measures_match_hand_computed_values(spark):
    scored_df = make_grouped_df(
        spark, [(1, 10, [12, 11]), (1, 12, [12, 10]), (1, 20, [12, 9])]
    )
    actual = summarise_large_groups(scored_df, INTERVAL).select(*MEASURES.names).first()
    assert tuple(actual) == pytest.approx((12, 1, 2.1, 3.9, 11, 3, 42, 3, 33))


def test_large_group_medians_are_exact_for_edge_case_distributions(spark, as_if_huge):
    rng = np.random.default_rng(0)
    distributions = [
        np.zeros((150, 7)),
        np.repeat([-1e9, 1e9], 525).reshape(150, 7),
        np.sort(rng.normal(size=1057)).reshape(151, 7),
        rng.integers(0, 3, (150, 7)).astype(float),
        10.0 ** rng.uniform(-100, 100, (150, 7)),
    ]
    scored_df = make_grouped_df(
        spark,
        [
            (group, 0, (-row).tolist())
            for group, rows in enumerate(distributions)
            for row in rows
        ],
    )
    medians = collect_by_key(
        summarise_large_groups(scored_df, INTERVAL), "mar", key="group_no"
    )
    assert medians == {
        group: pytest.approx(np.median(residuals), rel=1e-12)
        for group, residuals in enumerate(distributions)
    }


def test_scorecard_verdicts_match_interval_bounds(resampled):
    _, sessions_df, fit, _ = resampled
    scorecard_pdf = reports.instructor_scorecard(sessions_df, fit).toPandas()
    expected = np.select(
        [scorecard_pdf.mar_p05 > 1e-6, scorecard_pdf.mar_p95 < -1e-6],
        ["above", "below"],
        "unclear",
    )
    assert scorecard_pdf.verdict.tolist() == expected.tolist()
    assert set(expected) == {"above", "below", "unclear"}


def test_approx_weekly_quantiles_are_within_one_percent_rank_error(resampled):
    sessions_pdf, sessions_df, fit, fitted_means = resampled
    residuals = sessions_pdf.head_count.to_numpy()[:, None] - fitted_means
    weekly_rows = report_overall_approx(sessions_df, fit).collect()
    assert sorted(row.week_key for row in weekly_rows) == sorted(
        set(sessions_pdf.week_key)
    )
    for row in weekly_rows:
        week_mask = sessions_pdf.week_key == row.week_key
        assert (row.num_classes, row.total_attendance) == (
            week_mask.sum(),
            sessions_pdf.head_count[week_mask].sum(),
        )
        for probability, estimate in (
            (0.1, row.residual_p10),
            (0.5, row.mar),
            (0.9, row.residual_p90),
        ):
            assert (
                np.quantile(residuals[week_mask], probability - 0.01)
                <= estimate
                <= np.quantile(residuals[week_mask], probability + 0.01)
            )


def test_shard_does_not_materialize_all_residuals_at_once():
    num_sessions = summaries.MAX_SESSIONS_TOGETHER
    rng = np.random.default_rng(0)
    rates = rng.random((num_sessions, 100))
    indices = np.arange(num_sessions)
    shard = pa.table(
        {
            "key": indices,
            "head_count": np.ones(num_sessions),
            "_cell": indices,
            "_effect": indices * 0,
        }
    )
    tracemalloc.start()
    actual = summaries._summarise_groups(shard, ["key"], rates, np.ones((1, 100)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < rates.nbytes / 2
    assert actual["mar"].to_numpy() == pytest.approx(1 - np.median(rates, axis=1))


def test_large_group_keeps_single_copy_of_residuals_in_memory():
    num_sessions = summaries.MAX_SESSIONS_TOGETHER
    rng = np.random.default_rng(0)
    rates = rng.random((num_sessions, 100))
    effects = rng.random((3, 100))
    indices = np.arange(num_sessions)
    shard = pa.table(
        {
            "key": indices * 0,
            "head_count": np.ones(num_sessions),
            "_cell": indices,
            "_effect": indices % 3,
        }
    )
    tracemalloc.start()
    (actual,) = summaries._summarise_groups(shard, ["key"], rates, effects).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * rates.nbytes
    fitted_means = rates * effects[indices % 3]
    expected = (
        1 - np.median(fitted_means),
        np.ptp(fitted_means, axis=0).mean(),
        fitted_means.sum() / 100,
    )
    assert (
        actual["mar"],
        actual["mar_range"],
        actual["expected_total"],
    ) == pytest.approx(expected, rel=1e-12)
