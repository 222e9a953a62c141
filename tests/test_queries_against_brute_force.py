"""Test queries that cannot be expressed in SQL, using edge-case tables.

Results are compared with dense fits and brute-force summaries of the same bootstrap samples.
"""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from turnout.model.bootstrap import bootstrap_weights
from turnout.model.design import ADJUSTED_MODEL
from turnout.operators.reports import REPORT_GRAINS
from turnout.queries import (
    bias,
    cleaning,
    exchange,
    fitting,
    outliers,
    resampling,
    volume,
)
from turnout.queries.cleaning_sql import IS_LIVE
from turnout.queries.folder import DEFAULT_RUN_SETTINGS, read
from turnout.queries.outliers_sql import HISTORY_CTE
from turnout.schemas import REPORT, REPORT_MEASURES
from turnout.settings import Resampling

pytestmark = pytest.mark.usefixtures("cleaned_once")

SETTINGS = replace(DEFAULT_RUN_SETTINGS, resampling=Resampling(replicates=8, seed=5))


def pivot_by_iteration(df, index, values):
    return df.toPandas().pivot(index=index, columns="iteration", values=values)


def assert_summary_matches(report, sessions, expected, keys):
    columns = [*keys, *REPORT_MEASURES.names]
    assert_same_rows(
        report[columns],
        brute_force.summarize_by_group(sessions, expected, keys)[columns],
    )


def assert_all_grains_match(report, sessions, expected):
    report_pdf = report.toPandas()
    assert set(report_pdf.report_type) == set(REPORT_GRAINS)
    for report_type, keys in REPORT_GRAINS.items():
        assert_summary_matches(
            report_pdf[report_pdf.report_type == report_type], sessions, expected, keys
        )


def compute_refit_means(spark, sessions, adjustment):
    """Return fitted means from dense models with the adjustment factor, using the refit's new bootstrap samples."""
    labelled_pdf = sessions.assign(adjustment=adjustment)
    refit_resampling = replace(SETTINGS.resampling, seed=SETTINGS.resampling.seed + 1)
    weighted_df = bootstrap_weights(
        spark.createDataFrame(labelled_pdf), refit_resampling, ADJUSTED_MODEL.keys
    ).orderBy("session_id")
    weights = np.array([row.weights for row in weighted_df.collect()])
    return np.column_stack(
        [
            brute_force.fit_dense_model(labelled_pdf, ADJUSTED_MODEL.shared, column)[0]
            for column in weights.T
        ]
    )


@pytest.fixture(scope="module")
def run(spark, awkward_tables):
    return lambda query, **options: query(spark, awkward_tables, SETTINGS, **options)


@pytest.fixture(scope="module")
def sessions(run):
    return run(cleaning.model_sessions).orderBy("session_id").toPandas()


@pytest.fixture(scope="module")
def dense_fits(run, sessions):
    weights = pivot_by_iteration(
        run(resampling.bootstrap_weights), "session_id", "weight"
    ).to_numpy()
    return [
        brute_force.fit_dense_model(sessions, weights=column) for column in weights.T
    ]


@pytest.fixture(scope="module")
def expected(dense_fits):
    return np.column_stack([means for means, _ in dense_fits])


def test_coefficients(run, sessions):
    _, estimates = brute_force.fit_dense_model(sessions)
    actual = run(fitting.fit_poisson).toPandas().set_index("term")
    pd.testing.assert_frame_equal(
        actual.loc[estimates.index, estimates.columns], estimates, rtol=1e-6, atol=1e-9
    )


def test_month_effects_by_branch(run, sessions):
    actual = run(fitting.fit_poisson_by_branch).orderBy("model_month").toPandas()
    for branch, branch_sessions in sessions.groupby("branch_id"):
        month_coefficients = brute_force.fit_dense_model(branch_sessions)[
            1
        ].coefficient.reindex(sorted(set(branch_sessions.model_month)), fill_value=0)
        np.testing.assert_allclose(
            actual.month_effect[actual.branch_id == branch],
            np.exp(month_coefficients),
            rtol=1e-6,
        )


def test_class_adjusted_lift(run, sessions):
    means, _ = brute_force.fit_dense_model(
        sessions.fillna({"class_name": "no name"}), ["model_month", "class_name"]
    )
    totals = (
        sessions.assign(mean=means)
        .groupby(["branch_id", "instructor"])[["head_count", "mean"]]
        .sum()
    )
    actual = (
        run(fitting.class_adjusted_instructor_lift)
        .orderBy("branch_id", "instructor")
        .toPandas()
    )
    np.testing.assert_allclose(
        actual.lift, totals.head_count / totals["mean"], rtol=0.01
    )


def test_bootstrap_coefficients_and_summary(run, dense_fits):
    terms = run(resampling.fit_poisson_replicates)
    summary = run(resampling.coefficient_summary).orderBy("term").toPandas()
    for measure in ("coefficient", "p_value"):
        actual = pivot_by_iteration(terms, "term", measure)
        for iteration, (_, estimates) in enumerate(dense_fits):
            np.testing.assert_allclose(
                actual.loc[estimates.index, iteration], estimates[measure], 1e-6, 1e-9
            )
        np.testing.assert_allclose(
            summary[f"mean_{measure}"], actual.mean(axis=1), atol=1e-9
        )


def test_residual_scores_and_selected_replicate(run, sessions, expected):
    residuals = sessions.head_count.to_numpy()[:, None] - expected
    np.testing.assert_allclose(
        pivot_by_iteration(run(resampling.score_residuals), "session_id", "residual"),
        residuals,
        atol=1e-7,
    )
    replicate_pdf = (
        run(resampling.select_replicate, iteration=2).orderBy("session_id").toPandas()
    )
    np.testing.assert_allclose(replicate_pdf.residual, residuals[:, 2], atol=1e-7)


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (resampling.report_class_detail, REPORT_GRAINS["classDetail"]),
        (resampling.report_instructor, REPORT_GRAINS["instructor"]),
        (resampling.report_class, REPORT_GRAINS["class"]),
        (resampling.report_overall, ["week_key"]),
        (resampling.instructor_scorecard, ["branch_id", "instructor"]),
    ],
)
def test_individual_reports(run, sessions, expected, query, keys):
    assert_summary_matches(run(query).toPandas(), sessions, expected, keys)


def test_unioned_reports(run, sessions, expected):
    assert_all_grains_match(run(resampling.bootstrap_reports), sessions, expected)


def test_reports_adjusted_by_stored_bias(spark, run, sessions):
    adjustment = (
        run(bias.adjusted_attendance).orderBy("session_id").toPandas().adjustment
    )
    assert adjustment.nunique() == 3
    assert_all_grains_match(
        run(bias.refit_with_adjustment),
        sessions,
        compute_refit_means(spark, sessions, adjustment),
    )


def test_exported_documents_match_stored_rows(spark, awkward_tables):
    expected_sql = "SELECT report_id, report_type, week_key, CASE WHEN isfinite(mar) THEN mar END AS mar FROM stored_report"
    exported_df = exchange.export_report_documents(spark, awkward_tables)
    assert_same_rows(
        exported_df.drop("field_count", "document"),
        run_sql(expected_sql, awkward_tables),
    )


def assert_approx_quantile(estimate, values, quantile):
    lower = np.quantile(values, quantile - 0.01, method="lower")
    upper = np.quantile(values, quantile + 0.01, method="higher")
    assert lower - 1e-7 <= estimate <= upper + 1e-7


def test_approx_weekly_quantiles(run, sessions, expected):
    residuals = sessions.head_count.to_numpy()[:, None] - expected
    weeks = run(resampling.report_overall_approx).collect()
    assert len(weeks) == sessions.week_key.nunique()
    for week in weeks:
        for estimate, quantile in (
            (week.residual_p10, 0.1),
            (week.mar, 0.5),
            (week.residual_p90, 0.9),
        ):
            assert_approx_quantile(
                estimate, residuals[sessions.week_key == week.week_key], quantile
            )


def test_approx_quantile_bands(spark, awkward_tables):
    peers = run_sql(
        f"WITH {HISTORY_CTE} SELECT * FROM peers", awkward_tables
    ).to_pandas()
    groups = dict(list(peers.groupby(["dimension", "peer_value"]).head_count))
    bands = outliers.peer_quantile_band_approx(spark, awkward_tables).collect()
    assert {band[:2]: band.sessions for band in bands} == {
        peer: len(values) for peer, values in groups.items()
    }
    for band in bands:
        for estimate, quantile in (
            (band.band_low, 0.1),
            (band.band_median, 0.5),
            (band.band_high, 0.9),
        ):
            assert_approx_quantile(estimate, groups[band[:2]], quantile)


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, awkward_tables):
    expected_sql = f"""SELECT class_name, count(*) AS sessions,
            count(DISTINCT instructor) AS instructors, count(DISTINCT branch_id) AS branches
        FROM class_sessions WHERE {IS_LIVE} AND class_name IS NOT NULL GROUP BY class_name"""
    assert_same_rows(
        volume.instructors_per_class_approx(spark, awkward_tables),
        run_sql(expected_sql, awkward_tables),
    )


def test_bootstrap_means_are_consistent_with_point_estimate_and_standard_error(
    spark, medium_tables
):
    point_estimates = fitting.expected_attendance(spark, medium_tables).drop(
        "head_count"
    )
    scored_pdf = (
        cleaning.model_sessions(spark, medium_tables)
        .join(point_estimates, "session_id")
        .orderBy("session_id")
        .toPandas()
    )
    means = (
        resampling.score_residuals(spark, medium_tables)
        .toArrow()
        .to_pandas()
        .groupby("session_id")
        .expected
    )
    squared_residuals_by_cell = (scored_pdf.residual**2).groupby(
        brute_force.get_cell_keys(scored_pdf)
    )
    cell_size = squared_residuals_by_cell.transform("size")
    std_error = np.sqrt(squared_residuals_by_cell.transform("sum")) / cell_size
    is_centred = np.abs(means.mean().to_numpy() - scored_pdf.expected) < std_error / 2
    assert (is_centred & (means.std().to_numpy() / std_error).between(0.5, 2))[
        cell_size >= 10
    ].mean() > 0.95
