import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression

from tests.brute_force import get_cell_keys, fit_dense_model
from tests.building import collect_by_key, chain, modelled, table
from turnout.errors import ConvergenceError
from turnout.model import likelihood
from turnout.model.bootstrap import bootstrap_weights
from turnout.model.branches import fit_poisson_by_branch
from turnout.model.class_effects import fit_class_effects
from turnout.model.design import ADJUSTED_MODEL
from turnout.model.fit import (
    attach_expected,
    fit_poisson,
    fit_poisson_replicates,
    select_replicate,
)
from turnout.model.forecast import load_model, predict, save_model
from turnout.model.inference import ESTIMATES, coefficient_summary, coefficients
from turnout.settings import Resampling


def tiny(spark, *rows):
    """Build a sessions DataFrame from (room, hour group, month, head count) tuples."""
    schema = "session_id int, room string, hour_group string, model_month string, head_count double"
    df = table(
        spark, schema, *((session_id, *row) for session_id, row in enumerate(rows))
    )
    return df.selectExpr(
        "*", "'M-W' AS weekday_group", "bigint(ascii(room)) AS branch_id"
    )


def collect_sorted_by_id(scored_df, column="expected"):
    return np.array(
        [value for _, value in sorted(collect_by_key(scored_df, column).items())]
    )


def fitted(sessions):
    return collect_sorted_by_id(select_replicate(sessions, fit_poisson(sessions)))


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [
        pytest.param(
            [("a", "1", 10), ("a", "2", 20), ("b", "1", 30), ("b", "2", 40)],
            [12, 18, 28, 42],
            id="plain",
        ),
        pytest.param([("a", "1", 7.5)], [7.5], id="one session"),
        pytest.param([("a", "1", 0), ("b", "2", 0)], [0, 0], id="nobody came"),
        pytest.param(
            [("a", "1", 0), ("a", "2", 4), ("a", "2", 6), ("b", "1", 0)],
            [0, 5, 5, 0],
            id="empty month",
        ),
        pytest.param(
            [("a", "1", 2), ("a", "1", 4), ("b", "2", 9)],
            [3, 3, 9],
            id="months not linked",
        ),
        pytest.param(
            [("a", "1", 0), ("a", "2", 8), ("b", "1", 5)],
            [0, 8, 5],
            id="no finite maximum",
        ),
        pytest.param(
            [("a", "1", 1), ("a", "2", 1e9), ("b", "1", 1e9)],
            [1, 1e9, 1e9],
            id="far from the start",
        ),
    ],
)
def test_fitted_means_match_hand_computed_values(spark, rows, wanted):
    sessions = tiny(
        spark, *((room, "Noon", month, head_count) for room, month, head_count in rows)
    )
    assert fitted(sessions) == pytest.approx(wanted, rel=1e-6, abs=1e-7)


def test_fit_raises_convergence_error_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError, match="did not converge"):
        fit_poisson(modelled(spark, chain()))


def test_means_and_estimates_match_dense_fit(spark, as_if_huge):
    sessions = chain()
    means, estimates = fit_dense_model(sessions)
    fit = fit_poisson(modelled(spark, sessions))
    assert collect_sorted_by_id(
        select_replicate(modelled(spark, sessions), fit)
    ) == pytest.approx(means, abs=1e-8)

    actual = coefficients(fit).toPandas().set_index("term")
    pd.testing.assert_frame_equal(
        actual.loc[estimates.index, list(ESTIMATES)], estimates, rtol=1e-6, atol=1e-9
    )
    unestimated_terms = actual.drop(estimates.index)
    assert unestimated_terms.coefficient.dropna().to_dict() == {"202411": 0}
    assert unestimated_terms[["std_error", "p_value"]].isna().all(axis=None)
    assert actual.groupby("term_kind").sessions.sum().to_dict() == {
        "cell": len(sessions),
        "month": len(sessions),
    }


def test_means_match_spark_ml_poisson_regression(spark):
    sessions = modelled(spark, chain(300).query("classroom != 'Cellar'"))
    with_cell_df = sessions.selectExpr(
        "*", "concat(room, hour_group, weekday_group) AS cell"
    )
    encoded_df = (
        RFormula(formula="head_count ~ cell + model_month")
        .fit(with_cell_df)
        .transform(with_cell_df)
    )
    predictions = (
        GeneralizedLinearRegression(family="poisson", tol=1e-10)
        .fit(encoded_df)
        .transform(encoded_df)
    )
    assert fitted(sessions) == pytest.approx(
        collect_sorted_by_id(predictions, "prediction"), abs=1e-6
    )


def test_each_bootstrap_replicate_matches_weighted_dense_fit(spark, as_if_huge):
    sessions_pdf = chain(300)
    sessions_pdf["adjustment"] = sessions_pdf.class_name.map(
        {"Spin": "Group2", "Row": "Group1"}
    ).fillna("Group0")
    groups = table(
        spark,
        "session_id string, adjustment string",
        *zip(sessions_pdf.session_id, sessions_pdf.adjustment, strict=True)
    )
    sessions = modelled(spark, sessions_pdf).join(groups, "session_id")
    weighted_df = bootstrap_weights(sessions, Resampling(6), ADJUSTED_MODEL.keys)
    weights = collect_sorted_by_id(weighted_df, "weights")
    fit = fit_poisson_replicates(weighted_df, 6, ADJUSTED_MODEL)
    predictions = collect_sorted_by_id(attach_expected(sessions, fit))
    terms = coefficients(fit).toPandas()

    assert (terms.drawn == 0).any()
    assert terms.p_value[terms.drawn == 0].isna().all()
    for iteration, actual in terms.set_index("term").groupby("iteration"):
        means, estimates = fit_dense_model(
            sessions_pdf, ADJUSTED_MODEL.shared, weights[:, iteration]
        )
        assert predictions[:, iteration] == pytest.approx(means, abs=1e-7)
        pd.testing.assert_frame_equal(
            actual.loc[estimates.index, list(ESTIMATES)],
            estimates,
            rtol=1e-6,
            atol=1e-9,
        )
        cell_weights = (
            pd.Series(weights[:, iteration]).groupby(get_cell_keys(sessions_pdf)).sum()
        )
        assert actual.drawn[cell_weights.index].tolist() == cell_weights.tolist()

    summary = (
        coefficient_summary(coefficients(fit)).toPandas().set_index("term").sort_index()
    )
    averages = terms.groupby("term")[["coefficient", "p_value"]].mean()
    np.testing.assert_allclose(summary[["mean_coefficient", "mean_p_value"]], averages)


@pytest.mark.parametrize("huge", [False, True])
def test_per_branch_fits_match_independent_dense_fits(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    sessions = chain()
    actual = fit_poisson_by_branch(modelled(spark, sessions)).toPandas()
    actual = actual.set_index(["branch_id", "model_month"]).sort_index()
    for branch, branch_sessions in sessions.groupby("branch_id"):
        _, estimates = fit_dense_model(branch_sessions)
        later_month_effects = np.exp(estimates.coefficient[["202412", "202501"]])
        assert actual.month_effect[branch].tolist() == pytest.approx(
            [1, *later_month_effects]
        )
        assert (
            actual.observed_total[branch].tolist()
            == branch_sessions.groupby("model_month").head_count.sum().tolist()
        )


@pytest.mark.parametrize("across_tasks", [False, True])
def test_degenerate_branches_do_not_block_other_fits(spark, monkeypatch, across_tasks):
    if across_tasks:
        monkeypatch.setattr("turnout.model.branches.MAX_TOTALS_IN_TASK", 0)
    rows = [
        ("a", "Noon", "1", 0),
        ("a", "Noon", "2", 4),
        ("a", "Noon", "3", 6),
        ("b", "Noon", "1", 0),
    ]
    unbounded_rows = [
        ("c", "Noon", "1", 0),
        ("c", "Noon", "2", 8),
        ("c", "Night", "1", 5),
    ]
    overflow_rows = [
        ("d", "Noon", "1", 1e308),
        ("d", "Noon", "1", 1e308),
        ("d", "Noon", "2", 3),
    ]
    sessions = tiny(spark, *rows, *unbounded_rows, *overflow_rows)
    effects = (
        fit_poisson_by_branch(sessions).orderBy("branch_id", "model_month").collect()
    )
    assert [row.month_effect for row in effects[:5]] == [
        0,
        1,
        pytest.approx(1.5),
        None,
        1,
    ]
    assert [row.converged for row in effects[:4] + effects[-2:]] == [True] * 4 + [
        False
    ] * 2


def test_distributed_branch_fit_collects_only_single_rows_to_driver(spark, monkeypatch):
    sessions = modelled(spark, chain())
    single_task_pdf = (
        fit_poisson_by_branch(sessions).orderBy("branch_id", "model_month").toPandas()
    )
    original_collect = type(sessions).collect
    collected = []

    def record_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    with monkeypatch.context() as patch:
        patch.setattr("turnout.model.branches.MAX_TOTALS_IN_TASK", 0)
        patch.setattr(type(sessions), "collect", record_collect)
        for method_name in ("toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(sessions), method_name, None)
        distributed_df = fit_poisson_by_branch(sessions).orderBy(
            "branch_id", "model_month"
        )
    assert max(map(len, collected)) == 1
    pd.testing.assert_frame_equal(distributed_df.toPandas(), single_task_pdf, rtol=1e-7)


@pytest.mark.parametrize("huge", [False, True])
def test_class_effects_approximate_dense_fit(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    sessions = chain()
    sessions.loc[sessions.class_name == "Row", "head_count"] = 0.0
    fit = fit_class_effects(modelled(spark, sessions))
    predictions = pd.Series(collect_sorted_by_id(fit.score(modelled(spark, sessions))))

    filled_pdf = sessions.fillna({"class_name": "no name"})
    assert fit.largest_gap <= 1e-3
    for factor in (
        get_cell_keys(filled_pdf),
        filled_pdf.model_month,
        filled_pdf.class_name,
    ):
        np.testing.assert_allclose(
            predictions.groupby(factor).sum(),
            filled_pdf.head_count.groupby(factor).sum(),
            rtol=1e-3,
        )
    np.testing.assert_allclose(
        predictions,
        fit_dense_model(filled_pdf, ["model_month", "class_name"])[0],
        rtol=0.01,
    )


def test_saved_model_predictions_fall_back_from_cell_to_room_to_null(spark, tmp_path):
    training_df = tiny(
        spark, ("a", "Noon", "1", 10), ("a", "Noon", "2", 20), ("a", "Night", "2", 60)
    )
    save_model(fit_poisson(training_df), str(tmp_path))
    scoring_rows = [
        ("a", "Night", "1"),
        ("a", "Noon", "9"),
        ("a", "Noon", "0"),
        ("a", "Morning", "1"),
    ]
    scoring_rows += [("b", "Noon", "1"), (None, None, None)]
    predictions = predict(
        tiny(spark, *((*row, None) for row in scoring_rows)),
        load_model(spark, str(tmp_path)),
    )
    assert collect_sorted_by_id(predictions, "basis").tolist() == [
        "cell",
        "cell",
        "cell",
        "room",
        "none",
        "none",
    ]
    assert collect_sorted_by_id(predictions).tolist() == pytest.approx(
        [30, 20, 20, 18, None, None]
    )
