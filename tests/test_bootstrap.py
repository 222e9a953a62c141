import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.building import collect_by_key, chain, modelled, table
from tests.comparing import assert_same_rows
from turnout.errors import ResamplingError
from turnout.model import bootstrap, knots, lanes
from turnout.model.bootstrap import bootstrap_weights
from turnout.model.design import BASE_MODEL
from turnout.model.totals import require_every_level, resampled_totals
from turnout.plans.modelling import fit_model
from turnout.scale.workspace import checkpoint
from turnout.settings import Resampling


def collect_weight_matrix(weighted_df):
    """Collect the weights as a (sessions, resamples) matrix, ordered by session ID."""
    return np.array(
        [
            weights
            for _, weights in sorted(collect_by_key(weighted_df, "weights").items())
        ]
    )


def make_sessions_df(spark, rooms, months=None):
    rows = zip(rooms, months or ["one"] * len(rooms), strict=True)
    rows_with_ids = ((f"{i:05d}", *row) for i, row in enumerate(rows))
    return table(spark, "session_id string, room string, month string", *rows_with_ids)


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the limits so that each partition holds many blocks and rooms must be split."""
    monkeypatch.setattr(lanes, "BLOCK_SESSIONS", 45)
    monkeypatch.setattr(lanes, "MAX_LANES", 4)


def test_resamples_are_full_size_and_cover_every_level(spark, small_blocks):
    sessions = chain()
    sessions.loc[300, "model_month"] = "203001"
    weights = collect_weight_matrix(
        bootstrap_weights(modelled(spark, sessions), Resampling())
    )
    assert weights.shape == (len(sessions), 100)
    assert (weights.sum(axis=0) == len(sessions)).all()
    for factor in BASE_MODEL.keys:
        assert all(
            weights[rows].sum(axis=0).min() > 0
            for rows in sessions.groupby(factor).indices.values()
        )
    frequencies = [(weights == count).mean() for count in range(3)]
    assert frequencies == pytest.approx([1 / math.e] * 2 + [0.5 / math.e], abs=0.01)
    assert np.abs(np.corrcoef(weights.T) - np.eye(100)).max() < 0.25


def test_seeded_weights_are_independent_of_order_partitioning_and_resample_count(
    spark, small_blocks, request
):
    sessions = chain()
    baseline = collect_weight_matrix(
        bootstrap_weights(modelled(spark, sessions), Resampling(10))
    )
    assert (
        baseline
        != collect_weight_matrix(
            bootstrap_weights(modelled(spark, sessions), Resampling(10, seed=7))
        )
    ).any()
    request.getfixturevalue("as_if_huge")
    shuffled_df = modelled(spark, sessions.sample(frac=1, random_state=0)).repartition(
        5
    )
    assert (
        collect_weight_matrix(bootstrap_weights(shuffled_df, Resampling(4)))
        == baseline[:, :4]
    ).all()


@pytest.mark.parametrize(
    ("rooms", "months", "block_sessions"),
    [
        ("abbccc", "xxxxxx", 3),
        ("aabbbb", "xyxxxx", 2),
        ("abcdee", "xxxxxx", 6),
        ("aabbbb", "xyyzzx", 4),
    ],
)
def test_distribution_matches_rejection_sampling(
    spark, monkeypatch, rooms, months, block_sessions
):
    monkeypatch.setattr(lanes, "BLOCK_SESSIONS", block_sessions)
    monkeypatch.setattr(lanes, "MAX_LANES", 2)
    monkeypatch.setattr(bootstrap, "CANDIDATES_PER_PASS", 30_000)
    valid_samples = [
        sample
        for sample in itertools.product(range(6), repeat=6)
        if all({factor[i] for i in sample} == set(factor) for factor in (rooms, months))
    ]
    outcome_counts = Counter(
        tuple(np.bincount(sample, minlength=6)) for sample in valid_samples
    )

    resampling = Resampling(12_000, max_tries=100_000)
    weights = collect_weight_matrix(
        bootstrap_weights(
            make_sessions_df(spark, rooms, months), resampling, ["room", "month"]
        )
    )
    observed = Counter(map(tuple, weights.T))
    assert set(observed) <= set(outcome_counts)
    expected = {
        outcome: n / len(valid_samples) * resampling.replicates
        for outcome, n in outcome_counts.items()
    }
    chi_square = sum(
        (observed[outcome] - mean) ** 2 / mean for outcome, mean in expected.items()
    )
    assert chi_square < len(expected) + 4 * math.sqrt(2 * len(expected))


@pytest.mark.parametrize("busy_sessions", [0, 700])
def test_many_single_session_rooms_do_not_exhaust_retries(spark, busy_sessions):
    sessions = make_sessions_df(
        spark, [f"once{i}" for i in range(300)] + ["busy"] * busy_sessions
    )
    weights = collect_weight_matrix(
        bootstrap_weights(sessions, Resampling(max_tries=200), ["room", "month"])
    )
    assert weights[:300].min() == 1
    assert (weights.sum(axis=0) == 300 + busy_sessions).all()


def test_retry_limit_error_lists_rare_levels(spark):
    sessions = make_sessions_df(
        spark, ["room"] * 200, [f"stray{i:02d}" for i in range(40)] + ["usual"] * 160
    )
    with pytest.raises(
        ResamplingError,
        match=r"0 of 300 resamples.*40 levels.*month='stray00' \(1 sessions\)",
    ):
        bootstrap_weights(
            sessions, Resampling(fraction=0.1, max_tries=300), ["room", "month"]
        )


def test_fraction_reduces_resample_size(spark):
    weights = collect_weight_matrix(
        bootstrap_weights(
            make_sessions_df(spark, "ab" * 50), Resampling(5, fraction=0.255), ["room"]
        )
    )
    assert (weights.sum(axis=0) == 25).all()
    with pytest.raises(ResamplingError, match="fewer than the levels of room"):
        bootstrap_weights(
            make_sessions_df(spark, "abcd"), Resampling(fraction=0.5), ["room"]
        )


@pytest.mark.parametrize("thin_months", [30, 500])
def test_resamples_cover_all_sparse_months(spark, small_blocks, thin_months):
    months = [f"m{i % thin_months}" for i in range(thin_months * 3 // 2)] + [
        "usual"
    ] * 400
    rooms = [
        f"r{room_id}" for room_id in np.random.default_rng(0).zipf(1.3, len(months))
    ]
    weights = collect_weight_matrix(
        bootstrap_weights(
            make_sessions_df(spark, rooms, months),
            Resampling(max_tries=400),
            ["room", "month"],
        )
    )
    assert (weights.sum(axis=0) == len(months)).all()
    for factor in map(np.array, (rooms, months)):
        assert all(
            weights[factor == level].sum(axis=0).min() > 0 for level in set(factor)
        )


def test_sampling_components_across_tasks_matches_single_task(
    spark, monkeypatch, request
):
    """Use 20 disjoint cycles in which every room and every month has two sessions."""
    rooms = [f"r{cycle}-{step // 2}" for cycle in range(20) for step in range(14)]
    months = [
        f"m{cycle}-{(step + 1) % 14 // 2}" for cycle in range(20) for step in range(14)
    ]
    sessions = make_sessions_df(spark, rooms, months)
    resampling = Resampling(4, max_tries=None)
    single_task_weights = collect_weight_matrix(
        bootstrap_weights(sessions, resampling, ["room", "month"])
    )

    captured = []
    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(knots, "SESSIONS_PER_TASK", 70)
    monkeypatch.setattr(
        bootstrap,
        "tie_knots",
        lambda *args: captured.append(knots.tie_knots(*args)) or captured[-1],
    )
    assert (
        collect_weight_matrix(
            bootstrap_weights(sessions, resampling, ["room", "month"])
        )
        == single_task_weights
    ).all()
    assignments = (
        captured[-1][1]
        .table.selectExpr("web", "spark_partition_id()")
        .distinct()
        .collect()
    )
    assert (
        len(assignments) == len(dict(assignments)) == 20
        and len(set(dict(assignments).values())) == 4
    )


@pytest.mark.parametrize("own_months", [True, False])
def test_finds_the_only_valid_resample(spark, own_months):
    """Each session has a unique month or room, so the only valid resample draws every session once."""
    unique = [str(i) for i in range(300 if own_months else 2_400)]
    shared = [str(i % 3) for i in range(len(unique))]
    sessions = (
        make_sessions_df(spark, shared, unique)
        if own_months
        else make_sessions_df(spark, unique, shared)
    )
    assert (
        collect_weight_matrix(
            bootstrap_weights(sessions, Resampling(max_tries=400), ["room", "month"])
        )
        == 1
    ).all()


def test_samples_tightly_coupled_component_among_many_single_session_rooms(spark):
    rooms = [f"r{i // 3}" for i in range(150)] + [f"once{i}" for i in range(1_500)]
    months = [f"m{i // 3}" for i in np.random.default_rng(0).permutation(150)] + [
        "usual"
    ] * 1_500
    resampling = Resampling(10, max_tries=None)
    weights = collect_weight_matrix(
        bootstrap_weights(
            make_sessions_df(spark, rooms, months), resampling, ["room", "month"]
        )
    )
    assert weights.sum(axis=0).tolist() == [len(rooms)] * 10
    for factor in map(np.array, (rooms, months)):
        assert all(
            weights[factor == level].sum(axis=0).min() > 0 for level in set(factor)
        )


def test_rejects_totals_with_missing_level(spark):
    weighted_df = modelled(spark, chain()).selectExpr(
        "*", "array(int(room != '2_Roof'), int(hour_group != 'null')) AS weights"
    )
    with pytest.raises(ResamplingError, match="2 times, for example hour_group=null"):
        require_every_level(resampled_totals(weighted_df, BASE_MODEL), BASE_MODEL)


def test_fit_samples_and_aggregates_weights_in_one_map_in_arrow(
    spark, small_blocks, monkeypatch
):
    sessions, plans = modelled(spark, chain()), []
    expected_df = resampled_totals(
        bootstrap_weights(sessions, Resampling(5)), BASE_MODEL
    )

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr("turnout.model.totals.checkpoint", record_plan_and_checkpoint)
    actual_df = fit_model(sessions, Resampling(5)).totals
    assert {plan.count("MapInArrow") for plan in plans} == {1}
    columns = (
        *BASE_MODEL.keys,
        "sessions",
        "hex(drawn) AS drawn",
        "hex(observed) AS observed",
    )
    assert_same_rows(actual_df.selectExpr(*columns), expected_df.selectExpr(*columns))
