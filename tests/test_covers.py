"""Test sampled hit patterns against the exact distribution obtained by enumeration."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from turnout.model import covers

CYCLE_EDGES = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 1)]
THREE_FACTORS = [
    (1, 4, 6),
    (1, 5, 0),
    (2, 4, 0),
    (2, 0, 7),
    (3, 5, 6),
    (3, 0, 0),
    (0, 0, 7),
]
PARTLY_FORCED = [(1, 3), (2, 3), (2, 4), (0, 4), (0, 3)]


def sample_hits(*args) -> np.ndarray:
    hits, unconverged = covers.draw_hits(*args)
    assert not unconverged.any()
    return hits


@pytest.mark.parametrize("method", ["listed", "coupled", "tested"])
@pytest.mark.parametrize("intensity", [1.0, 0.05])
@pytest.mark.parametrize(
    "serves",
    [CYCLE_EDGES, THREE_FACTORS, PARTLY_FORCED],
    ids=["ring", "three", "forced"],
)
def test_pattern_frequencies_match_exact_probabilities(
    monkeypatch, serves, intensity, method
):
    if method != "listed":
        monkeypatch.setattr(covers, "LISTED_KNOTS", 0)
    if method == "tested":
        monkeypatch.setattr(
            covers.GibbsSampler, "fails_to_couple", lambda sampler: True
        )
    serves, num_draws = np.array(serves), 40_000
    probs = -np.expm1(-intensity * (1 + np.arange(len(serves)) % 3))
    weights = {
        pattern: np.where(pattern, probs, 1 - probs).prod()
        for pattern in itertools.product([False, True], repeat=len(serves))
        if {0, *serves[list(pattern)].ravel()} == {0, *serves.ravel()}
    }
    observed = Counter(
        map(
            tuple,
            sample_hits(
                np.arange(len(serves)), probs, serves, np.arange(num_draws)
            ).T.tolist(),
        )
    )
    assert set(observed) <= set(weights)
    expected = {
        pattern: num_draws * weight / sum(weights.values())
        for pattern, weight in weights.items()
    }
    chi_square = sum(
        (observed[pattern] - mean) ** 2 / max(mean, 5)
        for pattern, mean in expected.items()
    )
    assert chi_square < len(expected) + 4 * math.sqrt(2 * len(expected))


def test_long_cycle_matches_theoretical_hit_rate():
    """Adjacent edges cannot both be missed, so the hit rate follows from a 2 x 2 transfer matrix."""
    size, prob = 2_000, 0.1
    edges = np.column_stack([np.arange(size), np.roll(np.arange(size), 1)]) + 1
    hits = sample_hits(np.arange(size), np.full(size, prob), edges, np.arange(20))
    off_diag = math.sqrt(prob * (1 - prob))
    assert (hits | np.roll(hits, 1, axis=0)).all()
    assert hits.mean() == pytest.approx(
        np.linalg.eigh([[prob, off_diag], [off_diag, 0]])[1][0, 1] ** 2, abs=0.004
    )


@pytest.mark.parametrize(("chance", "converges"), [(0.1, True), (1e-4, False)])
def test_component_is_sampled_when_coupling_fails(chance, converges):
    """Use a 3-regular bipartite graph: every room and every month has three edges."""
    keys = np.arange(600)
    edges = np.column_stack(
        [1 + keys // 3, 201 + np.random.default_rng(0).permutation(keys) // 3]
    )
    assert (
        covers.GibbsSampler(keys, np.full(600, chance), edges).fails_to_couple().any()
    )
    hits, unconverged = covers.draw_hits(
        keys, np.full(600, chance), edges, np.arange(10)
    )
    assert all(len(set(edges[mask].ravel())) == 400 for mask in hits.T) and set(
        unconverged
    ) == {not converges}


def test_component_samples_are_independent_of_other_components_and_candidates():
    cycle = np.column_stack([np.arange(12), np.roll(np.arange(12), 1)]) + 1
    combined = sample_hits(
        np.arange(24), np.full(24, 0.2), np.vstack([cycle, cycle + 12]), np.arange(50)
    )
    assert (
        sample_hits(np.arange(12, 24), np.full(12, 0.2), cycle, np.array([7, 41]))
        == combined[12:, [7, 41]]
    ).all()
