from functools import partial

import numpy as np
import pytest

from turnout.model import likelihood

MONTHS, GROUPS, RESAMPLES = 6, 3, 50


def make_sparse_totals(rng, outlier_offset):
    """Few sessions to a cell and half of them empty, so that many resamples have no finite maximum."""
    size = rng.integers(20, 120)
    _, cell = np.unique(np.sort(rng.integers(0, 50, size)), return_inverse=True)
    terms = np.column_stack(
        [
            rng.integers(0, MONTHS, size),
            MONTHS + rng.choice(GROUPS, size, p=[0.8, 0.1, 0.1]),
        ]
    )
    head_counts = rng.poisson(np.exp(rng.normal(2, 1.5, size))) * (
        rng.random(size) < 0.5
    )
    head_counts[rng.integers(size)] += outlier_offset
    weights = rng.poisson(1, (size, RESAMPLES)).astype(float)
    return likelihood.Totals(
        np.zeros(size, int),
        cell,
        terms,
        np.ones(size),
        weights,
        weights * head_counts[:, None],
    )


@pytest.mark.parametrize("typo", [0, 10**4, 10**9])
def test_sparse_resamples_converge_to_observed_totals(typo):
    rng = np.random.default_rng(typo)
    for _ in range(25):
        compute_moments = partial(likelihood.moments, make_sparse_totals(rng, typo))
        log_effects, converged = likelihood.maximise(
            compute_moments, (1, MONTHS + GROUPS, RESAMPLES), factors=2
        )
        observed, fitted, _ = likelihood.unpack_moments(compute_moments(log_effects))
        assert converged
        np.testing.assert_allclose(fitted, observed, rtol=1e-6, atol=1e-6)
