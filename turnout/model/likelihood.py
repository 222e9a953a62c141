"""Numerical routines for one iteration of the fit.

The number of cells grows with the chain, while shared terms such as months are few. Given the shared effects,
each cell's optimal rate has a closed form, so cell rates are profiled out and Newton's method runs on the
shared terms alone. The gradient and curvature are sums over cells, so tasks can compute partial sums.

Shapes: ``log_effects`` is fits x terms x resamples. A term with no attendance has log effect -inf.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Typical data converge in about five iterations. Sparse data with zeros can make effects diverge slowly.
MAX_PASSES = 400
STEP_TOLERANCE = 1e-5
GAIN_TOLERANCE = 1e-9
GAP_TOLERANCE = 1e-4
FLAT_CURVATURE = 1e-12

# Work is chunked to limit dense arrays to roughly this many entries.
DENSE_ENTRIES = 4_000_000

# If a Newton step would move two log means ``step_range`` apart, the likelihood is guaranteed to increase over the
# first SAFE_MARGIN + log(1 + step_range) of that distance (based on Bach 2010, "Self-concordant analysis for
# logistic regression"). Damping the step to this bound avoids extra passes for a line search.
SAFE_MARGIN = 0.7


@dataclass(frozen=True)
class Totals:
    """Totals for complete cells, with one row per cell and combination of shared terms, sorted by fit and cell."""

    fit: np.ndarray
    cell: np.ndarray
    terms: np.ndarray
    sessions: np.ndarray
    drawn: np.ndarray
    observed: np.ndarray

    def multipliers(self, log_effects: np.ndarray) -> np.ndarray:
        """Return the product of each row's shared effects."""
        return np.exp(log_effects)[self.fit[:, None], self.terms].prod(axis=1)

    def rates(self, multipliers: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the rate for each group at which expected attendance equals observed attendance."""
        return safe_divide(
            sum_by(groups, self.observed), sum_by(groups, self.drawn * multipliers)
        )

    def fitted(self, log_effects: np.ndarray) -> np.ndarray:
        """Return each row's expected attendance summed over its draws."""
        multipliers = self.multipliers(log_effects)
        return self.rates(multipliers, self.cell)[self.cell] * multipliers * self.drawn

    def by_term(
        self, groups: np.ndarray, values: np.ndarray, num_groups: int, num_terms: int
    ) -> np.ndarray:
        """Sum ``values`` by group and shared term."""
        size = num_groups * num_terms
        sums = sum(
            sum_by(groups * num_terms + term, values, size) for term in self.terms.T
        )
        return sums.reshape(num_groups, num_terms, -1)

    def by_cell_and_term(
        self, values: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Sum ``values`` by cell and term, yielding (fit, cell slice, term IDs, sums) per chunk of a fit's cells."""
        chunk_size = max(1, DENSE_ENTRIES // ((self.terms.max() + 1) * values.shape[1]))
        starts = np.flatnonzero(
            np.diff(self.fit, prepend=-1) | np.diff(self.cell // chunk_size, prepend=-1)
        )
        for start, end in pairwise([*starts, len(values)]):
            term_ids, inverse = np.unique(self.terms[start:end], return_inverse=True)
            cell_start, cell_end = self.cell[start], self.cell[end - 1] + 1
            groups = (self.cell[start:end, None] - cell_start) * len(
                term_ids
            ) + inverse.reshape(end - start, -1)
            sums = sum(
                sum_by(
                    group, values[start:end], (cell_end - cell_start) * len(term_ids)
                )
                for group in groups.T
            )
            yield self.fit[start], slice(cell_start, cell_end), term_ids, sums.reshape(
                cell_end - cell_start, len(term_ids), -1
            )


def sum_by(groups: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    """Sum the rows of a matrix by group ID. Groups of equal size are summed in one vectorised operation."""
    if values.shape[1] == 1:
        return np.bincount(groups, values[:, 0], size)[:, None]
    counts = np.bincount(groups, minlength=size)
    order = np.argsort(groups, kind="stable")
    starts = np.cumsum(counts) - counts
    sums = np.zeros((len(counts), values.shape[1]))
    for count in np.unique(counts[counts > 0]):
        group_ids = np.flatnonzero(counts == count)
        sums[group_ids] = values[order[starts[group_ids, None] + np.arange(count)]].sum(
            axis=1
        )
    return sums


def safe_divide(numerator: np.ndarray | float, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is 0."""
    return numerator / np.where(denominator > 0, denominator, np.inf)


def moments(totals: Totals, log_effects: np.ndarray) -> np.ndarray:
    """Return observed attendance, fitted attendance and an information matrix row for each fit and term.

    The information matrix covers the shared terms after profiling out the cell rates (the Schur complement).
    """
    num_fits, num_terms, width = log_effects.shape
    fitted = totals.fitted(log_effects)
    pair_sums = (
        totals.by_term(
            totals.fit * num_terms + term, fitted, num_fits * num_terms, num_terms
        )
        for term in totals.terms.T
    )
    information = sum(pair_sums).reshape(num_fits, num_terms, num_terms, width)
    margins = [
        totals.by_term(totals.fit, totals.observed, num_fits, num_terms),
        np.einsum("fttb->ftb", information).copy(),
    ]

    scales = np.sqrt(sum_by(totals.cell, fitted))
    for fit, cells, term_ids, sums in totals.by_cell_and_term(fitted):
        scaled_sums = safe_divide(sums, scales[cells, None]).T.copy()
        information[fit, term_ids[:, None], term_ids] -= (
            scaled_sums @ scaled_sums.swapaxes(1, 2)
        ).T
    return np.concatenate([np.stack(margins, axis=2), information], axis=2)


def unpack_moments(
    moment_sums: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ``moments`` output into observed, fitted and information arrays, indexed first by fit and resample."""
    moment_sums = np.moveaxis(moment_sums, 3, 1)
    return moment_sums[..., 0], moment_sums[..., 1], moment_sums[..., 2:]


def invert_information(information: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Compute the pseudo-inverse over terms with attendance. Unidentifiable directions contribute 0."""
    scale = safe_divide(1.0, np.sqrt(observed))
    scale = scale[..., :, None] * scale[..., None, :]
    eigenvalues, eigenvectors = np.linalg.eigh(np.nan_to_num(information * scale))
    reciprocals = safe_divide(
        1.0, np.where(eigenvalues > FLAT_CURVATURE, eigenvalues, 0.0)
    )
    return (
        (eigenvectors * reciprocals[..., None, :])
        @ eigenvectors.swapaxes(-1, -2)
        * scale
    )


def initial_estimate(moment_sums: np.ndarray) -> np.ndarray:
    """Compute initial log effects from the ``moments`` evaluated with all log effects at 0."""
    observed, fitted, _ = unpack_moments(moment_sums)
    with np.errstate(divide="ignore"):
        return np.log(safe_divide(observed, fitted)).swapaxes(1, 2)


def newton_step(
    moment_sums: np.ndarray, log_effects: np.ndarray, factors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take a damped Newton step. Return the new log effects, which fits converged and which can still improve."""
    observed, fitted, information = unpack_moments(moment_sums)
    gradient = observed - fitted
    step = np.einsum(
        "...st,...t->...s", invert_information(information, observed), gradient
    )
    step_range = factors * np.ptp(step, axis=-1)
    safe_range = SAFE_MARGIN + np.log1p(step_range)
    damped_step = step * (safe_range / np.maximum(step_range, safe_range))[..., None]

    is_stationary = (step_range < STEP_TOLERANCE) | (
        (gradient * step).sum(axis=-1) < GAIN_TOLERANCE
    )
    converged = is_stationary & (
        np.abs(gradient) <= GAP_TOLERANCE * np.maximum(observed, 1)
    ).all(axis=-1)
    return (
        log_effects + damped_step.swapaxes(1, 2),
        converged.all(axis=1),
        ~(converged | np.isnan(step_range)).all(axis=1),
    )


def maximise(
    moments_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int, int],
    factors: int,
    passes: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood log effects for all fits and resamples, and a convergence flag per fit.

    A fit whose sums overflow is returned as NaN and unconverged, without affecting the others. Set ``passes``
    to use a lower iteration limit than the default ``MAX_PASSES``.
    """
    estimate = initial_estimate(moments_fn(np.zeros(shape)))
    for _ in range(passes or MAX_PASSES):
        estimate, converged, active = newton_step(
            moments_fn(estimate), estimate, factors
        )
        if not active.any():
            break
    return estimate, converged
