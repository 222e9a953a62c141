"""Brute-force reference implementations of the model and its summaries."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd


def get_cell_keys(sessions: pd.DataFrame) -> pd.Series:
    return sessions.room + "|" + sessions.hour_group + "|" + sessions.weekday_group


def fit_dense_model(
    sessions: pd.DataFrame,
    shared_factors: Sequence[str] = ("model_month",),
    weights: np.ndarray | None = None,
) -> tuple[np.ndarray, pd.DataFrame]:
    """Fit a Poisson GLM by IRLS on a dummy-coded matrix. Return per-session fitted means and per-term estimates."""
    weights = np.ones(len(sessions)) if weights is None else weights.astype(float)
    head_counts = sessions.head_count.to_numpy()
    factors = [
        get_cell_keys(sessions),
        *(sessions[column] for column in shared_factors),
    ]
    active_levels = [
        sorted(set(factor[weights * head_counts > 0])) for factor in factors
    ]
    active_masks = [
        factor.isin(levels).to_numpy()
        for factor, levels in zip(factors, active_levels, strict=True)
    ]
    terms = [
        (i, level)
        for i, levels in enumerate(active_levels)
        for level in levels[1 if i else 0 :]
    ]
    design_matrix = np.column_stack([factors[i] == level for i, level in terms]).astype(
        float
    )

    fit_mask = np.logical_and.reduce(active_masks) & (weights > 0)
    x = design_matrix[fit_mask]
    y = head_counts[fit_mask]
    w = weights[fit_mask]
    mean = (y + y.mean()) / 2
    for _ in range(25):
        information = x.T @ (x * (w * mean)[:, None])
        coefficient = (
            np.linalg.pinv(information) @ x.T @ (w * (mean * np.log(mean) + y - mean))
        )
        mean = np.exp(x @ coefficient)
    std_error = np.sqrt(np.diag(np.linalg.pinv(information)))
    p_value = [
        math.erfc(abs(z_score) / math.sqrt(2)) for z_score in coefficient / std_error
    ]

    n_cells = len(active_levels[0])
    effect = np.exp(
        design_matrix[:, n_cells:] @ coefficient[n_cells:]
    ) * np.logical_and.reduce(active_masks[1:])
    sums = pd.DataFrame(
        {
            "heads": weights * head_counts,
            "exposure": weights * effect,
            "drawn": weights,
        },
        sessions.index,
    )
    by_room = sums.groupby(sessions.room).transform("sum")
    by_cell = sums.groupby(factors[0]).transform("sum")
    cell_rate = (
        np.exp(design_matrix[:, :n_cells] @ coefficient[:n_cells]) * active_masks[0]
    )
    rate = np.where(
        by_cell.drawn > 0, cell_rate, (by_room.heads / by_room.exposure).fillna(0)
    )
    estimates = {"coefficient": coefficient, "std_error": std_error, "p_value": p_value}
    return rate * effect, pd.DataFrame(estimates, [level for _, level in terms])


def summarize_by_group(
    sessions: pd.DataFrame, expected: np.ndarray, keys: Sequence[str]
) -> pd.DataFrame:
    """Compute the report metrics per group from a sessions x resamples matrix of fitted means."""
    rows = []
    for indices in sessions.reset_index().groupby(list(keys)).indices.values():
        head_counts = sessions.head_count.to_numpy()[indices]
        residuals = head_counts[:, None] - expected[indices]
        rows.append(
            sessions.iloc[indices[0]][list(keys)].to_dict()
            | {
                "median_attendance": np.median(head_counts),
                "mar": np.median(residuals),
                "mar_p05": np.quantile(residuals.mean(axis=0), 0.05),
                "mar_p95": np.quantile(residuals.mean(axis=0), 0.95),
                "mar_range": (residuals.max(axis=0) - residuals.min(axis=0)).mean(),
                "num_classes": len(head_counts),
                "total_attendance": head_counts.sum(),
                "mar_mean": residuals.mean(),
                "expected_total": expected[indices].sum(axis=0).mean(),
            }
        )
    return pd.DataFrame(rows).dropna(subset=list(keys))
