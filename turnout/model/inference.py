"""Coefficients of a fit, with standard errors and p-values.

The cell block of the information matrix is diagonal, so the covariance of the shared terms is the inverse
of the reduced matrix already used for fitting. Each cell's variance is derived from that covariance and
the cell's own rows. The full matrix, with one row per cell, is never materialised.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.model import likelihood
from turnout.model.fit import PoissonFit, sum_over_cells, summed_moments
from turnout.scale.batches import (
    Batches,
    find_group_starts,
    to_arrays,
    align_batches_to_groups,
)
from turnout.schemas import (
    DOUBLE,
    DOUBLE_ARRAY,
    INT,
    LONG,
    STRING,
    build_schema,
    select_fields,
)

TERM_KINDS = {"model_month": "month"}
ESTIMATES = ("coefficient", "std_error", "p_value")
PER_RESAMPLE = ("drawn", *ESTIMATES)
COEFFICIENTS = build_schema(
    iteration=INT,
    term_kind=STRING,
    term=STRING,
    sessions=LONG,
    drawn=LONG,
    **dict.fromkeys(ESTIMATES, DOUBLE),
)


def coefficients(fit: PoissonFit) -> DataFrame:
    """Return the coefficients of a chain-wide fit, one row per resample and term.

    A session's log mean is its cell's coefficient plus those of its shared terms. Each factor's first
    level with attendance is its reference level, with coefficient 0. Terms with no attendance have null
    estimates, and an unsampled cell has only a fallback coefficient.
    """
    if not fit.design.terms:
        return fit.totals.sparkSession.createDataFrame([], COEFFICIENTS)
    return reduce(DataFrame.unionByName, map(_compute_part_coefficients, fit.parts()))


def _compute_part_coefficients(fit: PoissonFit) -> DataFrame:
    observed, _, information = likelihood.unpack_moments(
        summed_moments(fit.totals, fit.design, fit.log_effects)
    )
    non_baseline = ~fit.design.baselines(fit.log_effects).swapaxes(1, 2)
    (covariance,) = likelihood.invert_information(information, observed * non_baseline)
    explode_sql = (
        f"posexplode(arrays_zip({', '.join(PER_RESAMPLE)})) AS (iteration, entry)"
    )
    return (
        _cell_terms(fit, covariance)
        .unionByName(_shared_terms(fit, covariance))
        .selectExpr("term_kind", "term", "sessions", explode_sql)
        .selectExpr(
            f"iteration + {fit.design.resamples.start} AS iteration",
            "term_kind",
            "term",
            "sessions",
            "entry.*",
        )
        .withColumn("drawn", F.expr("bigint(drawn)"))
    )


def coefficient_summary(replicate_coefficients: DataFrame) -> DataFrame:
    """Average each term's coefficient and p-value across resamples, ignoring nulls."""
    return replicate_coefficients.groupBy("term_kind", "term", "sessions").agg(
        F.expr("avg(coefficient) AS mean_coefficient"),
        F.expr("avg(p_value) AS mean_p_value"),
    )


def _wald_estimates(
    coefficient: np.ndarray, variance: np.ndarray
) -> dict[str, pa.Array]:
    """Return Wald estimates as arrays, with nulls where log(0) or a zero variance leaves them undefined."""
    coefficient = np.where(np.isfinite(coefficient), coefficient, np.nan)
    std_error = np.sqrt(np.where(variance > 0, variance, np.nan))
    scaled_z = np.abs(coefficient / std_error).ravel() / math.sqrt(2)
    p_value = np.fromiter(
        map(math.erfc, scaled_z.tolist()), np.float64, len(scaled_z)
    ).reshape(coefficient.shape)
    return dict(
        zip(ESTIMATES, map(to_arrays, (coefficient, std_error, p_value)), strict=True)
    )


def _cell_terms(fit: PoissonFit, covariance: np.ndarray) -> DataFrame:
    design = fit.design
    log_effects = fit.log_effects
    cell_cols = fit.spec.cell

    def estimate_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, design.spec.pool_keys):
            totals, cell_starts = design.encode(batch), find_group_starts(
                batch, cell_cols
            )
            rates = design.row_rates(batch, totals, totals.multipliers(log_effects))[
                cell_starts
            ]
            attendance = likelihood.sum_by(totals.cell, totals.observed)
            variance = likelihood.safe_divide(1.0, attendance)
            for _, cells, term_ids, sums in totals.by_cell_and_term(
                totals.fitted(log_effects)
            ):
                shares = likelihood.safe_divide(sums, attendance[cells, None]).T.copy()
                variance[cells] += (
                    (covariance[:, term_ids[:, None], term_ids] @ shares * shares)
                    .sum(axis=1)
                    .T
                )
            with np.errstate(divide="ignore"):
                estimates = _wald_estimates(np.log(rates), variance)
            counts = {
                "sessions": np.add.reduceat(totals.sessions, cell_starts),
                "drawn": to_arrays(likelihood.sum_by(totals.cell, totals.drawn)),
            }
            yield pa.record_batch(
                {key: batch[key].take(cell_starts) for key in cell_cols}
                | counts
                | estimates
            )

    schema = build_schema(
        select_fields(fit.totals.schema, cell_cols),
        sessions=LONG,
        **dict.fromkeys(PER_RESAMPLE, DOUBLE_ARRAY),
    )
    return fit.totals.mapInArrow(estimate_cells, schema).selectExpr(
        "'cell' AS term_kind",
        f"concat_ws('|', {', '.join(cell_cols)}) AS term",
        "sessions",
        *PER_RESAMPLE,
    )


def _shared_terms(fit: PoissonFit, covariance: np.ndarray) -> DataFrame:
    factors, levels = zip(*fit.design.terms, strict=True)

    def count_by_term(totals: likelihood.Totals) -> np.ndarray:
        return totals.by_term(
            totals.fit, np.column_stack([totals.sessions, totals.drawn]), 1, len(levels)
        )[0]

    counts = sum_over_cells(
        fit.totals, fit.design, count_by_term, (len(levels), 1 + fit.width)
    )
    terms = {
        "term_kind": [TERM_KINDS.get(factor, factor) for factor in factors],
        "term": levels,
        "sessions": counts[:, 0].astype(np.int64),
        "drawn": to_arrays(counts[:, 1:]),
    }
    estimates = _wald_estimates(fit.log_effects[0], np.einsum("btt->tb", covariance))
    return fit.totals.sparkSession.createDataFrame(pa.table(terms | estimates))
