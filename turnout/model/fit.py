"""Fit the model by maximum likelihood and score sessions with it.

Each Newton iteration scans the totals table once for all resamples. Only the shared effects and their
information matrix are collected to the driver; cell rates stay distributed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.errors import ConvergenceError, SettingsError
from turnout.model import likelihood
from turnout.model.design import BASE_MODEL, Design, ModelSpec
from turnout.model.totals import (
    cluster_by_pool,
    aggregate_unweighted_totals,
    resampled_totals,
)
from turnout.scale.batches import (
    Batches,
    chunk_batches,
    to_arrays,
    to_packed,
    align_batches_to_groups,
)
from turnout.scale.joins import is_within_broadcast_limit, lookup_join, row_size_sql
from turnout.scale.workspace import checkpoint
from turnout.schemas import (
    DOUBLE,
    DOUBLE_ARRAY,
    LONG,
    PACKED_VECTOR,
    build_schema,
    select_fields,
)


@dataclass(frozen=True)
class PoissonFit:
    """A model fitted to each of ``width`` resamples; an unweighted fit has width 1.

    ``small`` indicates whether its predictions are within the broadcast size limit.
    """

    totals: DataFrame
    design: Design
    log_effects: np.ndarray
    small: bool

    @property
    def spec(self) -> ModelSpec:
        return self.design.spec

    @property
    def width(self) -> int:
        return self.log_effects.shape[2]

    def parts(self) -> Iterator["PoissonFit"]:
        """Split the fit into chunks of resamples whose information matrices fit in memory (usually one chunk)."""
        num_fits, num_terms, width = self.log_effects.shape
        chunk_size = max(
            1, likelihood.DENSE_ENTRIES // (num_fits * num_terms * num_terms)
        )
        for start in range(0, width, chunk_size):
            chunk = slice(start, start + chunk_size)
            yield replace(
                self,
                design=replace(self.design, resamples=chunk),
                log_effects=self.log_effects[:, :, chunk],
            )

    def join_to(self, sessions: DataFrame, predictions: DataFrame) -> DataFrame:
        """Join sessions to the output of ``expected``, detecting skewed keys from the totals to avoid a scan."""
        counts = self.totals.selectExpr(*self.spec.keys, "sessions AS count")
        return lookup_join(
            sessions,
            predictions,
            self.spec.keys,
            "inner",
            key_counts=counts,
            small=self.small,
        )

    def expected(self, packed: bool = False) -> DataFrame:
        """Return ``expected``, the per-session mean under each resample's fit, for each combination of model keys."""
        design = self.design
        log_effects = self.log_effects
        keys = self.spec.keys
        encode, vector_type = (
            (to_packed, PACKED_VECTOR) if packed else (to_arrays, DOUBLE_ARRAY)
        )

        def predict(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in align_batches_to_groups(
                chunk_batches(batches), design.spec.pool_keys
            ):
                totals = design.encode(batch)
                multipliers = totals.multipliers(log_effects)
                means = design.row_rates(batch, totals, multipliers) * multipliers
                yield batch.select(keys).append_column("expected", encode(means))

        return self.totals.mapInArrow(
            predict,
            build_schema(select_fields(self.totals.schema, keys), expected=vector_type),
        )

    def cell_rates(self) -> DataFrame:
        """Return each cell's packed ``rates``, one per resample. Multiply by the shared effects to get ``expected``."""
        design = self.design
        log_effects = self.log_effects
        keys = self.spec.cell_keys

        def compute_rates(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in align_batches_to_groups(
                chunk_batches(batches), design.spec.pool_keys
            ):
                totals = design.encode(batch)
                cell_starts = np.flatnonzero(np.diff(totals.cell, prepend=-1))
                rates = design.row_rates(
                    batch, totals, totals.multipliers(log_effects)
                )[cell_starts]
                yield batch.select(keys).take(cell_starts).append_column(
                    "rates", to_packed(rates)
                )

        return self.totals.mapInArrow(
            compute_rates,
            build_schema(select_fields(self.totals.schema, keys), rates=PACKED_VECTOR),
        )


def fit_poisson(sessions: DataFrame, spec: ModelSpec = BASE_MODEL) -> PoissonFit:
    """Fit a single unweighted model. Head counts must be finite and non-negative."""
    return fit_totals(
        checkpoint(cluster_by_pool(aggregate_unweighted_totals(sessions, spec), spec)),
        spec,
        width=1,
    )


def fit_poisson_replicates(
    weighted_sessions: DataFrame, replicates: int, spec: ModelSpec = BASE_MODEL
) -> PoissonFit:
    """Fit one model per resample, using each session's ``weights`` as frequency weights."""
    return fit_totals(resampled_totals(weighted_sessions, spec), spec, replicates)


def fit_totals(totals: DataFrame, spec: ModelSpec, width: int) -> PoissonFit:
    """Fit the model to a materialised, clustered totals table."""
    fit, converged = attempt_fit(totals, spec, width)
    if not converged.all():
        raise ConvergenceError(
            f"the fit on {', '.join(spec.keys)} did not converge in {likelihood.MAX_PASSES} passes"
        )
    return fit


def attempt_fit(
    totals: DataFrame, spec: ModelSpec, width: int
) -> tuple[PoissonFit, np.ndarray]:
    """Return the final estimate and a convergence flag for each value of the model's ``by`` column."""
    columns = [*spec.shared, spec.by] if spec.by else spec.shared
    size = f"sum({row_size_sql(totals.select(*spec.keys))} + {8 * width})"
    *levels, size = totals.selectExpr(
        *(f"sort_array(collect_set({column}))" for column in columns), size
    ).first()
    design = Design(spec, dict(zip(columns, levels, strict=True)))
    initial_fit = PoissonFit(
        totals,
        design,
        np.zeros((design.fit_count, len(design.terms), width)),
        is_within_broadcast_limit(size),
    )
    if not design.terms:
        return initial_fit, np.ones(design.fit_count, bool)
    results = [
        likelihood.maximise(
            partial(summed_moments, totals, part.design),
            part.log_effects.shape,
            len(spec.shared),
        )
        for part in initial_fit.parts()
    ]
    estimates, converged = zip(*results, strict=True)
    return replace(
        initial_fit, log_effects=design.rebased(np.concatenate(estimates, axis=2))
    ), np.all(converged, axis=0)


def summed_moments(
    totals: DataFrame, design: Design, log_effects: np.ndarray
) -> np.ndarray:
    """Sum the moments over all cells for one Newton iteration."""
    num_fits, num_terms, width = log_effects.shape
    batch_fn = partial(likelihood.moments, log_effects=log_effects)
    return sum_over_cells(
        totals, design, batch_fn, (num_fits, num_terms, num_terms + 2, width)
    )


def sum_over_cells(
    totals: DataFrame,
    design: Design,
    batch_fn: Callable[[likelihood.Totals], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum an array of fixed ``shape`` over all batches of cells. Spark aggregates the per-partition sums."""

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        cell_batches = align_batches_to_groups(
            chunk_batches(batches), design.spec.cell_keys
        )
        flat_sums = sum(
            (batch_fn(design.encode(batch)) for batch in cell_batches), np.zeros(shape)
        ).ravel()
        indices = np.flatnonzero(flat_sums)
        yield pa.record_batch({"place": indices, "value": flat_sums[indices]})

    partial_sums = totals.mapInArrow(
        sum_partition, build_schema(place=LONG, value=DOUBLE)
    )
    sums = partial_sums.groupBy("place").agg(F.expr("sum(value) AS value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return result


def attach_expected(
    sessions: DataFrame, fit: PoissonFit, packed: bool = False
) -> DataFrame:
    """Add ``expected``, a vector of the session's mean under each resample's fit, whether or not it was sampled."""
    return fit.join_to(sessions, fit.expected(packed))


def score_residuals(sessions: DataFrame, fit: PoissonFit) -> DataFrame:
    """Return one row per session and ``iteration``, with ``expected`` and ``residual`` (observed minus expected)."""
    return (
        attach_expected(sessions, fit)
        .selectExpr(*sessions.columns, "posexplode(expected) AS (iteration, expected)")
        .selectExpr("*", "head_count - expected AS residual")
    )


def select_replicate(
    sessions: DataFrame, fit: PoissonFit, iteration: int = 0
) -> DataFrame:
    """Add ``expected`` and ``residual`` from one resample's fit, by default the first (or only) one."""
    if not 0 <= iteration < fit.width:
        raise SettingsError(f"there is no iteration {iteration} among {fit.width}")
    expected = fit.expected().withColumn("expected", F.expr(f"expected[{iteration}]"))
    return fit.join_to(sessions, expected).selectExpr(
        "*", "head_count - expected AS residual"
    )
