"""Model specifications and the integer encoding of their shared terms."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.model.likelihood import Totals, sum_by
from turnout.scale.batches import assign_group_ids, to_matrix

CELL = ("room", "hour_group", "weekday_group")


@dataclass(frozen=True)
class ModelSpec:
    """A Poisson model with a rate per combination of ``cell`` columns and an effect per level of each ``shared`` column.

    The number of cells is unbounded, but shared columns must have low cardinality. A cell missing from a resample
    falls back to the pooled rate of the first cell column. If ``by`` is set, each of its values is fitted separately.
    """

    cell: tuple[str, ...] = CELL
    shared: tuple[str, ...] = ("model_month",)
    by: str | None = None

    @property
    def pool_keys(self) -> tuple[str, ...]:
        return (self.by, self.cell[0]) if self.by else self.cell[:1]

    @property
    def cell_keys(self) -> tuple[str, ...]:
        return (*self.pool_keys, *self.cell[1:])

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that determine a session's expected attendance."""
        return (*self.cell_keys, *self.shared)


BASE_MODEL = ModelSpec()
ADJUSTED_MODEL = ModelSpec(shared=("model_month", "adjustment"))


@dataclass(frozen=True)
class Design:
    """A model specification with the sorted ``levels`` observed in its shared and ``by`` columns.

    ``resamples`` selects which resamples of the totals are used.
    """

    spec: ModelSpec
    levels: Mapping[str, Sequence]
    resamples: slice = slice(None)

    @property
    def terms(self) -> list[tuple[str, str]]:
        return [
            (factor, level)
            for factor in self.spec.shared
            for level in self.levels[factor]
        ]

    @property
    def fit_count(self) -> int:
        return len(self.levels[self.spec.by]) if self.spec.by else 1

    @property
    def factor_spans(self) -> list[slice]:
        """The slice of ``terms`` for each shared factor."""
        ends = np.cumsum([len(self.levels[factor]) for factor in self.spec.shared])
        return [slice(start, end) for start, end in zip([0, *ends], ends, strict=False)]

    def encode(self, batch: pa.RecordBatch) -> Totals:
        """Encode a batch as numeric arrays. The batch must be sorted and contain only complete cells."""
        return Totals(
            fit=self._fits(batch),
            cell=assign_group_ids(batch, self.spec.cell_keys),
            terms=self._terms(batch),
            sessions=batch["sessions"].to_numpy(),
            drawn=to_matrix(batch["drawn"])[:, self.resamples],
            observed=to_matrix(batch["observed"])[:, self.resamples],
        )

    def shared_effects(
        self, rows: pa.Table, log_effects: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the product of effects per distinct combination of shared levels, and each row's combination index."""
        codes = np.column_stack([self._fits(rows), self._terms(rows)])
        flat_codes = np.ravel_multi_index(codes.T, codes.max(axis=0, initial=0) + 1)
        _, first_indices, inverse_indices = np.unique(
            flat_codes, return_index=True, return_inverse=True
        )
        return (
            np.exp(log_effects)[
                codes[first_indices, :1], codes[first_indices, 1:]
            ].prod(axis=1),
            inverse_indices,
        )

    def _fits(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return (
            self._positions(rows, self.spec.by)
            if self.spec.by
            else np.zeros(rows.num_rows, np.int64)
        )

    def _terms(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        spans = zip(self.spec.shared, self.factor_spans, strict=True)
        return np.column_stack(
            [self._positions(rows, factor) + span.start for factor, span in spans]
        )

    def _positions(self, rows: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
        known_levels = pa.array(self.levels[column], rows[column].type)
        return pc.index_in(rows[column], known_levels).to_numpy().astype(np.int64)

    def row_rates(
        self, batch: pa.RecordBatch, totals: Totals, multipliers: np.ndarray
    ) -> np.ndarray:
        """Return each row's cell rate, or the pooled rate if a resample missed the cell. Requires complete pools."""
        pool_ids = assign_group_ids(batch, self.spec.pool_keys)
        return np.where(
            (sum_by(totals.cell, totals.drawn) > 0)[totals.cell],
            totals.rates(multipliers, totals.cell)[totals.cell],
            totals.rates(multipliers, pool_ids)[pool_ids],
        )

    def baselines(self, log_effects: np.ndarray) -> np.ndarray:
        """Return a mask of each factor's baseline, which is its first level with attendance."""
        attended_masks = [
            np.isfinite(log_effects[:, span]) for span in self.factor_spans
        ]
        return np.concatenate(
            [mask & (mask.cumsum(axis=1) == 1) for mask in attended_masks], axis=1
        )

    def rebased(self, log_effects: np.ndarray) -> np.ndarray:
        """Shift the log effects so that every factor's baseline is 0, giving an equivalent fit."""
        baseline_effects = np.where(self.baselines(log_effects), log_effects, 0.0)
        shifted = [
            log_effects[:, span] - baseline_effects[:, span].sum(axis=1, keepdims=True)
            for span in self.factor_spans
        ]
        return np.concatenate(shifted, axis=1)
