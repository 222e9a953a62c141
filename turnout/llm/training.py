"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser for small models."""

from collections import deque
from collections.abc import Callable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.errors import ConvergenceError
from turnout.llm.text import to_list_array, sanitise_text

MAX_STEPS = 100_000
ROWS_PER_BATCH = 2_048

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    seed: int = 42,
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

    Only the sampled labels are broadcast, so no text is shuffled. Labels other than 0 and 1 are ignored, and a
    document with both is labelled 1.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def filter_valid_examples(examples: DataFrame) -> DataFrame:
    """Return ``text`` and ``label`` for rows labelled 0 or 1, replacing null text with an empty string."""
    sanitised = examples.select(
        sanitise_text("text").alias("text"), F.col("label").cast("int").alias("label")
    )
    return sanitised.filter("label IN (0, 1)")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Incidence:
    """A sparse binary matrix built from each row's list of non-zero column indices."""

    def __init__(self, lists: pa.Array | pa.ChunkedArray, width: int) -> None:
        self.rows = pc.list_parent_indices(lists).to_numpy()
        self.columns = pc.list_flatten(lists).to_numpy()
        self.height, self.width = len(lists), width

    @classmethod
    def of_columns(cls, lists: pa.ChunkedArray, column_mask: np.ndarray) -> "Incidence":
        """Build a matrix with only the entries selected by ``column_mask``, without materialising the full matrix."""
        chunks = []
        for _, batch in cls._in_parts(lists, len(column_mask)):
            entry_mask = column_mask[batch.columns]
            chunks.append(
                to_list_array(
                    batch.columns[entry_mask],
                    np.bincount(batch.rows[entry_mask], minlength=batch.height),
                )
            )
        return cls(pa.chunked_array(chunks, pa.list_(pa.int32())), len(column_mask))

    @classmethod
    def all_column_sums(
        cls, lists: pa.ChunkedArray, row_weights: np.ndarray, width: int
    ) -> np.ndarray:
        """Compute ``column_sums`` for the full matrix, materialising one batch of rows at a time."""
        return sum(
            (
                batch.column_sums(row_weights[rows])
                for rows, batch in cls._in_parts(lists, width)
            ),
            np.zeros(width),
        )

    @classmethod
    def _in_parts(
        cls, lists: pa.ChunkedArray, width: int
    ) -> Iterator[tuple[slice, "Incidence"]]:
        for start in range(0, len(lists), ROWS_PER_BATCH):
            yield slice(start, start + ROWS_PER_BATCH), cls(
                lists.slice(start, ROWS_PER_BATCH).combine_chunks(), width
            )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.height)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, row_weights[self.rows], self.width)

    def without_empty_columns(self) -> tuple[np.ndarray, "Incidence"]:
        """Return the indices of the non-empty columns and the matrix restricted to them."""
        compacted = copy(self)
        used_columns, compacted.columns = np.unique(self.columns, return_inverse=True)
        compacted.width = len(used_columns)
        return used_columns, compacted


def minimise(
    objective: Objective, params: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimise ``objective``, which returns a value and gradient, using L-BFGS with a backtracking line search.

    Stops when a step's relative improvement is within ``tolerance``. Raises ``ConvergenceError`` rather than
    returning an unconverged result.
    """
    value, gradient = objective(params)
    history = deque(maxlen=12)
    for _ in range(MAX_STEPS):
        step = -_precondition(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-12:
            step = step / 2
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        improvement, params, (value, gradient) = value - trial[0], params + step, trial
        if improvement <= tolerance * max(1.0, abs(value)):
            return params
    raise ConvergenceError(f"the fit did not settle in {MAX_STEPS} steps")


def _precondition(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history`` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction = gradient * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction = direction + step * (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
