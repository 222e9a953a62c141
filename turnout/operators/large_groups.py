"""Compute report measures for groups too large for a single task, such as one week of the whole chain.

Per-resample sums, minima and maxima are merged from partial aggregates. The exact median takes two passes.
In the first, each task emits evenly spaced samples of its sorted residuals, which bound the median with a
known rank error. In the second, each task clamps its residuals to those bounds and emits the distinct values
with their counts. Clamping preserves order, so the weighted median equals the group's median, and only
about 1% of the residuals are shuffled.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from turnout.scale.batches import Batches, chunk_batches_by_key, to_arrays, to_matrix
from turnout.scale.joins import lookup_join
from turnout.scale.quantiles import exact_quantiles, order_statistics
from turnout.scale.workspace import checkpoint
from turnout.schemas import DOUBLE, DOUBLE_ARRAY, LONG, build_schema, select_fields

SAMPLES_PER_PART = 512

Scorer = Callable[[DataFrame], DataFrame]

MERGEABLE_MEASURES = ("residual_sum", "expected_sum", "lowest", "highest")
PART_SUMMARY = build_schema(
    group_no=LONG,
    sessions=LONG,
    **dict.fromkeys(MERGEABLE_MEASURES, DOUBLE_ARRAY),
    residual=DOUBLE_ARRAY,
    stands_for=ArrayType(LONG),
)
WEIGHTED_RESIDUAL_SCHEMA = build_schema(residual=DOUBLE, stands_for=LONG)
CLAMPED_RESIDUAL_SCHEMA = build_schema(
    build_schema(group_no=LONG), WEIGHTED_RESIDUAL_SCHEMA
)


def summarise_large_groups(
    sessions: DataFrame,
    interval: tuple[float, float],
    scorer: Scorer = lambda df: df,
    residuals: DataFrame | None = None,
) -> DataFrame:
    """Compute the measures per ``group_no`` from materialised sessions with ``session_id`` and ``head_count``.

    ``scorer`` adds the ``expected`` vectors on each pass, so they are never materialised per session. A single
    fit needs no median bounds: pass each session's ``group_no`` and ``residual`` as ``residuals`` instead.
    """
    scored = scorer(sessions).select("group_no", "head_count", "expected")
    partials = scored.mapInArrow(_summarise_parts, PART_SUMMARY)
    if residuals is None:
        partials = checkpoint(partials)
        weighted = _clamp_residuals(sessions, partials, scorer)
    else:
        weighted = residuals.selectExpr("group_no", "residual", "1L AS stands_for")
    medians = exact_quantiles(
        weighted, ["group_no"], "residual", {"mar": 0.5}, "stands_for", few_values=False
    )
    attendance = exact_quantiles(
        sessions, ["group_no"], "head_count", {"median_attendance": 0.5}
    ).selectExpr(
        "group_no",
        "median_attendance",
        "size AS num_classes",
        "total AS total_attendance",
    )
    return attendance.join(medians.select("group_no", "mar"), "group_no").join(
        _aggregate_replicate_measures(partials, interval), "group_no"
    )


def estimate_residual_quantiles(
    scored: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate residual quantiles per ``key`` in one pass, with a rank error below 1 / ``SAMPLES_PER_PART``."""

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, residuals in _iter_group_parts(batches, key):
            sketch = _build_quantile_sketch(residuals)
            yield pa.record_batch(
                {key: pa.repeat(batch[key][0], len(sketch["residual"]))} | sketch
            )

    samples = checkpoint(
        scored.mapInArrow(
            sketch_batches,
            build_schema(select_fields(scored.schema, [key]), WEIGHTED_RESIDUAL_SCHEMA),
        )
    )
    estimates = exact_quantiles(
        samples, [key], "residual", quantiles, "stands_for", few_values=False
    )
    return estimates.select(key, *quantiles)


def _iter_group_parts(
    batches: Batches, key: str = "group_no"
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield single-group batches of bounded size, each with its residual matrix (sessions x resamples)."""
    for batch in chunk_batches_by_key(batches, key):
        yield batch, batch["head_count"].to_numpy()[:, None] - to_matrix(
            batch["expected"]
        )


def _build_quantile_sketch(residuals: np.ndarray) -> dict[str, np.ndarray]:
    """Split the sorted residuals into equal-frequency bins and return each bin's maximum and count."""
    bin_size = -(-residuals.size // SAMPLES_PER_PART)
    bin_ends = np.minimum(
        np.arange(bin_size, residuals.size + bin_size, bin_size), residuals.size
    )
    return {
        "residual": np.sort(residuals, axis=None)[bin_ends - 1],
        "stands_for": np.diff(bin_ends, prepend=0),
    }


def _summarise_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, residuals in _iter_group_parts(batches):
        array_columns = {
            "residual_sum": residuals.sum(axis=0),
            "expected_sum": to_matrix(batch["expected"]).sum(axis=0),
            "lowest": residuals.min(axis=0),
            "highest": residuals.max(axis=0),
            **_build_quantile_sketch(residuals),
        }
        scalar_columns = {
            "group_no": batch["group_no"][:1],
            "sessions": [batch.num_rows],
        }
        yield pa.record_batch(
            scalar_columns
            | {name: to_arrays(values[None]) for name, values in array_columns.items()}
        )


def _clamp_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, residuals in _iter_group_parts(batches):
        group_no, low, high = (
            batch[name][0].as_py() for name in ("group_no", "low", "high")
        )
        values, counts = np.unique(residuals.clip(low, high), return_counts=True)
        yield pa.record_batch(
            {
                "group_no": np.full(len(values), group_no),
                "residual": values,
                "stands_for": counts,
            }
        )


def _clamp_residuals(
    sessions: DataFrame, partials: DataFrame, scorer: Scorer
) -> DataFrame:
    """Clamp each group's residuals to bounds around its median and count the distinct values per batch.

    Each sketch sample is the maximum of its bin, so it overestimates a rank by less than 1 / ``SAMPLES_PER_PART``.
    """
    samples = partials.selectExpr(
        "group_no", "inline(arrays_zip(residual, stands_for))"
    )
    ranks = {
        "low": f"(size - 1) DIV 2 - size DIV {SAMPLES_PER_PART}",
        "high": "size DIV 2",
    }
    bounds = order_statistics(
        samples, ["group_no"], "residual", ranks, "stands_for", few_values=False
    )
    bounds = checkpoint(bounds.select("group_no", *ranks))
    scored = scorer(lookup_join(sessions, bounds, ["group_no"], "inner"))
    return checkpoint(
        scored.select("group_no", "head_count", "expected", *ranks).mapInArrow(
            _clamp_parts, CLAMPED_RESIDUAL_SCHEMA
        )
    )


def _aggregate_replicate_measures(
    partials: DataFrame, interval: tuple[float, float]
) -> DataFrame:
    return (
        partials.selectExpr(
            "group_no",
            "sessions",
            f"posexplode(arrays_zip({', '.join(MERGEABLE_MEASURES)})) AS (iteration, part)",
        )
        .groupBy("group_no", "iteration")
        .agg(
            F.expr("sum(part.residual_sum) / sum(sessions) AS mean"),
            F.expr("max(part.highest) - min(part.lowest) AS width"),
            F.expr("sum(part.expected_sum) AS expected"),
        )
        .groupBy("group_no")
        .agg(
            F.expr("avg(mean) AS mar_mean"),
            F.expr(f"percentile(mean, {interval[0]}D) AS mar_p05"),
            F.expr(f"percentile(mean, {interval[1]}D) AS mar_p95"),
            F.expr("avg(width) AS mar_range"),
            F.expr("avg(expected) AS expected_total"),
        )
    )
