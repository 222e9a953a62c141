"""Aggregate sessions into the sufficient statistics of a Poisson likelihood.

A totals table has one row per combination of model keys, with the number of ``sessions`` and two
vectors indexed by resample: how often these sessions were ``drawn``, and the attendance
``observed`` in those draws. Each pool's (room's) rows are contiguous in one partition, sorted by key.
A room's row count is bounded by its time groups and shared levels, regardless of its session count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.errors import ResamplingError
from turnout.model.design import ModelSpec
from turnout.model.draws import WEIGHT_TYPE
from turnout.model.lanes import BlockAggregator
from turnout.model.likelihood import sum_by
from turnout.scale.batches import (
    Batches,
    sum_stream_by_key,
    chunk_batches,
    find_group_starts,
    to_arrays,
    to_matrix,
    to_packed,
    align_batches_to_groups,
)
from turnout.scale.workspace import checkpoint
from turnout.schemas import BOOLEAN, LONG, PACKED_VECTOR, build_schema, select_fields

HEAVY_KEYS_PER_TASK = 512


def filter_complete_cases(sessions: DataFrame, spec: ModelSpec) -> DataFrame:
    """Drop sessions with a null in any model factor, as they cannot be fitted or scored."""
    return sessions.filter(" AND ".join(f"{key} IS NOT NULL" for key in spec.keys))


def aggregate_unweighted_totals(sessions: DataFrame, spec: ModelSpec) -> DataFrame:
    """Aggregate totals with every session counted once. The output is unsorted."""
    return (
        filter_complete_cases(sessions, spec)
        .groupBy(*spec.keys)
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("double(count(*)) AS drawn"),
            F.expr("sum(head_count) AS observed"),
        )
    )


def cluster_by_pool(totals: DataFrame, spec: ModelSpec) -> DataFrame:
    """Repartition by pool and sort each partition by the model keys."""
    return totals.repartition(*spec.pool_keys).sortWithinPartitions(*spec.keys)


def block_totals(sessions: DataFrame, spec: ModelSpec) -> BlockAggregator:
    """Build an aggregator that sums each block during resampling and flags fully contained rooms as ``whole``."""
    keys = spec.keys

    def aggregate_block(
        batch: pa.RecordBatch, weights: np.ndarray, is_complete: pa.BooleanArray
    ) -> pa.RecordBatch:
        order = pc.sort_indices(batch, [(key, "ascending") for key in keys]).to_numpy()
        batch = batch.select([*keys, "head_count"]).take(order)
        weights = weights[order]
        group_starts = find_group_starts(batch, keys)
        group_sizes = np.diff(group_starts, append=batch.num_rows)
        group_ids = np.repeat(np.arange(len(group_starts)), group_sizes)
        return (
            batch.select(keys)
            .take(group_starts)
            .append_column("sessions", pa.array(group_sizes))
            .append_column("drawn", to_packed(sum_by(group_ids, weights)))
            .append_column(
                "observed",
                to_packed(
                    sum_by(group_ids, weights * batch["head_count"].to_numpy()[:, None])
                ),
            )
            .append_column("whole", is_complete.take(order[group_starts]))
        )

    return BlockAggregator(
        build_schema(_totals_schema(sessions, spec), whole=BOOLEAN), aggregate_block
    )


def resampled_totals(weighted: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return checkpointed totals from sessions with array or packed ``weights``, or from their ``block_totals``.

    For block totals, only rooms that span multiple blocks are shuffled.
    """
    if "weights" in weighted.columns:
        return _merge_partial_totals(_aggregate_partial_totals(weighted, spec), spec)
    blocks = checkpoint(weighted)
    complete, partial = (
        blocks.filter(predicate).drop("whole") for predicate in ("whole", "NOT whole")
    )
    return complete.unionByName(_merge_partial_totals(partial, spec))


def _totals_schema(sessions: DataFrame, spec: ModelSpec) -> StructType:
    return build_schema(
        select_fields(sessions.schema, spec.keys),
        sessions=LONG,
        drawn=PACKED_VECTOR,
        observed=PACKED_VECTOR,
    )


def _aggregate_partial_totals(weighted: DataFrame, spec: ModelSpec) -> DataFrame:
    """Pre-aggregate map-side, buffering hot keys across batches so that each task emits one row per hot key."""
    keys = spec.keys

    def apply_weights(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = to_matrix(batch["weights"], WEIGHT_TYPE).astype(np.float64)
        return (
            batch.select(keys)
            .append_column("sessions", pa.array(np.ones(batch.num_rows, np.int64)))
            .append_column("drawn", to_packed(weights))
            .append_column(
                "observed", to_packed(weights * batch["head_count"].to_numpy()[:, None])
            )
        )

    def select_hot_keys(sums: pa.RecordBatch) -> np.ndarray:
        return np.argsort(sums["sessions"].to_numpy(), kind="stable")[
            -HEAVY_KEYS_PER_TASK:
        ]

    def aggregate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return sum_stream_by_key(
            map(apply_weights, chunk_batches(batches)), keys, select_hot_keys
        )

    projected = filter_complete_cases(weighted, spec).selectExpr(
        *keys, "head_count", "weights"
    )
    return projected.mapInArrow(aggregate_partition, _totals_schema(weighted, spec))


def _merge_partial_totals(partial: DataFrame, spec: ModelSpec) -> DataFrame:
    def sum_sorted_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return sum_stream_by_key(
            chunk_batches(batches),
            spec.keys,
            lambda sums: np.array([sums.num_rows - 1]),
        )

    return checkpoint(
        cluster_by_pool(partial, spec).mapInArrow(sum_sorted_batches, partial.schema)
    )


def require_every_level(totals: DataFrame, spec: ModelSpec) -> None:
    """Raise ``ResamplingError`` if any resample in the checkpointed totals is missing a factor level."""

    def find_missing_levels(batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield per-batch bitmasks of resamples missing each level. Pools are never split, so valid ones are skipped."""
        for batch in align_batches_to_groups(chunk_batches(batches), spec.pool_keys):
            for factor in spec.keys:
                levels = batch[factor].dictionary_encode()
                is_missing = (
                    sum_by(
                        levels.indices.to_numpy().astype(np.int64),
                        to_matrix(batch["drawn"]),
                    )
                    == 0
                )
                masks = to_arrays(np.packbits(is_missing, axis=1).astype(np.int32))
                rows = pa.record_batch(
                    {
                        "factor": [factor] * len(masks),
                        "level": levels.dictionary,
                        "bits": masks,
                    }
                )
                yield (
                    rows.filter(is_missing.any(axis=1))
                    if factor in spec.pool_keys
                    else rows
                )

    missing_count, example = (
        totals.select(*spec.keys, "drawn")
        .mapInArrow(find_missing_levels, "factor string, level string, bits array<int>")
        .selectExpr(
            "concat(factor, '=', level) AS name", "posexplode(bits) AS (place, bits)"
        )
        .groupBy("name", "place")
        .agg(F.expr("bit_and(bits) AS bits"))
        .selectExpr("sum(bit_count(bits))", "min(IF(bits != 0, name, NULL))")
        .first()
    )
    if missing_count:
        raise ResamplingError(
            f"resamples lack a factor level {missing_count} times, for example {example}"
        )
