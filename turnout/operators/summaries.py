"""Summarise a fit's residuals over all sessions and resamples, at any set of grains.

Measures computed per group:

- ``median_attendance``, ``num_classes``, ``total_attendance``: median, count and sum of the head counts
- ``mar``: median residual over all sessions and resamples
- ``mar_mean``, ``expected_total``: mean residual and expected attendance, averaged over the resamples
- ``mar_p05``, ``mar_p95``: 90% interval for the mean residual, from its distribution over the resamples.
  The interval is for the mean, so it may not contain ``mar``.
- ``mar_range``: maximum minus minimum residual, averaged over the resamples

Each session has a hundred residuals, so shuffling them is avoided. Normal-sized groups are hash-partitioned into
shards. Each shard receives its sessions and one copy of the rates for each of their cells, and a single task
computes the predictions, residuals and measures. Groups too large for one task use partial aggregation.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from turnout.model.fit import PoissonFit, attach_expected, select_replicate
from turnout.model.totals import filter_complete_cases
from turnout.operators.large_groups import summarise_large_groups
from turnout.scale.batches import find_group_starts, to_matrix
from turnout.scale.joins import (
    ROWS_PER_SALT,
    lookup_join,
    salted_join,
    split_by_bloom_filter,
)
from turnout.scale.stacking import Grains, grain_keys, stack_grains
from turnout.scale.workspace import checkpoint, estimate_num_partitions
from turnout.schemas import DOUBLE, REPORT_MEASURES, build_schema, select_fields
from turnout.sources.tables import empty_table

INTERVAL = (0.05, 0.95)
MEASURES = build_schema(REPORT_MEASURES, mar_mean=DOUBLE, expected_total=DOUBLE)

SHARD_ROWS = 8_192
MAX_SESSIONS_TOGETHER = 16_384
RESIDUALS_PER_BATCH = 65_536


def summarise_residuals(
    sessions: DataFrame, fit: PoissonFit, grains: Grains
) -> DataFrame:
    """Return one row per ``grain`` and group, with the key columns of all grains and the measures.

    A session with a null key is excluded only from the grains that use that key. ``sessions`` may be any subset
    of the fitted sessions; it is read several times and should be materialised.
    """
    factors = _factor_column_aliases(fit)
    alias_exprs = [
        f"{key} AS {factor}" for key, factor in zip(fit.spec.keys, factors, strict=True)
    ]
    remaining = filter_complete_cases(sessions, fit.spec).selectExpr(
        *grain_keys(grains), "session_id", "head_count", *alias_exprs
    )
    shard_inputs, num_rows = [], 0

    # Co-locate each non-skewed branch in one shard, so its sessions (with a null grain) and cells are
    # shuffled once for all grains. The remaining sessions are shuffled once per grain, by group key.
    if all("branch_id" in keys for keys in grains.values()):
        by_branch, num_rows, remaining = _split_skewed_buckets(remaining, ["branch_id"])
        shard_inputs.append(by_branch.selectExpr("*", "string(NULL) AS grain"))
    if remaining is not None:
        stacked = stack_grains(
            remaining, grains, carry=["session_id", "head_count", *factors]
        )
        by_group, num_group_rows, remaining = _split_skewed_buckets(
            stacked, ["grain", *grain_keys(grains)]
        )
        shard_inputs.append(by_group)
        num_rows += num_group_rows

    summary = _summarise_in_shards(
        reduce(DataFrame.unionByName, shard_inputs), fit, grains, num_rows
    )
    return (
        summary
        if remaining is None
        else summary.unionByName(_summarise_distributed(remaining, fit, grains))
    )


def _factor_column_aliases(fit: PoissonFit) -> list[str]:
    """Return aliases for the model's key columns that avoid collisions with the grain keys."""
    return [f"_{key}" for key in fit.spec.keys]


def _split_skewed_buckets(
    sessions: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int, DataFrame | None]:
    """Hash ``keys`` into the bucket column ``_home`` and split off buckets too large for a shard.

    Returns the non-skewed rows, their count, and the skewed rows (``None`` if there are none).
    """
    sessions = sessions.withColumn("_home", F.expr(f"xxhash64({', '.join(keys)})"))
    bucket_sizes = checkpoint(
        sessions.groupBy("_home")
        .count()
        .selectExpr("*", f"count > {MAX_SESSIONS_TOGETHER} AS crowded")
    )
    num_rows, has_skew = bucket_sizes.selectExpr(
        "coalesce(sum(IF(crowded, 0, count)), 0)", "bool_or(crowded)"
    ).collect()[0]
    if not has_skew:
        return sessions, num_rows, None
    flagged = lookup_join(
        sessions, bucket_sizes.where("crowded").drop("count"), ["_home"], "left"
    )
    return (
        flagged.where("crowded IS NULL").drop("crowded"),
        num_rows,
        flagged.where("crowded").drop("crowded"),
    )


def _summarise_in_shards(
    sessions: DataFrame, fit: PoissonFit, grains: Grains, num_rows: int
) -> DataFrame:
    keys = ["grain", *grain_keys(grains)]
    factors = _factor_column_aliases(fit)
    schema = build_schema(select_fields(sessions.schema, keys), MEASURES)
    if num_rows == 0:
        return empty_table(sessions.sparkSession, schema)

    num_partitions = estimate_num_partitions(sessions.sparkSession, num_rows)
    num_shards = num_partitions * math.ceil(num_rows / (num_partitions * SHARD_ROWS))
    shard_sql = f"int(pmod(_home, {num_shards}L))"
    cell_keys = factors[: len(fit.spec.cell_keys)]
    required_cells = sessions.selectExpr(
        f"{shard_sql} AS _for_shard", *cell_keys
    ).distinct()
    rates = fit.cell_rates().toDF(*cell_keys, "rates")
    # Each cell appears at most once per shard, so it can only be a hot key when the shard count is very high.
    if num_shards > ROWS_PER_SALT:
        cells = salted_join(required_cells, rates, cell_keys, "inner", ["_for_shard"])
    else:
        cells = required_cells.join(rates.hint("merge"), cell_keys)
    cells = cells.toDF(*cell_keys, "_for_shard", "rates")
    return (
        sessions.selectExpr(f"{shard_sql} AS _shard", *keys, *factors, "head_count")
        .repartitionById(num_partitions, "_shard")
        .groupBy("_shard")
        .cogroup(
            cells.repartitionById(num_partitions, "_for_shard").groupBy("_for_shard")
        )
        .applyInArrow(
            _make_shard_summariser(grains, fit, to_arrow_schema(schema)), schema
        )
    )


def _make_shard_summariser(
    grains: Grains, fit: PoissonFit, schema: pa.Schema
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    design = fit.design
    log_effects = fit.log_effects
    factors = _factor_column_aliases(fit)
    cell_keys = factors[: len(fit.spec.cell_keys)]

    def summarise_shard(sessions: pa.Table, cells: pa.Table) -> pa.Table:
        indexed_cells = cells.select(cell_keys).append_column(
            "_cell", pa.array(np.arange(cells.num_rows))
        )
        sessions = sessions.join(
            indexed_cells, cell_keys, join_type="inner", use_threads=False
        )
        rates = to_matrix(cells["rates"])
        levels = sessions.select(factors).rename_columns(design.spec.keys)
        effects, effect_idx = design.shared_effects(levels, log_effects)
        sessions = sessions.append_column("_effect", pa.array(effect_idx))
        summaries = []
        for grain, keys in grains.items():
            grain_mask = pc.equal(sessions["grain"], grain).fill_null(True)
            grain_sessions = (
                sessions.select([*keys, "head_count", "_cell", "_effect"])
                .filter(grain_mask)
                .drop_null()
            )
            summary = _summarise_groups(grain_sessions, keys, rates, effects)
            summaries.append(
                summary.append_column("grain", pa.repeat(grain, len(summary)))
            )
        return (
            pa.concat_tables(summaries, promote_options="default")
            .select(schema.names)
            .cast(schema)
        )

    return summarise_shard


def _summarise_groups(
    sessions: pa.Table, keys: Sequence[str], rates: np.ndarray, effects: np.ndarray
) -> pa.Table:
    """Return the keys and measures of complete groups, processing equal-sized groups in vectorised batches."""
    sessions = sessions.sort_by([(key, "ascending") for key in keys])
    sessions = pa.record_batch(
        {name: sessions[name].combine_chunks() for name in sessions.column_names}
    )
    head_counts, cell_idx, effect_idx = (
        sessions[name].to_numpy() for name in ("head_count", "_cell", "_effect")
    )
    starts = find_group_starts(sessions, keys)
    sizes = np.diff(starts, append=sessions.num_rows)
    measures = {name: np.empty(len(starts)) for name in MEASURES.names} | {
        "num_classes": sizes
    }
    for size in np.unique(sizes):
        same_size_groups = np.flatnonzero(sizes == size)
        batch_size = max(1, RESIDUALS_PER_BATCH // (size * rates.shape[1]))
        for group_idx in np.split(
            same_size_groups, range(batch_size, len(same_size_groups), batch_size)
        ):
            row_idx = starts[group_idx, None] + np.arange(size)
            batch_measures = _compute_measures(
                head_counts[row_idx],
                _compute_expected(
                    rates, cell_idx[row_idx], effects, effect_idx[row_idx]
                ),
            )
            for name, values in batch_measures.items():
                measures[name][group_idx] = values
    return pa.table({key: sessions[key].take(starts) for key in keys} | measures)


def _compute_expected(
    rates: np.ndarray, cell_idx: np.ndarray, effects: np.ndarray, effect_idx: np.ndarray
) -> np.ndarray:
    """Multiply rates by effects into a groups x sessions x resamples array, without allocating a second of that size."""
    expected = rates[cell_idx]
    batch_size = max(1, RESIDUALS_PER_BATCH // rates.shape[1])
    for start in range(0, cell_idx.shape[1], batch_size):
        expected[:, start : start + batch_size] *= effects[
            effect_idx[:, start : start + batch_size]
        ]
    return expected


def _compute_measures(
    head_counts: np.ndarray, expected: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the measures for equal-sized groups. Overwrites ``expected`` in place to limit peak memory."""
    expected_total = expected.sum(axis=(1, 2)) / expected.shape[2]
    residuals = np.subtract(head_counts[:, :, None], expected, out=expected)
    means = residuals.mean(axis=1)
    ranges = np.ptp(residuals, axis=1)
    low, high = _interpolate_quantiles(np.sort(means), INTERVAL)
    pooled = residuals.reshape(len(residuals), -1)
    pooled.sort()
    return {
        "median_attendance": _interpolate_quantiles(np.sort(head_counts), [0.5])[0],
        "mar": _interpolate_quantiles(pooled, [0.5])[0],
        "mar_mean": means.mean(axis=1),
        "mar_p05": low,
        "mar_p95": high,
        "mar_range": ranges.mean(axis=1),
        "total_attendance": head_counts.sum(axis=1),
        "expected_total": expected_total,
    }


def _interpolate_quantiles(
    sorted_values: np.ndarray, quantiles: Sequence[float]
) -> list[np.ndarray]:
    """Interpolate quantiles of each sorted row. For short rows, a full sort is several times faster than selection."""
    ranks = [quantile * (sorted_values.shape[1] - 1) for quantile in quantiles]
    lower, upper = (
        sorted_values[:, [round_fn(rank) for rank in ranks]]
        for round_fn in (math.floor, math.ceil)
    )
    return list((lower + (upper - lower) * np.mod(ranks, 1)).T)


def _summarise_distributed(
    stacked: DataFrame, fit: PoissonFit, grains: Grains
) -> DataFrame:
    """Summarise groups too large for one task, using a surrogate key to avoid joining on nullable group keys."""
    stacked = stacked.withColumn("_keys", F.struct("grain", *grain_keys(grains)))
    groups = checkpoint(
        stacked.select("_keys")
        .distinct()
        .withColumn("group_no", F.monotonically_increasing_id())
    )
    sessions = checkpoint(
        lookup_join(stacked, groups, ["_keys"], "inner")
        .selectExpr(
            "group_no", "session_id", "head_count", *_factor_column_aliases(fit)
        )
        .toDF("group_no", "session_id", "head_count", *fit.spec.keys)
    )
    # Large groups often cover only a few busy rooms, so filter out the others to avoid shuffling their predictions.
    fit = replace(
        fit, totals=split_by_bloom_filter(fit.totals, sessions, fit.spec.pool_keys)[0]
    )
    residuals = select_replicate(sessions, fit) if fit.width == 1 else None
    summary = summarise_large_groups(
        sessions, INTERVAL, partial(attach_expected, fit=fit, packed=True), residuals
    )
    return summary.join(groups, "group_no").selectExpr("_keys.*", *MEASURES.names)
