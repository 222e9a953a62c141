"""Fit a separate model per branch to identify branches whose seasonality differs from the chain's."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from turnout.model import likelihood
from turnout.model.design import Design, ModelSpec
from turnout.model.totals import aggregate_unweighted_totals
from turnout.scale.batches import Batches, iter_groups, align_batches_to_groups
from turnout.scale.joins import is_within_broadcast_limit, lookup_join
from turnout.scale.workspace import checkpoint, materialize_as_parquet
from turnout.schemas import DOUBLE, DOUBLE_ARRAY, BOOLEAN, LONG, STRING, build_schema

PER_BRANCH = ModelSpec(by="branch_id")
MONTH_EFFECTS = build_schema(
    branch_id=LONG, model_month=STRING, month_effect=DOUBLE, converged=BOOLEAN
)
ESTIMATES = build_schema(
    branch_id=LONG,
    months=ArrayType(STRING),
    log_effects=DOUBLE_ARRAY,
    converged=BOOLEAN,
    moving=BOOLEAN,
)
MOMENTS = build_schema(branch_id=LONG, place=LONG, value=DOUBLE)

MAX_TOTALS_IN_TASK = 20_000
USUAL_PASSES = 12


def fit_poisson_by_branch(sessions: DataFrame) -> DataFrame:
    """Return sessions, attendance and ``month_effect`` (relative to the first attended month) per branch and month.

    Typical branches are fitted in batches within a single task. Branches with too many cells for one task share
    a distributed fit. A branch whose data yield no finite effect keeps its last estimate and does not fail the
    others; ``converged`` is false if that estimate was still changing.
    """
    totals_df = checkpoint(aggregate_unweighted_totals(sessions, PER_BRANCH))
    large_branches_df = checkpoint(
        totals_df.groupBy("branch_id")
        .count()
        .filter(f"count > {MAX_TOTALS_IN_TASK}")
        .select("branch_id")
    )
    effects_df = (
        lookup_join(
            totals_df, large_branches_df, ["branch_id"], "left_anti", spread_by=["room"]
        )
        .repartition("branch_id")
        .sortWithinPartitions(*PER_BRANCH.keys)
        .mapInArrow(_fit_whole_branches, MONTH_EFFECTS)
    )
    if not large_branches_df.isEmpty():
        large_totals_df = lookup_join(
            totals_df, large_branches_df, ["branch_id"], "left_semi", spread_by=["room"]
        )
        effects_df = effects_df.unionByName(_fit_distributed(large_totals_df))

    volumes_df = totals_df.groupBy("branch_id", "model_month").agg(
        F.expr("sum(sessions) AS sessions"), F.expr("sum(observed) AS observed_total")
    )
    return volumes_df.join(effects_df.hint("merge"), ["branch_id", "model_month"])


def _fit_whole_branches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, ["branch_id"]):
        yield from _fit_branch_batch(batch)


def _fit_branch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Run a vectorised fit of all branches in a batch.

    Falls back to individual fits for slowly converging branches, or for all of them if there are too many months.
    """
    levels = {
        key: sorted(batch[key].unique().to_pylist())
        for key in ("branch_id", "model_month")
    }
    design = Design(PER_BRANCH, levels)
    num_fits = design.fit_count
    num_terms = len(design.terms)
    finished = np.zeros(num_fits, bool)
    if num_fits == 1 or num_fits * num_terms * num_terms <= likelihood.DENSE_ENTRIES:
        compute_moments = partial(likelihood.moments, design.encode(batch))
        log_effects, converged = likelihood.maximise(
            compute_moments,
            (num_fits, num_terms, 1),
            1,
            USUAL_PASSES if num_fits > 1 else 0,
        )
        finished = converged | (num_fits == 1)
        yield _month_effects(design, design.rebased(log_effects), converged).filter(
            finished.repeat(num_terms)
        )
    for branch_rows, is_finished in zip(
        iter_groups([batch], ["branch_id"]), finished, strict=True
    ):
        if not is_finished:
            yield from _fit_branch_batch(branch_rows)


def _fit_distributed(totals_df: DataFrame) -> DataFrame:
    """Run Newton's method on a DataFrame of estimates, without collecting any branch or the list of branches.

    Each iteration joins the active estimates to their rooms, sums the room moments by branch, and applies each
    branch's Newton step in a task. Array sizes depend only on the calendar: a room has one total per time group
    and month.
    """
    rooms_df = checkpoint(
        totals_df.repartitionByRange(*PER_BRANCH.pool_keys)
        .groupBy(*PER_BRANCH.pool_keys)
        .agg(F.sort_array(F.collect_list(F.struct(*totals_df.columns))).alias("totals"))
        .sortWithinPartitions("branch_id")
    )
    months_df = totals_df.groupBy("branch_id").agg(
        F.expr("sort_array(collect_set(model_month)) AS months")
    )
    estimates_df = checkpoint(
        months_df.selectExpr(
            "*",
            "array_repeat(0D, size(months)) AS log_effects",
            "false AS converged",
            "true AS moving",
        )
    )
    size_bytes = estimates_df.selectExpr(
        "sum(96L + 32 * size(months) + octet_length(array_join(months, '')))"
    ).first()[0]
    for iteration in range(1 + likelihood.MAX_PASSES):
        moments_df = (
            lookup_join(
                rooms_df,
                estimates_df.filter("moving"),
                ["branch_id"],
                "inner",
                ["room"],
                small=is_within_broadcast_limit(size_bytes),
            )
            .mapInArrow(_room_moments, MOMENTS)
            .groupBy("branch_id", "place")
            .agg(F.expr("sum(value) AS value"))
            .groupBy("branch_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(place, value))).value AS moments"
                )
            )
        )
        with_moments_df = estimates_df.join(
            moments_df.hint("merge"), "branch_id", "left"
        )
        # A checkpoint would retain Spark's size estimate, which is squared every iteration until query planning stalls.
        estimates_df = materialize_as_parquet(
            with_moments_df.mapInArrow(
                partial(_apply_newton_steps, first=iteration == 0), ESTIMATES
            ),
            "estimates",
        )
        if estimates_df.filter("moving").isEmpty():
            break
    return estimates_df.mapInArrow(_final_effects, MONTH_EFFECTS)


def _split_by_branch(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, Design, np.ndarray]]:
    """Yield the rows, design and log effects of each branch within each batch."""
    for batch in batches:
        for branch_rows in iter_groups([batch.sort_by("branch_id")], ["branch_id"]):
            branch_id, months, log_effects = (
                branch_rows[name][0].as_py()
                for name in ("branch_id", "months", "log_effects")
            )
            design = Design(
                PER_BRANCH, {"branch_id": [branch_id], "model_month": months}
            )
            yield branch_rows, design, np.reshape(log_effects, (1, -1, 1))


def _room_moments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for room_rows, design, log_effects in _split_by_branch(batches):
        totals = design.encode(
            pa.RecordBatch.from_struct_array(room_rows["totals"].flatten())
        )
        moments = likelihood.moments(totals, log_effects).ravel()
        branch_ids = pa.repeat(room_rows["branch_id"][0], len(moments))
        yield pa.record_batch(
            {
                "branch_id": branch_ids,
                "place": np.arange(len(moments)),
                "value": moments,
            }
        )


def _apply_newton_steps(batches: Batches, first: bool) -> Iterator[pa.RecordBatch]:
    for branch_rows, design, log_effects in _split_by_branch(batches):
        converged = branch_rows["converged"]
        active = branch_rows["moving"]
        if active[0].as_py():
            moments = (
                branch_rows["moments"]
                .flatten()
                .to_numpy()
                .reshape(1, len(design.terms), -1, 1)
            )
            if first:
                log_effects = likelihood.initial_estimate(moments)
            else:
                log_effects, converged, active = likelihood.newton_step(
                    moments, log_effects, factors=1
                )
        columns = [
            branch_rows["branch_id"],
            branch_rows["months"],
            [log_effects.ravel()],
            converged,
            active,
        ]
        yield pa.record_batch(columns, names=ESTIMATES.names)


def _final_effects(batches: Batches) -> Iterator[pa.RecordBatch]:
    for branch_rows, design, log_effects in _split_by_branch(batches):
        yield _month_effects(
            design, design.rebased(log_effects), np.asarray(branch_rows["converged"])
        )


def _month_effects(
    design: Design, log_effects: np.ndarray, converged: np.ndarray
) -> pa.RecordBatch:
    """Return one row per branch and month. Effects are null for a branch with no attendance."""
    effects = np.exp(log_effects[:, :, 0])
    branch_indices, month_indices = np.indices(effects.shape).reshape(2, -1)
    return pa.record_batch(
        {
            "branch_id": pa.array(design.levels["branch_id"], pa.int64()).take(
                branch_indices
            ),
            "model_month": pa.array(design.levels["model_month"]).take(month_indices),
            "month_effect": pa.array(
                effects.ravel(), mask=~effects.any(axis=1)[branch_indices]
            ),
            "converged": converged[branch_indices],
        }
    )
