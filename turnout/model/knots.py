"""Ensure that resamples cover all rare months and time groups, however many there are.

Rare levels span rooms, so they cannot each be guarded (guaranteed a draw) independently as rooms are. Rooms with such
sessions are split into *knots*: groups of sessions with the same room and rare levels. Each resample first selects
which knots are hit, conditional on covering all of these rooms and levels (see ``covers``). Selected knots are then
sampled like guarded rooms, and the rest get no draws.

Knots depend on each other only through a shared room or level. They are stored in a table partitioned by connected
component (the ``web`` column), and each task samples its own components. A rare level has few sessions and the calendar
bounds the number of levels, so a component fits in a single task.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.model.covers import draw_hits
from turnout.scale.batches import Batches, to_packed, align_batches_to_groups
from turnout.scale.components import connected_components
from turnout.scale.joins import is_within_broadcast_limit, lookup_join, row_size_sql
from turnout.scale.stacking import unpivot_columns
from turnout.scale.workspace import checkpoint
from turnout.schemas import DOUBLE, BOOLEAN, PACKED_VECTOR, build_schema

log = logging.getLogger(__name__)

SESSIONS_PER_TASK = 2_000
PILOT_CANDIDATES = range(-32, 0)

# Session counts for a subset of levels, keyed by factor and then by level.
Levels = Mapping[str, Mapping[str, int]]


@dataclass(frozen=True)
class RareLevelOverhead:
    """Cost of covering rare levels in addition to rooms: mean extra ``draws`` and ``guards``, and maximum guards."""

    draws: float = 0.0
    guards: float = 0.0
    most_guards: int = 0


@dataclass(frozen=True)
class Knots:
    """A checkpointed ``table`` of ``count`` knots, sorted by component. ``name_bytes`` is their total key size."""

    table: DataFrame
    count: int
    name_bytes: int

    def attach_hits(
        self, rows: DataFrame, intensity: float, candidates: Sequence[int]
    ) -> DataFrame:
        """Join ``_hits`` on ``_room`` and ``_knot``: one bit per candidate, or null for rows not in a knot."""
        hits = self._drawn(intensity, candidates).select("_room", "_knot", "_hits")
        can_broadcast = is_within_broadcast_limit(
            self.name_bytes + self.count * (16 + len(candidates) // 8)
        )
        return lookup_join(
            rows, hits, ["_room", "_knot"], "left", ["_block"], small=can_broadcast
        )

    def excess(self, intensity: float) -> RareLevelOverhead:
        """Estimate the overhead from pilot draws. It affects candidates' acceptance rate, not their distribution."""
        mean_draws_sql = f"{intensity!r}D * size"
        baseline_draws_sql = (
            f"{mean_draws_sql} / coalesce(-expm1(-{intensity!r}D * room_size), 1)"
        )
        room_share_sql = "coalesce(size / room_size, 0)"
        sums = self._drawn(intensity, PILOT_CANDIDATES).selectExpr(
            "count_if(unconverged)",
            f"round(sum(share * {mean_draws_sql} / -expm1(-{mean_draws_sql}) - {baseline_draws_sql}), 4)",
            f"round(sum(share - {room_share_sql}), 6)",
            f"bigint(round(sum(1 - {room_share_sql})))",
        )
        unconverged, *overhead = sums.first()
        if unconverged:
            log.warning(
                "%d knots fail the convergence test: all levels are hit, but with inexact chances",
                unconverged,
            )
        return RareLevelOverhead(*overhead)

    def _drawn(self, intensity: float, candidates: Sequence[int]) -> DataFrame:
        schema = build_schema(
            self.table.schema, _hits=PACKED_VECTOR, share=DOUBLE, unconverged=BOOLEAN
        )
        return self.table.mapInArrow(
            partial(
                _sample_components, intensity=intensity, candidates=np.array(candidates)
            ),
            schema,
        )


def without_knots(sessions: DataFrame) -> tuple[DataFrame, None]:
    """Set ``_knot`` to -1 for every session, matching the result of ``tie_knots`` when there are no rare levels."""
    return sessions.selectExpr("*", "-1L AS _knot"), None


def tie_knots(
    sessions: DataFrame, room: str, thin: Levels, max_guarded_size: int, seed: int
) -> tuple[DataFrame, Knots | None]:
    """Build knots for the rare levels in ``thin`` and add ``_knot``, the knot's ID within its room (-1 if none)."""
    if _estimate_task_count(thin) > 1:
        thin = _drop_covered_levels(sessions, room, thin, max_guarded_size)
    if not thin:
        return without_knots(sessions)
    rare_cols = [
        F.when(F.col(factor).isin(*levels), F.col(factor).cast("string"))
        for factor, levels in thin.items()
    ]
    keyed = sessions.withColumn(
        "_tie",
        F.struct(room, *(col.alias(f) for f, col in zip(thin, rare_cols, strict=True))),
    )
    is_rare = F.expr(" OR ".join(f"_tie.{f} IS NOT NULL" for f in thin))
    room_window = Window.partitionBy(f"_tie.{room}")
    room_size = F.sum("count").over(room_window)
    knots_df = (
        keyed.groupBy("_tie")
        .count()
        .select(
            "_tie",
            F.col(f"_tie.{room}").alias("_room"),
            F.row_number()
            .over(room_window.orderBy("_tie"))
            .cast("long")
            .alias("_knot"),
            F.col("count").alias("size"),
            F.when(room_size <= max_guarded_size, room_size).alias("room_size"),
            F.bool_or(is_rare).over(room_window).alias("touched"),
        )
        .filter(is_rare | F.expr("touched AND room_size IS NOT NULL"))
        .withColumn("key", F.xxhash64(F.lit(str(seed)), "_room", "_knot"))
        .withColumn(
            "serves",
            F.array(
                F.expr("nvl2(room_size, string(_room), NULL)"),
                *(f"_tie.{f}" for f in thin),
            ),
        )
    )
    table = checkpoint(
        _partition_by_component(
            knots_df, _estimate_task_count(thin)
        ).sortWithinPartitions("web", "_room", "_knot")
    )
    knot_ids = table.select("_tie", "_knot")
    knots = Knots(
        table.drop("_tie"),
        *table.selectExpr("count(*)", f"sum({row_size_sql(knot_ids)})").first(),
    )
    joined = lookup_join(
        keyed,
        knot_ids,
        ["_tie"],
        "left",
        small=is_within_broadcast_limit(knots.name_bytes),
    )
    return joined.selectExpr(*sessions.columns, "coalesce(_knot, -1) AS _knot"), knots


def _estimate_task_count(thin: Levels) -> int:
    return math.ceil(
        sum(sum(sizes.values()) for sizes in thin.values()) / SESSIONS_PER_TASK
    )


def _drop_covered_levels(
    sessions: DataFrame, room: str, thin: Levels, max_guarded_size: int
) -> Levels:
    """Drop levels that contain an entire guarded room, since they are always sampled."""
    constant_levels = (
        F.expr(f"IF(min({factor}) = max({factor}), min({factor}), NULL) AS {factor}")
        for factor in thin
    )
    rooms = (
        sessions.groupBy(room)
        .agg(F.count("*").alias("_size"), *constant_levels)
        .filter(f"_size <= {max_guarded_size}")
    )
    covered = set(
        map(
            tuple,
            unpivot_columns(rooms, list(thin), "factor", "level_value")
            .distinct()
            .collect(),
        )
    )
    uncovered = {
        f: {level: size for level, size in sizes.items() if (f, level) not in covered}
        for f, sizes in thin.items()
    }
    return {factor: sizes for factor, sizes in uncovered.items() if sizes}


def _partition_by_component(knots: DataFrame, num_tasks: int) -> DataFrame:
    """Partition knots by connected component. A single task skips the search, as it finds components locally."""
    if num_tasks == 1:
        return knots.selectExpr("*", "0L AS web").repartition(1)
    nodes_sql = "array_compact(transform(serves, (level, factor) -> nvl2(level, xxhash64(factor, level), NULL)))"
    knots = checkpoint(knots).withColumn("node", F.expr(f"{nodes_sql}[0]"))
    components = checkpoint(
        connected_components(knots.selectExpr("node", f"explode({nodes_sql})")).toDF(
            "node", "web"
        )
    )
    return (
        lookup_join(knots, components, ["node"], "inner", ["key"])
        .drop("node")
        .repartition(num_tasks, "web")
    )


def _sample_components(
    batches: Batches, intensity: float, candidates: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for knots in align_batches_to_groups(batches, ["web"]):
        level_ids, offset = [], 0
        for factor in range(len(knots["serves"][0])):
            encoded = pc.list_element(knots["serves"], factor).dictionary_encode()
            level_ids.append(
                pc.add(encoded.indices, offset + 1).fill_null(0).to_numpy()
            )
            offset += len(encoded.dictionary)
        hit_probs = -np.expm1(-intensity * knots["size"].to_numpy())
        hits, unconverged = draw_hits(
            knots["key"].to_numpy(), hit_probs, np.column_stack(level_ids), candidates
        )
        hit_cols = {
            "_hits": to_packed(np.packbits(hits, axis=1)),
            "share": hits.mean(axis=1),
            "unconverged": unconverged,
        }
        yield pa.record_batch(
            dict(zip(knots.schema.names, knots.columns, strict=True)) | hit_cols
        )
