"""Distribute the draws of a resample across tasks.

Rooms are hashed into blocks of a few thousand sessions, and blocks into a bounded number of lanes (logical
partitions). Draws are allocated to lanes; a task then iterates over a lane and allocates them to its blocks.
Sessions are shuffled once regardless of the number of resamples. The layout depends only on the data, so a
seed gives the same weights under any partitioning.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from turnout.model.draws import Block, DrawBudget, Sampler
from turnout.scale.batches import (
    Batches,
    find_group_starts,
    iter_groups,
    to_arrays,
    to_matrix,
    to_packed,
)
from turnout.scale.joins import lookup_join
from turnout.scale.workspace import checkpoint, estimate_num_partitions
from turnout.schemas import (
    DOUBLE_ARRAY,
    INT,
    LONG,
    PACKED_VECTOR,
    build_schema,
    select_fields,
)

BLOCK_SESSIONS = 4_096
MAX_LANES = 16_384

LAYOUT = ("_lane", "_block", "_room", "_knot", "_guarded")
LANE_EXPOSURE = build_schema(
    lane=LONG, last_block=LONG, exposure=DOUBLE_ARRAY, guards=ArrayType(LONG)
)


@dataclass(frozen=True)
class Candidate:
    """A candidate resample. Its arrays are aligned with the sorted ``lanes``."""

    number: int
    lanes: np.ndarray
    draws: np.ndarray
    exposure: np.ndarray
    last_block: np.ndarray

    def budget(self, lane: int) -> DrawBudget:
        idx = np.searchsorted(self.lanes, lane)
        return DrawBudget(
            self.number, self.draws[idx], self.exposure[idx], self.last_block[idx]
        )


@dataclass(frozen=True)
class BlockAggregator:
    """A map-side aggregation whose output, matching ``schema``, is emitted instead of the weighted sessions.

    ``of_block`` receives a block's sessions, their weights (sessions x resamples), and a flag per session indicating
    whether its room is fully contained in that block.
    """

    schema: StructType
    of_block: Callable[[pa.RecordBatch, np.ndarray, pa.BooleanArray], pa.RecordBatch]


@dataclass(frozen=True)
class Lanes:
    """Sessions with the ``LAYOUT`` columns, and the sampler that draws from them."""

    sessions: DataFrame
    tasks: int
    sampler: Sampler

    @classmethod
    def lay_out(
        cls,
        sessions: DataFrame,
        room: str,
        num_rows: int,
        has_large_rooms: bool,
        sampler: Sampler,
    ) -> "Lanes":
        """Assign each room to one block and mark it as guarded. Oversized rooms are salted across blocks instead.

        ``sessions`` must have a ``_knot`` column. A knot is never split across blocks.
        """
        num_blocks = math.ceil(num_rows / BLOCK_SESSIONS)
        num_lanes = min(num_blocks, MAX_LANES)
        if has_large_rooms:
            large_rooms = (
                sessions.groupBy(room).count().filter(f"count > {BLOCK_SESSIONS}")
            )
            salt_counts = checkpoint(
                large_rooms.selectExpr(
                    room, f"ceil(count / {BLOCK_SESSIONS}) AS _pieces"
                )
            )
            df = lookup_join(sessions, salt_counts, [room], "left")
        else:
            df = sessions.selectExpr("*", "bigint(NULL) AS _pieces")
        salt_sql = (
            "pmod(IF(_knot < 0, xxhash64(session_id), _knot), coalesce(_pieces, 1))"
        )
        block_sql = f"pmod(xxhash64({room}, {salt_sql}), {num_blocks}L)"
        columns = sessions.drop("_knot").columns
        assigned = df.selectExpr(
            *columns,
            f"{block_sql} % {num_lanes}",
            block_sql,
            room,
            "_knot",
            "_pieces IS NULL",
        )
        return cls(
            assigned.toDF(*columns, *LAYOUT),
            min(num_lanes, estimate_num_partitions(df.sparkSession, num_rows)),
            sampler,
        )

    def propose(self, candidate_ids: Sequence[int]) -> list[Candidate]:
        """Compute per-lane exposure for each candidate, and allocate draws to lanes for the accepted candidates."""
        sampler = self.sampler.for_tasks()

        def compute_exposure(batches: Batches) -> Iterator[pa.RecordBatch]:
            for lane, blocks in _iter_lane_blocks(batches):
                exposure = np.zeros((1, len(candidate_ids)))
                guards = np.zeros((1, len(candidate_ids)), np.int64)
                for rooms in blocks:
                    block = _block(rooms, rooms["count"].to_numpy(), len(candidate_ids))
                    exposure += [
                        sampler.exposure(candidate_id, idx, block)
                        for idx, candidate_id in enumerate(candidate_ids)
                    ]
                    guards += block.guards()
                sums = {"exposure": to_arrays(exposure), "guards": to_arrays(guards)}
                yield pa.record_batch(
                    {"lane": [lane], "last_block": [block.number], **sums}
                )

        room_sizes = self._in_order(
            self.sessions.groupBy(*LAYOUT).count(), candidate_ids
        )
        lane_stats = (
            room_sizes.mapInArrow(compute_exposure, LANE_EXPOSURE)
            .toArrow()
            .sort_by("lane")
        )
        lanes = lane_stats["lane"].to_numpy()
        last_block = lane_stats["last_block"].to_numpy()
        exposures = to_matrix(lane_stats["exposure"]).T.copy()
        guards = to_matrix(lane_stats["guards"]).sum(axis=0)
        return [
            Candidate(candidate_id, lanes, draws, exposure, last_block)
            for candidate_id, num_guards, exposure in zip(
                candidate_ids, guards.tolist(), exposures, strict=True
            )
            if (draws := sampler.share_out(candidate_id, num_guards, exposure))
            is not None
        ]

    def draw(
        self,
        candidates: Sequence[Candidate],
        packed: bool = False,
        tally: BlockAggregator | None = None,
    ) -> DataFrame:
        """Return the sessions with ``weights`` for each candidate, or per-block aggregates if ``tally`` is given."""
        sampler = self.sampler.for_tasks()
        encode, weights_type = (
            (to_packed, PACKED_VECTOR) if packed else (to_arrays, ArrayType(INT))
        )
        columns = [column for column in self.sessions.columns if column not in LAYOUT]

        def sample_weights(batches: Batches) -> Iterator[pa.RecordBatch]:
            for lane, blocks in _iter_lane_blocks(batches):
                budgets = [candidate.budget(lane) for candidate in candidates]
                for rows in blocks:
                    starts = find_group_starts(rows, ["_room", "_knot"])
                    runs = rows.select([*LAYOUT, "_hits"]).take(starts)
                    block = _block(
                        runs, np.diff(starts, append=rows.num_rows), len(budgets)
                    )
                    weights = np.array(
                        [
                            sampler.spend(budget, idx, block)
                            for idx, budget in enumerate(budgets)
                        ]
                    )
                    if tally:
                        yield tally.of_block(
                            rows.select(columns), weights.T, rows["_guarded"]
                        )
                    else:
                        yield rows.select(columns).append_column(
                            "weights", encode(weights.T)
                        )

        schema = (
            tally.schema
            if tally
            else build_schema(
                select_fields(self.sessions.schema, columns), weights=weights_type
            )
        )
        candidate_ids = [candidate.number for candidate in candidates]
        return self._in_order(self.sessions, candidate_ids, "session_id").mapInArrow(
            sample_weights, schema
        )

    def _in_order(
        self, rows: DataFrame, candidate_ids: Sequence[int], *extra_sort_cols: str
    ) -> DataFrame:
        if knots := self.sampler.knots:
            rows = knots.attach_hits(rows, self.sampler.intensity, candidate_ids)
        else:
            rows = rows.selectExpr("*", "binary(NULL) AS _hits")
        by_lane = rows.repartitionById(self.tasks, F.expr("int(_lane)"))
        return by_lane.sortWithinPartitions(
            "_lane", "_block", "_room", "_knot", *extra_sort_cols
        )


def _block(runs: pa.RecordBatch, sizes: np.ndarray, candidates: int) -> Block:
    is_knot = np.asarray(runs["_hits"].is_valid())
    hits = np.zeros((0, candidates), np.uint8)
    if is_knot.any():
        hits = np.unpackbits(
            to_matrix(runs["_hits"].drop_null(), np.uint8), axis=1, count=candidates
        )
    return Block(
        runs["_block"][0].as_py(), sizes, np.asarray(runs["_guarded"]), is_knot, hits
    )


def _iter_lane_blocks(
    batches: Batches,
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group sorted batches into ``(lane, blocks)`` pairs."""
    return groupby(
        iter_groups(batches, ["_block"]), lambda rows: rows["_lane"][0].as_py()
    )
