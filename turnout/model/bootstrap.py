"""Bootstrap resamples that cover every factor level, so that each replicate's fit can score every session.

Rooms, whose cardinality is unbounded, are covered by construction (see ``draws``), as are rare months and
time groups (see ``knots``). Candidates are checked for coverage and rejected only when there are so few
draws that even a common level could be missed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.errors import ResamplingError
from turnout.model import lanes
from turnout.model.design import BASE_MODEL
from turnout.model.draws import Sampler
from turnout.model.factors import factor_levels
from turnout.model.knots import Levels, tie_knots, without_knots
from turnout.model.lanes import Candidate, Lanes, BlockAggregator
from turnout.scale.stacking import unpivot_columns
from turnout.settings import Resampling

CANDIDATES_PER_PASS = 4_096
ENTRIES_PER_PASS = 4_000_000
MAX_REPORTED_LEVELS = 20

# A level with this many expected draws is missed less than once in 10^21 resamples, so it needs no coverage constraint.
SAFE_DRAWS = 50
# Below this intensity, subsamples constrain no additional levels, since they may be too small to cover them all.
MIN_INTENSITY = 0.05


def bootstrap_weights(
    sessions: DataFrame,
    resampling: Resampling,
    factors: Sequence[str] = BASE_MODEL.keys,
    packed: bool = False,
    tally: BlockAggregator | None = None,
) -> DataFrame:
    """Add a ``weights`` column with the number of times each session is drawn in each resample.

    The first of ``factors`` is the room column. ``sessions`` is scanned several times and should be persisted.
    For a given seed, a run with fewer replicates is a prefix of a run with more. The weights are an array,
    encoded as bytes if ``packed`` is set. If only aggregates are needed, pass a ``tally`` aggregator: it is
    applied during sampling and its result is returned instead.
    """
    sessions = sessions.dropna(subset=list(factors))
    room = factors[0]
    levels_df = factor_levels(sessions, factors)
    level_stats = Census.take(levels_df, room)
    if level_stats.sessions == 0:
        return sessions.selectExpr("*", "CAST(NULL AS ARRAY<INT>) AS weights")
    num_draws = int(level_stats.sessions * resampling.fraction)
    if num_draws < level_stats.rooms:
        raise _build_resampling_error(
            f"{num_draws} draws are fewer than the levels of {room}", levels_df
        )

    build_sampler = partial(
        Sampler.for_rooms,
        resampling.seed,
        num_draws,
        level_stats.guarded_rooms,
        level_stats.in_large_rooms,
    )
    min_intensity = MIN_INTENSITY if num_draws < level_stats.sessions else 0
    (tagged_df, knots), sampler, rare_threshold = (
        without_knots(sessions),
        build_sampler(),
        0.0,
    )
    # Reserving draws for rare levels leaves fewer for the rest, which may push more levels under the threshold.
    while level_stats.levels_between(
        rare_threshold,
        rare_threshold := SAFE_DRAWS / max(sampler.intensity, min_intensity),
    ):
        rare_levels = level_stats.levels_between(0, rare_threshold)
        tagged_df, knots = tie_knots(
            sessions, room, rare_levels, lanes.BLOCK_SESSIONS, resampling.seed
        )
        sampler = build_sampler(knots)

    lane_layout = Lanes.lay_out(
        tagged_df, room, level_stats.sessions, level_stats.in_large_rooms > 0, sampler
    )
    at_risk = level_stats.at_risk(rare_threshold, SAFE_DRAWS / sampler.intensity, room)
    coverage_check = (
        None if at_risk is None else Watch.over(lane_layout, factors, at_risk)
    )

    accepted = accept_replicates(lane_layout, coverage_check, resampling)
    if len(accepted) < resampling.replicates:
        reason = f"only {len(accepted)} of {resampling.max_tries} resamples held every factor level"
        raise _build_resampling_error(reason, levels_df)
    return lane_layout.draw(accepted, packed, tally)


@dataclass(frozen=True)
class Census:
    """Statistics needed for sampling: guarded room counts by size, and session counts per level of other factors."""

    sessions: int
    rooms: int
    in_large_rooms: int
    guarded_rooms: dict[int, int]
    other_levels: dict[tuple[str, str], int]

    @classmethod
    def take(cls, levels_df: DataFrame, room: str) -> "Census":
        """Collect the statistics, reducing rooms to a size histogram with one bin for all those larger than a block."""
        name_col = F.expr(f"IF(factor = {room!r}, NULL, level_value) AS name")
        size_col = F.expr(
            f"IF(factor = {room!r} AND sessions > {lanes.BLOCK_SESSIONS}, NULL, sessions) AS size"
        )
        agg_exprs = (F.expr("count(*) AS levels"), F.expr("sum(sessions) AS sessions"))
        rows = levels_df.groupBy("factor", name_col, size_col).agg(*agg_exprs).collect()
        room_rows = [row for row in rows if row.factor == room]
        return cls(
            sessions=sum(row.sessions for row in room_rows),
            rooms=sum(row.levels for row in room_rows),
            in_large_rooms=sum(row.sessions for row in room_rows if row.size is None),
            guarded_rooms={
                row.size: row.levels for row in room_rows if row.size is not None
            },
            other_levels={
                (row.factor, row.name): row.size for row in rows if row.factor != room
            },
        )

    def levels_between(self, low: float, high: float) -> Levels:
        """Return the levels of each non-room factor whose session count is in ``[low, high)``.

        A level that contains every session cannot be missed and is excluded.
        """
        levels_by_factor = {}
        for (factor, level), size in sorted(self.other_levels.items()):
            if low <= size < min(high, self.sessions):
                levels_by_factor.setdefault(factor, {})[level] = size
        return levels_by_factor

    def at_risk(
        self, rare_threshold: float, safe_threshold: float, room: str
    ) -> Column | None:
        """Return a predicate on ``factor`` and ``level_value`` matching at-risk levels, or None if there are none.

        A level is at risk if it is neither covered by construction nor large enough to be safe. Rooms are included
        only when there are so few draws that even a room larger than a block could be missed.
        """
        predicates = [
            (F.col("factor") == factor) & F.col("level_value").isin(*levels)
            for factor, levels in self.levels_between(
                rare_threshold, safe_threshold
            ).items()
        ]
        if self.in_large_rooms and lanes.BLOCK_SESSIONS < safe_threshold:
            predicates.append(F.col("factor") == room)
        return F.array_contains(F.array(*predicates), True) if predicates else None


@dataclass(frozen=True)
class Watch:
    """Coverage check for the ``at_risk`` levels. ``trial`` holds only the few lanes that contain them."""

    trial: Lanes
    factors: Sequence[str]
    at_risk: Column

    @classmethod
    def over(
        cls, lane_layout: Lanes, factors: Sequence[str], at_risk: Column
    ) -> "Watch":
        at_risk_df = unpivot_columns(
            lane_layout.sessions, factors, "factor", "level_value", carry=["_lane"]
        ).filter(at_risk)
        lane_ids_sql = at_risk_df.selectExpr(
            "array_join(collect_set(string(_lane)), ', ')"
        ).collect()[0][0]
        return cls(
            replace(
                lane_layout,
                sessions=lane_layout.sessions.filter(f"_lane IN ({lane_ids_sql})"),
            ),
            factors,
            at_risk,
        )

    def complete(self, candidates: Sequence[Candidate]) -> list[Candidate]:
        """Return the candidates that cover every at-risk level."""
        rejected_indices = set(
            unpivot_columns(
                self.trial.draw(candidates),
                self.factors,
                "factor",
                "level_value",
                carry=["weights"],
            )
            .filter(self.at_risk)
            .selectExpr(
                "factor", "level_value", "posexplode(weights) AS (place, weight)"
            )
            .groupBy("factor", "level_value", "place")
            .agg(F.expr("sum(weight) AS hits"))
            .filter("hits = 0")
            .selectExpr("collect_set(place)")
            .collect()[0][0]
        )
        return [
            candidate
            for index, candidate in enumerate(candidates)
            if index not in rejected_indices
        ]


def accept_replicates(
    lane_layout: Lanes, coverage_check: Watch | None, resampling: Resampling
) -> list[Candidate]:
    """Return the first candidates that cover every level, up to the replicate count and within ``max_tries``.

    Each pass proposes slightly more candidates than the running acceptance rate requires, so one is usually enough.
    """
    accepted = []
    num_tried = 0
    acceptance_rate = 0.5 if coverage_check or lane_layout.sampler.knots else 1.0
    max_batch_size = min(
        CANDIDATES_PER_PASS,
        math.ceil(ENTRIES_PER_PASS / min(lanes.MAX_LANES, lane_layout.sampler.draws)),
    )
    max_tries = resampling.max_tries or math.inf
    while len(accepted) < resampling.replicates and num_tried < max_tries:
        target_batch_size = (
            math.ceil(1.2 * (resampling.replicates - len(accepted)) / acceptance_rate)
            + 4
        )
        candidate_ids = range(
            num_tried,
            min(num_tried + min(target_batch_size, max_batch_size), max_tries),
        )
        candidates = lane_layout.propose(candidate_ids)
        accepted += (
            coverage_check.complete(candidates)
            if coverage_check and candidates
            else candidates
        )
        num_tried = candidate_ids.stop
        acceptance_rate = (len(accepted) + 1) / (num_tried + 1)
    return accepted[: resampling.replicates]


def _build_resampling_error(reason: str, levels_df: DataFrame) -> ResamplingError:
    rarest_levels = levels_df.orderBy("sessions", "factor", "level_value").take(
        MAX_REPORTED_LEVELS
    )
    details = ", ".join(
        f"{row.factor}={row.level_value!r} ({row.sessions} sessions)"
        for row in rarest_levels
    )
    num_rare = levels_df.filter(f"sessions < {SAFE_DRAWS}").count()
    return ResamplingError(
        f"{reason}; {num_rare} levels have under {SAFE_DRAWS} sessions, the rarest being {details}"
    )
