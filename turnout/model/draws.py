"""Conditional sampling for bootstrap resamples.

A resample is a fixed number of uniform draws with replacement, conditional on hitting every room. Naive
rejection sampling is infeasible for a large chain, since each single-session room is missed 37% of the
time. The draws are therefore sampled directly from the conditional distribution.

Hits on each session are modelled as a Poisson process. Given that a room is hit, its first arrival time is
truncated exponential, and hits in the remaining time, its *exposure*, are unconstrained. Every *guarded*
room therefore gets one guaranteed draw, and the remaining *free* draws are allocated in proportion to exposure.
Accepting a candidate according to the likelihood of the free draw count given its total exposure makes the
result exact (Arratia and DeSalvo 2016, "Probabilistic divide-and-conquer"); most candidates are accepted.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np

from turnout.model.knots import RareLevelOverhead, Knots

BISECTIONS = 50
WEIGHT_TYPE = np.int32


@dataclass(frozen=True)
class Block:
    """Rooms sampled together, as runs of sessions with their ``sizes`` and a ``guarded`` (guaranteed draw) mask.

    Each run flagged in ``knots`` has a row in ``hits``, with one column per candidate being sampled. The run is
    guarded in the candidates that hit it and excluded from the others.
    """

    number: int
    sizes: np.ndarray
    guarded: np.ndarray
    knots: np.ndarray
    hits: np.ndarray

    def states(self, candidate_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the runs that are guarded and that are eligible for sampling in the given candidate."""
        eligible = ~self.knots
        eligible[self.knots] = self.hits[:, candidate_index]
        return np.where(self.knots, eligible, self.guarded), eligible

    def guards(self) -> np.ndarray:
        """Count the guarded runs in each candidate."""
        return np.count_nonzero(self.guarded & ~self.knots) + np.count_nonzero(
            self.hits, axis=0
        )


@dataclass
class DrawBudget:
    """The draws and exposure that a candidate resample has yet to allocate to the blocks of one lane."""

    candidate: int
    draws: int
    exposure: float
    last_block: int


@dataclass(frozen=True)
class Sampler:
    """Sampler whose random streams are keyed by seed, candidate and block, so task retries are deterministic."""

    seed: int
    intensity: float
    draws: int
    fewest_free: int
    knots: Knots | None

    @classmethod
    def for_rooms(
        cls,
        seed: int,
        num_draws: int,
        guarded_rooms: Mapping[int, int],
        unguarded_sessions: int,
        knots: Knots | None = None,
    ) -> "Sampler":
        """Build a sampler whose intensity (hits per session) gives ``num_draws`` expected hits.

        ``guarded_rooms`` maps room size to room count. Reserving draws for the knots lowers the intensity, which in turn
        increases the reservation, so this iterates until the change is small relative to the standard deviation of
        the free draws.
        """
        spare_draws = num_draws - sum(guarded_rooms.values())
        reserved_draws = 0.0
        overhead = RareLevelOverhead()
        intensity = _solve_intensity(num_draws, guarded_rooms, unguarded_sessions)
        while knots:
            overhead = knots.excess(intensity)
            if (
                not reserved_draws
                + math.sqrt(max(1, spare_draws - overhead.guards)) / 4
                < overhead.draws
                < spare_draws + 1
            ):
                break
            reserved_draws = overhead.draws
            intensity = _solve_intensity(
                num_draws - min(reserved_draws, spare_draws - 0.01),
                guarded_rooms,
                unguarded_sessions,
            )
        # The second bound is at least about seven standard deviations below the mean.
        min_free_draws = max(
            0,
            spare_draws - overhead.most_guards,
            int(spare_draws - overhead.guards) // 4 - 16,
        )
        return cls(seed, intensity, num_draws, min_free_draws, knots)

    def for_tasks(self) -> "Sampler":
        """Return a copy without the knots table, since tasks receive knot hits with their input rows."""
        return replace(self, knots=None)

    def exposure(self, candidate_id: int, candidate_index: int, block: Block) -> float:
        """Return a block's total exposure for one candidate."""
        return self._room_exposure(
            self._stream(candidate_id, block.number), block, candidate_index
        ).sum()

    def share_out(
        self, candidate_id: int, guaranteed_draws: int, exposure: np.ndarray
    ) -> np.ndarray | None:
        """Allocate the free draws across lanes by exposure, or return None if the candidate is rejected."""
        rng = self._stream(candidate_id)
        total_exposure = exposure.sum()
        free_draws = self.draws - guaranteed_draws
        if free_draws < 0:
            return None
        log_accept_prob = (
            free_draws * np.log1p((total_exposure - free_draws) / free_draws)
            - (total_exposure - free_draws)
            if free_draws
            else -total_exposure
        )
        log_accept_prob += _max_poisson_log_pmf(free_draws) - _max_poisson_log_pmf(
            self.fewest_free
        )
        return (
            rng.multinomial(free_draws, exposure / total_exposure)
            if rng.random() < np.exp(log_accept_prob)
            else None
        )

    def spend(
        self, budget: DrawBudget, candidate_index: int, block: Block
    ) -> np.ndarray:
        """Deduct a block's share from its lane's budget and return the draw count of each of its sessions."""
        rng = self._stream(budget.candidate, block.number)
        exposure = self._room_exposure(rng, block, candidate_index)
        block_exposure = exposure.sum()
        share = (
            1.0
            if block.number == budget.last_block
            else block_exposure / max(budget.exposure, block_exposure)
        )
        free_draws = rng.binomial(budget.draws, share)
        budget.draws -= free_draws
        budget.exposure -= block_exposure

        room_draws = (
            rng.multinomial(free_draws, exposure / block_exposure)
            + block.states(candidate_index)[0]
        )
        room_starts = np.cumsum(block.sizes) - block.sizes
        offsets = (
            rng.random(room_draws.sum()) * np.repeat(block.sizes, room_draws)
        ).astype(np.int64)
        weights = np.bincount(
            np.repeat(room_starts, room_draws) + offsets, minlength=block.sizes.sum()
        )
        return weights.astype(WEIGHT_TYPE)

    def _stream(self, *key: int) -> np.random.Generator:
        return np.random.default_rng(np.random.SeedSequence(self.seed, spawn_key=key))

    def _room_exposure(
        self, rng: np.random.Generator, block: Block, candidate_index: int
    ) -> np.ndarray:
        """Sample the exposure of each run in a block.

        This must be the first use of the block's ``rng``, so that ``exposure`` and ``spend`` get the same values.
        """
        full_exposure = self.intensity * block.sizes
        first_arrival = -np.log1p(
            rng.random(len(full_exposure)) * np.expm1(-full_exposure)
        )
        guarded, eligible = block.states(candidate_index)
        return np.maximum(
            full_exposure * eligible - first_arrival * guarded,
            np.finfo(np.float64).tiny,
        )


def _solve_intensity(
    num_draws: float, guarded_rooms: Mapping[int, int], unguarded_sessions: int
) -> float:
    sizes, counts = np.array(sorted(guarded_rooms.items()), np.float64).reshape(-1, 2).T
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        mid = (low + high) / 2
        effective_guarded_size = (counts * sizes / -np.expm1(-mid * sizes)).sum()
        low, high = (
            (mid, high)
            if mid * (unguarded_sessions + effective_guarded_size) < num_draws
            else (low, mid)
        )
    return high


def _max_poisson_log_pmf(count: int) -> float:
    """Return the Poisson log-probability of ``count``, maximised over the rate."""
    return count * math.log(count) - count - math.lgamma(count + 1) if count else 0.0
