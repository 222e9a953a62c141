"""Sample which knots (groups of rare-level sessions) a resample hits, conditional on covering all their levels.

A knot that is the only member of a level is always hit, which covers all its levels. The remaining knots form
independent connected components. A small component is sampled by enumerating its hit patterns and their probabilities.
A larger one uses coupling from the past (Propp and Wilson 1996) with the bounding chains of Häggström and Nelander
(1998): a Gibbs sampler is run from progressively earlier starts until its result no longer depends on the initial
state, which gives an exact sample from the target distribution.

Bounding chains do not coalesce on a densely connected component when there are very few draws, such as when nearly all
rooms have a single session. Pilot runs detect these components. They fall back to a plain Gibbs sampler, in which every
state covers every level, run for as many sweeps as further pilots need to pass a convergence test.

Every random number is a hash of the knot key, candidate and step. A component's samples therefore do not depend on
which other components or candidates a task processes, and a longer run reuses the random numbers of a shorter one.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np

from turnout.scale.components import find_component_roots

LISTED_KNOTS = 10
STATES_PER_BATCH = 1 << 19
MAX_SWEEPS = 1_024
# Pilot runs use reserved candidate IDs, so the choice of method is independent of any real candidate's draws.
COUPLING_PILOTS = np.arange(-108, -100)
MIXING_PILOTS = np.arange(-232, -200)


def draw_hits(
    keys: np.ndarray,
    hit_probs: np.ndarray,
    level_ids: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hit matrix (knots by candidates) and a mask of the knots whose sampler did not converge.

    ``level_ids`` holds each knot's 1-based level IDs, with 0 for none. A sampler is unconverged if it still fails the
    convergence test after ``MAX_SWEEPS``; its hits cover every level regardless.
    """
    forced = ((np.bincount(level_ids.ravel())[level_ids] == 1) & (level_ids > 0)).any(
        axis=1
    )
    level_ids = np.where(np.isin(level_ids, level_ids[forced]), 0, level_ids)
    hits = forced[:, None] | (_uniform(keys, candidates, 0) < hit_probs[:, None])
    components = [
        indices for indices in _find_connected_components(level_ids) if len(indices) > 1
    ]
    for indices in (indices for indices in components if len(indices) <= LISTED_KNOTS):
        hits[indices] = _sample_hit_patterns(
            hit_probs[indices],
            level_ids[indices],
            _uniform(keys[indices[:1]], candidates, 0)[0],
        )
    unconverged = np.zeros(len(keys), bool)
    if large_components := [
        indices for indices in components if len(indices) > LISTED_KNOTS
    ]:
        uncoupled = np.zeros(len(keys), bool)
        large_indices = np.concatenate(large_components)
        uncoupled[large_indices] = GibbsSampler(
            keys[large_indices], hit_probs[large_indices], level_ids[large_indices]
        ).fails_to_couple()
        for indices in (
            indices for indices in large_components if uncoupled[indices].any()
        ):
            uncoupled[indices], sampler = True, GibbsSampler(
                keys[indices], hit_probs[indices], level_ids[indices]
            )
            sweeps, unconverged[indices] = sampler.tested_length()
            hits[indices] = sampler.in_parts(
                partial(sampler.run, sweeps=sweeps), candidates
            )
        if len(indices := large_indices[~uncoupled[large_indices]]):
            sampler = GibbsSampler(
                keys[indices], hit_probs[indices], level_ids[indices]
            )
            hits[indices] = sampler.in_parts(sampler.couple_from_the_past, candidates)
    return hits, unconverged


class GibbsSampler:
    """Gibbs sampler that hits each knot with its own probability, or always if no other knot covers one of its levels."""

    def __init__(
        self, keys: np.ndarray, hit_probs: np.ndarray, level_ids: np.ndarray
    ) -> None:
        self.keys, self.chances = keys, hit_probs
        self.serves = np.unique(np.append(level_ids, 0), return_inverse=True)[1][
            :-1
        ].reshape(level_ids.shape)
        self.teams = _partition_independent_sets(self.serves)

    def in_parts(
        self, sample_fn: Callable[[np.ndarray], np.ndarray], candidates: np.ndarray
    ) -> np.ndarray:
        """Apply ``sample_fn`` to the candidates in batches to limit the size of the state arrays."""
        batch_size = max(1, STATES_PER_BATCH // len(self.keys))
        return np.hstack(
            [
                sample_fn(candidates[start : start + batch_size])
                for start in range(0, len(candidates), batch_size)
            ]
        )

    def couple_from_the_past(self, candidates: np.ndarray) -> np.ndarray:
        hits = np.empty((len(self.keys), len(candidates)), bool)
        pending = np.arange(len(candidates))
        sweeps = 4
        while len(pending):
            lower, upper = self._bounds(candidates[pending], sweeps)
            hits[:, pending] = lower
            pending = pending[(lower != upper).any(axis=0)]
            sweeps = 2 * sweeps
        return hits

    def fails_to_couple(self) -> np.ndarray:
        """Return a mask of the knots where any pilot's bounding chains have not coalesced after ``MAX_SWEEPS``."""
        sweeps = 4
        while (
            uncoupled := np.not_equal(*self._bounds(COUPLING_PILOTS, sweeps))
        ).any() and sweeps < MAX_SWEEPS:
            sweeps *= 4
        return uncoupled.any(axis=1)

    def run(self, candidates: np.ndarray, sweeps: int) -> np.ndarray:
        """Return the state after the given number of sweeps, starting with every knot hit."""
        initial_state = np.ones((1, len(self.keys), len(candidates)), np.int8)
        return self._advance(initial_state, candidates, range(1, sweeps + 1))[0]

    def tested_length(self) -> tuple[int, bool]:
        """Return the number of burn-in sweeps for ``run``, and whether the sampler is still unconverged after them.

        The pilot run length doubles until its second half changes the hit count by no more than noise, and each chain
        is no more similar to its own earlier state than to another chain's. Every knot must also have a few expected
        random hits, or the chains could pass simply by not moving.
        """
        sweeps = 4
        state = self.run(MIXING_PILOTS, 4)
        converged = False
        while not converged and sweeps < MAX_SWEEPS:
            prev_state = state
            steps = range(sweeps + 1, 2 * sweeps + 1)
            sweeps = 2 * sweeps
            state = self._advance(prev_state[None].copy(), MIXING_PILOTS, steps)[0]
            excess_similarity = (state == prev_state).sum(axis=0) - (
                state == np.roll(prev_state, 1, axis=1)
            ).sum(axis=0)
            diagnostics = np.array(
                [excess_similarity, (state - prev_state).sum(axis=0)]
            )
            within_noise = np.abs(diagnostics.mean(axis=1)) <= 2 * diagnostics.std(
                axis=1
            ) / math.sqrt(len(MIXING_PILOTS))
            converged = sweeps * self.chances.min() >= 8 and within_noise.all()
        return sweeps, not converged

    def _bounds(self, candidates: np.ndarray, sweeps: int) -> np.ndarray:
        """Return lower and upper bounds on the hits over all possible initial states ``sweeps`` sweeps earlier."""
        bounds = np.zeros((2, len(self.keys), len(candidates)), np.int8)
        bounds[1] = 1
        return self._advance(bounds, candidates, range(sweeps, 0, -1))

    def _advance(
        self, state: np.ndarray, candidates: np.ndarray, steps: range
    ) -> np.ndarray:
        """Apply Gibbs sweeps in place to a single state or a pair of bounds.

        A knot is forced in the lower bound if no other knot covers one of its levels in the upper bound, and vice versa.
        """
        level_hit_counts = np.zeros(
            (len(state), self.serves.max() + 1, len(candidates)), np.int32
        )
        for group in self.teams:
            level_hit_counts[:, self.serves[group]] += state[:, group, None]
        for step in steps:
            random_hits = _uniform(self.keys, candidates, step) < self.chances[:, None]
            for group in self.teams:
                level_hit_counts[:, 0] = 2
                forced = (
                    level_hit_counts[:, self.serves[group]] == state[:, group, None]
                ).any(axis=2)
                delta = (random_hits[group] | forced[::-1]) - state[:, group]
                level_hit_counts[:, self.serves[group]] += delta[:, :, None]
                state[:, group] += delta
        return state


def _find_connected_components(level_ids: np.ndarray) -> list[np.ndarray]:
    knot_indices, columns = np.nonzero(level_ids)
    roots = find_component_roots(
        len(level_ids) + level_ids.max() + 1,
        knot_indices,
        len(level_ids) + level_ids[knot_indices, columns],
    )
    return _group_indices_by_label(roots[: len(level_ids)])


def _group_indices_by_label(labels: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(labels, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)


def _sample_hit_patterns(
    hit_probs: np.ndarray, level_ids: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    patterns = np.arange(1 << len(hit_probs))[:, None] >> np.arange(len(hit_probs)) & 1
    membership = (level_ids[:, :, None] == np.unique(level_ids[level_ids > 0])).any(
        axis=1
    )
    valid_patterns = patterns[(patterns @ membership).all(axis=1)]
    cumulative_weights = np.cumsum(
        np.where(valid_patterns, hit_probs, 1 - hit_probs).prod(axis=1)
    )
    return valid_patterns[
        np.searchsorted(cumulative_weights, (1 - uniforms) * cumulative_weights[-1])
    ].T


def _partition_independent_sets(level_ids: np.ndarray) -> list[np.ndarray]:
    """Group knots by greedy graph colouring. Knots in a group share no level, so they can be updated in one step."""
    colours_by_level = [set() for _ in range(level_ids.max() + 1)]
    knot_colours = []
    for levels in level_ids.tolist():
        neighbour_colours = [colours_by_level[level] for level in levels if level]
        knot_colours.append(
            next(
                colour
                for colour in count()
                if not any(colour in colours for colours in neighbour_colours)
            )
        )
        for colours in neighbour_colours:
            colours.add(knot_colours[-1])
    return _group_indices_by_label(np.array(knot_colours))


def _uniform(keys: np.ndarray, candidates: np.ndarray, step: int) -> np.ndarray:
    """Return a deterministic uniform value in [0, 1) for each knot and candidate."""
    seeds = _splitmix64(_splitmix64(keys.astype(np.uint64)) + np.uint64(step))
    return (
        _splitmix64(seeds[:, None] + _splitmix64(candidates.astype(np.uint64))) >> 11
    ) * 2.0**-53


def _splitmix64(words: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood 2014)."""
    words = words + 0x9E3779B97F4A7C15
    words = (words ^ words >> 30) * 0xBF58476D1CE4E5B9
    words = (words ^ words >> 27) * 0x94D049BB133111EB
    return words ^ words >> 31
