"""Segment character runs of any length, working around the limit that a word's lattice must fit in one row.

Every few dozen characters, the run has a set of candidate split points (a *gate*): that offset and the end offsets of
the pieces that span it. Every path passes through a split point in each set. The segments between consecutive sets
(*legs*) are deduplicated, distributed across tasks and tokenised by the lattice like words. A second Viterbi pass then
runs over the split points with a back-pointer for each, so time and memory are linear in the run's length.
"""

from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import chain, pairwise, product

from turnout.errors import SettingsError
from turnout.llm.lattice import MAX_WORD_LENGTH
from turnout.llm.piece_model import PieceModel

CACHE_SIZE = 1 << 16


class LongRunSplitter:
    """Splits long runs into segments and reassembles the segments' piece ids."""

    def __init__(self, model: PieceModel) -> None:
        self.is_bpe = model.is_bpe
        self.pieces = model.pieces()
        self.piece_of = {
            piece_id: piece for piece, (piece_id, _) in self.pieces.items()
        }
        self.longest = max(map(len, self.pieces))
        self.stride = min(3 * self.longest, MAX_WORD_LENGTH - self.longest)
        if self.stride < self.longest:
            raise SettingsError(
                f"pieces of over {MAX_WORD_LENGTH // 2} characters leave no room between two gates"
            )
        self._overhangs = lru_cache(CACHE_SIZE)(self._overhangs)
        self._stay_apart = lru_cache(CACHE_SIZE)(self._stay_apart)

    def legs(self, runs: Iterable[str]) -> list[str]:
        """Return the distinct segments of the runs in a deterministic order."""
        spans = (
            (run, product(*split_points))
            for run in runs
            for split_points in pairwise(self._gates(run))
        )
        return list(
            dict.fromkeys(
                run[start:end] for run, pairs in spans for start, end in pairs
            )
        )

    def join(self, run: str, ids_by_segment: Mapping[str, list[int]]) -> list[int]:
        """Assemble a run's piece ids from those of its segments."""
        back_pointers, states = {}, {0: None if self.is_bpe else 0.0}
        select_best = self._follow_merges if self.is_bpe else self._follow_scores
        for starts, ends in pairwise(self._gates(run)):
            best = {
                end: select_best(
                    {start: ids_by_segment[run[start:end]] for start in starts}, states
                )
                for end in ends
            }
            back_pointers |= {end: start for end, (start, _) in best.items()}
            states = {end: state for end, (_, state) in best.items()}
        offsets = [len(run)]
        while offsets[-1]:
            offsets.append(back_pointers[offsets[-1]])
        return list(
            chain.from_iterable(
                ids_by_segment[run[start:end]]
                for start, end in pairwise(reversed(offsets))
            )
        )

    def _gates(self, run: str) -> Iterable[list[int]]:
        yield [0]
        for offset in range(self.stride, len(run) - self.longest, self.stride):
            yield [
                offset + delta
                for delta in self._overhangs(
                    run[offset - self.longest : offset + self.longest]
                )
            ]
        yield [len(run)]

    def _overhangs(self, window: str) -> list[int]:
        """Return 0 and the end offsets of the pieces that span the midpoint of ``window``, relative to the midpoint."""
        midpoint = self.longest
        spans = (
            (start, end)
            for start in range(midpoint)
            for end in range(midpoint + 1, start + self.longest + 1)
        )
        return sorted(
            {
                0,
                *(
                    end - midpoint
                    for start, end in spans
                    if window[start:end] in self.pieces
                ),
            }
        )

    def _follow_scores(
        self, segments: dict[int, list[int]], costs: dict[int, float]
    ) -> tuple[int, float]:
        """Return the best segment's start and total path cost. As in the lattice, ties go to the longer last piece."""

        def sort_key(start: int) -> tuple[float, list[int], int]:
            pieces = [self.piece_of[piece_id] for piece_id in reversed(segments[start])]
            return (
                costs[start] - sum(self.pieces[piece][1] for piece in pieces),
                [-len(p) for p in pieces],
                start,
            )

        cost, _, start = min(map(sort_key, segments))
        return start, cost

    def _follow_merges(
        self, segments: dict[int, list[int]], last_ids: dict[int, int | None]
    ) -> tuple[int, int]:
        """Return the start and last piece id of the segment on the BPE path: the one whose start no merge crosses."""
        starts = (
            start
            for start, ids in segments.items()
            if not start or self._stay_apart(last_ids[start], ids[0])
        )
        start = next(starts)
        return start, segments[start][-1]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether applying BPE to the concatenation of two pieces gives the same two pieces."""
        parts = list(self.piece_of[left_id] + self.piece_of[right_id])
        pieces = self.pieces
        while merges := [
            (-pieces[a + b][1], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in pieces
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == [self.piece_of[left_id], self.piece_of[right_id]]
