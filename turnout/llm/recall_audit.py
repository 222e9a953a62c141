"""Estimate the recall of a neighbour graph at a fixed cost, even when the input has no true links.

A fixed number of vectors is sampled. Each gets a synthetic neighbour (a *twin*) exactly at the similarity threshold,
the hardest case to find, which is searched like any other vector. One exact scan also counts the sample's true links.
Each twin, and each sampled vector with links, is one trial. Vectors in dense regions (``crowded``) are excluded because
their links are counted exactly, and the many links between duplicates would mask false negatives elsewhere.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.neighbour_graph import DescentSettings, NeighbourGraph
from turnout.llm.pivots import split_into_blocks
from turnout.llm.vectors import Vectors, normalise_rows
from turnout.scale.batches import Batches, to_arrays, to_matrix

# Standard normal quantile for a one-sided 95% confidence bound.
CONFIDENCE_Z_SCORE = 1.645


@dataclass(frozen=True)
class Recall:
    """Recall measured as ``found`` out of ``trials``. Zero trials means every link was counted exactly."""

    found: float = 0.0
    trials: int = 0

    @property
    def estimate(self) -> float:
        return self.found / self.trials if self.trials else 1.0

    @property
    def floor(self) -> float:
        """Lower bound of the Wilson score interval."""
        if not self.trials:
            return 1.0
        margin = CONFIDENCE_Z_SCORE * math.sqrt(
            max(0, self.found * (1 - self.estimate)) + CONFIDENCE_Z_SCORE**2 / 4
        )
        return (self.found + CONFIDENCE_Z_SCORE**2 / 2 - margin) / (
            self.trials + CONFIDENCE_Z_SCORE**2
        )

    def __add__(self, other: "Recall") -> "Recall":
        return Recall(self.found + other.found, self.trials + other.trials)


@dataclass(frozen=True)
class Audit:
    """Ground truth: synthetic rows (``twins``), sample-to-twin ids (``twin_of``) and non-zero ``true_links`` counts."""

    twins: DataFrame
    twin_of: dict[int, int]
    true_links: dict[int, int]

    @classmethod
    def plan(cls, points: Vectors, settings: DescentSettings) -> "Audit":
        """Build an audit in three scans, collecting at most ``audit_rows`` vectors. ``points`` must not be empty."""
        sample = points.sample(settings.audit_rows, settings.seed)
        (rng,) = np.random.default_rng(settings.seed).spawn(1)
        ids = sample["id"].to_numpy()
        vectors = to_matrix(sample["vector"])
        noise = rng.standard_normal(vectors.shape)
        orthogonal = normalise_rows(
            noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
        )
        rotated = normalise_rows(
            settings.threshold * vectors
            + math.sqrt(1 - settings.threshold**2) * orthogonal
        )

        twin_ids = rng.integers(-(2**62), -(2**61)) + np.arange(len(ids))
        is_unused = ~np.isin(
            twin_ids,
            [
                row.id
                for row in _filter_by_ids(points.rows, twin_ids).select("id").collect()
            ],
        )
        twins = pa.table({"id": twin_ids, "vector": to_arrays(rotated)}).filter(
            is_unused
        )
        count_links = partial(
            _count_links, ids=ids, audited=vectors, threshold=settings.threshold
        )
        link_counts = (
            points.rows.mapInArrow(count_links, "id long, n long")
            .groupBy("id")
            .agg(F.sum("n"))
        )
        twin_of = dict(
            zip(ids[is_unused].tolist(), twin_ids[is_unused].tolist(), strict=True)
        )
        return cls(
            points.rows.sparkSession.createDataFrame(twins).coalesce(1),
            twin_of,
            dict(link_counts.collect()),
        )

    def of_twins(self, graph: NeighbourGraph) -> Recall:
        """Measure recall on synthetic pairs. A pair is found if either vector lists the other as a neighbour."""
        audited_df = _filter_by_ids(
            graph.lists, [*self.twin_of, *self.twin_of.values()]
        )
        rows = audited_df.selectExpr(
            "id", "entries.neighbour AS listed", "bar > 1 AS crowded"
        ).collect()
        edges = {
            frozenset((row.id, neighbour_id))
            for row in rows
            for neighbour_id in row.listed
        }
        trial_ids = self.twin_of.keys() - {row.id for row in rows if row.crowded}
        return Recall(
            sum(
                frozenset((vec_id, self.twin_of[vec_id])) in edges
                for vec_id in trial_ids
            ),
            len(trial_ids),
        )

    def of_true_links(self, link_counts: DataFrame) -> Recall:
        """Measure recall of each sampled vector's true links in ``link_counts`` (``id``, ``links``, ``crowded``)."""
        if not self.true_links:
            return Recall()
        rows = _filter_by_ids(link_counts, list(self.true_links)).collect()
        found = sum(
            min(1, row.links / self.true_links[row.id])
            for row in rows
            if not row.crowded
        )
        return Recall(found, len(self.true_links) - sum(row.crowded for row in rows))


def _filter_by_ids(df: DataFrame, ids: np.ndarray | list[int]) -> DataFrame:
    return df.filter(f"id IN ({', '.join(f'{vec_id}L' for vec_id in ids)})")


def _count_links(
    batches: Batches, ids: np.ndarray, audited: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(ids), np.int64)
    for block in split_into_blocks(batches):
        is_linked = audited @ to_matrix(block["vector"]).T >= threshold
        counts += (is_linked & (ids[:, None] != block["id"].to_numpy())).sum(axis=1)
    yield pa.record_batch({"id": ids[counts > 0], "n": counts[counts > 0]})
