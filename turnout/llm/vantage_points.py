"""Exact search for all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

Each node splits fingerprints by their distance to its vantage point. Those beyond its radius go to the outer branch,
and those within the radius plus the search distance to the inner one. By the triangle inequality, the distances of
a matching pair differ by no more than the search distance, so every such pair shares at least one branch and no
cross-branch comparisons are needed.

The top of the tree is built from a sample, and its leaves define the shards, which overlap at their boundaries. Each
shard's task builds the remaining subtree from all fingerprints in that shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.scale.batches import Batches

MIN_SHARD_ROWS = 4_096
MAX_SHARD_ROWS = 1_000_000
SAMPLE_PER_SHARD = 256
MAX_SAMPLE = 4_000_000
LEAF_ROWS = 384
CANDIDATES = 8
BLOCK_PAIRS = 1 << 20

# Maximum fraction of a node's points allowed in one branch. A split within a task must reduce comparisons, whereas
# a split between shards only needs to distribute them.
MAX_SEARCH_SPLIT_SHARE = 0.69
MAX_SHARD_SPLIT_SHARE = 0.85


@dataclass(frozen=True)
class Tree:
    """A vantage-point tree stored as parallel arrays.

    ``inner`` holds the index of each node's inner child, or 0 for a leaf. The outer child is at the next index.
    """

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray
    reach: int

    @classmethod
    def grow(cls, sample: np.ndarray, leaf_size: float, reach: int) -> "Tree":
        points_by_node, nodes = [sample], []
        for node_index, points in enumerate(points_by_node):
            points_by_node[node_index] = None
            split = (
                _best_split(points, reach, MAX_SHARD_SPLIT_SHARE)
                if len(points) > leaf_size
                else None
            )
            nodes.append((*split, len(points_by_node)) if split else (0, 0, 0))
            points_by_node += _split_points(points, *split, reach) if split else ()
        return cls(*np.array(nodes, np.int64).T, reach)

    def route(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Assign fingerprints to shards, emitting one row for each leaf that a fingerprint belongs to."""
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            nodes = np.zeros(batch.num_rows, np.int64)
            while len(points):
                is_leaf = self.inner[nodes] == 0
                yield pa.record_batch(
                    {"shard": nodes[is_leaf], "fingerprint": points[is_leaf]}
                )
                excess_distance = (
                    hamming_distances(points, self.vantage[nodes]) - self.radius[nodes]
                )
                inner_mask = ~is_leaf & (excess_distance <= self.reach)
                outer_mask = ~is_leaf & (excess_distance > 0)
                nodes = np.append(
                    self.inner[nodes[inner_mask]], self.inner[nodes[outer_mask]] + 1
                )
                points = np.append(points[inner_mask], points[outer_mask])


def hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs ``low`` < ``high`` of the distinct longs in ``fingerprint`` within ``max_distance`` bits.

    The sample used to define the shards is capped at about ``MAX_SAMPLE`` rows and affects only load balancing.
    """
    points = fingerprints.select("fingerprint")
    num_rows = max(1, points.count())
    rows_per_shard = min(
        max(
            num_rows / points.sparkSession.sparkContext.defaultParallelism,
            MIN_SHARD_ROWS,
        ),
        MAX_SHARD_ROWS,
    )
    sample_modulus = math.ceil(
        max(rows_per_shard / SAMPLE_PER_SHARD, num_rows / MAX_SAMPLE)
    )
    sample = (
        points.filter(F.xxhash64("fingerprint") % sample_modulus == 0)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    tree = Tree.grow(np.sort(sample), rows_per_shard / sample_modulus, max_distance)

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = np.concatenate([batch["fingerprint"].to_numpy() for batch in batches])
        for low, high in close_pairs(shard, max_distance):
            yield pa.record_batch({"low": low, "high": high})

    shards = points.mapInArrow(tree.route, "shard long, fingerprint long").groupBy(
        "shard"
    )
    return shards.applyInArrow(search_shard, "low long, high long").distinct()


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def close_pairs(
    points: np.ndarray, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (low, high) batches of all pairs within ``reach`` bits among distinct points. May emit duplicates."""
    stack = [np.sort(points)]
    while stack:
        points = stack.pop()
        if len(points) > LEAF_ROWS and (
            split := _best_split(points, reach, MAX_SEARCH_SPLIT_SHARE)
        ):
            stack += _split_points(points, *split, reach)
            continue
        block_size = 1 + BLOCK_PAIRS // (1 + len(points))
        for start in range(0, len(points), block_size):
            remaining = points[start:]
            low_indices, high_indices = np.divmod(
                np.flatnonzero(
                    hamming_distances(remaining[:block_size, None], remaining) <= reach
                ),
                len(remaining),
            )
            if (is_ordered := low_indices < high_indices).any():
                yield remaining[low_indices[is_ordered]], remaining[
                    high_indices[is_ordered]
                ]


def _best_split(
    points: np.ndarray, reach: int, max_share: float
) -> tuple[int, int] | None:
    """Return the sampled vantage point and radius minimising the larger branch, or None if it exceeds ``max_share``."""
    sample = points[:: 1 + len(points) // 1_024]
    candidates = sample[:: 1 + len(sample) // CANDIDATES]
    num_bins = 65 + reach
    bin_indices = (
        hamming_distances(candidates[:, None], sample)
        + num_bins * np.arange(len(candidates))[:, None]
    )
    cumulative_counts = (
        np.bincount(bin_indices.ravel(), minlength=num_bins * len(candidates))
        .reshape(-1, num_bins)
        .cumsum(axis=1)
    )
    max_branch_sizes = np.maximum(
        cumulative_counts[:, reach:], len(sample) - cumulative_counts[:, :65]
    )
    best_index, radius = divmod(int(max_branch_sizes.argmin()), 65)
    return (
        (int(candidates[best_index]), radius)
        if max_branch_sizes.min() <= max_share * len(sample)
        else None
    )


def _split_points(
    points: np.ndarray, vantage: int, radius: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = hamming_distances(points, np.int64(vantage))
    return points[distances <= radius + reach], points[distances > radius]
