"""Partition vectors into Voronoi cells around unit centroids, and cogroup two tables by cell in bounded-size tiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from turnout.llm.vectors import Vectors, normalise_rows
from turnout.scale.batches import Batches, to_matrix

MAX_PIVOTS = 1_024
SAMPLE_PER_PIVOT = 48
MAX_SAMPLE_ENTRIES = 1 << 22
KMEANS_ITERATIONS = 5
ROWS_PER_BLOCK = 2_048
# Near 1, arccos keeps only half of its argument's significant digits.
ANGLE_TOLERANCE = 1e-5


def fit_kmeans_pivots(
    points: Vectors, num_pivots: int, seed: int, least_members: int = 1
) -> np.ndarray:
    """Fit at most ``min(num_pivots, MAX_PIVOTS)`` unit pivots with spherical k-means.

    The training sample is capped at about ``MAX_SAMPLE_ENTRIES`` values. Every cell holds at least ``least_members``
    sampled vectors, unless there is only one cell. The choice of pivots affects performance, never results.
    """
    num_pivots = max(1, min(num_pivots, MAX_PIVOTS))
    sample_size = min(
        num_pivots * max(SAMPLE_PER_PIVOT, 4 * least_members),
        1 + MAX_SAMPLE_ENTRIES // points.width,
    )
    sample = normalise_rows(to_matrix(points.sample(sample_size, seed)["vector"]))
    pivots = _init_kmeans_plus_plus(sample, num_pivots, np.random.default_rng(seed))
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, find_nearest_pivots(sample, pivots)[0], sample)
        pivots = normalise_rows(sums)
        cell_sizes = np.bincount(
            find_nearest_pivots(sample, pivots)[0], minlength=len(pivots)
        )
        pivots = (
            pivots[cell_sizes >= least_members]
            if cell_sizes.max() >= least_members
            else pivots[:1]
        )
    return pivots


def _init_kmeans_plus_plus(
    sample: np.ndarray, num_pivots: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial pivots with k-means++, weighting each row by its squared distance to the nearest chosen pivot."""
    pivot_indices = []
    distances = np.ones(len(sample)) * 2
    while len(pivot_indices) < num_pivots and distances.max() > ANGLE_TOLERANCE:
        pivot_indices.append(rng.choice(len(sample), p=distances / distances.sum()))
        distances = np.clip(1 - sample @ sample[pivot_indices[-1]], 0, distances)
    return sample[pivot_indices]


def find_nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell of each unit vector and its angle to that cell's pivot."""
    blocks = np.split(
        unit_vectors, range(ROWS_PER_BLOCK, len(unit_vectors), ROWS_PER_BLOCK)
    )
    cells = np.concatenate([(block @ pivots.T).argmax(axis=1) for block in blocks])
    return cells, cosines_to_angles((unit_vectors * pivots[cells]).sum(axis=1))


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def split_into_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most ``ROWS_PER_BLOCK`` rows to keep products with the pivot matrix small."""
    for batch in batches:
        yield from (
            batch.slice(offset, ROWS_PER_BLOCK)
            for offset in range(0, batch.num_rows, ROWS_PER_BLOCK)
        )


def cogroup_by_tile(
    left: DataFrame, right: DataFrame, key: str, left_rows: int, right_rows: int
) -> PandasCogroupedOps:
    """Cogroup two tables so that each pair of left and right rows with the same ``key`` falls in exactly one tile.

    A tile holds about ``left_rows`` and ``right_rows`` rows from the two sides. The key must have at most
    ``MAX_PIVOTS`` distinct values, which bounds the broadcast size. Both tables are read twice.
    """
    left_splits = left.groupBy(key).agg(
        F.expr(f"ceil(count(*) / {left_rows}) AS parts")
    )
    right_splits = right.groupBy(key).agg(
        F.expr(f"ceil(count(*) / {right_rows}) AS slices")
    )
    tile_grid = F.broadcast(left_splits.join(right_splits, key))

    def group_by_tile(
        df: DataFrame, salted_axis: str, replicated_axis: str
    ) -> GroupedData:
        tile_exprs = (
            f"pmod(xxhash64(id), {salted_axis}s) AS {salted_axis}",
            f"explode(sequence(0, {replicated_axis}s - 1)) AS {replicated_axis}",
        )
        return (
            df.join(tile_grid, key)
            .selectExpr(*df.columns, *tile_exprs)
            .groupBy(key, "part", "slice")
        )

    return group_by_tile(left, "part", "slice").cogroup(
        group_by_tile(right, "slice", "part")
    )
