"""Find the unit vectors inside each of many spherical caps without an all-pairs comparison.

Each vector is assigned to the Voronoi cell of its nearest pivot. Each cap is routed only to cells it may intersect,
using two lossless pruning bounds: the triangle inequality with the cell's radius, and the angle from the cap's centre
to the hyperplane separating that cell from the cell containing the centre.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.pivots import (
    ANGLE_TOLERANCE,
    cosines_to_angles,
    fit_kmeans_pivots,
    cogroup_by_tile,
    find_nearest_pivots,
    split_into_blocks,
)
from turnout.llm.text import to_list_array
from turnout.llm.vectors import Vectors, normalise_rows
from turnout.scale.batches import Batches, to_matrix, to_packed
from turnout.scale.workspace import checkpoint

TILE_ROWS = 2_048
# Vectors are shuffled as float16, which introduces an angular error below this bound.
FLOAT16_TOLERANCE = 1e-3


def find_vectors_in_caps(points: Vectors, caps: DataFrame, seed: int = 42) -> DataFrame:
    """Return ``id`` and ``cap`` for each vector within angle ``reach`` of a cap's ``centre``, plus a few just outside.

    ``caps`` must have ``id``, ``centre`` and ``reach`` columns. An all-zero centre requires a reach of pi.
    """
    pivots = fit_kmeans_pivots(points, math.isqrt(points.count), seed)
    assigned_df = points.rows.mapInArrow(
        partial(_assign_to_cells, pivots=pivots),
        "id long, vector binary, cell long, angle double",
    )
    assigned_df = checkpoint(assigned_df)
    radii = np.full(len(pivots), -np.inf)
    for cell, radius in assigned_df.groupBy("cell").agg(F.max("angle")).collect():
        radii[cell] = radius
    route_caps = partial(_route_caps_to_cells, pivots=pivots, radii=radii)
    routed_caps = checkpoint(
        caps.mapInArrow(
            route_caps, "id long, centre binary, reach double, cells array<long>"
        )
    )
    exploded_caps = routed_caps.selectExpr(
        "id", "centre", "reach", "explode(cells) AS cell"
    )
    tiles = cogroup_by_tile(
        assigned_df.drop("angle"), exploded_caps, "cell", TILE_ROWS, TILE_ROWS
    )
    return tiles.applyInArrow(_match_points_to_caps, "id long, cap long")


def _assign_to_cells(batches: Batches, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks(batches):
        vectors = to_matrix(block["vector"])
        cells, angles = find_nearest_pivots(vectors, pivots)
        packed_float16 = to_packed(vectors.astype(np.float16))
        yield pa.record_batch(
            {
                "id": block["id"],
                "vector": packed_float16,
                "cell": cells,
                "angle": angles,
            }
        )


def _route_caps_to_cells(
    batches: Batches, pivots: np.ndarray, radii: np.ndarray
) -> Iterator[pa.RecordBatch]:
    chords = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    for block in split_into_blocks(batches):
        centres = normalise_rows(to_matrix(block["centre"]))
        cap_radii = to_matrix(block["reach"]) + ANGLE_TOLERANCE
        cosines = centres @ pivots.T
        margins = cosines.max(axis=1, keepdims=True) - cosines
        crosses_plane = (
            margins
            <= np.sin(np.minimum(cap_radii, np.pi / 2)) * chords[cosines.argmax(axis=1)]
            + ANGLE_TOLERANCE
        )
        is_candidate = crosses_plane & (cosines_to_angles(cosines) <= cap_radii + radii)
        caps = pa.record_batch(
            {"id": block["id"], "centre": to_packed(centres), "reach": block["reach"]}
        )
        yield caps.append_column(
            "cells",
            to_list_array(np.nonzero(is_candidate)[1], is_candidate.sum(axis=1)),
        )


def _match_points_to_caps(points: pa.Table, caps: pa.Table) -> pa.Table:
    point_idx = cap_idx = np.empty(0, np.int64)
    if points.num_rows and caps.num_rows:
        vectors = normalise_rows(
            to_matrix(points["vector"], np.float16).astype(np.float64)
        )
        cap_radii = caps["reach"].to_numpy() + FLOAT16_TOLERANCE
        point_idx, cap_idx = np.nonzero(
            vectors @ to_matrix(caps["centre"]).T
            >= np.where(cap_radii < np.pi, np.cos(cap_radii), -2)
        )
    return pa.table(
        {"id": points["id"].take(point_idx), "cap": caps["id"].take(cap_idx)}
    )
