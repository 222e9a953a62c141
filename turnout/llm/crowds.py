"""Compute exact link counts for vectors in dense clusters, which have too many links to materialize.

A dense cluster is identified by the ``crowd`` column. Core members lie within half the threshold angle of the
centroid, so they are all linked to each other and can be counted without pairwise comparisons, however many there
are. Non-core members are compared with the whole cluster in bounded-size tiles, which return counts instead of pairs.

External candidates are compared the same way. These are all vectors outside the cluster, including members of other
clusters, within its radius plus the threshold angle of its centroid. By the triangle inequality, no vector farther
away can link to a member. Candidates are found with a Voronoi index (see ``turnout.llm.range_search``), so a cluster
is only compared with vectors in nearby cells.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.pivots import ANGLE_TOLERANCE
from turnout.llm.range_search import find_vectors_in_caps
from turnout.llm.vectors import Vectors, dot_product
from turnout.scale.batches import to_matrix
from turnout.scale.joins import lookup_join, salted_join
from turnout.scale.workspace import checkpoint

TILE_ROWS = 2_048
ROUNDING_TOLERANCE = 1e-9


def count_dense_cluster_links(
    points: Vectors, assignments: DataFrame, threshold: float
) -> DataFrame:
    """Count all links of the unit vectors in ``assignments`` (``id``, ``crowd``), crediting both endpoints.

    Sum ``links`` by ``id`` to get a vector's total. Each row's ``crowd`` is a cluster the vector is in or links to.
    """
    members = checkpoint(assignments.join(points.near(assignments), "id"))
    if not members.count():
        return members.selectExpr("id", "crowd", "0L AS links")
    centres = _compute_centroids(members)
    cosine_expr = f"coalesce(try_divide({dot_product('vector', 'centre')}, length), -1D) AS alignment"
    scored_members = checkpoint(
        salted_join(members, centres, ["crowd"], "inner", ["id"]).selectExpr(
            "crowd", "id", "vector", cosine_expr
        )
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE
    internal = scored_members.selectExpr(
        "crowd",
        "id",
        "vector",
        f"alignment > {half_angle_cosine!r}D AS core",
        "false AS visits",
    )
    external = _find_external_candidates(points, scored_members, centres, threshold)
    candidates = internal.unionByName(
        external.selectExpr("*", "false AS core", "true AS visits")
    )
    cluster_sizes = candidates.groupBy("crowd").agg(
        F.expr("count_if(core) AS core_size"),
        F.expr(f"ceil(count_if(NOT visits) / {TILE_ROWS}) AS tiles"),
        F.expr(f"ceil(count_if(NOT core) / {TILE_ROWS}) AS asking_tiles"),
    )
    with_sizes = lookup_join(candidates, cluster_sizes, ["crowd"], "inner", ["id"])
    shared_cols = ("crowd", "id", "vector", "core", "visits")
    queries = with_sizes.filter("NOT core").selectExpr(
        *shared_cols,
        "true AS asks",
        "pmod(xxhash64(id), asking_tiles) AS asking_tile",
        "explode(sequence(0, tiles - 1)) AS tile",
    )
    targets = with_sizes.filter("NOT visits AND asking_tiles > 0").selectExpr(
        *shared_cols,
        "false AS asks",
        "explode(sequence(0, asking_tiles - 1)) AS asking_tile",
        "pmod(xxhash64(id), tiles) AS tile",
    )
    tiles = queries.unionByName(targets).groupBy("crowd", "asking_tile", "tile")
    tile_counts = tiles.applyInArrow(
        lambda tile: _count_tile_links(tile, threshold),
        "id long, crowd long, links long",
    )
    return checkpoint(
        tile_counts.unionByName(
            with_sizes.filter("core").selectExpr(
                "id", "crowd", "core_size - 1 AS links"
            )
        )
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return the centroid (``centre``) and its L2 norm (``length``) for each cluster (``crowd``)."""
    centroid_expr = "sort_array(collect_list(struct(axis, entry))).entry"
    return checkpoint(
        members.selectExpr("crowd", "posexplode(vector) AS (axis, entry)")
        .groupBy("crowd", "axis")
        .agg(F.avg("entry").alias("entry"))
        .groupBy("crowd")
        .agg(
            F.expr(f"{centroid_expr} AS centre"),
            F.expr("sqrt(sum(entry * entry)) AS length"),
        )
    )


def _find_external_candidates(
    points: Vectors, scored_members: DataFrame, centres: DataFrame, threshold: float
) -> DataFrame:
    """Return ``crowd``, ``id`` and ``vector`` for each non-member within a cluster's search radius.

    For any two clusters, only members of the one with the higher id are candidates for the other, so a link between
    them is counted once.
    """
    radii = scored_members.groupBy("crowd").agg(
        F.expr("acos(greatest(-1D, least(1D, min(alignment)))) AS radius")
    )
    search_radius = f"least(pi(), radius + {math.acos(threshold) + ANGLE_TOLERANCE!r}D)"
    caps = centres.join(radii, "crowd").selectExpr(
        "crowd AS id", "centre", f"{search_radius} AS reach"
    )
    assignments = scored_members.selectExpr("id", "crowd AS home")
    candidates = checkpoint(
        find_vectors_in_caps(points, caps)
        .join(assignments, "id", "left")
        .filter("home IS NULL OR home > cap")
    )
    return checkpoint(
        candidates.join(points.near(candidates), "id").selectExpr(
            "cap AS crowd", "id", "vector"
        )
    )


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Count query-to-target links in a tile, also crediting the target unless the reverse pair is compared too."""
    ids, is_query, is_core, is_external = (
        tile[name].to_numpy() for name in ("id", "asks", "core", "visits")
    )
    vectors = to_matrix(tile["vector"])
    is_linked = (vectors[is_query] @ vectors[~is_query].T >= threshold) & (
        ids[is_query, None] != ids[~is_query]
    )
    counts = np.zeros(len(ids), np.int64)
    counts[is_query], counts[~is_query] = is_linked.sum(axis=1), (
        is_linked & (is_external[is_query, None] | is_core[~is_query])
    ).sum(axis=0)
    return pa.table({"id": ids, "crowd": tile["crowd"], "links": counts}).filter(
        counts > 0
    )
