"""Connected components of a graph of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.scale.batches import Batches, align_batches_to_groups
from turnout.scale.joins import lookup_join
from turnout.scale.workspace import checkpoint

MAX_BUFFERED_EDGES = 1_000_000
STAR_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, the smallest node in its component. ``edges`` has two long columns.

    Each task contracts its edges into star graphs. Each iteration then merges stars that share a node and applies
    pointer jumping, until every node has a single root. Rows are partitioned by node, never by root, so even a
    component containing most of the graph stays distributed across all tasks.
    """
    stars = edges.toDF("node", "root").mapInArrow(_contract_edges, STAR_SCHEMA)
    while True:
        by_node = stars.repartition("node").sortWithinPartitions("node")
        stars = checkpoint(
            by_node.mapInArrow(
                lambda batches: _contract_edges(
                    align_batches_to_groups(batches, ["node"])
                ),
                STAR_SCHEMA,
            )
        )
        roots = stars.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("rival")
        )
        if roots.filter("root < rival").count() == 0:
            return roots.drop("rival")
        next_roots = roots.selectExpr("node AS root", "root AS next")
        stars = lookup_join(stars, next_roots, ["root"], "inner", ["node"]).selectExpr(
            "node", "next AS root"
        )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest connected node for each of nodes 0 to ``num_nodes`` - 1, given edges ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"], batch["root"]]))
        num_edges += batch.num_rows
        if num_edges >= MAX_BUFFERED_EDGES:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))],
        }
    )
