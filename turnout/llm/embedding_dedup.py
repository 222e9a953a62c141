"""Group near-duplicate vectors by cosine similarity, using a nearest-neighbour graph with audited recall."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.crowds import count_dense_cluster_links
from turnout.llm.neighbour_graph import DescentSettings, NeighbourGraph
from turnout.llm.recall_audit import Audit, Recall
from turnout.llm.vectors import Vectors, dot_product, finite_vector_or_null
from turnout.scale.components import connected_components
from turnout.scale.joins import fits_broadcast, lookup_join, salted_join
from turnout.scale.workspace import checkpoint

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = DescentSettings()
# Minimum fraction of the missing links that a descent step or seeding round must find to be worth repeating.
LEAST_GAIN = 0.15


@dataclass(frozen=True)
class VectorDedupResult:
    """Deduplication output with the audited ``recall`` and its lower 95% confidence bound.

    ``progress`` records the recall on synthetic links after each seeding round and descent step.
    """

    rows: DataFrame
    recall: float
    recall_floor: float
    progress: list[tuple[str, float]]


def find_near_duplicate_vectors(
    df: DataFrame,
    settings: DescentSettings = DEFAULT_SETTINGS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorDedupResult:
    """Return one row per id: ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.

    There are no false positives, but a few links may be missed. The graph is reseeded and refined while its audited
    recall is below the target and improving. If recall stalls, the search falls back to counting all links exactly.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Shorter vectors are
    zero-padded, and identical vectors are linked like any others. Rows with the same id count as one vector, and rows
    with a null id are dropped. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    points = _normalize_vectors(df, id_col, vector_col)
    progress = []
    if points.count:
        components, recall = _search_neighbours(points, settings, progress)
    else:
        components = points.rows.selectExpr("id", "0L AS links", "id AS root")
        recall = Recall()
    ids = (
        df.select(F.col(id_col).cast("long").alias("id"))
        .filter("id IS NOT NULL")
        .distinct()
    )
    rows = ids.join(components, "id", "left").selectExpr(
        "id AS vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root, id) AS component_id",
        "id = coalesce(root, id) AS kept",
    )
    return VectorDedupResult(rows, recall.estimate, recall.floor, progress)


def _normalize_vectors(df: DataFrame, id_col: str, vector_col: str) -> Vectors:
    """L2-normalise the valid, non-zero vectors. Dividing by the largest absolute value first avoids overflow."""
    rows = df.select(
        F.col(id_col).alias("id"), finite_vector_or_null(vector_col).alias("vector")
    ).filter("size(vector) > 0")
    for divisor in (
        "greatest(array_max(vector), -array_min(vector))",
        f"sqrt({dot_product('vector', 'vector')})",
    ):
        scaled_expr = f"zip_with(vector, array_repeat({divisor}, size(vector)), (a, b) -> try_divide(a, b))"
        rows = rows.selectExpr("id", f"{scaled_expr} AS vector")
    return Vectors.of(rows)


def _search_neighbours(
    points: Vectors, settings: DescentSettings, progress: list[tuple[str, float]]
) -> tuple[DataFrame, Recall]:
    audit = Audit.plan(points, settings)
    target_recall = settings.target_recall
    previous_recall = 0.0
    vectors = points.rows.selectExpr("*", "false AS planted").union(
        audit.twins.selectExpr("*", "true")
    )
    graph = NeighbourGraph.of(vectors, settings)
    while True:
        graph, recall = _run_nn_descent(graph.seeded(), audit, target_recall, progress)
        if recall.estimate >= target_recall:
            components = _assign_components(graph, points, audit, graph.crowded())
            recall += audit.of_true_links(components)
            if recall.estimate >= target_recall:
                return components, recall
        if not _has_improved(previous_recall, recall.estimate):
            log.warning(
                "the audited recall stalls at %.3f; counting all links exactly",
                recall.estimate,
            )
            return (
                _assign_components(graph, points, audit, points.rows.select("id")),
                Recall(),
            )
        previous_recall = recall.estimate


def _run_nn_descent(
    graph: NeighbourGraph,
    audit: Audit,
    target_recall: float,
    progress: list[tuple[str, float]],
) -> tuple[NeighbourGraph, Recall]:
    """Run NN-descent until it converges.

    Iteration continues while the fraction of new links exceeds ``1 - target_recall``, or while recall on synthetic
    links is below the target and improving.
    """
    recall = audit.of_twins(graph)
    progress.append(("seeding", recall.estimate))
    while True:
        graph = graph.descended()
        previous_recall = recall.estimate
        recall = audit.of_twins(graph)
        progress.append(("descent", recall.estimate))
        if (
            not (
                recall.estimate < target_recall
                and _has_improved(previous_recall, recall.estimate)
            )
            and graph.fresh_share() <= 1 - target_recall
        ):
            return graph, recall


def _has_improved(previous_recall: float, current_recall: float) -> bool:
    return current_recall - previous_recall >= LEAST_GAIN * (1 - previous_recall)


def _assign_components(
    graph: NeighbourGraph, points: Vectors, audit: Audit, dense_ids: DataFrame
) -> DataFrame:
    """Return each linked vector's ``id``, ``links`` count, component ``root`` and ``crowded`` (in ``dense_ids``) flag.

    Vectors in ``dense_ids`` that are connected through neighbour lists or seeding form a dense cluster. Neighbour lists
    are only used to count links with neither endpoint in a dense cluster. All other links are found by exact search,
    and may merge previously separate components.
    """
    synthetic_ids = F.broadcast(audit.twins.select("id"))
    threshold = graph.rules.settings.threshold
    links = (
        graph.links()
        .join(synthetic_ids, "id", "left_anti")
        .join(synthetic_ids.toDF("neighbour"), "neighbour", "left_anti")
    )
    links = _verify_links(links, points, threshold)
    block_links = (
        blocks.filter("id != root").select("id", "root") for blocks in graph.blocks
    )
    roots = checkpoint(
        connected_components(reduce(DataFrame.union, block_links, links)).toDF(
            "id", "root"
        )
    )
    clusters = dense_ids.join(synthetic_ids, "id", "left_anti").join(
        roots, "id", "left"
    )
    clusters = checkpoint(clusters.selectExpr("id", "coalesce(root, id) AS crowd"))
    dense_counts = count_dense_cluster_links(points, clusters, threshold)
    cross_component_links = checkpoint(
        dense_counts.select("id", "crowd").subtract(roots)
    )
    if cross_component_links.count():
        roots = connected_components(roots.union(cross_component_links)).toDF(
            "id", "root"
        )

    broadcast_clusters = fits_broadcast(clusters)
    for join_key, other_key in (("id", "neighbour"), ("neighbour", "id")):
        links = lookup_join(
            links,
            clusters.select("id").toDF(join_key),
            [join_key],
            "left_anti",
            [other_key],
            small=broadcast_clusters,
        )
    symmetric_links = links.selectExpr(
        "stack(2, id, neighbour, neighbour, id) AS (id, neighbour)"
    ).distinct()
    counts = symmetric_links.selectExpr("id", "1L AS links").union(
        dense_counts.select("id", "links")
    )
    components = (
        counts.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(roots, "id")
        .join(clusters, "id", "left")
    )
    return checkpoint(
        components.selectExpr("id", "links", "root", "crowd IS NOT NULL AS crowded")
    )


def _verify_links(links: DataFrame, points: Vectors, threshold: float) -> DataFrame:
    """Return the links that meet the threshold in double precision.

    Full vectors are only fetched for links within the sketches' error margin.
    """
    uncertain_links = links.filter("NOT certain")
    vectors = points.near(
        uncertain_links.selectExpr("explode(array(id, neighbour)) AS id")
    )
    neighbour_vectors = vectors.toDF("neighbour", "other")
    pairs = salted_join(
        uncertain_links, neighbour_vectors, ["neighbour"], "inner", ["id"]
    ).join(vectors, "id")
    verified = pairs.filter(F.expr(dot_product("vector", "other")) >= threshold)
    return checkpoint(
        links.filter("certain")
        .select("id", "neighbour")
        .union(verified.select("id", "neighbour"))
    )
