"""Test embedding similarity links and near-duplicate groups against brute force."""

import math

import numpy as np
import pyarrow as pa

from tests.llm.corpus import reference_connected_components
from turnout.llm import range_search
from turnout.llm.crowds import count_dense_cluster_links
from turnout.llm.embedding_dedup import find_near_duplicate_vectors
from turnout.llm.neighbour_graph import DescentSettings, NeighbourGraph
from turnout.llm.queries import embedding_groups
from turnout.llm.recall_audit import Recall
from turnout.llm.vectors import Vectors, normalise_rows


def embeddings(spark, vectors, ids=None):
    """Build an embeddings DataFrame with extra columns that collide with the operator's internal column names."""
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    columns = {
        "vec_id": ids,
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        "id": ids,
        "vector": ids,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_cluster(rng: np.random.Generator, size: int, noise: float) -> np.ndarray:
    return rng.normal(size=32) + noise * rng.normal(size=(size, 32))


def test_pairs_chains_and_dense_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("turnout.llm.crowds.TILE_ROWS", 40)
    rng = np.random.default_rng(0)
    chain = np.pad(
        [(math.cos(0.25 * step), math.sin(0.25 * step)) for step in range(8)],
        ((0, 0), (0, 30)),
    )
    cluster_specs = [(300, 0.02), (50, 0.0), (120, 0.17), (12, 0.1), *[(2, 0.12)] * 20]
    parts = [
        rng.normal(size=(400, 32)),
        chain,
        *(make_cluster(rng, *spec) for spec in cluster_specs),
    ]
    vectors = rng.permutation(np.vstack(parts))
    adjacency = (normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency), strict=True)
    )

    groups = find_near_duplicate_vectors(
        embeddings(spark, vectors),
        DescentSettings(block_rows=128, target_recall=0.9999),
    )
    assert sorted(groups.rows.collect()) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(vectors))
    ]
    assert groups.recall == 1


def test_sparse_links_merge_two_dense_clusters(spark):
    """Each cluster fills its own seeding block, and only two members of each are close enough to link across."""
    gap, offset = math.acos(0.95) + 1.5e-4, 1e-4
    angles = np.repeat([0, offset, gap - offset, gap], [1_022, 2, 2, 1_022])
    groups = find_near_duplicate_vectors(
        embeddings(spark, np.column_stack([np.cos(angles), np.sin(angles)]))
    )
    expected = [
        (n, 1_025 if 1_022 <= n < 1_026 else 1_023, 0, n == 0)
        for n in range(len(angles))
    ]
    assert sorted(groups.rows.collect()) == expected


def test_single_link_merges_vector_into_dense_cluster(spark):
    """Twenty of 4,000 duplicates are each perturbed towards a different outlier, which links to no other member."""
    axes = np.eye(21)
    perturbed, outliers = (
        math.cos(a) * axes[0] + math.sin(a) * axes[1:]
        for a in (1e-4, math.acos(0.95) + 5e-5)
    )
    groups = find_near_duplicate_vectors(
        embeddings(
            spark, np.vstack([np.tile(axes[0], (3_980, 1)), perturbed, outliers])
        )
    )
    counts = np.repeat([3_999, 4_000, 1], [3_980, 20, 20])
    assert sorted(groups.rows.collect()) == [
        (n, count, 0, n == 0) for n, count in enumerate(counts)
    ]


def test_links_are_counted_once_when_dense_clusters_overlap(
    spark, monkeypatch, as_if_huge
):
    """There are more clusters than fit in one tile, and the last cluster's centroid is the zero vector."""
    monkeypatch.setattr("turnout.llm.crowds.TILE_ROWS", 8)
    rng = np.random.default_rng(2)
    vectors = normalise_rows(
        np.vstack([make_cluster(rng, 100, 0.2), make_cluster(rng, 30, 0.02)])
    )
    vectors = np.vstack([vectors, vectors[0], -vectors[0]])
    clusters = (
        {n: n % 10 for n in range(20, 100)}
        | dict.fromkeys(range(100, 125), 10)
        | {130: 11, 131: 11}
    )
    in_cluster = np.isin(np.arange(len(vectors)), list(clusters))
    adjacency = (
        (vectors @ vectors.T >= 0.95)
        & ~np.eye(len(vectors), dtype=bool)
        & (in_cluster | in_cluster[:, None])
    )

    points = Vectors.of(
        embeddings(spark, vectors).selectExpr("id", "embedding AS vector")
    )
    counts_df = count_dense_cluster_links(
        points,
        spark.createDataFrame(list(clusters.items()), "id long, crowd long"),
        0.95,
    )
    expected = {n: count for n, count in enumerate(adjacency.sum(axis=1)) if count}
    assert dict(counts_df.groupBy("id").sum("links").collect()) == expected


def test_range_search_probes_only_nearby_cells(spark, monkeypatch):
    checkpoints = []
    checkpoint = range_search.checkpoint
    monkeypatch.setattr(
        range_search,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    rng = np.random.default_rng(5)
    vectors = normalise_rows(
        np.vstack([make_cluster(rng, 100, 0.3) for _ in range(40)])
    )
    points = Vectors.of(
        embeddings(spark, vectors).selectExpr("id", "embedding AS vector")
    )
    caps_df = points.rows.filter("id % 10 = 0").selectExpr(
        "id", "vector AS centre", "0.35D AS reach"
    )
    actual = set(range_search.find_vectors_in_caps(points, caps_df).collect())
    required, allowed = (
        np.argwhere(vectors @ vectors[::10].T >= math.cos(radius)) * [1, 10]
        for radius in (0.35, 0.352)
    )
    assert set(map(tuple, required)) <= actual <= set(map(tuple, allowed))
    probed_cells = [row.cells for row in checkpoints[-1].collect()]
    assert (
        len(set(sum(probed_cells, []))) > 40
        and np.mean(list(map(len, probed_cells))) < 4
    )


def test_nn_descent_completes_ring_graph_and_grows_full_neighbour_lists(spark):
    """Each vector starts with only its successor as a neighbour, so finding the rest requires reverse neighbours."""
    vectors = normalise_rows(make_cluster(np.random.default_rng(1), 7, 0.05))
    vectors_df = embeddings(spark, vectors).selectExpr(
        "id", "embedding AS vector", "false AS planted"
    )
    graph = NeighbourGraph.of(
        vectors_df, DescentSettings(neighbours=2, max_neighbours=8)
    )
    ids = np.arange(7)
    next_ids = np.roll(np.arange(7), -1)
    ring = graph.rules.best(
        ids,
        next_ids,
        (vectors * vectors[next_ids]).sum(axis=1, dtype=np.float32),
        ids >= 0,
    )
    graph = graph.offered(spark.createDataFrame(pa.table(ring)))
    while graph.fresh_share():
        graph = graph.descended()
    actual = graph.links().select("id", "neighbour").collect()
    assert (
        sorted(actual) == [(a, b) for a in range(7) for b in range(7) if a != b]
        and graph.crowded().isEmpty()
    )


def test_nn_descent_reaches_target_recall_when_seeding_does_not(spark):
    """The input has isolated pairs just above the similarity threshold that share only distant neighbours."""
    rng = np.random.default_rng(3)
    originals = normalise_rows(rng.normal(size=(3_000, 24)))
    noise = rng.normal(size=(1_000, 24))
    orthogonal = normalise_rows(
        noise
        - (noise * originals[:1_000]).sum(axis=1, keepdims=True) * originals[:1_000]
    )
    vectors = np.vstack(
        [originals, 0.951 * originals[:1_000] + math.sqrt(1 - 0.951**2) * orthogonal]
    )
    settings = DescentSettings(neighbours=16, block_rows=64, seed_recall=0.5)
    groups = find_near_duplicate_vectors(embeddings(spark, vectors), settings)
    steps, recalls = zip(*groups.progress, strict=True)
    assert steps.count("seeding") == 1 and recalls[0] < 0.85 and groups.recall >= 0.99
    true_recall = (
        groups.rows.filter("vec_id >= 3000 AND component_id = vec_id - 3000").count()
        / 1_000
    )
    assert 0.98 < groups.recall_floor <= true_recall


def test_stalled_search_falls_back_to_exact_search(spark, monkeypatch, caplog):
    """With two-row blocks and NN-descent disabled, audited recall stays far below the target."""
    monkeypatch.setattr(NeighbourGraph, "descended", lambda graph: graph)
    monkeypatch.setattr(NeighbourGraph, "fresh_share", lambda graph: 0)
    monkeypatch.setattr("turnout.llm.embedding_dedup.LEAST_GAIN", 0.9)
    rng = np.random.default_rng(6)
    vectors = normalise_rows(
        np.vstack([make_cluster(rng, size, 0.2) for size in [1, 2, 3, 9] * 60])
    )
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency), strict=True)
    )
    groups = find_near_duplicate_vectors(
        embeddings(spark, vectors), DescentSettings(block_rows=2, seed_recall=0.1)
    )
    assert (
        max(recall for _, recall in groups.progress) < 0.9
        and "counting all links exactly" in caplog.text
    )
    assert sorted(groups.rows.collect()) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(vectors))
    ]
    assert groups.recall == groups.recall_floor == 1


def test_recall_audit_uses_one_fixed_sample_when_there_are_no_links(
    spark, tmp_path, monkeypatch
):
    samples, original_sample = [], Vectors.sample
    monkeypatch.setattr(
        Vectors,
        "sample",
        lambda *args: samples.append(original_sample(*args)) or samples[-1],
    )
    vectors = np.random.default_rng(4).normal(size=(3_000, 32))
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    metrics_df = embedding_groups(spark, str(tmp_path)).select(
        "n_links", "audited_recall", "recall_floor"
    )
    ((n_links, recall, lower_bound),) = metrics_df.distinct().collect()
    assert (
        n_links == 0
        and 0.98 < lower_bound < recall <= 1
        and list(map(len, samples)) == [1_024]
    )


def test_recall_lower_bound_has_95_percent_coverage():
    lower_bounds = [
        Recall(hits, 1_024).floor
        for hits in np.random.default_rng(0).binomial(1_024, 0.95, 4_000)
    ]
    assert 0.93 < np.mean(np.array(lower_bounds) <= 0.95) < 0.98


def test_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    valid = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1e300],
        [1e-300, 0.0, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0],
    ]
    groups = find_near_duplicate_vectors(
        embeddings(spark, invalid + valid, [*range(7), 7, 7, 8, 9, 10, None])
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(7), 10)]
    assert sorted(groups.rows.collect()) == sorted(
        [*singletons, (7, 2, 7, True), (8, 2, 7, False), (9, 2, 7, False)]
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).rows.collect() == []
