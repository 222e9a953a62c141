"""Test the Voronoi top-k join against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from turnout.errors import SettingsError
from turnout.llm import voronoi_join
from turnout.llm.voronoi_join import quantise, top_k_join
from turnout.scale.batches import to_arrays


def table(spark, rows):
    """Build a vector DataFrame with an extra column whose name collides with one the operator uses internally."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.int64()))
    return spark.createDataFrame(
        pa.table({"id": ids, "vector": vectors, "cell": ids})
    ).coalesce(3)


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(math.prod, zip(query, v, strict=False))), vec_id)
            for vec_id, v in data
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def test_matches_brute_force_with_varied_norms_and_many_ties(spark, monkeypatch):
    monkeypatch.setattr(voronoi_join, "QUERIES_PER_TASK", 16)
    monkeypatch.setattr(voronoi_join, "ENTRIES_PER_SLICE", 1_500)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (600, 4)) * rng.integers(0, 9, (600, 1))
    data = list(
        enumerate(rng.permutation(np.vstack([vectors, np.full((300, 4), 20)])).tolist())
    )
    actual = top_k_join(table(spark, data[::9]), table(spark, data), 5).collect()
    assert sorted(actual) == brute_force_top_k(data[::9], data, 5)


def test_tight_clusters_route_each_vector_to_at_most_one_partition(spark, monkeypatch):
    captured, checkpoint = [], voronoi_join.checkpoint
    monkeypatch.setattr(
        voronoi_join,
        "checkpoint",
        lambda df: captured.append(checkpoint(df)) or captured[-1],
    )
    monkeypatch.setattr(voronoi_join, "QUERIES_PER_TASK", 15)
    rng = np.random.default_rng(1)
    data = list(
        enumerate(
            (
                1_000 * np.eye(8, dtype=int).repeat(150, axis=0)
                + rng.integers(-30, 30, (1_200, 8))
            ).tolist()
        )
    )
    actual = top_k_join(table(spark, data[::10]), table(spark, data), 10).collect()
    assert sorted(actual) == brute_force_top_k(data[::10], data, 10)
    routes = [row.districts for row in captured[-1].collect()]
    assert max(map(len, routes)) == 1 and len(set(map(tuple, routes))) == 8


def test_loose_clusters_route_small_fraction_of_data_to_each_partition(
    spark, monkeypatch
):
    """Use 50 clusters in 64 dimensions, with within-cluster cosine similarity of about 0.8 and unequal norms."""
    captured, checkpoint = [], voronoi_join.checkpoint
    monkeypatch.setattr(
        voronoi_join,
        "checkpoint",
        lambda df: captured.append(checkpoint(df)) or captured[-1],
    )
    monkeypatch.setattr(voronoi_join, "QUERIES_PER_TASK", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(50, 64))[rng.integers(0, 50, 40_000)]
    vectors = np.floor(128 * (centres + 0.5 * rng.normal(size=centres.shape))).astype(
        np.int64
    )
    data_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": to_arrays(vectors)})
    )
    actual = top_k_join(data_df.filter("id % 100 = 0"), data_df, 10).collect()

    scores = vectors[::100].astype(float) @ vectors.T.astype(float)
    scores[np.arange(400), np.arange(400) * 100] = -np.inf
    assert [row.vec_id for row in sorted(actual)] == np.argsort(-scores, kind="stable")[
        :, :10
    ].ravel().tolist()
    sizes = [
        row["count"]
        for row in captured[-1]
        .selectExpr("explode(districts)")
        .groupBy("col")
        .count()
        .collect()
    ]
    assert len(sizes) >= 20 and max(sizes) < len(vectors) / 4


def test_handles_irregular_rows_and_scores_beyond_double_precision(spark):
    large_value = 2**30
    valid_rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value, 3, 5]),
        (4, []),
        (5, [0, 0]),
    ]
    rows = [*valid_rows, valid_rows[0], (6, None), (7, [1, None]), (None, [1, 1])]
    high_dim_query = (8, [1, 2, 3, 4])
    assert sorted(
        top_k_join(
            table(spark, [*rows, high_dim_query]), table(spark, rows), 9
        ).collect()
    ) == brute_force_top_k([*valid_rows, high_dim_query], valid_rows, 9)
    with pytest.raises(SettingsError, match="64 bits"):
        top_k_join(table(spark, [(1, [2**40])]), table(spark, [(2, [2**40])]), 1)


def test_empty_queries_or_data_return_no_rows(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        top_k_join(non_empty_df, empty_df, 3).collect()
        == top_k_join(empty_df, non_empty_df, 3).collect()
        == []
    )


def test_quantise_scales_values_and_nulls_invalid_vectors(spark):
    df = spark.createDataFrame(
        [([0.5, -0.0001],), ([math.nan],), ([-math.inf],), ([None],), (None,)],
        "v array<float>",
    )
    assert [row[0] for row in df.select(quantise("v", 1_024)).collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]
