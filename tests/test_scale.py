from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import collect_by_key, table
from tests.comparing import assert_same_rows
from turnout.errors import SettingsError
from turnout.scale import batches, joins, workspace
from turnout.scale.components import connected_components
from turnout.scale.quantiles import exact_quantiles
from turnout.scale.ranking import running_total


@pytest.fixture
def skewed(spark):
    rng = np.random.default_rng(0)
    keys = rng.choice(np.array(["hot", "hot", "hot", "a", "b", "unknown", None]), 3_000)
    values = np.round(rng.normal(size=3_000) * 50, 1)
    return table(
        spark,
        "session_id long, key string, value double",
        *zip(range(3_000), keys, values, strict=True),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_plain_join(
    spark, skewed, as_if_huge, how
):
    lookup_df = table(
        spark, "key string, label int", ("hot", 1), ("a", 2), ("unused", 3)
    )
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_huge):
    joined_df = joins.salted_join(
        skewed, table(spark, "key string", ("hot",)), ["key"], "inner"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_broadcast_size_check_includes_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert joins.fits_broadcast(table(spark, "key string", ("short",), (None,)))
    assert not joins.fits_broadcast(
        table(spark, "key string", ("long" * 300,)).selectExpr("struct(key)")
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_total_across_partitions_matches_window_function(
    skewed, as_if_huge, within
):
    partition_clause = f"PARTITION BY {', '.join(within) or 'true'}"
    expected_df = skewed.selectExpr(
        "*",
        f"sum(value) OVER ({partition_clause} ORDER BY value DESC, session_id) AS running_total",
        f"sum(value) OVER ({partition_clause}) AS group_total",
    )
    assert_same_rows(
        running_total(skewed, "value", [F.desc("value"), "session_id"], within),
        expected_df,
    )


@pytest.mark.parametrize("few_values", [True, False])
def test_weighted_quantiles_match_quantiles_of_repeated_values(
    skewed, as_if_huge, few_values
):
    probabilities = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}
    actual_df = exact_quantiles(
        skewed, ["key"], "value", probabilities, "session_id % 3 + 1", few_values
    )
    rows = skewed.collect()
    for key, stats in collect_by_key(
        actual_df, "size", "total", *probabilities, key="key"
    ).items():
        values = [
            row.value
            for row in rows
            if row.key == key
            for _ in range(row.session_id % 3 + 1)
        ]
        assert stats == pytest.approx(
            (
                len(values),
                sum(values),
                *np.quantile(values, list(probabilities.values())),
            )
        )


def make_batches(keys, batch_size):
    columns = {"key": pa.array(keys, pa.string()), "n": np.ones(len(keys), np.int64)}
    return pa.table(
        columns | {"vector": batches.to_packed(np.ones((len(keys), 2)))}
    ).to_batches(batch_size)


SORTED_KEYS = st.lists(st.sampled_from(["a", "b", "c", None])).map(
    lambda keys: sorted(keys, key=lambda k: k or "z")
)


@given(SORTED_KEYS, st.integers(1, 5))
def test_iter_groups_yields_complete_groups_across_batch_boundaries(keys, batch_size):
    groups = [
        group["key"].to_pylist()
        for group in batches.iter_groups(make_batches(keys, batch_size), ["key"])
    ]
    assert groups == [[key] * keys.count(key) for key in dict.fromkeys(keys)]


@given(SORTED_KEYS, st.integers(1, 5))
def test_carrying_over_last_partial_sum_fully_aggregates_sorted_stream(
    keys, batch_size
):
    sums = batches.sum_stream_by_key(
        make_batches(keys, batch_size),
        ["key"],
        lambda rows: np.array([rows.num_rows - 1]),
    )
    expected = [
        {"key": key, "n": n, "vector": np.full(2, float(n)).tobytes()}
        for key, n in Counter(keys).items()
    ]
    assert [row for batch in sums for row in batch.to_pylist()] == expected


def make_spark_session(master, folder):
    spark = Mock()
    spark.conf.get.return_value = folder
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    assert (
        workspace.get_checkpoint_dir(make_spark_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        workspace.get_checkpoint_dir(make_spark_session("local[2]", None))
    ).is_dir()
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_spark_session("yarn", None))


def test_connected_components_labels_chains_with_min_node_id(spark, as_if_huge):
    chains = np.random.default_rng(0).permutation(120).reshape(3, 40).tolist()
    edges = sorted(
        edge for nodes in chains for edge in zip(nodes[:-1], nodes[1:], strict=True)
    )
    components_df = connected_components(
        table(spark, "a long, b long", *edges).coalesce(3)
    )
    assert dict(components_df.collect()) == {
        node: min(nodes) for nodes in chains for node in nodes
    }
