"""Tests for SimHash fingerprints, Hamming pairs and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_connected_components,
)
from turnout.scale.components import connected_components
from turnout.llm.simhash import drop_near_duplicates, near_duplicate_groups
from turnout.llm.vantage_points import Tree, hamming_pairs


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_synthetic_fingerprints() -> np.ndarray:
    """Generate random fingerprints, near-duplicates of some of them, and one dense cluster."""
    rng = np.random.default_rng(0)
    base = rng.integers(-(2**63), 2**63, 3_000)
    near_duplicates = base[:600] ^ np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (600, 3)) * (rng.random((600, 3)) < 0.6), 1
    )
    return np.unique(
        np.concatenate(
            [base, near_duplicates, base[0] ^ rng.integers(0, 1 << 12, 1_200)]
        )
    )


def test_groups_match_brute_force(spark):
    original = prose(0, 800)
    near_duplicates = [
        original.replace(word, "changed", 1) for word in original.split()[:40]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        original.upper(),
        "É a",
        "é A",
        prose(1, 70_000),
        *map(prose, range(2, 30)),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    actual = sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in near_duplicate_groups(documents(spark, texts)).collect()
    )
    assert actual == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id in range(len(texts))
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)


@pytest.mark.parametrize(("shard_rows", "reach"), [(200, 2), (10_000, 3)])
def test_pairs_are_exact_across_shards(spark, monkeypatch, shard_rows, reach):
    monkeypatch.setattr("turnout.llm.vantage_points.MIN_SHARD_ROWS", shard_rows)
    monkeypatch.setattr("turnout.llm.vantage_points.MAX_SHARD_ROWS", shard_rows)
    fingerprints = make_synthetic_fingerprints()
    left_idx, right_idx = np.nonzero(
        np.triu(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= reach,
            1,
        )
    )
    pairs = hamming_pairs(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), reach
    ).toArrow()
    assert sorted(zip(*pairs.to_pydict().values(), strict=True)) == list(
        zip(fingerprints[left_idx], fingerprints[right_idx], strict=True)
    )


def test_shard_size_and_replication_are_bounded():
    fingerprints = make_synthetic_fingerprints()
    routed = pa.Table.from_batches(
        Tree.grow(fingerprints, 500, reach=2).route(
            [pa.record_batch({"fingerprint": fingerprints})]
        )
    )
    assert np.bincount(routed["shard"]).max() <= 500 and routed.num_rows < 3 * len(
        fingerprints
    )


def test_connected_components_of_chain_and_star_graphs(spark, scattered):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *pairwise(nodes[:150]),
        *((nodes[150], leaf) for leaf in nodes[151:398]),
        (nodes[398], nodes[399]),
    ]
    components_df = connected_components(
        spark.createDataFrame(sorted(edges), "a long, b long")
    )
    assert dict(components_df.collect()) == reference_connected_components(nodes, edges)


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        prose(0),
        prose(0),
        prose(0),
        prose(1),
        prose(2),
        prose(2),
        None,
        "",
        prose(3),
    ]
    docs = documents(spark, texts, doc_id=[5, 5, 9, 5, None, 7, 3, 2, None])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, prose(0)), (5, prose(1)), (7, prose(2)), (2, ""), (None, prose(3))]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
