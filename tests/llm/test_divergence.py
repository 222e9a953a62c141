"""Test the source divergence audit against reference SQL, and subtree deduplication in count trees."""

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_table, documents, prose
from turnout.llm import divergence
from turnout.llm.count_trees import Forest
from turnout.llm.divergence import SCALE, audit_sources
from turnout.llm.queries_sql import SOURCE_DIVERGENCE


def corpus():
    """Build a corpus of edge cases.

    Covers a skewed source, a source with no terms, a language whose terms are all filtered out, and a language with a
    single source.
    """
    rows = [
        (prose(n, 80), "aa", "hot" if n % 3 == 0 else f"é{n % 7}") for n in range(90)
    ]
    rows += [(text, "aa", None) for text in EDGE_CASE_TEXTS] + [
        ("1 2 3", "aa", "mute"),
        (prose(0, 60_000), "aa", ""),
    ]
    rows += [
        ("Ärger ÄRGER ärger a_b\x7fZ", lang, source)
        for lang, source in [(None, "x"), ("", "y"), ("", "y")]
    ]
    rows += [
        ("once", "bb", "x"),
        ("twice twice twice", "bb", "y"),
        *[(prose(1, 9, "cc"), "cc", "x")] * 3,
    ]
    rows += [("spread " * 120_000, "bb", "z")]
    texts, langs, sources = zip(*rows, strict=True)
    return make_document_table(
        texts,
        lang=langs,
        source=sources,
        doc_id=[None, *[7] * (len(rows) - 1)],
        term=texts,
    )


@pytest.mark.parametrize("tiled", [False, True])
def test_audit_matches_reference_sql(spark, monkeypatch, request, tiled):
    if tiled:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(divergence, "SEGMENT_TERMS", 900)
        monkeypatch.setattr(divergence, "BLOCK_ORIGINS", 3)
        monkeypatch.setattr("turnout.llm.term_counts.HELD_BYTES", 20_000)
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", corpus()).sql(SOURCE_DIVERGENCE).fetchall()
        )
    assert sorted(
        audit_sources(spark.createDataFrame(corpus()).coalesce(3)).collect()
    ) == sorted(expected)
    assert ("bb", "x", "pair", "y", 0, 1) in expected and max(
        row[5] for row in expected
    ) == 200


def test_empty_table(spark):
    assert audit_sources(documents(spark, [])).collect() == []


def test_relative_frequencies_are_exact_for_counts_above_ten_billion(spark):
    count, mass = 3 * 10**12 + 1, 7 * 10**13 + 3
    count_exprs = (
        f"{count} AS occurrences",
        f"{mass} AS mass",
        f"{count} AS overall",
        f"{9 * mass} AS overall_mass",
    )
    p, q = (1 + SCALE * (count + 1) // total for total in (mass, 9 * mass))
    counts_df = spark.range(1).selectExpr("id AS origin", "'the' AS term", *count_exprs)
    assert divergence._compute_term_divergence(counts_df).collect() == [
        (0, "the", (p - q) ** 2 // q)
    ]


def test_deduplicates_subtrees_and_scores_each_node_pair_once():
    vectors = np.array(
        [
            np.tile([0, 1, 0, 2], 256),
            np.tile([0, 1, 5, 5], 256),
            np.tile([0, 1, 0, 2], 256),
        ]
    )
    forest, batch_sizes = Forest.grow(vectors), []

    def squared_diff(left, right, left_leaf, right_leaf):
        batch_sizes.append(len(left_leaf))
        return (forest.counts[left_leaf] - forest.counts[right_leaf]) ** 2

    assert forest.roots[0] == forest.roots[2] and max(map(len, forest.children)) == 3
    assert forest.compare(np.array([0]), np.array([1]), squared_diff) == [
        ((vectors[0] - vectors[1]) ** 2).sum()
    ]
    assert batch_sizes == [4]
