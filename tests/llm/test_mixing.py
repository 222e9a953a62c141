"""Tests that data mixing computes per-source word budgets and meets them exactly, regardless of partitioning."""

import random
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpus import documents
from turnout.errors import SettingsError
from turnout.llm.mixing import MixSettings, mix_documents, plan_mix


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with four sources, in code point order: Z (10 words), a (1,000), é (30) and null (160)."""
    sizes_by_source = {
        "Z": [4, 6],
        "a": [*range(1, 20), 10] * 5,
        "é": [10, 20],
        None: [40] * 4,
    }
    rows = [
        ("w \t\n" * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ] + [(None, "a"), (" ", "Z")]
    return documents(
        spark, [text for text, _ in rows], source=[source for _, source in rows]
    )


def test_redistributes_excess_and_meets_budgets_exactly(corpus, scattered):
    # Z and null are capped at 30 and 480 words. Their excess pushes é past its cap of 90, leaving 600 for a.
    plan = plan_mix(corpus, MixSettings((5, 2, 1))).collect()
    targets = {"Z": 30, "a": 600, "é": 90, None: 480}
    assert {row.source: row.target for row in plan} == targets
    assert {
        source: sum(row.taken for row in plan if row.source == source)
        for source in targets
    } == targets
    assert all(0 <= row.taken <= 3 * row.size for row in plan) and len(plan) == 110
    assert sum(row.taken % row.size > 0 for row in plan if row.size) <= 1
    assert sorted(
        plan_mix(corpus.repartition(5), MixSettings((5, 2, 1))).collect()
    ) == sorted(plan)


def test_plan_matches_sequential_budget_allocation(spark, scattered):
    rng = random.Random(0)
    texts = ["w " * rng.randint(1, 40) for _ in range(300)]
    docs = documents(
        spark, texts, source=rng.choices("abcdefg", [1, 40, 3, 1, 20, 9, 2], k=300)
    )
    rows = sorted(
        docs.selectExpr(
            "xxhash64(42, doc_id, text)", "doc_id", "source", "length(text) DIV 2"
        ).collect()
    )
    sizes = {
        source: sum(row[3] for row in rows if row[2] == source)
        for source in sorted({row[2] for row in rows})
    }
    low, high, weights = 0, sum(sizes.values()), dict(zip(sizes, cycle([5, 2, 1])))
    for _ in range(100):
        targets = {
            source: min(3 * size, (low + high) / 2 * weights[source])
            for source, size in sizes.items()
        }
        low, high = (
            ((low + high) / 2, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, (low + high) / 2)
        )
    allocated = Counter()
    remaining = {source: int(target + 0.5 + 1e-9) for source, target in targets.items()}
    for _, doc_id, source, size in rows * 3:
        allocated[doc_id] += min(size, remaining[source])
        remaining[source] -= min(size, remaining[source])
    plan = plan_mix(docs, MixSettings((5, 2, 1))).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.doc_id: row.taken for row in plan} == dict(allocated)


def test_mix_upsamples_whole_documents_according_to_plan(corpus):
    settings = MixSettings({"a": 7, None: 1}, volume=2.0, seed=1)
    plan = plan_mix(corpus, settings).collect()
    assert {row.source: row.target for row in plan} == {
        "Z": 0,
        "a": 2_100,
        "é": 0,
        None: 300,
    }
    copies = {
        row.doc_id: (2 * row.taken + row.size) // (2 * row.size)
        for row in plan
        if row.size
    }
    expected = [
        row for row in corpus.collect() for _ in range(copies.get(row.doc_id, 0))
    ]
    assert Counter(mix_documents(corpus, settings).collect()) == Counter(expected)


def test_handles_duplicate_rows_null_ids_and_empty_sources(spark):
    docs = documents(
        spark,
        ["a b c"] * 4 + [None, "w " * 50_000],
        doc_id=[1, 1, None, None, 2, 3],
        source=list("ssssty"),
    )
    plan = plan_mix(docs, MixSettings({"s": 7, "t": 1, "y": 50_005})).collect()
    assert sorted(row.taken for row in plan if row.source == "s") == [0, 1, 3, 3]
    assert {row.source: row.taken for row in plan if row.source != "s"} == {
        "t": 0,
        "y": 50_005,
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(documents(spark, []), MixSettings((1,))).collect() == []
    with pytest.raises(SettingsError):
        MixSettings((1, -1))
