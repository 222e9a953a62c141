"""Tests that windowed scoring of long texts matches whole-text scoring and uses bounded memory."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_FRAGMENTS, SYLLABLES, documents, prose
from turnout.llm import languages, quality, toxicity
from turnout.llm.line_features import FEATURES
from turnout.llm.text import LongText, bounded_chunks

QUALITY_MODEL = quality.QualityModel(
    np.random.default_rng(0).normal(size=3 * (len(FEATURES) + 1)), agreement=1.5
)
MEMORY_BUDGET_BYTES = 128 << 20


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "\n", "abcdefghijk", "Go go go.\n"]),
        max_size=40,
    ),
    st.integers(1, 40),
)
def test_results_are_independent_of_window_size(fragments, window_bytes):
    whole = ["".join(fragments)]
    windowed = LongText(pa.array(whole))
    features = np.unique(toxicity._extract_features(whole)[1])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("turnout.llm.text.CHUNK_BYTES", window_bytes)
        assert (
            languages._count_buckets(windowed) == languages._count_buckets(whole)
        ).all()
        assert set(toxicity._extract_features(windowed)[1]) == set(features)
        actual, expected = (
            toxicity._encode_feature_indices(
                *toxicity._extract_features(c, features), features, 1
            )
            for c in (windowed, whole)
        )
        assert actual == expected and quality._label_lines(
            windowed, QUALITY_MODEL
        ) == quality._label_lines(whole, QUALITY_MODEL)
        assert quality._score_chunk(
            windowed, QUALITY_MODEL
        ).to_pylist() == pytest.approx(
            quality._score_chunk(whole, QUALITY_MODEL).to_pylist()
        )


@pytest.fixture(scope="module")
def scorers(spark):
    language_model = languages.train_language_model(
        documents(spark, [prose(0, 99, lang) for lang in SYLLABLES], lang=SYLLABLES)
    )
    toxicity_model = toxicity.ToxicityModel(
        toxicity._extract_features(["snorf"])[1][:1], np.array([9.0, 0.0]), -4.0
    )
    return [
        partial(languages._predict_chunk, model=language_model, min_gain=0.02),
        partial(toxicity._score, model=toxicity_model),
        partial(quality._score_chunk, model=QUALITY_MODEL),
    ]


@pytest.mark.parametrize(
    ("unit", "size"),
    [(prose(0, 500), 20_000_000), ("kalo", 20_000_000), ("k\n", 2_000_000)],
    ids=["prose", "one word", "a million lines"],
)
def test_memory_stays_bounded(scorers, unit, size):
    ((_, chunk),) = bounded_chunks(pa.array([f"{unit * (size // len(unit))} snorf"]))
    tracemalloc.start()
    try:
        prediction, toxicity_score, quality_score = (
            scorer(chunk)[0].as_py() for scorer in scorers
        )
        assert tracemalloc.get_traced_memory()[1] < MEMORY_BUDGET_BYTES
    finally:
        tracemalloc.stop()
    assert (
        prediction["lang"] == "aa" and toxicity_score > 0.99 and 0 <= quality_score <= 1
    )
