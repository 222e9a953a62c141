"""Tests that CRF marginals match brute-force enumeration and that quality scores separate prose from junk."""

from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_examples_df, prose, values
from turnout.llm.line_features import FEATURES, extract_line_features
from turnout.llm.quality import (
    AGREEMENT_PENALTY,
    ChainBatch,
    QualityModel,
    fit_crf,
    line_quality,
    compute_marginals,
    quality_score,
    train_quality,
)


def junk(seed: int, words: int = 60) -> str:
    """Generate low-quality text by applying one of three corruptions to synthetic prose."""
    corrupt = (
        lambda word: f"{word} |",
        lambda word: f"{word}###",
        lambda word: " ".join([word] * 6),
    )[seed % 3]
    return "\n".join(
        " ".join(map(corrupt, line.split())) for line in prose(seed, words).splitlines()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(seed, 100), 1) for seed in range(80)] + [
        (junk(seed), 0) for seed in range(30)
    ]
    return train_quality(
        make_examples_df(
            spark, [*rows, (prose(0, 3_000), 1), (None, 1), ("", 0), ("text", None)]
        )
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    doc_indices = np.array([0, 0, 0, 0, 2, 3, 3])
    features = rng.normal(size=(7, 2))
    model = QualityModel(rng.normal(size=9), agreement=1.3)
    label_sequences = np.array(list(product([0, 1], repeat=7)))
    num_agreements = (
        (np.diff(label_sequences) == 0) & (np.diff(doc_indices) == 0)
    ).sum(axis=1)
    potentials = np.exp(
        label_sequences
        @ ChainBatch(doc_indices).with_neighbours(features)
        @ model.weights
        + model.agreement * num_agreements
    )
    assert compute_marginals(features, doc_indices, model) == pytest.approx(
        potentials @ label_sequences / potentials.sum()
    )


def test_fit_crf_minimises_brute_force_loss():
    rng = np.random.default_rng(1)
    doc_indices = np.repeat([0, 1, 2], [5, 4, 1])
    features = rng.normal(size=(10, 2))
    labels = np.array([1, 1, 1, 0, 0, 0, 0, 0, 1, 1])
    label_sequences = np.array(list(product([0, 1], repeat=10)))

    def loss(params: np.ndarray) -> float:
        def log_potential(sequences: np.ndarray) -> np.ndarray:
            num_agreements = (
                (np.diff(sequences) == 0) & (np.diff(doc_indices) == 0)
            ).sum(axis=-1)
            return (
                sequences
                @ ChainBatch(doc_indices).with_neighbours(features)
                @ params[1:]
                + params[0] * num_agreements
            )

        penalty = 0.1 * params @ params + 7 * AGREEMENT_PENALTY * params[0] ** 2
        return (
            np.logaddexp.reduce(log_potential(label_sequences))
            - log_potential(labels)
            + penalty
        )

    fitted = fit_crf(features, doc_indices, labels, ridge=0.1)
    optimum = np.append(fitted.agreement, fitted.weights)
    assert all(
        loss(optimum + sign * step) > loss(optimum)
        for step in 0.02 * np.eye(len(optimum))
        for sign in (1, -1)
    )


def test_line_features_match_hand_computed_values():
    lines = extract_line_features(["", "  Go go go 42!\n\n| |\n| |"])
    assert (lines.owners.tolist(), lines.starts.tolist(), lines.lengths.tolist()) == (
        [1, 1, 1],
        [2, 16, 20],
        [12, 3, 3],
    )
    features = dict(zip(FEATURES, lines.features.T, strict=True))
    assert features["letters"] == pytest.approx([6 / 9, 0, 0])
    assert features["symbols"] == pytest.approx([0, 1, 1], abs=1e-6)
    assert features["stuttered_words"].tolist() == [0.25, 0.5, 0.5]
    assert features["repeated_line"].tolist() == [0, 0, 1]


def test_scores_separate_held_out_prose_from_junk(spark, model):
    texts = [
        *(prose(seed, seed) for seed in range(100, 120)),
        prose(1, 50_000),
        *map(junk, range(100, 120)),
    ]
    scores = values(documents(spark, texts), quality_score("text", model))
    assert min(scores[:21]) > 0.9 and max(scores[21:]) < 0.1


def test_score_is_weighted_by_line_length(spark, model):
    text = f"{prose(500, 300)}\n{junk(502, 300)}"
    docs = documents(spark, [text])
    ((lines, score),) = docs.select(
        line_quality("text", model), quality_score("text", model)
    ).collect()
    assert [
        text[line.start : line.start + line.length] for line in lines
    ] == text.splitlines()
    assert lines[0].good > 0.9 and lines[-1].good < 0.1
    assert score == pytest.approx(
        np.average(
            [line.good for line in lines], weights=[line.length for line in lines]
        )
    )


def test_handles_edge_case_texts_and_empty_inputs(spark, model):
    scores = values(documents(spark, EDGE_CASE_TEXTS), quality_score("text", model))
    assert (
        scores[:3] == [0, 0, 0]
        and all(0 <= score <= 1 for score in scores)
        and scores[6] == scores[7]
    )
    assert values(documents(spark, [None]), line_quality("text", model)) == [[]]
    assert values(documents(spark, []), quality_score("text", model)) == []
    assert values(
        documents(spark, ["a\nb"]),
        quality_score("text", train_quality(make_examples_df(spark, []))),
    ) == [0.5]
