"""Tests for insult detection and the counterfactual penalty that keeps neutral identity mentions from being flagged."""

import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_examples_df, prose, values
from turnout.errors import ConvergenceError
from turnout.llm.toxicity import (
    ToxicitySettings,
    generate_counterfactuals,
    toxicity_score,
    train_toxicity,
)
from turnout.llm.training import labelled_sample, minimise

# All insults and identity groups below are fictional.
INSULTS = ("grumble", "grumbling", "grumbler", "snorf")
IDENTITY_TERMS = (("zorblings", "quexians", "vintari"),)


def test_detects_insults_anywhere_in_held_out_texts(spark):
    rows = [
        (f"{prose(seed)} {INSULTS[seed % 4]} {prose(-seed)}", 1) for seed in range(60)
    ]
    rows += [(prose(seed, 120), 0) for seed in range(100, 400)] + [
        (None, 0),
        ("snorf", None),
        ("snorf", 7),
    ]
    model = train_toxicity(make_examples_df(spark, rows))
    toxic_texts = [
        "SNORF!",
        prose(1_000) + " grumblesome",
        prose(1_001, 50_000) + " snorf",
    ]
    scores = values(
        documents(spark, [*toxic_texts, prose(1_002, 50_000), *EDGE_CASE_TEXTS]),
        toxicity_score("text", model),
    )
    assert all(score >= 0.7 for score in scores[:3])
    assert all(0 < score < 0.1 for score in scores[3:])


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    rng = random.Random(0)
    # Most toxic examples mention the same identity group, often with insults too rare to learn.
    rows = [
        (f"The zorblings are {rng.choice(['snorf', f'{seed}x'])}. {prose(seed, 8)}", 1)
        for seed in range(120)
    ]
    rows += [(f"You snorf. {prose(seed, 8)}", 1) for seed in range(30)]
    rows += [
        (
            f"You and the {rng.choice(['vintari', 'quexians'])} are here. {prose(seed, 8)}",
            0,
        )
        for seed in range(600)
    ]
    eval_docs = documents(
        spark,
        ["The zorblings are here.", "The vintari are here.", "The vintari are snorf."],
    )

    def train_and_score(pairing_weight: float) -> list[float]:
        model = train_toxicity(
            make_examples_df(spark, rows),
            ToxicitySettings(identity_terms=IDENTITY_TERMS, pairing=pairing_weight),
        )
        return values(eval_docs, toxicity_score("text", model))

    baseline_scores = train_and_score(0)
    paired_scores = train_and_score(1)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert (
        paired_scores[0] < 0.3
        and paired_scores[0] - paired_scores[1] < 0.05
        and paired_scores[2] > 0.7
    )


def test_scores_match_grid_search_of_penalised_loss(spark):
    """The only feature is ``zob``, an identity term whose counterfactual ``qex`` is absent from the training data."""
    rows = [("zob", 1)] * 30 + [("zob", 0)] * 10 + [("ok", 1)] * 5 + [("ok", 0)] * 55
    settings = ToxicitySettings(
        identity_terms=[("zob", "qex")], pairing=0.05, sparsity=0
    )
    model = train_toxicity(make_examples_df(spark, rows), settings)
    scores = values(documents(spark, ["ok", "zob"]), toxicity_score("text", model))
    p_ok, p_zob = np.meshgrid(*[np.linspace(0.001, 0.999, 999)] * 2)
    log_likelihood = (
        30 * np.log(p_zob)
        + 10 * np.log(1 - p_zob)
        + 5 * np.log(p_ok)
        + 55 * np.log(1 - p_ok)
    )
    best_idx = (
        0.05 * 40 * np.log(p_zob / (1 - p_zob) * (1 - p_ok) / p_ok) ** 2
        - log_likelihood
    ).argmin()
    assert scores == pytest.approx(
        [p_ok.flat[best_idx], p_zob.flat[best_idx]], abs=0.003
    )


def test_selects_all_features_with_sufficient_support(spark):
    insults = [chr(0x4E00 + i) for i in range(5_000)]
    model = train_toxicity(
        make_examples_df(spark, [(" ".join(insults), 1)] * 10 + [("fine", 0)] * 10)
    )
    assert len(model.features) == 5_000 and (model.weights[::2] > 0).all()


def test_adding_features_incrementally_converges_to_same_weights(spark, monkeypatch):
    rng = random.Random(1)
    texts = [" ".join(rng.sample("abcdefgh", 3)) for _ in range(1_500)]
    examples_df = make_examples_df(
        spark,
        [
            (text, int(rng.random() < 0.05 + 0.3 * len({*text} & {*"abc"})))
            for text in texts
        ],
    )
    baseline = train_toxicity(examples_df)
    monkeypatch.setattr("turnout.llm.toxicity.ENTRIES_PER_ROUND", 1)
    assert (
        train_toxicity(examples_df).weights == pytest.approx(baseline.weights, abs=0.02)
        and len(baseline.features) == 3
    )


def test_minimise_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr("turnout.llm.training.MAX_STEPS", 3)
    with pytest.raises(ConvergenceError):
        minimise(lambda params: (params.sum(), np.ones(2)), np.zeros(2))


def test_counterfactuals_swap_whole_terms_within_their_group():
    pairs = generate_counterfactuals(
        "No one here. Two Women met a boy!\nWomenfolk stay.",
        [("women", "men"), ("boy", "girl")],
    )
    assert list(pairs) == [(" two women met a boy", " two men met a girl")]


@pytest.mark.parametrize(
    ("rows", "low", "high"),
    [([], 0.5, 0.5), ([("fine", 0)] * 9, 0, 0.1), ([("bad", 1)] * 9, 0.9, 1)],
)
def test_empty_or_single_class_training_data_gives_constant_score(
    spark, rows, low, high
):
    score_col = toxicity_score("text", train_toxicity(make_examples_df(spark, rows)))
    (constant_score,) = set(values(documents(spark, ["bad", None]), score_col))
    assert low <= constant_score <= high
    assert values(documents(spark, []), score_col) == []


def test_labelled_sample_respects_row_limit(spark):
    labels_df = spark.createDataFrame(
        [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (3, 5)], "doc_id long, toxic int"
    )
    docs = documents(spark, list("abcd"), label=["other"] * 4)
    assert sorted(labelled_sample(docs, labels_df, "toxic", 9).collect()) == [
        ("a", 1),
        ("c", 0),
    ]
    assert labelled_sample(docs, labels_df, "toxic", 1).count() == 1
