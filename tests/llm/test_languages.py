"""Tests for language identification and mixture estimation on held-out texts."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import SYLLABLES, documents, prose, values
from turnout.errors import SettingsError
from turnout.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(seed, 80, lang), lang) for seed in range(15) for lang in SYLLABLES]
    texts, langs = zip(
        *rows, (None, "aa"), ("123", "digits"), (prose(0), None), strict=True
    )
    return train_language_model(documents(spark, texts, lang=langs))


def test_identifies_monolingual_texts(spark, model):
    cases = [
        (prose(100 + num_words, num_words, lang), lang)
        for num_words in (2, 30, 50_000)
        for lang in SYLLABLES
    ]
    predictions = values(
        documents(spark, [text for text, _ in cases]), identify_languages("text", model)
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [prediction.mixture for prediction in predictions] == [
        [(lang, 1.0)] for _, lang in cases
    ]
    assert all(0.9 < prediction.score <= 1 for prediction in predictions)


def test_detects_language_mixtures_and_ignores_single_loanword(spark, model):
    parts = [prose(200, 600, "cc"), prose(201, 200, "bb"), prose(202, 100, "aa")]
    mixed, with_loanword = values(
        documents(spark, [" ".join(parts), parts[0] + " schüberg"]),
        identify_languages("text", model),
    )
    assert [entry.lang for entry in mixed.mixture] == ["cc", "bb", "aa"]
    assert [entry.share for entry in mixed.mixture] == pytest.approx(
        [len(p) / len("".join(parts)) for p in parts], abs=0.02
    )
    assert with_loanword.mixture == [("cc", 1.0)]


def test_shares_match_grid_search_over_reference_ngram_model(spark, model):
    def count_ngrams(text: str) -> Counter:
        padded = "".join(
            char if char.isalpha() else " " for char in f" {text.lower()}    "
        )
        return Counter(
            padded[i : i + n]
            for i in range(len(padded))
            for n in (2, 4)
            if padded[i : i + 2].strip()
        )

    counts = {
        lang: sum(
            (count_ngrams(prose(seed, 80, lang)) for seed in range(15)), Counter()
        )
        for lang in SYLLABLES
    }
    totals = {lang: c.total() for lang, c in counts.items()}
    text = f"{prose(400, 90, 'aa')} {prose(401, 25, 'bb')}"

    def log_likelihood(share: float) -> float:
        weights = {
            "aa": 0.99 * share + 0.005 / 3,
            "bb": 0.99 * (1 - share) + 0.005 / 3,
            "cc": 0.005 / 3,
        }
        return sum(
            count
            * math.log(
                0.005 / 2**17
                + sum(
                    w * counts[lang][ngram] / totals[lang]
                    for lang, w in weights.items()
                )
            )
            for ngram, count in count_ngrams(text).items()
        )

    (prediction,) = values(documents(spark, [text]), identify_languages("text", model))
    best_share = max((step / 200 for step in range(201)), key=log_likelihood)
    assert dict(prediction.mixture) == pytest.approx(
        {"aa": best_share, "bb": 1 - best_share}, abs=0.01
    )


def test_scales_to_600_languages(spark):
    def make_text(lang: int, seed: int) -> str:
        alphabet = map(chr, range(0x4E00 + 3 * lang, 0x4E04 + 3 * lang))
        return "".join(random.Random(seed).choices([" ", *alphabet], k=200))

    model = train_language_model(
        documents(
            spark,
            [make_text(lang, 0) for lang in range(600)],
            lang=map(str, range(600)),
        )
    )
    predictions = values(
        documents(spark, [make_text(lang, 1) for lang in range(0, 600, 60)]),
        identify_languages("text", model),
    )
    assert [prediction.lang for prediction in predictions] == [
        str(lang) for lang in range(0, 600, 60)
    ]


def test_handles_non_alphabetic_texts_and_unknown_languages(spark, model):
    docs = documents(spark, [None, "", " 12 ?! ", "東京大阪京都", prose(300)])
    predictions = values(docs, identify_languages("text", model))
    assert predictions[:3] == [("und", 0.0, [])] * 3
    assert (predictions[3].lang, predictions[3].score) == ("aa", pytest.approx(1 / 3))
    assert (
        filter_by_language(docs.union(docs), model).collect()
        == docs.filter("doc_id = 4").collect() * 2
    )
    assert filter_by_language(docs, model, wanted=("bb",)).collect() == []


def test_handles_empty_inputs_and_enforces_model_size_limit(spark, model, monkeypatch):
    empty_model = train_language_model(documents(spark, []))
    assert values(
        documents(spark, ["words"]), identify_languages("text", empty_model)
    ) == [("und", 0.0, [])]
    assert filter_by_language(documents(spark, ["words"]), empty_model).collect() == []
    assert filter_by_language(documents(spark, []), model).collect() == []
    monkeypatch.setattr("turnout.llm.languages.MAX_MODEL_ENTRIES", 1)
    with pytest.raises(SettingsError):
        train_language_model(documents(spark, ["a", "b"], lang=["aa", "bb"]))
