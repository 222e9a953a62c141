"""Tests for PII detection using reference regexes and held-out sentences. All names, addresses and numbers are fake."""

import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, values
from turnout.llm.label_model import PRIOR_RELIABILITY, estimate_reliabilities
from turnout.llm.labelers import FAMILY_NAMES, GIVEN_NAMES
from turnout.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_personal_data,
)
from turnout.llm.personal_patterns import SPAN_DETECTORS


def reference_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_certain_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (d.kind, start, end)
        for d in SPAN_DETECTORS
        for start, end in d.find(text)
        if d.certain(text[start:end])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fake_name(rng: random.Random) -> str:
    return " ".join(
        "".join(rng.choices(["zor", "vek", "ulm", "qui", "bra", "dos"], k=3)).title()
        for _ in "ab"
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train with known names after "interviewed" and fake place names after "toured". No labeler uses either verb."""
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(150):
        known_name = " ".join(
            rng.choice(sorted(names)).title() for names in (GIVEN_NAMES, FAMILY_NAMES)
        )
        number = f"{rng.randint(200, 700)}-555-{rng.randint(1000, 9999)}"
        texts.append(
            f"we interviewed {known_name} today. {prose(seed, 8).lower()} we toured {make_fake_name(rng)} later"
        )
        texts.append(
            f"call {number} soon. {prose(seed, 8).lower()} order {number.replace('-', ' ')} was sent"
        )
    return train_personal_data(documents(spark, texts))


TEXT_FRAGMENTS = (
    "0",
    "1",
    "25",
    "256",
    "000",
    "4242",
    ".",
    ".",
    "@",
    "@",
    "a",
    "_",
    "-",
    " ",
    "+",
    "(",
    "é",
    "\n",
    "1.2.3.4",
)


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "b.c", "4242 4242 4242 4242", "+1 555 010"]),
        max_size=40,
    ).map("".join)
)
def test_certain_spans_match_reference_regexes(text):
    assert find_certain_spans(text) == reference_base_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "7", "7 ", "7.", "a@", "@a.", "+1 ", "Ab ", "a:", "(at)"]
)
def test_scans_adversarial_inputs_in_linear_time(unit):
    start_time = time.process_time()
    assert find_certain_spans(unit * 100_000 + " x a@b.example")[-1][0] == "email"
    assert time.process_time() - start_time < 10


def test_estimates_reliabilities_from_labeler_agreement():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < reliabilities, labels, -labels) * (
        rng.random((50_000, 5)) < 0.7
    )
    estimates = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), prior=0.3
    )
    assert estimates == pytest.approx(reliabilities, abs=0.02)


def test_non_overlapping_labelers_keep_prior_reliability():
    estimates = estimate_reliabilities(
        np.array([[1, 0], [0, -1]]), np.array([10**6, 10**6]), prior=0.2
    )
    assert estimates == pytest.approx([PRIOR_RELIABILITY] * 2)


def test_classifier_detects_additional_spans_without_false_positives(spark, model):
    cases = {
        "write to jane.doe [at] example [dot] com": [
            ("email", "jane.doe [at] example [dot] com")
        ],
        "login from 2001:db8::8a2e:370:7334 failed": [
            ("ip", "2001:db8::8a2e:370:7334")
        ],
        "my visa card 4556 7375 8689 9856 is mistyped": [
            ("card", "4556 7375 8689 9856")
        ],
        "please call (415) 555-0142 now": [("phone", "(415) 555-0142")],
        "her ssn is 219-09-9999": [("ssn", "219-09-9999")],
        "transfer to DE89 3704 0044 0532 0130 00": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "born 14/03/1985, lives at 12 Elm Street": [
            ("birth_date", "14/03/1985"),
            ("address", "12 Elm Street"),
        ],
        "ask Maria Garcia about it": [("person", "Maria Garcia")],
        "🙂 +1 (415) 555-0142": [("phone", "+1 (415) 555-0142")],
        "order 415 555 0142 was sent": [],
        "published 2021-03-14 at 12:30:45 as version 10.400.3.1": [],
        "under the General Public License": [],
        "digest ab1234567890123456cd": [],
    }
    detected = values(documents(spark, list(cases)), find_personal_data("text", model))
    assert {
        text: [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(cases, detected)
    } == cases


def test_detects_held_out_names_when_all_labelers_abstain(spark, model):
    names = [make_fake_name(random.Random(seed)) for seed in range(1_000, 1_020)]
    texts = [
        template.format(name)
        for template in ("they interviewed {} today", "they toured {} later")
        for name in names
    ]
    assert (
        list(
            map(len, values(documents(spark, texts), find_personal_data("text", model)))
        )
        == [1] * 20 + [0] * 20
    )


def test_detection_and_redaction_handle_edge_cases_and_empty_input(spark):
    untrained_model = train_personal_data(documents(spark, []))
    long_text = prose(0, 70_000)
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, f"{long_text} a@b.example 1.2.3.4@b.example."]
    )
    detected = values(docs, find_personal_data("text", untrained_model))
    assert detected[:-1] == [[]] * len(EDGE_CASE_TEXTS) and [
        span.kind for span in detected[-1]
    ] == ["email", "email", "ip"]
    assert values(docs, redact_personal_data("text", untrained_model)) == [
        *EDGE_CASE_TEXTS,
        f"{long_text} [EMAIL] [EMAIL].",
    ]
    assert (
        values(documents(spark, []), find_personal_data("text", untrained_model)) == []
    )
