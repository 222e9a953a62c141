"""Detect and redact personal data (PII) using weak supervision, with no hand-labelled examples.

1. High-recall patterns generate candidate spans (``personal_patterns``). Well-formed e-mail and IPv4 addresses, card
   numbers that pass their checksum and international telephone numbers are *certain*: they are always reported.
2. Regex, gazetteer and context labelers vote on every candidate (``labelers``).
3. Spark counts the vote patterns over the whole corpus. Expectation-maximisation uses the counts to estimate each
   labeler's reliability (``label_model``), which gives a probabilistic label for every candidate.
4. A logistic regression is fitted to those labels using a span's shape, words and context. It is trained on each
   example with and without its votes, so it can also score spans on which all labelers abstain.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.label_model import estimate_reliabilities, log_odds
from turnout.llm.labelers import LABELER_GROUPS, Candidate
from turnout.llm.personal_patterns import SPAN_DETECTORS, KINDS, SpanDetector
from turnout.llm.text import sanitise_text
from turnout.llm.training import Incidence, minimise, sigmoid
from turnout.scale.batches import Batches
from turnout.scale.workspace import checkpoint

FEATURE_BITS = 18
MAX_EXAMPLES = 50_000
RIDGE_PENALTY = 2.0
CANDIDATES_PER_BATCH = 10_000

SPANS_SPARK_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean, score: double>>"
SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "certain": "bool",
        "score": "double",
    }
)
EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    score: float


@dataclass(frozen=True)
class PersonalDataModel:
    """Each labeler's reliability by kind and name, and the classifier's weight for each hashed feature."""

    reliabilities: dict[str, dict[str, float]]
    weights: np.ndarray

    def vote_odds(self, kind: str, votes: np.ndarray | list[int]) -> np.ndarray:
        """Return the log-odds that a candidate is personal data, based only on its votes."""
        return log_odds(LABELER_GROUPS[kind].prior) + votes @ log_odds(
            np.array([*self.reliabilities[kind].values()])
        )

    def score(self, kind: str, candidate: Candidate) -> float:
        """Return the predicted probability that a candidate is personal data."""
        votes, features = _featurize_candidate(kind, candidate)
        return float(
            sigmoid(self.vote_odds(kind, votes) + self.weights[features].sum())
        )


def train_personal_data(
    docs: DataFrame, text: str = "text", max_examples: int = MAX_EXAMPLES
) -> PersonalDataModel:
    """Train a personal data model on an unlabelled corpus.

    Reliabilities are estimated from all candidates; a kind with ``n`` labelers has at most ``3**n`` vote patterns to
    collect. The classifier is fitted on at most ``max_examples`` distinct candidates, sampled by hash. Duplicate rows
    therefore all count towards the reliabilities, but only once for the classifier. Null and empty texts yield no
    candidates, other columns are ignored, and an empty table gives a model that weights all labelers equally.
    """
    texts = docs.select(sanitise_text(text).alias("text"))
    featurized = texts.mapInArrow(
        _build_training_examples, "kind string, votes array<byte>, features array<int>"
    )
    examples = checkpoint(featurized.groupBy("kind", "votes", "features").count())
    vote_patterns = sorted(
        examples.groupBy("kind", "votes").agg(F.sum("count").alias("n")).collect()
    )

    reliabilities = {}
    for kind, group in LABELER_GROUPS.items():
        kind_patterns = [pattern for pattern in vote_patterns if pattern.kind == kind]
        votes = np.array([pattern.votes for pattern in kind_patterns]).reshape(
            len(kind_patterns), len(group.labelers)
        )
        estimates = estimate_reliabilities(
            votes, np.array([pattern.n for pattern in kind_patterns]), group.prior
        )
        reliabilities[kind] = dict(zip(group.labelers, estimates.tolist(), strict=True))
    label_model = PersonalDataModel(
        reliabilities, np.zeros(1 << FEATURE_BITS, np.float32)
    )
    sample = (
        examples.orderBy(F.xxhash64("votes", "features"), "kind")
        .limit(max_examples)
        .toArrow()
    )
    return PersonalDataModel(reliabilities, _fit_classifier(sample, label_model))


def find_personal_data(
    text: Column | str, model: PersonalDataModel, min_score: float = 0.5
) -> Column:
    """Return the personal data spans in each full text, ordered by ``start`` and then by kind.

    ``start`` and the exclusive ``end`` are code point offsets. All ``certain`` spans are returned with a ``score`` of
    1: per kind they are the leftmost non-overlapping matches, and a match that fails validation still consumes its
    text. Other candidates are added in descending score order down to ``min_score``, unless they overlap a selected
    span; ties go to the earlier and then the longer one. Identical texts get identical spans, and a null or empty
    text has none.
    """

    @F.arrow_udf(SPANS_SPARK_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        spans = {
            row: _detect_spans(content, detectors, model, min_score)
            for row, content, detectors in _prefilter_texts(texts)
        }
        return pa.array(
            [spans.get(row, []) for row in range(len(texts))], pa.list_(SPAN_ARROW_TYPE)
        )

    # Mark this expensive UDF as nondeterministic so the optimiser does not inline it into every use of its result.
    return find_spans.asNondeterministic()(sanitise_text(text))


def redact_personal_data(
    text: Column | str, model: PersonalDataModel, min_score: float = 0.5
) -> Column:
    """Replace each detected span with a tag such as ``[EMAIL]``. Overlapping spans share one tag. Null stays null."""

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, content, detectors in _prefilter_texts(texts):
            if spans := _detect_spans(content, detectors, model, min_score):
                redacted[row] = _redact_spans(content, spans)
        return pa.array(redacted, pa.string())

    return F.coalesce(redact_texts.asNondeterministic()(sanitise_text(text)), text)


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str, list[SpanDetector]]]:
    """Yield the row index, text and triggered detectors for each text that matches at least one trigger."""
    triggers = {detector.trigger for detector in SPAN_DETECTORS}
    rows_by_trigger = {
        trigger: pc.indices_nonzero(
            pc.match_substring_regex(texts, trigger)
        ).to_pylist()
        for trigger in triggers
    }
    detectors_by_row = defaultdict(list)
    for detector in SPAN_DETECTORS:
        for row in rows_by_trigger[detector.trigger]:
            detectors_by_row[row].append(detector)
    return (
        (row, texts[row].as_py(), detectors)
        for row, detectors in detectors_by_row.items()
    )


def _find_candidates(
    text: str, detectors: list[SpanDetector]
) -> Iterator[tuple[SpanDetector, int, int]]:
    return (
        (detector, start, end)
        for detector in detectors
        for start, end in detector.find(text)
    )


def _featurize_candidate(
    kind: str, candidate: Candidate
) -> tuple[list[int], list[int]]:
    """Return a candidate's labeler votes and hashed features."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", candidate.value))
    features = {
        f"shape={shape}",
        f"edges={re.sub(r'\w', 'a', candidate.left[-1:])}/{re.sub(r'\w', 'a', candidate.right[:1])}",
        *(f"word={word}" for word in candidate.words),
        *(f"previous={word}" for word in candidate.before[-1:]),
        *(f"before={word}" for word in candidate.before),
        *(f"after={word}" for word in candidate.after),
    }
    hashes = sorted(
        zlib.crc32(f"{kind} {feature}".encode()) % (1 << FEATURE_BITS)
        for feature in features
    )
    return [
        labeler(candidate) for labeler in LABELER_GROUPS[kind].labelers.values()
    ], hashes


def _build_training_examples(batches: Batches) -> Iterator[pa.RecordBatch]:
    examples = (
        (
            detector.kind,
            *_featurize_candidate(detector.kind, Candidate.at(text, start, end)),
        )
        for batch in batches
        for _, text, detectors in _prefilter_texts(batch["text"])
        for detector, start, end in _find_candidates(text, detectors)
    )
    for chunk in batched(examples, CANDIDATES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, EXAMPLE_ARROW_TYPE))


def _fit_classifier(sample: pa.Table, label_model: PersonalDataModel) -> np.ndarray:
    """Fit feature weights to the label model's soft labels, using both the vote and the prior log-odds as offsets."""
    examples = list(
        zip(sample["kind"].to_pylist(), sample["votes"].to_pylist(), strict=True)
    )
    vote_logits = [label_model.vote_odds(kind, votes) for kind, votes in examples]
    offsets = np.array(
        [
            vote_logits,
            log_odds(np.array([LABELER_GROUPS[kind].prior for kind, _ in examples])),
        ]
    )
    soft_labels = sigmoid(offsets[0])
    active_features, feature_matrix = Incidence(
        sample["features"], len(label_model.weights)
    ).without_empty_columns()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = offsets + feature_matrix.times(weights)
        loss = (
            np.logaddexp(0, logits) - soft_labels * logits
        ).sum() + RIDGE_PENALTY * weights @ weights
        return (
            loss,
            feature_matrix.column_sums((sigmoid(logits) - soft_labels).sum(axis=0))
            + 2 * RIDGE_PENALTY * weights,
        )

    weights = label_model.weights.copy()
    weights[active_features] = minimise(objective, np.zeros(len(active_features)))
    return weights


def _detect_spans(
    text: str, detectors: list[SpanDetector], model: PersonalDataModel, min_score: float
) -> list[Span]:
    candidates = []
    for detector, start, end in _find_candidates(text, detectors):
        is_certain = detector.certain(text[start:end])
        score = (
            1.0
            if is_certain
            else model.score(detector.kind, Candidate.at(text, start, end))
        )
        if is_certain or score >= min_score:
            candidates.append(Span(detector.kind, start, end, is_certain, score))
    selected, covered = [], np.zeros(len(text), bool)
    for span in sorted(
        candidates,
        key=lambda span: (not span.certain, -span.score, span.start, -span.end),
    ):
        if span.certain or not covered[span.start : span.end].any():
            selected.append(span)
            covered[span.start : span.end] = True
    return sorted(selected, key=lambda span: (span.start, KINDS.index(span.kind)))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
