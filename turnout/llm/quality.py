"""Rate documents line by line with a linear-chain conditional random field.

Each line is good or bad. The log-odds of a labelling add up a linear function of each good line's features, those
of the lines before and after it included, and a bonus for every two neighbours that agree. Forward-backward gives
each line's chance of being good, and a document's quality is the mean of these weighted by line length.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.line_features import FEATURES, Lines, lines_by_window
from turnout.llm.text import Chunk, LongText, as_lists, bounded_chunks, map_texts
from turnout.llm.training import minimise, sigmoid, usable_examples
from turnout.scale.batches import Batches

CHAIN_LINES = 64
AGREEMENT_PENALTY = 0.002
LINE_TYPE = "array<struct<start: long, length: long, good: double>>"


@dataclass(frozen=True)
class QualityModel:
    """Weights for the inputs of ``with_neighbours``, and the log-odds bonus for two neighbours with one label."""

    weights: np.ndarray
    agreement: float


def train_quality(
    examples: DataFrame, max_chains: int = 10_000, ridge: float = 0.01
) -> QualityModel:
    """Fit the field to rows of ``text`` and ``label``, where 1 is good, by penalised conditional likelihood.

    Every line takes its document's label. Documents are cut into chains of ``CHAIN_LINES`` lines, of which the fit
    takes at most ``max_chains``, picked by a hash. Rows without a label or without a line are ignored, and repeated
    rows count repeatedly. Without any example, every line gets one half.
    """
    chains = usable_examples(examples).mapInArrow(
        _training_chains, "label int, features array<float>"
    )
    sample = chains.orderBy(F.xxhash64("features"), "label").limit(max_chains).toArrow()
    sizes = pc.list_value_length(sample["features"]).to_numpy() // len(FEATURES)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_field(features, owners, sample["label"].to_numpy()[owners], ridge)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The expected share of each whole text that lies in good lines. A null, empty or blank text scores 0.

    A long text is read a window at a time, and the field's messages are carried from each window to the next. No other
    column bears on a score, and equal texts score alike.
    """
    return map_texts(partial(_score, model=model), text, "double", in_windows=True)


def line_quality(text: Column | str, model: QualityModel) -> Column:
    """For each line that is not blank: its ``start`` and ``length`` in code points, and its chance to be ``good``."""
    return map_texts(
        partial(_label_lines, model=model), text, LINE_TYPE, in_windows=True
    )


class Chains:
    """Many chains of lines, laid end to end, so that one step of a recursion serves all of them."""

    def __init__(self, owners: np.ndarray) -> None:
        _, firsts, sizes = np.unique(owners, return_index=True, return_counts=True)
        positions = np.arange(len(owners)) - np.repeat(firsts, sizes)
        self.follows = np.flatnonzero(positions > 0)
        self.lasts = firsts + sizes - 1
        self.steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """A constant and the features of each line, then the same of the lines before and after it, or zeros."""
        own = np.column_stack([np.ones(len(features)), features])
        before = np.zeros_like(own)
        after = np.zeros_like(own)
        before[self.follows], after[self.follows - 1] = (
            own[self.follows - 1],
            own[self.follows],
        )
        return np.hstack([own, before, after])

    def messages(
        self, evidence: np.ndarray, agreement: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds that each line is good given the lines up to it, and given those from it on."""
        forward = evidence.copy()
        backward = evidence.copy()
        for lines in self.steps:
            forward[lines] += _passed_on(forward[lines - 1], agreement)
        for lines in reversed(self.steps):
            backward[lines - 1] += _passed_on(backward[lines], agreement)
        return forward, backward


def _passed_on(log_odds: np.ndarray, agreement: float) -> np.ndarray:
    return np.logaddexp(log_odds + agreement, 0) - np.logaddexp(log_odds, agreement)


def marginals(
    features: np.ndarray, owners: np.ndarray, model: QualityModel
) -> np.ndarray:
    """Each line's chance of being good, given all lines with the same owner."""
    follows = np.diff(owners, prepend=-1) == 0
    own, to_next, to_previous = _terms(features, model)
    evidence = own + follows * np.roll(to_next, 1) + np.roll(follows * to_previous, -1)
    couplings = follows * math.tanh(model.agreement / 2)
    forward = _sweep(evidence, couplings)
    backward = _sweep(evidence[::-1], np.roll(couplings, -1)[::-1])[::-1]
    return sigmoid(forward + backward - evidence)


def _terms(features: np.ndarray, model: QualityModel) -> list[np.ndarray]:
    """What each line adds to its own evidence, to that of the next line and to that of the previous one."""
    return [
        weights[0] + (features * weights[1:]).sum(axis=1)
        for weights in model.weights.reshape(3, -1)
    ]


def _sweep(evidence: np.ndarray, couplings: np.ndarray) -> np.ndarray:
    """The messages of one direction, line by line, which takes no longer for one long chain than for many short."""
    message, steps = 0.0, zip(evidence.tolist(), couplings.tolist(), strict=True)
    return np.array(
        [
            message := own + 2 * math.atanh(coupling * math.tanh(message / 2))
            for own, coupling in steps
        ]
    )


def _streamed_share(windows: Iterable[Lines], model: QualityModel) -> float:
    """The length-weighted mean of one chain's marginals, without holding the chain.

    Given its forward message, a line's marginal is a linear function of the next line's. So the backward pass can be
    folded in as the lines go by: their weighted sum is ``settled`` plus ``pending`` times the next line's marginal.
    """
    lines = chain.from_iterable(
        np.column_stack([*_terms(w.features, model), w.lengths]).tolist()
        for w in windows
    )
    coupling = math.tanh(model.agreement / 2)
    incoming = settled = pending = total = 0.0
    for (own, to_next, _, length), following in pairwise(chain(lines, [None])):
        forward, agreement = (
            (incoming + own + following[2], model.agreement)
            if following
            else (incoming + own, 0)
        )
        if_bad = math.tanh((forward - agreement) / 2)
        if_good = math.tanh((forward + agreement) / 2)
        settled += (pending + length) * (1 + if_bad) / 2
        pending = (pending + length) * (if_good - if_bad) / 2
        total = total + length
        incoming = to_next + 2 * math.atanh(coupling * math.tanh(forward / 2))
    return min(1.0, settled / max(total, 1))


def fit_field(
    features: np.ndarray, owners: np.ndarray, labels: np.ndarray, ridge: float
) -> QualityModel:
    """Fit the field to labelled lines.

    Lines that inherit their labels never disagree, which would drive the bonus for agreement to infinity and give
    all lines of a document one verdict. So its penalty, unlike that of the weights, grows with the data.
    """
    chains = Chains(owners)
    inputs = chains.with_neighbours(features)
    left, right = chains.follows - 1, chains.follows
    agreeing = np.count_nonzero(labels[left] == labels[right])
    restraint = ridge + AGREEMENT_PENALTY * len(right)
    # The search runs on decorrelated inputs, where it takes far fewer steps.
    whitening = np.linalg.inv(
        np.linalg.cholesky(inputs.T @ inputs / 16 + ridge * np.eye(inputs.shape[1]))
    ).T

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        agreement = point[0] / np.sqrt(restraint)
        weights = whitening @ point[1:]
        evidence = inputs @ weights
        forward, backward = chains.messages(evidence, agreement)
        log_total = (
            np.logaddexp(forward[left], agreement).sum()
            + np.logaddexp(forward[chains.lasts], 0).sum()
        )
        penalty = ridge * weights @ weights + restraint * agreement**2
        loss = log_total - labels @ evidence - agreement * agreeing + penalty
        same = np.logaddexp(forward[left] + backward[right], 0) - np.logaddexp(
            forward[left], backward[right]
        )
        agreement_slope = (
            sigmoid(agreement + same).sum() - agreeing + 2 * restraint * agreement
        )
        slopes = (
            sigmoid(forward + backward - evidence) - labels
        ) @ inputs + 2 * ridge * weights
        return loss, np.append(agreement_slope / np.sqrt(restraint), slopes @ whitening)

    point = minimise(objective, np.zeros(inputs.shape[1] + 1), tolerance=1e-5)
    return QualityModel(whitening @ point[1:], float(point[0] / np.sqrt(restraint)))


def _training_chains(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, chunk in bounded_chunks(batch["text"]):
            for lines in lines_by_window(chunk):
                positions = np.arange(len(lines.owners)) - np.searchsorted(
                    lines.owners, lines.owners
                )
                firsts = np.flatnonzero(positions % CHAIN_LINES == 0)
                features = as_lists(
                    lines.features.ravel(),
                    np.diff(firsts, append=len(positions)) * len(FEATURES),
                )
                yield pa.record_batch(
                    {
                        "label": batch["label"][rows].take(lines.owners[firsts]),
                        "features": features,
                    }
                )


def _rate(chunk: Chunk, model: QualityModel) -> tuple[Lines, np.ndarray]:
    lines = Lines(
        *map(
            np.concatenate,
            zip(*(vars(part).values() for part in lines_by_window(chunk)), strict=True),
        )
    )
    return lines, marginals(lines.features, lines.owners, model)


def _score(chunk: Chunk, model: QualityModel) -> pa.Array:
    if isinstance(chunk, LongText):
        return pa.array([_streamed_share(lines_by_window(chunk), model)])
    lines, good = _rate(chunk, model)
    good_length, length = (
        np.bincount(lines.owners, lines.lengths * weight, len(chunk))
        for weight in (good, 1.0)
    )
    return pa.array(good_length / np.maximum(length, 1), pa.float64())


def _label_lines(chunk: Chunk, model: QualityModel) -> pa.Array:
    lines, good = _rate(chunk, model)
    entries = pa.StructArray.from_arrays(
        [lines.starts, lines.lengths, good], ["start", "length", "good"]
    )
    return as_lists(entries, np.bincount(lines.owners, minlength=len(chunk)))
