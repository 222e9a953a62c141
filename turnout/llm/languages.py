"""Identify the languages of documents, several per document where they are mixed.

Each language is a distribution over hashed character n-grams, counted over all labelled texts. A document is a
mixture of languages whose proportions expectation-maximisation estimates. Languages then enter the document's set
in order of their proportion, as long as each raises the likelihood by more than its penalty. The approach is that
of Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.errors import SettingsError
from turnout.llm.text import (
    Characters,
    Chunk,
    LongText,
    as_lists,
    bounded_chunks,
    classify,
    code_points,
    lowered,
    map_texts,
    whole_text,
)
from turnout.scale.batches import Batches
from turnout.scale.workspace import checkpoint

UNDETERMINED = "und"
ORDERS = (2, 4)
BUCKET_BITS = 17
MARGIN = " " * max(ORDERS)
# The model goes to every task, at eight bytes for each bucket that a language uses.
MAX_MODEL_ENTRIES = 1 << 27
# For up to this many languages, a task unfolds the model into a full table, which is quicker to look up.
UNFOLDED_LANGUAGES = 16
MULTIPLIER = np.uint32(0x9E3779B1)

# Each language lends this share of its probability to the n-grams of all languages, and again to all buckets.
SMOOTHING = 0.005
# A character is counted by this many n-grams, which overstates the evidence by as much.
OVERLAP = sum(ORDERS)
TOLERANCE = 1e-3

VERDICT_TYPE = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"
MIXTURE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
VERDICT = pa.struct({"lang": pa.string(), "score": pa.float64(), "mixture": MIXTURE})


@dataclass(frozen=True)
class LanguageModel:
    """For each n-gram bucket, ``uses`` lists the numbers of the languages that have it and its chance in each."""

    languages: tuple[str, ...]
    uses: pa.ListArray

    def likelihoods(self, buckets: np.ndarray) -> np.ndarray:
        """Smoothed, with a row per given bucket and a column per language. Each row is scaled to at most 1."""
        few = len(self.languages) <= UNFOLDED_LANGUAGES
        return self._table.take(buckets, axis=0) if few else self._unfolded(buckets)

    @cached_property
    def _table(self) -> np.ndarray:
        return self._unfolded(np.arange(len(self.uses)))

    def _unfolded(self, buckets: np.ndarray) -> np.ndarray:
        uses = self.uses.take(buckets)
        own = np.zeros((len(buckets), len(self.languages)), np.float32)
        languages, chances = map(np.asarray, uses.flatten().flatten())
        own[uses.value_parent_indices().to_numpy(), languages] = chances
        smoothed = (1 - 2 * SMOOTHING) * own + SMOOTHING * (
            own.mean(axis=1, keepdims=True) + 1 / len(self.uses)
        )
        return smoothed / smoothed.max(axis=1, keepdims=True)


def train_languages(
    examples: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Count the n-grams of every row that has a language. Repeated rows count repeatedly.

    A language none of whose texts has a letter is not learned, and an empty table gives a model without languages.
    There may be any number of languages, as only the buckets that each uses are stored. A model that measures over a
    gigabyte, too much to send to every task, is refused as a sign that the column holds something else.
    """
    labelled = examples.select(
        F.col(lang).alias("lang"), whole_text(text).alias("text")
    ).filter("lang IS NOT NULL")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket int, n long"
    )
    counts = checkpoint(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    if counts.count() > MAX_MODEL_ENTRIES:
        raise SettingsError(
            f"the languages of column {lang} use over {MAX_MODEL_ENTRIES} n-gram buckets in all"
        )
    found = counts.toArrow().sort_by("bucket")

    languages = sorted(pc.unique(found["lang"]).to_pylist())
    numbers = pc.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy()
    times = found["n"].to_numpy()
    chances = (times / np.bincount(numbers, times)[numbers]).astype(np.float32)
    entries = pa.StructArray.from_arrays([numbers, chances], ["language", "chance"])
    per_bucket = np.bincount(found["bucket"].to_numpy(), minlength=1 << BUCKET_BITS)
    return LanguageModel(tuple(languages), as_lists(entries, per_bucket))


def identify_languages(
    text: Column | str, model: LanguageModel, min_gain: float = 0.02
) -> Column:
    """A struct of ``lang``, ``score`` and ``mixture`` for each whole text.

    ``mixture`` lists the chosen languages with their shares, largest first, and ``lang`` is the first of them; ties
    go to the first name. ``score`` is that language's share when all languages compete, so it is low both for mixed
    texts and for texts unlike any language. A further language must raise the log-likelihood by the Bayesian
    information penalty plus ``min_gain`` per n-gram.

    A text that is null or has no letter, and any text under a model without languages, is ``und`` with score 0 and
    an empty mixture. A long text is counted a window at a time, so memory does not grow with it.
    """
    return map_texts(
        partial(_identify, model=model, min_gain=min_gain),
        text,
        VERDICT_TYPE,
        in_windows=True,
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: tuple[str, ...] | None = None,
) -> DataFrame:
    """The rows, with all their columns, whose ``text`` is mostly in one language; if given, one of ``wanted``.

    Columns may have any names, repeated rows stay repeated, and an empty table stays empty.
    """
    judged = docs.select(
        F.struct("*").alias("row"), identify_languages("text", model).alias("verdict")
    )
    accepted = F.col("verdict.lang").isin(
        *(model.languages if wanted is None else wanted)
    )
    return judged.filter(accepted & (F.col("verdict.score") >= min_score)).select(
        "row.*"
    )


def _ngrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the n-grams that start at each letter or just ahead of a word, and where they start.

    Everything but letters reads as a space. The last few characters, too few for the longest n-gram, start none.
    """
    is_letter = classify(codes, np.strings.isalpha)
    size = max(0, len(codes) - max(ORDERS) + 1)
    codes = np.where(is_letter, codes, np.uint32(ord(" ")))
    starts = np.flatnonzero(is_letter[:size] | is_letter[1 : size + 1])
    hashes, buckets = np.zeros(size, np.uint32), []
    for order in range(1, max(ORDERS) + 1):
        hashes = (hashes + codes[order - 1 : order - 1 + size]) * MULTIPLIER
        if order in ORDERS:
            buckets.append(hashes.take(starts) >> (32 - BUCKET_BITS))
    return np.column_stack(buckets), starts


def _with_margins(texts: list[str]) -> Characters:
    """The margins keep n-grams from reaching into the next text."""
    return Characters.of([f" {lowered(text)}{MARGIN}" for text in texts])


def _bucket_counts(chunk: Chunk) -> np.ndarray:
    """How often the texts of a chunk use each bucket. A window passes its last characters on to the next."""
    if not isinstance(chunk, LongText):
        return np.bincount(
            _ngrams(_with_margins(chunk).codes)[0].ravel(), minlength=1 << BUCKET_BITS
        )
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    text = " "
    for window in chain(chunk.windows(), [MARGIN]):
        text = text[1 - max(ORDERS) :] + lowered(window)
        counts += np.bincount(
            _ngrams(code_points(text))[0].ravel(), minlength=len(counts)
        )
    return counts


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = sum(_bucket_counts(chunk) for _, chunk in bounded_chunks(texts))
            seen = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "n": counts[seen],
                }
            )


def _identify(chunk: Chunk, model: LanguageModel, min_gain: float) -> pa.StructArray:
    if isinstance(chunk, LongText):
        counts = _bucket_counts(chunk)
        tallies = [(np.flatnonzero(counts), counts[counts > 0])]
    else:
        characters = _with_margins(chunk)
        buckets, starts = _ngrams(characters.codes)
        by_text = np.split(buckets, np.searchsorted(starts, characters.ends[:-1]))
        tallies = (np.unique(own, return_counts=True) for own in by_text)
    return pa.array([_verdict(*tally, model, min_gain) for tally in tallies], VERDICT)


def _verdict(
    seen: np.ndarray, counts: np.ndarray, model: LanguageModel, min_gain: float
) -> tuple[str, float, list[tuple[str, float]]]:
    if not len(seen) or not model.languages:
        return UNDETERMINED, 0.0, []
    likelihoods = model.likelihoods(seen).T.astype(np.float64, order="C")
    total = counts.sum()
    frequencies = counts / total
    penalty = min_gain + OVERLAP * math.log(total) / (2 * total)

    proportions, ceiling = _fit_mixture(likelihoods, frequencies)
    chosen, shares, best = [], None, -math.inf
    for candidate in np.argsort(-proportions.round(9), kind="stable"):
        if ceiling - best <= penalty:
            break
        trial_shares, reached = _fit_mixture(
            likelihoods[[*chosen, candidate]], frequencies
        )
        if reached - best > penalty:
            chosen = [*chosen, candidate]
            shares = trial_shares
            best = reached
    ranked = sorted(
        zip(chosen, shares.tolist(), strict=True),
        key=lambda entry: (-entry[1], entry[0]),
    )
    mixture = [(model.languages[language], share) for language, share in ranked]
    return mixture[0][0], float(proportions[ranked[0][0]]), mixture


def _fit_mixture(
    likelihoods: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, float]:
    """The most likely proportions of some languages, and the mean log-likelihood of an n-gram under them.

    A step gains at least twice the square of its largest change, and no more than the log of the number of languages
    is to be gained. So the steps always come to rest.
    """
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    moving = len(likelihoods) > 1
    while moving:
        previous = shares
        shares = shares * (likelihoods @ (frequencies / (shares @ likelihoods)))
        moving = np.abs(shares - previous).max() >= TOLERANCE
    return shares / shares.sum(), float(frequencies @ np.log(shares @ likelihoods))
