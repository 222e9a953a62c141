"""A toxicity classifier regularised against identity-term bias.

The model is a logistic regression on word and word-prefix features, each with one weight for presence and one for
repetition. Weights are non-negative, so padding a toxic text with benign words cannot lower its score.

Toxic text often names its target, so a plain model would learn to flag the identity terms. To prevent that, every
labelled sentence with an identity term is paired with a copy that names another group, and the squared difference
between their logits is penalised. This is the counterfactual logit pairing of Garg et al., "Counterfactual
Fairness in Text Classification through Robustness" (2019).
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.text import (
    HASH_BASE,
    Characters,
    Chunk,
    LongText,
    to_list_array,
    bounded_chunks,
    classify_code_points,
    lowered,
    map_texts,
    runs,
)
from turnout.llm.training import Incidence, minimise, sigmoid, filter_valid_examples
from turnout.scale.batches import Batches
from turnout.scale.workspace import checkpoint

# Neutral English identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "straight",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "transgender",
        "nonbinary",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "nigerian",
        "turkish",
        "japanese",
        "canadian",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "teenage"),
)

ENTRIES_PER_ROUND = 1 << 18
PREFIX_LENGTHS = (4, 5, 6, 7)
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    ``pairing`` scales the counterfactual penalty and ``sparsity`` the penalty on all weights; 0 disables either.

    Every feature that is over-represented in toxic texts with a G statistic of at least ``min_evidence`` is selected,
    so the labelled sample bounds the model size. Texts and sentence pairs with identical features are aggregated, and
    training uses the ``max_patterns`` most frequent patterns of each.
    """

    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    pairing: float = 1.0
    sparsity: float = 0.1
    min_evidence: float = 12.0
    max_patterns: int = 100_000


DEFAULT_SETTINGS = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, a bias and two weights per feature, indexed as in ``_encode_feature_indices``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    examples: DataFrame, settings: ToxicitySettings = DEFAULT_SETTINGS
) -> ToxicityModel:
    """Fit the classifier to rows of ``text`` and ``label``, where 1 is toxic.

    Unlabelled rows are ignored, and rows are not deduplicated. If only one class is present, every text gets the
    same score; with no examples that score is 0.5.
    """
    examples = filter_valid_examples(examples)
    features, g_statistics = _select_features(examples, settings)
    featurise = partial(
        _featurise_examples, features=features, groups=settings.identity_terms
    )
    featurised = examples.mapInArrow(
        featurise, "label int, present array<int>, swapped array<int>"
    )
    patterns = checkpoint(featurised.groupBy("label", "present", "swapped").count())

    def collect_top_patterns(condition: str) -> pa.Table:
        order = [
            F.desc("count"),
            F.xxhash64("label", "present", "swapped"),
            "present",
            "swapped",
        ]
        return (
            patterns.filter(condition)
            .orderBy(*order)
            .limit(settings.max_patterns)
            .toArrow()
        )

    weights, bias = _fit(
        collect_top_patterns("swapped IS NULL"),
        collect_top_patterns("swapped IS NOT NULL"),
        g_statistics,
        settings,
    )
    return ToxicityModel(features, weights, bias)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that each full text is toxic. Null or empty texts get the model's minimum score.

    Long texts are processed in windows to bound memory use. The score is deterministic and depends only on the text
    column.
    """
    return map_texts(partial(_score, model=model), text, "double", in_windows=True)


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield each lowercased sentence containing an identity term, paired with a copy with all such terms swapped.

    Replacements are chosen by hashing the sentence, so pairs are reproducible and a corpus uses all replacements.
    """
    group_by_term = {term: group for group in groups for term in group}

    def swap_term(match: re.Match) -> str:
        alternatives = [
            term for term in group_by_term.get(match[0], ()) if term != match[0]
        ]
        return (
            alternatives[
                zlib.crc32(match.string[:256].encode(), match.start())
                % len(alternatives)
            ]
            if alternatives
            else match[0]
        )

    for sentence in SENTENCE.findall(text.lower()):
        if not group_by_term.keys().isdisjoint(WORD.findall(sentence)):
            yield sentence, WORD.sub(swap_term, sentence)


def _extract_features(
    chunk: Chunk, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, followed by those of the word prefixes.

    For a ``LongText``, features are capped at two occurrences each and filtered to ``vocabulary`` if it is given.
    """
    if isinstance(chunk, LongText):
        collected_hashes = np.zeros(0, np.int64)
        for hashes in _features_by_window(chunk):
            new_hashes = (
                hashes
                if vocabulary is None
                else hashes[
                    np.asarray(pc.is_in(hashes, value_set=pa.array(vocabulary)))
                ]
            )
            collected_hashes = np.sort(np.append(collected_hashes, new_hashes))
            collected_hashes = np.delete(
                collected_hashes,
                np.flatnonzero(collected_hashes[2:] == collected_hashes[:-2]),
            )
        return np.zeros_like(collected_hashes), collected_hashes
    characters = Characters.of(list(map(lowered, chunk)))
    starts, ends = runs(classify_code_points(characters.codes, np.strings.isalnum))
    word_indices, hashes = _hash_words(characters, starts, ends)
    return characters.text_at(starts)[word_indices], hashes


def _hash_words(
    characters: Characters, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    prefix_word_indices = [
        np.flatnonzero(ends - starts >= length) for length in PREFIX_LENGTHS
    ]
    word_indices = np.concatenate([np.arange(len(starts)), *prefix_word_indices])
    lengths = np.append(
        ends - starts, np.repeat(PREFIX_LENGTHS, list(map(len, prefix_word_indices)))
    )
    hashes = characters.hashes(starts[word_indices], starts[word_indices] + lengths)
    hashes[len(starts) :] = ~hashes[len(starts) :]
    return word_indices, hashes


def _features_by_window(text: LongText) -> Iterator[np.ndarray]:
    """Yield the feature hashes of each window of a long text.

    A word split by a window boundary is carried over as its prefix, the number of omitted characters and its partial
    hash.
    """
    prefix, num_omitted, partial_hash = "", 0, 0
    for window in chain(text.windows(), " "):
        characters = Characters.of([segment := prefix + lowered(window)])
        starts, ends = runs(classify_code_points(characters.codes, np.strings.isalnum))
        (word_indices, hashes), lengths = (
            _hash_words(characters, starts, ends),
            ends - starts,
        )
        if prefix:
            suffix_hash = int(hashes[0]) - sum(
                ord(char) * HASH_BASE**position for position, char in enumerate(prefix)
            )
            hashes.view(np.uint64)[0] = (
                partial_hash + suffix_hash * pow(HASH_BASE, num_omitted, 1 << 64)
            ) % (1 << 64)
            prefix, lengths[0] = "", lengths[0] + num_omitted
        if len(ends) and ends[-1] == len(segment):
            prefix = segment[starts[-1] : starts[-1] + max(PREFIX_LENGTHS)]
            num_omitted = int(lengths[-1]) - len(prefix)
            partial_hash = int(hashes[len(ends) - 1])
            hashes = hashes[word_indices < len(ends) - 1]
        yield hashes


def _encode_feature_indices(
    text_indices: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray, texts: int
) -> pa.ListArray:
    """Return sorted indices per text: 2i if feature i of ``vocabulary`` occurs, and also 2i + 1 if it repeats."""
    positions = (
        pc.index_in(hashes, value_set=pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    pairs, counts = np.unique(
        text_indices[positions >= 0] << 32 | 2 * positions[positions >= 0],
        return_counts=True,
    )
    pairs = np.union1d(pairs, pairs[counts > 1] + 1)
    return to_list_array(
        pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=texts)
    )


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per batch, both overall and among toxic texts."""
    for batch in batches:
        chunk_counts = []
        for rows, texts in bounded_chunks(batch["text"]):
            text_indices, hashes = _extract_features(texts)
            encoded = pa.array(hashes).dictionary_encode()
            pairs = np.sort(
                encoded.indices.to_numpy().astype(np.int64) << 32 | text_indices
            )
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            toxic_counts = np.bincount(
                pairs >> 32, batch["label"][rows].to_numpy()[pairs.astype(np.int32)]
            ).astype(np.int64)
            chunk_counts.append(
                pa.table(
                    {
                        "feature": encoded.dictionary,
                        "n": np.bincount(pairs >> 32),
                        "toxic": toxic_counts,
                    }
                )
            )
        by_feature = pa.concat_tables(chunk_counts).group_by(
            "feature", use_threads=False
        )
        sums = by_feature.aggregate([("n", "sum"), ("toxic", "sum")])
        yield from sums.rename_columns(["feature", "n", "toxic"]).to_batches()


def _select_features(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Select features associated with toxic texts using a G-test, and return their hashes and G statistics."""
    num_texts, num_toxic = examples.selectExpr(
        "count(*)", "coalesce(sum(label), 0)"
    ).first()

    def log_likelihood_sql(successes: str, trials: str) -> str:
        outcomes = (successes, f"{trials} - ({successes})")
        return " + ".join(
            f"IF({n} > 0, ({n}) * ln(try_divide({n}, {trials})), 0)" for n in outcomes
        )

    split_log_likelihood = f"{log_likelihood_sql('toxic', 'n')} + {log_likelihood_sql(f'{num_toxic} - toxic', f'{num_texts} - n')}"
    selected = (
        examples.mapInArrow(_count_features, "feature long, n long, toxic long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter(f"toxic * {num_texts}D > n * {num_toxic}D")
        .selectExpr(
            "feature",
            f"2 * ({split_log_likelihood} - ({log_likelihood_sql(str(num_toxic), str(num_texts))})) AS evidence",
        )
        .filter(F.col("evidence") >= settings.min_evidence)
        .toArrow()
        .sort_by([("evidence", "descending"), ("feature", "ascending")])
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _featurise_examples(
    batches: Batches, features: np.ndarray, groups: Sequence[Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Yield a labelled feature row per text and an unlabelled row per counterfactual sentence pair."""
    terms = [term for group in groups for term in group]
    identity_hashes = _extract_features([" ".join(terms)])[1][: len(terms)]
    for batch in batches:
        for rows, texts in bounded_chunks(batch["text"]):
            text_indices, hashes = _extract_features(texts)
            feature_indices = _encode_feature_indices(
                text_indices, hashes, features, len(texts)
            )
            null_swapped = pa.nulls(len(texts), feature_indices.type)
            yield pa.record_batch(
                {
                    "label": batch["label"][rows],
                    "present": feature_indices,
                    "swapped": null_swapped,
                }
            )

            identity_text_indices = np.flatnonzero(
                _encode_feature_indices(
                    text_indices, hashes, identity_hashes, len(texts)
                ).value_lengths()
            )
            segments = [
                texts.windows() if isinstance(texts, LongText) else [texts[index]]
                for index in identity_text_indices
            ]
            if pairs := [
                pair
                for segment in chain(*segments)
                for pair in generate_counterfactuals(segment, groups)
            ]:
                original, swapped = (
                    _encode_feature_indices(
                        *_extract_features(sentences), features, len(pairs)
                    )
                    for sentences in zip(*pairs, strict=True)
                )
                yield pa.record_batch(
                    {
                        "label": pa.nulls(len(pairs), pa.int32()),
                        "present": original,
                        "swapped": swapped,
                    }
                )


def _fit(
    texts: pa.Table,
    pairs: pa.Table,
    g_statistics: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit the model and return its weights and bias.

    Each weight is a squared parameter times a per-feature scale, which keeps it non-negative. A ridge penalty on the
    parameters is then a lasso penalty on the weights, strongest for the features with the lowest G statistics.

    Most weights converge to zero, and columns for frequent words are the most expensive to evaluate. An active-set
    method therefore adds the highest-priority columns, about ``ENTRIES_PER_ROUND`` non-zero entries per round, until
    no inactive column could reduce the loss.
    """
    scales = np.repeat(1 - settings.min_evidence / (g_statistics + 1), 2)
    feature_lists = (texts["present"], pairs["present"], pairs["swapped"])
    labels = texts["label"].to_numpy()
    counts = texts["count"].to_numpy()
    pair_counts = pairs["count"].to_numpy()

    def compute_loss_and_gradients(
        params: np.ndarray, matrices: list[Incidence]
    ) -> tuple[float, list[np.ndarray]]:
        """Return the loss and its gradient with respect to the row logits of each matrix."""
        logits, original, swapped = (
            matrix.times(scales * params[1:] ** 2) for matrix in matrices
        )
        logits = logits + params[0]
        weighted_diffs = settings.pairing * pair_counts * (original - swapped)
        loss = counts @ (np.logaddexp(0, logits) - labels * logits) + weighted_diffs @ (
            original - swapped
        )
        return loss, [
            counts * (sigmoid(logits) - labels),
            2 * weighted_diffs,
            -2 * weighted_diffs,
        ]

    def objective(
        params: np.ndarray, matrices: list[Incidence]
    ) -> tuple[float, np.ndarray]:
        loss, logit_gradients = compute_loss_and_gradients(params, matrices)
        weight_gradients = sum(map(Incidence.column_sums, matrices, logit_gradients))
        gradient = np.append(
            logit_gradients[0].sum(), 2 * scales * params[1:] * weight_gradients
        )
        return (
            loss + settings.sparsity * params @ params,
            gradient + 2 * settings.sparsity * params,
        )

    entry_counts = 1 + Incidence.all_column_sums(
        feature_lists[0], np.ones(len(labels)), len(scales)
    )
    priority = (entry_counts > 1) * (1 + np.repeat(g_statistics, 2)) / entry_counts
    active, params = np.zeros(len(entry_counts), bool), np.zeros(len(entry_counts) + 1)
    while True:
        candidates = np.argsort(-priority, kind="stable")[
            : np.count_nonzero(priority > 0)
        ]
        new_columns = candidates[
            np.cumsum(entry_counts[candidates]) - entry_counts[candidates]
            < ENTRIES_PER_ROUND
        ]
        params[1 + new_columns], active[new_columns] = 0.3, True
        matrices = [Incidence.of_columns(lists, active) for lists in feature_lists]
        params = minimise(partial(objective, matrices=matrices), params)
        logit_gradients = compute_loss_and_gradients(params, matrices)[1]
        weight_gradients = sum(
            map(
                partial(Incidence.all_column_sums, width=len(scales)),
                feature_lists,
                logit_gradients,
            )
        )
        priority = (
            ~active
            * -(scales * weight_gradients + settings.sparsity)
            / np.sqrt(entry_counts)
        )
        if not (priority > 0).any():
            return scales * params[1:] ** 2, float(params[0])


def _score(texts: Chunk, model: ToxicityModel) -> pa.Array:
    feature_matrix = Incidence(
        _encode_feature_indices(
            *_extract_features(texts, model.features), model.features, len(texts)
        ),
        len(model.weights),
    )
    return pa.array(sigmoid(model.bias + feature_matrix.times(model.weights)))
