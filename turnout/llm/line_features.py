"""Extract language-independent features for every line of a text.

Texts are read one window at a time. Word and line statistics are differences of prefix sums carried across windows,
so they do not depend on where the window boundaries fall. Apart from the current window, memory use is only eight
bytes per distinct line of the text and per distinct word of the current line.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from turnout.llm.text import (
    HASH_BASE,
    Characters,
    Chunk,
    LongText,
    classify_code_points,
    code_points,
)

FEATURES = (
    "log_length",
    "log_word_length",
    "letters",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "starts_with_capital",
    "ends_sentence",
    "short_words",
    "words_without_letters",
    "stuttered_words",
    "repeated_words",
    "repeated_line",
)
SENTENCE_ENDS = ".!?。！？"
PUNCTUATION = SENTENCE_ENDS + ",;:'\"()-，、"

# Row indices of the values recorded at each word boundary: prefix sums, the inverse power that makes the rolling hash
# position-independent, and a flag for whether the word starts with a capital or ends a sentence.
PLACE, BREAKS, LETTERS, CAPITALS, DIGITS, MARKS, HASH, UNSHIFT, FLAG = EDGE = range(9)
# Row indices of the counts summed over the words of a line.
WORDS, CHARACTERS, SHORT, LETTERLESS, STUTTERED, REPEATED = TALLY = range(6)


@dataclass(frozen=True)
class LineFeatures:
    """The text index, start offset, length and ``FEATURES`` of each non-blank line, in order."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: Sequence[str]) -> LineFeatures:
    """Extract features for each line, excluding leading and trailing whitespace. Offsets are in code points."""
    characters = Characters.of(texts)
    return _LineReader(np.append(0, characters.ends)).read(characters.codes, last=True)


def iter_line_features(chunk: Chunk) -> Iterator[LineFeatures]:
    """Yield line features in one batch for short texts, or incrementally as the lines of a long text complete."""
    if not isinstance(chunk, LongText):
        yield extract_line_features(chunk)
        return
    reader = _LineReader(np.array([0]))
    yield from (reader.read(code_points(window)) for window in chunk.windows())
    yield reader.read(code_points("\n"), last=True)


class _WordReader:
    """Finds word boundaries across successive windows."""

    def __init__(self) -> None:
        self.totals = np.zeros(len(EDGE), np.int64)
        self.previous = code_points(" ")
        self.unfinished = np.zeros((len(EDGE), 0), np.int64)

    def read(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end boundaries of the words that end in this window, with one row per ``EDGE`` field."""
        codes = np.append(self.previous, window)
        window_offset = int(self.totals[PLACE])
        is_space = classify_code_points(codes, np.strings.isspace)
        offsets = np.append(np.flatnonzero(np.diff(is_space)), len(window))
        deltas = {
            BREAKS: codes == ord("\n"),
            LETTERS: classify_code_points(codes, np.strings.isalpha),
            CAPITALS: classify_code_points(codes, np.strings.isupper),
            DIGITS: classify_code_points(codes, np.strings.isdigit),
            MARKS: classify_code_points(
                codes,
                lambda alphabet: np.isin(
                    alphabet.view("<u4"), code_points(PUNCTUATION)
                ),
            ),
            HASH: codes * _compute_powers(HASH_BASE, window_offset - 1, len(codes)),
        }
        bounds = np.zeros((len(EDGE), len(offsets)), np.int64)
        for row, delta in deltas.items():
            delta[0] = 0
            bounds[row] = np.cumsum(delta).take(offsets) + self.totals[row]
        bounds[PLACE] = window_offset + offsets
        bounds[UNSHIFT] = _compute_powers(
            pow(HASH_BASE, -1, 1 << 64), window_offset, len(codes)
        ).take(offsets)
        ends_sentence = np.isin(codes.take(offsets), code_points(SENTENCE_ENDS))
        bounds[FLAG] = np.where(
            is_space.take(offsets),
            deltas[CAPITALS].take(offsets + 1, mode="clip"),
            ends_sentence,
        )

        self.totals, self.previous = bounds[:, -1].copy(), codes[-1:].copy()
        bounds = np.hstack([self.unfinished, bounds[:, :-1]])
        complete, self.unfinished = np.hsplit(bounds, [bounds.shape[1] // 2 * 2])
        return complete[:, ::2], complete[:, 1::2]


class _LineReader:
    """Aggregates words into lines. The last line is buffered because it may continue in the next window."""

    def __init__(self, text_starts: np.ndarray) -> None:
        self.text_starts = text_starts
        self.words = _WordReader()
        self.held = [np.zeros((len(rows), 0), np.int64) for rows in (EDGE, EDGE, TALLY)]
        self.last_word = np.zeros(1, np.int64)
        self.seen_words = _HashSet()
        self.seen_lines = _HashSet()

    def read(self, window: np.ndarray, last: bool = False) -> LineFeatures:
        starts, ends = self.words.read(window)
        keys = _compute_span_hashes(starts, ends) ^ (starts[BREAKS] << 32)
        letters = ends[LETTERS] - starts[LETTERS]
        equals_prev = np.diff(keys, prepend=self.last_word) == 0
        is_short = (letters > 0) & (letters <= 3)
        seen = self.seen_words.mark(keys)
        counts = np.array(
            [
                np.ones_like(keys),
                ends[PLACE] - starts[PLACE],
                is_short,
                letters == 0,
                equals_prev,
                seen,
            ]
        )
        self.last_word = np.append(self.last_word, keys[-1:])[-1:]

        starts, ends, counts = map(
            np.hstack, zip(self.held, (starts, ends, counts), strict=True)
        )
        first_indices = np.flatnonzero(np.diff(starts[BREAKS], prepend=-1))
        last_indices = np.flatnonzero(np.diff(starts[BREAKS], append=-1))
        lines = [
            starts[:, first_indices],
            ends[:, last_indices],
            np.add.reduceat(counts, first_indices, axis=1),
        ]
        if last:
            return self._described(*lines)
        if len(first_indices) > 1:
            self.seen_words = _HashSet()
            self.seen_words.mark(keys[first_indices[-1] - last_indices[-1] - 1 :])
        self.held = [part[:, -1:] for part in lines]
        return self._described(*(part[:, :-1] for part in lines))

    def _described(
        self, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray
    ) -> LineFeatures:
        text_indices = (
            np.searchsorted(self.text_starts, starts[PLACE], side="right") - 1
        )
        spans = ends - starts
        per_word = counts / counts[WORDS]
        letters, capitals, digits, punctuation = (
            spans[[LETTERS, CAPITALS, DIGITS, MARKS]] / counts[CHARACTERS]
        )
        values = {
            "log_length": np.log(spans[PLACE]) / 5,
            "log_word_length": np.log(per_word[CHARACTERS]),
            "letters": letters,
            "capitals": capitals,
            "digits": digits,
            "punctuation": punctuation,
            "symbols": 1 - letters - digits - punctuation,
            "starts_with_capital": starts[FLAG],
            "ends_sentence": ends[FLAG],
            "short_words": per_word[SHORT],
            "words_without_letters": per_word[LETTERLESS],
            "stuttered_words": per_word[STUTTERED],
            "repeated_words": per_word[REPEATED],
            "repeated_line": self.seen_lines.mark(
                _compute_span_hashes(starts, ends) ^ (text_indices << 32)
            ),
        }
        features = np.column_stack([values[name] for name in FEATURES]).astype(
            np.float32
        )
        return LineFeatures(
            text_indices,
            starts[PLACE] - self.text_starts[text_indices],
            spans[PLACE].copy(),
            features,
        )


class _HashSet:
    """A set of hashes backed by a sorted array."""

    def __init__(self) -> None:
        self.known = np.array([np.iinfo(np.int64).max])

    def mark(self, keys: np.ndarray) -> np.ndarray:
        """Add the keys in order and return a boolean mask of those already seen."""
        distinct, first_indices = np.unique(keys, return_index=True)
        positions = np.searchsorted(self.known, distinct)
        is_new = self.known[positions] != distinct
        seen = np.ones(len(keys), bool)
        seen[first_indices[is_new]] = False
        self.known = np.insert(self.known, positions[is_new], distinct[is_new])
        return seen


def _compute_span_hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (ends[HASH] - starts[HASH]) * starts[UNSHIFT]


def _compute_powers(base: int, first: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = pow(base, first, 1 << 64)
    return np.cumprod(factors).view(np.int64)
