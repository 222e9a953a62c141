"""Tokenize a corpus quickly and in bounded memory, producing exactly the same ids as the tokenizer backend.

- Texts are split into words at the start of whitespace and at ASCII punctuation that follows an ASCII letter, where
  the vocabulary allows it. Each worker only encodes a word on a cache miss.
- Uncached words of Latin letters skip pre-tokenization. They are normalised with a lookup table and passed directly
  to the tokenizer model.
- Backends use over a hundred bytes per input character, so long runs without whitespace are encoded in overlapping
  windows. A BPE token sequence is the encoding of its text if and only if every adjacent pair of tokens is the
  encoding of its own text, so two windows can be spliced wherever they agree on a run of tokens.
"""

import os
import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from itertools import batched, chain, product
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from turnout.llm.piece_model import SPACE_MARK
from turnout.llm.text import (
    BATCH_BYTES,
    to_list_array,
    from_utf8_bytes,
    chunk_slices,
    split_long_texts,
    utf8_bytes,
)
from turnout.llm.words import gather_token_ids

CACHE_BYTES = 32 << 20
CACHE_CHUNKS = 128
WINDOW_CHARACTERS = 16_384
MIN_MATCHING_TOKENS = 32
MAX_SPLICE_ATTEMPTS = 64
TOKEN_IDS_TYPE = pa.list_(pa.int32())

WHITE_SPACE = b" \t\n\r"
MARKS = string.punctuation.encode()
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
# The last one or two bytes of every character that a tokenizer may treat as whitespace.
WHITESPACE_BYTE_SUFFIXES = sorted(
    {
        char.encode()[-2:]
        for char in [SPACE_MARK, *filter(str.isspace, map(chr, range(0x3001)))]
    }
)

# Synthetic text for checking whether a tokenizer encodes words independently of their neighbours.
BOUNDARY_CASES = ("a", "İ", "Σ", "7", ".", "'s", "\u0301", "東", "\xa0")
PROBE_TEXT = "".join(
    chain.from_iterable(
        product(BOUNDARY_CASES, (" ", "  ", "\t", "\n", "\r\n", " \n "), BOUNDARY_CASES)
    )
)


class TokenizerBackend(Protocol):
    """A tokenizer whose tokens never cross the word boundaries that ``split_words`` finds with its ``separators``."""

    separators: bytes
    splices: bool

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids for each text."""

    def locate(self, text: str) -> tuple[list[int], Callable[[int], int | None]]:
        """Return the token ids and a function mapping a token index to its character offset (None if mid-character)."""


class HuggingFaceBackend:
    """Backend for a ``tokenizers`` JSON definition. If ``plain`` is set, special tokens are encoded as regular text."""

    def __init__(self, tokenizer_json: str, plain: bool = False) -> None:
        # A Spark task has one core, so stop the library from starting a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        self.splices = isinstance(self.tokenizer.model, BPE)
        self.separators = self._separators()
        self.letters = self._letter_table() if b" " in self.separators else {}
        self.plain_word = re.compile(
            f" ?[{LATIN_LETTERS}]{{1,{len(LATIN_LETTERS)}}}" if self.letters else "(?!)"
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        latin_matches = list(map(self.plain_word.fullmatch, texts))
        tokenize = self.tokenizer.model.tokenize
        fallback_texts = [
            text
            for text, is_latin_word in zip(texts, latin_matches, strict=True)
            if not is_latin_word
        ]
        encodings = iter(
            self.tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        return [
            (
                [token.id for token in tokenize(text.translate(self.letters))]
                if is_latin_word
                else next(encodings).ids
            )
            for text, is_latin_word in zip(texts, latin_matches, strict=True)
        ]

    def locate(self, text: str) -> tuple[list[int], Callable[[int], int | None]]:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        char_span = encoding.token_to_chars
        return encoding.ids, lambda idx: (
            char_span(idx)[0] if char_span(idx)[0] >= char_span(idx - 1)[1] else None
        )

    def _separators(self) -> bytes:
        """Return the whitespace and punctuation that can be split on without changing a pre-token or added token."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()

        def is_safe_split(separators: bytes, probe: str) -> bool:
            words, counts = split_words(
                pa.array([probe, *(token.content for token in added_tokens)]),
                separators,
            )
            probe_words = words[: counts[0]].to_pylist()
            return all(counts[1:] == 1) and self._pre_tokens(
                [probe]
            ) == self._pre_tokens(probe_words)

        if any(
            token.rstrip or token.single_word for token in added_tokens
        ) or not is_safe_split(WHITE_SPACE, PROBE_TEXT):
            return b""
        probes = {
            punct: "".join(
                chain(*product(("a", "Z", " 's"), chr(punct), BOUNDARY_CASES))
            )
            for punct in MARKS
        }
        return WHITE_SPACE + bytes(
            punct
            for punct, probe in probes.items()
            if is_safe_split(bytes([punct]), probe)
        )

    def _letter_table(self) -> dict[int, str]:
        """Map a leading space and each Latin letter to its model input form; empty if Latin words may get split."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        table = {
            ord(letter): "".join(self._pre_tokens([letter])) for letter in LATIN_LETTERS
        }
        table[ord(" ")] = "".join(self._pre_tokens([" a"])).removesuffix(
            table[ord("a")]
        )
        words = [
            LATIN_LETTERS,
            f" {LATIN_LETTERS[::-1]}",
            *(f" {letter}" for letter in LATIN_LETTERS),
        ]
        preserves_words = all(
            self._pre_tokens([word]) == [word.translate(table)] for word in words
        )
        return (
            table
            if preserves_words
            and not any(
                set(token.content) <= {" ", *LATIN_LETTERS} for token in added_tokens
            )
            else {}
        )

    def _pre_tokens(self, texts: list[str]) -> list[str]:
        """Normalise and pre-tokenize the texts into the pieces that the model encodes independently."""
        normaliser = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        texts = (
            texts
            if normaliser is None
            else [normaliser.normalize_str(text) for text in texts]
        )
        if pre_tokenizer is None:
            return texts
        return [
            pre_token
            for pre_token, _ in chain.from_iterable(
                map(pre_tokenizer.pre_tokenize_str, texts)
            )
        ]


class Encoder:
    """Encodes texts with each of the named ``backends``, using a word cache limited to ``CACHE_BYTES``."""

    def __init__(self, backends: Mapping[str, TokenizerBackend]) -> None:
        self.libraries = backends
        self.separators = bytes(
            set.intersection(
                *(set(backend.separators) for backend in backends.values())
            )
        )
        whitespace = bytes(set(WHITE_SPACE).intersection(self.separators))
        not_after_whitespace = b"".join(
            b"(?<!%s.)" % re.escape(suffix) for suffix in WHITESPACE_BYTE_SUFFIXES
        )
        self.cut = re.compile(
            b"[%s]%s" % (whitespace, not_after_whitespace) if whitespace else b"(?!)",
            re.DOTALL,
        )
        self.known = self._encode_each(pa.array([], pa.string()))
        self.reused = np.zeros(0, bool)

    def encode(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.StringArray, dict[str, pa.ListArray]]]:
        """Yield batches of (source text indices, text chunks, token ids by backend) in input order."""
        text_indices, chunks = split_long_texts(texts, self.cut)
        for batch_slice in chunk_slices(
            pc.binary_length(chunks).to_numpy(), 2 * BATCH_BYTES
        ):
            words, counts = split_words(chunks[batch_slice], self.separators)
            dict_array = words.dictionary_encode()
            encoded, positions = self._look_up(dict_array.dictionary)
            indices = positions[dict_array.indices.to_numpy()]
            ids = {
                name: gather_token_ids(encoded[name].combine_chunks(), indices, counts)
                for name in self.libraries
            }
            yield text_indices[batch_slice], chunks[batch_slice], ids

    def _look_up(self, unique_words: pa.StringArray) -> tuple[pa.Table, np.ndarray]:
        """Return a table of encoded words and each input word's row index in it, encoding any cache misses."""
        matches = pc.index_in(self.known["word"], value_set=unique_words)
        hit_mask = matches.is_valid().to_numpy()
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_words)), hit_indices)
        new = self._encode_each(unique_words.take(miss_indices))
        encoded = pa.concat_tables([self.known.filter(hit_mask), new])
        positions = np.empty(len(unique_words), np.int32)
        positions[np.append(hit_indices, miss_indices)] = np.arange(len(unique_words))
        self.reused |= hit_mask
        self._remember(new)
        return encoded, positions

    def _remember(self, new: pa.Table) -> None:
        """Cache the new entries if they fit. When full, first evict words with no hits since the last eviction."""
        if self.known.nbytes + new.nbytes > CACHE_BYTES:
            self.known = self.known.filter(self.reused)
            self.reused = np.zeros(self.known.num_rows, bool)
        if self.known["word"].num_chunks > CACHE_CHUNKS:
            self.known = self.known.combine_chunks()
        if self.known.nbytes + new.nbytes <= CACHE_BYTES:
            self.known, self.reused = pa.concat_tables([self.known, new]), np.pad(
                self.reused, (0, new.num_rows)
            )

    def _encode_each(self, words: pa.StringArray) -> pa.Table:
        ids = {name: [pa.array([], TOKEN_IDS_TYPE)] for name in self.libraries}
        for batch_slice in chunk_slices(
            pc.binary_length(words).to_numpy(), WINDOW_CHARACTERS
        ):
            texts = words[batch_slice].to_pylist()
            for name, backend in self.libraries.items():
                ids[name] += _encode_texts(backend, texts)
        return pa.table(
            {
                "word": words,
                **{name: pa.concat_arrays(arrays) for name, arrays in ids.items()},
            }
        )


def split_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words, returning the flattened words and the word count per text.

    A separator starts a new word if it begins a run of whitespace or is punctuation following an ASCII letter.
    """
    data, offsets = utf8_bytes(texts)
    is_start = np.append(np.isin(np.arange(256), list(separators)).take(data), True)
    positions = np.flatnonzero(is_start[:-1])
    previous_bytes = data.take(positions - 2, mode="clip").astype(
        np.intp
    ) << 8 | data.take(positions - 1, mode="clip")
    can_split = np.zeros((2, 256, 256), bool)
    can_split[0], can_split[1, :, list(string.ascii_letters.encode())] = True, True
    for suffix in WHITESPACE_BYTE_SUFFIXES:
        can_split[0, ..., *suffix] = False
    is_start[positions] = can_split.take(
        (data.take(positions) > ord(" ")) << 16 | previous_bytes
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return from_utf8_bytes(data, starts), np.diff(np.searchsorted(starts, offsets))


def _encode_texts(backend: TokenizerBackend, texts: list[str]) -> list[pa.ListArray]:
    if not backend.splices or max(map(len, texts)) <= WINDOW_CHARACTERS:
        return [
            pa.array(backend.encode(list(batch)), TOKEN_IDS_TYPE)
            for batch in batched(texts, 500)
        ]
    return [
        to_list_array(ids, [len(ids)])
        for ids in (encode_in_windows(backend, text) for text in texts)
    ]


def encode_in_windows(backend: TokenizerBackend, text: str) -> np.ndarray:
    """Encode a text of any length in overlapping windows, doubling any window that cannot be spliced to the next."""
    id_chunks, window_start, window_size = [], 0, WINDOW_CHARACTERS
    ids, get_offset = backend.locate(text[:window_size])
    while window_start + window_size < len(text):
        # A combining mark is normalised together with the preceding character, so a window must not start on one.
        candidates = range(len(ids) - 2 * MIN_MATCHING_TOKENS, 0, -1)[
            :MAX_SPLICE_ATTEMPTS
        ]
        splice_idx = next(
            (
                i
                for i in candidates
                if get_offset(i)
                and not unicodedata.combining(text[window_start + get_offset(i)])
            ),
            None,
        )
        if splice_idx is not None:
            next_start = window_start + get_offset(splice_idx)
            next_window = backend.locate(
                text[next_start : next_start + WINDOW_CHARACTERS]
            )
            if (
                next_window[0][:MIN_MATCHING_TOKENS]
                == ids[splice_idx : splice_idx + MIN_MATCHING_TOKENS]
            ):
                id_chunks.append(np.array(ids[:splice_idx], np.int32))
                window_start, window_size, (ids, get_offset) = (
                    next_start,
                    WINDOW_CHARACTERS,
                    next_window,
                )
                continue
        window_size *= 2
        ids, get_offset = backend.locate(
            text[window_start : window_start + window_size]
        )
    return np.concatenate([*id_chunks, np.array(ids, np.int32)])


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that lazily builds an object once per Python worker and caches it until the worker's next job."""
    broadcast_state = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def get_or_create() -> object:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]

    return get_or_create
