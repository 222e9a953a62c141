"""Pre-tokenize texts at boundaries that no token can span, so a tokenizer encodes each distinct word only once."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from turnout.llm.text import code_points

# Maps code points to a boolean mask of word starts, with one element per code point after the first.
Boundaries = Callable[[np.ndarray], np.ndarray]


def split_words(
    texts: Sequence[str], boundaries: Boundaries
) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words in order and the word count per text. Every character belongs to exactly one word."""
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_word_start = np.ones(len(joined) + 1, bool)
    is_word_start[1:-1] = boundaries(code_points(joined))
    is_word_start[text_offsets] = True
    starts = np.flatnonzero(is_word_start)

    utf8_bytes = f"{joined} ".encode()
    byte_positions = np.flatnonzero(np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80)
    offsets = byte_positions[starts].astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
    )
    return words, np.diff(np.searchsorted(starts, text_offsets))


def dictionary_encode_words(
    chunks: Iterable[Sequence[str]], boundaries: Boundaries
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Apply ``split_words`` to each chunk and return the dictionary-encoded words and the word count per text."""
    words, counts = zip(
        *(split_words(texts, boundaries) for texts in chunks), strict=True
    )
    return pa.concat_arrays(words).dictionary_encode(), np.concatenate(counts)


def gather_token_ids(
    token_ids_by_word: pa.ListArray,
    word_indices: np.ndarray,
    words_per_text: np.ndarray,
) -> pa.ListArray:
    """Look up the token ids for each word index and concatenate them into one list per text."""
    encoded = token_ids_by_word.take(word_indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(np.append(0, np.cumsum(words_per_text))), encoded.values
    )
