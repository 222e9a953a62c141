"""Represent texts as flat code point arrays, so a task can process thousands in a few vectorised operations."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.sources.tables import ensure_min_partitions

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
CHUNK_BYTES = 1 << 18
HASH_BASE = 0x9E3779B97F4A7C15
CHARACTER_START = re.compile(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class LongText:
    """A chunk holding a single text that is too long to process at once."""

    row: pa.Array

    def __len__(self) -> int:
        return 1

    def windows(self) -> Iterator[str]:
        """Iterate over the text in windows of about ``CHUNK_BYTES``. A window may end mid-word."""
        return (
            window.as_py() for window in split_long_texts(self.row, CHARACTER_START)[1]
        )


Chunk = list[str] | LongText


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Ensure a newly loaded corpus is partitioned across all cores, and configure the session for small Arrow batches.

    At Spark's default size, a batch of texts uses several hundred megabytes of executor memory. A batch size already
    set on the session is not overridden. The batch size does not affect results.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return ensure_min_partitions(docs, "doc_id")


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunk_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive rows into slices with a total size of about ``target_size``. Rows are never split."""
    offsets = np.cumsum(sizes + 1) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield row slices and their texts, in chunks small enough for the working arrays to fit in the CPU cache."""
    for rows in chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield rows, texts[rows].to_pylist()


def bounded_chunks(texts: pa.Array) -> Iterator[tuple[slice, Chunk]]:
    """Like ``text_chunks``, but yield each text over ``CHUNK_BYTES`` as its own ``LongText``, to be read in windows."""
    sizes = pc.binary_length(texts).to_numpy()
    long_rows = np.flatnonzero(sizes > CHUNK_BYTES)
    bounds = {
        0,
        *long_rows.tolist(),
        *(long_rows + 1).tolist(),
        *(rows.stop for rows in chunk_slices(sizes, CHUNK_BYTES)),
    }
    for rows in starmap(slice, pairwise(sorted(bounds))):
        yield rows, (
            LongText(texts[rows])
            if sizes[rows.start] > CHUNK_BYTES
            else texts[rows].to_pylist()
        )


def lowered(text: str) -> str:
    """Lowercase the text and replace final sigma with regular sigma, so the case mapping is context-independent."""
    return text.lower().replace("ς", "σ")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their start offsets followed by the total size."""
    _, offsets, data = (texts := texts.cast(pa.binary())).buffers()
    bounds = (
        np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        if len(texts)
        else np.zeros(1, np.int32)
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. Inverse of ``utf8_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_long_texts(
    texts: pa.Array, split_pattern: re.Pattern[bytes]
) -> tuple[np.ndarray, pa.StringArray]:
    """Split long texts at a ``split_pattern`` match about every ``CHUNK_BYTES``.

    Return the index of each part's source text, and the parts.
    """
    data, offsets = utf8_bytes(texts)
    splits = []
    for row in np.flatnonzero(np.diff(offsets) > CHUNK_BYTES):
        start, end = offsets[row : row + 2].tolist()
        while match := split_pattern.search(data, start + CHUNK_BYTES, end):
            splits.append(start := match.start())
    idx = np.searchsorted(offsets, splits)
    return np.insert(np.arange(len(texts)), idx, idx - 1), from_utf8_bytes(
        data, np.insert(offsets, idx, splits)
    )


def map_texts(
    function: Callable[[Chunk], pa.Array],
    text: Column | str,
    result_type: str,
    in_windows: bool = False,
) -> Column:
    """Apply ``function`` to a text column in chunks, producing one value per text. Nulls are passed as empty strings.

    If ``in_windows`` is true, each long text is passed as a ``LongText``.
    """
    iter_chunks = bounded_chunks if in_windows else text_chunks

    @F.arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(chunk) for _, chunk in iter_chunks(texts)])

    # Mark the UDF nondeterministic so the optimiser does not duplicate this expensive call in a filter on its result.
    return map_batch.asNondeterministic()(sanitise_text(text))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sum of ``values`` over each span."""
    prefix_sums = np.cumsum(np.insert(values, 0, 0))
    return prefix_sums[ends] - prefix_sums[starts]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def classify_code_points(
    codes: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a ``numpy.strings`` predicate, such as ``isalpha``, to every code point."""
    alphabet = np.arange(codes.max(initial=0) + 1, dtype="<u4").view("<U1")
    return predicate(alphabet).take(codes)


@dataclass(frozen=True)
class Characters:
    """Code points of concatenated texts, each terminated by a newline so that no word or line spans two texts."""

    codes: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        return cls(
            code_points("\n".join([*texts, ""])),
            np.cumsum([len(text) + 1 for text in texts]),
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.ends, positions, side="right")

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each span. The hash depends only on the span's characters."""
        powers = np.cumprod(np.full(len(self.codes), HASH_BASE, np.uint64))
        inverses = np.cumprod(
            np.full(len(self.codes), pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )
        return (span_sums(self.codes * powers, starts, ends) * inverses[starts]).view(
            np.int64
        )
