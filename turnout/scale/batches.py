"""Helpers for tasks that work on Arrow batches.

Resampled values are stored as one vector per row, with an element for each resample, rather than as one
row per resample. This avoids shuffling repeated keys and lets a task treat a batch as a matrix. Vectors
whose elements Spark needs to access are arrays. Those it only passes between tasks are packed as binary,
which it copies in bulk instead of element by element.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

import turnout

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(turnout)

Batches = Iterable[pa.RecordBatch]

PIECE_BYTES = 2 * 1024 * 1024


def to_matrix(
    column: pa.Array | pa.ChunkedArray, packed_dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of arrays, packed vectors or scalars to a rows x elements matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if _is_packed(column):
        width = len(column[0].as_py())
        vectors = column.cast(pa.binary(width))
        values = np.frombuffer(
            vectors.buffers()[1].slice(vectors.offset * width, len(vectors) * width),
            packed_dtype,
        )
    else:
        values = (
            column.flatten() if pa.types.is_list(column.type) else column
        ).to_numpy()
    return values.reshape(len(column), -1)


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a matrix to a binary column with one packed vector per row."""
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize), len(matrix), [None, data]
    ).cast("binary")


def _is_packed(column: pa.Array) -> bool:
    return pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one array per row. NaN becomes null."""
    num_rows, width = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal keys. Comparison is null-safe."""
    is_start = np.arange(batch.num_rows) == 0
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_start)


def assign_group_ids(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a zero-based group ID for each row. Consecutive rows with equal keys share an ID."""
    starts = find_group_starts(batch, keys)
    return np.repeat(np.arange(len(starts)), np.diff(starts, append=batch.num_rows))


def chunk_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``PIECE_BYTES``, since vector arithmetic allocates many input-sized temporaries."""
    for batch in batches:
        chunk_size = _rows_per_chunk(batch)
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size)


def chunk_batches_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Split unsorted batches into single-key chunks of up to about ``PIECE_BYTES``, copying one chunk at a time."""
    for batch in batches:
        indexed_keys = batch.select([key]).append_column(
            "_place", pa.array(np.arange(batch.num_rows))
        )
        chunk_size = _rows_per_chunk(batch)
        for group in iter_groups([indexed_keys.sort_by(key)], [key]):
            for start in range(0, group.num_rows, chunk_size):
                yield batch.take(group["_place"].slice(start, chunk_size))


def _rows_per_chunk(batch: pa.RecordBatch) -> int:
    return max(1, batch.num_rows * PIECE_BYTES // max(1, batch.nbytes))


def align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no group spans a batch boundary. Each group must fit in memory."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            last_start = find_group_starts(batch, keys)[-1]
            pending = [batch.slice(last_start)]
            if last_start:
                yield batch.slice(0, last_start)
    yield from pending


def iter_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from sorted batches."""
    for batch in align_batches_to_groups(batches, keys):
        starts = find_group_starts(batch, keys)
        for start, size in zip(
            starts, np.diff(starts, append=batch.num_rows), strict=True
        ):
            yield batch.slice(start, size)


def sum_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Sum all non-key columns by key and return the rows in key order. Packed vectors are summed element-wise."""
    batch = batch.sort_by([(key, "ascending") for key in keys])
    starts = find_group_starts(batch, keys)

    def aggregate_column(name: str) -> pa.Array:
        column = batch[name]
        if name in keys:
            return column.take(starts)
        if _is_packed(column):
            return to_packed(np.add.reduceat(to_matrix(column), starts))
        return pa.array(np.add.reduceat(column.to_numpy(), starts))

    return pa.record_batch(
        [aggregate_column(name) for name in batch.schema.names], schema=batch.schema
    )


def sum_stream_by_key(
    batches: Batches,
    keys: Sequence[str],
    select_pending: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Apply ``sum_by_key`` to a stream. Sums at the indices ``select_pending`` returns carry over to the next batch."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            sums = sum_by_key(pa.concat_batches([*pending, batch]), keys)
            is_pending = np.isin(np.arange(sums.num_rows), select_pending(sums))
            pending = [sums.filter(is_pending)]
            yield sums.filter(~is_pending)
    yield from pending
