"""Count terms per document group, pre-aggregating within each task before the shuffle."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm.text import (
    CHUNK_BYTES,
    from_utf8_bytes,
    chunk_slices,
    runs,
    split_long_texts,
    utf8_bytes,
)
from turnout.scale.batches import Batches

COUNT_COLUMNS = (
    "language long, origin long, term string, occurrences long, documents long"
)
KEYS = ["language", "origin", "term"]
TEXT_BYTES_PER_BATCH = 4 << 20
HELD_BYTES = 32 << 20

# A term is a sequence of ASCII letters and non-ASCII characters.
TERM_DELIMITER = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")


def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Aggregate rows of ``language``, ``origin`` and ``text`` into partial counts with the ``COUNT_COLUMNS`` schema."""
    buffer = []
    for counts in _count_batches(batches):
        buffer.append(counts)
        if sum(table.nbytes for table in buffer) > HELD_BYTES:
            buffer = [_merge_counts(buffer)]
            if buffer[0].nbytes > 0.75 * HELD_BYTES:
                yield from buffer.pop().to_batches(1 << 15)
    if buffer:
        yield from _merge_counts(buffer).to_batches(1 << 15)


def _count_batches(batches: Batches) -> Iterator[pa.Table]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        short_docs = batch.filter(sizes <= CHUNK_BYTES)
        for rows in chunk_slices(sizes[sizes <= CHUNK_BYTES], TEXT_BYTES_PER_BATCH):
            yield _count_chunk_terms(short_docs[rows], short_docs["text"][rows])
        for row in np.flatnonzero(sizes > CHUNK_BYTES):
            yield _count_long_document(batch.slice(row, 1))


def _count_long_document(row: pa.RecordBatch) -> pa.Table:
    """Count one document's terms chunk by chunk, merging the partial counts whenever the buffer doubles in size."""
    chunks = split_long_texts(row["text"], TERM_DELIMITER)[1]
    buffer = []
    for i in range(len(chunks)):
        buffer.append(_count_chunk_terms(row, chunks.slice(i, 1)))
        if sum(map(len, buffer)) > 2 * len(buffer[0]):
            buffer = [_merge_counts(buffer)]
    counts = _merge_counts(buffer).drop_columns("documents")
    return counts.append_column("documents", pa.repeat(1, len(counts)))


def _count_chunk_terms(rows: pa.RecordBatch, texts: pa.Array) -> pa.Table:
    terms, text_indices = _split_terms(texts)
    encoded = terms.dictionary_encode()
    # Sort by term, then by text in origin order, so each term's occurrences are contiguous per document and per origin.
    by_origin = np.argsort(rows["origin"].to_numpy(), kind="stable")
    term_doc_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32
        | np.argsort(by_origin).take(text_indices)
    )
    term_doc_starts = np.flatnonzero(np.diff(term_doc_keys, prepend=-1) != 0)
    term_ids, doc_ranks = np.divmod(term_doc_keys.take(term_doc_starts), 1 << 32)
    doc_indices = by_origin.take(doc_ranks)
    origins = rows["origin"].to_numpy().take(doc_indices)
    group_starts = np.flatnonzero(
        (np.diff(term_ids, prepend=-1) != 0) | (np.diff(origins, prepend=-1) != 0)
    )
    return pa.table(
        {
            "language": rows["language"].take(doc_indices.take(group_starts)),
            "origin": origins.take(group_starts),
            "term": encoded.dictionary.take(term_ids.take(group_starts)),
            "occurrences": np.diff(
                term_doc_starts.take(group_starts), append=len(term_doc_keys)
            ),
            "documents": np.diff(group_starts, append=len(term_doc_starts)),
        }
    )


def _split_terms(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into ASCII-lowercased terms. Return the terms and the index of each term's source text."""
    data, offsets = utf8_bytes(
        pc.ascii_lower(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))
    )
    is_term_byte = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    starts, ends = runs(is_term_byte)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return (
        from_utf8_bytes(data[is_term_byte], np.append(0, np.cumsum(ends - starts))),
        text_indices,
    )


def _merge_counts(tables: Iterable[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(KEYS, use_threads=False)
    sums = grouped.aggregate([("occurrences", "sum"), ("documents", "sum")])
    return sums.rename_columns([*KEYS, "occurrences", "documents"])
