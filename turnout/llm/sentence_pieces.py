"""Encode texts as SentencePiece ids, and decode ids back to text.

A corpus has far fewer distinct words than total words, so the lattice is built only for the distinct ones:

1. Each task packs its texts into dictionary-encoded blocks. A block holds its distinct words and represents its texts
   as indices (slots) into that dictionary. Blocks are stored in a bucketed table and are never shuffled.
2. The dictionary entries are shuffled by word and segmented by ``turnout.llm.lattice``.
3. The token ids are joined back to their blocks and reassembled into one array per text.
"""

import math
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.lattice import MAX_WORD_LENGTH, segment_words
from turnout.llm.long_runs import LongRunSplitter
from turnout.llm.piece_model import SPACE_MARK, PieceModel, piece_boundaries
from turnout.llm.text import (
    to_list_array,
    chunk_slices,
    span_sums,
    text_chunks,
    sanitise_text,
)
from turnout.llm.words import Boundaries, dictionary_encode_words, gather_token_ids
from turnout.scale.batches import Batches, iter_groups
from turnout.scale.workspace import create_scratch_dir

BLOCK_BYTES = 48 << 20
# Approximate size of a long run's segments and their ids, as a multiple of the run's own size in bytes.
RUN_WEIGHT = 32
BATCH_WORDS = 1 << 17
WORDS_PER_TASK = 200_000
MAX_BUCKETS = 100_000

# Block ids store the partition id above the low 33 bits. A lane groups the blocks of 1,024 tasks. Each word is
# segmented once per lane, which bounds the list of locations collected for even the most frequent word. Each lane has
# dedicated lattice tasks, which bounds the number of result batches per block.
LANE_SHIFT = 33 + 10

BLOCK_COLUMNS = "rows array<binary>, slots array<binary>, n_words long, words array<string>, runs binary"
ENCODED_WORDS_SCHEMA = pa.schema({"slot": pa.int32(), "ids": pa.list_(pa.int32())})


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    decoded: str | None = None,
) -> DataFrame:
    """Replace ``text_col`` with an ``ids`` column that matches the SentencePiece library's encoding.

    Each input row, including duplicates, produces one output row. Other columns are preserved regardless of name,
    except that an existing ``ids`` column is overwritten. Null or empty texts have no ids, and empty input produces
    empty output. Ties between merges are resolved leftmost first. Texts are never truncated: a run of more than
    ``MAX_WORD_LENGTH`` characters with no split point goes through the lattice in segments; see
    ``turnout.llm.long_runs``.

    If ``decoded`` is given, a column of that name holds the result of ``decode_pieces`` for the ids. Decoding happens
    in the task that assembles the ids, which avoids a second Python worker per core.
    """
    pieces = model.piece_table()
    output_cols = ["ids", decoded] if decoded else ["ids"]
    passthrough_cols = docs.drop(text_col, *output_cols).columns
    fields = [
        docs[f"`{name.replace('`', '``')}`"].alias(f"field{i}")
        for i, name in enumerate(passthrough_cols)
    ]
    rows_df = docs.select(
        F.struct(*fields, F.lit(0).alias("filler")).alias("row"),
        sanitise_text(text_col),
    )
    pack = partial(
        _pack_blocks,
        model=model,
        boundaries=piece_boundaries(pieces["piece"].to_pylist()),
    )
    blocks_df, n_buckets = _store_bucketed_blocks(
        rows_df.toDF("row", "text").mapInArrow(pack, BLOCK_COLUMNS)
    )

    lane_expr = f"shiftright(block, {LANE_SHIFT})"
    lane_sizes_df = blocks_df.groupBy(F.expr(f"{lane_expr} AS lane")).agg(
        F.sum("n_words").alias("n_words")
    )
    n_lanes, max_words = lane_sizes_df.selectExpr(
        "coalesce(max(lane), 0) + 1", "coalesce(max(n_words), 0)"
    ).first()
    lane_tasks = math.ceil(
        max(
            docs.sparkSession.sparkContext.defaultParallelism / n_lanes,
            max_words / WORDS_PER_TASK,
        )
    )
    partition_expr = (
        f"int({lane_expr} * {lane_tasks} + pmod(xxhash64(word), {lane_tasks}))"
    )
    words_df = (
        blocks_df.selectExpr("block", "posexplode(words) AS (slot, word)")
        .filter("word IS NOT NULL")
        .selectExpr("word", f"{partition_expr} AS home", "struct(block, slot) AS place")
    )
    encoded_words_df = (
        segment_words(words_df, model, pieces, n_lanes * lane_tasks)
        .mapInArrow(_group_encoded_words_by_block, "block long, reply binary")
        .repartition(n_buckets, "block")
        .groupBy("block")
        .agg(F.collect_list("reply").alias("replies"))
    )
    joined_df = blocks_df.join(
        encoded_words_df.hint("merge"), "block", "left"
    ).selectExpr(
        "rows", "slots", "coalesce(replies, array()) AS replies", "array(runs) AS runs"
    )
    schema = rows_df.select("row", F.lit(None).cast("array<int>").alias("ids")).schema
    unknown = model.processor().unk_id() if model.first_byte_id() is None else None
    unpack = partial(
        _unpack_blocks,
        model=model,
        unknown=unknown,
        decoder=_Decoder(model) if decoded else None,
    )
    encoded_df = joined_df.mapInArrow(
        unpack, schema.add("decoded", "string") if decoded else schema
    )
    return (
        encoded_df.select("row.*", *encoded_df.columns[1:])
        .drop("filler")
        .toDF(*passthrough_cols, *output_cols)
    )


def _pack_blocks(
    batches: Batches, model: PieceModel, boundaries: Boundaries
) -> Iterator[pa.RecordBatch]:
    normalise = model.processor().normalize
    row_batches = []
    word_arrays = []
    buffered_bytes = 0
    for batch in batches:
        chunks = (
            list(map(normalise, texts)) for _, texts in text_chunks(batch["text"])
        )
        words, counts = dictionary_encode_words(chunks, boundaries)
        row_batches.append(
            _compress(pa.record_batch({"row": batch["row"], "n_words": counts}))
        )
        word_arrays.append(words)
        lengths = pc.binary_length(words.dictionary).to_numpy()
        buffered_bytes += (
            words.nbytes
            + len(row_batches[-1])
            + RUN_WEIGHT * int(lengths[lengths > MAX_WORD_LENGTH].sum())
        )
        if buffered_bytes >= BLOCK_BYTES:
            yield _block(row_batches, word_arrays, model)
            row_batches = []
            word_arrays = []
            buffered_bytes = 0
    if row_batches:
        yield _block(row_batches, word_arrays, model)
    # Release memory now: this worker stays alive during the lattice stage, when executor memory usage peaks.
    del row_batches, word_arrays
    pa.default_memory_pool().release_unused()


def _block(
    row_batches: list[bytes], word_arrays: list[pa.DictionaryArray], model: PieceModel
) -> pa.RecordBatch:
    """Build one ``BLOCK_COLUMNS`` row. Frequent words get low slots so that the slots' high bytes compress well."""
    merged = pa.concat_arrays(
        [part.dictionary for part in word_arrays]
    ).dictionary_encode()
    word_counts = np.concatenate(
        [np.bincount(part.indices.to_numpy()) for part in word_arrays]
    )
    by_frequency = np.argsort(
        -np.bincount(merged.indices.to_numpy(), word_counts), kind="stable"
    )
    slots = np.argsort(by_frequency).astype("<u4")[merged.indices.to_numpy()]
    slots_by_part = np.split(
        slots, np.cumsum([len(part.dictionary) for part in word_arrays[:-1]], dtype=int)
    )
    words = merged.dictionary.take(by_frequency)

    def compress_byte_planes(part: pa.DictionaryArray, part_slots: np.ndarray) -> bytes:
        planes = part_slots[part.indices.to_numpy()].view(np.uint8).reshape(-1, 4).T
        return _compress(pa.record_batch(list(planes), names=list("0123")))

    is_long = pc.greater(pc.utf8_length(words), MAX_WORD_LENGTH)
    runs = pa.record_batch(
        {
            "slot": pc.indices_nonzero(is_long).cast(pa.int32()),
            "run": words.filter(is_long),
        }
    )
    segments = (
        LongRunSplitter(model).legs(runs["run"].to_pylist()) if runs.num_rows else []
    )
    words_to_encode = pa.concat_arrays(
        [pc.if_else(is_long, None, words), pa.array(segments, pa.string())]
    )
    return pa.record_batch(
        {
            "rows": [row_batches],
            "slots": [list(map(compress_byte_planes, word_arrays, slots_by_part))],
            "n_words": [len(words_to_encode)],
            "words": to_list_array(words_to_encode, [len(words_to_encode)]),
            "runs": [_compress(runs)],
        }
    )


def _store_bucketed_blocks(blocks_df: DataFrame) -> tuple[DataFrame, int]:
    """Assign block ids and write the blocks bucketed by id, so a join on that key shuffles only the other side."""
    spark = blocks_df.sparkSession
    table = f"turnout_blocks_{uuid.uuid4().hex}"
    n_buckets = min(MAX_BUCKETS, 2 * max(1, blocks_df.rdd.getNumPartitions()))
    writer = blocks_df.withColumn(
        "block", F.monotonically_increasing_id()
    ).write.bucketBy(n_buckets, "block")
    writer.saveAsTable(
        table,
        format="parquet",
        path=create_scratch_dir(spark, "blocks"),
        compression="zstd",
    )
    bucketed_df = spark.table(table)
    # The DataFrame retains the bucketing metadata, so the catalog entry is no longer needed.
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df, n_buckets


def _group_encoded_words_by_block(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Group a task's segmented words into one compressed batch per block. ``WORDS_PER_TASK`` bounds the input size."""
    if segmented := list(batches):
        words = pa.concat_batches(segmented)
        block_ids, slots = words["places"].flatten().flatten()
        ids = words["ids"].take(words["places"].value_parent_indices())
        encoded_words = pa.record_batch({"block": block_ids, "slot": slots, "ids": ids})
        for group in iter_groups(
            [encoded_words.sort_by([("block", "ascending"), ("slot", "ascending")])],
            ["block"],
        ):
            payload = _compress(
                group.select(ENCODED_WORDS_SCHEMA.names).cast(ENCODED_WORDS_SCHEMA)
            )
            yield pa.record_batch({"block": group["block"][:1], "reply": [payload]})


def _unpack_blocks(
    batches: Batches, model: PieceModel, unknown: int | None, decoder: "_Decoder | None"
) -> Iterator[pa.RecordBatch]:
    # Read the whole bucket (only a few blocks) before yielding, as a socket full in both directions can deadlock.
    for batch in list(batches):
        for block in zip(*batch.columns, strict=True):
            row_batches, slot_batches, word_batches, (runs,) = (
                map(_decompress, column.values) for column in block
            )
            ids_by_slot = _ids_by_slot(
                pa.Table.from_batches(word_batches, ENCODED_WORDS_SCHEMA), runs, model
            )
            for rows, byte_planes in zip(row_batches, slot_batches, strict=True):
                slots = np.column_stack(byte_planes.columns).view("<u4").ravel()
                counts = rows["n_words"].to_numpy()
                offsets = np.append(0, np.cumsum(counts))
                for chunk in chunk_slices(counts, BATCH_WORDS):
                    ids = gather_token_ids(
                        ids_by_slot,
                        slots[offsets[chunk.start] : offsets[chunk.stop]],
                        counts[chunk],
                    )
                    ids = (
                        ids if unknown is None else _collapse_unknown_runs(ids, unknown)
                    )
                    encoded = pa.record_batch({"row": rows["row"][chunk], "ids": ids})
                    yield (
                        encoded.append_column("decoded", decoder.decode(ids))
                        if decoder
                        else encoded
                    )
    pa.default_memory_pool().release_unused()


def _ids_by_slot(
    encoded_words: pa.Table, runs: pa.RecordBatch, model: PieceModel
) -> pa.ListArray:
    """Return a block's token ids by slot. Long runs are reassembled from their segments, which use the last slots."""
    sorted_words = encoded_words.sort_by("slot")
    if runs.num_rows:
        splitter = LongRunSplitter(model)
        texts = runs["run"].to_pylist()
        segments = splitter.legs(texts)
        id_map = dict(
            zip(
                segments, sorted_words["ids"][-len(segments) :].to_pylist(), strict=True
            )
        )
        joined = pa.table(
            [runs["slot"], [splitter.join(text, id_map) for text in texts]],
            schema=ENCODED_WORDS_SCHEMA,
        )
        sorted_words = pa.concat_tables([sorted_words, joined]).sort_by("slot")
    return sorted_words["ids"].combine_chunks()


def _collapse_unknown_runs(ids: pa.ListArray, unknown: int) -> pa.ListArray:
    """Collapse consecutive unknown-token ids within each row into a single id."""
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    keep_mask = np.append((values != unknown) | (np.roll(values, 1) != unknown), True)
    keep_mask[offsets] = True
    return to_list_array(
        values[keep_mask[:-1]], span_sums(keep_mask, offsets[:-1], offsets[1:])
    )


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_py()).read_next_batch()


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode arrays of token ids to text, matching the SentencePiece library's output.

    Control ids produce no text, and invalid UTF-8 bytes become U+FFFD. An empty array decodes to an empty string.
    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    decoder = _Decoder(model)

    @F.arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        chunks = chunk_slices(
            batch.value_lengths().fill_null(0).to_numpy(), BATCH_WORDS
        )
        return pa.concat_arrays([decoder.decode(batch[chunk]) for chunk in chunks])

    return decode_batch(ids)


class _Decoder:
    """Decodes batches with a lookup table, falling back to the library for id sequences encoding would not produce."""

    def __init__(self, model: PieceModel) -> None:
        self.model, processor = model, model.processor()
        pieces = processor.id_to_piece(list(range(len(processor))))
        normal_pieces = model.pieces()
        first_byte = model.first_byte_id()
        token_bytes = [
            piece.replace(SPACE_MARK, " ").encode() if piece in normal_pieces else None
            for piece in pieces
        ]
        if first_byte is not None:
            token_bytes[first_byte : first_byte + 256] = [
                None if byte == 32 else bytes([byte]) for byte in range(256)
            ]
        self.spellings = pa.array(token_bytes, pa.binary())
        self.prefixed = processor.normalize("a").startswith(SPACE_MARK)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        try:
            pieces = to_list_array(
                self.spellings.take(ids.flatten()), ids.value_lengths().to_numpy()
            )
            texts = pc.binary_join(pieces, b"").cast(pa.string())
        except (pa.ArrowIndexError, pa.ArrowInvalid):
            return self._one_by_one(ids)
        needs_fallback = pc.starts_with(texts, "  ").fill_null(True)
        if self.prefixed:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.utf8_replace_slice(texts, 0, 1, ""),
                texts,
            )
        if needs_fallback.true_count:
            return pc.replace_with_mask(
                texts, needs_fallback, self._one_by_one(ids.filter(needs_fallback))
            )
        return texts

    def _one_by_one(self, ids: pa.ListArray) -> pa.StringArray:
        processor = self.model.processor()
        vocab_size = len(self.spellings)

        def is_valid(row: list[int | None] | None) -> bool:
            return row is not None and all(
                token_id is not None and 0 <= token_id < vocab_size for token_id in row
            )

        texts = [
            (processor.decode(row) or "") if is_valid(row) else None
            for row in ids.to_pylist()
        ]
        return pa.array(texts, pa.string())
