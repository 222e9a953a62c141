"""Encode a corpus with a ``tokenizers`` vocabulary and store the ids as binary records, one per document."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnout.errors import SettingsError
from turnout.llm.encoders import Encoder, HuggingFaceBackend, cache_per_worker
from turnout.llm.records import RecordStore
from turnout.llm.text import sanitise_text
from turnout.scale.batches import Batches
from turnout.scale.workspace import MAX_TASKS

MIN_KEY = -(2**63)
RECORD_COLUMNS = "shard int, key long, tie long, payload binary"


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition and its end-of-document token id, shipped to executors with the job."""

    definition: str
    end_id: int
    id_type: np.dtype

    @classmethod
    def load(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer definition. Ids are stored as little-endian uint16 if they all fit, otherwise as uint32."""
        if not 0 <= end_id < 1 << 31:
            raise SettingsError(f"{end_id} cannot be a token id")
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, np.dtype("<u2" if max_id < 1 << 16 else "<u4"))

    def encoder(self) -> Encoder:
        return Encoder({"ids": HuggingFaceBackend(self.definition)})


def write_token_records(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, shards: int | None = None
) -> RecordStore:
    """Write each document's token ids, followed by ``end_id``, as one record keyed by ``doc_id``, in ascending order.

    Records are range-partitioned into ``shards`` (by default, one per input split). The bounds are computed from the
    keys alone, so texts are read once and encoded map-side, and only their ids are shuffled.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Duplicate rows produce duplicate
    records. Rows with the same key are ordered by text hash, and null keys sort first. Other columns are ignored
    regardless of name. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    rows_df = docs.select(
        F.col("doc_id").cast("long").alias("key"), sanitise_text("text").alias("text")
    )
    shards = min(MAX_TASKS, max(1, shards or rows_df.rdd.getNumPartitions()))
    serialise = partial(
        _serialise,
        encoder=cache_per_worker(spark, vocabulary.encoder),
        end_id=vocabulary.id_type.type(vocabulary.end_id),
        bounds=_key_bounds(rows_df, shards),
    )
    records_df = rows_df.withColumn("tie", F.xxhash64("text")).mapInArrow(
        serialise, RECORD_COLUMNS
    )
    store = RecordStore(spark, folder)
    store.write(
        records_df.repartitionById(shards, "shard").sortWithinPartitions("key", "tie")
    )
    return store


def as_32_bits(payload: bytes, id_type: np.dtype) -> bytes:
    """Convert a record's token ids from their stored ``id_type`` to little-endian uint32."""
    return np.frombuffer(payload, id_type).astype("<u4").tobytes()


def _key_bounds(rows_df: DataFrame, shards: int) -> np.ndarray:
    """Return the lower key bound of each shard after the first. A skewed key that fills several shards is repeated."""
    quantiles = [shard / shards for shard in range(1, shards)]
    keys_df = rows_df.select(
        F.coalesce("key", F.lit(MIN_KEY)).cast("double").alias("key")
    )
    return np.array(
        keys_df.approxQuantile("key", quantiles, 0.1 / shards) if quantiles else [],
        np.float64,
    )


def _serialise(
    batches: Batches,
    encoder: Callable[[], Encoder],
    end_id: np.unsignedinteger,
    bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].fill_null(MIN_KEY).to_numpy().astype(np.float64)
        text_hashes = batch["tie"].to_numpy()
        first_shard = np.searchsorted(bounds, keys, "left")
        last_shard = np.searchsorted(bounds, keys, "right")
        shards = (
            first_shard
            + (((text_hashes >> 32) + 2**31) * (last_shard - first_shard + 1) >> 32)
        ).astype(np.int32)
        payloads = pack_ids(batch["text"], encoder(), end_id)
        yield pa.record_batch(
            {
                "shard": shards,
                "key": batch["key"],
                "tie": text_hashes,
                "payload": payloads,
            }
        )


def pack_ids(
    texts: pa.Array, encoder: Encoder, end_id: np.unsignedinteger
) -> pa.BinaryArray:
    """Encode each text, append ``end_id``, and serialise the ids to bytes using the dtype of ``end_id``."""
    id_chunks = []
    counts = np.zeros(len(texts), np.int64)
    for text_indices, _, encoded in encoder.encode(texts):
        id_chunks.append(encoded["ids"].flatten().to_numpy().astype(end_id.dtype))
        np.add.at(counts, text_indices, encoded["ids"].value_lengths().to_numpy())
    token_ids = np.insert(np.concatenate(id_chunks), np.cumsum(counts), end_id)
    offsets = (np.append(0, np.cumsum(counts + 1)) * token_ids.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    )
