"""Length-delimited binary records with an offset index.

A store is a folder with ``records/part-NNNNNN.records`` and ``index/``. Each record uses TFRecord framing::

    length: uint64 | masked CRC-32C of the length: uint32 | payload | masked CRC-32C of the payload: uint32

All numbers are little-endian. The index is a Parquet table with each record's ``key``, ``shard``, byte ``offset``,
payload ``length``, and ``preceding``, the total payload bytes before it in its shard. A trainer can therefore stream
the files sequentially or use the index for random access.

Tasks open the files with Arrow's filesystem clients; see ``turnout.llm.task_files``.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.errors import SettingsError, TurnoutError
from turnout.files import list_names
from turnout.llm.checksums import masked_crc32c
from turnout.llm.task_files import open_folder, resolve_task_uri
from turnout.llm.text import chunk_slices
from turnout.scale.batches import Batches
from turnout.scale.joins import lookup_join
from turnout.scale.ranking import running_total

LENGTH_BYTES = 8
HEADER_BYTES = 12
FOOTER_BYTES = 4
FRAME_OVERHEAD_BYTES = HEADER_BYTES + FOOTER_BYTES
TRANSFER_BYTES = 2 << 20
INDEX_SCHEMA = "key long, shard int, offset long, length long, preceding long"


class CorruptRecordError(TurnoutError):
    """Raised when a record fails length or checksum validation."""


@dataclass(frozen=True)
class RecordStore:
    """Reader and writer for the sharded records and index in ``folder``."""

    spark: SparkSession
    folder: str

    def write(self, df: DataFrame) -> None:
        """Write ``key`` and ``payload`` rows to a new or empty folder, one shard per partition, preserving row order.

        The key is a long. Null payloads are written as empty payloads.

        Each task writes a hidden temporary file and renames it on completion, and the index is committed last, so
        executor loss or a task retry cannot leave partial or duplicate shards.
        """
        if list_names(self.spark, self.folder):
            raise SettingsError(f"{self.folder} is not empty")
        folder = resolve_task_uri(self.spark, f"{self.folder}/records")
        index_df = df.select("key", "payload").mapInArrow(
            partial(_write_shard, folder=folder), INDEX_SCHEMA
        )
        index_df.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Return the index with ``preceding`` replaced by ``start``, the payload byte offset across all shards."""
        index_df = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")
        shard_totals = running_total(
            index_df.groupBy("shard").agg(F.sum("length").alias("size")),
            "size",
            ["shard"],
        )
        shard_offsets = shard_totals.selectExpr("shard", "running_total - size AS base")
        joined_df = lookup_join(index_df, shard_offsets, ["shard"], "inner", ["offset"])
        return joined_df.selectExpr(
            "key", "shard", "offset", "length", "base + preceding AS start"
        )

    def read(
        self, shuffle_seed: int | None = None, convert: Callable[[bytes], bytes] = bytes
    ) -> DataFrame:
        """Read every record's index entry and ``payload``, in shard order or shuffled deterministically by the seed."""
        n_partitions = max(1, len(list_names(self.spark, f"{self.folder}/records")))
        sort_keys = ["shard", "offset"]
        if shuffle_seed is not None:
            sort_keys.insert(0, F.xxhash64(F.lit(shuffle_seed), "key", "start"))
        return self.fetch(
            self.index()
            .repartitionByRange(n_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys),
            convert,
        )

    def fetch(
        self, entries: DataFrame, convert: Callable[[bytes], bytes] = bytes
    ) -> DataFrame:
        """Add ``payload`` to the given index rows, preserving their order. A corrupt record fails the job.

        ``convert`` is applied to each payload inside the read task, which avoids a second Python worker per core.
        """
        entries = entries.drop("payload")
        folder = resolve_task_uri(self.spark, f"{self.folder}/records")
        schema = entries.withColumn("payload", F.lit(None).cast("binary")).schema
        return entries.mapInArrow(
            partial(_fetch_records, folder=folder, convert=convert), schema
        )


def frame_payloads(payloads: Sequence[bytes]) -> list[bytes]:
    """Frame each payload with its length prefix and checksums."""
    lengths = [len(payload).to_bytes(LENGTH_BYTES, "little") for payload in payloads]
    parts = zip(
        lengths,
        masked_crc32c(lengths, HEADER_BYTES),
        payloads,
        masked_crc32c(payloads),
        strict=True,
    )
    return list(map(b"".join, parts))


def _shard_name(shard: int) -> str:
    return f"part-{shard:06d}.records"


def _write_shard(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_system, path = open_folder(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    payload_bytes = 0
    with file_system.open_output_stream(temp_path, compression=None) as file:
        for batch in chain([first_batch], batches):
            payloads = batch["payload"].fill_null(b"")
            lengths = pc.binary_length(payloads).to_numpy().astype(np.int64)
            payload_offsets = np.cumsum(lengths) - lengths
            entries = {
                "key": batch["key"].cast(pa.int64()),
                "shard": np.full(len(lengths), shard, np.int32),
                "offset": file.tell()
                + payload_offsets
                + FRAME_OVERHEAD_BYTES * np.arange(len(lengths)),
                "length": lengths,
                "preceding": payload_bytes + payload_offsets,
            }
            for row_slice in chunk_slices(
                lengths + FRAME_OVERHEAD_BYTES, TRANSFER_BYTES
            ):
                file.write(b"".join(frame_payloads(payloads[row_slice].to_pylist())))
            payload_bytes += int(lengths.sum())
            yield pa.record_batch(entries)
    file_system.move(temp_path, f"{path}/{_shard_name(shard)}")


def _fetch_records(
    batches: Batches, folder: str, convert: Callable[[bytes], bytes]
) -> Iterator[pa.RecordBatch]:
    file_system, path = open_folder(folder)
    for batch in batches:
        for row_slice in chunk_slices(
            batch["length"].to_numpy() + FRAME_OVERHEAD_BYTES, TRANSFER_BYTES
        ):
            entries = batch[row_slice]
            shards, offsets, lengths = (
                entries[name].to_numpy() for name in ("shard", "offset", "length")
            )
            records = np.empty(len(shards), object)
            for shard in np.unique(shards):
                in_shard = shards == shard
                with file_system.open_input_file(
                    f"{path}/{_shard_name(shard)}"
                ) as file:
                    records[in_shard] = list(
                        _read_ranges(
                            file,
                            offsets[in_shard],
                            offsets[in_shard]
                            + lengths[in_shard]
                            + FRAME_OVERHEAD_BYTES,
                        )
                    )
            payloads = [record[HEADER_BYTES:-FOOTER_BYTES] for record in records]
            for actual, expected, shard, offset in zip(
                records, frame_payloads(payloads), shards, offsets, strict=True
            ):
                if actual != expected:
                    raise CorruptRecordError(
                        f"damaged record at byte {offset} of {_shard_name(shard)}"
                    )
            yield entries.append_column(
                "payload", pa.array(map(convert, payloads), pa.binary())
            )


def _read_ranges(
    file: pa.NativeFile, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing contiguous ranges into a single read."""
    for run_start, run_end in pairwise(
        [0, *np.flatnonzero(starts[1:] != ends[:-1]) + 1, len(starts)]
    ):
        base_offset = starts[run_start]
        data = file.read_at(ends[run_end - 1] - base_offset, base_offset)
        yield from (
            data[starts[i] - base_offset : ends[i] - base_offset]
            for i in range(run_start, run_end)
        )
