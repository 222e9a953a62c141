"""Tests that token IDs round-trip through record files and that file corruption is detected."""

import struct
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, prose
from turnout.errors import SettingsError
from turnout.llm.checksums import crc32c
from turnout.llm.encoders import PROBE_TEXT
from turnout.llm.queries import tokenizer_path
from turnout.llm.records import RecordStore
from turnout.llm.task_files import to_arrow_uri
from turnout.llm.token_ids import Vocabulary, write_token_records


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def read_payloads_sequentially(folder) -> list[bytes]:
    """Read the record files sequentially without the index, as a training job would."""

    def masked_crc(message: bytes) -> bytes:
        checksum = bitwise_crc32c(message)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
        )

    payloads = []
    for path in sorted((folder / "records").iterdir()):
        with path.open("rb") as file:
            while length_prefix := file.read(8):
                assert file.read(4) == masked_crc(length_prefix)
                payloads.append(file.read(int.from_bytes(length_prefix, "little")))
                assert file.read(4) == masked_crc(payloads[-1])
    return payloads


@settings(deadline=None, max_examples=30)
@given(st.lists(st.binary(max_size=600), min_size=1, max_size=4))
def test_crc32c_matches_bitwise_reference(messages):
    assert crc32c([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(bitwise_crc32c, messages),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_records_match_tokenizer_output_in_doc_id_order(
    spark, tmp_path, scattered, monkeypatch, name
):
    monkeypatch.setattr("turnout.llm.encoders.CACHE_BYTES", 50_000)
    tokenizer_edge_cases = [
        PROBE_TEXT,
        "ACME LTD. ŞTİ. kuruldu",
        "a <|endoftext|>, b.'s é. x  ́y ΟΔΟΣ. \x1c z",
        prose(0, 50_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        *(prose(seed, 40, lang) for seed in range(50) for lang in SYLLABLES),
    ]
    docs = documents(spark, texts[::-1], doc_id=range(len(texts))[::-1])
    store = write_token_records(
        docs,
        Vocabulary.load(tokenizer_path(name), end_id=1),
        str(tmp_path / "with space"),
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u2"
        ).tobytes()
        for text in texts
    ]
    assert read_payloads_sequentially(tmp_path / "with space") == expected
    shuffled = store.read(shuffle_seed=7).collect()
    assert len({row.shard for row in shuffled}) > 1 and shuffled != sorted(shuffled)
    assert [row.payload for row in sorted(shuffled)] == expected
    assert [row.start for row in sorted(shuffled)] == np.cumsum(
        [0, *map(len, expected)]
    )[:-1].tolist()


def test_skewed_key_is_split_across_shards_in_deterministic_order(spark, tmp_path):
    vocabulary = Vocabulary.load(tokenizer_path("word_bpe_49k.json"), end_id=1)
    docs = documents(
        spark, [prose(seed, 5) for seed in range(300)], doc_id=[*range(60), *[30] * 240]
    )
    single_shard_store, multi_shard_store = (
        write_token_records(docs, vocabulary, str(tmp_path / str(n)), shards=n)
        for n in (1, 6)
    )
    assert (
        max(Counter(row.shard for row in multi_shard_store.index().collect()).values())
        < 100
    )
    assert {row.shard for row in single_shard_store.index().collect()} == {0}
    assert read_payloads_sequentially(tmp_path / "1") == read_payloads_sequentially(
        tmp_path / "6"
    )


def test_object_store_uris_map_to_native_arrow_schemes():
    assert to_arrow_uri("s3a://bucket/a%20b") == "s3://bucket/a%20b"
    assert (
        to_arrow_uri("wasbs://box@account.blob.core.windows.net/a")
        == "abfss://box@account.blob.core.windows.net/a"
    )
    with pytest.raises(SettingsError, match="cannot open ftp"):
        to_arrow_uri("ftp://host/folder")


def test_supports_cross_word_tokens_and_32_bit_ids(spark, tmp_path):
    Tokenizer(BPE({"a": 0, " ": 2, "a ": 70_000}, [("a", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    vocabulary = Vocabulary.load(str(tmp_path / "spanning.json"), end_id=1)
    write_token_records(documents(spark, ["a a"]), vocabulary, str(tmp_path / "store"))
    assert read_payloads_sequentially(tmp_path / "store") == [
        struct.pack("<3I", 70_000, 0, 1)
    ]


def test_handles_duplicate_rows_null_keys_and_empty_input(spark, tmp_path):
    vocabulary = Vocabulary.load(tokenizer_path("word_bpe_49k.json"), end_id=1)
    store = write_token_records(
        documents(spark, ["a", "a", None], doc_id=[4, 4, None]),
        vocabulary,
        str(tmp_path / "a"),
    )
    assert [(row.key, row.start, row.length) for row in store.read().collect()] == [
        (None, 0, 2),
        (4, 2, 4),
        (4, 6, 4),
    ]
    assert (
        write_token_records(documents(spark, []), vocabulary, str(tmp_path / "b"))
        .read()
        .collect()
        == []
    )
    with pytest.raises(SettingsError, match="not empty"):
        store.write(store.read())


@pytest.mark.parametrize(
    "damage", [lambda data: data[:14] + b"X" + data[15:], lambda data: data[:-3]]
)
def test_fetch_raises_on_corrupt_record(spark, tmp_path, damage):
    store = RecordStore(spark, str(tmp_path))
    store.write(spark.sql("SELECT 1 AS key, binary('some bytes') AS payload"))
    # Deliberately corrupt the shard file.
    (shard_path,) = (tmp_path / "records").iterdir()
    shard_path.write_bytes(damage(shard_path.read_bytes()))
    with pytest.raises(PythonException, match="damaged record at byte 0"):
        store.fetch(spark.read.parquet(f"{tmp_path}/index")).collect()
