"""Tests that lattice-based encoding and decoding match the SentencePiece library."""

import random
import struct
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, prose, values
from turnout.errors import SettingsError
from turnout.llm.lattice import MAX_WORD_LENGTH
from turnout.llm.long_runs import LongRunSplitter
from turnout.llm.piece_model import PieceModel
from turnout.llm.sentence_pieces import decode_pieces, encode_pieces


def write_model_file(folder, scores: dict[str, float], model_type: int) -> str:
    """Write a SentencePiece model with the given pieces, no byte fallback and no normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    serialised_pieces = b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
    )
    (folder / "small.model").write_bytes(
        serialised_pieces
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )
    return str(folder / "small.model")


def test_bpe_ids_match_sentencepiece(spark, piece_model, scattered, monkeypatch):
    monkeypatch.setattr("turnout.llm.sentence_pieces.BLOCK_BYTES", 20_000)
    monkeypatch.setattr("turnout.llm.sentence_pieces.LANE_SHIFT", 33)
    rng = random.Random(1)
    pieces = list(piece_model.pieces())
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 200, lang) for seed in range(5) for lang in SYLLABLES),
        *(
            "".join(rng.choices(pieces[:6_000], k=60)).replace(
                "▁", rng.choice(["", " "])
            )
            for _ in range(150)
        ),
        *("".join(rng.choices(pieces, k=60)) for _ in range(50)),
        *(
            f"a{filler * length}b"
            for filler in (" ", "-", "a", "ab")
            for length in range(1, 135, 2)
        ),
        *(
            "".join(rng.choices(letters, k=1_500))
            for letters in ("acgt", "-=", " ", "eatinrs")
        ),
        "<s> <unk> <0x41>",
        prose(0, 60_000),
    ]
    processor = piece_model.processor()
    encoded_df = encode_pieces(documents(spark, texts), piece_model, decoded="row")
    rows = sorted(
        encoded_df.select(
            "doc_id", "ids", "row", decode_pieces("ids", piece_model).alias("back")
        ).collect()
    )
    assert [row.ids for row in rows] == [processor.encode(text or "") for text in texts]
    assert [row.back for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row.row for row in rows] == [row.back for row in rows]


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(2)
    pieces = {
        "▁",
        *"abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=n))
            for n in [1, 2, 3, 4] * 12
        ),
    }
    model = PieceModel.load(
        write_model_file(
            tmp_path, {piece: -rng.randint(64, 512) / 64 for piece in sorted(pieces)}, 1
        )
    )
    texts = [
        "".join(rng.choices("aabbcc xy", k=rng.randint(0, 50))) for _ in range(200)
    ]
    texts += [
        "".join(rng.choices(letters, k=700)) for letters in ("a", "ab", "abc", "abc")
    ]
    assert values(
        encode_pieces(documents(spark, texts), model), "ids"
    ) == model.processor().encode(texts)


@pytest.mark.parametrize("letters", ["a", "-", "▁", "ab", "-=*", "acgt", "eatinrs"])
def test_long_run_segments_are_bounded_and_merge_to_unsplit_ids(piece_model, letters):
    splitter = LongRunSplitter(piece_model)
    encode = piece_model.word_processor().encode
    rng = random.Random(4)
    for run in (
        "".join(rng.choices(letters, k=size)) for size in (*range(129, 200), 30_000)
    ):
        segments = splitter.legs([run])
        assert (
            max(map(len, segments)) <= MAX_WORD_LENGTH
            and sum(map(len, segments)) < 16 * len(run) + 2_000
        )
        assert splitter.join(
            run, dict(zip(segments, encode(segments), strict=True))
        ) == encode(run)


def test_encoding_preserves_rows_and_other_columns(spark, tmp_path):
    model = PieceModel.load(write_model_file(tmp_path, {"▁": -1.0, "a": -1.0}, 1))
    docs = documents(
        spark,
        ["a", "a", None, ""],
        doc_id=[1, 1, None, 2],
        source=[None] * 4,
        ids=["old"] * 4,
    )
    encoded_df = encode_pieces(docs, model)
    assert encoded_df.columns == [*docs.drop("text", "ids").columns, "ids"]
    assert Counter(row[:-1] for row in encoded_df.collect()) == Counter(
        map(tuple, docs.drop("text", "ids").collect())
    )
    assert values(encode_pieces(documents(spark, [None, ""]), model), "ids") == [[], []]
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_decoding_handles_non_canonical_and_invalid_ids(spark, piece_model):
    rng = random.Random(3)
    processor = piece_model.processor()
    valid_sequences = [
        [],
        [1, 415, 2],
        [0, 415],
        [35, 415],
        [28705, 28705, 415],
        [229, 133],
        *([n] for n in range(3, 131)),
    ]
    valid_sequences += [rng.choices(range(400), k=8) for _ in range(100)]
    sequences = [*valid_sequences, None, [None], [-1], [32_000]]
    ids_df = spark.createDataFrame(
        list(enumerate(sequences)), "doc_id long, ids array<int>"
    )
    assert (
        values(ids_df, decode_pieces("ids", piece_model))
        == [processor.decode(ids) or "" for ids in valid_sequences] + [None] * 4
    )


def test_rejects_models_unsupported_by_lattice(tmp_path):
    with pytest.raises(SettingsError):
        PieceModel.load(write_model_file(tmp_path, {"a": -1.0}, 3))
    with pytest.raises(SettingsError, match="outranks"):
        PieceModel.load(
            write_model_file(
                tmp_path, {"abc": -1, "ab": -2, "a": -3, "b": -4, "c": -5}, 2
            )
        ).piece_table()
