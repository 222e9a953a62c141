"""Extract the pieces, piece costs and word boundaries that the lattice needs from a SentencePiece model."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from turnout.errors import SettingsError
from turnout.llm.words import Boundaries

SPACE_MARK = "▁"
MAX_PIECES = 1_000_000

# Field numbers and enum values in the model file's protobuf message.
TRAINER_SPEC, MODEL_TYPE, WHITESPACE_AS_SUFFIX, USER_SYMBOLS = 2, 3, 24, 31
UNIGRAM, BPE = 1, 2
# Appending these fields to a model stops its normaliser from adding a leading space or removing whitespace.
PRESERVE_WHITESPACE_SPEC = bytes.fromhex("1a0418002000")


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE SentencePiece model. It is serialized with the job, so executors need no access to its file."""

    serialized: bytes
    is_bpe: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        serialized = Path(path).read_bytes()
        trainer_spec = dict(
            _iter_protobuf_fields(
                dict(_iter_protobuf_fields(serialized)).get(TRAINER_SPEC, b"")
            )
        )
        model_type = trainer_spec.get(MODEL_TYPE, UNIGRAM)
        if (
            model_type not in (UNIGRAM, BPE)
            or trainer_spec.get(USER_SYMBOLS)
            or trainer_spec.get(WHITESPACE_AS_SUFFIX)
        ):
            raise SettingsError(
                f"{path}: need a unigram or BPE model without user symbols or trailing space marks"
            )
        model = cls(serialized, model_type == BPE)
        if len(model.processor()) > MAX_PIECES:
            raise SettingsError(
                f"{path}: over {MAX_PIECES} pieces are too many to send to every executor"
            )
        return model

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    def word_processor(self) -> SentencePieceProcessor:
        """Return a processor for substrings of already normalised text."""
        return SentencePieceProcessor(
            model_proto=self.serialized + PRESERVE_WHITESPACE_SPEC
        )

    def pieces(self) -> dict[str, tuple[int, float]]:
        """Return the id and score of each piece, excluding control, unknown, unused and byte pieces."""
        processor = self.processor()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        return {
            processor.id_to_piece(piece_id): (piece_id, processor.get_score(piece_id))
            for piece_id in normal_ids
        }

    def piece_table(self) -> pa.Table:
        """Return a table of ``piece``, ``id`` and a ``cost`` array: the BPE merges or the negated fixed-point score."""
        pieces = self.pieces()
        ids, scores = zip(*pieces.values(), strict=True)
        if self.is_bpe:
            ranks = dict(
                zip(
                    pieces,
                    np.unique(np.negative(scores), return_inverse=True)[1].tolist(),
                    strict=True,
                )
            )
            costs = [_compute_merges(piece, ranks) for piece in pieces]
        else:
            costs = [[round(-score * 2**24)] for score in scores]
        schema = pa.schema(
            {"piece": pa.string(), "id": pa.int32(), "cost": pa.list_(pa.int64())}
        )
        return pa.table([list(pieces), list(ids), costs], schema=schema).drop_null()

    def first_byte_id(self) -> int | None:
        """Return the id of the piece for byte 0, or None if the model has no byte fallback."""
        processor = self.processor()
        piece_id = processor.piece_to_id("<0x00>")
        return piece_id if processor.is_byte(piece_id) else None


def piece_boundaries(pieces: list[str]) -> Boundaries:
    """Build a function that marks a word boundary between two characters that are not adjacent in any piece."""
    bigrams = np.array(
        [
            (ord(left), ord(right))
            for piece in pieces
            for left, right in pairwise(piece)
        ],
        np.int64,
    )
    alphabet, char_indices = np.unique(bigrams, return_inverse=True)
    code_point_to_index = np.full(alphabet.max(initial=0) + 2, len(alphabet), np.int32)
    code_point_to_index[alphabet] = np.arange(len(alphabet))
    width = len(alphabet) + 1
    is_boundary = np.ones(width * width, bool)
    is_boundary[char_indices.reshape(-1, 2) @ [width, 1]] = False

    def find_boundaries(code_points: np.ndarray) -> np.ndarray:
        indices = code_point_to_index.take(code_points, mode="clip")
        return is_boundary.take(indices[:-1] * width + indices[1:])

    return find_boundaries


def _compute_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece, each as ``rank * 2**32 + position``, or None if it is unreachable."""
    symbols, merges = list(piece), []
    while len(symbols) > 1:
        candidates = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(symbols))
            if a + b in ranks
        ]
        if not candidates:
            return None
        rank, index = min(candidates)
        if merges and rank < merges[-1] >> 32:
            raise SettingsError(
                f"piece {piece!r} outranks a piece that it is built from, so no best path gives it"
            )
        merges.append(rank << 32 | [0, *accumulate(map(len, symbols))][index])
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return merges


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each top-level field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
