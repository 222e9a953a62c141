"""Encode the same bytes with two tokenizers: A, a byte-level vocabulary, and B, a SentencePiece model."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.errors import SettingsError
from turnout.llm.encoders import MARKS, WHITE_SPACE, Encoder, HuggingFaceBackend
from turnout.llm.piece_model import SPACE_MARK, PieceModel
from turnout.llm.text import CHUNK_BYTES, to_list_array, chunk_slices

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class TokenizerPair:
    """The ``tokenizers`` definition for A and the SentencePiece model for B, shipped to executors with the job."""

    definition: str
    model: PieceModel

    @classmethod
    def load(cls, byte_level_path: str, piece_model_path: str) -> "TokenizerPair":
        model = PieceModel.load(piece_model_path)
        if model.processor().normalize(" a  b ") != "  a  b ".replace(" ", SPACE_MARK):
            raise SettingsError(
                f"{piece_model_path}: need a model that adds a leading space and keeps all others"
            )
        return cls(Path(byte_level_path).read_text(encoding="utf-8"), model)


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's output for a batch of text parts: token ``ids``, byte ``lengths`` and token counts per part."""

    ids: np.ndarray
    lengths: np.ndarray
    per_part: np.ndarray


class PieceLibrary:
    """A SentencePiece encoder backend that leaves spaces unchanged."""

    def __init__(self, model: PieceModel) -> None:
        self.processor = model.word_processor()
        self.splices = model.is_bpe
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        token_bytes = [piece.replace(SPACE_MARK, " ").encode() for piece in pieces]
        if (first_byte := model.first_byte_id()) is not None:
            token_bytes[first_byte : first_byte + 256] = [
                bytes([byte]) for byte in range(256)
            ]
        self.spellings = pa.array(token_bytes, pa.binary())
        embedded_separators = (
            re.findall(rb"(?<=\S)\s|(?<=[A-Za-z])[^A-Za-z]", piece)
            for piece in token_bytes
        )
        self.separators = bytes(
            set(WHITE_SPACE + MARKS) - set(b"".join(chain(*embedded_separators)))
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def locate(self, text: str) -> tuple[list[int], Callable[[int], int | None]]:
        ids = self.processor.encode(text)
        data = text.replace(SPACE_MARK, " ").encode()
        starts = np.cumsum(
            [
                0,
                *pc.binary_length(
                    self.spellings.take(pa.array(ids, pa.int32()))
                ).to_pylist(),
            ]
        )

        def get_char_offset(token_index: int) -> int | None:
            is_char_boundary = (
                starts[token_index] < len(data)
                and data[starts[token_index]] & 0xC0 != 0x80
            )
            return (
                len(data[: starts[token_index]].decode()) if is_char_boundary else None
            )

        return ids, get_char_offset


class PairEncoder:
    """Encodes space-prefixed texts with both tokenizers. ``spellings`` maps each tokenizer's ids to their bytes."""

    def __init__(self, pair: TokenizerPair) -> None:
        a = HuggingFaceBackend(pair.definition, plain=True)
        b = PieceLibrary(pair.model)
        self.encoder = Encoder({"a": a, "b": b})
        self.spellings = {
            "a": _byte_level_token_bytes(a.tokenizer.get_vocab()),
            "b": b.spellings,
        }
        self.lengths = {
            side: pc.binary_length(token_bytes).to_numpy()
            for side, token_bytes in self.spellings.items()
        }

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, Tokens, Tokens]]:
        """Yield the source text indices and the tokens from A and B for each batch of text parts, in order.

        Skips empty texts and texts whose bytes do not round-trip through both tokenizers.
        """
        nonempty = np.flatnonzero(pc.binary_length(texts))
        prefixed = pc.binary_join_element_wise(
            "", texts.take(nonempty).cast(pa.string()), " "
        )
        encoded = list(self.encoder.encode(prefixed))
        is_valid = np.ones(len(nonempty), bool)
        for text_idx, parts, ids in encoded:
            for side, token_bytes in self.spellings.items():
                tokens = to_list_array(
                    token_bytes.take(ids[side].flatten()), ids[side].value_lengths()
                )
                is_valid[
                    text_idx[
                        np.asarray(
                            pc.not_equal(
                                pc.binary_join(tokens, b""), parts.cast(pa.binary())
                            )
                        )
                    ]
                ] = False
        for text_idx, parts, ids in encoded:
            valid = np.flatnonzero(is_valid[text_idx])
            for rows in chunk_slices(
                pc.binary_length(parts).to_numpy()[valid], CHUNK_BYTES
            ):
                yield nonempty[text_idx[valid[rows]]], *(
                    self._tokens(side, ids[side].take(valid[rows])) for side in "ab"
                )

    def _tokens(self, side: str, id_lists: pa.ListArray) -> Tokens:
        ids = id_lists.flatten().to_numpy()
        return Tokens(
            ids, self.lengths[side].take(ids), id_lists.value_lengths().to_numpy()
        )


def _byte_level_token_bytes(vocabulary: dict[str, int]) -> pa.BinaryArray:
    non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    code_point_to_byte = dict(enumerate(non_printable, 0x100))
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(code_point_to_byte).encode(
            "latin-1", "replace"
        )
    return pa.array(token_bytes, pa.binary())
