"""Test that chunking, caching and window merging give the same ids as the reference tokenizer on the full text."""

import random
import string
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_FRAGMENTS, prose
from turnout.llm import encoders
from turnout.llm.encoders import Encoder
from turnout.llm.queries import tokenizer_path
from turnout.llm.token_ids import Vocabulary, pack_ids

parametrize_vocabularies = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)


@cache
def both(name: str) -> tuple[Encoder, Tokenizer]:
    return Vocabulary.load(tokenizer_path(name), 1).encoder(), Tokenizer.from_file(
        tokenizer_path(name)
    )


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    encoder, tokenizer = both(name)
    packed = pack_ids(pa.array(texts), encoder, np.uint16(1)).to_pylist()
    for text, payload in zip(texts, packed, strict=True):
        assert np.array_equal(
            np.frombuffer(payload, "<u2"),
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1],
        )


@parametrize_vocabularies
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@parametrize_vocabularies
def test_latin_characters_before_punctuation_match_reference_tokenizer(name):
    characters = list(map(chr, range(0x20, 0x250)))
    assert_matches_reference_tokenizer(
        name,
        [
            "".join(f" a{c}{punct}s{c}" for c in characters)
            for punct in string.punctuation
        ],
    )


@parametrize_vocabularies
def test_windowed_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(encoders, "WINDOW_CHARACTERS", 300)
    monkeypatch.setattr("turnout.llm.text.CHUNK_BYTES", 2_000)
    rng = random.Random(0)
    non_whitespace = [
        fragment for fragment in EDGE_CASE_FRAGMENTS if not fragment.isspace()
    ]
    periodic = [
        unit * 3_000
        for unit in (
            "a",
            "-",
            "ab",
            "東京",
            "🙂",
            "İ.",
            "!'s",
            "0",
            "\u0301\u0323",
            " ",
            "\n ",
        )
    ]
    mixed = [
        "".join(rng.choices(rng.sample(non_whitespace, 4), k=2_000)) for _ in range(60)
    ]
    assert_matches_reference_tokenizer(
        name, [*periodic, *mixed, prose(0, 3_000).replace(" ", ""), prose(1, 3_000)]
    )


def test_tokenizer_input_length_is_bounded_for_text_without_spaces(monkeypatch):
    (encoder, tokenizer), input_lengths = both("word_bpe_49k.json"), []
    backend = encoder.libraries["ids"]
    unit = "".join(prose(0, 2_000).split()).replace(".", "。")
    original_locate = backend.locate
    repeats = 5_000_000 // len(unit) + 1
    monkeypatch.setattr(backend, "encode", None)
    monkeypatch.setattr(
        backend,
        "locate",
        lambda text: input_lengths.append(len(text)) or original_locate(text),
    )
    (payload,) = pack_ids(pa.array([unit * repeats]), encoder, np.uint16(1)).to_pylist()
    assert (
        payload == np.array([*tokenizer.encode(unit).ids * repeats, 1], "<u2").tobytes()
    )
    assert max(input_lengths) <= 2 * encoders.WINDOW_CHARACTERS


def test_word_cache_respects_byte_limit_and_retains_recurring_words(monkeypatch):
    monkeypatch.setattr(encoders, "CACHE_BYTES", 20_000)
    encoder = Vocabulary.load(tokenizer_path("byte_bpe_50k.json"), 1).encoder()
    for batch in range(40):
        list(
            encoder.encode(
                pa.array([" again " + " ".join(f"w{batch}x{n}" for n in range(100))])
            )
        )
        assert (
            encoder.known.nbytes <= 20_000
            and " again" in encoder.known["word"].to_pylist()
        )
    assert " w39x5" in encoder.known["word"].to_pylist()
