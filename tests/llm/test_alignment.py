"""Test sparse matrix products against dense ones, and token alignments against the tokenizers and brute force."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
)
from turnout.llm.alignment import (
    LinkKind,
    document_alignments,
    link_counts,
    token_links,
)
from turnout.llm.queries import BYTE_VOCABULARY, PIECE_MODEL, tokenizer_path
from turnout.llm.sparse import Csr
from turnout.llm.tokenizer_pair import PairEncoder, TokenizerPair


@cache
def pair() -> TokenizerPair:
    return TokenizerPair.load(
        tokenizer_path(BYTE_VOCABULARY), tokenizer_path(PIECE_MODEL)
    )


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(tokenizer_path(BYTE_VOCABULARY))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, pair().model.processor(), PairEncoder(pair())


def plain_tokens(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return each tokenizer's tokens as (id, start, end). Tokenizer A's vocabulary uses one character per byte."""
    a, b, _ = libraries()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text or "")
    pieces = [b.id_to_piece(n) for n in b_ids]
    b_bytes = [
        bytes.fromhex(p[3:5]) if b.is_byte(n) else p.replace("▁", " ").encode()
        for n, p in zip(b_ids, pieces)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [[], []]
    sides = (
        (a_ids, [len(a.id_to_token(n)) for n in a_ids]),
        (b_ids, list(map(len, b_bytes))),
    )
    return [
        [(n, end - size, end) for n, size, end in zip(ids, sizes, accumulate(sizes))]
        for ids, sizes in sides
    ]


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a_tokens, b_tokens = plain_tokens(text)
    boundaries = {end for _, _, end in a_tokens} & {end for _, _, end in b_tokens}
    sides = []
    for tokens in (a_tokens, b_tokens):
        sides.append([[]])
        for token_id, _, end in tokens:
            sides[-1][-1].append(token_id)
            sides[-1] += [[]] if end in boundaries else []
    return list(zip(*sides, strict=True))[:-1]


def reference_alignments(ids, texts) -> list[tuple]:
    doc_groups = list(map(plain_groups, texts))
    counts = Counter((a[-1], b[-1]) for groups in doc_groups for a, b in groups)
    max_counts = Counter()
    rows = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in zip(ids, doc_groups, strict=True):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        freqs = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        digest = hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
        rows.append(
            (
                doc_id,
                *sizes,
                len(freqs),
                len(freqs),
                sum(n == m for n, m in freqs),
                sum(n for n, _ in freqs),
                digest,
            )
        )
    return rows


@given(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6), st.integers(0, 1_000))
@settings(deadline=None)
def test_sparse_matmul_matches_dense(n_rows, n_inner, n_cols, seed):
    def to_csr(dense):
        indptr = np.append(0, np.cumsum((dense != 0).sum(axis=1)))
        return Csr(indptr, np.nonzero(dense)[1], dense[dense != 0], dense.shape[1])

    a, b = (
        np.random.default_rng(seed + size).integers(-3, 4, (size, n_inner)).clip(0)
        for size in (n_rows, n_cols)
    )
    product = to_csr(a) @ to_csr(b).transposed()
    expected = to_csr(a @ b.T)
    assert all(
        np.array_equal(getattr(product, name), value)
        for name, value in vars(expected).items()
    )


def assert_ids_match_reference(texts: list[str]) -> None:
    actual = [[[], []] for _ in texts]
    for text_indices, *sides in libraries()[2].encode(pa.array(texts)):
        for side, tokens in enumerate(sides):
            for index, ids in zip(
                text_indices,
                np.split(tokens.ids, np.cumsum(tokens.per_part)[:-1]),
                strict=True,
            ):
                actual[index][side] += ids.tolist()
    assert actual == [
        [[token[0] for token in side] for side in plain_tokens(text)] for text in texts
    ]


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
def test_arbitrary_text_matches_reference_tokenizers(texts):
    assert_ids_match_reference(texts)


def test_windowed_encoding_of_long_runs_matches_reference_tokenizers(monkeypatch):
    monkeypatch.setattr("turnout.llm.encoders.WINDOW_CHARACTERS", 400)
    runs = [unit * 3_001 for unit in ("a", "-", "ab", "東京", "🙂", " ", "=-", "ꙮa")]
    assert_ids_match_reference(
        [*runs, *("".join(prose(0, 900, lang).split()) for lang in SYLLABLES)]
    )


def test_document_alignments_match_brute_force(spark, scattered):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a mark ▁ that B spells as a space",
        "<|endoftext|> <s> <0x41>",
        f"{prose(1, 60_000)} ▁",
    ]
    texts = [
        *edge_cases,
        prose(0, 110_000),
        *(prose(seed, 30, lang) for seed in range(20) for lang in SYLLABLES),
    ]
    ids = [None, 5, 5, *range(3, len(texts))]
    actual = document_alignments(documents(spark, texts, doc_id=ids), pair()).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_alignments(ids, texts))
    assert document_alignments(documents(spark, []), pair()).collect() == []


@pytest.mark.parametrize("kind", LinkKind)
def test_token_links_match_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr("turnout.llm.text.CHUNK_BYTES", 50)
    monkeypatch.setattr("turnout.llm.tokenizer_pair.CHUNK_BYTES", 120)
    texts, expected = [
        None,
        "",
        "▁",
        "Tokenisers disagree: 東京 🙂 12345",
        prose(0, 40),
        prose(1, 30, "cc"),
    ], []
    for doc_id, (a_tokens, b_tokens) in enumerate(map(plain_tokens, texts)):
        boundaries = {token[2] for token in a_tokens} & {token[2] for token in b_tokens}
        for i, (a_id, a_start, a_end) in enumerate(a_tokens):
            for j, (b_id, b_start, b_end) in enumerate(b_tokens):
                overlap = max(0, min(a_end, b_end) - max(a_start, b_start))
                same_group = sum(pos < a_end for pos in boundaries) == sum(
                    pos < b_end for pos in boundaries
                )
                weight = {
                    "overlap": overlap,
                    "same_end": overlap * (a_end == b_end),
                    "shared_group": same_group,
                }[kind]
                expected += [(doc_id, i, j, a_id, b_id, weight)] if weight else []
    docs = documents(spark, texts).coalesce(1)
    assert sorted(token_links(docs, pair(), kind).collect()) == expected
    if kind == LinkKind.OVERLAP:
        assert {
            row[:2]: row.links for row in link_counts(docs, pair()).collect()
        } == Counter(x[3:5] for x in expected)
