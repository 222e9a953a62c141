"""Tests for the prefiltered secret scanner against reference regexes. All credentials are fake."""

import base64
import hashlib
import random
import re
import zlib

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, values
from turnout.llm.secret_scan import BASE58, BASE62, find_secrets, redact_secrets

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def digits(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** place % len(alphabet)]
        for place in reversed(range(width))
    )


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "passwd",
        "API_KEY",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
    ]
    fragments += [
        "ABCDEF01",
        "0123456789ab",
        "0123456789ab",
        "deadbeef",
        "x",
        "🙂",
        "é",
        "\n",
        "akia",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=80)) for _ in range(1_500)),
        prose(0, 50_000) + " secret=abcdef",
    ]
    detected = values(documents(spark, texts), find_secrets("text"))
    assert [[span[:3] for span in spans] for spans in detected] == list(
        map(plain_spans, texts)
    )
    assert {span.kind for spans in detected for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_checksum_validation_rejects_false_positives(spark):
    body = "madeUpForThisTest0123456789abc"
    token = body + digits(zlib.crc32(body.encode()), BASE62, 6)
    key = bytes.fromhex("0488ade4") + bytes(74)
    wallet = digits(
        int.from_bytes(key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]),
        BASE58,
        111,
    )

    def make_pem_block(size: int) -> str:
        content = base64.encodebytes(b"\x30\x81\x80" + b"z" * size).decode()
        return (
            f"-----BEGIN RSA PRIVATE KEY-----\n{content}-----END RSA PRIVATE KEY-----"
        )

    valid = [f"ghp_{token}", f"npm_{token}", wallet, make_pem_block(128)]
    invalid = [
        f"ghp_M{token[1:]}",
        f"npm_M{token[1:]}",
        wallet[:50] + "22" + wallet[52:],
        make_pem_block(127),
    ]
    detected = values(
        documents(spark, [f"é {text} é" for text in valid + invalid]),
        find_secrets("text"),
    )
    kinds = ["github", "npm", "wallet", "private_key"]
    assert (
        detected
        == [
            [(kind, 2, 2 + len(text), 2)]
            for kind, text in zip(kinds, valid, strict=True)
        ]
        + [[]] * 4
    )


def test_redaction_masks_only_secret_values(spark):
    texts = [
        None,
        "",
        "the token of thanks",
        f'🙂 token = "{"ab12" * 8}" and AKIA{"X" * 16}.',
    ]
    redacted = values(documents(spark, texts), redact_secrets("text"))
    assert redacted == [*texts[:3], '🙂 token = "[REDACTED]" and [REDACTED].']
    assert values(documents(spark, []), redact_secrets("text")) == []
