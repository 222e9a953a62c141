"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regular expression is evaluated only where one of
its keywords starts, and a match is reported if it passes the rule's validation: the checksum embedded in its format,
or otherwise a minimum length.
"""

import base64
import binascii
import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.llm.text import map_texts

MASK = "[REDACTED]"
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, value_start: long>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")

# The prefilter is case-insensitive and maps every hex digit to "0", so a run of hex digits can also be a keyword.
NORMALISATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Every ``pattern`` match must start with one of the ASCII ``keywords``.

    Non-ASCII characters are replaced with ``?`` before matching. The optional ``value`` group is the part to mask.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    check: Callable[[str], bool]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


def _min_length_validator(min_length: int) -> Callable[[str], bool]:
    return lambda value: len(value) >= min_length


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32(token: str) -> bool:
    """Check that the last six base-62 digits are the CRC-32 of the 30 random characters after the prefix."""
    return zlib.crc32(token[-36:-6].encode()) == _decode_base_n(token[-6:], BASE62)


def _has_double_sha256(key: str) -> bool:
    """Check that the last four of the key's 82 bytes match the double SHA-256 prefix of the rest (Base58Check)."""
    raw = _decode_base_n(key, BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _is_complete_key(block: str) -> bool:
    """Check that the PEM body is an OpenSSH key or a DER sequence of exactly its declared length."""
    try:
        raw = base64.b64decode(block.split("-----")[2])
    except binascii.Error:
        return False
    if len(raw) < 2 or raw[0] != 0x30:
        return raw.startswith(b"openssh-key-v1\0")
    length_bytes = max(raw[1] - 0x80, 0)
    return len(raw) == 2 + length_bytes + (
        int.from_bytes(raw[2 : 2 + length_bytes]) if length_bytes else raw[1]
    )


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        _min_length_validator(6),
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", _min_length_validator(20)),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", _min_length_validator(24)),
)
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_"),
        r"gh[pous]_[A-Za-z0-9]{36}",
        _has_crc32,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", _has_crc32),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{BASE58}]{{107}}",
        _has_double_sha256,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,16}PRIVATE KEY-----",
        _is_complete_key,
    ),
)
RULES = BASE_RULES + CHECKSUM_RULES


def find_secrets(text: Column | str, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return the secret spans in each text, ordered by ``start`` and then by rule. Null or empty text has no spans.

    Each span has a ``kind``, the ``start`` and exclusive ``end`` of the full match in code points, and ``value_start``,
    the offset of the secret itself. Within a rule, matches are leftmost and non-overlapping; a match that fails
    validation is dropped but still consumes its text. Matches of different rules may overlap. Long texts are scanned in
    full. Results depend on no other row or column, so duplicate rows get the same spans and an empty table yields none.
    """
    return map_texts(partial(_find_secret_spans, rules=rules), text, SPANS_TYPE)


def redact_secrets(
    text: Column | str, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> Column:
    """Replace every secret with ``mask``, merging overlapping secrets into one mask. Nulls are preserved."""
    return F.coalesce(
        map_texts(partial(_redact_texts, rules=rules, mask=mask), text, "string"), text
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = rules
        self.patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[
                    keyword.encode().translate(NORMALISATION_TABLE).decode()
                ].append(rule_id)
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword) - 1, rule_ids))
        self.automaton.make_automaton()

    def scan(self, text: str) -> list[Span]:
        # Encode one byte per code point so that byte offsets match offsets in the original text.
        ascii_bytes = text.encode("ascii", "replace")
        last_match_ends = [0] * len(self.rules)
        matches = []
        for last_idx, (lookback, rule_ids) in self.automaton.iter(
            ascii_bytes.translate(NORMALISATION_TABLE).decode()
        ):
            start = last_idx - lookback
            for rule_id in rule_ids:
                if start >= last_match_ends[rule_id] and (
                    match := self.patterns[rule_id].match(ascii_bytes, start)
                ):
                    last_match_ends[rule_id] = match.end()
                    rule = self.rules[rule_id]
                    value_group = match.re.groupindex.get("value", 0)
                    if rule.check(match[value_group].decode()):
                        matches.append(
                            (
                                start,
                                rule_id,
                                Span(
                                    rule.kind,
                                    start,
                                    match.end(),
                                    match.start(value_group),
                                ),
                            )
                        )
        return [span for _, _, span in sorted(matches)]


def _find_secret_spans(texts: list[str], rules: Sequence[SecretRule]) -> pa.Array:
    return pa.array(list(map(_Scanner(rules).scan, texts)), SPANS_ARROW_TYPE)


def _redact_texts(texts: list[str], rules: Sequence[SecretRule], mask: str) -> pa.Array:
    """Redact each text, returning null for texts without secrets to avoid copying them back to the JVM."""
    scan = _Scanner(rules).scan
    return pa.array(
        [
            _mask_spans(text, spans, mask) if (spans := scan(text)) else None
            for text in texts
        ],
        pa.string(),
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])
