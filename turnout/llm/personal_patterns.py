"""Patterns that find candidate personal data spans. Each runs in time linear in the length of the text."""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Spans = Iterator[tuple[int, int]]

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
CAPITALS = "A-ZÀ-ÖØ-Þ"
SMALL_LETTERS = "a-zß-öø-ÿ"
NAME_PATTERN = f"[{CAPITALS}][{SMALL_LETTERS}]{{1,24}}"


@dataclass(frozen=True)
class SpanDetector:
    """Finds candidate spans of one ``kind`` in texts that match the cheap prefilter pattern ``trigger``.

    A span whose text passes ``certain`` is personal data regardless of the labeler votes.
    """

    kind: str
    trigger: str
    find: Callable[[str], Spans]
    certain: Callable[[str], bool] = lambda value: False


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(value: str) -> bool:
    """Return whether the digits in ``value`` pass the Luhn checksum."""
    digits = list(map(int, reversed(extract_digits(value))))
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def has_byte_parts(address: str) -> bool:
    """Return whether every octet of a dotted address is at most 255, ignoring leading zeros."""
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _make_regex_matcher(
    pattern: str, min_digits: int = 0, max_digits: int | None = None
) -> Callable[[str], Spans]:
    compiled = re.compile(pattern)

    def has_valid_digit_count(value: str) -> bool:
        return (
            max_digits is None
            or min_digits <= sum(map(value.count, string.digits)) <= max_digits
        )

    return lambda text: (
        m.span()
        for m in compiled.finditer(text)
        if len(m[0]) >= min_digits and has_valid_digit_count(m[0])
    )


def _make_email_matcher(host_pattern: str) -> Callable[[str], Spans]:
    """Build a matcher that finds the host first and then scans backwards for the mailbox.

    Trying every start position instead would take quadratic time.
    """
    compiled = re.compile(host_pattern)

    def find(text: str) -> Spans:
        min_start = 0
        for match in compiled.finditer(text):
            start = min_start + len(
                text[min_start : match.start()].rstrip(MAILBOX_CHARACTERS)
            )
            if start < match.start():
                yield start, match.end()
            min_start = match.end() if start < match.start() else match.start() + 1

    return find


# Kinds with an exact rule come first. This order breaks ties between spans with the same start offset.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birth_date", "address", "person")

HOST_LABEL_PATTERN = "[A-Za-z0-9-]++"
SPAN_DETECTORS = (
    SpanDetector(
        "email",
        "@",
        _make_email_matcher(rf"@{HOST_LABEL_PATTERN}(?:\.{HOST_LABEL_PATTERN})++"),
        lambda value: True,
    ),
    SpanDetector(
        "ip",
        "[0-9]",
        _make_regex_matcher(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        has_byte_parts,
    ),
    SpanDetector(
        "card",
        "[0-9]",
        _make_regex_matcher(r"[0-9](?:[ -]?[0-9])++", 12, 19),
        passes_luhn,
    ),
    SpanDetector(
        "phone",
        "[0-9]",
        _make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]", 9, 15),
        lambda value: True,
    ),
    SpanDetector(
        "email",
        r"at[\])]",
        _make_email_matcher(
            rf" ?[\[(]at[\])] ?{HOST_LABEL_PATTERN}(?:(?:\.| ?[\[(]dot[\])] ?){HOST_LABEL_PATTERN})++"
        ),
    ),
    SpanDetector(
        "ip",
        ":[0-9A-Fa-f]*:",
        _make_regex_matcher(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])", 1, 32
        ),
    ),
    SpanDetector(
        "phone",
        "[0-9]",
        _make_regex_matcher(
            r"[(0-9](?<![\w+].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?!\w)", 7, 13
        ),
    ),
    SpanDetector(
        "ssn",
        "[0-9]",
        _make_regex_matcher(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    ),
    SpanDetector(
        "iban",
        "[0-9]",
        _make_regex_matcher(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
        ),
    ),
    SpanDetector(
        "birth_date",
        "[0-9]",
        _make_regex_matcher(
            r"[0-9](?<![\w./-].)[0-9]{0,3}([./-])[0-9]{1,2}\1[0-9]{2,4}(?!\1?\w)"
        ),
    ),
    SpanDetector(
        "address",
        "[0-9]",
        _make_regex_matcher(
            rf"[1-9](?<![\w.,-].)[0-9]{{0,4}}(?: {NAME_PATTERN}){{2,4}}(?!\w)"
        ),
    ),
    SpanDetector(
        "person",
        f"{NAME_PATTERN} [{CAPITALS}][{SMALL_LETTERS}]",
        _make_regex_matcher(rf"{NAME_PATTERN}(?: {NAME_PATTERN}){{1,2}}(?!\w)"),
    ),
    SpanDetector(
        "person",
        r"(?:Mrs?|Ms|Dr|Prof)\. ",
        _make_regex_matcher(
            rf"(?:(?<=(?:Mr|Ms|Dr)\. )|(?<=Mrs\. )|(?<=Prof\. )){NAME_PATTERN}"
        ),
    ),
)
