"""Weak labelers: cheap rules that vote on whether a candidate span is PII, or abstain.

Regex labelers check a span's format, gazetteer labelers look up its parts in lists, and context labelers check the
surrounding words. Labelers can be noisy, since ``turnout.llm.label_model`` estimates the reliability of each.
"""

import ipaddress
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass

from turnout.llm.personal_patterns import extract_digits, passes_luhn

FOR, AGAINST, ABSTAIN = 1, -1, 0
CONTEXT_CHARACTERS = 48
WORDS_BEFORE, WORDS_AFTER = 4, 2
WORD = re.compile(r"[^\W\d_]+")


def _make_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given and family names in several languages.
GIVEN_NAMES = _make_word_set(
    "ahmed aisha alice anna antonio barbara carlos carmen charles daniel david elena elizabeth emily emma fatima "
    "francesca george giovanni hans helen isabel ivan james jane jean jennifer john jose joseph juan julia jürgen "
    "karen laura linda lucia luis maria marie mary mei michael mohammed nicolas olga patricia paul pedro peter pierre "
    "priya raj richard robert sabine sarah sofia sophie stefan susan thomas ursula wei william wolfgang yuki"
)
FAMILY_NAMES = _make_word_set(
    "anderson becker bernard brown chen davis dubois durand fernandez fischer garcia gonzalez hernandez hoffmann "
    "ivanov jackson johnson jones khan kim kowalski kumar lopez martin martinez meyer miller moore moreau müller "
    "nguyen patel perez rodriguez rossi sanchez santos schmidt schneider silva singh smith suzuki tanaka taylor "
    "thompson wagner wang weber williams wilson zhang"
)
# Capitalised words that indicate a title, an organisation or a place rather than a person.
COMMON_WORDS = _make_word_set(
    "all and avenue bank city college commons company corporation county department east for foundation general group "
    "inc institute international license ltd national new north of office policy privacy public republic reserved "
    "rights river road saint school service software south state states street terms the this united university west"
)
STREET_TYPES = _make_word_set(
    "ave avenue boulevard calle close court drive lane place platz road rue square st street weg"
)
TOP_LEVEL_DOMAINS = _make_word_set(
    "at au be biz br ca ch cn com de edu es eu fr gov in info io it jp me net nl org pl ru se uk us"
)
ROLE_MAILBOXES = _make_word_set(
    "abuse admin contact help info noreply office postmaster press sales support webmaster"
)
IBAN_COUNTRIES = _make_word_set(
    "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se tr"
)
# Context words that indicate a non-PII number, such as an order or serial number.
NON_PII_NUMBER_CUES = _make_word_set(
    "article batch build chapter doi ean invoice isbn item model order part patent price release section serial sku "
    "ticket timestamp total tracking version"
)


@dataclass(frozen=True)
class Candidate:
    """A candidate PII span with its text, its words, and the surrounding characters and words. Words are lowercased."""

    value: str
    words: list[str]
    left: str
    right: str
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, text: str, start: int, end: int) -> "Candidate":
        left = text[max(0, start - CONTEXT_CHARACTERS) : start]
        right = text[end : end + CONTEXT_CHARACTERS]
        words, before, after = (
            WORD.findall(part.lower()) for part in (text[start:end], left, right)
        )
        return cls(
            text[start:end],
            words,
            left,
            right,
            before[-WORDS_BEFORE:],
            after[:WORDS_AFTER],
        )


Labeler = Callable[[Candidate], int]


def _make_predicate_labeler(
    predicate: Callable[[str], object], true_vote: int = FOR, false_vote: int = AGAINST
) -> Labeler:
    return lambda candidate: true_vote if predicate(candidate.value) else false_vote


def _make_regex_labeler(
    pattern: str, vote: int = FOR, otherwise: int = ABSTAIN
) -> Labeler:
    return _make_predicate_labeler(re.compile(pattern).fullmatch, vote, otherwise)


def _make_gazetteer_labeler(
    entries: Collection[str], vote: int = FOR, part: slice = slice(None)
) -> Labeler:
    return lambda candidate: (
        vote if any(word in entries for word in candidate.words[part]) else ABSTAIN
    )


def _make_context_labeler(cues: frozenset[str], vote: int = FOR) -> Labeler:
    return lambda candidate: (
        ABSTAIN if cues.isdisjoint(candidate.before + candidate.after) else vote
    )


def _vote_against_embedded(candidate: Candidate) -> int:
    """Vote against a span that is part of a longer word or number; otherwise abstain."""
    is_embedded = re.search(r"(\w|[0-9][.,-])\Z", candidate.left[-2:]) or re.match(
        r"\w|[.,-][0-9]", candidate.right
    )
    return AGAINST if is_embedded else ABSTAIN


def _is_non_loopback_ip(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_loopback
    except ValueError:
        return False


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_placeholder(value: str) -> bool:
    digits = extract_digits(value)
    return len(set(digits)) <= 2 or digits in "0123456789" * 3


@dataclass(frozen=True)
class LabelerGroup:
    """The named ``labelers`` for one PII type, and the ``prior`` probability that a candidate of that type is PII."""

    prior: float
    labelers: dict[str, Labeler]


NUMBER_LABELERS = {
    "regex.placeholder": _make_predicate_labeler(_is_placeholder, AGAINST, ABSTAIN),
    "context.embedded": _vote_against_embedded,
    "context.other_number": _make_context_labeler(NON_PII_NUMBER_CUES, AGAINST),
}
LABELER_GROUPS = {
    "email": LabelerGroup(
        0.6,
        {
            "regex.personal_mailbox": _make_regex_labeler(
                r"[A-Za-z]+[._][A-Za-z0-9]+\W.*"
            ),
            "gazetteer.top_domain": _make_gazetteer_labeler(
                TOP_LEVEL_DOMAINS, part=slice(-1, None)
            ),
            "gazetteer.name": _make_gazetteer_labeler(
                GIVEN_NAMES | FAMILY_NAMES, part=slice(2)
            ),
            "gazetteer.role": _make_gazetteer_labeler(
                ROLE_MAILBOXES, AGAINST, slice(1)
            ),
            "context.cue": _make_context_labeler(
                _make_word_set("contact correo courriel email mail reach write")
            ),
        },
    ),
    "ip": LabelerGroup(
        0.4,
        {
            "regex.well_formed": _make_predicate_labeler(_is_non_loopback_ip),
            "gazetteer.global_prefix": _make_regex_labeler(
                r"2[0-9A-Ca-c][0-9A-Fa-f]{2}:.*"
            ),
            "context.cue": _make_context_labeler(
                _make_word_set("address client host ip ipv login remote server")
            ),
            **NUMBER_LABELERS,
        },
    ),
    "card": LabelerGroup(
        0.4,
        {
            "regex.luhn": _make_predicate_labeler(passes_luhn),
            "regex.layout": _make_regex_labeler(
                r"\d{4}([ -]?)(\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})", otherwise=AGAINST
            ),
            "gazetteer.issuer": _make_regex_labeler(
                r"(4|5[1-5]|2[2-7]|3[47]|35|6011|62|65).*"
            ),
            "context.cue": _make_context_labeler(
                _make_word_set(
                    "amex card carte credit cvv debit expires karte mastercard tarjeta visa"
                )
            ),
            **NUMBER_LABELERS,
        },
    ),
    "phone": LabelerGroup(
        0.3,
        {
            "regex.layout": _make_regex_labeler(
                r"\+.*|(\(\d{3}\) |\d{3}[.-])\d{3}[.-]\d{4}|0\d([ .]\d\d){4}"
            ),
            "regex.date_or_amount": _make_regex_labeler(
                r"\d+\.\d+|(19|20)\d\d-[\d-]+|\d\d[./]\d\d[./]\d{4}", AGAINST
            ),
            "gazetteer.calling_code": _make_regex_labeler(
                r"(\+|00)(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[126]|9[01]).*"
            ),
            "gazetteer.toll_free": _make_regex_labeler(
                r"\(?8(00|33|44|55|66|77|88)\D.*", AGAINST
            ),
            "context.cue": _make_context_labeler(
                _make_word_set(
                    "call cell fax handy mobile phone tel telefon telephone teléfono téléphone"
                )
            ),
            **NUMBER_LABELERS,
        },
    ),
    "ssn": LabelerGroup(
        0.4,
        {
            "gazetteer.issued_area": _make_regex_labeler(
                r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", otherwise=AGAINST
            ),
            "context.cue": _make_context_labeler(
                _make_word_set("security social ssn taxpayer")
            ),
            **NUMBER_LABELERS,
        },
    ),
    "iban": LabelerGroup(
        0.3,
        {
            "regex.mod_97": _make_predicate_labeler(_passes_mod_97),
            "gazetteer.country": _make_gazetteer_labeler(IBAN_COUNTRIES, part=slice(1)),
            "context.cue": _make_context_labeler(
                _make_word_set("account bank compte cuenta iban konto transfer")
            ),
            "context.other_number": _make_context_labeler(NON_PII_NUMBER_CUES, AGAINST),
        },
    ),
    "birth_date": LabelerGroup(
        0.2,
        {
            "regex.year": _make_regex_labeler(
                r"(19|20)\d\d\D.*|.*\D((19|20)\d\d|\d\d)", ABSTAIN, AGAINST
            ),
            "context.cue": _make_context_labeler(
                _make_word_set(
                    "birth birthday born dob geboren geburtsdatum nacido nacimiento naissance"
                )
            ),
            "context.other_date": _make_context_labeler(
                _make_word_set(
                    "accessed expires posted published released updated version"
                ),
                AGAINST,
            ),
        },
    ),
    "address": LabelerGroup(
        0.2,
        {
            "gazetteer.street_type": _make_gazetteer_labeler(STREET_TYPES),
            "context.cue": _make_context_labeler(
                _make_word_set(
                    "address adresse deliver dirección home lives resides ship wohnt"
                )
            ),
            "context.other_number": _make_context_labeler(
                NON_PII_NUMBER_CUES | _make_word_set("copyright figure page table"),
                AGAINST,
            ),
        },
    ),
    "person": LabelerGroup(
        0.2,
        {
            "gazetteer.given_name": _make_gazetteer_labeler(
                GIVEN_NAMES, part=slice(-1)
            ),
            "gazetteer.family_name": _make_gazetteer_labeler(
                FAMILY_NAMES, part=slice(-1, None)
            ),
            "gazetteer.common_word": _make_gazetteer_labeler(COMMON_WORDS, AGAINST),
            "context.title": _make_context_labeler(
                _make_word_set(
                    "dr frau herr madame monsieur mr mrs ms prof señor señora"
                )
            ),
            "context.cue": _make_context_labeler(
                _make_word_set(
                    "customer dear name named patient regards signed sincerely"
                )
            ),
            "context.embedded": _vote_against_embedded,
        },
    ),
}
