"""PII detection rules: deterministic matchers, candidate patterns, and labeling functions that vote on candidates.

Every pattern runs in time linear in the text length. Offsets are in code points and end-exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

DETERMINISTIC_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 48
CONTEXT_WORDS = 3
FOR, ABSTAIN, AGAINST = 1, 0, -1


class Span(NamedTuple):
    """A range of text that contains, or may contain, PII."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A possible PII span with its ``value``, its lowercased ``words`` and the context words ``before`` it."""

    span: Span
    value: str
    words: list[str]
    before: list[str]


class _CandidateRule(NamedTuple):
    """The regex, substring prefilter (``trigger``), format check, gazetteer and cue words for one candidate kind."""

    pattern: str
    trigger: str
    well_formed: Callable[[str], object]
    known_words: str
    cues: str


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_valid_iban(value: str) -> bool:
    """Check whether an IBAN passes the mod-97 checksum."""
    iban = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_personal_number(value: str) -> object:
    """Check whether a value is formatted as an SSN or national phone number, or is a valid short card number."""
    ssn_pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    phone_pattern = (
        r"\(?[2-9]\d\d\)?[ .-]?\d{3}[ .-]\d{4}|0\d{1,4}(?:[ ./-]\d{2,8}){1,4}"
    )
    digits = _extract_digits(value)
    is_short_card = re.fullmatch(r"3\d{13,14}|4\d{12}", digits) and _passes_luhn(digits)
    return is_short_card or re.fullmatch(f"{ssn_pattern}|{phone_pattern}", value)


def _is_secret(value: str) -> object:
    """Check for at least six distinct characters, and either mixed letters and digits or an AWS access key prefix."""
    return len(set(value)) >= 6 and re.search(
        "[A-Za-z][0-9]|[0-9][A-Za-z]|^A[KS]IA", value
    )


# The last group of the first two patterns is optional, so a failed match is consumed once, not retried per offset.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTETS = re.compile(r"(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}")

# Gazetteers and cue words, in English, German, French and Spanish.
_GIVEN_NAMES = """alice ana andrea anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emily
    emma francisco hans isabel james jane javier jean jennifer john josé juan julia karl klaus laura linda lucía luis
    manuel maria marie maría mary michael michel miguel monika nicolas pablo patricia paul pedro peter petra philippe
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"""
_STREET_WORDS = "street road avenue lane drive boulevard rue chemin calle avenida plaza"
_IMPERSONAL_WORDS = frozenset(
    """the this and of for der die das und le la les el los license licence public general commons version university
    institute company bank church city county state states united new north south east west saint san""".split()
)
_NEGATIVE_CUES = frozenset(
    """order invoice isbn issn doi sku serial model version build commit hash checksum sha md uuid ref tracking
    published updated posted released bestellung rechnung commande facture pedido factura""".split()
)
_PLACEHOLDER = re.compile(
    r"(?i)x{4}|\*{3}|0{3}-0{2}|0{8}|123\D?45\D?678|changeme|placeholder|your[_-]"
)
_ANY_DIGIT = "0 1 2 3 4 5 6 7 8 9"
_SECRET_NAMES = "password passwd pwd secret token key apikey bearer passwort kennwort passe contraseña clave"

# A secret ends at its closing quote, or otherwise at the next whitespace, excluding trailing punctuation.
_NAMED_SECRET = (
    rf"""(?i:{_SECRET_NAMES.replace(" ", "|")})["']?[ \t]*+[=:][ \t]*+"""
    r"""(?:"(?P<double>[^"\n]{8,}+)"|'(?P<single>[^'\n]{8,}+)'"""
    r"""|["']?+(?=\S{8})(?P<bare>(?:[^\s"'.,;)\]}>]++|["'.,;)\]}>]++(?=\S))++))"""
)
_AUTHORIZATION = r"(?i:bearer|: basic)[ \t]++(?=\S{8})(?P<credentials>[\w+/~=-]++(?:\.++[\w+/~=-]++)*+)"
_ASSIGNED_VALUE = r"""[=:][ \t]*+["']?(?P<assigned>[\w+!-][\w+/!-]{7,}+(?:[.@#$%^&*~=]++[\w+/!-]++)*+=*+)"""
_PROVIDER_KEY = r"(?P<key>(?:A[KS]IA|gh[pos]_|sk-|xox[bp]-)[\w-]{16,}+)"

CANDIDATE_KINDS = {
    "secret": _CandidateRule(
        "|".join([_NAMED_SECRET, _AUTHORIZATION, _ASSIGNED_VALUE, _PROVIDER_KEY]),
        "= : Bearer bearer BEARER AKIA ASIA ghp_ gho_ ghs_ sk- xox",
        _is_secret,
        "akia asia ghp gho ghs sk xoxb xoxp",
        _SECRET_NAMES,
    ),
    "number": _CandidateRule(
        r"[(0-9](?<![\w+.-].)[0-9 ()./-]{7,17}[0-9](?![\w]|[ .-][0-9])",
        _ANY_DIGIT,
        _is_personal_number,
        "",
        "phone tel telephone mobile call fax ssn security passport card telefon handy téléphone teléfono móvil",
    ),
    # These two rules catch card and phone numbers next to other digits, where the deterministic patterns overmatch.
    "card_number": _CandidateRule(
        r"[0-9](?<!\w.)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        _ANY_DIGIT,
        lambda value: _passes_luhn(_extract_digits(value)),
        "",
        "card visa mastercard karte kreditkarte carte tarjeta",
    ),
    "phone_number": _CandidateRule(
        r"\+[0-9]{1,3}[ .-]\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}\b",
        "+",
        re.compile(r"\+[1-9]").match,
        "",
        "phone tel telephone mobile call fax telefon handy téléphone teléfono móvil",
    ),
    "account": _CandidateRule(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        _ANY_DIGIT,
        _is_valid_iban,
        "at be ch de es fr gb ie it lu nl pl pt",
        "iban account transfer pay konto überweisung compte virement cuenta",
    ),
    "address": _CandidateRule(
        rf"[0-9](?<!\w.)[0-9]{{0,4}},? (?:(?:[A-Z]\w++ ){{1,3}}(?:{_STREET_WORDS.title().replace(' ', '|')})\b"
        r"|(?:rue|avenue|chemin|calle|avenida) (?:[a-z]{1,3} ){0,2}[A-Z]\w++(?: [A-Z]\w++)?)",
        _ANY_DIGIT,
        re.compile("[1-9]").match,
        _STREET_WORDS,
        "address lives live living resides home ship deliver wohnt adresse habite vive dirección",
    ),
    "spelled_email": _CandidateRule(
        r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        "(at) [at]",
        re.compile(r"\b[a-z]{2,6}$").search,
        "com org net edu gov de fr es",
        "email mail contact write reach kontakt courriel correo",
    ),
    "name": _CandidateRule(
        r"[A-Z](?<!\w.)(?=(?P<rest>[a-zß-ÿ]++ (?:[A-Z]\. )?[A-ZÀ-Þ][a-zß-ÿ]++(?:-[A-Z][a-zß-ÿ]++)?\b))",
        "",
        lambda value: None,
        _GIVEN_NAMES,
        "mr mrs ms dr prof name named dear signed patient contact herr frau monsieur madame mme señor señora sra",
    ),
}
_CANDIDATE_PATTERNS = {
    name: re.compile(rule.pattern) for name, rule in CANDIDATE_KINDS.items()
}
_KNOWN_WORDS = {
    name: frozenset(rule.known_words.split()) for name, rule in CANDIDATE_KINDS.items()
}
_CUES = {name: frozenset(rule.cues.split()) for name, rule in CANDIDATE_KINDS.items()}
_WORD = re.compile(r"a[ks]ia(?=[a-z0-9]{16})|[^\W\d_]+")


def find_deterministic_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each deterministic kind that pass validation, ordered by kind, then start.

    An IP address needs four octets of at most 255, a card number 16 to 19 digits that pass the Luhn check, and a
    phone number a leading plus and 8 to 15 digits. An invalid match is discarded entirely. Spans of different
    kinds may overlap.
    """
    emails = (
        [match for match in _EMAIL.finditer(text) if match[1]] if "@" in text else []
    )
    ips = cards = phones = ()
    if any(digit in text for digit in "0123456789"):
        ips = [
            match
            for match in _IP.finditer(text)
            if match[1] and _OCTETS.fullmatch(match[0])
        ]
        card_matches = (
            (match, _extract_digits(match[0])) for match in _CARD.finditer(text)
        )
        cards = [
            match
            for match, digits in card_matches
            if 16 <= len(digits) <= 19 and _passes_luhn(digits)
        ]
        phones = [
            match
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ]
    matches_by_kind = zip(DETERMINISTIC_KINDS, (emails, ips, cards, phones))
    return [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind
        for match in matches
    ]


def candidates(text: str, deterministic_spans: list[Span]) -> Iterator[Candidate]:
    """Yield the PII candidates not fully covered by ``deterministic_spans``, ordered by kind, then start."""
    coverage_mask = bytearray(len(text))
    for _, start, end in deterministic_spans:
        coverage_mask[start:end] = b"\1" * (end - start)
    for name, rule in CANDIDATE_KINDS.items():
        if rule.trigger and not any(
            trigger in text for trigger in rule.trigger.split()
        ):
            continue
        for match in _CANDIDATE_PATTERNS[name].finditer(text):
            start, end = match.span(match.lastgroup or 0)
            # The name pattern consumes only the first letter, so matching "Dear Jane" does not skip "Jane Doe".
            start = match.start() if match.lastgroup == "rest" else start
            if 0 in coverage_mask[start:end]:
                preceding_words = _WORD.findall(
                    text[max(start - CONTEXT_CHARS, 0) : start].lower()
                )[-CONTEXT_WORDS:]
                value = text[start:end]
                yield Candidate(
                    Span(name, start, end),
                    value,
                    _WORD.findall(value.lower()),
                    preceding_words,
                )


def vote_on_format(candidate: Candidate) -> int:
    """Vote on whether the value passes its kind's format or checksum test. Abstain for names, which have neither.

    Hashes and order numbers can match these formats too, so also abstain when a well-formed value is preceded only
    by negative cues. Otherwise ``vote_on_counter_cues`` would always be outvoted and estimated to be uninformative.
    """
    if candidate.span.kind == "name":
        return ABSTAIN
    if not CANDIDATE_KINDS[candidate.span.kind].well_formed(candidate.value):
        return AGAINST
    return (
        ABSTAIN
        if vote_on_counter_cues(candidate) and not vote_on_cues(candidate)
        else FOR
    )


def vote_on_placeholder(candidate: Candidate) -> int:
    """Vote against placeholder values."""
    return AGAINST if _PLACEHOLDER.search(candidate.value) else ABSTAIN


def vote_by_gazetteer(candidate: Candidate) -> int:
    """Vote for values that contain a word from their kind's gazetteer. A name must start with one."""
    if candidate.span.kind != "name":
        return (
            ABSTAIN
            if _KNOWN_WORDS[candidate.span.kind].isdisjoint(candidate.words)
            else FOR
        )
    if candidate.words[0] in _CUES["name"] or not _IMPERSONAL_WORDS.isdisjoint(
        candidate.words
    ):
        return AGAINST
    return FOR if candidate.words[0] in _KNOWN_WORDS["name"] else ABSTAIN


def vote_on_cues(candidate: Candidate) -> int:
    """Vote for values preceded by a cue word for their kind."""
    return ABSTAIN if _CUES[candidate.span.kind].isdisjoint(candidate.before) else FOR


def vote_on_counter_cues(candidate: Candidate) -> int:
    """Vote against values preceded by a negative cue word, such as "invoice" or "commit"."""
    return ABSTAIN if _NEGATIVE_CUES.isdisjoint(candidate.before) else AGAINST


LABELERS = (
    vote_on_format,
    vote_on_placeholder,
    vote_by_gazetteer,
    vote_on_cues,
    vote_on_counter_cues,
)
