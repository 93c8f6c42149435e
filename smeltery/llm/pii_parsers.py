"""Anchor-based PII detection.

A single Aho-Corasick pass finds the anchors: at-signs, digit pairs, URL schemes and keywords. Each
anchor triggers a small parser that expands the match outwards and validates it. A parser never
rescans text it has already consumed, so the running time is linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from itertools import product
from typing import NamedTuple

import ahocorasick

BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = (
    "other_card",
    "other_phone",
    "ipv6",
    "url_login",
    "iban",
    "ssn",
    "account",
    "secret",
)
KINDS = BASE_KINDS + EXTRA_KINDS

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_DIGITS = frozenset(string.hexdigits)

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_TAIL = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_BODY = re.compile(r"[ ().0-9-]*+")
_GROUPED_CARD_NUMBER = re.compile(
    r"(?<![0-9])(?:[0-9]{16,19}|3[47][0-9]{13}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
)
_IPV6 = re.compile(r"[0-9A-Fa-f:]*+(?:\.[0-9]++)*+")
_URL_CREDENTIALS = re.compile(r"[^\s/@:]*+:[^\s/]+(?=@)")
# Separators allowed between a keyword and its value, as in 'account no. 1' or '"token": "1"'.
_LABEL = r"(?i:[ _]?(?:number|no\b\.?|#))?[\"']?[ \t]*+[:=]?[ \t]*+[\"']?"
_ASSIGNMENT = r"[\"']?[ \t]*+[:=][ \t]*+[\"']?"


class Span(NamedTuple):
    """A PII match: its kind and its ``[start, end)`` range in code points."""

    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's start and end, and the offset it has consumed up to so far.
# It returns the new consumed offset and any spans it found.
ParseResult = tuple[int, Iterable[Span]]
Parser = Callable[[str, int, int, int], ParseResult]


class Scanner:
    """Finds the PII spans in a text, sorted by kind (in ``KINDS`` order) and then by position."""

    def __init__(self):
        self.parsers: list[Parser] = []
        self.automaton = ahocorasick.Automaton()
        for parser_id, (parser, anchors) in enumerate(_build_anchored_parsers()):
            self.parsers.append(parser)
            for anchor in anchors:
                self.automaton.add_word(anchor, (parser_id, len(anchor)))
        self.automaton.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        consumed = [0] * len(self.parsers)
        spans: list[Span] = []
        for last_index, (parser_id, length) in self.automaton.iter(text):
            start = last_index + 1 - length
            if start >= consumed[parser_id]:
                parse = self.parsers[parser_id]
                consumed[parser_id], found = parse(
                    text, start, last_index + 1, consumed[parser_id]
                )
                spans.extend(found)
        base_ranges = {span[1:] for span in spans if span.kind in BASE_KINDS}
        deduped = {
            span
            for span in spans
            if span.kind in BASE_KINDS or span[1:] not in base_ranges
        }
        return sorted(
            deduped, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
        )


def _build_anchored_parsers() -> list[tuple[Parser, list[str]]]:
    def build_anchors(*choices: Iterable[str]) -> list[str]:
        return ["".join(parts) for parts in product(*choices)]

    def expand_keywords(*phrases: str) -> list[str]:
        """Return case and separator variants, such as "API key", "apiKey" and "API_KEY"."""
        return [
            separator.join(words)
            for phrase in phrases
            for words in product(
                *((word, word.upper(), word.title()) for word in phrase.split())
            )
            for separator in ("", " ", "_", "-")
        ]

    digit = string.digits
    ssn = r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4}"
    iban = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    phone = r"\(?[0-9][ ().0-9-]{5,44}[0-9]"
    return [
        (_parse_email, ["@"]),
        (_parse_ipv4, build_anchors(digit, ".", digit)),
        (_parse_card, build_anchors(digit, ["", " ", "-"], digit)),
        (_parse_phone, build_anchors("+", digit)),
        (_parse_ipv6, ["::", *build_anchors(string.hexdigits, ":", string.hexdigits)]),
        (_parse_url_login, ["://"]),
        (
            _make_keyword_parser("other_phone", _LABEL, phone, _is_local_phone),
            expand_keywords("tel", "telephone", "phone", "mobile", "fax", "sms"),
        ),
        (_make_keyword_parser("iban", _LABEL, iban, _is_iban), expand_keywords("iban")),
        (
            _make_keyword_parser("ssn", _LABEL, ssn),
            expand_keywords("ssn", "social security"),
        ),
        (
            _make_keyword_parser("account", _LABEL, r"[0-9](?:-?[0-9]){5,19}"),
            expand_keywords("account", "acct"),
        ),
        (
            _make_keyword_parser(
                "secret", _ASSIGNMENT, r"[^\s\"'`,;]{6,}+", _is_secret
            ),
            expand_keywords(
                "password",
                "passwd",
                "secret",
                "token",
                "api key",
                "access key",
                "secret key",
            ),
        ),
    ]


def _parse_email(text: str, start: int, end: int, consumed: int) -> ParseResult:
    span_start = _find_run_start(text, start, consumed, _EMAIL_LOCAL_CHARS)
    if span_start == start or not (domain := _DOMAIN.match(text, end)):
        return consumed, ()
    return domain.end(), [Span("email", span_start, domain.end())]


def _parse_ipv4(text: str, start: int, end: int, consumed: int) -> ParseResult:
    if not (tail := _IPV4_TAIL.match(text, start + 1)):
        return consumed, ()
    span_start = _find_run_start(text, start, consumed, _DIGITS)
    octets = [
        octet.lstrip("0") or "0" for octet in text[span_start : tail.end()].split(".")
    ]
    is_valid = all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    return tail.end(), [Span("ip", span_start, tail.end())] if is_valid else ()


def _parse_card(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse a run of digit groups as one card number, or else search for cards within the run."""
    run = _DIGIT_GROUPS.match(text, start)
    if run.end() - start < 15:
        return run.end(), ()
    if 16 <= _count_digits(run[0]) <= 19 and _passes_luhn(run[0]):
        return run.end(), [Span("card", *run.span())]
    cards = _GROUPED_CARD_NUMBER.finditer(text, start, run.end())
    return run.end(), [
        Span("other_card", *card.span()) for card in cards if _passes_luhn(card[0])
    ]


def _parse_phone(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse an international phone number, using only its leading groups if it is too long."""
    number = text[start : _PHONE_BODY.match(text, end).end()].rstrip(" ().-")
    if _count_digits(number) < 8:
        return start + len(number), ()
    if _count_digits(number) <= 15:
        return start + len(number), [Span("phone", start, start + len(number))]
    n_digits = 0
    for group in re.finditer(r"\S+", number):
        if (n_digits := n_digits + _count_digits(group[0])) >= 10:
            break
    prefix_span = Span(
        "other_phone", start, start + len(number[: group.end()].rstrip("().-"))
    )
    return start + len(number), [prefix_span] if n_digits <= 15 else ()


def _parse_ipv6(text: str, start: int, end: int, consumed: int) -> ParseResult:
    span_start = _find_run_start(text, start, consumed, _HEX_DIGITS)
    span_end = _IPV6.match(text, start).end()
    # Exclude a colon that ends a preceding label, as in "source:", or that trails the address.
    if text[span_start - 1 : span_start].isalnum():
        span_start = text.index(":", start) + 1
    if text.endswith(":", span_start, span_end) and not text.endswith(
        "::", span_start, span_end
    ):
        span_end -= 1
    address = text[span_start:span_end]
    inside_word = (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    # Shorter forms, such as "a::b" and "1::2", are far more often code than addresses.
    if inside_word or _count_digits(address) < 3:
        return span_end, ()
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return span_end, ()
    return span_end, [Span("ipv6", span_start, span_end)]


def _parse_url_login(text: str, start: int, end: int, consumed: int) -> ParseResult:
    login = _URL_CREDENTIALS.match(text, end)
    return (login.end(), [Span("url_login", *login.span())]) if login else (end, ())


def _make_keyword_parser(
    kind: str, separator: str, value: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a ``value`` pattern that follows a keyword and a ``separator`` pattern.

    A match with space-separated groups may include the words after the value, so the longest valid
    prefix is used.
    """
    pattern = re.compile(f"{separator}({value})(?![A-Za-z0-9])")

    def parse(text: str, start: int, end: int, consumed: int) -> ParseResult:
        inside_word = start and text[start - 1].isalpha() and not text[start].isupper()
        if inside_word or not (match := pattern.match(text, end)):
            return consumed, ()
        span_start, prefix = match.start(1), match[1]
        while prefix and not is_valid(prefix):
            prefix = prefix.rpartition(" ")[0]
        return match.end(), (
            [Span(kind, span_start, span_start + len(prefix))] if prefix else ()
        )

    return parse


def _find_run_start(
    text: str, position: int, lower_bound: int, alphabet: frozenset[str]
) -> int:
    while position > lower_bound and text[position - 1] in alphabet:
        position -= 1
    return position


def _count_digits(text: str) -> int:
    return sum(map(text.count, string.digits))


def _passes_luhn(number: str) -> bool:
    digits = [int(character) for character in reversed(number) if character in _DIGITS]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def _is_iban(iban: str) -> bool:
    compact = iban.replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
    return len(compact) >= 15 and number % 97 == 1


def _is_local_phone(number: str) -> bool:
    """Check that the digit count fits one phone number, or two separated only by a space."""
    return 7 <= _count_digits(number) <= 30


def _is_secret(value: str) -> bool:
    """Require a digit and no "(", to exclude plain words in prose and function calls in code."""
    return _count_digits(value) > 0 and "(" not in value
