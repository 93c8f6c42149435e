"""Tests for PII detection and redaction. All PII and credentials here are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.pii import redact_personal_data
from smeltery.llm.pii_parsers import BASE_KINDS, Scanner
from tests.llm import brute_force
from tests.llm.support import documents
from tests.support import rows

SCANNER = Scanner()
CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    *"aZ019@.-+_ ()é\n:",
    "255",
    "256",
    "1.2",
    ".007",
    "x.y",
    "a@b",
    CARD_NUMBER,
    "+1 555",
    "0000",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_base_kinds_match_reference_regexes(text):
    assert [
        s for s in SCANNER(text) if s.kind in BASE_KINDS
    ] == brute_force.find_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("😀 a@b.c@d.e", [("email", "a@b.c")]),
        ("1.2.3.4.5.6.7.8 999.1.1.1.1", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        (f"{CARD_NUMBER} {CARD_NUMBER}", [("other_card", CARD_NUMBER)] * 2),
        (
            "+1 555 555-0100 170.16.4.2",
            [("ip", "170.16.4.2"), ("other_phone", "+1 555 555-0100")],
        ),
        ("Tel: (030) 555-0100.", [("other_phone", "(030) 555-0100")]),
        (
            "at 2001:db8::8a2e:370, not std::cafe or 12:30:45",
            [("ipv6", "2001:db8::8a2e:370")],
        ),
        ("ftp://ann:pw1@host/ http://host:80/", [("url_login", "ann:pw1")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        ("IBAN BE68 5390 0754 7034 BIC ABCDBEBB", [("iban", "BE68 5390 0754 7034")]),
        ("iban: BE68539007547034 2024 EUR", [("iban", "BE68539007547034")]),
        (
            "Tel: 030 555-0100 030 555-0199",
            [("other_phone", "030 555-0100 030 555-0199")],
        ),
        ("from 2001:db8::8a2e:370: refused", [("ipv6", "2001:db8::8a2e:370")]),
        ("host:2001:db8::8a2e:370", [("ipv6", "2001:db8::8a2e:370")]),
        ("source:2001:db8::8a2e:370", [("ipv6", "2001:db8::8a2e:370")]),
        ("redis://:pw1@cache", [("url_login", ":pw1")]),
        ("ftp://ann:p@ss@host/", [("url_login", "ann:p@ss")]),
        ('{"apiKey": "3f9a77c0"}', [("secret", "3f9a77c0")]),
        ("X-API-Key: 5e1b22d4", [("secret", "5e1b22d4")]),
        ("SECRET_KEY=3f9a77c0", [("secret", "3f9a77c0")]),
        ("SSN 078-05-1120, ssn 000-05-1120", [("ssn", "078-05-1120")]),
        ("account no. 12345678; hotel 12345678", [("account", "12345678")]),
        ('authToken = "3f9a77c0" and the secret: patience', [("secret", "3f9a77c0")]),
    ],
)
def test_anchors_expand_to_validated_spans(text, found):
    assert [(span.kind, text[span.start : span.end]) for span in SCANNER(text)] == found


@pytest.mark.parametrize(
    "unit",
    ["1", "a@", "+1 ", "a:", "://", "tel ", "token=", "9" * 5000 + "."],
    ids=lambda u: u[:6],
)
def test_scans_adversarial_input_in_linear_time(unit):
    assert not [
        span
        for span in SCANNER(unit * (300_000 // len(unit)))
        if span.kind in BASE_KINDS
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    df = documents(spark, [f"é ann@10.0.0.1, {CARD_NUMBER}.", "nothing here", None])
    assert rows(redact_personal_data(df)) == [
        (0, "é [EMAIL], [CARD]."),
        (1, "nothing here"),
        (2, None),
    ]
    assert rows(redact_personal_data(df, kinds=["ip"]))[0] == (
        0,
        f"é ann@[IP], {CARD_NUMBER}.",
    )
