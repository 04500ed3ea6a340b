"""Tests for PII detection and redaction against a Python regex reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from galleria.llm.pii import find_personal_data, redact_personal_data
from galleria.llm.queries import personal_data
from tests.llm.support import collect_by_doc_id, documents, add_conflicting_columns
from tests.support import stored, collect_sorted_tuples


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_embedded_card_spans(text):
    pattern, is_card = REFERENCE_RULES["card"]
    return [
        ("embedded_card", *number.span())
        for digit_run in re.finditer(pattern, text or "")
        for number in re.compile("[0-9]+").finditer(text, *digit_run.span())
        if number[0] != digit_run[0] and is_card(number[0])
    ]


def collect_pii_spans(spark, texts):
    rows_by_id = collect_by_doc_id(
        find_personal_data(add_conflicting_columns(documents(spark, texts)))
    )
    return [
        [(s["kind"], s["start"], s["end"]) for s in rows_by_id[doc_id]["spans"]]
        for doc_id in sorted(rows_by_id)
    ]


def test_base_spans_match_reference_on_random_text(spark):
    rng = random.Random(3)
    fragments = [
        "a@b.co",
        "4111 1111 1111 1111",
        "10.0.0.0255",
        "+1 (555) 010-9999",
        "256",
        "😀é",
    ]
    fragments += [*"@.+-_ ()\n07x"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [None, "", "é a@b.co 1.2.3.4 " * 700]
    for text, spans in zip(texts, collect_pii_spans(spark, texts), strict=True):
        assert [
            span for span in spans if span[0] in REFERENCE_RULES
        ] == find_base_spans(text), text


def test_long_inputs_avoid_quadratic_time_and_stack_overflow(spark):
    long_texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
    ]
    assert collect_pii_spans(spark, long_texts) == [[], [], [], [("email", 0, 400_003)]]


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32.": ["iban"],
        "to GB83 WEST 1234 5698 7654 32.": [],
        "SSN: 219-09-9999": ["ssn"],
        "part 219-09-9999": [],
        "SSN: 000-09-9999": [],
        "(555) 010-9999 is my phone": ["local_phone"],
        "phone order 555-010-9999": [],
        "version 1.2.3.4": ["ip"],
        "TÉLÉPHONE 555-010-9999": ["local_phone"],
        "Telefon zur Rechnung 555-010-9999": [],
        "DNI 12345678Z, NIE X1234567-L": ["dni", "dni"],
        "DNI 12345678A": [],
        "part 12345678Z": [],
        "sécurité sociale 2 69 05 49 588 157 80": ["nir"],
        "sécurité sociale 2 69 05 49 588 157 81": [],
        "2001:db8::8a2e:370:7334, [2001:db8:0:0:0:0:2:1]:80, 2001:db8:1::": ["ipv6"]
        * 3,
        "12:30:45, a[1::2], 1::2::3, 00:1a:2b:3c:4d:5e, 1:2:3:4:5:6:7:8:9": [],
    }
    spans_per_doc = collect_pii_spans(spark, list(cases))
    assert [[span[0] for span in spans] for spans in spans_per_doc] == list(
        cases.values()
    )


def test_redacts_cards_and_ibans_with_adjacent_tokens(spark):
    cases = {
        "4111111111111111 5555555555554444": "[EMBEDDED_CARD] [EMBEDDED_CARD]",
        "4111 1111 1111 1111 12/29": "[EMBEDDED_CARD] 12/29",
        "no. 7 3782 822463 10005": "no. 7 [EMBEDDED_CARD]",
        "BE68 5390 0754 7034 BIC GKCCBEBB": "[IBAN] BIC GKCCBEBB",
        "AT611904300234573201 100 EUR": "[IBAN] 100 EUR",
        "BE68 5390 0754 7034 NO93 8601 1117 947": "[IBAN] [IBAN]",
    }
    non_pii_texts = [
        "4111111111111112 12",
        "4111 1111 1111 1111 1111",
        "0.4111111111111111 12",
    ]
    cases |= {text: text for text in non_pii_texts}
    redacted_df = redact_personal_data(documents(spark, list(cases)))
    assert collect_sorted_tuples(redacted_df, "doc_id text") == list(
        enumerate(cases.values())
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "😀 a@b.co﻿ and 1.2.3.4": "😀 [EMAIL]﻿ and [IP]",
        "x 1.2.3.4@b.co y": "x [EMAIL] y",
        "a@b.co " * 300: "[EMAIL] " * 300,
        "nothing 12": "nothing 12",
        "": "",
        None: None,
    }
    redacted_df = redact_personal_data(documents(spark, list(cases)))
    assert collect_sorted_tuples(redacted_df, "doc_id text") == list(
        enumerate(cases.values())
    )
    assert redact_personal_data(documents(spark, [])).count() == 0


def test_personal_data_report_matches_reference(spark, medium_shop):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    rows_by_id = collect_by_doc_id(personal_data(spark, medium_shop))
    for doc in stored(medium_shop, "documents"):
        base_spans = find_base_spans(doc["text"])
        spans = sorted(
            base_spans + find_embedded_card_spans(doc["text"]), key=lambda span: span[1]
        )
        counts = [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_RULES
        ]
        expected = [
            *counts,
            hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(spans),
        ]
        assert list(rows_by_id[doc["doc_id"]].values())[1:] == expected
