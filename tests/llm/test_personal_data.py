"""Sanitising personal data. All names, addresses and numbers are made up for the tests."""

import random
import re

import pytest

from fundcast.llm import personal_data
from fundcast.llm.personal_data import RedactionPolicy, sanitise
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, check_and_collect, documents, generate_text


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_ip(value: str) -> bool:
    return all(float(octet) <= 255 for octet in value.split("."))


def is_card(value: str) -> bool:
    reversed_digits = digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", is_ip),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_identifiers_match_reference_patterns(spark):
    rng = random.Random(7)
    fragments = [
        *"..@@  -+(_é😀﻿",
        "a",
        "0",
        "25",
        "256",
        "000000000007",
        "1.2.3",
        "x@y.z",
    ]
    fragments += ["4111 1111 1111 1111", "+49 30 1234567", "30569309025904"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(500)
    ]
    rows += EDGE_CASE_ROWS
    result_df = sanitise(documents(spark, rows), RedactionPolicy(min_texts=len(rows)))
    actual = [
        (n, [s[:3] for s in spans])
        for n, spans in check_and_collect(result_df, "doc_id", "spans")
    ]
    assert_same_rows(actual, [(row[0], reference_spans(row[1])) for row in rows])
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_RULES)


def test_masking_handles_overlapping_spans_and_long_texts(spark):
    unchanged_texts = [None, "", "a" * 200_000 + "@", "1" * 200_000, "1 " * 100_000]
    cases = {
        "😀 ann@example.org﻿ or 10.0.0.1.": "😀 [EMAIL]﻿ or [IP].",
        "root@10.0.0.1 +1 555 010 9999@example.org": "[EMAIL] [PHONE][EMAIL]",
        "é a@example.org " * 5000: "é [EMAIL] " * 5000,
        "a@b" + ".c" * 100_000: "[EMAIL]",
        **{text: text for text in unchanged_texts},
    }
    result_df = sanitise(documents(spark, enumerate(cases)))
    assert_same_rows(
        check_and_collect(result_df, "doc_id", "text"), enumerate(cases.values())
    )


def test_redacts_or_generalises_terms_by_disclosure_risk(spark):
    cases = [
        # "Kowalski" and "Xylo" co-occur only with this address, but other words begin with "kow".
        (
            "the Kowalski mail: jk@example.org, Xylo",
            "the kow* mail: [EMAIL], [REMOVED]",
        ),
        ("xylo once JK@example.org the KOWALSKI", "[REMOVED] once [EMAIL] the kow*"),
        (f"jk@example.org{' the' * 30} kowalski", f"[EMAIL]{' the' * 30} kow*"),
        # Duplicates count as a single text, which is insufficient evidence in a corpus this small.
        *[("unique 10.1.2.3", "unique [IP]")] * 3,
        *[("the kowtow mail", "the kowtow mail")] * 40,
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    actual = sorted(
        check_and_collect(sanitise(documents(spark, rows)), "doc_id", "text", "spans")
    )
    assert [text for _, text, _ in actual] == [text for _, text in cases]
    assert list(map(tuple, actual[0][2])) == [
        ("term", 4, 12, "kow*"),
        ("email", 19, 33, "[EMAIL]"),
        ("term", 35, 39, "[REMOVED]"),
    ]


def assert_sanitised(spark, cases: list[tuple[str, str]]) -> None:
    result_df = sanitise(documents(spark, enumerate(text for text, _ in cases)))
    assert_same_rows(
        check_and_collect(result_df, "doc_id", "text"),
        enumerate(text for _, text in cases),
    )


def test_redacts_identifying_terms_regardless_of_distance_to_entity(spark):
    body = " the" * 500
    cases = [
        (f"Kowalski{body} one jk@example.org", f"[REMOVED]{body} one [EMAIL]"),
        (f"Kowalski{body} two jk@example.org", f"[REMOVED]{body} two [EMAIL]"),
        # Another identifier appears between the address and the name.
        ("an@example.org 10.0.0.1 Nowak", "[EMAIL] [IP] [REMOVED]"),
        ("an@example.org 10.0.0.2 Nowak", "[EMAIL] [IP] [REMOVED]"),
        *[("the one two", "the one two")] * 40,
    ]
    assert_sanitised(spark, cases)


def test_term_frequency_excludes_masked_occurrences(spark):
    cases = [
        ("Nowak one nowak@example.org", "[REMOVED] one [EMAIL]"),
        ("Nowak two nowak@example.org", "[REMOVED] two [EMAIL]"),
        *[("nowak@example.org", "[EMAIL]")] * 6,
        *[("one two", "one two")] * 40,
    ]
    assert_sanitised(spark, cases)


def test_smooths_disclosure_score_for_entity_in_single_text(spark):
    cases = [
        # Smoothing lowers disclosure scores: "Zielinski" from 1 to 0.87, "rare" from 0.79 to 0.74.
        ("the rare Zielinski z@example.org", "the rare [REMOVED] [EMAIL]"),
        *[("the rare", "the rare")] * 2,
        *[("the Nowak 10.1.2.3", "the [REMOVED] [IP]")] * 5,
        *[("the mail", "the mail")] * 192,
    ]
    assert_sanitised(spark, cases)


def test_does_not_shuffle_common_terms_or_texts_without_identifiers(
    spark, shuffled_bytes
):
    body = generate_text("common", 400)
    texts = [f"{body} user{n}@example.org" if n % 20 == 0 else body for n in range(600)]
    n_bytes = sum(len(text.encode()) for text in texts)
    assert shuffled_bytes(sanitise(documents(spark, enumerate(texts)))) < n_bytes / 4


@pytest.mark.parametrize(
    "n_common", [1, personal_data.MAX_COMMON_FORMS], ids=["none", "all"]
)
def test_redacts_edge_case_rows_by_text_regardless_of_common_form_limit(
    spark, monkeypatch, n_common
):
    monkeypatch.setattr(personal_data, "MAX_COMMON_FORMS", n_common)
    cases = [
        # "Nowak" is too common to identify the IP address, but does identify the email address.
        (None, "Nowak an@example.org 10.0.0.1", "[REMOVED] [EMAIL] [IP]", 3),
        *[(1, "the Nowak an@example.org", "the [REMOVED] [EMAIL]", 2)] * 7,
        (1, "the Nowak 10.0.0.256", "the Nowak 10.0.0.256", 0),
        (1, None, None, 0),
        (None, None, None, 0),
        (2, "", "", 0),
        (3, "10.0.0.2", "[IP]", 1),
        *[(4, "the mail", "the mail", 0)] * 60,
    ]
    result_df = sanitise(documents(spark, [case[:2] for case in cases]))
    actual = [
        (*row, len(spans))
        for *row, spans in check_and_collect(result_df, "doc_id", "text", "spans")
    ]
    assert_same_rows(actual, [(doc_id, *expected) for doc_id, _, *expected in cases])
