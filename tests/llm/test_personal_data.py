"""Tests that PII detection matches the reference regexes and that only terms with high disclosure risk are redacted.

Disclosure risk is estimated from the corpus. All addresses, numbers and names here are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from cellcast.llm import queries
from cellcast.llm.personal_data import DisclosurePolicy, find_risky_terms, sanitise
from cellcast.sources.tables import read_table
from tests.llm.samples import documents, nothing_fits_a_broadcast, make_sentence
from tests.support import get_physical_plan, rows, table


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def test_entities_match_reference_patterns_on_random_texts(spark):
    fragments = [
        *"@.+-_ ()a😀\n",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "x@y.zz",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    rng = random.Random(0)
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)),
    ]
    for (_, spans, _), text in zip(
        rows(sanitise(documents(spark, enumerate(texts)))), texts, strict=True
    ):
        assert [
            span[:3] for span in spans if span.kind != "term"
        ] == find_reference_spans(text), text


def test_handles_edge_case_rows(spark):
    long_text = "7" * 300_000 + " @ " + "a" * 300_000 + " b@c" + ".d" * 50_000
    records = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "1.2.3.4 " * 5000),
        (None, "😀 a@b.cc"),
        (None, "😀 a@b.cc"),
    ]
    actual = [
        (doc_id, len(spans), text)
        for doc_id, spans, text in rows(sanitise(documents(spark, records)))
    ]
    assert actual == [
        (1, 0, ""),
        (2, 0, ""),
        (3, 1, long_text[:600_004] + "[email]"),
        (4, 5000, "[ip] " * 5000),
        *[(None, 1, "😀 [email]")] * 2,
    ]
    assert sanitise(documents(spark, [])).count() == 0


@pytest.fixture
def town(spark):
    """Return a corpus in which "oboist Quibble" always co-occurs with the same email address.

    Quibble is the only woodwind player but not the only musician, so "woodwind" is identifying and "musician" is not.
    """
    texts = [
        f"{make_sentence(seed, 3)} the oboist Quibble, q1@mail.example"
        for seed in range(6)
    ]
    texts += [
        "Ask QUIBBLE tomorrow",
        *[f"zanzibar {make_sentence(50, 3)} 10.0.0.1"] * 5,
    ]
    texts += [f"the drummer {make_sentence(seed)}" for seed in range(100, 288)]
    return documents(spark, enumerate(texts))


def test_disclosure_is_mutual_information_over_information_content(town):
    expected = math.log(6 * 200 / (6 * 7)) / math.log(200 / 6)
    disclosures = dict(
        rows(
            find_risky_terms(town, DisclosurePolicy(max_disclosure=-1.0)).select(
                "term", "disclosure"
            )
        )
    )
    assert disclosures["quibble"] == pytest.approx(expected) and disclosures[
        "oboist"
    ] == pytest.approx(1)
    assert disclosures["the"] < 0.05 and "zanzibar" not in disclosures


def test_redacts_all_occurrences_of_risky_terms(town):
    with nothing_fits_a_broadcast():
        sanitised_rows = rows(sanitise(town))
    assert (
        sanitised_rows[0][2]
        == f"{make_sentence(0, 3)} the [removed] [removed], [email]"
    )
    assert sanitised_rows[6][1:] == (
        [("term", 4, 11, "[removed]")],
        "Ask [removed] tomorrow",
    )
    assert sanitised_rows[7][2] == f"zanzibar {make_sentence(50, 3)} [ip]"
    assert not any(spans for _, spans, _ in sanitised_rows[12:])


@pytest.mark.parametrize("near", [0, 6])
def test_flags_name_in_greeting_that_cooccurs_with_email_in_signature(spark, near):
    signature = f"{make_sentence(99, 20)} q1@mail.example"
    texts = [
        f"Dear Quibble, {make_sentence(seed, 40)} {signature}"
        + " Quibble" * (seed < near)
        for seed in range(10)
    ]
    texts += [f"Dear {make_sentence(seed)}" for seed in range(100, 290)]
    disclosures = dict(
        rows(
            find_risky_terms(documents(spark, enumerate(texts))).select(
                "term", "disclosure"
            )
        )
    )
    assert disclosures.get("quibble") == pytest.approx(1) and "dear" not in disclosures


def test_replaces_term_with_first_safe_generalisation(spark, town):
    taxonomy_rows = [
        ("Oboist", ["woodwind", "musician", "person"]),
        ("drummer", ["musician", "person"]),
        ("x", None),
    ]
    sanitised_df = sanitise(
        town, taxonomy=table(spark, taxonomy_rows, "term string, broader array<string>")
    )
    assert (
        sanitised_df.where("doc_id = 0").first().text
        == f"{make_sentence(0, 3)} the musician [removed], [email]"
    )


def test_query_avoids_python_udfs_and_matches_reference_span_digests(spark, data_dir):
    report_df = queries.personal_data_spans(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))
    records = rows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    for (doc_id, *counts, digest, spans), (expected_id, text) in zip(
        rows(report_df), records, strict=True
    ):
        expected = find_reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert (doc_id, counts) == (
            expected_id,
            [sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS],
        )
        assert digest == hashlib.sha256(
            serialised_spans.encode()
        ).hexdigest() and spans.startswith(serialised_spans)
