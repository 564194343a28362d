"""Tests for PII detection. All addresses, numbers and credentials are synthetic."""

import random
import re
import time

import pytest

from reelrank.llm.entity_formats import ENTITY_FINDERS
from reelrank.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.documents import create_documents_df, make_edge_case_rows, generate_text


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(kind, text):
    pattern, is_valid = REFERENCE_RULES[kind]
    return [
        match.span() for match in re.finditer(pattern, text or "") if is_valid(match[0])
    ]


@pytest.mark.parametrize("kind", REFERENCE_RULES)
def test_entity_finders_match_reference_regexes(kind):
    rng, n_matches = random.Random(0), 0
    parts = [
        *"a@.. -+()é😀٣",
        "@b.c",
        "0",
        "1",
        "255",
        "256",
        ".7",
        ".0009",
        "4111",
        "11111111",
        "+1 ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=20))
        assert list(ENTITY_FINDERS[kind](text)) == find_reference_spans(kind, text)
        n_matches += len(find_reference_spans(kind, text))
    assert n_matches > 50


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1", "@a."])
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    for finder in ENTITY_FINDERS.values():
        list(finder(unit * 200_000 + " a@b.c"))
    assert time.process_time() - start_time < 5


def collect_spans_by_id(spark, rows, config=BootstrapConfig()):
    results = find_personal_data(create_documents_df(spark, rows), config).collect()
    texts = dict(rows)
    assert len(results) == len(rows)
    return {
        row.doc_id: [
            (span.kind, texts[row.doc_id][span.start : span.end], span.pattern is None)
            for span in row.spans
        ]
        for row in results
        if row.spans
    }


def test_bootstrapping_finds_unseen_identifiers_transitively(spark):
    def make_row(doc_id, phrase):
        return (
            doc_id,
            f"{generate_text(doc_id, 3)} x{'x' * doc_id} {phrase} y{'y' * doc_id}",
        )

    seeds = [make_row(n, f"call +44 20 7946 0{n:03}") for n in range(20)]
    local_call_rows = [make_row(20 + n, f"call 555-010{n}") for n in range(8)]
    hotline_rows = [make_row(30 + n, f"hotline 555-010{n}") for n in range(8)]
    order_rows = [make_row(50 + n, f"order 2024-{n:04}") for n in range(20)] + [
        make_row(70, "order +44 20 7946 0000")
    ] * 30
    rows = [
        *seeds,
        *local_call_rows,
        *hotline_rows,
        make_row(40, "hotline 0800/555000"),
        *order_rows,
        *make_edge_case_rows(),
    ]
    spans_by_id = collect_spans_by_id(spark, rows)
    assert spans_by_id[0] == [("phone", "+44 20 7946 0000", True)]
    assert spans_by_id[20] == spans_by_id[30] == [("phone", "555-0100", False)]
    assert spans_by_id[40] == [("phone", "0800/555000", False)]
    assert spans_by_id.keys() == {*range(28), *range(30, 38), 40, 70}


def test_six_pattern_chain_is_fully_discovered_and_matches_reference_scores(spark):
    value_groups = [
        [f"user{n}@example.com" for n in range(8)],
        *([f"id-{step}-{n}" for n in range(4)] for step in range(6)),
    ]
    edges = [
        (word, value)
        for step, word in enumerate("abcdef")
        for value in value_groups[step] + value_groups[step + 1]
    ]
    value_confidence, pattern_confidence = dict.fromkeys(value_groups[0], 1.0), {
        None: 1.0
    }
    for word in "abcdef" * 50:
        matched_values = [value for prefix, value in edges if prefix == word]
        pattern_confidence[f"{word} _"] = sum(
            value_confidence.get(value, 0) for value in matched_values
        ) / (len(matched_values) + 1)
        value_confidence |= {
            value: max(pattern_confidence[f"{word} _"], value_confidence.get(value, 0))
            for value in matched_values
        }

    docs_df = create_documents_df(spark, enumerate(map(" ".join, edges)))
    spans = [
        span
        for row in find_personal_data(
            docs_df, BootstrapConfig(min_confidence=0.005)
        ).collect()
        for span in row.spans
    ]
    assert len(spans) == len(edges)
    assert {span.pattern: span.confidence for span in spans} == pytest.approx(
        pattern_confidence, abs=0.01
    )


def test_secret_spans_cover_entire_assigned_value(spark):
    rows = enumerate(
        [
            "password = correcthorse.",
            'Secret: "hunter2!Xy#9zz"',
            f"token{' ' * 99}= abcdef",
            "a: nothing",
        ]
    )
    secrets_by_id = {
        doc_id: spans[0][1]
        for doc_id, spans in collect_spans_by_id(spark, list(rows)).items()
    }
    assert secrets_by_id == {0: "correcthorse", 1: "hunter2!Xy#9zz", 2: "abcdef"}


def test_spans_use_code_point_offsets_and_are_ordered_by_kind(spark):
    text = '😀 password=hunter2222, 4111 1111 1111 1111 é 192.0.2.1 b@example.com, a@example.com token = "abc123def"'
    assert collect_spans_by_id(spark, [(1, text)])[1] == [
        ("email", "b@example.com", True),
        ("email", "a@example.com", True),
        ("ip", "192.0.2.1", True),
        ("card", "4111 1111 1111 1111", True),
        ("secret", "hunter2222", False),
        ("secret", "abc123def", False),
    ]


def test_spans_map_to_correct_documents_in_large_batch(spark):
    rows = [(n, f"{'é ' * (20_000 + n)}user{n}@example.com") for n in range(60)]
    results = find_personal_data(
        create_documents_df(spark, rows, partitions=1)
    ).collect()
    assert {row.doc_id: [span[1:3] for span in row.spans] for row in results} == {
        doc_id: find_reference_spans("email", text) for doc_id, text in rows
    }
