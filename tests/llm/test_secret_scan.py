"""Tests for secret scanning. All credentials, keys and digests are synthetic."""

import base64
import hashlib
import random
import re
import string
import time
import uuid
from dataclasses import replace

import pyarrow as pa
import pytest

from reelrank.llm.secret_scan import SecretScanner, read_vocabulary
from tests.llm.documents import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

# Secret kind -> (regex, capture group to length-check, minimum length).
REFERENCE_FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def plain_secrets(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(read_vocabulary())


def get_flagged_values(scanner, values):
    results = scanner.spans(pa.array([f"é {value} ." for value in values]))
    return [
        value
        for value, spans in zip(values, results, strict=True)
        if any(span[0] == "random" for span in spans)
    ]


def test_known_formats_match_reference_regexes(scanner):
    rng = random.Random(0)
    parts = [
        *"\"' :=é😀\n.",
        "Token",
        "ſecret",
        "toKen",
        "API_KEY=",
        "passwd: ",
        "AKIA",
        "Z9" * 4,
        "0a" * 6,
        "1" * 11,
    ]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(20_000)]
    results = [
        [span[:3] for span in spans if span[0] != "random"]
        for spans in scanner.spans(pa.array(texts))
    ]
    assert results == list(map(plain_secrets, texts))
    assert {span[0] for spans in results for span in spans} == REFERENCE_FORMATS.keys()


@pytest.mark.parametrize("length", [24, 40, 300])
@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + extra_chars
        for extra_chars in ("", "+/", "-_")
    ],
)
def test_detects_random_keys_with_high_recall(scanner, alphabet, length):
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for rng in [random.Random(length)] * 500
    ]
    assert len(get_flagged_values(scanner, keys)) >= 0.98 * len(keys)


def test_does_not_flag_words_names_digests_or_identifiers(scanner):
    digest = hashlib.sha512(b"made up")
    excluded_by_token_ratio = [
        *(
            "getUserAccountByEmail2",
            "AbstractSingletonProxyFactoryBean",
            "MAX_CONNECTION_POOL_SIZE_V2",
        ),
        *(
            "/usr/local/lib/python3/site-packages",
            "state-of-the-art-results-2024",
            "to" * 30 + "_1",
        ),
    ]
    excluded_by_format = [
        *(
            digest.hexdigest().upper(),
            f"sha512-{base64.b64encode(digest.digest()).decode()}",
        ),
        *(
            str(uuid.UUID(bytes=digest.digest()[:16])),
            "01HZX3Q8W5T7K9M2N4P6R8S0VB",
            "4716-2093-8457-1926-3057",
        ),
        *(
            "Szczebrzeszynkrzywoprzysk",
            f"data:image/png;base64,{base64.b64encode(digest.digest()).decode()}",
        ),
    ]
    assert (
        get_flagged_values(scanner, excluded_by_token_ratio + excluded_by_format) == []
    )
    assert (
        get_flagged_values(
            replace(scanner, max_chars_per_token=99),
            excluded_by_token_ratio + excluded_by_format,
        )
        == excluded_by_token_ratio
    )


def test_detects_keys_but_not_identifiers_in_paths_and_names(scanner):
    key = "q7Zp0XvK2mRw9LtYc4HbN8dJ"
    identifier = uuid.UUID(bytes=hashlib.md5(b"made up").digest())
    texts_with_key = [
        f"https://example.com/services/incoming-notifications/production/{key}",
        f"production_database_connection_{key}_backup",
        f"objects/{'0123456789abcdef' * 2}/{key}",
        f"{identifier}/{key}",
    ]
    for text, spans in zip(
        texts_with_key, scanner.spans(pa.array(texts_with_key)), strict=True
    ):
        assert [
            text[start:end] for kind, start, end, *_ in spans if kind == "random"
        ] == [key]
    texts_with_id = [
        f"user_{identifier}",
        f"v2/{identifier}/edit",
        f"md5/{identifier.hex.upper()}",
    ]
    assert (
        get_flagged_values(scanner, [*texts_with_id, "id-01HZX3Q8W5T7K9M2N4P6R8S0VB"])
        == []
    )


@pytest.mark.parametrize("signs", ["+/", "-_"])
def test_detects_entire_key_with_separators_in_long_path(scanner, signs):
    alphabet = string.ascii_letters + string.digits + signs
    path = "services/incoming-notifications/production/" * 2
    candidates = (
        "".join(rng.choices(alphabet, k=40)) for rng in [random.Random(1)] * 600
    )
    keys = [key for key in candidates if re.search("[/_-]", key)]
    texts = [f"{path}{key}/settings" for key in keys]
    results = scanner.spans(pa.array(texts))
    expected = [(len(path), len(path) + 40)]
    assert (
        sum([span[1:3] for span in spans] == expected for spans in results)
        >= 0.98 * len(keys)
        > 200
    )
    assert (
        get_flagged_values(scanner, [f"{path}v2/a/07/b3/x9/2024/01/05/q/settings"])
        == []
    )


@pytest.mark.parametrize(
    ("size", "width", "newline"),
    [(100, 64, "\n"), (130, 64, "\r\n"), (119, 76, "\n    ")],
)
def test_detects_every_line_of_wrapped_key(scanner, size, width, newline):
    encoded = base64.b64encode(random.Random(size).randbytes(size)).decode()
    lines = [encoded[start : start + width] for start in range(0, len(encoded), width)]
    texts = [
        newline.join(["key:", *key_lines, "Regards"])
        for key_lines in (lines, lines[:2])
    ]
    for text, spans, key_lines in zip(
        texts, scanner.spans(pa.array(texts)), (lines, lines[:2]), strict=True
    ):
        assert [text[start:end] for _, start, end, *_ in spans] == key_lines


def test_spans_use_code_point_offsets_and_overlaps_are_masked_once(spark, scanner):
    key = "q7Zp0XvK2mRw9LtYc4HbN8dJ"
    digest = "0123456789abcdef" * 2
    text = (
        f"😀 use {key}, Token = '{digest}' or AKIA{'Z' * 16}; secret: {key} pass=short"
    )
    (row,) = scanner.scan(create_documents_df(spark, [(1, text)]), mask="*").collect()
    assert [(span.kind, text[span.start : span.end]) for span in row.spans] == [
        ("random", key),
        ("assign", f"Token = '{digest}"),
        ("hex", digest),
        ("access", f"AKIA{'Z' * 16}"),
        ("assign", f"secret: {key}"),
    ]
    assert row.text == "😀 use *, Token = '*' or *; secret: * pass=short"


def test_passes_through_edge_case_rows_and_scans_entire_long_text(spark, scanner):
    long_text = generate_text(1, 200_000) + " passwd=at-the-end"
    result_df = scanner.scan(
        create_documents_df(
            spark,
            [*make_edge_case_rows(), (1, long_text), (2, long_text)],
            partitions=1,
        ),
        mask="",
    )
    expected = [(doc_id, 0, text or "") for doc_id, text in make_edge_case_rows()] + [
        (n, 1, long_text[:-10]) for n in (1, 2)
    ]
    assert sort_rows(
        result_df.selectExpr("doc_id", "size(spans)", "text")
    ) == sort_rows(expected)
    assert scanner.scan(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "aB",
        "token ",
        "token=a ",
        " ",
        "0-",
        "AKIA ",
        "AF",
        "/pathOfOrdinaryLongWords",
    ],
)
def test_scans_long_repetitive_input_in_linear_time(scanner, unit):
    start_time = time.process_time()
    scanner.spans(pa.array(["token" + unit * 200_000 + "Z9"]))
    assert time.process_time() - start_time < 5
