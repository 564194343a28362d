"""Detect secrets by known formats and by how poorly a tokenizer's vocabulary compresses them.

A vocabulary trained on ordinary text encodes words, paths and code identifiers at three or more characters per token.
It has no merges for a random string, which averages little more than one. Unlike a count of distinct characters, this
ratio distinguishes ``getUserAccountByEmail2`` from a key of the same length. Digests and IDs are also random but are
not sensitive, so their known patterns are excluded first.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reelrank.llm.buffers import slice_batches
from reelrank.llm.corpus import text_or_empty

RANDOM_KIND = "random"

# Formats reported regardless of compression ratio, as kind -> (pattern, minimum length of the ``value`` group).
SECRET_FORMATS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}

# Digests and identifiers that are exempt from the randomness check.
ALLOWLIST_PATTERNS = {
    "hexadecimal digest": r"(?:0x)?(?:[0-9a-f]+|[0-9A-F]+)",
    "integrity digest": r"(?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*",
    "UUID": r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "number or date": r"[0-9+/_-]+",
    "word of any language": r"[A-Z]?[a-z]+|[A-Z]+",
}

# Allowlisted IDs that are also recognized inside a longer name or path.
_EMBEDDED_ID_PATTERN = rf"(?<![^/_-])(?:{ALLOWLIST_PATTERNS['UUID']}|{ALLOWLIST_PATTERNS['ULID']}|[0-9A-F]{{24,}}+)(?![^/_-])"
# Words and IDs, with their separators, that delimit a key within a path or name. Keys rarely contain such a word.
_BENIGN_SEGMENT_PATTERN = rf"(?:^|[/_-])(?:(?:{ALLOWLIST_PATTERNS['UUID']}|{ALLOWLIST_PATTERNS['ULID']}|[0-9A-Fa-f]{{24,}}+|[A-Z]?[a-z]{{4,}}+)(?:[/_-]|$))++"
# A full line of Base64 after a line break, and the line widths used by PEM, OpenSSH and MIME.
_CONTINUATION_LINE_PATTERN = re.compile(
    r"\r?\n[ \t]*+(?P<line>[A-Za-z0-9+/]++={0,2})(?=\r?\n|\Z)"
)
_WRAP_WIDTHS = (64, 70, 76)

# Pre-tokenization regex used with the public byte-level BPE rank files.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DATA_URI_MARKER = ";base64,"
# BPE merging is quadratic in the length of an unbroken word, so long strings are encoded in chunks of this size.
_STRETCH = 256

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "chars_per_token": pa.float64(),
    }
)


def read_vocabulary(
    name: str = "byte_bpe_50k.tiktoken", directory: str | None = None
) -> bytes:
    """Read a tiktoken rank file from ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


@dataclass(frozen=True)
class SecretScanner:
    """Detects ``SECRET_FORMATS`` matches and random strings, using a ``vocabulary`` from ``read_vocabulary``.

    A candidate is a sequence of at least ``min_length`` characters from the Base64 alphabets. It is flagged as random
    if its ratio is below ``max_chars_per_token``, unless it matches ``ALLOWLIST_PATTERNS``, is the payload of a data
    URI, or overlaps the value of a format match.

    Words in a path or name can hide a key, while an embedded ID can cause a false positive. So if a candidate is not
    random as a whole, or contains an ID or a format's value, the segments between its words and IDs are checked,
    falling back to their pieces between ``/_-``. The last line of a key wrapped at a standard width may be too short
    to classify, so it is flagged along with the preceding line.
    """

    vocabulary: bytes
    min_length: int = 20
    max_chars_per_token: float = 1.75

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.vocabulary.splitlines())
        }
        return tiktoken.Encoding(
            "secrets",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @property
    def _candidate(self) -> str:
        return f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"

    def chars_per_token(self, value: str) -> float:
        """Return the average number of characters per token for a non-empty string."""
        chunks = (
            value[start : start + _STRETCH] for start in range(0, len(value), _STRETCH)
        )
        return len(value) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _formatted(self, kind: str, text: str) -> Iterator[tuple]:
        pattern, min_value_length = SECRET_FORMATS[kind]
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match["value"]) >= min_value_length:
                yield kind, *match.span(), match.start("value"), self.chars_per_token(
                    match["value"]
                )

    def _random(self, text: str, format_spans: list[tuple]) -> Iterator[tuple]:
        covered = bytearray(len(text))
        allowlist = re.compile("|".join(ALLOWLIST_PATTERNS.values()))
        for _, _, end, start, _ in format_spans:
            covered[start:end] = b"\1" * (end - start)

        def scan_span(
            start: int, end: int, threshold: float = self.max_chars_per_token
        ) -> list[tuple]:
            if (
                allowlist.fullmatch(text, start, end)
                or covered.find(1, start, end) >= 0
            ):
                return []
            ratio = self.chars_per_token(text[start:end])
            return (
                [(RANDOM_KIND, start, end, start, ratio)] if ratio < threshold else []
            )

        def scan_segment(start: int, end: int) -> list[tuple]:
            # Short pieces such as "v2/a/07" also compress poorly, but unlike keys they are not mixed-case.
            part = text[start:end]
            spans = (
                scan_span(start, end)
                if len(part) >= self.min_length and part.lower() != part != part.upper()
                else []
            )
            return spans or [
                span
                for match in piece_regex.finditer(text, start, end)
                for span in scan_span(*match.span())
            ]

        def scan_last_line(candidate: re.Match) -> list[tuple]:
            match = (
                len(candidate[0]) in _WRAP_WIDTHS
                and not candidate[0].endswith("=")
                and _CONTINUATION_LINE_PATTERN.match(text, candidate.end())
            )
            return (
                scan_span(*match.span("line"), math.inf)
                if match and len(match["line"]) < len(candidate[0])
                else []
            )

        piece_regex = re.compile(f"[A-Za-z0-9+]{{{self.min_length},}}={{0,2}}")
        last_end = 0
        for candidate in re.finditer(self._candidate, text):
            if (
                candidate.start() < last_end
                or allowlist.fullmatch(candidate[0])
                or text.endswith(_DATA_URI_MARKER, 0, candidate.start())
            ):
                continue
            if not re.search(_EMBEDDED_ID_PATTERN, candidate[0]) and (
                spans := scan_span(*candidate.span())
            ):
                spans += scan_last_line(candidate)
                last_end = spans[-1][2]
                yield from spans
            else:
                boundaries = (
                    candidate.start() + offset
                    for match in re.finditer(_BENIGN_SEGMENT_PATTERN, candidate[0])
                    for offset in match.span()
                )
                for start, end in batched(
                    [candidate.start(), *boundaries, candidate.end()], 2
                ):
                    yield from scan_segment(start, end)

    def spans(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the secret spans in each text, prefiltering rows with Arrow's faster regex engine."""
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in range(len(texts))]

        def find_matching_rows(pattern: str) -> list[int]:
            return pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist()

        for kind, (pattern, _) in SECRET_FORMATS.items():
            for row in find_matching_rows(pattern):
                spans_by_row[row] += self._formatted(kind, strings[row])
        for row in find_matching_rows(self._candidate):
            spans_by_row[row] = [
                *spans_by_row[row],
                *self._random(strings[row], spans_by_row[row]),
            ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def scan(self, docs: DataFrame, mask: str | None = None) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans``: (kind, start, end, value_start, chars_per_token).

        Offsets are in code points and ends are exclusive. An assignment's span starts at its key, and the secret itself
        starts at ``value_start``. Matches of one format are leftmost and non-overlapping, but different formats may
        overlap. Spans are sorted by start, with ties in ``SECRET_FORMATS`` order. If ``mask`` is given, an additional
        ``text`` column has each secret replaced by it, with overlapping secrets merged into one replacement.

        Null or empty text yields no spans and an empty masked text. Long texts are scanned in full, in linear time.
        Duplicate rows and null IDs are preserved, other columns are ignored, and empty input returns no rows. No
        shuffle is required.
        """
        # Workers cache broadcast values across tasks, so the scanner's encoding is reused rather than rebuilt.
        broadcast_scanner = docs.sparkSession.sparkContext.broadcast(self)

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                spans = broadcast_scanner.value.spans(batch["text"])
                columns = {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
                if mask is not None:
                    rows = zip(batch["text"].to_pylist(), spans, strict=True)
                    columns["text"] = [
                        _mask_spans(text, row_spans, mask) for text, row_spans in rows
                    ]
                yield pa.record_batch(columns)

        schema = (
            f"doc_id bigint, spans array<{from_arrow_type(_SPAN_TYPE).simpleString()}>"
        )
        texts = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        return texts.mapInArrow(
            scan_batches, schema if mask is None else f"{schema}, text string"
        )


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    unmasked_parts, last_end = [], 0
    for start, end in sorted((start, end) for _, _, end, start, _ in spans):
        if start >= last_end:
            unmasked_parts.append(text[last_end:start])
        last_end = max(last_end, end)
    return mask.join([*unmasked_parts, text[last_end:]])
