"""Byte-level BPE encoding for batches of text, calling the tokenizer only once per distinct word.

A byte-level BPE tokenizer never merges across a space that follows a visible character, across a single line feed, or
between a letter and a following comma or period. Texts are split at these boundaries, so concatenating the token IDs of
the pieces gives the same result as encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelrank.llm.buffers import byte_lookup_table, to_binary_array, joined
from reelrank.operators.matrices import lengths_to_offsets

ID_TYPE = np.dtype("<u4")
MAX_CACHED_PIECES = 400_000

_MAX_CACHED_PIECE_LENGTH = 24
_VISIBLE_ASCII_BYTES = byte_lookup_table(range(0x21, 0x7F))
# UTF-8 lead bytes of the two-byte characters from U+00C0 onward, none of which is whitespace.
_LETTER_LEAD_BYTES = byte_lookup_table(range(0xC3, 0xE0))
_ASCII_LETTER_BYTES = byte_lookup_table(string.ascii_letters.encode())
_SENTENCE_END_BYTES = byte_lookup_table(b".!?\n")
# Latin and Cyrillic words, which the pre-tokenizer would not split any further before BPE merging.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

# The vocabulary's byte-to-character mapping: printable bytes map as in Latin-1, the rest to U+0100 onward.
_PRINTABLE_BYTES = byte_lookup_table(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE_BYTES, np.arange(256), 255 + np.cumsum(~_PRINTABLE_BYTES)
).astype("<u2")


def read_tokenizer(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Read and validate a byte-level BPE tokenizer's JSON definition from ``directory`` (default: TOKENIZER_DIR)."""
    definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_valid = all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    if not (is_plain_byte_level and added_tokens_valid) or any(
        config[step] for step in ("normalizer", "truncation", "padding")
    ):
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
    return definition


@dataclass(frozen=True)
class TokenBatch:
    """The concatenated token ``ids`` of several texts, with the texts' ``offsets`` and the sentence end positions."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray

    @classmethod
    def concatenate(cls, batches: list[TokenBatch]) -> TokenBatch:
        """Concatenate consecutive token batches into one."""
        batches_with_starts = list(
            zip(
                batches,
                lengths_to_offsets([len(batch.ids) for batch in batches]),
                strict=False,
            )
        )
        return cls(
            np.concatenate([batch.ids for batch in batches]),
            np.concatenate(
                [
                    [0],
                    *(
                        batch.offsets[1:] + start
                        for batch, start in batches_with_starts
                    ),
                ]
            ),
            np.concatenate(
                [batch.sentence_ends + start for batch, start in batches_with_starts]
            ),
        )


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    whitespace = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    whitespace = whitespace[
        _VISIBLE_ASCII_BYTES[padded[whitespace - 1]]
        | _LETTER_LEAD_BYTES[padded[whitespace - 2]]
    ]
    line_starts = whitespace[data[whitespace] == ord("\n")] + 1
    line_starts = line_starts[
        (_VISIBLE_ASCII_BYTES | _LETTER_LEAD_BYTES)[padded[line_starts]]
    ]
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.concatenate(
            [
                offsets,
                whitespace,
                line_starts,
                punctuation[_ASCII_LETTER_BYTES[padded[punctuation - 1]]],
            ]
        )
    ] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """A tokenizer wrapper that caches the token IDs of the first ``MAX_CACHED_PIECES`` short pieces it encodes."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}

    def _encode_words(self, words: pa.Array) -> list[bytes]:
        """Encode plain words directly with the BPE model, which takes half the time of the full pipeline."""
        data, offsets = joined(words)
        mapped_text = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        token_lists = (
            tokenize(mapped_text[start:end])
            for start, end in pairwise(offsets.tolist())
        )
        return [
            array(ID_TYPE.char, [token.id for token in tokens]).tobytes()
            for tokens in token_lists
        ]

    def _encode_others(self, pieces: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(piece, add_special_tokens=False)
            for piece in pieces.to_pylist()
        )
        return [array(ID_TYPE.char, encoding.ids).tobytes() for encoding in encodings]

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token IDs of distinct pieces, encoding any cache misses."""
        texts = pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._known.get, texts), object, len(texts))
        misses = np.flatnonzero(~packed_ids.astype(bool))
        is_plain_word = pc.match_substring_regex(
            pieces.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_plain_word], self._encode_words),
            (misses[~is_plain_word], self._encode_others),
        ):
            packed_ids[indices] = np.array(encode(pieces.take(indices)), object)
        cacheable = misses[
            pc.binary_length(pieces).to_numpy()[misses] <= _MAX_CACHED_PIECE_LENGTH
        ]
        to_cache = cacheable[: MAX_CACHED_PIECES - len(self._known)]
        self._known.update(zip(texts[to_cache], packed_ids[to_cache], strict=True))
        return pa.array(packed_ids, pa.large_binary())

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Encode each text to token IDs without adding special tokens. A null text yields no tokens."""
        data, offsets = joined(texts)
        boundaries = _find_piece_boundaries(data, offsets)
        pieces = pc.dictionary_encode(to_binary_array(data, boundaries))
        packed_ids, token_offsets = joined(
            self._look_up(pieces.dictionary.cast(pa.string())).take(pieces.indices)
        )
        token_offsets //= ID_TYPE.itemsize
        is_sentence_end = _SENTENCE_END_BYTES[data[boundaries[1:] - 1]]
        return TokenBatch(
            packed_ids.view(ID_TYPE),
            token_offsets[boundaries.searchsorted(offsets)],
            token_offsets[1:][is_sentence_end],
        )
