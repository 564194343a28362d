import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from reelrank.llm.buffers import ROW_OVERHEAD_BYTES, hash_spans, joined, slice_batches


@pytest.mark.parametrize(
    "prepare", [lambda texts: texts, pc.ascii_lower, pc.utf8_lower]
)
@pytest.mark.parametrize("ending", [b"", b"\n"])
def test_slices_respect_size_limit_and_preserve_all_texts(prepare, ending):
    rng = random.Random(0)
    texts = [rng.choice([None, "", "é" * i, f"word {i}"]) for i in range(300)]
    actual = []
    for batch in slice_batches([pa.record_batch({"text": texts})], size=1000):
        data, offsets = joined(prepare(batch["text"]), ending)
        actual += [data[start:end].tobytes() for start, end in pairwise(offsets)]
        assert (
            offsets[-2] + (ROW_OVERHEAD_BYTES - len(ending)) * (len(batch) - 1) < 1000
        )
    assert actual == [(text or "").encode() + ending for text in texts]


def test_span_hashes_match_iff_bytes_match():
    data = np.random.default_rng(0).choice(
        np.array([0, 97], np.uint8), 400, p=[0.9, 0.1]
    )
    starts, ends = np.array(
        [(start, start + length) for start in range(350) for length in range(40)]
    ).T
    contents = [
        data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
    ]
    hashes = hash_spans(data, starts, ends).tolist()
    assert (
        len(set(contents))
        == len(set(hashes))
        == len(set(zip(contents, hashes, strict=True)))
    )
