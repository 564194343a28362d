import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelrank.llm import lexical_search
from reelrank.llm.lexical_search import LexicalIndex
from reelrank.llm.segments import (
    Bm25,
    SegmentSearcher,
    TermCounts,
    TopKCollector,
    build_segment,
    hash_terms,
)
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import ScratchSpace
from tests.llm.documents import (
    create_documents_df,
    sort_rows,
    null_last,
    make_edge_case_rows,
    generate_text,
)


def count_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force(rows, queries, k, k1=8, b=90):
    """Yield the expected top ``k`` BM25 hits by scoring every query against every document."""
    docs, query_terms = [
        (doc_id, terms) for doc_id, text in rows if (terms := count_terms(text))
    ], defaultdict(set)
    doc_freq = Counter(term for _, terms in docs for term in terms)
    n_tokens = sum(terms.total() for _, terms in docs)
    for item_id, text in queries:
        query_terms[item_id] |= set(count_terms(text))

    def score_doc(terms, query):
        length_norm = 100 - b + b * terms.total() * len(docs) // n_tokens
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query
        }
        return sum(
            idf[term] * (10**9 * tf // (1000 * tf + k1 * length_norm))
            for term in query
            if (tf := terms[term])
        )

    for item_id, query in query_terms.items():
        ranked = sorted(
            (-score_doc(terms, query), null_last(doc_id), doc_id)
            for doc_id, terms in docs
        )[:k]
        yield from (
            (item_id, rank, doc_id, -value)
            for rank, (value, _, doc_id) in enumerate(ranked, 1)
            if value
        )


def search(spark, rows, queries, k=10, bm25=Bm25(), **kwargs):
    queries_df = create_local_table(spark, queries, "item_id string, text string")
    with ScratchSpace(spark) as scratch:
        index = LexicalIndex.build(create_documents_df(spark, rows), scratch, bm25)
        return index.search(
            queries_df.withColumns(
                {name: F.lit("other") for name in ("terms", "doc_id")}
            ),
            k,
            **kwargs,
        )


@pytest.mark.parametrize(
    ("k", "k1", "b", "block"),
    [(10, 8, 90, 10**6), (3, 20, 0, 700)],
    ids=["usual", "in blocks"],
)
def test_rankings_match_brute_force(spark, monkeypatch, k, k1, b, block):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 30_000)
    rng = random.Random(0)
    duplicates = [
        (n, "A tie, a TIE and nothing but a tie")
        for n in [None, *rng.sample(range(2000, 3000), 200)]
    ]
    rows = [
        *((n, generate_text(n, rng.randrange(1, 150))) for n in range(400)),
        *duplicates,
        *make_edge_case_rows(),
    ]
    queries = [(f"q{n}", generate_text(n * 9, 3 * n)) for n in range(12)]
    queries += [
        ("tie", "tie"),
        ("tie", "tie"),
        ("odd", "ÜNÏ Ünï 😀_x"),
        ("odd", "One"),
        (None, generate_text(909)),
        ("", None),
    ]
    queries += [
        ("signs", "?! \x00"),
        ("absent", "zzz"),
        ("long", generate_text(906, 3000) + " " + "x" * 40_000),
    ]
    actual_df = search(spark, rows, queries, k, Bm25(k1, b), terms_per_block=block)
    assert actual_df.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sort_rows(actual_df) == sort_rows(brute_force(rows, queries, k, k1, b))


@pytest.mark.parametrize(
    ("rows", "queries"),
    [
        ([], [("q", "word")]),
        ([(1, None), (2, "...")], [("q", "word")]),
        ([(1, "word")], []),
        ([(n, "word") for n in range(600)] + [(600, None)] * 3, [("q", "word")]),
    ],
    ids=["no documents", "no terms", "no queries", "no weight"],
)
def test_returns_no_rows_without_positive_scores(spark, rows, queries):
    assert search(spark, rows, queries).collect() == []


def test_saved_index_can_be_extended_without_original_texts(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 30_000)
    initial_rows = [
        *((n, generate_text(n, 1 + n % 40)) for n in range(200)),
        *make_edge_case_rows(),
    ]
    new_rows = [
        *((n, generate_text(n, 3 * n)) for n in range(200, 260)),
        initial_rows[7],
        (None, None),
    ]
    queries = [(f"q{n}", generate_text(n * 31, 8)) for n in range(9)]
    path = str(tmp_path / "index [1]")
    with ScratchSpace(spark) as scratch:
        LexicalIndex.build(
            create_documents_df(spark, initial_rows), scratch, Bm25(20, 0)
        ).save(path)
    loaded = LexicalIndex.load(spark, path)
    assert loaded.ranking == Bm25(20, 0)
    with pytest.raises(AnalysisException, match="already exists"):
        loaded.save(path)
    with ScratchSpace(spark) as scratch:
        extended = loaded.extended(
            create_documents_df(spark, new_rows), scratch, Bm25()
        )
        actual_df = extended.search(
            create_local_table(spark, queries, "item_id string, text string")
        )
    assert sort_rows(actual_df) == sort_rows(
        brute_force(initial_rows + new_rows, queries, 10)
    )


@pytest.mark.parametrize(
    "gone",
    [[*range(0, 200, 3), *range(100, 160), 7, 7, None, -5], [], range(2000)],
    ids=len,
)
def test_rankings_after_deletion_match_brute_force_on_remaining_documents(
    spark, monkeypatch, gone
):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 3000)
    rows = [
        *((n, generate_text(n, 1 + n % 40)) for n in range(200)),
        (7, generate_text(31)),
        (9, None),
        *make_edge_case_rows(),
    ]
    queries = [(f"q{n}", generate_text(n * 31, 8)) for n in range(9)]
    with ScratchSpace(spark) as scratch:
        index = LexicalIndex.build(create_documents_df(spark, rows), scratch)
        index = index.without(
            create_documents_df(spark, [(doc_id, None) for doc_id in gone]), scratch
        )
        actual_df = index.search(
            create_local_table(spark, queries, "item_id string, text string")
        )
    remaining_rows = [row for row in rows if row[0] is None or row[0] not in gone]
    assert sort_rows(actual_df) == sort_rows(brute_force(remaining_rows, queries, 10))


@pytest.mark.parametrize(
    "texts", [[None, *(generate_text(n, 1 + n * 7 % 90) for n in range(60)), ""], ["?"]]
)
def test_restratifying_preserves_term_counts(texts):
    def get_postings(counts):
        return sorted(
            zip(
                counts.doc_ids[counts.document],
                counts.terms[counts.term],
                counts.frequency,
                strict=True,
            )
        )

    counts = TermCounts.of_texts(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    restratified = TermCounts.of_segment(
        counts.stratified(Bm25(), 60, 3000)
    ).stratified(Bm25(), 100, 90_000)
    assert get_postings(TermCounts.of_segment(restratified)) == get_postings(counts)


def test_search_scans_strata_by_descending_upper_bound_and_terminates_early():
    texts = [generate_text(n, 20 + n) for n in range(300)]
    segment = build_segment(
        pa.record_batch({"doc_id": range(300), "text": texts}), Bm25(), 300, 300 * 170
    )
    assert (
        len(segment.normalisers) > 100
        and len(segment.cell_strata) < len(segment.run_cells) / 10
    )
    terms = np.unique(hash_terms(pa.array([texts[7]]))[0])
    collector = TopKCollector(1)
    assert (
        SegmentSearcher(segment, Bm25()).search(
            terms, np.full(len(terms), 1000), collector
        )
        <= 8
    )
    assert collector.hits[2].tolist() == [7]


def test_segment_without_terms_matches_nothing():
    segment = build_segment(
        pa.record_batch({"doc_id": [1], "text": ["?"]}), Bm25(), 5, 50
    )
    collector = TopKCollector(1)
    assert (
        SegmentSearcher(segment, Bm25()).search(
            np.array([3]), np.array([1000]), collector
        )
        == 0
    )
