from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.llm.mixing import SourceMixer, cyclic_weights
from tests.llm.documents import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SOURCES = ["hot"] * 10 + ["a", "a", "é", "é", "z", "z", None, None, None]
ROWS = [
    *(
        (
            doc_id,
            generate_text(doc_id, doc_id % 40),
            None,
            SOURCES[doc_id % len(SOURCES)],
        )
        for doc_id in range(800)
    ),
    (800, "tiny source", None, "B"),
    (801, None, None, "wordless"),
]
BUDGETS = (0.2, 1.0, 4.0)


def compute_reference_targets(sizes, budget):
    """Cap sources at their upsampling limit and redistribute the remaining budget until none exceeds it."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        targets |= capped or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


@pytest.fixture(scope="module")
def assigned(spark):
    return (
        SourceMixer(cyclic_weights((5, 2, 1)))
        .assign(create_documents_df(spark, ROWS), BUDGETS)
        .collect()
    )


@pytest.mark.parametrize("budget", BUDGETS)
def test_sampled_sizes_are_within_half_a_document_of_targets(assigned, budget):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    targets = compute_reference_targets(sizes, budget)
    rows = [row for row in assigned if row.budget == budget]
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.size == len(split_words(ROWS[row.doc_id][1])) and 0 <= row.copies <= 3
        )
        sampled_sizes[row.source] += row.size * row.copies
    assert len(rows) == len(ROWS)
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )


def test_smaller_budget_mix_is_subset_of_larger(assigned):
    copies = {(row.doc_id, row.budget): row.copies for row in assigned}
    assert all(
        copies[doc_id, 0.2] <= copies[doc_id, 1.0] <= copies[doc_id, 4.0]
        for doc_id, *_ in ROWS
    )


def test_mix_is_independent_of_partitioning_and_bucket_size(spark, assigned):
    docs_df = create_documents_df(spark, ROWS[::-1], partitions=7).withColumn(
        "tags", F.create_map(F.lit(1), F.lit(2))
    )
    mixed_df = SourceMixer(cyclic_weights((5, 2, 1)), bucket_bits=4).mix(docs_df)
    assert mixed_df.columns == docs_df.columns
    expected = Counter({row.doc_id: row.copies for row in assigned if row.budget == 1})
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_assigns_edge_case_rows_and_excludes_unweighted_sources(spark):
    rows = [*make_edge_case_rows(), (1, generate_text(1), None, "unwanted")]
    result_df = (
        SourceMixer(F.when(F.col("source").isNull(), 1))
        .assign(create_documents_df(spark, rows), [9])
        .select("doc_id", "copies")
    )
    assert sort_rows(result_df) == sort_rows(
        (row[0], 0 if row[0] == 1 else 3) for row in rows
    )


def test_threshold_sampling_matches_sort_and_cumulative_sum(spark, assigned):
    hash_by_id = dict(
        create_documents_df(spark, ROWS)
        .selectExpr("doc_id", "xxhash64(0, doc_id, text) >>> 4")
        .collect()
    )
    sorted_rows = sorted(
        (row for row in assigned if row.budget == 1),
        key=lambda row: hash_by_id[row.doc_id],
    )
    for source in set(SOURCES):
        rows = [row for row in sorted_rows if row.source == source]
        full_copies, remaining = divmod(round(rows[0].target), rows[0].source_size)
        for row in rows:
            assert row.size == 0 or row.copies == full_copies + (
                2 * remaining > row.size
            )
            remaining -= row.size


def test_source_of_identical_rows_meets_target(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "w " * 50, None, "a")] * 1000
        + [(n, "w " * 50, None, "b") for n in range(2, 1002)],
    )
    mixer = SourceMixer(cyclic_weights((5, 2, 1)))
    assert dict(mixer.assign(docs_df).groupBy("source").sum("copies").collect()) == {
        "a": 1429,
        "b": 571,
    }
    assert dict(mixer.mix(docs_df).groupBy("source").count().collect()) == {
        "a": 1429,
        "b": 571,
    }
