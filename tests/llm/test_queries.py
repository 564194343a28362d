"""Tests for the predefined corpus queries and the pipeline, using sample and empty tables."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelrank.llm import queries, queries_sql
from reelrank.llm.corpus import DOCUMENT_COLUMNS
from reelrank.llm.licenses import scan_licenses
from reelrank.llm.line_dedup import remove_repeated_lines
from reelrank.llm.quality_rules import apply_rules
from reelrank.llm.tokenizing import read_tokenizer
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize
from tests.compare import assert_matches_sql
from tests.llm.documents import (
    create_documents_df,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_personal_data import REFERENCE_RULES, find_reference_spans
from tests.llm.test_secret_scan import REFERENCE_FORMATS, plain_secrets
from tests.llm.test_toxicity import LABELS, ROWS


def read_rows_by_id(data_dir, table):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_join, queries_sql.JACCARD_COMPONENTS_SQL),
        (queries.exact_dedup, queries_sql.EXACT_DEDUP_SQL),
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
        (queries.lexical_search, queries_sql.BM25_TOP_K_SQL),
    ],
    ids=["jaccard_join", "exact_dedup", "line_dedup", "lexical_search"],
)
def test_query_matches_sql(spark, sample_folder, query, sql):
    assert_matches_sql(query(spark, sample_folder).toArrow(), sql, sample_folder)


def test_personal_data_digests_match_reference_spans(spark, sample_folder):
    docs = read_rows_by_id(sample_folder, "documents")
    for row in queries.personal_data(spark, sample_folder).collect():
        spans = {
            kind: find_reference_spans(kind, docs[row.doc_id]["text"])
            for kind in REFERENCE_RULES
        }
        expected = [
            f"{kind}:{start}:{end}" for kind in spans for start, end in spans[kind]
        ]
        assert [row[f"n_{kind}"] for kind in spans] == list(map(len, spans.values()))
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected


def test_secret_digests_match_reference_spans(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_rows_by_id(data_dir, "documents")
    rows = queries.secret_scan(spark, data_dir).collect()
    for row in rows:
        spans = plain_secrets(docs[row.doc_id]["text"])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in REFERENCE_FORMATS}
        ) == Counter(span[0] for span in spans)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
    assert len(rows) == len(docs) and any(row.spans for row in rows)


def test_quality_rules_agree_with_labels(spark, sample_folder):
    labels = read_rows_by_id(sample_folder, "labels")
    rows = queries.quality_rules(spark, sample_folder).collect()
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.base_failed and row.kept for row in rows)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert (
        np.mean([row.kept == labels[row.doc_id]["quality"] for row in eval_rows]) > 0.97
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity, "toxic"), (queries.quality_classifier, "quality")],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, tmp_path, query, label
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_rows_by_id(data_dir, "labels")
    rows = sorted(query(spark, data_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id][label] for row in held_out]) > 0.97
    )
    minority_class = int(label == "toxic")
    true_positives = sum(
        row.predicted == labels[row.doc_id][label] == minority_class for row in held_out
    )
    assert true_positives > 0.88 * sum(
        labels[row.doc_id][label] == minority_class for row in held_out
    )
    assert true_positives > 0.88 * sum(
        row.predicted == minority_class for row in held_out
    )

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    held_out_ids = {row.doc_id for row in held_out}
    flipped_labels = [
        (doc_id, label_row[label] ^ (doc_id in held_out_ids))
        for doc_id, label_row in labels.items()
    ]
    create_labels_df(spark, flipped_labels).toDF("doc_id", label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert sorted(query(spark, str(tmp_path)).collect()) == rows


def test_license_scan_flags_only_documents_with_license_text(spark, sample_folder):
    docs = read_rows_by_id(sample_folder, "documents")
    flagged_ids = {
        row.doc_id
        for row in queries.license_scan(spark, sample_folder).collect()
        if row.license
    }
    assert flagged_ids == {
        doc_id
        for doc_id, doc in docs.items()
        if re.search("[Ll]icense|rights reserved", doc["text"])
    }


def test_packing_checksums_match_token_chunks(spark, sample_folder):
    docs = read_rows_by_id(sample_folder, "documents")
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for row in queries.packing(spark, sample_folder).collect():
        token_ids = np.array(
            [
                *tokenizer.encode(
                    docs[row.doc_id]["text"], add_special_tokens=False
                ).ids,
                0,
            ],
            "<u4",
        )
        assert (row.doc_tokens, row.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[row.start :][: row.length]),
        )


@pytest.mark.parametrize("query", [queries.quality_rules, queries.license_scan])
def test_native_queries_avoid_python_udfs_and_shuffles(
    spark, sample_folder, capsys, query
):
    query(spark, sample_folder).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Exchange|Join", plan)
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]


def test_empty_tables_return_empty_results(spark, sample_folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_folder}/{table}.parquet").slice(0, 0),
            tmp_path / f"{table}.parquet",
        )
    all_queries = (
        *(
            corpus_pipeline.run,
            queries.jaccard_join,
            queries.exact_dedup,
            queries.quality_rules,
            queries.line_dedup,
        ),
        *(
            queries.personal_data,
            queries.source_mix,
            queries.toxicity,
            queries.quality_classifier,
        ),
        *(
            queries.license_scan,
            queries.packing,
            queries.lexical_search,
            queries.secret_scan,
        ),
    )
    assert not any(
        run_concurrently(
            spark, lambda query: query(spark, str(tmp_path)).collect(), all_queries
        )
    )


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    original = generate_text(5000, 300)
    duplicate_rows = [
        (5000, original),
        (5001, original.replace(" ", "  ")),
        (5002, original + " and more"),
    ]
    rows = [
        *((*row, "ab"[row[0] % 3 > 0]) for row in ROWS),
        *duplicate_rows,
        *make_edge_case_rows(),
    ]
    create_labels_df(spark, LABELS).toDF("doc_id", "toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs_df, id_counts = create_documents_df(spark, rows), [
        Counter(row[0] for row in rows)
    ]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS, name
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    raw, non_toxic, exact_deduped, near_deduped, mixed = id_counts
    assert raw - non_toxic == Counter(range(0, 800, 4))
    assert non_toxic - exact_deduped == Counter(
        [5000, 900, 901, None, 908, None, 2**63 - 1]
    )
    assert exact_deduped - near_deduped == Counter([5002, 904])
    assert mixed.keys() < near_deduped.keys() and max(mixed.values()) == 3

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert (
        Counter(
            row.doc_id
            for row in chunks_df.where("start = 0").select("doc_id").collect()
        )
        == mixed
    )


@pytest.mark.parametrize(
    "operator", [apply_rules, remove_repeated_lines, scan_licenses]
)
def test_native_operators_process_large_document_within_time_limit(spark, operator):
    text = (
        "".join(f"a\nb\nc\nd\ne\n{i}\n" for i in range(50_000)) + "All rights reserved."
    )
    start_time = time.monotonic()
    assert len(operator(create_documents_df(spark, [(1, text)])).collect()) == 1
    assert time.monotonic() - start_time < 60
