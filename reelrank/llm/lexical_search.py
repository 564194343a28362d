"""Exact BM25 top-k search over an index stratified by document length (see ``segments``).

The index is a table with one row (segment) per few megabytes of text, built within each input partition. Neither texts
nor postings are shuffled, so a term, length or text shared by a third of all documents causes no additional skew.
Queries are broadcast to the segments in blocks of bounded size, and each task returns only its local top-k hits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.buffers import slice_batches
from reelrank.llm.segments import (
    FIELD_TYPES,
    Bm25,
    Segment,
    SegmentSearcher,
    TermCounts,
    TopKCollector,
    build_segment,
    count_terms,
    hash_terms,
    lookup_terms,
)
from reelrank.operators.matrices import (
    CHUNK_SCHEMA,
    flatten_list_array,
    lengths_to_offsets,
    pieces,
    to_list_array,
    sum_pieces,
)
from reelrank.operators.ranking import top_n, union_all
from reelrank.operators.running import add_preceding_sums
from reelrank.sources.files import literal_path
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import LARGE_ROW_WRITE_OPTIONS, ScratchSpace, materialize

# Each row counts as at least 128 bytes, so the number of documents in a segment fits in 16 bits.
SEGMENT_BYTES = 6_000_000
TERMS_PER_BLOCK = 250_000

_NUM_QUERY_BUCKETS = 4096
_SEGMENT_SCHEMA = ", ".join(f"{name} binary" for name in Segment._fields)
_INDEX_STATS_SCHEMA = "n_documents bigint, n_terms bigint, k1_tenths int, b_percent int"


def _compute_corpus_stats(docs: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one term, and their total term count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lengths in (count_terms(batch["text"]) for batch in slice_batches(batches)):
            yield pa.record_batch(
                {"documents": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}
            )

    stats = (
        docs.select("text")
        .mapInArrow(count_partition, "documents bigint, terms bigint")
        .groupBy()
        .sum()
        .fillna(0)
    )
    return tuple(stats.first())


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return the distinct hashed ``terms`` for each ``item_id``, omitting queries with no terms."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, lengths = hash_terms(batch["text"])
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "terms": to_list_array(pa.array(hashes), lengths),
                }
            )

    schema = f"item_id {dict(queries.dtypes)['item_id']}, terms array<bigint>"
    exploded = (
        queries.select("item_id", "text")
        .mapInArrow(tokenize, schema)
        .withColumn("terms", F.explode("terms"))
    )
    return exploded.groupBy("item_id").agg(F.collect_set("terms").alias("terms"))


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Deserialize the selected fields of each stored segment into NumPy arrays."""
    for batch in batches:
        dtypes = [getattr(FIELD_TYPES, name) for name in batch.schema.names]
        for row in zip(*batch.columns, strict=True):
            yield [
                np.frombuffer(blob.as_py(), dtype)
                for blob, dtype in zip(row, dtypes, strict=True)
            ]


def _prune_deleted_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TermCounts, TermCounts]]:
    """Yield each stored segment's term counts before and after removing the ids in its ``gone`` column."""
    for batch in batches:
        for fields, deleted_ids in zip(
            _fields([batch.select(Segment._fields)]),
            batch["gone"].to_pylist(),
            strict=True,
        ):
            counts = TermCounts.of_segment(Segment(*fields))
            yield counts, (
                counts.without(np.array(deleted_ids, np.int64))
                if deleted_ids
                else counts
            )


def _serialize_segment(segment: Segment) -> pa.RecordBatch:
    columns = (
        [values.astype(dtype).tobytes()]
        for values, dtype in zip(segment, FIELD_TYPES, strict=True)
    )
    return pa.record_batch(dict(zip(Segment._fields, columns, strict=True)))


def _segments(
    docs: DataFrame, ranking: Bm25, n_documents: int, n_terms: int
) -> DataFrame:
    """Build serialized segments for ``docs`` using the given corpus-wide statistics."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_segment(build_segment(batch, ranking, n_documents, n_terms))
            for batch in slice_batches(batches, SEGMENT_BYTES)
        )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        index_partition, _SEGMENT_SCHEMA
    )


@dataclass(frozen=True)
class LexicalIndex:
    """A BM25 index whose stored ``segments`` cover ``n_documents`` non-empty documents and ``n_terms`` total terms."""

    segments: DataFrame
    n_documents: int
    n_terms: int
    ranking: Bm25

    @classmethod
    def build(
        cls, docs: DataFrame, workspace: ScratchSpace, ranking: Bm25 = Bm25()
    ) -> LexicalIndex:
        """Index the full text of every row in two passes and store the index in ``workspace``.

        Terms are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased, and terms are
        compared by 64-bit hash. Null texts and texts with no terms are ignored. A very long text ends its segment.
        Every row is a separate document, including duplicates and rows with a null id. Other columns are ignored.
        """
        n_documents, n_terms = _compute_corpus_stats(docs)
        segments = _segments(docs, ranking, n_documents, max(n_terms, 1))
        return cls(workspace.store_packed(segments), n_documents, n_terms, ranking)

    def extended(
        self, docs: DataFrame, workspace: ScratchSpace, ranking: Bm25 | None = None
    ) -> LexicalIndex:
        """Return a new index with ``docs`` appended and, optionally, different ``ranking`` parameters.

        The result ranks the same as a full rebuild. New documents change the average length and therefore every
        stratum, so each segment is restratified from its own postings, without the original texts or a shuffle. Rows
        are handled as in ``build``: this is not an upsert, so an id that is already indexed is added again.
        """
        added_documents, added_terms = _compute_corpus_stats(docs)
        n_documents = self.n_documents + added_documents
        n_terms = self.n_terms + added_terms
        index_params = ranking or self.ranking, n_documents, max(n_terms, 1)

        def restratify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_segment(
                    TermCounts.of_segment(Segment(*fields)).stratified(*index_params)
                )
                for fields in _fields(batches)
            )

        segments = self.segments.mapInArrow(restratify, _SEGMENT_SCHEMA).union(
            _segments(docs, *index_params)
        )
        return LexicalIndex(
            workspace.store_packed(segments),
            n_documents,
            n_terms,
            ranking or self.ranking,
        )

    def without(self, docs: DataFrame, workspace: ScratchSpace) -> LexicalIndex:
        """Return a new index without the documents whose ``doc_id`` is in ``docs``.

        The result ranks the same as a full rebuild but does not need the original texts. Each segment receives only
        its own deleted ids, so any number can be deleted at once. All rows that share a deleted id are removed. Null,
        duplicate and unknown ids in ``docs`` have no effect, and other columns are ignored.
        """

        def explode_doc_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                ids = np.unique(np.frombuffer(row["doc_ids"], FIELD_TYPES.doc_ids))
                yield pa.record_batch(
                    {"segment": np.full(len(ids), row["segment"]), "doc_id": ids}
                )

        def count_deleted(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for counts_pair in _prune_deleted_documents(batches):
                before, after = (
                    np.array(
                        [[len(np.unique(counts.document))], [counts.frequency.sum()]]
                    )
                    for counts in counts_pair
                )
                yield pa.record_batch(list(before - after), ["documents", "terms"])

        # Join key collisions are harmless: the affected segments just receive each other's deleted ids as well.
        keyed_segments = self.segments.withColumn("segment", F.xxhash64("doc_ids"))
        indexed_ids = keyed_segments.select("segment", "doc_ids").mapInArrow(
            explode_doc_ids, "segment bigint, doc_id bigint"
        )
        matched_ids = indexed_ids.join(
            docs.select(F.col("doc_id").cast("bigint")).distinct(), "doc_id", "semi"
        )
        deletions = workspace.store(
            matched_ids.groupBy("segment").agg(F.collect_set("doc_id").alias("gone"))
        )
        deleted_counts = keyed_segments.join(deletions, "segment").mapInArrow(
            count_deleted, "documents bigint, terms bigint"
        )
        deleted_documents, deleted_terms = (
            deleted_counts.groupBy().sum().fillna(0).first()
        )
        n_documents = self.n_documents - deleted_documents
        n_terms = self.n_terms - deleted_terms
        index_params = self.ranking, n_documents, max(n_terms, 1)

        def restratify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_segment(pruned.stratified(*index_params))
                for _, pruned in _prune_deleted_documents(batches)
                if len(pruned.doc_ids)
            )

        segments = keyed_segments.join(deletions, "segment", "left").mapInArrow(
            restratify, _SEGMENT_SCHEMA
        )
        return LexicalIndex(
            workspace.store_packed(segments), n_documents, n_terms, self.ranking
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Statistics are written last, so a partial write cannot be loaded."""
        stats = [(self.n_documents, self.n_terms, *astuple(self.ranking))]
        self.segments.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{path}/segments"
        )
        create_local_table(
            self.segments.sparkSession, stats, _INDEX_STATS_SCHEMA
        ).write.parquet(f"{path}/totals")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LexicalIndex:
        """Load the index saved at ``path``. Segments are read in place rather than copied."""
        index_dir = literal_path(path)
        n_documents, n_terms, *bm25_params = (
            spark.read.schema(_INDEX_STATS_SCHEMA)
            .parquet(f"{index_dir}/totals")
            .first()
        )
        return cls(
            spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{index_dir}/segments"),
            n_documents,
            n_terms,
            Bm25(*bm25_params),
        )

    def search(
        self, queries: DataFrame, k: int = 10, terms_per_block: int = TERMS_PER_BLOCK
    ) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for the top ``k`` documents matching each ``text``.

        Query terms are deduplicated, and only positive scores are returned. Ties are broken by ascending ``doc_id``,
        nulls last. Rows with the same ``item_id``, including null, are merged into one query. A query with no terms
        returns no rows, as does an empty index or query table. Other columns are ignored.

        The index is scanned twice per query block. A block exceeds ``terms_per_block`` terms by at most one query.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        schema = (
            f"item_id {dict(queries.dtypes)['item_id']}, doc_id bigint, score bigint"
        )
        order_by = [F.desc("score"), F.asc_nulls_last("doc_id")]
        results = [
            top_n(create_local_table(spark, [], schema), ["item_id"], order_by, k)
        ]
        with ScratchSpace(spark) as workspace:
            query_terms = workspace.store(
                _extract_query_terms(queries).withColumn(
                    "bucket", F.hash("item_id") % _NUM_QUERY_BUCKETS
                )
            )
            with_offsets = workspace.store(
                add_preceding_sums(
                    query_terms, [], "bucket", ["item_id"], {"before": F.size("terms")}
                )
            )
            max_offset = with_offsets.agg(F.max("before")).first()[0]
            for block_id in range(
                0
                if max_offset is None or not self.n_documents
                else math.floor(max_offset / terms_per_block) + 1
            ):
                block = with_offsets.filter(
                    F.floor(F.col("before") / terms_per_block) == block_id
                ).toArrow()
                if len(block):
                    results.append(
                        workspace.store(
                            top_n(
                                self._hits(block, k, schema), ["item_id"], order_by, k
                            )
                        )
                    )
            return materialize(
                union_all(results).select("item_id", "rank", "doc_id", "score")
            )

    def _weights(self, terms: np.ndarray) -> np.ndarray:
        """Compute IDF weights for the distinct ``terms`` from their document frequencies across all segments."""
        broadcast_terms = self.segments.sparkSession.sparkContext.broadcast(terms)

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(len(broadcast_terms.value))
            for segment_terms, segment_doc_freqs in _fields(batches):
                found, positions = lookup_terms(segment_terms, broadcast_terms.value)
                doc_freqs[found] += segment_doc_freqs[positions]
            return pieces(doc_freqs)

        partial_counts = self.segments.select("terms", "term_holders").mapInArrow(
            count_doc_freqs, CHUNK_SCHEMA
        )
        (doc_freqs,) = sum_pieces(partial_counts, (1, len(terms)))
        return np.array(
            [
                self.ranking.weight(int(doc_freq), self.n_documents)
                for doc_freq in doc_freqs
            ]
        )

    def _hits(self, block: pa.Table, k: int, schema: str) -> DataFrame:
        """Return each partition's top ``k`` documents for every query in ``block``."""
        ranking, (terms, lengths) = self.ranking, flatten_list_array(block["terms"])
        unique_terms, inverse = np.unique(terms, return_inverse=True)
        weighted_queries = np.hsplit(
            np.array([terms, self._weights(unique_terms)[inverse]]),
            lengths_to_offsets(lengths)[1:-1],
        )
        broadcast_queries = self.segments.sparkSession.sparkContext.broadcast(
            (block["item_id"].combine_chunks(), weighted_queries)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, queries = broadcast_queries.value
            # Reuse the collectors so that each query's score threshold carries over between the partition's segments.
            collectors = [TopKCollector(k) for _ in queries]
            for fields in _fields(batches):
                searcher = SegmentSearcher(Segment(*fields), ranking)
                for query, collector in zip(queries, collectors, strict=True):
                    searcher.search(*query, collector)
            scores, null_id_flags, doc_ids = np.hstack(
                [collector.hits for collector in collectors]
            )
            hit_item_ids = item_ids.take(
                np.repeat(
                    np.arange(len(collectors)),
                    [collector.hits.shape[1] for collector in collectors],
                )
            )
            yield pa.record_batch(
                {
                    "item_id": hit_item_ids,
                    "doc_id": pa.array(doc_ids, mask=null_id_flags > 0),
                    "score": scores,
                }
            )

        return self.segments.mapInArrow(search_partition, schema)
