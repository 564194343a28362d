"""Build and search one segment of an inverted index stratified by document length.

Documents with the same length normaliser form a *stratum*. Within a stratum, a term's score contribution depends only
on its frequency, so its postings are grouped into *runs* of equal frequency, in descending order. Postings store
neither frequency nor length, and the impact of each (stratum, frequency) pair, a *cell*, is precomputed once for all
queries.

The first run of each query term gives an upper bound on the scores in a stratum. Strata are visited in descending order
of that bound, and those whose bound is below the query's current top-k threshold are pruned.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.buffers import byte_lookup_table, hash_spans, joined, find_true_runs
from reelrank.operators.matrices import lengths_to_offsets, concat_ranges, run_starts

_TERM_BYTES = byte_lookup_table(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
# Strata are scored in batches that start at this size and grow by this factor at each step.
_BATCH_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, with k1 in tenths and b in percent, so scores are reproducible across machines."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 can't be negative, and b must be from 0 to 100 percent"
            )

    def weight(self, doc_frequency: int, n_documents: int) -> int:
        """Return the IDF weight of a term with the given document frequency."""
        return math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_frequency + 1))
        )

    def normaliser(self, length: int, n_documents: int, n_terms: int) -> int:
        """Return the length normaliser, which is 100 for a document of average length."""
        return 100 - self.b_percent + self.b_percent * length * n_documents // n_terms

    def impacts(self, frequencies: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """Return the term-frequency factors that multiply a term's weight, scaled to at most one million."""
        return (
            10**9 * frequencies // (1000 * frequencies + self.k1_tenths * normalisers)
        )


def _find_term_spans(texts: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = joined(texts, b" ")
    starts, ends = find_true_runs(_TERM_BYTES.take(data))
    return data, starts, ends, np.diff(starts.searchsorted(offsets))


def count_terms(texts: pa.Array) -> np.ndarray:
    """Count the terms in each text. A term is a sequence of ASCII letters, digits and non-ASCII characters."""
    return _find_term_spans(texts)[-1]


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of the ASCII-lowercased terms, and the term count of each text."""
    *spans, lengths = _find_term_spans(pc.ascii_lower(texts))
    return hash_spans(*spans).view(np.int64), lengths


class Segment(NamedTuple):
    """An index of up to 65,535 documents, numbered in stratum order.

    ``terms`` is sorted ascending. ``term_runs`` gives the number of consecutive runs for each term, and ``run_sizes``
    the number of consecutive ``postings`` for each run.
    """

    doc_ids: np.ndarray
    unnamed: np.ndarray
    normalisers: np.ndarray
    cell_strata: np.ndarray
    cell_frequencies: np.ndarray
    terms: np.ndarray
    term_holders: np.ndarray
    term_runs: np.ndarray
    run_cells: np.ndarray
    run_sizes: np.ndarray
    postings: np.ndarray


FIELD_TYPES = Segment(
    "<i8", "?", "<i8", "<u2", "<i8", "<i8", "<u2", "<u2", "<u4", "<u2", "<u2"
)


class TermCounts(NamedTuple):
    """The corpus-independent contents of a segment: the ``frequency`` of each ``term`` in each ``document``."""

    doc_ids: np.ndarray
    unnamed: np.ndarray
    terms: np.ndarray
    term: np.ndarray
    document: np.ndarray
    frequency: np.ndarray

    @classmethod
    def of_texts(cls, docs: pa.RecordBatch) -> TermCounts:
        """Compute term counts from a batch with ``doc_id`` and ``text`` columns."""
        ids, (hashes, lengths) = docs["doc_id"], hash_terms(docs["text"])
        terms, term_idx = np.unique(hashes, return_inverse=True)
        pairs, frequency = np.unique(
            term_idx * len(docs) + np.repeat(np.arange(len(docs)), lengths),
            return_counts=True,
        )
        is_null_id = ids.is_null().to_numpy(zero_copy_only=False)
        return cls(
            ids.fill_null(0).to_numpy(),
            is_null_id,
            terms,
            *np.divmod(pairs, len(docs)),
            frequency,
        )

    @classmethod
    def of_segment(cls, segment: Segment) -> TermCounts:
        """Reconstruct term counts from a segment's postings."""
        term_idx = np.repeat(np.arange(len(segment.terms)), segment.term_holders)
        frequency = np.repeat(
            segment.cell_frequencies[segment.run_cells], segment.run_sizes
        )
        return cls(
            segment.doc_ids,
            segment.unnamed,
            segment.terms,
            term_idx,
            segment.postings,
            frequency,
        )

    def without(self, doc_ids: np.ndarray) -> TermCounts:
        """Return the counts excluding the given documents, dropping terms that no longer occur."""
        doc_mask = self.unnamed | ~np.isin(self.doc_ids, doc_ids)
        entry_mask = doc_mask[self.document]
        new_doc_idx = doc_mask.cumsum() - 1
        used_terms, term_idx = np.unique(self.term[entry_mask], return_inverse=True)
        doc_idx = new_doc_idx[self.document[entry_mask]]
        frequency = self.frequency[entry_mask]
        return TermCounts(
            self.doc_ids[doc_mask],
            self.unnamed[doc_mask],
            self.terms[used_terms],
            term_idx,
            doc_idx,
            frequency,
        )

    def stratified(self, bm25: Bm25, n_documents: int, n_terms: int) -> Segment:
        """Build the segment, given the corpus's number of documents with at least one term and its total term count."""
        segment_size = len(self.doc_ids)
        lengths, length_idx = np.unique(
            np.bincount(self.document, self.frequency, segment_size),
            return_inverse=True,
        )
        doc_normalisers = np.array(
            [bm25.normaliser(int(length), n_documents, n_terms) for length in lengths]
        )[length_idx]
        normalisers, doc_strata = np.unique(doc_normalisers, return_inverse=True)
        stratum_order = doc_strata.argsort(kind="stable")

        stride = self.frequency.max(initial=0) + 1
        cells, cell_idx = np.unique(
            (doc_strata[self.document] + 1) * stride - self.frequency,
            return_inverse=True,
        )
        new_doc_idx = stratum_order.argsort()[self.document]
        run_keys, postings = np.divmod(
            np.sort((self.term * len(cells) + cell_idx) * segment_size + new_doc_idx),
            segment_size,
        )
        starts = run_starts(run_keys)
        run_terms, run_cells = np.divmod(run_keys[starts], max(len(cells), 1))
        return Segment(
            doc_ids=self.doc_ids[stratum_order],
            unnamed=self.unnamed[stratum_order],
            normalisers=normalisers,
            cell_strata=cells // stride,
            cell_frequencies=stride - cells % stride,
            terms=self.terms,
            term_holders=np.bincount(self.term),
            term_runs=np.bincount(run_terms),
            run_cells=run_cells,
            run_sizes=np.diff(starts, append=len(run_keys)),
            postings=postings,
        )


def build_segment(
    docs: pa.RecordBatch, bm25: Bm25, n_documents: int, n_terms: int
) -> Segment:
    """Index ``docs``, given the corpus's number of documents with at least one term and its total term count."""
    return TermCounts.of_texts(docs).stratified(bm25, n_documents, n_terms)


def lookup_terms(
    terms: np.ndarray, query_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``query_terms`` found in the sorted ``terms``, and their indices in ``terms``."""
    indices = terms.searchsorted(query_terms)
    found = terms.searchsorted(query_terms, "right") > indices
    return found, indices[found]


class TopKCollector:
    """Collects a query's top ``k`` ``hits``, stored as columns of (score, ID is null, ID)."""

    def __init__(self, k: int):
        self._k, self.hits = k, np.zeros((3, 0), np.int64)

    @property
    def bar(self) -> int:
        """The minimum score that can enter the top k. It is inclusive because the smaller ID wins a tie."""
        return self.hits[0, -1] if self.hits.shape[1] == self._k else 1

    def offer(self, *columns: np.ndarray) -> None:
        """Merge in new hits and keep the top k."""
        hits = np.hstack([self.hits, columns])
        self.hits = hits[:, np.lexsort((hits[2], hits[1], -hits[0]))[: self._k]]


class SegmentSearcher:
    """Searches a segment, reusing precomputed impacts across queries."""

    def __init__(self, segment: Segment, bm25: Bm25):
        self._segment = segment
        self._impacts = bm25.impacts(
            segment.cell_frequencies, segment.normalisers[segment.cell_strata]
        )
        self._first_runs = lengths_to_offsets(segment.term_runs)
        self._first_postings = lengths_to_offsets(segment.run_sizes)
        self._strata = segment.cell_strata[segment.run_cells].astype(np.intp)
        self._leads = np.zeros(len(self._strata), bool)
        self._leads[self._first_runs[:-1]] = self._leads[run_starts(self._strata)] = (
            True
        )

    def _waves(
        self, upper_bounds: np.ndarray, collector: TopKCollector
    ) -> Iterator[np.ndarray]:
        """Yield masks of the strata to score next, by descending upper bound, while they meet the top-k threshold."""
        pending = np.argsort(-upper_bounds)
        batch_size = _BATCH_GROWTH_FACTOR
        while len(pending := pending[upper_bounds[pending] >= collector.bar]):
            yield np.bincount(pending[:batch_size], minlength=len(upper_bounds)) > 0
            pending = pending[batch_size:]
            batch_size = batch_size * _BATCH_GROWTH_FACTOR

    def search(
        self, terms: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> int:
        """Add top-k candidates for a query's distinct terms to ``collector`` and return the number of strata scored."""
        segment, (found, term_idx) = self._segment, lookup_terms(
            self._segment.terms, terms
        )
        runs = concat_ranges(self._first_runs[term_idx], segment.term_runs[term_idx])
        run_scores = (
            np.repeat(weights[found], segment.term_runs[term_idx])
            * self._impacts[segment.run_cells[runs]]
        )
        strata = self._strata[runs]
        is_first_run = self._leads[runs]
        upper_bounds = np.zeros(len(segment.normalisers), np.int64)
        np.add.at(upper_bounds, strata[is_first_run], run_scores[is_first_run])
        n_strata_scored = 0
        for strata_mask in self._waves(upper_bounds, collector):
            selected = np.flatnonzero(strata_mask[strata])
            scores = np.zeros(len(segment.doc_ids), np.int64)
            sizes = segment.run_sizes[runs[selected]]
            doc_idx = segment.postings[
                concat_ranges(self._first_postings[runs[selected]], sizes)
            ].astype(np.intp)
            np.add.at(scores, doc_idx, np.repeat(run_scores[selected], sizes))
            candidates = np.flatnonzero(scores >= collector.bar)
            collector.offer(
                scores[candidates],
                segment.unnamed[candidates],
                segment.doc_ids[candidates],
            )
            n_strata_scored += np.count_nonzero(strata_mask)
        return n_strata_scored
