"""Exact Jaccard similarity self-join of the sets in one tile, using relations between sets to skip work.

Implements Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (PVLDB 10, 2017).
Inverted lists are split into blocks by set size and sorted by token position, so a block scan stops at the first entry
that fails the position filter. A set that is very similar to an already processed one skips the index probe: its
overlaps are computed incrementally from that set's overlaps and the few tokens in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from reelrank.llm.buffers import segment_sums
from reelrank.operators.matrices import lengths_to_offsets, concat_ranges, run_starts

# Floating-point tolerance that biases filters toward keeping a candidate; final verification uses integer arithmetic.
EPSILON = 1e-6


def prefix_length(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Return the prefix filter lengths: two sets that meet ``threshold`` must share a token within their prefixes."""
    return np.floor(sizes * (1 - threshold) + EPSILON).astype(np.int64) + 1


class SetIndex:
    """Inverted index over the last ``lengths`` tokens of each set; the omitted leading tokens are unique to that set."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self.lengths = lengths
        self.bounds = lengths_to_offsets(lengths)
        vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(vocabulary), bool)
        self._span = sizes.max() + 1
        set_ids = np.repeat(np.arange(len(sizes)), lengths)
        positions = concat_ranges(sizes - lengths, lengths)
        block_keys = self.tokens * self._span + sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self._owners = set_ids[order]
        self._lists = lengths_to_offsets(np.bincount(self.tokens))
        self._block_starts = run_starts(block_keys[order])
        self._block_keys = block_keys[order[self._block_starts]]
        block_ids = np.repeat(
            np.arange(len(self._block_starts)),
            np.diff(self._block_starts, append=len(order)),
        )
        self._entry_keys = block_ids * self._span + positions[order]

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]

    def _held(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the ``tokens`` that the set contains."""
        set_tokens = self._tokens_of(set_id)
        self._marks[set_tokens] = True
        in_set = self._marks[tokens]
        self._marks[set_tokens] = False
        return in_set

    def candidates(self, set_id: int, threshold: float) -> np.ndarray:
        """Return the sets that pass the prefix, size and position filters for ``set_id``."""
        size = self.sizes[set_id]
        positions = np.arange(
            size - self.lengths[set_id], min(prefix_length(size, threshold), size)
        )
        base_keys = self._tokens_of(set_id)[: len(positions)] * self._span
        min_size = int(np.ceil(threshold * size - EPSILON))
        # A later token position leaves fewer tokens to overlap, which lowers the maximum size of a match.
        max_sizes = (
            (size - positions) * (1 + threshold) / threshold - size + EPSILON
        ).astype(np.int64)
        first = self._block_keys.searchsorted(base_keys + min_size)
        last = self._block_keys.searchsorted(
            base_keys + np.minimum(max_sizes, self._span - 1), "right"
        )
        blocks = concat_ranges(first, np.maximum(last - first, 0))
        other_sizes = self._block_keys[blocks] % self._span
        min_overlaps = np.ceil(
            threshold / (1 + threshold) * (size + other_sizes) - EPSILON
        ).astype(np.int64)
        starts = self._block_starts[blocks]
        ends = self._entry_keys.searchsorted(
            blocks * self._span + other_sizes - min_overlaps, "right"
        )
        return np.flatnonzero(
            np.bincount(
                self._owners[concat_ranges(starts, np.maximum(ends - starts, 0))]
            )
        )

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the set's intersection size with each of ``other_ids``, by comparing tokens directly."""
        lengths = self.lengths[other_ids]
        return segment_sums(
            self._held(
                set_id, self.tokens[concat_ranges(self.bounds[other_ids], lengths)]
            ),
            lengths_to_offsets(lengths),
        )

    def overlap_changes(self, pivot: int, set_id: int) -> np.ndarray:
        """Return every set's overlap with ``set_id`` minus its overlap with ``pivot``."""

        def count_difference_overlaps(left_id: int, right_id: int) -> np.ndarray:
            tokens = self._tokens_of(left_id)
            tokens = tokens[~self._held(right_id, tokens)]
            entries = concat_ranges(
                self._lists[tokens], self._lists[tokens + 1] - self._lists[tokens]
            )
            return np.bincount(self._owners[entries], minlength=len(self.sizes))

        return count_difference_overlaps(set_id, pivot) - count_difference_overlaps(
            pivot, set_id
        )

    def partners(
        self, query_mask: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set selected by ``query_mask`` with all other sets whose similarity is at least ``threshold``."""

        def is_similar(
            set_id: int, other_ids: np.ndarray, overlaps: np.ndarray
        ) -> np.ndarray:
            union = self.sizes[set_id] + self.sizes[other_ids] - overlaps
            return (overlaps * threshold.denominator >= union * threshold.numerator) & (
                other_ids != set_id
            )

        pending = query_mask.copy()
        # Sets with the fewest unique tokens are central to their clusters and make the best pivots.
        for pivot in np.argsort(self.sizes - self.lengths, kind="stable"):
            if not pending[pivot]:
                continue
            pending[pivot] = False
            candidates = self.candidates(pivot, float(threshold))
            overlaps = self.overlaps(pivot, candidates)
            is_match = is_similar(pivot, candidates, overlaps)
            yield pivot, candidates[is_match]
            is_neighbor = is_match & pending[candidates]
            if not is_neighbor.any():
                continue
            neighbors = candidates[is_neighbor]
            pending[neighbors] = False
            # Jaccard distance obeys the triangle inequality, so relaxing the threshold by the farthest neighbor's distance covers all their matches.
            min_similarity = np.min(
                overlaps[is_neighbor]
                / (self.sizes[pivot] + self.sizes[neighbors] - overlaps[is_neighbor])
            )
            relaxed_threshold = float(threshold) - (1 - min_similarity) - EPSILON
            expanded_ids = (
                self.candidates(pivot, relaxed_threshold)
                if relaxed_threshold > EPSILON
                else np.arange(len(self.sizes))
            )
            new_ids = np.setdiff1d(np.append(expanded_ids, pivot), candidates)
            candidates, overlaps = np.concatenate(
                [candidates, new_ids]
            ), np.concatenate([overlaps, self.overlaps(pivot, new_ids)])
            for set_id in neighbors:
                yield set_id, candidates[
                    is_similar(
                        set_id,
                        candidates,
                        overlaps + self.overlap_changes(pivot, set_id)[candidates],
                    )
                ]
