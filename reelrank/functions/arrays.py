"""Column expressions for short arrays, such as factor vectors and recommendation lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum a numeric array as a double. An empty array sums to 0."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def vector_sum(vectors: Column, dim: int) -> Column:
    """Sum an array of ``dim``-dimensional vectors element-wise in double precision. An empty array gives zeros."""
    zeros = F.array_repeat(F.lit(0.0), dim)
    return F.aggregate(
        vectors, zeros, lambda acc, vector: F.zip_with(acc, vector, lambda a, b: a + b)
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors in double precision."""
    return array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def precision_sum(hit_ranks: Column) -> Column:
    """Sum precision@k over the ranks k in ``hit_ranks``, which need not be sorted."""
    return array_sum(
        F.transform(F.sort_array(hit_ranks), lambda rank, index: (index + 1) / rank)
    )


def average_precision(hit_ranks: Column) -> Column:
    """Return the mean precision@k over the ranks k in ``hit_ranks``, or 0 if there are no hits."""
    return precision_sum(hit_ranks) / F.greatest(F.size(hit_ranks), F.lit(1))


def ranks_of_hits(items: Column, relevant: Column) -> Column:
    """Return the 1-based ranks of the ``items`` that appear in ``relevant``."""
    return F.array_compact(
        F.transform(
            items,
            lambda item, index: F.when(F.array_contains(relevant, item), index + 1),
        )
    )


def mean_jaccard_distance(sets: Column) -> Column:
    """Return the mean pairwise Jaccard distance of a short array of non-empty sets, or null for fewer than two."""
    num_sets = F.size(sets)

    def jaccard_similarity(left: Column, right: Column) -> Column:
        return F.size(F.array_intersect(left, right)) / F.size(
            F.array_union(left, right)
        )

    def sum_similarity_to_preceding(current: Column, index: Column) -> Column:
        return array_sum(
            F.transform(
                F.slice(sets, 1, index),
                lambda other: jaccard_similarity(current, other),
            )
        )

    return 1 - F.try_divide(
        array_sum(F.transform(sets, sum_similarity_to_preceding)),
        num_sets * (num_sets - 1) / 2,
    )
