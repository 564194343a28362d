"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelrank.operators.joins import salted_join
from reelrank.sources.scratch import ScratchSpace


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct edges directed from the larger ``node`` to the smaller ``parent``, dropping self-loops."""
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("parent")
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def find_component_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns of node ids. In each iteration, a node takes its smallest neighbour as its parent and then
    jumps to its grandparent, while its other edges are rewired to the parents of their endpoints. Path lengths halve,
    and the edge count never grows. Neighbours are only aggregated, and the join is salted to handle skew from roots
    with many children.
    """
    edges = scratch.store(_orient_edges(edges, *edges.columns))
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("lowest").alias("grandparent")
        )
        enriched_edges = salted_join(edges, grandparents, ["parent"]).join(
            min_parents, "node"
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        observation = Observation()
        rewired_edges = enriched_edges.observe(
            observation,
            F.count_if(~is_min_parent | F.col("grandparent").isNotNull()).alias(
                "moved"
            ),
        ).select(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.col("lowest"))
            .alias("one"),
            F.coalesce("grandparent", "parent").alias("other"),
        )
        edges = scratch.store(_orient_edges(rewired_edges, "one", "other"))
        if edges.isEmpty() or not observation.get["moved"]:
            return edges.withColumnRenamed("parent", "root")
