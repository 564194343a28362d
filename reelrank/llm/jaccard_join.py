"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus and order each set rarest first (``shingles``). Deduplicate identical sets.
2. Apply prefix filtering: similar sets share a prefix token, so only prefixes are indexed. Posting lists are grouped
   by leader, so a set is shuffled once per leader instead of once per token or candidate.
3. In a large group, compare each set with a centroid, such as a template that most sets share. Sets within half the
   allowed distance form a clique. Their links follow from that one comparison, so the cost of a huge cluster of
   near-duplicates or templated documents is linear in its size.
4. Join the remaining pairs in tiles of bounded size, using block skipping and derived results (``set_index``).
5. Tiles return link counts and spanning forests, never pairs, and the forests are merged (``components``).
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import find_component_roots
from reelrank.llm.corpus import filter_kept_documents
from reelrank.llm.set_index import EPSILON, SetIndex
from reelrank.llm.shingles import build_ranked_sets
from reelrank.operators.joins import salted_join, get_shuffle_partitions
from reelrank.operators.matrices import flatten_list_array, lengths_to_offsets
from reelrank.sources.scratch import ScratchSpace, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
TOKENS_PER_PARTITION = 400_000

# Fixed cost added to each set's token count, which limits the number of small sets in a tile.
_SET_OVERHEAD_TOKENS = 400
# Minimum partition size as a fraction of the maximum, since each set is replicated once per partition of its group.
_MIN_PARTITION_FRACTION = 1 / 8
# Number of members sampled to vote on a large group's template, and how many of those are also candidate centroids.
_VOTERS, _CANDIDATES = 9, 3


def _build_prefix_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per set, shared prefix ``token`` and size ``band`` that may contain smaller matching sets.

    For two similar sets, the first common token is ``early`` in the smaller one: in roughly the first half of its prefix.
    """
    size = F.col("size")

    def size_band(n_tokens: Column) -> Column:
        return F.floor(F.log(n_tokens) / max(-4 * math.log(threshold), 0.1))

    last_prefix_pos = F.floor(size * (1 - threshold) + EPSILON)
    shared_prefix_len = last_prefix_pos + 1 - (size - F.size("shared"))
    bands = F.sequence(
        size_band(F.greatest(F.ceil(size * threshold - EPSILON), F.lit(1))),
        size_band(size),
    )
    prefixes = sets.select(
        "node",
        "size",
        F.reverse(F.slice("shared", 1, shared_prefix_len.cast("int"))).alias("prefix"),
    )
    banded = prefixes.withColumn("band", F.explode(bands)).withColumn(
        "at_home", F.col("band") == size_band(size)
    )
    postings = banded.select(
        "node", "size", "band", "at_home", F.posexplode("prefix").alias("room", "token")
    )
    is_early = (
        last_prefix_pos - F.col("room")
        <= size * (1 - threshold) / (1 + threshold) + EPSILON
    )
    return postings.withColumn("early", F.col("at_home") & is_early).drop("at_home")


def _assign_candidate_groups(postings: DataFrame) -> DataFrame:
    """Return the distinct (``node``, ``size``, ``leader``) rows of the posting lists that contain a candidate pair.

    A list's leader is the set with the most prefix tokens remaining. In a cluster of near-duplicates, the same
    least-modified set leads nearly every list.
    """
    posting_lists = postings.groupBy("token", "band").agg(
        F.max(F.struct("room", "node"))["node"].alias("leader"),
        ((F.count("*") > 1) & F.bool_or("early")).alias("has_pair"),
    )
    with_leader = salted_join(
        postings,
        posting_lists.filter("has_pair").drop("has_pair"),
        ["token", "band"],
        "inner",
    )
    return with_leader.select("node", "size", "leader").distinct()


def _weight(part_tokens: int) -> Column:
    """Return an aggregate expression for the fractional number of partitions that a group's sets fill."""
    return (
        F.sum(F.least(F.col("size") + _SET_OVERHEAD_TOKENS, F.lit(part_tokens)))
        / part_tokens
    ).alias("weight")


def _balanced_partition_size(members: DataFrame, part_tokens: int, n_tasks: int) -> int:
    """Shrink the partition size towards the average load per task, so that adding tasks speeds up a large group."""
    load_per_task = (members.agg(_weight(part_tokens)).first()[0] or 0) / n_tasks
    return math.ceil(part_tokens * min(max(load_per_task, _MIN_PARTITION_FRACTION), 1))


def _candidate_centroids(sets: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Return the candidate centroids per ``leader``: the token sets of a few ``voters``, plus a majority-vote template."""
    voters = large_groups.select(
        "leader",
        F.size("voters").alias("voters"),
        F.posexplode("voters").alias("seat", "node"),
    )
    voter_sets = voters.join(sets, "node")
    votes = voter_sets.select(
        "leader", "voters", F.explode("shared").alias("token")
    ).groupBy("leader", "voters", "token")
    majority_tokens = (
        votes.count().filter(2 * F.col("count") > F.col("voters")).groupBy("leader")
    )
    templates = majority_tokens.agg(
        F.lit(-1).alias("centre"), F.collect_list("token").alias("its")
    )
    return templates.union(
        voter_sets.filter(F.col("seat") < _CANDIDATES).select(
            "leader", "node", "shared"
        )
    )


def _find_cliques(
    sets: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    part_tokens: int,
    workspace: ScratchSpace,
) -> DataFrame:
    """Return ``node``, ``clique`` and the within-clique ``reached`` and ``n_links`` for sets near a large group's centroid.

    If two sets together lack m tokens of a centroid C and add e, their Jaccard similarity is at least (|C| - m) / (|C| + e).
    So they link at threshold t if, for each of them, missing tokens + t * extra tokens <= (1 - t) |C| / 2.

    Each set is assigned to its largest group. Candidate centroids come from the leader and from members sampled by
    hash, and the candidate with the most sets within this bound is selected.
    """
    sampled_nodes = (
        F.min_by("node", F.xxhash64("node", F.lit(seed))) for seed in range(1, _VOTERS)
    )
    voters = F.array_distinct(F.array("leader", *sampled_nodes)).alias("voters")
    large_groups = workspace.store(
        members.groupBy("leader")
        .agg(_weight(part_tokens), voters)
        .filter(F.col("weight") > 1)
    )
    largest_group = F.max(F.struct("weight", "leader"))["leader"].alias("leader")
    assignments = (
        salted_join(members, large_groups, ["leader"], "inner")
        .groupBy("node")
        .agg(largest_group)
    )
    centroids = workspace.store(_candidate_centroids(sets, large_groups))

    pairs = salted_join(
        sets.join(assignments, "node"), centroids, ["leader"], "inner", ["node"]
    )
    overlap, centroid_size = (
        F.size(tokens).cast("bigint")
        for tokens in (F.array_intersect("shared", "its"), "its")
    )
    # The bound from the docstring, rearranged in terms of the overlap and using integer arithmetic.
    numerator, denominator = threshold.as_integer_ratio()
    is_close = (2 * overlap - centroid_size) * (
        denominator + numerator
    ) >= 2 * numerator * F.col("size")
    close_sets = workspace.store(
        pairs.filter(is_close).select("node", "copies", "leader", "centre")
    )

    stats = F.struct(
        F.count("*"),
        "centre",
        F.min("node").alias("reached"),
        F.sum("copies").alias("total"),
    )
    centroid_stats = close_sets.groupBy("leader", "centre").agg(stats.alias("tally"))
    best_stats = centroid_stats.groupBy("leader").agg(F.max("tally").alias("best"))
    best_centroids = best_stats.select(
        "leader", "best.centre", "best.reached", "best.total"
    )
    return salted_join(
        close_sets, best_centroids, ["leader", "centre"], "inner"
    ).select(
        "node",
        F.col("leader").alias("clique"),
        "reached",
        (F.col("total") - F.col("copies")).alias("n_links"),
    )


def _tiles(sets: DataFrame, members: DataFrame, part_tokens: int) -> DataFrame:
    """Assign sets to tiles (``leader``, ``low``, ``high``): hash-partition each group, with one tile per partition pair.

    The group's largest clique, its ``core``, gets separate partitions, which don't need to be joined with each other.
    """
    clique_weights = members.groupBy("leader", "clique").agg(_weight(part_tokens))
    core = F.max(F.when(F.col("clique").isNotNull(), F.struct("weight", "clique")))
    partition_plans = clique_weights.groupBy("leader").agg(
        core["clique"].alias("core"),
        F.ceil(core["weight"]).alias("core_parts"),
        F.ceil(F.sum("weight") - F.coalesce(core["weight"], F.lit(0))).alias("parts"),
    )
    in_core = F.col("clique") == F.col("core")
    node_hash = F.xxhash64("node")
    n_parts = F.col("parts")
    assignment = F.struct(
        "leader",
        F.when(in_core, n_parts + F.pmod(node_hash, "core_parts"))
        .otherwise(F.pmod(node_hash, n_parts))
        .alias("part"),
        F.when(in_core, n_parts)
        .otherwise(n_parts + F.coalesce("core_parts", F.lit(0)))
        .alias("meets"),
    )
    by_node = salted_join(members, partition_plans, ["leader"], "inner").groupBy("node")
    assigned = sets.join(
        by_node.agg(
            F.max("clique").alias("clique"), F.collect_list(assignment).alias("seats")
        ),
        "node",
    )
    return (
        assigned.select(
            *sets.columns,
            "clique",
            F.col("seats.leader").alias("leaders"),
            F.inline("seats"),
        )
        .filter(F.col("meets") > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .withColumn("asks", F.col("part") == F.col("low"))
        .drop("part", "meets", "other")
    )


def _join_tile(
    leader: int, is_diagonal: bool, tile: pa.Table, threshold: Fraction
) -> pa.Table:
    """For each linked set in a tile, return the smallest ``node`` reachable within the tile and its linked row count.

    Links within a clique are already known and are skipped.
    """
    tile = tile.sort_by("node")
    nodes, sizes, copies, is_probe = (
        tile[name].to_numpy() for name in ("node", "size", "copies", "asks")
    )
    cliques = tile["clique"].fill_null(-1).to_numpy()
    leaders, n_leaders = flatten_list_array(tile["leaders"])
    row_indices = np.repeat(np.arange(len(tile)), n_leaders)
    offsets = lengths_to_offsets(n_leaders)
    unique_leaders, group_ids = np.unique(leaders, return_inverse=True)
    labels = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for probe, matches in SetIndex(*flatten_list_array(tile["shared"]), sizes).partners(
        is_probe, threshold
    ):
        matches = (
            matches[matches > probe] if is_diagonal else matches[~is_probe[matches]]
        )
        matches = matches[(cliques[matches] != cliques[probe]) | (cliques[probe] < 0)]
        if not len(matches):
            continue
        # A pair is compared under every leader it shares. Count it only under the smallest to avoid double counting.
        probe_groups = group_ids[offsets[probe] : offsets[probe + 1]]
        is_earlier_group = np.zeros(len(unique_leaders), bool)
        already_counted = np.zeros(len(tile), bool)
        is_earlier_group[probe_groups] = unique_leaders[probe_groups] < leader
        already_counted[row_indices[is_earlier_group[group_ids]]] = True
        matches = matches[~already_counted[matches]]
        n_links[probe] += copies[matches].sum()
        n_links[matches] += copies[probe]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[labels[matches]] = merge_mask[labels[probe]] = True
        labels[merge_mask[labels]] = merge_mask.argmax()
    return pa.table(
        {"node": nodes, "reached": nodes[labels], "n_links": n_links}
    ).filter(n_links > 0)


def _find_links(
    sets: DataFrame, threshold: float, part_tokens: int, workspace: ScratchSpace
) -> DataFrame:
    """Return spanning forest edges from ``node`` to ``reached``, each with a partial ``n_links`` count for ``node``."""
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    def join_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, leader, low, high = (field.as_py() for field in key)
        return _join_tile(leader, low == high, tile, exact_threshold)

    members = workspace.store(
        _assign_candidate_groups(
            workspace.store(_build_prefix_postings(sets, threshold))
        )
    )
    n_tasks = get_shuffle_partitions(sets)
    part_tokens = _balanced_partition_size(members, part_tokens, n_tasks)
    cliques = workspace.store(
        _find_cliques(sets, members, exact_threshold, part_tokens, workspace)
    )
    members = workspace.store(
        members.join(cliques.select("node", "clique"), "node", "left")
    )
    # Assign a group's tiles to tasks round-robin. Hash partitioning would put several in one task and cause skew.
    tile_index = (
        F.hash("leader")
        + F.shiftright(F.col("high") * (F.col("high") + 1), 1)
        + F.col("low")
    )
    with_task = _tiles(sets, members, part_tokens).withColumn(
        "task", F.pmod(tile_index, F.lit(n_tasks)).cast("int")
    )
    tiles = with_task.repartitionById(n_tasks, "task").groupBy(
        "task", "leader", "low", "high"
    )
    tile_links = tiles.applyInArrow(
        join_tile, "node bigint, reached bigint, n_links bigint"
    )
    return workspace.store(tile_links.unionByName(cliques.drop("clique")))


def link_documents(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = MIN_SIMILARITY,
    part_tokens: int = TOKENS_PER_PARTITION,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, A-Z are lowercased, and shingles are compared by a 56-bit hash. A text with
    fewer than ``width`` words is a single shingle. A null or blank text has no shingles or links. Skew never drops
    links: a large group just yields more tiles, each with up to twice ``part_tokens`` tokens, or a few oversized sets.

    For every input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in its connected
    component, null only if all are null), ``n_links`` (the number of other rows it links to), ``kept`` (whether it is
    the first document in its component) and ``key``. Duplicate rows link to each other and get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must lie above 0, and at 1 at most"
        )
    with ScratchSpace(docs.sparkSession) as workspace:
        ranked_sets = build_ranked_sets(docs, width, threshold, workspace)
        linkable = ranked_sets.filter(F.col("fingerprint").isNotNull())
        distinct_sets = workspace.store(
            linkable.groupBy("fingerprint").agg(
                F.min("node").alias("node"),
                F.count("*").alias("copies"),
                F.min("key").alias("first"),
            )
        )
        token_sets = ranked_sets.filter(F.col("shared").isNotNull()).select(
            "node", "size", "shared"
        )
        links = _find_links(
            token_sets.join(distinct_sets.select("node", "copies"), "node"),
            threshold,
            part_tokens,
            workspace,
        )
        roots = find_component_roots(links.select("node", "reached"), workspace)
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        set_components = workspace.store(
            distinct_sets.join(roots, "node", "left")
            .join(degrees, "node", "left")
            .select(
                "fingerprint",
                "first",
                F.coalesce("root", "node").alias("root"),
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
            )
        )
        representatives = set_components.groupBy("root").agg(
            F.min("first").alias("first")
        )
        with_representative = salted_join(
            set_components.drop("first"), representatives, ["root"], "inner"
        )
        matched = salted_join(
            linkable.select("key", "size", "fingerprint"),
            with_representative,
            ["fingerprint"],
            "inner",
        )
        singletons = ranked_sets.filter(F.col("fingerprint").isNull()).select(
            "key", "size", "key", F.lit(0)
        )
        return materialize(
            matched.select("key", "size", "first", "n_links")
            .union(singletons)
            .select(
                "key.doc_id",
                F.col("size").alias("n_shingles"),
                F.col("first.doc_id").alias("component_id"),
                "n_links",
                (F.col("key") == F.col("first")).alias("kept"),
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``link_documents`` component, preserving all columns."""
    return filter_kept_documents(docs, link_documents(docs, width, threshold))
