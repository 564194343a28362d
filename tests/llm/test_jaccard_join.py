import random
import re
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from reelrank.llm import jaccard_join
from reelrank.llm.components import find_component_roots
from reelrank.llm.jaccard_join import link_documents
from reelrank.llm.set_index import SetIndex
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import ScratchSpace
from tests.llm.documents import (
    create_documents_df,
    sort_rows,
    null_last,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]

    def is_similar(i, j):
        overlap = len(sets[i] & sets[j])
        return (
            i != j
            and overlap > 0
            and overlap >= threshold * (len(sets[i]) + len(sets[j]) - overlap)
        )

    neighbors = [
        [j for j in range(len(rows)) if is_similar(i, j)] for i in range(len(rows))
    ]
    for index, (doc_id, _) in enumerate(rows):
        component = [index]
        for node in component:
            component += set(neighbors[node]).difference(component)
        yield doc_id, len(sets[index]), min(
            (rows[node][0] for node in component), key=null_last
        ), len(neighbors[index])


def generate_near_duplicates(n_documents):
    """Generate documents by repeatedly copying earlier ones with small edits. Many share a common header."""
    rng = random.Random(0)
    texts = [
        (generate_text(0, 40) + " ") * (seed % 2)
        + generate_text(seed, rng.choice([4, 12, 60, 200]))
        for seed in range(1, 9)
    ]
    while len(texts) < n_documents:
        words = rng.choice(texts).split(" ")
        start = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
        words[start : start + rng.randrange(3)] = rng.choices(
            ["a", "b", "The"], k=rng.randrange(3)
        )
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(800), n_documents), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "threshold", "part_tokens"),
    [(3, "0.9", 10**6), (5, "0.8", 3000), (1, "1", 1)],
)
def test_links_and_components_match_brute_force(spark, width, threshold, part_tokens):
    rows = generate_near_duplicates(200) + make_edge_case_rows()
    linked_df = link_documents(
        create_documents_df(spark, rows), width, float(threshold), part_tokens
    )
    actual_df = linked_df.select("doc_id", "n_shingles", "component_id", "n_links")
    assert sort_rows(actual_df) == sort_rows(
        brute_force(rows, width, Fraction(threshold))
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    template = generate_text(1, 100)
    tile_row_counts = []
    build_tiles = jaccard_join._tiles
    rows = [
        *((n, f"{template} page{n}") for n in range(3000)),
        (3000, " ".join(split_words(template)[:-7])),
    ]
    rows += [(n, generate_text(n, 10)) for n in range(4000, 10_000)]

    def build_and_count_tiles(*args):
        tile_row_counts.append(build_tiles(*args).count())
        return build_tiles(*args)

    monkeypatch.setattr(jaccard_join, "_tiles", build_and_count_tiles)
    linked_df = link_documents(
        create_documents_df(spark, rows), 3, 0.9, part_tokens=20_000
    ).filter("doc_id <= 3000")
    assert linked_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 3000, 3001)
    ]
    assert tile_row_counts[0] < 3 * 3001


def generate_templated_pages(n_pages, slots):
    """Yield pages from a 200-word template, filling each of ``slots`` positions with one of 40 random values."""
    rng = random.Random(0)
    words = [f"w{n}" for n in range(200)]
    for doc_id in range(n_pages):
        words[20 : 20 + 25 * slots : 25] = [
            f"v{rng.randrange(40)}" for _ in range(slots)
        ]
        yield doc_id, " ".join(words)


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (3, 0.9)])
def test_tile_rows_do_not_exceed_page_count_for_templated_pages(
    spark, monkeypatch, width, threshold
):
    tile_row_counts = []
    build_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: tile_row_counts.append(build_tiles(*args).count())
        or build_tiles(*args),
    )
    linked_df = link_documents(
        create_documents_df(spark, generate_templated_pages(8000, slots=3)),
        width,
        threshold,
    )
    assert linked_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 7999, 8000)
    ]
    assert tile_row_counts[0] <= 8000


def test_templated_pages_above_and_below_threshold_match_brute_force(spark):
    rows = [
        (100 * slots + n, text)
        for slots in (3, 4, 5, 6)
        for n, text in generate_templated_pages(50, slots)
    ]
    linked_df = link_documents(create_documents_df(spark, rows), part_tokens=30_000)
    actual_df = linked_df.select("doc_id", "n_shingles", "component_id", "n_links")
    assert sort_rows(actual_df) == sort_rows(brute_force(rows, 5, Fraction("0.8")))


def generate_random_sets(seed):
    rng = random.Random(seed)
    sets = [set(rng.sample(range(90), rng.choice([1, 9, 10, 40]))) for _ in range(5)]
    while len(sets) < 80:
        sets.append(
            rng.choice(sets) ^ set(rng.sample(range(90), rng.randrange(3))) or {0}
        )
    n_unshared = np.array([rng.choice([0, 0, 1, 2]) for _ in sets])
    lengths = np.array([len(tokens) for tokens in sets])
    return (
        sets,
        n_unshared,
        SetIndex(
            np.concatenate([sorted(tokens) for tokens in sets]),
            lengths,
            lengths + n_unshared,
        ),
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "2/3", "0.8", "0.9", "1"])
@pytest.mark.parametrize("seed", range(6))
def test_index_finds_all_matches_at_or_above_threshold(seed, threshold):
    sets, n_unshared, index = generate_random_sets(seed)
    query_mask = np.arange(len(sets)) % (1 + seed % 2) == 0
    actual = {
        set_id: sorted(matches)
        for set_id, matches in index.partners(query_mask, Fraction(threshold))
    }

    def is_similar(i, j):
        union_size = len(sets[i] | sets[j]) + n_unshared[i] + n_unshared[j]
        return len(sets[i] & sets[j]) >= Fraction(threshold) * union_size

    set_ids = range(len(sets))
    assert actual == {
        i: [j for j in set_ids if j != i and is_similar(i, j)]
        for i in np.flatnonzero(query_mask)
    }


def test_near_duplicates_share_one_index_probe(monkeypatch):
    sets = [np.delete(np.arange(100), missing) for missing in range(50)]
    index = SetIndex(np.concatenate(sets), np.full(50, 99), np.full(50, 99))
    probed = set()
    probe = index.candidates
    monkeypatch.setattr(
        index,
        "candidates",
        lambda set_id, threshold: probed.add(set_id) or probe(set_id, threshold),
    )
    assert [
        len(matches)
        for _, matches in index.partners(np.ones(50, bool), Fraction("0.9"))
    ] == [49] * 50
    assert len(probed) == 1


def test_positional_filter_prunes_candidates():
    tokens = np.concatenate([np.arange(20), np.arange(19), np.arange(18)])
    index = SetIndex(tokens, np.array([20, 19, 18]), np.full(3, 20))
    assert list(index.candidates(0, 0.9)) == [0, 1]


def test_component_root_is_smallest_node_in_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(100, 400)), (7000, 7000)]
    with ScratchSpace(spark) as scratch:
        roots = dict(
            find_component_roots(
                create_local_table(spark, edges, "a bigint, b bigint"), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
