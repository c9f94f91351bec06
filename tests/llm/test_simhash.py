"""Tests for SimHash fingerprints and grouping against brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from billsentry.llm.queries import simhash_groups
from billsentry.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
)
from billsentry.llm.vantage_tree import (
    find_close_pairs,
    hamming_distance,
    build_tree,
    route_to_leaves,
)
from tests.llm.corpora import (
    ascii_lowercase,
    compute_component_ids,
    create_documents_df,
    find_min_reachable_nodes,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import sort_rows, get_explain_plan, collect_sorted_rows


def reference_simhash(text):
    words = split_words(ascii_lowercase(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints, chains that flip a few bits per step, and one dense cluster."""
    rng = np.random.default_rng(0)
    random_points = rng.integers(-(2**63), 2**63, 1500)
    bits = 1 << rng.integers(0, 64, (3, 100, 20))
    flip_masks = np.bitwise_xor.reduce(bits & rng.choice([0, -1], bits.shape))
    chains = random_points[:100, None] ^ np.bitwise_xor.accumulate(flip_masks, axis=1)
    return np.unique(np.concatenate([random_points, chains.ravel(), np.arange(700)]))


def brute_force_close_pairs(points, radius):
    left, right = np.nonzero(
        np.triu(hamming_distance(points[:, None], points) <= radius, 1)
    )
    return set(zip(points[left].tolist(), points[right].tolist()))


def test_simhash_groups_match_brute_force(
    spark, corpus_dir, corpus_rows, as_on_a_cluster
):
    ids = [row[0] for row in corpus_rows]
    fingerprints = [reference_simhash(row[1]) for row in corpus_rows]
    pairs = combinations(range(len(ids)), 2)
    links = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = zip(
        ids,
        (f"{fingerprint:016x}" for fingerprint in fingerprints),
        compute_component_ids(ids, links),
    )
    assert collect_sorted_rows(simhash_groups(spark, corpus_dir)) == sort_rows(expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_vp_tree_pairs_match_brute_force(points, radius):
    actual = {
        pair
        for endpoints in find_close_pairs(points, radius)
        for pair in zip(*map(list, endpoints))
    }
    assert actual == brute_force_close_pairs(points, radius)


def test_vp_tree_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(-(2**63), 2**63, 30_000)
    n_comparisons = sum(
        len(leaf) ** 2
        for _, leaf in route_to_leaves(build_tree(points, 2, 256), points, 2)
    )
    assert n_comparisons < len(points) ** 2 / 15


def test_sharding_preserves_connected_components(spark, points):
    nodes_df = spark.createDataFrame(pa.table({"node": points})).repartition(3)
    links_df = link_fingerprints(
        nodes_df, SimHashSettings(shard_points=200, sample_points=500)
    )
    assert find_min_reachable_nodes(links_df.collect()) == find_min_reachable_nodes(
        brute_force_close_pairs(points, 2)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    near_duplicates = [
        (20 + i, f"{generate_text('base', 5000)} end{i}") for i in range(30)
    ]
    docs_df = create_documents_df(spark, [*make_edge_case_rows(100), *near_duplicates])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [i for (i,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        4,
        5,
        7,
        8,
        8,
        9,
        20,
    ]


def test_duplicate_rows_are_dropped_before_shuffle(spark, as_on_a_cluster):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(
            spark, [(1, generate_text(1, 30))] * 100 + [(2, generate_text(2, 30))]
        )
    )
    assert re.search(
        "Exchange .*\n.*WindowGroupLimit .* Partial", get_explain_plan(deduplicated_df)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (2,)]
