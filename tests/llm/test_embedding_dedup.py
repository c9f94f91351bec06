"""Tests for LSH-based embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from billsentry.llm.cross_polytope import CrossPolytopeHash, hadamard
from billsentry.llm.embedding_dedup import CosineSettings, group_similar_embeddings
from billsentry.llm.queries import embedding_groups
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, compute_component_ids
from tests.support import sort_rows, collect_sorted_rows


def table(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    extra_columns = (lit(0).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        spark.createDataFrame(pa.table(columns))
        .repartition(3)
        .select("*", *extra_columns)
    )


def rotate_to_cosine(vectors, cosine, rng):
    """Rotate each unit vector randomly to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    columns = np.random.default_rng(0).integers(-9, 9, (16, 5))
    assert (hadamard(columns) == matrix @ columns).all()


def test_larger_corpus_uses_more_polytopes_and_hash_tables():
    small, large = (
        CrossPolytopeHash.planned(count, 64, 0.95, 0.99) for count in (10**3, 10**9)
    )
    assert small.polytopes < large.polytopes and small.tables < large.tables


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(1000, 64)))
    rotated = [
        *rotate_to_cosine(originals[:500], 0.950001, rng),
        *rotate_to_cosine(originals[500:], 0.949999, rng),
    ]
    linked_df = group_similar_embeddings(
        table(spark, range(2000), [*originals, *rotated])
    ).filter("n_links > 0")
    actual = collect_sorted_rows(linked_df)
    assert len(actual) >= 0.99 * 1000
    assert set(actual) <= {
        (n, 1, n % 1000, n < 1000) for n in range(2000) if n % 1000 < 500
    }


def test_counts_each_link_once_when_cluster_spans_tiles(spark, as_on_a_cluster):
    rng = np.random.default_rng(2)
    random_vectors = normalize_vectors(rng.normal(size=(300, 50)))
    cluster = rotate_to_cosine(np.tile(random_vectors[0], (200, 1)), 0.993, rng)
    chain = [random_vectors[1:2]]
    for _ in range(20):
        chain.append(rotate_to_cosine(chain[-1], 0.97, rng))
    vectors = np.vstack(
        [random_vectors, cluster, cluster[:40], 3 * cluster[:5], *chain[1:]]
    )
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ids = rng.permutation(len(vectors)).tolist()
    component_ids = compute_component_ids(ids, zip(*np.nonzero(is_similar)))
    expected = zip(
        ids,
        (is_similar.sum(axis=1) - 1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
    )
    groups_df = group_similar_embeddings(
        table(spark, ids, list(vectors)), CosineSettings(tile_points=64)
    )
    assert collect_sorted_rows(groups_df) == sort_rows(expected)


def test_links_duplicate_rows_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_vectors = {
        20: [1e300, 0.0],
        21: [1e-310, 0.0],
        22: [1.0],
        23: [1.0, 0.0, 0.0],
        24: [-1.0, 0.0],
    }
    rows = [*enumerate(invalid_vectors), *valid_vectors.items()]
    rows += [(24, [-1.0, 0.0]), (None, [2.0, 0.0]), (None, None)]
    assert collect_sorted_rows(group_similar_embeddings(table(spark, *zip(*rows)))) == [
        (None, 0, None, True),
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        *[(24, 1, 24, True)] * 2,
    ]


def test_sample_data_has_no_near_duplicates(spark, sample_data):
    groups_df = embedding_groups(spark, str(sample_data / "sf0.001"))
    assert collect_sorted_rows(groups_df) == [
        (vec_id, 0, vec_id, True) for vec_id in range(500)
    ]
