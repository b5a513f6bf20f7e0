import numpy as np
import pyarrow as pa

from obsflow.llm import linking
from obsflow.llm.embedding_dedup import group_near_duplicates
from obsflow.llm.projection_trees import fit_forest, unit_vectors
from tests.llm.support import (
    with_conflicting_columns,
    reference_components,
    collect_sorted,
)


def make_embeddings_df(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors):
    return (unit_vectors(vectors) @ unit_vectors(vectors).T >= 0.9) > np.eye(
        len(vectors)
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = unit_vectors(rng.standard_normal((2000, 64)))
    above_threshold = rotate_vectors(originals[:1000], 0.9001, rng)
    below_threshold = rotate_vectors(originals[1000:], 0.8999, rng)
    vectors = np.vstack([originals, above_threshold * 1e200, below_threshold * 1e-200])
    rows = collect_sorted(
        group_near_duplicates(make_embeddings_df(spark, vectors)), "vec_id"
    )
    actual = np.array([row["n_links"] for row in rows])
    expected = brute_force_adjacency(vectors).sum(axis=1)

    assert expected.sum() == 2000
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum()


def test_edges_in_dense_clusters_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(linking, "CHUNK_ITEMS", 64)
    rng = np.random.default_rng(2)
    originals = unit_vectors(rng.standard_normal((100, 32)))
    duplicates = np.repeat(originals[:2], [50, 200], axis=0)
    vectors = np.vstack(
        [originals, duplicates, rotate_vectors(duplicates, 0.9999, rng)]
    )
    rows = collect_sorted(
        group_near_duplicates(make_embeddings_df(spark, vectors)), "vec_id"
    )
    adjacency = brute_force_adjacency(vectors)

    assert [row["n_links"] for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row["component_id"] for row in rows] == reference_components(
        len(rows), np.argwhere(adjacency)
    )
    assert [row["kept"] for row in rows] == [True] * 100 + [False] * 500


def test_handles_invalid_vectors_duplicate_or_null_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ] * 2
    valid_vectors = [[1, 0], [1, 0], [2, 0.1], [1, 0, 0], [3], [4], [1, 0]]
    embeddings_df = make_embeddings_df(
        spark,
        invalid_vectors + valid_vectors,
        [*range(12), 12, 12, 13, 14, 15, 16, None],
    )
    rows = collect_sorted(
        group_near_duplicates(
            with_conflicting_columns(embeddings_df, "id", "size", "n_links")
        ),
        "vec_id",
    )

    assert [row["n_links"] for row in rows] == [0] * 12 + [1, 1, 1, 0, 1, 1, 0]
    assert [row["component_id"] for row in rows] == [
        *range(12),
        12,
        12,
        12,
        14,
        15,
        15,
        None,
    ]
    assert {(row["id"], row["size"]) for row in rows} == {("mine", "mine")}


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_embeddings_df(spark, [])).collect() == []


def test_leaves_are_small_and_overlap():
    vectors = unit_vectors(np.random.default_rng(3).standard_normal((8000, 32)) + 0.5)
    forest = fit_forest(
        vectors[:1000], len(vectors), 0.9, recall=0.9, leaf_size=100, spill=0.1
    )
    row_indices, leaf_ids = forest.leaves(vectors)

    assert np.unique(leaf_ids, return_counts=True)[1].mean() <= 110
    assert np.bincount(row_indices).min() >= len(forest.trees)
    assert len(row_indices) > 1.5 * len(vectors) * len(forest.trees)
