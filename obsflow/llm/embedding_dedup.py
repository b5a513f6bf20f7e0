"""Group near-duplicate embeddings using a forest of random projection trees."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.arrays import from_list_array, to_list_array
from obsflow.llm.batches import Columns, join_results, with_batch_columns
from obsflow.llm.linking import collapse_exact_duplicates, find_connected_components
from obsflow.llm.projection_trees import (
    Forest,
    fit_forest,
    rescale_vectors,
    unit_vectors,
)
from obsflow.storage.scratch import materialise


def group_near_duplicates(
    df: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    leaf_size: int = 320,
    spill: float = 0.1,
    max_sample_rows: int = 10_000,
) -> DataFrame:
    """Group rows by ``embedding`` cosine similarity and flag each group's lowest ``vec_id`` as kept.

    Adds ``n_links``, the number of directly linked vectors; ``component_id``, the lowest id in the
    connected component; and ``kept``. Every vector is indexed, and candidate pairs sharing a leaf
    are verified in double precision, so no link is below ``min_cosine``. The trees' split points
    are fitted on at most ``max_sample_rows`` distinct vectors. The forest is sized to achieve about
    ``recall`` for pairs at exactly ``min_cosine``, and higher recall for more similar pairs.
    Identical vectors are always linked.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different dimensions. Rows sharing an id are deduplicated to their
    maximum valid vector and all get its result. Rows with a null id have no links or component,
    and are kept.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(is_finite & F.exists(embedding, lambda value: value != 0))
    valid_df = valid_df.select(
        F.col("vec_id").cast("long").alias("id"), embedding
    ).dropna()
    valid_df = materialise(
        valid_df.groupBy("id").agg(F.max(embedding).alias("embedding")), "vectors"
    )
    distinct_df, duplicate_groups = collapse_exact_duplicates(
        valid_df.withColumn("size", F.size(embedding)), embedding
    )

    sample = (
        distinct_df.orderBy(F.xxhash64("id"), "id")
        .limit(max_sample_rows)
        .toArrow()
        .sort_by("id")
    )
    forests = {}
    for dim, num_rows in valid_df.groupBy(F.size(embedding)).count().collect():
        sample_vectors = unit_vectors(_filter_by_dimension(sample["embedding"], dim)[1])
        forests[dim] = fit_forest(
            sample_vectors, num_rows, min_cosine, recall, leaf_size, spill
        )
    indexed_df = with_batch_columns(
        distinct_df, partial(_assign_buckets, forests), "buckets array<long>", embedding
    )
    indexed_df = materialise(indexed_df, "leaves", bulky=True)

    components_df = find_connected_components(
        indexed_df,
        duplicate_groups,
        partial(_match_by_cosine, min_cosine),
        count_links=True,
    )
    component_id = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return join_results(df, components_df, id=F.col("vec_id")).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
        }
    )


def _assign_buckets(forests: dict[int, Forest], embeddings: pa.Array) -> Columns:
    assignments = []
    for dim in np.unique(embeddings.value_lengths()):
        rows, vectors = _filter_by_dimension(embeddings, dim)
        row, leaf = forests[dim].leaves(unit_vectors(vectors))
        assignments.append((rows[row], leaf))
    row, leaf = map(np.concatenate, zip(*assignments))
    order = np.argsort(row, kind="stable")
    return {
        "buckets": to_list_array(
            leaf[order], row[order].searchsorted(range(len(embeddings) + 1))
        )
    }


def _match_by_cosine(
    min_cosine: float, left: pa.RecordBatch, right: pa.RecordBatch, due: np.ndarray
) -> np.ndarray:
    dim = left["size"][0].as_py()
    left_vectors, right_vectors = (
        rescale_vectors(_filter_by_dimension(batch["embedding"], dim)[1])
        for batch in (left, right)
    )
    norm_products = np.outer(
        np.linalg.norm(left_vectors, axis=1), np.linalg.norm(right_vectors, axis=1)
    )
    return due & (left_vectors @ right_vectors.T / norm_products >= min_cosine)


def _filter_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the vectors of dimension ``dim``, and those vectors as a matrix."""
    values, sizes = from_list_array(embeddings)
    return np.flatnonzero(sizes == dim), values[np.repeat(sizes == dim, sizes)].reshape(
        -1, dim
    )
