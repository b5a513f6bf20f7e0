"""Pairwise matching of items that share a bucket, and clustering into connected components.

Each item has an ``id``, its ``buckets``, its ``size`` (number of values), ``copies`` (the number of
identical rows it represents), and any columns the comparison needs. Candidate pairs are never
materialised as rows: buckets are split into bounded chunks, and each task compares two chunks and
emits only link counts and a spanning forest. Items that share several buckets are compared only in
the one with the smallest key.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.arrays import find_sorted, from_list_array, owners
from obsflow.llm.batches import Columns, map_groups
from obsflow.operators.components import connected_components
from obsflow.operators.skew import join_repeated_keys, salted_join
from obsflow.storage.scratch import materialise

# Takes two chunks and a mask of candidate pairs, and returns a mask of the pairs that match.
Comparison = Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], np.ndarray]
# Sets flattened into two parallel arrays: each value's set index, and the values.
Sets = tuple[np.ndarray, np.ndarray]

# Target chunk size in values, or in items when the items are small.
CHUNK_VALUES, CHUNK_ITEMS = 1 << 19, 512
_MATRIX_COLUMNS = 4096


def collapse_exact_duplicates(
    rows: DataFrame, content: Column
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate ``rows`` by ``content``, keeping the row with the smallest ``id``.

    Returns the deduplicated rows with a ``copies`` count, and a mapping from each id to its
    representative ``item``. ``rows`` is read twice. Content is compared using two independent
    64-bit hashes.
    """
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(seed), content).alias(f"_{seed}") for seed in (0, 1))
    )
    hashed = rows.select("id", fingerprint.alias("fingerprint"))
    id_map = join_repeated_keys(
        hashed, "fingerprint", ["id"], "left", item=F.min("id")
    ).select(
        "id",
        F.coalesce("item", "id").alias("item"),
        F.coalesce("count", F.lit(1)).alias("copies"),
    )
    id_map = materialise(id_map, "copies")
    return rows.join(id_map.filter("id = item").drop("item"), "id"), id_map


def find_connected_components(
    items: DataFrame, id_map: DataFrame, compare: Comparison, count_links: bool
) -> DataFrame:
    """Assign each ``id`` in ``id_map`` a ``component_id``: the smallest id in its component.

    ``count_links`` adds ``n_links``, which requires comparing every pair of chunks in a bucket.
    Without it, a large bucket whose items are mostly connected takes only linear work.
    """
    weight = F.greatest(F.col("size") / CHUNK_VALUES, F.lit(1 / CHUNK_ITEMS))
    members = items.select(
        "id", F.explode("buckets").alias("bucket"), weight.alias("weight")
    )
    members = join_repeated_keys(
        members, "bucket", ["id"], chunks=F.ceil(F.sum("weight"))
    )
    members = materialise(
        members.withColumn("chunk", _chunk_id(F.col("chunks"))), "members"
    )
    chunk, chunks = F.col("chunk"), F.col("chunks")
    radius = chunks if count_links else F.lit(1)
    partners = F.sequence(
        F.greatest(chunk - radius, F.lit(0)), F.least(chunk + radius, chunks - 1)
    )
    edges = _compare_chunks(items, members.withColumn("partners", partners), compare)
    components = connected_components(edges)

    large_buckets = members.filter(chunks > radius + 1)
    if not count_links and not large_buckets.isEmpty():
        components = materialise(components, "groups")
        extra_edges = _compare_chunks(
            items, _assign_remaining_chunks(large_buckets, components), compare
        )
        components = connected_components(
            extra_edges.select("node", "other").union(components)
        )

    labels = components.toDF("item", "component")
    counts = id_map.filter("id = item").select("item", F.col("copies").alias("count"))
    output_cols = [F.coalesce("component", "item").alias("component_id")]
    if count_links:
        link_counts = edges.groupBy(F.col("node").alias("item")).agg(
            F.sum("links").alias("links")
        )
        labels = labels.join(link_counts, "item")
        output_cols.append(
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
    return salted_join(id_map, labels, ["item"], ["id"], "left", counts).select(
        "id", *output_cols
    )


def sets_of(column: pa.Array) -> Sets:
    """Flatten an Arrow list column into set indices and values."""
    values, sizes = from_list_array(column)
    return owners(sizes), values


def intersection_sizes(left: Sets, right: Sets, shape: tuple[int, int]) -> np.ndarray:
    """Return the intersection size of every left set with every right set."""
    common = np.intersect1d(left[1], right[1])
    coords = [
        (set_idx, find_sorted(common, values)) for set_idx, values in (left, right)
    ]
    counts = np.zeros(shape, np.int64)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(common) - start)
        matrices = [np.zeros((height, width), np.float32) for height in shape]
        for matrix, (set_idx, column) in zip(matrices, coords):
            in_block = (column >= start) & (column < start + width)
            matrix[set_idx[in_block], column[in_block] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def _assign_remaining_chunks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign chunks covering all pairs in a bucket, except within its largest known component."""
    members = members.join(components.toDF("id", "group"), "id", "left")
    members = members.select(
        "id", "bucket", "weight", F.coalesce("group", "id").alias("group")
    )
    members = materialise(members, "crowds")
    weights = members.groupBy("bucket", "group").agg(F.sum("weight").alias("weight"))
    plans = weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "group"))["group"].alias("largest"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("outer"),
        F.ceil(F.max("weight")).alias("inner"),
    )
    outer = F.col("outer")
    inner = F.col("inner")
    is_inner = F.col("group") == F.col("largest")
    chunk = F.when(is_inner, outer + _chunk_id(inner)).otherwise(_chunk_id(outer))
    partners = F.sequence(
        F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1
    )
    planned = salted_join(members, plans.filter(outer > 0), ["bucket"], ["id"])
    return planned.withColumns({"chunk": chunk, "partners": partners})


def _chunk_id(chunks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), chunks)


def _compare_chunks(
    items: DataFrame, assignments: DataFrame, compare: Comparison
) -> DataFrame:
    """Compare each ``chunk`` of a ``bucket`` with its ``partners``, replicating items per pair."""
    item_assignments = F.collect_list(F.struct("bucket", "chunk", "partners")).alias(
        "seats"
    )
    assigned = items.join(assignments.groupBy("id").agg(item_assignments), "id")
    assigned = assigned.select(*items.columns, F.inline("seats"))
    replicated = assigned.withColumn("partner", F.explode("partners")).select(
        *items.columns,
        "bucket",
        "chunk",
        F.least("chunk", "partner").alias("low"),
        F.greatest("chunk", "partner").alias("high"),
    )
    schema = "node long, other long, links long"
    edges = map_groups(
        replicated,
        ["bucket", "low", "high"],
        partial(_link_chunk_pair, compare),
        schema,
        ["id"],
    )
    return materialise(edges, "links", bulky=True)


def _link_chunk_pair(
    compare: Comparison, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each linked item's id, the smallest id in its local component, and its link count."""
    rows = pa.concat_batches(list(slices))
    bucket, low, high = (rows[name][0].as_py() for name in ("bucket", "low", "high"))
    left_idx, right_idx = (
        np.flatnonzero(rows["chunk"].to_numpy() == chunk) for chunk in (low, high)
    )
    left = rows.take(left_idx)
    right = rows.take(right_idx)

    def get_lower_buckets(chunk: pa.RecordBatch) -> Sets:
        item_idx, buckets = sets_of(chunk["buckets"])
        return item_idx[buckets < bucket], buckets[buckets < bucket]

    candidates = (
        intersection_sizes(
            get_lower_buckets(left), get_lower_buckets(right), (len(left), len(right))
        )
        == 0
    )
    if low == high:
        candidates = np.triu(candidates, 1)
    if not candidates.any():
        return
    left_matches, right_matches = np.nonzero(compare(left, right, candidates))
    ends = np.array([left_idx[left_matches], right_idx[right_matches]])
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.bincount(ends.ravel(), copies[ends[::-1].ravel()], len(rows))
    linked = np.flatnonzero(link_counts)
    if len(linked):
        roots = _union_find(len(rows), ends)
        yield {
            "node": ids[linked],
            "other": ids[roots[linked]],
            "links": link_counts[linked],
        }


def _union_find(size: int, ends: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach roots to smaller roots, then apply path compression."""
    parent = np.arange(size)
    while ends.size:
        np.minimum.at(parent, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        ends = parent[ends]
        ends = ends[:, ends[0] != ends[1]]
    return parent
