"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.operators.skew import MAX_BROADCAST_ROWS, salted_join
from obsflow.storage.scratch import materialise

# The first iterations prefer the smallest node, which collapses stars and cliques immediately.
# Later ones use a random order, as only that reliably shortens long chains.
_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with the smallest node in its ``component``.

    ``edges`` has the columns ``node`` and ``other``, of any orderable type; direction and duplicate
    edges are ignored. Each iteration relabels every node with the lowest-ranked node among itself
    and its neighbours, which merges a constant fraction of the nodes. The graph therefore shrinks
    geometrically regardless of its diameter, and neither a component nor the edges of a high-degree
    node ever have to fit in a single partition.
    """
    label_history = []
    for iteration in count():
        edges = materialise(_to_undirected_edges(edges), "edges")
        if not (edge_count := edges.count()):
            break
        node_labels = materialise(_compute_node_labels(edges, iteration), "names")
        label_history.append((node_labels, edge_count))
        edges = _relabel_nodes(edges, ["node", "other"], node_labels, edge_count)

    labels = edges.select("node", F.col("node").alias("name"))
    # Propagate labels back from the last, smallest graph to process each iteration's nodes once.
    for iteration in reversed(range(len(label_history))):
        node_labels, edge_count = label_history[iteration]
        labels = (
            node_labels
            if iteration == len(label_history) - 1
            else _relabel_nodes(node_labels, ["name"], labels, edge_count)
        )
        if iteration == _ORDERED_PASSES:
            labels = materialise(labels, "labels")
            min_nodes = labels.groupBy("name").agg(F.min("node")).toDF("node", "name")
            labels = _relabel_nodes(labels, ["name"], min_nodes, edge_count)
    return labels.withColumnRenamed("name", "component")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _compute_node_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        rank = (
            F.lit(0)
            if iteration < _ORDERED_PASSES
            else F.xxhash64(F.lit(iteration), endpoint)
        )
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("name"))

    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.least(rank_endpoint("node"), rank_endpoint("other")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("name"))


def _relabel_nodes(
    df: DataFrame, columns: list[str], labels: DataFrame, edge_count: int
) -> DataFrame:
    relabelled = df
    for column in columns:
        lookup = labels.select(F.col("node").alias(column), F.col("name").alias("_new"))
        if edge_count <= MAX_BROADCAST_ROWS:
            joined = relabelled.join(lookup, column, "left")
        else:
            key_counts = df.groupBy(column).count()
            joined = salted_join(
                relabelled, lookup, [column], df.columns, "left", key_counts
            )
        relabelled = joined.withColumn(column, F.coalesce("_new", column)).select(
            *df.columns
        )
    return relabelled
