"""Radius-based clustering and neighbour statistics on ``site`` that scale to dense areas."""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.geo import AXES, chord_length, unit_vector
from obsflow.operators.components import connected_components
from obsflow.operators.proximity import SiteIndex, RadiusSearchResult
from obsflow.operators.skew import salted_join
from obsflow.storage.scratch import materialise

# Maximum sites per tile, a group of nearby sites whose medians are computed together.
_TILE_SITES = 512
# Maximum number of boundary sites that a task checks individually.
_RIM_SITES = 16_384
# Target number of distance matrix entries that a task holds in memory at once.
_MATRIX_CELLS = 1 << 21


def with_clusters(
    rows: DataFrame, radius_km: float, step: Column | None = None
) -> DataFrame:
    """Add a ``cluster`` column that identifies each row's connected component.

    Two rows are linked if their sites are at most ``radius_km`` apart and their ``step``, an
    integer such as the day, differs by at most one. Neighbouring grid cells are compared by their
    bounding boxes and extreme points. A site-level search runs only for cells whose link is still
    unresolved and that are not already in the same component.
    """
    # At this cell width, all rows with the same cell and step are linked, so they form one node.
    cell_width = chord_length(radius_km) / math.sqrt(3)
    cell_coords = (
        F.floor(value / cell_width).alias(axis)
        for axis, value in unit_vector("site").items()
    )
    node = F.struct(*cell_coords, (F.lit(0) if step is None else step).alias("step"))
    rows = materialise(rows.withColumn("node", node), "nodes")
    pairs = materialise(_find_candidate_pairs(rows, radius_km), "node-pairs")
    components = materialise(connected_components(pairs.filter("linked")), "groups")
    unresolved_rows = rows.join(
        _find_unresolved_nodes(pairs.filter("NOT linked"), components),
        "node",
        "left_semi",
    )
    unresolved_rows = materialise(unresolved_rows, "open-nodes")
    if not unresolved_rows.isEmpty():
        edges = _build_edges(unresolved_rows, radius_km).select("node", "other")
        components = connected_components(edges.union(components))
    labelled = salted_join(rows, components, ["node"], rows.columns, "left")
    return labelled.withColumn("cluster", F.coalesce("component", "node")).drop(
        "component", "node"
    )


def with_neighbour_median(
    rows: DataFrame, step: str, value: str, radius_km: float
) -> DataFrame:
    """Add the ``neighbours`` count and their ``median`` value, dropping rows without neighbours.

    A row's neighbours are the other rows with the same ``step`` within the radius. Each task
    handles one step of one tile of nearby sites. Rows within range of the entire tile are
    pre-aggregated to counts per value, so only sites near the radius boundary are checked
    individually.
    """
    rows = materialise(rows, "values")
    values = rows.select("site", F.col(step).alias("step"), F.col(value).alias("value"))
    index, matches = _plan_tiles(values, radius_km)
    members = index.members()

    site_counts = values.groupBy(*values.columns).count()
    total_count = F.sum("count").alias("count")
    interior_counts = (
        site_counts.join(members.join(matches.cells, "cell_id", "left_semi"), "site")
        .groupBy("cell_id", "step", "value")
        .agg(total_count)
        .join(matches.cells, "cell_id")
        .groupBy("probe", "step", "value")
        .agg(total_count)
    )
    boundary_counts = site_counts.join(matches.sites, "site")
    tiles = members.join(index.leaves(), "cell_id").select(
        "site", F.col("cell_id").alias("probe")
    )
    query_rows = site_counts.join(tiles, "site").withColumn("count", F.lit(0))

    key_schema = ", ".join(f"{name} {dtype}" for name, dtype in values.dtypes)
    neighbour_stats = (
        query_rows.unionByName(boundary_counts)
        .unionByName(interior_counts, allowMissingColumns=True)
        .withColumns(unit_vector("site"))
        .groupBy("probe", "step")
        .applyInArrow(
            _make_tile_median_udf(radius_km),
            f"{key_schema}, neighbours long, median double",
        )
        .filter(F.col("neighbours") > 0)
        .withColumnsRenamed({"step": step, "value": value})
    )
    return rows.join(neighbour_stats, ["site", step, value])


def _plan_tiles(
    rows: DataFrame, radius_km: float
) -> tuple[SiteIndex, RadiusSearchResult]:
    """Shrink tiles until each one's boundary sites fit in a task. Single-site tiles have none."""
    sites_per_tile = _TILE_SITES
    while True:
        index = SiteIndex(rows, sites_per_tile)
        matches = index.around_leaves(radius_km)
        oversized_tiles = (
            matches.sites.groupBy("probe").count().filter(F.col("count") > _RIM_SITES)
        )
        if sites_per_tile == 1 or oversized_tiles.isEmpty():
            return index, matches
        sites_per_tile = max(sites_per_tile // 8, 1)


def _find_candidate_pairs(rows: DataFrame, radius_km: float) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose bounding boxes are within the radius.

    ``linked`` is true if their extreme points confirm a link. Candidate grid cells are at most two
    cells apart, so each node joins to a bounded number of others.
    """
    coords = unit_vector("site")
    point = F.struct(*(coords[axis].alias(axis) for axis in AXES))
    extremes = [
        agg_fn(F.struct(coords[axis], point.alias("at")))
        for agg_fn in (F.min, F.max)
        for axis in AXES
    ]
    nodes = rows.groupBy("node").agg(
        F.array(*(extreme["at"] for extreme in extremes)).alias("ends")
    )
    block_keys = {axis: F.shiftright(F.col("node")[axis], 1) for axis in AXES}
    left = nodes.withColumns(block_keys).withColumn("step", F.col("node.step"))
    right = left.withColumn("step", F.explode(F.array("step", F.col("step") + 1)))
    for axis in AXES:
        right = right.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    right = right.withColumnsRenamed({"node": "other", "ends": "others"})

    def within_radius_sql(differences: Iterable[str]) -> str:
        squares = " + ".join(f"pow({difference}, 2)" for difference in differences)
        return f"sqrt({squares}) <= {chord_length(radius_km)!r}D"

    gap_template = (
        "greatest(0, ends[{0}].{2} - others[{1}].{2}, others[{0}].{2} - ends[{1}].{2})"
    )
    boxes_in_range = within_radius_sql(
        gap_template.format(i, i + len(AXES), axis) for i, axis in enumerate(AXES)
    )
    sites_in_range = within_radius_sql(f"one.{axis} - two.{axis}" for axis in AXES)
    is_linked = F.expr(
        f"exists(ends, one -> exists(others, two -> {sites_in_range}))"
    ).alias("linked")
    return (
        left.join(right, [*AXES, "step"])
        .filter(boxes_in_range)
        .select("node", "other", is_linked)
    )


def _find_unresolved_nodes(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return both nodes of each pair that is not known to be in the same component."""
    for endpoint in ("node", "other"):
        pairs = pairs.join(
            components.toDF(endpoint, f"{endpoint}_group"), endpoint, "left"
        )
    unresolved_pairs = pairs.filter(
        "coalesce(node_group, node) != coalesce(other_group, other)"
    )
    return unresolved_pairs.select(F.explode(F.array("node", "other")).alias("node"))


def _build_edges(rows: DataFrame, radius_km: float) -> DataFrame:
    """Pair each ``node`` with every ``other`` within the radius in the same or previous step.

    The spatial join key is ``block``: an index cell of any size that lies entirely within the
    radius, or otherwise a single site.
    """
    index = SiteIndex(rows)
    matches = index.around_sites(radius_km)
    site_nodes = rows.select("site", "node").distinct()
    cell_block = F.col("cell_id").alias("block")
    site_block = F.col("site").cast("string").alias("block")

    blocks_in_range = matches.cells.select("probe", cell_block).union(
        matches.sites.select("probe", site_block)
    )
    left = site_nodes.join(blocks_in_range, F.col("site") == F.col("probe"))
    left = left.select("node", "block", "node.step").distinct()

    cell_nodes = site_nodes.join(index.members(), "site").select("node", cell_block)
    right = (
        cell_nodes.union(site_nodes.select("node", site_block))
        .distinct()
        .toDF("other", "block")
    )
    right = right.withColumn(
        "step", F.explode(F.array("other.step", F.col("other.step") + 1))
    )
    return left.join(right, ["block", "step"])


def _make_tile_median_udf(radius_km: float) -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow UDF that computes neighbour counts and medians for one tile.

    Rows with a ``count`` of 0 are the query rows. The other rows supply the value counts.
    """
    min_cosine = 1 - chord_length(radius_km) ** 2 / 2

    def compute_medians(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("value")
        values = tile["value"].to_numpy()
        counts = tile["count"].to_numpy()
        positions = np.column_stack([tile[axis].to_numpy() for axis in AXES])
        query_indices = np.flatnonzero(counts == 0)
        neighbours = np.zeros_like(counts)
        median = np.zeros(len(tile))
        for batch in np.array_split(
            query_indices, len(query_indices) * len(tile) // _MATRIX_CELLS + 1
        ):
            # Rows without a position compare as false, so they always count as in range.
            out_of_range = positions[batch] @ positions.T < min_cosine
            self_counts = values >= values[batch, None]
            cumulative_counts = (
                np.where(out_of_range, 0, counts).cumsum(axis=1) - self_counts
            )
            total = cumulative_counts[:, -1:]
            lower, upper = (
                (cumulative_counts > n // 2).argmax(axis=1) for n in (total - 1, total)
            )
            neighbours[batch], median[batch] = (
                total[:, 0],
                (values[lower] + values[upper]) / 2,
            )
        key_columns = {name: tile[name] for name in ("site", "step", "value")}
        return pa.table(
            key_columns | {"neighbours": neighbours, "median": median}
        ).take(query_indices)

    return compute_medians
