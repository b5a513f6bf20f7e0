"""Geospatial radius and nearest-neighbour search without a cross join.

A *site* is a struct of ``latitude`` and ``longitude``. Sites are deduplicated first, so any number
of rows may share one. They are indexed in a tree of cubic cells covering the unit sphere, each a
quarter as wide as its parent. A search descends only into dense cells that may contain a match, so
it adapts to both sparse regions and dense clusters. All results are exact.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.geo import AXES, chord_length, unit_vector
from obsflow.session import get_shuffle_partitions
from obsflow.storage.scratch import materialise

# The deepest cells are about five centimetres wide.
_MAX_DEPTH = 14
# Broadcast a tree level if it has at most this many cells (about 100 bytes each).
_BROADCAST_CELLS = 100_000
# A cell ID has one character per level, identifying one of the parent's 4 x 4 x 4 children.
_FIRST_SYMBOL = ord("0")
_TOP_CELLS = [chr(_FIRST_SYMBOL + child) for child in range(64)]


class RadiusSearchResult(NamedTuple):
    """Cells and sites within a radius of each ``probe``. A site is covered at most once per probe."""

    # The ``cell_id`` of each cell whose sites are all within the radius. A dense cluster is one row.
    cells: DataFrame
    # Each remaining ``site`` within the radius.
    sites: DataFrame


class SiteIndex:
    """Hierarchical spatial index over the distinct values of a DataFrame's ``site`` column.

    A cell with more than ``leaf_size`` sites is split; the others are the leaves.
    """

    def __init__(self, rows: DataFrame, leaf_size: int = 32) -> None:
        self._leaf_size = leaf_size
        self._sites = materialise(
            _locate(rows).withColumn("path", _cell_path()), "sites"
        )
        self._cells = materialise(_cells(self._sites, leaf_size), "cells")
        self._level_sizes = dict(self._cells.groupBy("depth").count().collect()) or {
            1: 0
        }

    def members(self) -> DataFrame:
        """Return each ``site`` with the ``cell_id`` of every cell that contains it."""
        cell_ids = F.explode(_path_prefixes(max(self._level_sizes)))
        return self._sites.select("site", cell_ids.alias("cell_id"))

    def leaves(self) -> DataFrame:
        """Return the ``cell_id`` of every leaf and the bounding ``box`` of its sites."""
        is_leaf = (F.col("child.sites") <= self._leaf_size) | (
            F.col("depth") == _MAX_DEPTH
        )
        return self._cells.filter(is_leaf).select(
            F.col("child.id").alias("cell_id"), "child.box"
        )

    def around_sites(self, radius_km: float) -> RadiusSearchResult:
        """Run an inclusive radius search with each indexed site as the ``probe``."""
        return self._around(_as_probes(self._sites), radius_km)

    def around_leaves(self, radius_km: float) -> RadiusSearchResult:
        """Run an inclusive radius search around each leaf, with its cell ID as the ``probe``.

        Returned cells are within the radius of all the leaf's sites. Individual sites are
        candidates that may be within the radius of some of them.
        """
        return self._around(
            self.leaves().withColumnRenamed("cell_id", "probe"), radius_km
        )

    def nearest_candidates(
        self, rows: DataFrame, k: int, slack_km: float = 0
    ) -> DataFrame:
        """Return nearest-neighbour candidates (``site``) for each distinct input site (``probe``).

        Candidates include the ``k`` nearest indexed sites and all sites up to ``slack_km`` farther.
        """
        probe_window = Window.partitionBy("probe")
        cumulative_sites = F.sum("cell.sites").over(probe_window.orderBy("farthest"))
        kth_distance_bound = F.min(
            F.when(F.col("so_far") >= k, F.col("farthest"))
        ).over(probe_window)

        def prune_distant_cells(candidates_df: DataFrame) -> DataFrame:
            return (
                candidates_df.withColumn("farthest", _max_chord_distance("cell.box"))
                .withColumn("so_far", cumulative_sites)
                .withColumn("limit", kth_distance_bound + chord_length(slack_km))
                .filter(
                    F.isnull("limit")
                    | (_min_chord_distance("cell.box") <= F.col("limit"))
                )
                .select(*candidates_df.columns)
            )

        leaves_df = self._descend(
            _as_probes(_locate(rows)), prune_distant_cells, F.lit(True)
        )
        return leaves_df.join(self.members(), "cell_id").select("probe", "site")

    def _around(self, probes_df: DataFrame, radius_km: float) -> RadiusSearchResult:
        chord = chord_length(radius_km)
        is_contained = _max_chord_distance("cell.box") <= chord
        candidates_df = self._descend(
            probes_df,
            lambda df: df.filter(_min_chord_distance("cell.box") <= chord),
            ~is_contained,
        )
        members_df = self.members().withColumns(
            {"whole": F.lit(False), "at": _point_box("site")}
        )
        matches_df = materialise(
            candidates_df.withColumn("whole", is_contained)
            .join(members_df, ["cell_id", "whole"], "left")
            .filter(F.col("whole") | (_min_chord_distance("at") <= chord))
            .select("probe", "whole", "cell_id", "site"),
            "surroundings",
        )
        return RadiusSearchResult(
            matches_df.filter("whole").select("probe", "cell_id"),
            matches_df.filter("NOT whole").select("probe", "site"),
        )

    def _descend(
        self,
        probes_df: DataFrame,
        prune: Callable[[DataFrame], DataFrame],
        should_expand: Column,
    ) -> DataFrame:
        """Traverse the tree, pairing each probe with every unpruned ``cell`` that needs no expansion."""
        # Repartition explicitly: each probe fans out to hundreds of rows, so input size is misleading.
        candidates_df = probes_df.repartition(
            get_shuffle_partitions(probes_df.sparkSession), "probe"
        )
        for depth, cell_count in sorted(self._level_sizes.items()):
            level_df = self._cells.filter(F.col("depth") == depth).select(
                "parent", "child"
            )
            level_df = (
                F.broadcast(level_df) if cell_count <= _BROADCAST_CELLS else level_df
            )
            if depth == 1:
                top_level_df = candidates_df.withColumn(
                    "top", F.explode(F.lit(_TOP_CELLS))
                )
                candidates_df = top_level_df.join(
                    level_df, F.col("top") == F.col("child.id")
                )
                cell = F.col("child")
            else:
                join_condition = (F.col("cell.id") == F.col("parent")) & should_expand
                candidates_df = candidates_df.join(level_df, join_condition, "left")
                cell = F.coalesce("child", "cell")
            candidates_df = prune(
                candidates_df.select("probe", "box", cell.alias("cell"))
            )
        return candidates_df.withColumn("cell_id", F.col("cell.id"))


def _locate(rows: DataFrame) -> DataFrame:
    return rows.select("site").distinct().withColumns(unit_vector("site"))


def _as_probes(sites_df: DataFrame) -> DataFrame:
    return sites_df.select(
        F.col("site").alias("probe"), _point_box("site").alias("box")
    )


def _bounding_box(
    lower_bound: Callable[[str], Column], upper_bound: Callable[[str], Column]
) -> Column:
    bounds = {"low": lower_bound, "high": upper_bound}
    return F.struct(
        *(
            bounds[side](axis).alias(f"{side}_{axis}")
            for side in bounds
            for axis in AXES
        )
    )


def _point_box(site_col: str) -> Column:
    position = unit_vector(site_col)
    return _bounding_box(position.get, position.get)


def _cell_path() -> Column:
    """Return the ID of the deepest cell containing a site. Its prefixes are the ancestor cell IDs."""
    grid_size = 4**_MAX_DEPTH
    grid_coords = [
        F.least(F.floor((F.col(axis) + 1) / 2 * grid_size), F.lit(grid_size - 1))
        for axis in AXES
    ]

    def encode_level(shift: Column) -> Column:
        x, y, z = (
            F.call_function("shiftright", coord, shift) % 4 for coord in grid_coords
        )
        return F.char(x * 16 + y * 4 + z + _FIRST_SYMBOL)

    shifts = F.sequence(F.lit(2 * _MAX_DEPTH - 2), F.lit(0), F.lit(-2))
    return F.array_join(F.transform(shifts, encode_level), "")


def _path_prefixes(depth: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(depth)), lambda n: F.left(F.col("path"), n)
    )


def _cells(sites_df: DataFrame, leaf_size: int) -> DataFrame:
    """Return top-level cells and the children of cells exceeding ``leaf_size``, with bounding boxes."""
    return (
        sites_df.select(F.explode(_path_prefixes(_MAX_DEPTH)).alias("id"), *AXES)
        .groupBy("id")
        .agg(F.count("*").alias("sites"), _bounding_box(F.min, F.max).alias("box"))
        .withColumn("depth", F.length("id"))
        .withColumn("parent", F.left(F.col("id"), F.col("depth") - 1))
        .withColumn("parent_sites", F.sum("sites").over(Window.partitionBy("parent")))
        .filter((F.col("depth") == 1) | (F.col("parent_sites") > leaf_size))
        .select("depth", "parent", F.struct("id", "sites", "box").alias("child"))
    )


def _min_chord_distance(other_box: str) -> Column:
    """Return the minimum chord distance between a probe's ``box`` and ``other_box``."""
    return _euclidean_norm(
        "greatest({1}.low_{0} - box.high_{0}, box.low_{0} - {1}.high_{0}, 0)", other_box
    )


def _max_chord_distance(other_box: str) -> Column:
    """Return the maximum chord distance between a probe's ``box`` and ``other_box``."""
    return _euclidean_norm(
        "greatest({1}.high_{0} - box.low_{0}, box.high_{0} - {1}.low_{0})", other_box
    )


def _euclidean_norm(component_template: str, other_box: str) -> Column:
    return F.sqrt(
        F.expr(
            " + ".join(
                f"pow({component_template.format(axis, other_box)}, 2)" for axis in AXES
            )
        )
    )
