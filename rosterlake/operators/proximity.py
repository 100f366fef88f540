"""Exact geospatial radius search that avoids all-pairs comparisons in dense areas.

Points are converted to 3D Cartesian coordinates, which need no special handling at the poles or the
antimeridian and map great-circle distances to chord lengths. Points with identical coordinates are
merged into a *site*, and sites are bucketed into cubic *cells*. Each pair of cells is then
classified by the bounding boxes of their sites:

* if the minimum distance exceeds the radius, the pair is pruned;
* if the maximum distance is within the radius, it is resolved from the cell totals;
* otherwise small cells are compared site by site, and large ones are subdivided and reclassified.

A dense cluster therefore costs a few cell pairs regardless of its size. Only sites near the
boundary of a neighbourhood are compared directly, in blocks of bounded size. Pairs are reshuffled
at each level, so the work for a dense area is distributed across executors.
"""

import math
from collections.abc import Sequence
from itertools import count, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import hint_shuffle_join
from rosterlake.operators.multiset import union_all
from rosterlake.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
SITE_PAIRS_PER_BLOCK = 1024

_AXES = ("x", "y", "z")
_POSITION = {
    "x": f"{EARTH_RADIUS_KM}d * cos(radians(latitude)) * cos(radians(longitude))",
    "y": f"{EARTH_RADIUS_KM}d * cos(radians(latitude)) * sin(radians(longitude))",
    "z": f"{EARTH_RADIUS_KM}d * sin(radians(latitude))",
}
# At this depth, the cell size reaches the limit of double precision.
_MAX_LEVEL = 45


def filter_valid_coordinates(points_df: DataFrame) -> DataFrame:
    """Return the rows whose ``latitude`` and ``longitude`` are non-null and in range."""
    return points_df.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")


def add_neighbour_sums(
    points_df: DataFrame,
    radius_km: float,
    value_cols: Sequence[str],
    block: int = SITE_PAIRS_PER_BLOCK,
) -> DataFrame:
    """Add ``neighbours``, the count of other points within the radius, and sums over those points.

    Each column in ``value_cols`` is summed into ``neighbour_<column>``.
    """
    cartesian_df = _add_cartesian_coordinates(points_df)
    contributions = {
        "neighbours": "1",
        **{f"neighbour_{name}": name for name in value_cols},
    }
    sum_exprs = aliased_columns(**{name: f"sum({name})" for name in contributions})
    sites_df = materialize(
        cartesian_df.select(*_AXES, *aliased_columns(**contributions))
        .groupBy(*_AXES)
        .agg(*sum_exprs)
    )
    grid = _Grid(
        sites_df, radius_km, cells_per_radius=1, block=block, totals=list(contributions)
    )

    partial_sums, pairs_df = [], grid.adjacent_cells()
    for level in count():
        pairs_df = materialize(grid.judged(pairs_df, level))
        within_df = pairs_df.filter("verdict = 'within'").selectExpr(
            "a.cell", *(f"b.{c}" for c in contributions)
        )
        members_df = grid.members(level).select("cell", *_AXES)
        partial_sums.append(
            members_df.join(within_df.groupBy("cell").agg(*sum_exprs), "cell").drop(
                "cell"
            )
        )
        partial_sums.append(
            grid.close_sites(pairs_df, level).selectExpr(
                *(f"site_a.{axis}" for axis in _AXES),
                *(f"site_b.{name}" for name in contributions),
            )
        )
        dense_pairs_df = pairs_df.filter("verdict = 'halve'")
        if dense_pairs_df.isEmpty():
            break
        pairs_df = grid.halved(dense_pairs_df, level)

    # Each point was counted as its own neighbour, so subtract its contribution.
    totals_df = union_all(partial_sums).groupBy(*_AXES).agg(*sum_exprs)
    return cartesian_df.join(totals_df, list(_AXES)).selectExpr(
        *points_df.columns,
        *(f"{name} - {value} AS {name}" for name, value in contributions.items()),
    )


def cluster_by_distance(
    points_df: DataFrame, radius_km: float, block: int = SITE_PAIRS_PER_BLOCK
) -> DataFrame:
    """Add ``chain``, a cluster label shared by points transitively connected within the radius.

    Cells are small enough that all points in a cell are connected, so connected components runs on
    cells. One pair of sites within the radius links two cells and ends the search between them.
    """
    cartesian_df = _add_cartesian_coordinates(points_df)
    sites_df = materialize(cartesian_df.select(*_AXES).distinct())
    # A cube's diagonal is less than 1.75 times its side.
    grid = _Grid(sites_df, radius_km, cells_per_radius=1.75, block=block)

    edge_dfs = []
    pairs_df = grid.adjacent_cells().filter("a.cell < b.cell")
    edge_exprs = ("a.top_cell AS a", "b.top_cell AS b")
    for level in count():
        samples_in_range = grid.within_reach("a.sample", "b.sample")
        pairs_df = materialize(
            grid.judged(pairs_df, level).selectExpr(
                "*", f"{samples_in_range} AS linked"
            )
        )
        linked_df = pairs_df.filter("linked").selectExpr(*edge_exprs)
        unresolved_df = pairs_df.join(
            linked_df.toDF("linked_a", "linked_b"),
            F.expr("a.top_cell = linked_a AND b.top_cell = linked_b"),
            "anti",
        )
        edge_dfs += [
            linked_df,
            grid.close_sites(unresolved_df, level).selectExpr(*edge_exprs),
        ]
        dense_pairs_df = unresolved_df.filter("verdict = 'halve'")
        if dense_pairs_df.isEmpty():
            break
        pairs_df = grid.halved(dense_pairs_df, level)

    components_df = connected_components(union_all(edge_dfs).distinct())
    return (
        cartesian_df.selectExpr("*", f"{grid.cell(0)} AS node")
        .join(components_df, "node", "left")
        .selectExpr(*points_df.columns, "coalesce(component, node) AS chain")
    )


def _add_cartesian_coordinates(points_df: DataFrame) -> DataFrame:
    return materialize(points_df.select("*", *aliased_columns(**_POSITION)))


class _Grid:
    """A hierarchical spatial index of sites in cubic cells whose side length halves at each level.

    A cell pair is a row with structs ``a`` and ``b``, each holding a row from :meth:`_cells`.
    """

    def __init__(
        self,
        sites: DataFrame,
        radius_km: float,
        cells_per_radius: float,
        block: int,
        totals: Sequence[str] = (),
    ):
        if radius_km <= 0:
            raise ValueError("The radius must be positive")
        angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
        self._chord = 2 * EARTH_RADIUS_KM * math.sin(angle / 2)
        self._side = self._chord / cells_per_radius
        self._span = math.ceil(cells_per_radius)
        self._sites = sites
        self._block = block
        self._totals = totals

    def cell(self, level: int) -> str:
        """Return a SQL expression for the cell containing the position ``x, y, z``."""
        indexes = (
            f"floor({axis} / {self._side}d * {2**level}d) AS {axis}" for axis in _AXES
        )
        return f"struct({', '.join(indexes)})"

    def members(self, level: int) -> DataFrame:
        """Return the sites with their ``cell`` at the given level."""
        return self._sites.selectExpr("*", f"{self.cell(level)} AS cell")

    def within_reach(self, left: str, right: str) -> str:
        """Return a SQL predicate testing that two position structs are at most the radius apart."""
        return self._is_short([f"{left}.{axis} - {right}.{axis}" for axis in _AXES])

    def adjacent_cells(self) -> DataFrame:
        """Pair each non-empty top-level cell with itself and all cells that may be in range.

        The join key is a region twice as wide as the search range, so each cell probes two regions
        per axis.
        """
        region_width = 2 * self._span
        offsets = ", ".join(
            f"array{offset}" for offset in product((0, 1), repeat=len(_AXES))
        )
        cell_region = ", ".join(
            f"floor(cell.{axis} / {region_width})" for axis in _AXES
        )
        probe_region = ", ".join(
            f"floor((a.cell.{axis} - {self._span}) / {region_width}) + step[{i}]"
            for i, axis in enumerate(_AXES)
        )
        cells_df = self._cells(0)
        region_cells_df = cells_df.selectExpr(
            f"array({cell_region}) AS region", "struct(*) AS b"
        )
        return (
            cells_df.selectExpr("struct(*) AS a", f"explode(array({offsets})) AS step")
            .selectExpr("a", f"array({probe_region}) AS region")
            .join(hint_shuffle_join(region_cells_df), "region")
            .select("a", "b")
        )

    def judged(self, pairs_df: DataFrame, level: int) -> DataFrame:
        """Prune out-of-range cell pairs and classify the rest in a ``verdict`` column."""
        min_deltas = [
            f"greatest(a.min_{v} - b.max_{v}, b.min_{v} - a.max_{v}, 0d)" for v in _AXES
        ]
        max_deltas = [
            f"greatest(a.max_{v} - b.min_{v}, b.max_{v} - a.min_{v})" for v in _AXES
        ]
        can_compare = (
            f"double(a.sites) * b.sites <= {self._block}"
            if level < _MAX_LEVEL
            else "true"
        )
        return pairs_df.filter(self._is_short(min_deltas)).selectExpr(
            "*",
            f"CASE WHEN {self._is_short(max_deltas)} THEN 'within' WHEN {can_compare} THEN 'compare'"
            " ELSE 'halve' END AS verdict",
        )

    def halved(self, pairs_df: DataFrame, level: int) -> DataFrame:
        """Subdivide each cell pair into all pairs of its non-empty octants."""
        cells_df = self._cells(level + 1)
        expanded_df = pairs_df.selectExpr("a.cell AS parent_a", "b.cell AS parent_b")
        for side in "ab":
            children_df = cells_df.selectExpr(
                f"parent AS parent_{side}", f"struct(*) AS {side}"
            )
            expanded_df = expanded_df.join(
                hint_shuffle_join(children_df), f"parent_{side}"
            )
        return expanded_df.select("a", "b")

    def close_sites(self, pairs_df: DataFrame, level: int) -> DataFrame:
        """Expand cell pairs marked ``compare`` into ``site_a``, ``site_b`` pairs within range."""
        blocks_df = pairs_df.filter("verdict = 'compare'")
        for side in "ab":
            sites_df = self.members(level).selectExpr(f"struct(*) AS site_{side}")
            blocks_df = blocks_df.join(
                hint_shuffle_join(sites_df), F.expr(f"{side}.cell = site_{side}.cell")
            )
        return blocks_df.filter(self.within_reach("site_a", "site_b"))

    def _cells(self, level: int) -> DataFrame:
        ancestors = aliased_columns(
            parent=self.cell(max(level - 1, 0)), top_cell=self.cell(0)
        )
        bbox = {
            f"{bound}_{axis}": f"{bound}({axis})"
            for bound in ("min", "max")
            for axis in _AXES
        }
        totals = {name: f"sum({name})" for name in self._totals}
        return (
            self.members(level)
            .groupBy("cell", *ancestors)
            .agg(
                *aliased_columns(
                    sites="count(*)", sample="min(struct(x, y, z))", **bbox, **totals
                )
            )
        )

    def _is_short(self, deltas: Sequence[str]) -> str:
        squared_distance = " + ".join(f"({delta}) * ({delta})" for delta in deltas)
        return f"{squared_distance} <= {self._chord**2}d"
