"""An exact range self-join in any metric space, using Voronoi partitioning.

Pivots partition a region into cells. Each point is a *native* of its nearest pivot's cell. It is
also replicated, as a *visitor*, to the cells where the triangle inequality cannot rule out a match.
Each cell is processed independently, comparing its natives with each other and with its visitors.
Between any two cells, natives are replicated in one direction only, so no pair is compared twice.

Natives within half the join radius of their pivot form the cell's *core*. By the triangle
inequality they all match each other, so they are counted instead of compared, and the cost of a
large cluster of near-duplicates is linear in its size.

Large cells are split recursively with new pivots for as long as that reduces the work. Points that
pivots cannot separate are compared in tiles of bounded size, each handled by a single task. The
approach follows Jacox and Samet, "Metric Space Similarity Joins" (2008), and Das Sarma, He and
Chaudhuri, "ClusterJoin" (2014).
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.workers import to_list_array, ship_package, sum_by
from fleetlake.operators.joins import join_aggregate
from fleetlake.sources.workspace import Workspace

# Row indices, column indices and similarities of matching pairs.
Links = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maximum distance from the pivot, in units of the join radius, of a core point and of its matches.
_CORE, _BESIDE_CORE = 0.499, 1.501


class PivotAssignment(NamedTuple):
    """Each point's nearest pivot (``home``) and two point-by-pivot matrices.

    ``ranges`` holds the distances in units of the join radius, and ``within`` indicates whether
    the pivot's cell may contain a match for the point.
    """

    home: np.ndarray
    ranges: np.ndarray
    within: np.ndarray


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings for the join. They do not affect the result.

    A region gets one pivot per ``cell_points`` natives, up to ``max_pivots``. A tile compares two
    chunks of about ``chunk_points`` points or ``chunk_bytes`` bytes, whichever is smaller.
    """

    cell_points: int
    max_pivots: int
    chunk_points: int
    chunk_bytes: int = 4 << 20


class MetricSpace(ABC):
    """A metric on binary-encoded points, with the join radius within which points match."""

    @abstractmethod
    def locate(self, points: pa.Array, pivots: pa.Array) -> PivotAssignment:
        """Assign each point to its nearest pivot and compute its distance to every pivot."""

    @abstractmethod
    def centre(self, points: pa.Array) -> bytes:
        """Return a central point for a cluster of nearby points."""

    @abstractmethod
    def links(self, left: pa.Array, right: pa.Array) -> Iterator[Links]:
        """Yield all left-right pairs within the join radius, in batches of bounded size."""


class RegionJoin:
    """Range self-join of ``points``.

    The input columns are ``region``, a unique ``node``, its number of ``copies`` and ``point``.
    Points in different initial regions are assumed not to match.
    """

    def __init__(
        self,
        points: DataFrame,
        space: MetricSpace,
        layout: PartitionLayout,
        workspace: Workspace,
    ):
        ship_package(points.sparkSession)
        self._space, self._layout = space, layout
        defaults = {"visitor": False, "core": False, "partners_before": float("inf")}
        members = points.withColumns(
            {name: F.lit(value) for name, value in defaults.items()}
        )
        self.levels = []
        while True:
            members = workspace.store(members.withColumn("bytes", F.length("point")))
            large_regions, metrics = workspace.store_measured(
                self._large_regions(members), to_cut=F.count_if(F.col("pivots") > 1)
            )
            with_sizes = members.join(large_regions, "region", "left").fillna(
                1, large_regions.columns[1:]
            )
            self.levels.append(with_sizes.filter(F.col("pivots") == 1))
            if not metrics["to_cut"]:
                break
            members = self._cut(with_sizes.filter(F.col("pivots") > 1))

    def pairs(self) -> DataFrame:
        """Return each matching pair once, as ``node``, ``other`` and ``similarity``."""
        members = reduce(DataFrame.unionByName, self.levels).withColumn(
            "core", F.lit(False)
        )
        return self._for_tiles(
            members, _tile_pairs, "node long, other long, similarity double"
        )

    def forest(self) -> DataFrame:
        """Summarize the matches as one row per ``node`` and tile or core that links it.

        A node's ``links`` sum to the total copies of its neighbours. The edges from ``node`` to
        ``anchor`` have the same connected components as the full set of pairs.
        """
        members = reduce(DataFrame.unionByName, self.levels)
        tile_edges = self._for_tiles(
            members, _tile_forest, "node long, anchor long, links long"
        )
        core_members = members.filter(F.col("core") & ~F.col("visitor"))
        core_stats = core_members.groupBy("region").agg(
            F.min("node").alias("anchor"), F.sum("copies").alias("all_copies")
        )
        other_copies = F.col("all_copies") - F.col("copies")
        core_edges = join_aggregate(core_members, core_stats, ["region"]).select(
            "node", "anchor", other_copies
        )
        return tile_edges.union(core_edges)

    def _large_regions(self, members: DataFrame) -> DataFrame:
        """Return the regions that need multiple ``pivots`` or multiple chunks."""
        layout = self._layout
        is_visitor = F.col("visitor")

        def count_chunks(condition: Column) -> Column:
            by_bytes = F.sum(F.when(condition, F.col("bytes"))) / layout.chunk_bytes
            return F.ceil(
                F.greatest(F.count_if(condition) / layout.chunk_points, by_bytes)
            )

        num_natives = F.count_if(~is_visitor)
        comparisons_per_native = num_natives / 2 + F.count_if(is_visitor)
        should_split = (
            comparisons_per_native <= F.min("partners_before") / 2
        ) & ~F.bool_or("core")
        num_pivots = F.least(
            F.ceil(num_natives / layout.cell_points), F.lit(layout.max_pivots)
        )
        regions = members.groupBy("region").agg(
            num_natives.alias("natives"),
            comparisons_per_native.alias("partners"),
            F.greatest(F.when(should_split, num_pivots), F.lit(1)).alias("pivots"),
            F.greatest(count_chunks(~is_visitor), F.lit(1)).alias("native_chunks"),
            F.greatest(count_chunks(is_visitor), F.lit(1)).alias("visitor_chunks"),
        )
        return regions.filter(
            F.greatest("pivots", "native_chunks", "visitor_chunks") > 1
        )

    def _cut(self, members: DataFrame) -> DataFrame:
        """Split each region into Voronoi cells, using randomly sampled natives as pivots."""
        space = self._space
        num_slices = F.col("native_chunks") + F.col("visitor_chunks")
        sample_key = F.pmod(F.xxhash64("node", "region"), F.col("natives"))
        pivots = (
            members.filter(~F.col("visitor") & (sample_key < 16 * F.col("pivots")))
            .groupBy("region", num_slices.alias("slices"), sample_key % F.col("pivots"))
            .agg(F.min(F.struct(sample_key, "node", "point")).alias("pivot"))
            .select(
                "region", _explode_range(F.col("slices")), "pivot.node", "pivot.point"
            )
            .toDF("for_region", "for_slice", "pivot", "pivot_point")
        )
        salted = members.select(
            "region",
            F.pmod(F.xxhash64("node"), num_slices).alias("slice"),
            *("node", "copies", "point", "visitor", "partners"),
        )
        assigned = (
            salted.groupBy("region", "slice")
            .cogroup(pivots.groupBy("for_region", "for_slice"))
            .applyInArrow(
                lambda rows, candidates: _place(space, rows, candidates),
                _ASSIGNED_SCHEMA,
            )
            .withColumn("cell", F.explode("cells"))
        )
        return assigned.select(
            F.concat_ws("/", "region", "cell").alias("region"),
            *("node", "copies", "point"),
            (F.col("visitor") | (F.col("cell") != F.col("home"))).alias("visitor"),
            (F.col("cell") % 2 == 1).alias("core"),
            F.col("partners").alias("partners_before"),
        )

    def _for_tiles(
        self,
        members: DataFrame,
        func: Callable[[MetricSpace, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each tile: a chunk of natives, flagged ``host``, and a second chunk.

        The second chunk is a later chunk of natives or a chunk of visitors. In the tile with the
        first visitor chunk, the host rows are also compared with each other. Natives of a core are
        compared only with its visitors.
        """
        space = self._space
        is_visitor = F.col("visitor")
        native_chunks = F.col("native_chunks")
        node_hash = F.xxhash64("node")
        chunk = F.when(
            is_visitor, native_chunks + F.pmod(node_hash, F.col("visitor_chunks"))
        )
        members = members.withColumn(
            "chunk", chunk.otherwise(F.pmod(node_hash, native_chunks))
        )
        first_chunk = F.when(F.col("core") & ~is_visitor, native_chunks).otherwise(0)
        last_chunk = (
            native_chunks + F.when(is_visitor, 0).otherwise(F.col("visitor_chunks")) - 1
        )
        other_chunk = F.explode(F.sequence(first_chunk, last_chunk))
        tiled = members.withColumn("met", other_chunk).filter(
            F.col("met") != F.col("chunk")
        )
        tiled = tiled.select(
            "region",
            F.least("chunk", "met").alias("low"),
            F.greatest("chunk", "met").alias("high"),
            (F.col("chunk") < F.col("met")).alias("host"),
            (~F.col("core") & (F.greatest("chunk", "met") == native_chunks)).alias(
                "hosts_meet"
            ),
            *("node", "copies", "point"),
        )
        tiles = tiled.groupBy("region", "low", "high")
        return tiles.applyInArrow(
            lambda tile: func(space, tile.sort_by("node")), schema
        )


_ASSIGNED_SCHEMA = (
    "region string, node long, copies long, point binary, visitor boolean, partners double,"
    " home long, cells array<long>"
)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _select_pivots(space: MetricSpace, candidates: pa.Array) -> pa.Array:
    """Build pivots from candidates, merging those with fully overlapping cells into one centre."""
    within = space.locate(candidates, candidates).within
    is_unassigned = np.ones(len(candidates), bool)
    pivots = []
    while is_unassigned.any():
        in_cluster = is_unassigned & within[is_unassigned.argmax()]
        in_cluster[is_unassigned.argmax()] = True
        pivots.append(space.centre(candidates.filter(in_cluster)))
        is_unassigned &= ~in_cluster
    return pa.array(pivots, pa.binary())


def _place(space: MetricSpace, members: pa.Table, candidates: pa.Table) -> pa.Table:
    """Add each member's ``home`` cell and the list of all ``cells`` it is assigned to.

    For pivot index p, the core is cell 2p + 1 and the remaining natives form cell 2p.
    """
    home = np.zeros(len(members), np.int64)
    cell_mask = np.ones((len(members), 1), bool)
    if len(members) and len(candidates):
        pivots = _select_pivots(
            space, candidates.sort_by("pivot")["pivot_point"].combine_chunks()
        )
        nearest, distances, within = space.locate(
            members["point"].combine_chunks(), pivots
        )
        pivot_ids = np.arange(len(pivots))
        home_pivot = nearest[:, None]
        is_visitor = members["visitor"].to_numpy()
        # Alternate the replication direction, so each cell receives from about half of the others.
        is_target = ((pivot_ids + home_pivot) % 2 == 1) == (pivot_ids > home_pivot)
        in_core = ~is_visitor & (distances[pivot_ids == home_pivot] <= _CORE)
        is_assigned = (pivot_ids == home_pivot) | within & (
            is_visitor[:, None] | is_target
        )
        non_core_mask = is_assigned & ~(in_core[:, None] & (pivot_ids == home_pivot))
        home = 2 * nearest + in_core
        cell_mask = np.dstack(
            [non_core_mask, is_assigned & (distances <= _BESIDE_CORE)]
        ).reshape(len(members), -1)
    cells = to_list_array(np.nonzero(cell_mask)[1].copy(), cell_mask.sum(axis=1))
    return (
        members.drop_columns("slice")
        .append_column("home", [home])
        .append_column("cells", cells)
    )


def _tile_links(space: MetricSpace, tile: pa.Table) -> Iterator[Links]:
    """Yield the matching pairs in a tile, as row indices with their similarities."""
    points = tile["point"].combine_chunks()
    is_host = tile["host"].to_numpy()
    left_rows, right_rows = map(
        np.flatnonzero, (is_host, ~is_host | tile["hosts_meet"].to_numpy())
    )
    if len(left_rows) and len(right_rows) and len(tile) > 1:
        for row, column, similarity in space.links(
            points.take(left_rows), points.take(right_rows)
        ):
            left, right = left_rows[row], right_rows[column]
            dedup_mask = (left < right) | ~is_host[right]
            yield left[dedup_mask], right[dedup_mask], similarity[dedup_mask]


def _tile_pairs(space: MetricSpace, tile: pa.Table) -> pa.Table:
    nodes = tile["node"].to_numpy()
    empty_indices = np.empty(0, np.int64)
    batches = [(empty_indices, empty_indices, np.empty(0)), *_tile_links(space, tile)]
    left, right, similarity = map(np.concatenate, zip(*batches))
    return pa.table(
        {"node": nodes[left], "other": nodes[right], "similarity": similarity}
    )


def _tile_forest(space: MetricSpace, tile: pa.Table) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, _ in _tile_links(space, tile):
        degrees += sum_by(left, copies[right], len(tile)) + sum_by(
            right, copies[left], len(tile)
        )
        _union_components(roots, left, right)
    return pa.table({"node": nodes, "anchor": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair in place (union-find). The root is the lowest row index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
