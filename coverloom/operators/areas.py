"""Spatial joins of pixels and scene footprints with study areas.

An area can be hundreds of kilometres wide, so it is split into map tiles rather than exploded into cells.
Tiles that do not touch the boundary need no point-in-polygon test; boundary tiles keep only the edges needed
to test their points. Rows are matched to tiles with an equi-join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from coverloom.functions.geometry import (
    BoundingBox,
    covers,
    edges_intersect,
    line_intersects_square,
    lonlat_ring,
    ring_edges,
)
from coverloom.operators.joins import LookupTable
from coverloom.vocabulary import DEGREE_GRID, TILE_KEY

# Tiles per degree. Powers of two avoid rounding errors when computing a coordinate's tile.
PIXEL_TILES = 32
FOOTPRINT_TILES = 16
# Tiles are enlarged by this factor for the boundary test, so rounding errors can only add edges.
TILE_SLACK = 1.01
# Maximum number of bounding boxes in a scan filter. Above this limit, neighbouring areas share a box.
# Each box adds about 290 bytes to the scan's generated method, and the JVM won't JIT-compile methods over 8,000 bytes.
MAX_BOXES = 16


def _explode_tile_range(low: Column, high: Column, tiles_per_degree: int) -> Column:
    return explode(
        sequence(floor(low * tiles_per_degree), floor(high * tiles_per_degree))
    )


def _edges_by_tile(areas: DataFrame, tiles_per_degree: int) -> DataFrame:
    """For each tile in an area's extent, collect the ``edges`` in its row that are not entirely west of it."""
    extent = BoundingBox.around_edge(col("edge"))
    tile_rows = (
        areas.select("area_id", explode(ring_edges(lonlat_ring("ring"))).alias("edge"))
        .withColumn(
            "tile_y", _explode_tile_range(extent.south, extent.north, tiles_per_degree)
        )
        .groupBy("area_id", "tile_y")
        .agg(
            collect_list("edge").alias("edges"),
            F.min(extent.west).alias("west"),
            F.max(extent.east).alias("east"),
        )
    )
    tiles = tile_rows.withColumn(
        "tile_x", _explode_tile_range(col("west"), col("east"), tiles_per_degree)
    )
    tile_edges = F.filter(
        "edges",
        lambda edge: greatest(edge.x1, edge.x2) * tiles_per_degree >= col("tile_x"),
    )
    return tiles.select("area_id", *TILE_KEY, tile_edges.alias("edges"))


def _area_tiles(areas: DataFrame, tiles_per_degree: int) -> LookupTable:
    """Build a lookup with one row per area and candidate tile; ``edges`` is null for tiles fully inside the area."""
    edges = col("edges")
    lon, lat = ((col(axis) + 0.5) / tiles_per_degree for axis in TILE_KEY)

    def intersects_tile(edge: Column) -> Column:
        in_x_range = least(edge.x1, edge.x2) * tiles_per_degree <= col("tile_x") + 1
        return in_x_range & line_intersects_square(
            edge, lon, lat, TILE_SLACK / tiles_per_degree
        )

    on_boundary = exists(edges, intersects_tile)
    candidates = _edges_by_tile(areas, tiles_per_degree).filter(
        on_boundary | covers(edges, lon, lat)
    )
    tiles = candidates.withColumn("edges", when(on_boundary, edges))
    return LookupTable.counted(tiles, weight="1 + coalesce(array_size(edges), 0)")


def _area_covers(lon: Column, lat: Column) -> Column:
    """Test whether the area in an ``_area_tiles`` row covers a point. The point must lie in that row's tile."""
    return col("edges").isNull() | covers(col("edges"), lon, lat)


class AreaMask:
    """Tile index of the study areas, used to clip rows on the degree grid."""

    def __init__(self, areas: DataFrame):
        self._tiles = _area_tiles(areas, PIXEL_TILES)

    def _join(self, cells: DataFrame, how: str, spread_by: Sequence[str]) -> DataFrame:
        tile_cols = {
            name: floor(centre * PIXEL_TILES)
            for name, centre in zip(TILE_KEY, DEGREE_GRID.centre_point())
        }
        return self._tiles.join(cells.withColumns(tile_cols), TILE_KEY, how, spread_by)

    def prefilter(self, cells: DataFrame) -> DataFrame:
        """Drop rows outside all area tiles if a broadcast join can do so without a shuffle. ``clip`` must follow."""
        return (
            self._join(cells, "semi", ()).drop(*TILE_KEY)
            if self._tiles.broadcast
            else cells
        )

    def clip(
        self, cells: DataFrame, spread_by: Sequence[str] = ("gx", "gy")
    ) -> DataFrame:
        """Return each row once per ``area_id`` whose polygon covers the cell centre, boundary included."""
        candidates = self._join(cells, "inner", spread_by)
        return candidates.filter(_area_covers(*DEGREE_GRID.centre_point())).selectExpr(
            "area_id", *cells.columns
        )


class AreaBounds:
    """Bounding boxes of the study areas, in cells. Unlike a join, they allow predicate pushdown and data skipping."""

    def __init__(self, areas: DataFrame):
        boxes = areas.select(*BoundingBox.around_points(lonlat_ring("ring"))).toDF(
            *BoundingBox._fields
        )
        box_rows = boxes.take(MAX_BOXES + 1)
        if len(box_rows) > MAX_BOXES:
            grouped = boxes.repartitionByRange(
                MAX_BOXES, floor("west"), "south"
            ).groupBy(spark_partition_id())
            box_rows = grouped.agg(
                F.min("west"), F.min("south"), F.max("east"), F.max("north")
            ).collect()
        margins = BoundingBox(west=-1, south=-1, east=1, north=1)
        self._boxes = [
            BoundingBox(
                *[
                    math.floor(bound / DEGREE_GRID.res) + margin
                    for bound, margin in zip(box[-4:], margins)
                ]
            )
            for box in box_rows
        ]

    def narrow(self, cells: DataFrame) -> DataFrame:
        """Filter to rows whose cell lies in any bounding box."""
        filters = [
            f"gx >= {b.west} AND gx <= {b.east} AND gy >= {b.south} AND gy <= {b.north}"
            for b in self._boxes
        ]
        return cells.filter(" OR ".join(filters) or "false")

    def scenes_in_reach(self, scenes: DataFrame) -> DataFrame:
        """Filter to scenes whose footprint bounds overlap any area bounding box."""
        boxes = array(
            *[lit([bound * DEGREE_GRID.res for bound in box]) for box in self._boxes]
        )
        extent = array(*BoundingBox.around_points(lonlat_ring("footprint")))

        def to_box(bounds: Column) -> BoundingBox:
            return BoundingBox(*[bounds[index] for index in range(4)])

        def overlaps_any_box(scene_bounds: Column) -> Column:
            return exists(
                boxes.cast("array<array<double>>"),
                lambda box: to_box(box).overlaps(to_box(scene_bounds)),
            )

        return scenes.filter(exists(array(extent), overlaps_any_box))


def footprint_tiles(scenes: DataFrame) -> DataFrame:
    """Add each scene's footprint bounds and explode to one row per tile that they overlap."""
    scenes = scenes.withColumns(
        BoundingBox.around_points(lonlat_ring("footprint"))._asdict()
    )
    for tile_col, low, high in (
        ("tile_x", "west", "east"),
        ("tile_y", "south", "north"),
    ):
        scenes = scenes.withColumn(
            tile_col, _explode_tile_range(col(low), col(high), FOOTPRINT_TILES)
        )
    return scenes


def join_intersecting_areas(
    scenes: DataFrame, areas: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``area_id`` and the scene's ``columns`` for every intersecting pair of area and footprint.

    Two polygons intersect if their boundaries do, or if one contains a vertex of the other.
    """
    footprints = scenes.select(
        *columns, "footprint", ring_edges(lonlat_ring("footprint")).alias("outline")
    )
    candidates = _area_tiles(areas, FOOTPRINT_TILES).join(
        footprint_tiles(footprints), TILE_KEY, spread_by=["scene_id"]
    )
    outline = col("outline")
    bounds = BoundingBox(*map(col, BoundingBox._fields))

    def intersects_footprint(edge: Column) -> Column:
        intersects_outline = exists(
            outline, lambda footprint_edge: edges_intersect(edge, footprint_edge)
        )
        return BoundingBox.around_edge(edge).overlaps(bounds) & (
            intersects_outline | covers(outline, edge.x1, edge.y1)
        )

    lon, lat = outline[0].x1, outline[0].y1
    in_tile = (floor(lon * FOOTPRINT_TILES) == col("tile_x")) & (
        floor(lat * FOOTPRINT_TILES) == col("tile_y")
    )
    intersects = (in_tile & _area_covers(lon, lat)) | exists(
        "edges", intersects_footprint
    )
    return candidates.filter(intersects).select("area_id", *columns).distinct()
