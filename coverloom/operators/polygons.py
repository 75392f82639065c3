"""Reproject and rasterize training polygons, and use them to label pixels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    md5,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from coverloom.functions.geometry import pointing_north, ring_edges
from coverloom.functions.projection import LONLAT, WEB_MERCATOR, project_points
from coverloom.operators.joins import LookupTable, salted_join
from coverloom.runtime import checkpoint, repartition_fixed
from coverloom.vocabulary import METRE_GRID, TILE_KEY, Grid

CELL_KEY = ("cx", "cy")
# Default CRSs accepted for label files. Jobs can override them.
LABEL_EPSG_CODES = (LONLAT, WEB_MERCATOR, METRE_GRID.epsg)
# Tile sizes (2**bits cells per side) for prefiltering pixels. The smallest whose labelled tiles can be broadcast is used.
LABELLED_TILE_BITS = (4, 7, 10, 14)


def reproject_polygons(
    polygons: DataFrame,
    target_epsg: int = METRE_GRID.epsg,
    source_codes: Sequence[int] = LABEL_EPSG_CODES,
) -> DataFrame:
    """Reproject ``rings`` to the target CRS, dropping rows whose ``epsg`` is not in ``source_codes``."""

    def reproject_from(source_epsg: int) -> Column:
        projected = transform(
            "rings", lambda ring: project_points(ring, source_epsg, target_epsg)
        )
        return when(col("epsg") == source_epsg, projected)

    supported = polygons.filter(col("epsg").isin(*source_codes))
    return supported.withColumn("rings", coalesce(*map(reproject_from, source_codes)))


def _cell_range(first: Column, last: Column, centre_inside: bool) -> Column:
    bounds = (first.cast("int").alias("first"), last.cast("int").alias("last"))
    return struct(*bounds, lit(centre_inside).alias("centre_inside"))


def _cells_touching(low: Column, high: Column, grid: Grid) -> Column:
    """Return the range of cells along an axis that intersect a closed interval."""
    return _cell_range(
        ceil(grid.in_cells(low)) - 1, floor(grid.in_cells(high)), centre_inside=False
    )


def _cells_centred_in(low: Column, high: Column, grid: Grid) -> Column:
    """Return the range of cells along an axis whose centres lie in a closed interval."""
    return _cell_range(
        ceil(grid.in_cells(low) - 0.5),
        floor(grid.in_cells(high) - 0.5),
        centre_inside=True,
    )


def _split_edges_by_scanline(
    polygons: DataFrame, keys: Sequence[str], grid: Grid
) -> DataFrame:
    """Orient each edge northwards and emit one segment per scanline (row of cells) it touches.

    ``enters`` and ``leaves`` are the x coordinates where the edge enters and exits the scanline. ``crossing`` is
    its x coordinate nearest the centre line, and ``crosses`` indicates whether it crosses that line.
    """
    x1, y1, x2, y2 = map(col, ("x1", "y1", "x2", "y2"))

    def interpolate_x(y: Column) -> Column:
        # Dividing last keeps results on cell borders exact.
        return (
            when(y <= y1, x1)
            .when(y >= y2, x2)
            .otherwise(x1 + (y - y1) * (x2 - x1) / (y2 - y1))
        )

    rings = polygons.select(*keys, explode("rings").alias("ring"))
    edges = rings.select(
        *keys, inline(transform(ring_edges(col("ring")), pointing_north))
    )
    scanlines = _cells_touching(y1, y2, grid)
    segments = edges.withColumn(
        grid.y, explode(sequence(scanlines["first"], scanlines["last"]))
    )
    south = grid.border(col(grid.y))
    centre = grid.centre(col(grid.y))
    north = grid.border(col(grid.y) + 1.0)
    return repartition_fixed(segments, *keys, grid.y).withColumns(
        {
            "enters": interpolate_x(south),
            "leaves": when(north >= y2, x2).otherwise(interpolate_x(north)),
            "crossing": interpolate_x(centre),
            "crosses": (y1 <= centre) & (centre < y2),
            "ends_on_centre_line": y2 == centre,
        }
    )


def rasterize_polygons(
    polygons: DataFrame, keys: Sequence[str], grid: Grid = METRE_GRID
) -> DataFrame:
    """Return the cells each polygon intersects, flagging those whose centre it covers (``centre_inside``).

    Uses a scanline fill. Each edge is split into one segment per scanline. The segments give the boundary cells,
    and their centre-line crossings, paired from west to east, give the interior cells.
    Data is shuffled once, by polygon and scanline, so even a huge polygon is distributed across many tasks.
    """
    scanline_window = Window.partitionBy(*keys, grid.y, "crosses").orderBy("crossing")
    paired = _split_edges_by_scanline(polygons, keys, grid).withColumns(
        {
            "opens": row_number().over(scanline_window) % 2 == 1,
            "next_crossing": lead("crossing").over(scanline_window),
        }
    )
    boundary = _cells_touching(
        least("enters", "leaves"), greatest("enters", "leaves"), grid
    )
    interior = _cells_centred_in(col("crossing"), col("next_crossing"), grid)
    # Centres on a horizontal edge, or on the upper endpoint of any edge, lie on the boundary without a crossing.
    centred_on_edge = _cells_centred_in(
        least("crossing", "x2"), greatest("crossing", "x2"), grid
    )
    ranges = array(
        boundary,
        when(col("crosses") & col("opens"), interior),
        when(col("ends_on_centre_line"), centred_on_edge),
    )
    return (
        paired.select(*keys, grid.y, explode(ranges).alias("range"))
        .filter("range.first <= range.last")
        .withColumn(grid.x, explode(sequence("range.first", "range.last")))
        .groupBy(*keys, grid.x, grid.y)
        .agg(F.max("range.centre_inside").alias("centre_inside"))
    )


def _join_labelled_cells(pixels: DataFrame, cells: DataFrame) -> DataFrame:
    """Join pixels to labelled cells. If the cells cannot be broadcast, prefilter pixels by tile before the shuffle."""
    cell_lookup = LookupTable.counted(cells)
    for bits in () if cell_lookup.broadcast else LABELLED_TILE_BITS:
        tile_cols = {
            name: shiftright(axis, bits) for name, axis in zip(TILE_KEY, CELL_KEY)
        }
        tile_lookup = LookupTable.counted(
            cell_lookup.table.withColumns(tile_cols).select(*TILE_KEY).distinct()
        )
        if tile_lookup.broadcast:
            return cell_lookup.join(
                tile_lookup.join(pixels.withColumns(tile_cols), TILE_KEY, "semi").drop(
                    *TILE_KEY
                ),
                CELL_KEY,
            )
    return cell_lookup.join(pixels, CELL_KEY)


def label_pixels(
    pixels: DataFrame, polygons: DataFrame, keys: Sequence[str] = ("polygon_id",)
) -> DataFrame:
    """Return one row per pixel and distinct non-null ``label`` among the polygons that intersect its cell."""
    cells = rasterize_polygons(polygons.filter("label IS NOT NULL"), [*keys, "label"])
    return _join_labelled_cells(pixels, cells.select(*CELL_KEY, "label").distinct())


def join_pixels_to_polygons(pixels: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return one row per pixel and polygon that intersects its cell, with the ``polygon_id`` and ``label``."""
    cells = rasterize_polygons(polygons, ["polygon_id", "label"]).drop("centre_inside")
    return _join_labelled_cells(pixels, cells)


def find_conflicting_polygons(polygons: DataFrame) -> DataFrame:
    """Return pairs of differently labelled polygons that intersect the same cell, with their shared cell count.

    Only pairs that appear in the result are generated. Polygons are deduplicated by label and geometry into shapes.
    Each shape is joined first to the other *labels* on a conflicting cell, and only then to the shapes with those
    labels. Every join is salted by shape or polygon to avoid skew from hot cells or heavily duplicated geometries.
    """
    shape_hash = unhex(md5(to_json(struct("label", "rings"))))
    hashed_polygons = polygons.filter("label IS NOT NULL").withColumn(
        "shape", shape_hash
    )
    cells = checkpoint(
        rasterize_polygons(
            hashed_polygons.dropDuplicates(["shape"]), ["shape", "label"]
        ).drop("centre_inside")
    )
    cell_stats = cells.groupBy(*CELL_KEY).agg(
        count("*").alias("n_rows"), expr("min(label) < max(label) AS is_contested")
    )
    conflict_cells = salted_join(
        cells,
        checkpoint(cell_stats.filter("is_contested")),
        list(CELL_KEY),
        ["shape"],
        "semi",
    )
    conflict_cells = checkpoint(repartition_fixed(conflict_cells, "shape", *CELL_KEY))

    shape_lookup = LookupTable.counted(
        conflict_cells.selectExpr(
            *CELL_KEY, "label AS rival_label", "shape AS rival_shape"
        )
    )
    label_lookup = LookupTable(
        shape_lookup.table.drop("rival_shape").distinct(), shape_lookup.broadcast
    )
    label_conflicts = label_lookup.join(
        conflict_cells, CELL_KEY, spread_by=["shape"]
    ).filter("label < rival_label")
    shape_conflicts = shape_lookup.join(
        label_conflicts, [*CELL_KEY, "rival_label"], spread_by=["shape"]
    )
    pairs = shape_conflicts.groupBy("shape", "rival_shape").agg(
        count("*").alias("n_cells")
    )
    for key, alias in (("shape", "one"), ("rival_shape", "other")):
        shape_polygons = repartition_fixed(hashed_polygons, "polygon_id").selectExpr(
            f"shape AS {key}", f"struct(polygon_id, label) AS {alias}"
        )
        pairs = LookupTable.counted(pairs).join(
            shape_polygons, [key], spread_by=[alias]
        )
    return pairs.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b", "n_cells"
    ).selectExpr(
        "a.polygon_id AS polygon_a",
        "b.polygon_id AS polygon_b",
        "a.label AS label_a",
        "b.label AS label_b",
        "n_cells",
    )
