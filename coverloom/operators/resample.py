"""Raster resampling and reprojection.

The source is shuffled once, as packed runs, into square *windows*: a tile with all bands plus a halo of cells from
adjacent tiles. Each window then generates the target cells whose centres lie in its tile and looks up neighbouring
source cells by array index. This avoids a join and keeps task size bounded regardless of file size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from coverloom.functions.geometry import BoundingBox, make_point
from coverloom.functions.interpolation import METHODS, own_value
from coverloom.functions.projection import (
    LONLAT,
    METRES_PER_DEGREE,
    project_points,
    with_projected,
)
from coverloom.operators.bands import append_bands, band_pivot_columns, band_number
from coverloom.operators.blocks import (
    explode_block_rows,
    runs_to_dense_array,
    get_valid_blocks,
)
from coverloom.runtime import get_shuffle_partitions
from coverloom.vocabulary import BANDS, Grid

TILE_SIDE = 64
# Halo width in cells, equal to the radius of the widest kernel (cubic convolution).
RIM = 2
WINDOW_SIDE = TILE_SIDE + 2 * RIM

# A tile projected to another CRS has curved edges, so its bounding box is padded by this fraction.
CURVATURE_MARGIN = 0.02
# Approximate number of target cells per task. Aggregating bands holds all of a task's cells in memory.
TARGET_CELLS_PER_TASK = 200_000
# Cost multiplier for input with one row per pixel instead of packed runs, since the task must also sort those rows.
PIXEL_WEIGHT = 6
# Upper limit on the task count, since headers may declare far more cells than the data contains.
MAX_TASKS = 100_000

Length = Column | float


def _window_origin() -> tuple[Column, Column]:
    """Return the source column and row of a window's top-left cell."""
    return col("tile_col") * TILE_SIDE - RIM, col("tile_row") * TILE_SIDE - RIM


def _explode_window_indices(first: Column, last: Column) -> Column:
    return explode(
        sequence(floor((first - RIM) / TILE_SIDE), floor((last + RIM) / TILE_SIDE))
    )


def num_partitions_for_cells(spark: SparkSession, n_cells: float) -> int:
    """Return the partition count needed to aggregate ``n_cells`` target cells with bounded memory per task."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(
        min_partitions, min(math.ceil(n_cells / TARGET_CELLS_PER_TASK), MAX_TASKS)
    )


def num_partitions_for_reprojection(
    rasters: DataFrame, source_epsg: int, grid: Grid, weight: int = 1
) -> int:
    """Estimate the partition count for reprojecting to ``grid`` from raster ``width``, ``height`` and ``res``."""
    source_unit, target_unit = (
        METRES_PER_DEGREE if epsg == LONLAT else 1 for epsg in (source_epsg, grid.epsg)
    )
    scale_factor = greatest(
        col("res") * (source_unit / (grid.res * target_unit)), lit(1.0)
    )
    n_cells = (
        rasters.agg(
            F.sum(scale_factor * scale_factor * col("width") * col("height"))
        ).first()[0]
        or 0
    )
    return num_partitions_for_cells(rasters.sparkSession, weight * n_cells)


def _group_runs_by_window(
    runs: DataFrame,
    keys: Sequence[str],
    extra_cols: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Assign each ``run`` of cells, starting at ``px_row`` and ``px_col``, to the windows it overlaps.

    Returns one row per window with its ``runs`` and the bounds, in cells, of the populated part of its tile.
    Without ``n_tasks``, adaptive query execution sizes partitions by the packed runs, not by the exploded cells.
    """
    row, column, start, stop = map(col, ("px_row", "px_col", "start", "stop"))
    run_end, (left, top) = column + F.size("run"), _window_origin()
    entry = struct(
        "band",
        *extra_cols,
        ((row - top) * WINDOW_SIDE + start - left).cast("int").alias("slot"),
        F.slice(
            "run", (start - column + 1).cast("int"), (stop - start).cast("int")
        ).alias("run"),
    )
    entries = (
        runs.withColumn("tile_row", _explode_window_indices(row, row))
        .withColumn("tile_col", _explode_window_indices(column, run_end - 1))
        .withColumns(
            {
                "start": greatest(column, left),
                "stop": least(run_end, left + WINDOW_SIDE),
            }
        )
        .withColumn("entry", entry)
    )
    if n_tasks:
        entries = entries.repartition(n_tasks, *keys, "tile_row", "tile_col")
    windows = entries.groupBy(*keys, "tile_row", "tile_col").agg(
        # Deduplicate runs so that repeated blocks cannot grow a window without bound.
        collect_set("entry").alias("runs"),
        greatest(F.min(row), top + RIM).alias("top"),
        least(F.max(row) + 1, top + (RIM + TILE_SIDE)).alias("bottom"),
        greatest(F.min(start), left + RIM).alias("west"),
        least(F.max(stop), left + (RIM + TILE_SIDE)).alias("east"),
    )
    return windows.filter("top < bottom AND west < east")


def build_block_windows(
    blocks: DataFrame,
    rasters: DataFrame,
    keys: Sequence[str],
    bands: Column | None = None,
) -> DataFrame:
    """Build windows from raster blocks. ``keys`` contains ``raster_id`` and any header columns to retain.

    ``bands`` is an array of band numbers to build planes for (default: all). Band 0 produces an empty plane.
    """
    windows = _group_runs_by_window(
        explode_block_rows(get_valid_blocks(blocks, rasters)), [*keys, "n_bands"]
    )
    return _with_planes(
        windows, sequence(lit(1), "n_bands") if bands is None else bands
    )


def _with_planes(windows: DataFrame, bands: Column) -> DataFrame:
    def get_band_runs(band: Column) -> Column:
        return sort_array(F.filter("runs", lambda entry: entry.band == band))

    planes = transform(
        transform(bands, get_band_runs),
        lambda band_runs: runs_to_dense_array(band_runs),
    )
    return windows.withColumn("planes", planes).drop("runs")


def build_mosaic_windows(
    runs: DataFrame, keys: Sequence[str], n_bands: int, n_tasks: int | None = None
) -> DataFrame:
    """Build windows from overlapping raster pieces. Each cell takes the non-null value with the lowest ``turn``."""

    def build_plane(band: Column) -> Column:
        def get_piece_runs(priority: Column) -> Column:
            return sort_array(
                F.filter(
                    "runs",
                    lambda entry: (entry.band == band) & (entry.turn == priority),
                )
            )

        pieces = transform(
            transform("turns", get_piece_runs),
            lambda piece_runs: runs_to_dense_array(piece_runs),
        )
        return aggregate(pieces, lit(None).cast("array<float>"), _coalesce_planes)

    windows = _group_runs_by_window(runs, keys, ["turn"], n_tasks)
    windows = windows.withColumn("turns", sort_array(array_distinct("runs.turn")))
    planes = transform(sequence(lit(1), lit(n_bands)), build_plane)
    return windows.withColumn("planes", planes).drop("runs", "turns")


def _coalesce_planes(plane: Column, piece: Column) -> Column:
    return coalesce(
        zip_with(plane, piece, lambda value, fallback: coalesce(value, fallback)), piece
    )


def build_pixel_windows(
    pixels: DataFrame,
    keys: Sequence[str],
    bands: Sequence[str] = BANDS,
    n_tasks: int | None = None,
) -> DataFrame:
    """Build windows from images with one row per ``px_row`` and ``px_col``. ``keys`` identifies each image."""
    position_cols = [col(axis).cast("long") for axis in ("px_row", "px_col")]
    runs = pixels.select(
        *keys, lit(1).alias("band"), *position_cols, array(struct(*bands)).alias("run")
    )
    return (
        _group_runs_by_window(runs, keys, n_tasks=n_tasks)
        .withColumn("runs", sort_array("runs"))
        .withColumn("spectra", runs_to_dense_array(col("runs")))
        .withColumn("planes", array(*[f"spectra.{band}" for band in bands]))
        .drop("runs", "spectra")
    )


def _interpolate(
    points: DataFrame, source_x: Column, source_y: Column, method: str
) -> DataFrame:
    """Interpolate the points inside their window's tile, with one row per ``band`` whose source cell is valid.

    ``source_x`` and ``source_y`` are source pixel coordinates. The result has the interpolated ``cell_value``
    and the containing cell's ``own_value``. Point generation and interpolation run in a single whole-stage
    codegen stage, in which rows reference their window instead of copying it.
    """
    if method not in METHODS:
        raise ValueError(
            f"Unknown resampling method {method!r}; use one of {', '.join(METHODS)}"
        )
    kernel, (left, top) = METHODS[method](WINDOW_SIDE), _window_origin()
    in_tile = (least("u", "v") >= RIM) & (greatest("u", "v") < RIM + TILE_SIDE)
    return (
        points.withColumns({"u": source_x - left, "v": source_y - top})
        .withColumns(kernel.per_point)
        .select(
            "*", posexplode(when(in_tile, col("planes"))).alias("band_index", "plane")
        )
        # A plain null check would make Catalyst infer a filter that repeats the entire coordinate calculation.
        .filter(~isnan(coalesce(own_value(), lit(math.nan))))
        .withColumns(
            {
                "band": col("band_index") + 1,
                "own_value": own_value(),
                "cell_value": kernel.value,
            }
        )
        .drop("planes", "plane", "band_index", "u", "v", *kernel.per_point)
    )


def _explode_cell_indices(low: Column, high: Column) -> Column:
    """Generate the indices of the cells that overlap an interval given in cell units."""
    return explode(sequence(floor(low).cast("int"), floor(high).cast("int")))


def regrid(
    windows: DataFrame,
    target_res: tuple[Length, Length],
    method: str,
    shift: tuple[Length, Length] = (0.0, 0.0),
) -> DataFrame:
    """Resample windows with cell size ``res`` to an axis-aligned grid indexed by ``px_row`` and ``px_col``.

    ``target_res`` is the target cell width and height. ``shift`` is the (right, down) offset of the target origin
    from the source origin.
    """
    res, source_coords = col("res"), {}
    for index_col, bounds, size, offset in (
        ("px_row", ("top", "bottom"), target_res[1], shift[1]),
        ("px_col", ("west", "east"), target_res[0], shift[0]),
    ):
        windows = windows.withColumn(
            index_col,
            _explode_cell_indices(
                *[(col(bound) * res - offset) / size for bound in bounds]
            ),
        )
        source_coords[index_col] = ((col(index_col) + 0.5) * size + offset) / res
    return _interpolate(
        windows, source_coords["px_col"], source_coords["px_row"], method
    )


def reproject(
    windows: DataFrame, source_epsg: int, grid: Grid, method: str = "bilinear"
) -> DataFrame:
    """Resample windows with origin (``x0``, ``y0``) and cell size ``res`` to a grid in any CRS."""
    x0, y0, res = map(col, ("x0", "y0", "res"))
    corners = [
        make_point(x0 + col(column) * res, y0 - col(row) * res)
        for column in ("west", "east")
        for row in ("top", "bottom")
    ]
    cells = windows.withColumn(
        "corners", project_points(array(*corners), source_epsg, grid.epsg)
    )
    extent = BoundingBox(*map(grid.in_cells, BoundingBox.around_points(col("corners"))))
    for index_col, low, high in (
        (grid.y, extent.south, extent.north),
        (grid.x, extent.west, extent.east),
    ):
        margin = CURVATURE_MARGIN * (high - low)
        cells = cells.withColumn(
            index_col, _explode_cell_indices(low - margin, high + margin)
        )

    centre_cols = ("centre_x", "centre_y")
    points = cells.drop("corners").withColumns(
        dict(zip(centre_cols, grid.centre_point()))
    )
    points = with_projected(
        points, centre_cols, grid.epsg, source_epsg, into=centre_cols
    )
    return _interpolate(
        points, (col("centre_x") - x0) / res, (y0 - col("centre_y")) / res, method
    )


def group_by_target_cell(
    samples: DataFrame, windows: DataFrame, cell_keys: Sequence[str]
) -> GroupedData:
    """Group band samples by target cell. A cell's bands all come from one window, so this adds no shuffle.

    Each task holds all its groups in memory, so partition the windows using ``num_partitions_for_reprojection``.
    """
    window_keys = windows.columns[: windows.columns.index("tile_col") + 1]
    return samples.groupBy(*window_keys, *cell_keys)


def _cell_size(target_res: float | tuple[float, float]) -> tuple[float, float]:
    width, height = (
        target_res if isinstance(target_res, Sequence) else (target_res, target_res)
    )
    if min(width, height) <= 0:
        raise ValueError("The target resolution must be positive.")
    return width, height


def resample_files(
    blocks: DataFrame,
    rasters: DataFrame,
    target_res: float | tuple[float, float],
    method: str,
) -> DataFrame:
    """Resample each file to a cell size or (width, height) pair, preserving its CRS and top-left origin."""
    samples = regrid(
        build_block_windows(blocks, rasters, ["raster_id", "res"]),
        _cell_size(target_res),
        method,
    )
    return samples.select("raster_id", "band", "px_row", "px_col", "cell_value")


def build_resampled_headers(
    rasters: DataFrame, target_res: float | tuple[float, float]
) -> DataFrame:
    """Build headers for the ``resample_files`` output. Each grid includes the cells centred within the file extent."""
    res_x, res_y = _cell_size(target_res)
    return rasters.selectExpr(
        "* EXCEPT (res, width, height, block_size, nodata)",
        f"{res_x}D AS res_x",
        f"{res_y}D AS res_y",
        f"ceil(width * res / {res_x}D - 0.5D) AS width",
        f"ceil(height * res / {res_y}D - 0.5D) AS height",
    )


def _reproject_and_group(
    pixels: DataFrame,
    image: Sequence[str],
    bands: Sequence[str],
    source: Grid,
    target: Grid,
    method: str,
) -> GroupedData:
    # Treat the grid as a raster anchored at (0, 0). Grid rows increase northwards, so flip the row index.
    header_cols = {"x0": lit(0.0), "y0": lit(0.0), "res": lit(source.res)}
    position_cols = {"px_row": -1 - col(source.y), "px_col": col(source.x)}
    raster_pixels = pixels.withColumns({**header_cols, **position_cols})
    sizes = raster_pixels.selectExpr("res", "1 AS width", "1 AS height")
    n_tasks = num_partitions_for_reprojection(sizes, source.epsg, target, PIXEL_WEIGHT)
    # Keep the header out of the keys: Catalyst drops constant keys from groupings but not from a repartition,
    # which would make every later grouping shuffle again.
    windows = build_pixel_windows(raster_pixels, image, bands, n_tasks).withColumns(
        header_cols
    )
    return group_by_target_cell(
        reproject(windows, source.epsg, target, method), windows, [target.x, target.y]
    )


def reproject_images(
    pixels: DataFrame,
    image: Sequence[str],
    source: Grid,
    target: Grid,
    method: str = "bilinear",
) -> DataFrame:
    """Reproject each image independently to the target grid, omitting cells with no values."""
    pivoted = _reproject_and_group(pixels, image, BANDS, source, target, method).agg(
        *band_pivot_columns()
    )
    return pivoted.select(*image, target.x, target.y, *BANDS)


def reproject_named_bands(
    blocks: DataFrame,
    rasters: DataFrame,
    source_epsg: int,
    grid: Grid,
    extra_cols: Sequence[str],
) -> DataFrame:
    """Reproject the files in ``source_epsg`` to ``grid``, matching the twelve bands by name.

    Returns one row per file and target cell with at least one value.
    """
    source_rasters = rasters.filter(col("epsg") == source_epsg)
    # Renumber bands before exploding the blocks to avoid copying the band name list to every run and cell.
    name_expr = "get(band_names, band - 1)"
    named_blocks = get_valid_blocks(blocks, source_rasters).filter(
        f"array_position(band_names, {name_expr}) = band"
    )
    runs = explode_block_rows(
        named_blocks.withColumn("band", band_number(name_expr)).filter("band > 0")
    )
    keys = ["raster_id", *extra_cols, "x0", "y0", "res"]
    n_tasks = num_partitions_for_reprojection(source_rasters, source_epsg, grid)
    windows = _with_planes(
        _group_runs_by_window(runs, keys, n_tasks=n_tasks),
        sequence(lit(1), lit(len(BANDS))),
    )
    samples = reproject(windows, source_epsg, grid)
    pivoted = group_by_target_cell(samples, windows, [grid.x, grid.y]).agg(
        *band_pivot_columns()
    )
    return pivoted.select("raster_id", *extra_cols, grid.x, grid.y, *BANDS)


def append_resampled_bands(
    pixels: DataFrame,
    image: Sequence[str],
    source: Grid,
    target: Grid,
    bands: Sequence[str],
    method: str = "bilinear",
    replace: bool = False,
) -> DataFrame:
    """Reproject all bands using nearest neighbour, then append ``bands`` resampled with ``method``."""
    # Add a constant band to retain cells where every real band is null.
    cells = pixels.withColumn("has_row", lit(1.0))
    grouped = _reproject_and_group(
        cells, image, [*BANDS, "has_row"], source, target, method
    )
    pivoted = grouped.agg(
        *band_pivot_columns("own_value"), *band_pivot_columns(suffix="_resampled")
    )
    resampled_cols = {band: col(f"{band}_resampled") for band in bands}
    reprojected = pivoted.select(
        *image, target.x, target.y, *BANDS, *resampled_cols.values()
    )
    return append_bands(reprojected, resampled_cols, replace).drop(
        *resampled_cols.values()
    )
