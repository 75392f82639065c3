"""Resample a product's mixed-resolution band files to the grid of its red band and stack them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    get,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from coverloom.functions.values import explode_range
from coverloom.operators.bands import band_pivot_columns
from coverloom.operators.joins import LookupTable
from coverloom.operators.resample import build_block_windows, regrid
from coverloom.runtime import repartition_fixed
from coverloom.vocabulary import BANDS, FINE_BANDS, RED

LAYER_CELL = ("layer_id", "px_row", "px_col")


def _target_grids(rasters: DataFrame) -> DataFrame:
    """Return the header of each layer's first file with a red band, as ``grid_<field>`` columns."""
    fields = [
        col(name).alias(f"grid_{name}")
        for name in ("epsg", "x0", "y0", "res", "width", "height")
    ]
    red_rasters = rasters.filter(array_contains("band_names", RED.upper()))
    grids = red_rasters.groupBy("layer_id").agg(
        min_by(struct(*fields), "raster_id").alias("grid")
    )
    return grids.select("layer_id", "grid.*")


def aligned_headers(rasters: DataFrame) -> DataFrame:
    """Return the header of each layer produced by ``align_layers``."""
    grids = _target_grids(rasters)
    headers = grids.toDF(*[name.removeprefix("grid_") for name in grids.columns])
    return headers.withColumn("band_names", lit([band.upper() for band in BANDS]))


def _source_files(rasters: DataFrame, grids: DataFrame) -> DataFrame:
    """Return the files that overlap their layer's grid, with that grid and its offset from the file's origin.

    ``suppliers`` holds the id of the layer's source file for each of the twelve bands.
    """
    files = (
        LookupTable.of(grids)
        .join(rasters, ["layer_id"], spread_by=["raster_id"])
        .filter("epsg = grid_epsg")
    )
    min_raster_ids = [
        F.min(when(array_contains("band_names", band.upper()), col("raster_id")))
        for band in BANDS
    ]
    band_sources = files.groupBy("layer_id").agg(
        array(*min_raster_ids).alias("suppliers")
    )
    return (
        LookupTable.counted(band_sources)
        .join(files, ["layer_id"], spread_by=["raster_id"])
        .selectExpr("*", "grid_x0 - x0 AS shift_x", "y0 - grid_y0 AS shift_y")
        .filter("shift_x < width * res AND -shift_x < grid_width * grid_res")
        .filter("shift_y < height * res AND -shift_y < grid_height * grid_res")
    )


def _source_band_number(band_name: Column, band_index: Column) -> Column:
    """Return the band's 1-based position in a window's file, or 0 if the layer reads it from another file."""
    is_source = get("suppliers", band_index) == col("raster_id")
    return when(is_source, array_position("band_names", band_name)).otherwise(0)


def _grid_cells(grids: DataFrame) -> DataFrame:
    grid_rows = repartition_fixed(
        grids.withColumn("px_row", explode_range("grid_height")), "layer_id", "px_row"
    )
    return grid_rows.withColumn("px_col", explode_range("grid_width")).select(
        *LAYER_CELL
    )


def align_layers(blocks: DataFrame, rasters: DataFrame) -> DataFrame:
    """Stack each layer's band files into one row per cell of its red band's grid.

    Each band is matched by name and read from the lowest-id file that shares the grid's CRS. The 10 m bands keep
    their values; the others use bilinear interpolation.
    """
    grids = _target_grids(rasters)
    grid_cols = [
        "layer_id",
        "res",
        "shift_x",
        "shift_y",
        "grid_res",
        "grid_width",
        "grid_height",
    ]
    source_bands = transform(lit([band.upper() for band in BANDS]), _source_band_number)
    keys = ["raster_id", "band_names", "suppliers", *grid_cols]
    windows = build_block_windows(
        blocks, _source_files(rasters, grids), keys, source_bands
    )
    cell_size = col("grid_res")
    shift = (col("shift_x"), col("shift_y"))
    samples = regrid(windows, (cell_size, cell_size), "bilinear", shift)

    is_fine = col("band").isin([BANDS.index(band) + 1 for band in FINE_BANDS])
    values = samples.filter(
        "px_row BETWEEN 0 AND grid_height - 1 AND px_col BETWEEN 0 AND grid_width - 1"
    ).select(
        *LAYER_CELL,
        "band",
        when(is_fine, col("own_value"))
        .otherwise(col("cell_value"))
        .alias("cell_value"),
    )
    return (
        values.unionByName(_grid_cells(grids), allowMissingColumns=True)
        .groupBy(*LAYER_CELL)
        .agg(*band_pivot_columns())
    )
