"""Validate raster blocks against their headers, unpack them, and pack pixel tables into blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    isnan,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from coverloom.functions.values import explode_range, nan_to_null
from coverloom.operators.joins import LookupTable
from coverloom.runtime import repartition_fixed
from coverloom.vocabulary import Grid

BLOCK_KEY = ("raster_id", "band", "block_row", "block_col")

_DEFECT_SQL = """CASE
    WHEN block_size IS NULL THEN 'unknown_file'
    WHEN band NOT BETWEEN 1 AND n_bands THEN 'unknown_band'
    WHEN least(block_row, block_col) < 0 OR bigint(block_row) * block_size >= height
         OR bigint(block_col) * block_size >= width THEN 'outside_file'
    WHEN cells IS NULL THEN 'no_cells'
    WHEN size(cells) != bigint(block_size) * block_size THEN 'wrong_size' END"""

# The number of rows and columns of a valid block that lie within its file; the rest is padding.
BLOCK_HEIGHT = "least(block_size, height - block_row * block_size)"
BLOCK_WIDTH = "least(block_size, width - block_col * block_size)"
# The number of blocks in a complete file.
EXPECTED_BLOCKS = (
    "size(band_names) * ceil(width / block_size) * ceil(height / block_size)"
)


def masked(value: Column) -> Column:
    """Replace NaN and the file's ``nodata`` value with null."""
    return when(isnan(value) | (value == col("nodata").cast("float")), None).otherwise(
        value
    )


def with_defects(blocks: DataFrame, rasters: DataFrame, how: str = "left") -> DataFrame:
    """Join blocks to their file headers and add ``n_bands`` and ``defect``, which is null for valid blocks."""
    headers = LookupTable.of(rasters.withColumn("n_bands", size("band_names")))
    return headers.join(blocks, ["raster_id"], how, spread_by=BLOCK_KEY[1:]).withColumn(
        "defect", expr(_DEFECT_SQL)
    )


def get_valid_blocks(blocks: DataFrame, rasters: DataFrame) -> DataFrame:
    """Return the valid blocks of the given files, joined to their headers. Duplicates are not removed."""
    return (
        with_defects(blocks, rasters, "inner").filter("defect IS NULL").drop("defect")
    )


def get_distinct_valid_blocks(blocks: DataFrame, rasters: DataFrame) -> DataFrame:
    return get_valid_blocks(blocks, rasters).dropDuplicates(list(BLOCK_KEY))


def get_invalid_blocks(blocks: DataFrame, rasters: DataFrame) -> DataFrame:
    """Return the deduplicated invalid blocks with their rejection ``reason``."""
    invalid = with_defects(blocks, rasters).filter("defect IS NOT NULL")
    return invalid.selectExpr(*BLOCK_KEY, "cells", "defect AS reason").dropDuplicates(
        list(BLOCK_KEY)
    )


def unpack(blocks: DataFrame) -> DataFrame:
    """Explode blocks with headers into one row per cell, with ``px_row``, ``px_col`` and the masked ``cell_value``."""
    cell_cols = {
        "px_row": expr("block_row * block_size + down"),
        "px_col": expr("block_col * block_size + across"),
        "cell_value": masked(expr("get(cells, down * block_size + across)")),
    }
    rows = blocks.withColumn("down", explode_range(BLOCK_HEIGHT))
    return (
        rows.withColumn("across", explode_range(BLOCK_WIDTH))
        .withColumns(cell_cols)
        .drop("cells", "down", "across")
    )


def explode_block_rows(blocks: DataFrame) -> DataFrame:
    """Explode blocks with headers into pixel rows, each a masked ``run`` starting at ``px_row``, ``px_col``."""
    run_cols = {
        "px_row": expr("bigint(block_row) * block_size + down"),
        "px_col": expr("bigint(block_col) * block_size"),
        "run": expr(f"slice(cells, down * block_size + 1, {BLOCK_WIDTH})"),
    }
    rows = blocks.withColumn("cells", transform("cells", masked)).withColumn(
        "down", explode_range(BLOCK_HEIGHT)
    )
    return rows.withColumns(run_cols).drop("cells", "down")


def explode_all_cells(blocks: DataFrame, rasters: DataFrame) -> DataFrame:
    """Return one row per file, band and cell, with the header; ``cell_value`` is null if missing or invalid."""
    bands = rasters.withColumn("band", explode(sequence(lit(1), size("band_names"))))
    block_rows = bands.withColumn(
        "block_row", explode_range("ceil(height / block_size)")
    )
    expected = repartition_fixed(block_rows, *BLOCK_KEY[:3]).withColumn(
        "block_col", explode_range("ceil(width / block_size)")
    )
    valid_blocks = get_distinct_valid_blocks(blocks, rasters).select(
        *BLOCK_KEY, "cells"
    )
    return unpack(
        repartition_fixed(expected, *BLOCK_KEY).join(
            valid_blocks.hint("merge"), list(BLOCK_KEY), "left"
        )
    )


def block_statistics(blocks: DataFrame, rasters: DataFrame) -> DataFrame:
    """Compute ``n_valid``, ``min_value``, ``max_value`` and ``value_sum`` over the valid cells of each valid block.

    Cells are aggregated map-side, so none are shuffled. Counts and sums are divided by the number of copies of
    the block to correct for duplicates.
    """
    n_copies = (
        "count_if(px_row = block_row * block_size AND px_col = block_col * block_size)"
    )
    return (
        unpack(get_valid_blocks(blocks, rasters))
        .groupBy(*BLOCK_KEY)
        .agg(
            expr(f"count(cell_value) DIV {n_copies} AS n_valid"),
            F.min("cell_value").alias("min_value"),
            F.max("cell_value").alias("max_value"),
            expr(f"coalesce(sum(cell_value), 0) / {n_copies} AS value_sum"),
        )
    )


def runs_to_dense_array(runs: Column, fill_value: Column | None = None) -> Column:
    """Expand sorted, non-overlapping ``struct<slot, run>`` entries into a dense array that ends with the last run."""

    def left_pad_run(entry: Column, index: Column) -> Column:
        previous = get(runs, index - 1)
        previous_end = when(index == 0, 0).otherwise(previous.slot + size(previous.run))
        return concat(
            array_repeat(lit(fill_value), entry.slot - previous_end), entry.run
        )

    return flatten(transform(runs, left_pad_run))


def pack_blocks(
    pixels: DataFrame,
    headers: DataFrame,
    image: Sequence[str],
    grid: Grid,
    bands: Sequence[str],
    block_size: int,
    nodata: float,
) -> DataFrame:
    """Pack each image into square blocks of 32-bit floats, starting at the origin in its header.

    Gaps and padding are filled with ``nodata``. Blocks with no valid values are dropped.
    """
    origins = LookupTable.of(headers.select(*image, "x0", "y0"))
    top, left = (F.round(grid.in_cells(col(origin_col))) for origin_col in ("y0", "x0"))
    px_row = top - 1 - col(grid.y)
    px_col = col(grid.x) - left
    fill_value = lit(nodata).cast("float")
    indexed_pixels = origins.join(pixels, image, spread_by=[grid.x, grid.y]).select(
        *image,
        floor(px_row / block_size).cast("int").alias("block_row"),
        floor(px_col / block_size).cast("int").alias("block_col"),
        "x0",
        "y0",
        (px_row % block_size * block_size + px_col % block_size)
        .cast("int")
        .alias("slot"),
        *nan_to_null(bands),
    )

    position_cols = ["block_row", "block_col", "x0", "y0"]
    spectrum = struct(
        *[coalesce(col(band).cast("float"), fill_value).alias(band) for band in bands]
    )
    blocks = indexed_pixels.groupBy(*image, *position_cols).agg(
        sort_array(collect_list(struct("slot", array(spectrum).alias("run")))).alias(
            "runs"
        ),
        array(*map(count, bands)).alias("counts"),
    )
    nodata_spectrum = struct(*[fill_value.alias(band) for band in bands])
    planes = posexplode(array(*[f"spectra.{band}" for band in bands])).alias(
        "band_index", "plane"
    )
    return (
        blocks.withColumn("spectra", runs_to_dense_array(col("runs"), nodata_spectrum))
        .select(*image, *position_cols, "counts", planes)
        .select(
            *image,
            (col("band_index") + 1).alias("band"),
            *position_cols,
            get("counts", col("band_index")).cast("int").alias("n_valid"),
            concat(
                "plane", array_repeat(fill_value, block_size**2 - size("plane"))
            ).alias("cells"),
        )
        .filter("n_valid > 0")
    )
