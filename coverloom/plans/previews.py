"""Jobs that render images and land-cover maps as PNG tiles for viewing at any zoom level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coverloom.operators.previews import (
    DISPLAY_RANGE,
    N_LEVELS,
    TILE_SIDE,
    TRUE_COLOUR,
    build_band_overviews,
    build_class_overviews,
    render_tiles,
)
from coverloom.plans.maps import read_mapped_cells
from coverloom.sources.outputs import Output
from coverloom.sources.tables import Inputs, read_table
from coverloom.vocabulary import IMAGE_KEY, METRE_GRID

__all__ = ["true_colour_tiles", "cover_map_tiles"]


def _publish_tiles(tiles: DataFrame, output: Output) -> DataFrame:
    """Write tiles partitioned by level, with their top-left corner and resolution in metres, and read them back."""
    res = METRE_GRID.res * F.pow(lit(2), "level")
    origin_cols = {
        "x0": col("tile_x") * TILE_SIDE * res,
        "y0": (col("tile_y") + 1) * TILE_SIDE * res,
    }
    with output.replace(epsg=METRE_GRID.epsg) as release:
        release.write(
            "tiles",
            tiles.withColumns({**origin_cols, "res": res}),
            partition_by=["level"],
        )
    return release.read("tiles")


def true_colour_tiles(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    n_levels: int = N_LEVELS,
    bands: Sequence[str] = TRUE_COLOUR,
    display_range: tuple[float, float] = DISPLAY_RANGE,
) -> DataFrame:
    """Render each image as a true-colour tile pyramid, for visually checking clouds, seams and data gaps.

    All images use the same contrast stretch, so they are comparable across neighbouring sites and between years.
    """
    overviews = build_band_overviews(
        read_table(spark, data_dir, "image_pixels"),
        IMAGE_KEY,
        n_levels,
        bands,
        display_range,
    )
    return _publish_tiles(
        render_tiles(overviews, IMAGE_KEY),
        Output.of_job(spark, output_dir, "image-tiles"),
    )


def cover_map_tiles(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    n_levels: int = N_LEVELS,
) -> DataFrame:
    """Render each year's land-cover map as a tile pyramid, using the most frequent class at coarser levels."""
    overviews = build_class_overviews(
        read_mapped_cells(spark, data_dir), ["obs_year"], n_levels
    )
    return _publish_tiles(
        render_tiles(overviews, ["obs_year"]),
        Output.of_job(spark, output_dir, "map-tiles"),
    )
