"""Build tile pyramids for previewing images and class maps in a map viewer.

Level 0 uses the metre grid, and each subsequent level halves the resolution. A cell (``cx``, ``cy``) at
level n covers 2**n by 2**n grid cells, and a tile covers ``TILE_SIDE`` by ``TILE_SIDE`` cells of its level.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
)

from coverloom.functions.values import is_complete, total
from coverloom.operators.neighbourhood import group_by_tile
from coverloom.vocabulary import BLUE, GREEN, RED, TILE_KEY

TILE_SIDE = 256
N_LEVELS = 5

TRUE_COLOUR = (RED, GREEN, BLUE)
# Reflectance values mapped to black and to full brightness.
DISPLAY_RANGE = (0.0088, 0.2443)
# The map colours of Barren, Builtup, Vegetation and Water.
CLASS_COLOURS = ("#e0c3a1", "#d7191c", "#1a9641", "#2b83ba")


def _group_by_overview_cell(
    cells: DataFrame, image: Sequence[str], n_levels: int
) -> GroupedData:
    """Group rows by overview cell at each ``level``. Partial aggregation reduces coarse levels before the shuffle."""
    if n_levels < 1:
        raise ValueError("A pyramid needs at least one level.")
    cells_by_level = cells.withColumn("level", explode(lit(list(range(n_levels)))))
    return cells_by_level.groupBy(
        *image,
        "level",
        *[expr(f"shiftright({axis}, level) AS {axis}") for axis in ("cx", "cy")],
    )


def build_band_overviews(
    pixels: DataFrame,
    image: Sequence[str],
    n_levels: int = N_LEVELS,
    bands: Sequence[str] = TRUE_COLOUR,
    display_range: tuple[float, float] = DISPLAY_RANGE,
) -> DataFrame:
    """Compute the mean pixel ``colour`` (0xRRGGBB) per overview cell, using three bands as red, green and blue."""
    display_min, display_max = display_range

    def mean_intensity(band: str) -> Column:
        scaled = least(
            greatest((col(band) - display_min) / (display_max - display_min), lit(0.0)),
            lit(1.0),
        )
        return floor(avg(floor(scaled * 255 + 0.5)) + 0.5)

    colour = total(
        mean_intensity(band) * weight
        for band, weight in zip(bands, (0x10000, 0x100, 1), strict=True)
    )
    return _group_by_overview_cell(
        pixels.where(is_complete(bands)), image, n_levels
    ).agg(colour.cast("int").alias("colour"))


def build_class_overviews(
    cells: DataFrame,
    image: Sequence[str],
    n_levels: int = N_LEVELS,
    colours: Sequence[str] = CLASS_COLOURS,
) -> DataFrame:
    """Return the ``colour`` of the most frequent ``class_code`` per overview cell, breaking ties by lowest code."""
    palette = lit([int(colour.removeprefix("#"), 16) for colour in colours])
    class_counts = array(
        *[count_if(col("class_code") == code) for code in range(len(colours))]
    )
    colour = element_at(
        palette, array_position(class_counts, array_max(class_counts)).cast("int")
    )
    return _group_by_overview_cell(cells, image, n_levels).agg(colour.alias("colour"))


def _encode_png(rgba: np.ndarray) -> bytes:
    """Encode a 2D array of 0xRRGGBBAA values as a PNG, top row first."""
    height, width = rgba.shape
    scanlines = np.pad(rgba.astype(">u4").view(np.uint8), ((0, 0), (1, 0)))
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0),
        b"IDAT": zlib.compress(scanlines.tobytes()),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks.items()
    )


def render_tiles(overviews: DataFrame, image: Sequence[str]) -> DataFrame:
    """Render one ``png`` per image, level and non-empty tile. Missing cells are transparent."""
    tile_side = TILE_SIDE
    level_keys = [*image, "level"]

    def render_tile(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        rgba = np.zeros((tile_side, tile_side), dtype=np.uint32)
        rgba[tile_side - 1 - cells["cy"] % tile_side, cells["cx"] % tile_side] = (
            cells["colour"].to_numpy(np.uint32) << 8 | 0xFF
        )
        return pd.DataFrame(
            [(*key, len(cells), _encode_png(rgba))],
            columns=[*level_keys, *TILE_KEY, "n_cells", "png"],
        )

    schema = f"{overviews.select(*level_keys).schema.toDDL()}, tile_x bigint, tile_y bigint, n_cells int, png binary"
    return group_by_tile(overviews, level_keys, tile_side).applyInPandas(
        render_tile, schema
    )
