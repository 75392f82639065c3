import struct
import zlib
from collections import defaultdict
from itertools import product
from statistics import fmean, multimode

import numpy as np
import pytest

from coverloom.operators.previews import CLASS_COLOURS, DISPLAY_RANGE
from coverloom.plans import previews
from tests.support import image_pixel, map_cell


def decode_png(png: bytes) -> np.ndarray:
    """Decode a PNG into a (height, width, 4) RGBA array, validating its signature and chunk checksums."""
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, start = {}, 8
    while start < len(png):
        end = start + 8 + int.from_bytes(png[start : start + 4], "big")
        assert zlib.crc32(png[start + 4 : end]) == int.from_bytes(
            png[end : end + 4], "big"
        )
        chunks[png[start + 4 : start + 8]] = png[start + 8 : end]
        start = end + 4
    width, height, *format_fields = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    assert (
        list(chunks) == [b"IHDR", b"IDAT", b"IEND"]
        and format_fields == [8, 6, 0, 0, 0]
        and not scanlines[:, 0].any()
    )
    return scanlines[:, 1:].reshape(height, width, 4)


def get_opaque_pixel_colours(tiles_df) -> dict[tuple, list[int]]:
    """Return the RGB colour of each opaque pixel, keyed by year, overview level and georeferenced cell coordinates."""
    colours = {}
    for tile in tiles_df.collect():
        pixels = decode_png(tile.png)
        assert np.count_nonzero(pixels[..., 3]) == tile.n_cells
        for row, column in np.argwhere(pixels[..., 3] == 255):
            cell = (tile.x0 / tile.res + column, tile.y0 / tile.res - 1 - row)
            colours[(tile.obs_year, tile.level, *cell)] = pixels[
                row, column, :3
            ].tolist()
    return colours


def group_by_overview_cell(rows: list[dict], n_levels: int) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        for level in range(n_levels):
            groups[
                row["obs_year"], level, row["cx"] >> level, row["cy"] >> level
            ].append(row)
    return groups


# (cx, cy, year) keys for cells around two tile corners, one of them at the origin, in both years.
PIXEL_KEYS = list(
    product([*range(-5, 6), *range(507, 518)], range(-4, 7), (2019, 2024))
)


def test_image_tiles_show_mean_stretched_colours(spark, tables):
    rng = np.random.default_rng(11)
    values = [None, np.nan, -0.1, 0.0, 0.05, 0.11, 0.2, 3.0]
    pixels = [
        image_pixel(
            cx,
            cy,
            obs_year=year,
            **{band: values[rng.integers(8)] for band in ("b2", "b3", "b4")}
        )
        for cx, cy, year in PIXEL_KEYS
    ]
    valid_pixels = [
        pixel
        for pixel in pixels
        if all(pixel[band] in values[2:] for band in ("b2", "b3", "b4"))
    ]

    def mean_intensity(group: list[dict], band: str) -> int:
        return int(
            fmean(
                int(np.interp(pixel[band], DISPLAY_RANGE, (0, 255)) + 0.5)
                for pixel in group
            )
            + 0.5
        )

    assert get_opaque_pixel_colours(
        previews.true_colour_tiles(spark, tables(image_pixels=pixels), n_levels=4)
    ) == {
        cell: [mean_intensity(group, band) for band in ("b4", "b3", "b2")]
        for cell, group in group_by_overview_cell(valid_pixels, 4).items()
    }


def test_map_tiles_show_most_frequent_class(spark, tables):
    rng = np.random.default_rng(12)
    cells = [
        map_cell(cx, cy, [0, 1, 2, 3, 255, None][rng.integers(6)], year)
        for cx, cy, year in PIXEL_KEYS
    ]
    classified_cells = [cell for cell in cells if cell["class_code"] in range(4)]
    assert get_opaque_pixel_colours(
        previews.cover_map_tiles(spark, tables(cover_maps=cells))
    ) == {
        cell: list(
            bytes.fromhex(
                CLASS_COLOURS[min(multimode(row["class_code"] for row in group))][1:]
            )
        )
        for cell, group in group_by_overview_cell(classified_cells, 5).items()
    }


@pytest.mark.parametrize("job", [previews.true_colour_tiles, previews.cover_map_tiles])
def test_empty_input_produces_no_tiles(spark, tables, job):
    assert job(spark, tables(image_pixels=[], cover_maps=[])).isEmpty()
