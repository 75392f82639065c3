"""Iterative gap filling for images, from the gap boundaries inwards.

Each round sets every missing pixel with a valid neighbour to the mean of its valid neighbours. The frontier
advances one cell per round, so a tile with an n-cell halo can run n rounds without a shuffle. Larger gaps need
additional, longer passes, which process only the remaining missing pixels and the current frontier.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coverloom.functions.values import count_where, is_complete, nan_to_null
from coverloom.operators.joins import LookupTable
from coverloom.operators.neighbourhood import group_by_tile
from coverloom.runtime import checkpoint, union_all
from coverloom.vocabulary import BANDS, TILE_KEY

TILE_SIDE = 256
# Number of rounds in the first pass. It doubles with each subsequent pass, up to the maximum.
ROUNDS_PER_PASS = 16
MAX_ROUNDS_PER_PASS = 128


def _fill_tile(
    pixels: pa.Table, *, bands: Sequence[str], side: int, rounds: range
) -> pa.Table:
    """Run ``rounds`` on all bands of a tile and its halo. Return the non-halo pixels that had a missing value."""
    x, y = (pixels[axis].to_numpy().astype(np.int64) for axis in ("cx", "cy"))
    input_values = np.stack([pixels[band].to_numpy() for band in bands])
    in_tile = (x // side == pixels["tile_x"][0].as_py()) & (
        y // side == pixels["tile_y"][0].as_py()
    )
    output_idx = np.flatnonzero(in_tile & np.isnan(input_values).any(axis=0))

    # Store the bands sequentially in a flat array, each with one cell of NaN padding.
    stride = np.ptp(y) + 3
    band_size = (np.ptp(x) + 3) * stride
    flat_idx = (
        np.arange(len(bands))[:, None] * band_size
        + (x - x.min() + 1) * stride
        + (y - y.min() + 1)
    )
    neighbour_offsets = np.array(
        [dx * stride + dy for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]
    )
    values = np.full(len(bands) * band_size, np.nan)
    values[flat_idx] = input_values
    fill_round = np.zeros(len(values), dtype=np.int32)
    is_gap = np.zeros(len(values), dtype=bool)
    frontier = flat_idx[np.isnan(input_values)]
    is_gap[frontier] = True

    frontier = frontier[
        ~np.isnan(values[frontier[:, None] + neighbour_offsets]).all(axis=1)
    ]
    for round_no in rounds:
        if not frontier.size:
            break
        neighbours = frontier[:, None] + neighbour_offsets
        values[frontier] = np.nanmean(values[neighbours], axis=1)
        fill_round[frontier], is_gap[frontier] = round_no, False
        frontier = np.unique(neighbours[is_gap[neighbours]])

    output_pixels = pixels.drop_columns(list(TILE_KEY)).take(output_idx)
    columns = dict(zip(output_pixels.column_names, output_pixels.columns))
    for band, indices in zip(bands, flat_idx[:, output_idx]):
        columns[band] = pa.array(values[indices], from_pandas=True)
        columns[f"{band}_round"] = (
            columns[f"{band}_round"].to_numpy() + fill_round[indices]
        )
    return pa.table(columns, schema=output_pixels.schema)


def _fill_pass(
    pixels: DataFrame, image: Sequence[str], bands: Sequence[str], rounds: range
) -> DataFrame:
    kernel = partial(_fill_tile, bands=bands, side=TILE_SIDE, rounds=rounds)
    tiles = group_by_tile(pixels, image, TILE_SIDE, rim=len(rounds))
    return checkpoint(tiles.applyInArrow(lambda tile: kernel(tile), pixels.schema))


def fill_gaps(
    pixels: DataFrame, image: Sequence[str], bands: Sequence[str] = BANDS
) -> DataFrame:
    """Fill the gaps in each image, band by band. Gaps not connected to a valid pixel remain null.

    ``<band>_round`` is the 1-based round that filled a value, or 0 for original values and unfilled gaps.
    """
    round_cols = [expr(f"0 AS {band}_round") for band in bands]
    pending = pixels.select(*image, "cx", "cy", *nan_to_null(bands), *round_cols)
    results = [pending.where(is_complete(bands))]
    rounds = range(1, ROUNDS_PER_PASS + 1)
    while True:
        filled = _fill_pass(pending, image, bands, rounds)
        on_frontier = count_where(f"{{0}}_round = {rounds[-1]}", bands) > 0
        if filled.where(on_frontier).isEmpty():
            return union_all([filled, *results])

        active_images = LookupTable.counted(
            filled.where(on_frontier).select(*image).distinct()
        )
        active, converged = (
            active_images.join(filled, image, how, ["cx", "cy"])
            for how in ("semi", "anti")
        )
        results += [converged, active.where(is_complete(bands))]
        pending = active.where(on_frontier | ~is_complete(bands))
        rounds = range(
            rounds.stop, rounds.stop + min(2 * len(rounds), MAX_ROUNDS_PER_PASS)
        )
