"""Shortest-path distance from each metre-grid cell to the nearest source cell, with missing cells as obstacles.

The grid is packed into tiles at two bits per cell. Each tile computes distances locally and emits candidate
distances (``is_offer``) for the cells just outside its border. Tiles that receive a shorter distance are recomputed
until convergence. Only border distances are exchanged between iterations, and each iteration advances the frontier
by a whole tile. An iteration reads and writes only the tiles on the frontier.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from coverloom.operators.joins import KeyFilter
from coverloom.operators.neighbourhood import group_by_tile, explode_to_tiles
from coverloom.runtime import repartition_fixed, materialize_table
from coverloom.sources.outputs import Output
from coverloom.sources.state import StateTable, compact_releases
from coverloom.vocabulary import TILE_KEY

TILE_SIDE = 256
# Halo width in cells. The overlap avoids extra iterations for paths that repeatedly cross a tile border.
TILE_RIM = 8

_UNREACHED = 2**40
_PACKED = StateTable("packed", "tile")
_BORDERS = StateTable("borders", "tile")


def _relax_distances(steps: np.ndarray, is_present: np.ndarray) -> None:
    """Relax ``steps`` in place until no two adjacent present cells differ by more than one.

    Each sweep is a cumulative minimum along the rows. Present cells cost one; missing cells have a prohibitive cost.
    """
    sweeps = []
    for quarter_turns in range(4):
        cost = np.where(np.rot90(is_present, quarter_turns), 1, 2 * _UNREACHED)
        sweeps.append((np.rot90(steps, quarter_turns), np.cumsum(cost, axis=1)))
    previous_steps = None
    while not np.array_equal(steps, previous_steps):
        previous_steps = steps.copy()
        for view, cumulative_cost in sweeps:
            view[:] = (
                np.minimum.accumulate(view - cumulative_cost, axis=1) + cumulative_cost
            )


@dataclass(frozen=True)
class _TileKernels:
    """Per-tile packing and distance kernels. Arrays are indexed by (x, y) and include the halo."""

    image: tuple[str, ...]
    side: int
    rim: int

    def _corner(self, tile_x: int, tile_y: int) -> tuple[int, int]:
        return tile_x * self.side - self.rim, tile_y * self.side - self.rim

    def pack(self, key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        west, south = self._corner(*key[-2:])
        width = self.side + 2 * self.rim
        flags = np.zeros((2, width, width), dtype=bool)
        flags[0, cells["cx"] - west, cells["cy"] - south] = True
        flags[1, cells["cx"] - west, cells["cy"] - south] = cells["is_source"]
        return pd.DataFrame(
            [(*key, np.packbits(flags).tobytes())],
            columns=[*self.image, *TILE_KEY, "flags"],
        )

    def solve(
        self, batches: Iterator[pd.DataFrame], depths: range
    ) -> Iterator[pd.DataFrame]:
        """Yield distances for cells at ``depths``: 0 on the tile border, positive inside, -1 just outside."""
        width = self.side + 2 * self.rim
        axis_depth = np.minimum(np.arange(width), np.arange(width)[::-1]) - self.rim
        depth = np.minimum.outer(axis_depth, axis_depth)
        output_mask = (depth >= depths.start) & (depth < depths.stop)
        for batch in batches:
            for tile in batch.to_dict("records"):
                west, south = self._corner(tile["tile_x"], tile["tile_y"])
                bits = np.unpackbits(
                    np.frombuffer(tile["flags"], np.uint8), count=2 * width * width
                )
                is_present, is_source = bits.reshape(2, width, width).astype(bool)
                steps = np.where(is_source, 0, _UNREACHED)
                seeds = np.asarray(tile["seeds"], dtype=np.int64).reshape(-1, 3)
                np.minimum.at(
                    steps, (seeds[:, 0] - west, seeds[:, 1] - south), seeds[:, 2]
                )
                _relax_distances(steps, is_present)
                x, y = np.nonzero(is_present & output_mask)
                columns = {
                    "cx": x + west,
                    "cy": y + south,
                    "steps": steps[x, y],
                    "is_offer": depth[x, y] < 0,
                }
                yield pd.DataFrame(
                    {**{name: tile[name] for name in self.image}, **columns}
                )


def _with_tile_id(tiles: DataFrame) -> DataFrame:
    return tiles.selectExpr("*", "shiftleft(tile_x, 32) + tile_y AS tile")


def compute_distance_to_source(cells: DataFrame, image: Sequence[str]) -> DataFrame:
    """Return each cell's 4-connected distance (``steps``) to the nearest ``is_source`` cell, or null if unreachable."""
    kernels = _TileKernels(tuple(image), TILE_SIDE, TILE_RIM)
    tile_key = [*image, *TILE_KEY]
    cell_key = [*image, "cx", "cy"]
    image_fields = "".join(
        f"{name} {dtype}, " for name, dtype in cells.select(*image).dtypes
    )

    packed = group_by_tile(
        cells.select(*cell_key, "is_source"), image, kernels.side, kernels.rim
    ).applyInPandas(
        lambda key, group: kernels.pack(key, group),
        f"{image_fields}tile_x bigint, tile_y bigint, flags binary",
    )
    tile_store, border_store = (
        Output.of_job(cells.sparkSession, None, purpose)
        for purpose in ("tiles", "borders")
    )
    with tile_store.append() as release:
        all_tiles = _PACKED.write(release, _with_tile_id(packed))

    def solve_tiles(seeded: DataFrame, depths: range) -> DataFrame:
        seeded = seeded.withColumn(
            "seeds", expr("coalesce(seeds, CAST(array() AS array<bigint>))")
        )
        schema = f"{image_fields}cx int, cy int, steps bigint, is_offer boolean"
        return repartition_fixed(seeded, *tile_key).mapInPandas(
            lambda batches: kernels.solve(batches, depths), schema
        )

    def build_seeds(distances: DataFrame) -> DataFrame:
        """Aggregate each tile's border ``distances`` into a flat array of (x, y, steps) triples."""
        return distances.groupBy(*tile_key).agg(
            expr("flatten(collect_list(array(cx, cy, steps))) AS seeds")
        )

    active_tiles = all_tiles.withColumn("seeds", lit(None))
    while True:
        reached = solve_tiles(active_tiles, range(-1, 1)).where(
            col("steps") < _UNREACHED
        )
        candidates = materialize_table(
            _with_tile_id(explode_to_tiles(reached, kernels.side)), "front"
        ).withColumn("is_new", lit(True))
        if border_store.has(_BORDERS.name):
            stored = _BORDERS.read(border_store, KeyFilter.of(candidates, "tile"))
            candidates = candidates.unionByName(stored.withColumn("is_new", lit(False)))
        # Ties prefer stored distances, then the tile's own, so a neighbour's candidate must be strictly shorter.
        best = F.min(struct("steps", "is_new", "is_offer")).alias("best")
        updates = (
            candidates.groupBy(*cell_key, *TILE_KEY, "tile")
            .agg(best)
            .where("best.is_new")
        )
        with border_store.append() as release:
            updates = _BORDERS.write(
                release,
                updates.selectExpr("* EXCEPT (best)", "best.steps", "best.is_offer"),
            )
        frontier = KeyFilter.of(updates.where("is_offer"), "tile")
        if not frontier.buckets:
            break
        active_tiles = _PACKED.read(tile_store, frontier).join(
            build_seeds(updates.where("is_offer")), tile_key
        )
        compact_releases(border_store, [_BORDERS])

    border_distances = (
        _BORDERS.read(border_store)
        .groupBy(*cell_key, *TILE_KEY)
        .agg(F.min("steps").alias("steps"))
    )
    solved = solve_tiles(
        all_tiles.join(build_seeds(border_distances), tile_key, "left"),
        range(kernels.side),
    )
    return solved.selectExpr(*cell_key, f"nullif(steps, {_UNREACHED}) AS steps")
