"""Find connected patches of same-class cells on the metre grid.

Cells are shuffled once, by tile, and each tile labels its own patch *fragments*. A fragment that touches no tile
border is a complete patch. The rest are linked where they touch across a border, and the connected components
of that much smaller graph give the remaining patches, regardless of their size or shape.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
)

from coverloom.operators.components import connected_components, label_local_components
from coverloom.operators.joins import salted_join
from coverloom.operators.neighbourhood import group_by_tile
from coverloom.runtime import checkpoint

TILE_SIDE = 256
# The sieve needs a halo two small patches wide around each tile, which is practical only up to this patch size.
MAX_SIEVE_CELLS = 256

# A cell ID (the ``place`` column) is an integer that sorts like (cx, cy). Adding an offset below gives a neighbour's ID.
NORTH, EAST = 1, 2**32
EDGE_STEPS = (NORTH, EAST)
CORNER_STEPS = (EAST + NORTH, EAST - NORTH)


def encode_cell_id() -> Column:
    return (col("cx").cast("long") * EAST + col("cy") + EAST // 2).alias("place")


def decode_cell_id(place: str | Column) -> tuple[Column, Column]:
    return shiftright(place, 32).cast("int"), (pmod(place, lit(EAST)) - EAST // 2).cast(
        "int"
    )


def _find_neighbour_pairs(
    cells: pd.DataFrame, steps: Sequence[int], same_class: bool = True
) -> np.ndarray:
    """Return a 2 x N index array of cell pairs whose IDs differ by one of ``steps``. Cells must be sorted by ID."""
    cell_id = cells["place"].to_numpy()
    class_code = cells["class_code"].to_numpy()
    pairs = []
    for offset in steps:
        dst = np.minimum(np.searchsorted(cell_id, cell_id + offset), len(cell_id) - 1)
        src = np.flatnonzero(
            (cell_id[dst] == cell_id + offset)
            & ((class_code[dst] == class_code) == same_class)
        )
        pairs.append([src, dst[src]])
    return np.hstack(pairs)


def label_tile_components(cells: pd.DataFrame) -> np.ndarray:
    """Label each cell in a tile with the minimum cell ID of its 4-connected component. Cells must be sorted by ID."""
    return cells["place"].to_numpy()[
        label_local_components(len(cells), *_find_neighbour_pairs(cells, EDGE_STEPS))
    ]


def _find_tile_fragments(
    cells: pd.DataFrame,
    *,
    image: Sequence[str],
    totals: Sequence[str],
    side: int,
    diagonal: bool,
) -> pd.DataFrame:
    """Return one row per fragment: its minimum cell ID as ``node``, its totals, and its ``border`` cell IDs."""
    cells = cells.sort_values("place", ignore_index=True)
    edge_pairs = _find_neighbour_pairs(cells, EDGE_STEPS)
    links = (
        np.hstack([edge_pairs, _find_neighbour_pairs(cells, CORNER_STEPS)])
        if diagonal
        else edge_pairs
    )
    cells = cells.assign(
        node=cells["place"].to_numpy()[label_local_components(len(cells), *links)],
        n_cells=1,
        n_edges=4 - np.bincount(edge_pairs.ravel(), minlength=len(cells)),
    )
    fragments = cells.groupby(["node", *image, "class_code"], as_index=False)[
        list(totals)
    ].sum()
    border = cells[
        (cells[["cx", "cy"]] % side).isin([0, side - 1]).any(axis=1)
    ].sort_values("node")
    starts = np.searchsorted(border["node"], fragments["node"])
    return fragments.assign(
        border=pd.Series(np.split(border["place"].to_numpy(), starts[1:]))
    )


def _find_border_links(
    fragments: DataFrame, scope: Sequence[str], diagonal: bool
) -> DataFrame:
    """Return adjacent fragment pairs (``node``, ``other``) and the perimeter change from merging them (``n_edges``)."""
    perimeter_deltas = dict.fromkeys(EDGE_STEPS, -2) | dict.fromkeys(
        CORNER_STEPS if diagonal else (), 0
    )
    delta_map = map_from_arrays(
        lit(list(perimeter_deltas)), lit(list(perimeter_deltas.values()))
    )
    border = fragments.select(*scope, "node", explode("border").alias("place"))
    neighbours = border.select(
        "*", explode(delta_map).alias("step", "n_edges")
    ).selectExpr(*scope, "node AS other", "place + step AS place", "n_edges")
    adjacent_pairs = border.join(neighbours.hint("merge"), [*scope, "place"]).where(
        "node != other"
    )
    return adjacent_pairs.groupBy(*scope, "node", "other").agg(
        F.sum("n_edges").alias("n_edges")
    )


def _build_fragments(
    cells: DataFrame,
    image: Sequence[str],
    side: int,
    diagonal: bool,
    sums: Sequence[str],
) -> DataFrame:
    group_keys = [*image, "class_code"]
    sum_cols = ["n_cells", "n_edges", *sums]
    indexed_cells = cells.select(
        *group_keys,
        "cx",
        "cy",
        encode_cell_id(),
        *[col(name).cast("long") for name in sums],
    )
    schema_df = indexed_cells.selectExpr(
        *group_keys,
        *[f"place AS {name}" for name in ("node", *sum_cols)],
        "array(place) AS border",
    )
    kernel = partial(
        _find_tile_fragments, image=image, totals=sum_cols, side=side, diagonal=diagonal
    )
    return checkpoint(
        group_by_tile(indexed_cells, image, side).applyInPandas(
            lambda tile: kernel(tile), schema_df.schema
        )
    )


def resolve_fragment_anchors(
    cells: DataFrame, image: Sequence[str], side: int
) -> DataFrame:
    """Map each fragment ``node`` of a multi-tile patch to that patch's minimum cell ID (``anchor``)."""
    group_keys = [*image, "class_code"]
    links = checkpoint(
        _find_border_links(
            _build_fragments(cells, image, side, False, ()), group_keys, diagonal=False
        )
    )
    components = checkpoint(connected_components(links, group_keys))
    patches = components.groupBy(*group_keys, "component").agg(
        F.min("node").alias("anchor"), count("*").alias("n_rows")
    )
    return salted_join(
        components, checkpoint(patches), [*group_keys, "component"], ["node"]
    ).select(*image, "node", "anchor")


def find_connected_patches(
    cells: DataFrame,
    image: Sequence[str],
    diagonal: bool = False,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row per 4-connected patch (8-connected if ``diagonal``) within each image and ``class_code``.

    A patch is identified by its anchor, the cell with the minimum (cx, cy). Each row includes ``n_cells``,
    ``n_edges`` (the perimeter in cell edges, including holes) and the totals of the integer columns ``sums``.
    """
    group_keys = [*image, "class_code"]
    sum_cols = ["n_cells", "n_edges", *sums]
    fragments = _build_fragments(cells, image, TILE_SIDE, diagonal, sums)
    links = checkpoint(_find_border_links(fragments, group_keys, diagonal))
    partial_totals = fragments.where("size(border) > 0").unionByName(
        links, allowMissingColumns=True
    )
    merged_patches = (
        partial_totals.join(
            connected_components(links, group_keys).hint("merge"),
            [*group_keys, "node"],
            "left",
        )
        .groupBy(*group_keys, coalesce("component", "node").alias("component"))
        .agg(
            F.min("node").alias("node"), *[F.sum(name).alias(name) for name in sum_cols]
        )
    )
    patches = (
        fragments.where("size(border) = 0")
        .drop("border")
        .unionByName(merged_patches.drop("component"))
    )
    anchor_cx, anchor_cy = decode_cell_id("node")
    return patches.select(
        *image,
        anchor_cx.alias("anchor_cx"),
        anchor_cy.alias("anchor_cy"),
        "class_code",
        *sum_cols,
    )


def _sieve_tile(cells: pd.DataFrame, *, min_cells: int, side: int) -> pd.DataFrame:
    cells = cells.sort_values("place", ignore_index=True)
    class_code = cells["class_code"].to_numpy()
    patch_id = label_local_components(
        len(cells), *_find_neighbour_pairs(cells, EDGE_STEPS)
    )
    is_small = np.bincount(patch_id)[patch_id] < min_cells

    boundary_pairs = _find_neighbour_pairs(cells, EDGE_STEPS, same_class=False)
    src, dst = np.hstack([boundary_pairs, boundary_pairs[::-1]])
    shared_edges = np.zeros((len(cells), class_code.max() + 1), dtype=np.int64)
    np.add.at(
        shared_edges, (patch_id[src], class_code[dst]), is_small[src] & ~is_small[dst]
    )
    sieved_code = np.where(
        shared_edges.any(axis=1)[patch_id],
        shared_edges.argmax(axis=1)[patch_id],
        class_code,
    )

    in_tile = (cells["cx"] // side == cells["tile_x"]) & (
        cells["cy"] // side == cells["tile_y"]
    )
    return cells.assign(is_small=is_small, sieved_code=sieved_code)[in_tile].drop(
        columns=["place", "tile_x", "tile_y"]
    )


def sieve(cells: DataFrame, image: Sequence[str], min_cells: int) -> DataFrame:
    """Assign each cell a ``sieved_code`` and flag it ``is_small`` if its patch has fewer than ``min_cells`` cells.

    A small patch is reassigned to the class whose large patches share the most edges with it, with ties broken by
    lowest code. It is unchanged if it has no large neighbour. The result depends only on cells within a distance
    of twice ``min_cells``, so a single shuffle is sufficient.
    """
    if not 1 <= min_cells <= MAX_SIEVE_CELLS:
        raise ValueError(
            f"The smallest patch to keep must have 1 to {MAX_SIEVE_CELLS} cells, not {min_cells}"
        )
    cells = cells.select(*image, "cx", "cy", "class_code")
    schema = cells.selectExpr(
        "*", "true AS is_small", "class_code AS sieved_code"
    ).schema
    kernel = partial(_sieve_tile, min_cells=min_cells, side=TILE_SIDE)
    tiles = group_by_tile(
        cells.select("*", encode_cell_id()), image, TILE_SIDE, rim=2 * (min_cells - 1)
    )
    return tiles.applyInPandas(lambda tile: kernel(tile), schema)
