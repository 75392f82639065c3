"""Trace the boundaries of connected patches as rings of corner vertices.

Boundaries follow cell edges with the patch on the left, so exterior rings run anticlockwise and holes clockwise.
Each tile traces its own edges into *arcs*. Most arcs close within their tile. The rest are linked across tile
borders, and the connected components of those links form the remaining rings.

Where two cells of one class touch only at a corner, tracing crosses between them if they belong to the same patch.
This cannot always be determined within a tile, in which case the arc ends and records both candidate successors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    coalesce,
    collect_list,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    transform,
)

from coverloom.operators.components import connected_components
from coverloom.operators.neighbourhood import group_by_tile
from coverloom.operators.patches import (
    EAST,
    NORTH,
    decode_cell_id,
    encode_cell_id,
    resolve_fragment_anchors,
    label_tile_components,
)
from coverloom.operators.ranking import with_running_totals
from coverloom.runtime import materialize_table
from coverloom.vocabulary import METRE_GRID

TILE_SIDE = 256

# Indexed by cell side (south, east, north, west): the cell ID offset along the side, and the offset to its start vertex.
_ALONG = np.array([EAST, NORTH, -EAST, -NORTH])
_START = np.array([0, EAST, EAST + NORTH, NORTH])
_ARCS = (
    "class_code int, node bigint, corners array<bigint>, place bigint, side int, "
    "next_place bigint, next_side int, diagonal_place bigint, is_undecided boolean, is_closed boolean"
)


def _iter_paths_and_cycles(
    successor: list[int], has_predecessor: np.ndarray
) -> Iterator[list[int]]:
    """Yield the paths of a successor list, then its cycles. A value of -1 means no successor."""
    visited = [False] * len(successor) + [True]
    for idx in np.argsort(has_predecessor, kind="stable").tolist():
        path = []
        while not visited[idx]:
            visited[idx] = True
            path.append(idx)
            idx = successor[idx]
        if path:
            yield path


def _trace_tile_arcs(
    cells: pd.DataFrame, *, image: Sequence[str], tile_side: int
) -> pd.DataFrame:
    """Trace the arcs of a tile with a one-cell halo. Each arc records its first edge and the edge after its last."""
    cells = cells.sort_values("place", ignore_index=True)
    cell_id = cells["place"].to_numpy()
    class_code = cells["class_code"].to_numpy()
    in_tile = (
        (cells["cx"] // tile_side == cells["tile_x"])
        & (cells["cy"] // tile_side == cells["tile_y"])
    ).to_numpy()
    node = cell_id.copy()
    node[in_tile] = label_tile_components(cells[in_tile])
    on_border = (cells[["cx", "cy"]] % tile_side).isin([0, tile_side - 1]).any(axis=1)
    may_span_tiles = np.isin(node, node[on_border])

    def find_same_class_neighbour(cell: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the index of the same-class cell at the given offset, or -1 if there is none."""
        idx = np.minimum(
            np.searchsorted(cell_id, cell_id[cell] + offset), len(cell_id) - 1
        )
        return np.where(
            (cell_id[idx] == cell_id[cell] + offset)
            & (class_code[idx] == class_code[cell]),
            idx,
            -1,
        )

    cell, side = np.divmod(np.flatnonzero(np.repeat(in_tile, 4)), 4)
    is_boundary = find_same_class_neighbour(cell, _ALONG[side - 1]) < 0
    cell, side = cell[is_boundary], side[is_boundary]
    ahead = find_same_class_neighbour(cell, _ALONG[side])
    diagonal = find_same_class_neighbour(cell, _ALONG[side] + _ALONG[side - 1])
    turns_right = (diagonal >= 0) & ((ahead >= 0) | (node[diagonal] == node[cell]))
    is_ambiguous = (
        (diagonal >= 0) & ~turns_right & may_span_tiles[cell] & may_span_tiles[diagonal]
    )
    next_cell = np.select([turns_right, ahead >= 0], [diagonal, ahead], cell)
    next_side = np.select([turns_right, ahead >= 0], [side - 1, side], side + 1) % 4

    successor = np.searchsorted(4 * cell + side, 4 * next_cell + next_side)
    successor[is_ambiguous | ~in_tile[next_cell]] = -1
    paths = list(
        _iter_paths_and_cycles(
            successor.tolist(), np.isin(np.arange(len(cell)), successor)
        )
    )
    first, last = ([path[end] for path in paths] for end in (0, -1))
    end_vertex = (cell_id[cell] + _START[(side + 1) % 4]).tolist()
    is_turn = (next_side != side).tolist()
    arcs = {
        "class_code": class_code[cell[first]],
        "node": node[cell[first]],
        "corners": pd.Series(
            [[end_vertex[idx] for idx in path if is_turn[idx]] for path in paths],
            dtype=object,
        ),
        "place": cell_id[cell[first]],
        "side": side[first],
        "next_place": cell_id[next_cell[last]],
        "next_side": next_side[last],
        "diagonal_place": cell_id[diagonal[last]],
        "is_undecided": is_ambiguous[last],
        "is_closed": successor[last] >= 0,
    }
    return pd.DataFrame({**{name: cells[name].iloc[0] for name in image}, **arcs})


def _chain_arc_vertices(rings: pa.Array) -> pa.Array:
    """Concatenate the vertices of each ring's arcs in traversal order."""

    def iter_vertices(arcs: list[dict]) -> Iterator[int]:
        arcs_by_id, arc = {arc["node"]: arc for arc in arcs}, arcs[0]
        for _ in arcs:
            yield from arc["corners"]
            arc = arcs_by_id[arc["other"]]

    return pa.array(
        [list(iter_vertices(arcs.as_py())) for arcs in rings], pa.list_(pa.int64())
    )


def _stitch_rings(
    arcs: DataFrame, patch: Sequence[str], image: Sequence[str]
) -> DataFrame:
    """Stitch open arcs into rings. An ambiguous arc continues diagonally if an arc of the same patch starts there."""
    candidates_sql = """stack(2, 0, next_place, next_side,
                          1, if(is_undecided, diagonal_place, NULL), (next_side + 2) % 4) AS (rank, place, side)"""
    starts = arcs.selectExpr(*patch, "place", "side", "arc AS other")
    successors = arcs.selectExpr(*patch, "arc AS node", candidates_sql).join(
        starts, [*patch, "place", "side"]
    )
    links = materialize_table(
        successors.groupBy(*image, "node").agg(max_by("other", "rank").alias("other")),
        "arc-links",
    )
    linked_arcs = arcs.selectExpr(*patch, "arc AS node", "corners").join(
        links, [*image, "node"]
    )
    rings = linked_arcs.join(
        connected_components(links, image), [*image, "node"]
    ).groupBy(*patch, "component")
    ring_arcs = rings.agg(
        collect_list(struct("node", "other", "corners")).alias("arcs")
    )
    return ring_arcs.select(
        *patch, arrow_udf(_chain_arc_vertices, "array<bigint>")("arcs").alias("corners")
    )


def _coordinates(axis: int) -> Column:
    return transform(
        "corners",
        lambda vertex: decode_cell_id(vertex)[axis].cast("long") * METRE_GRID.size,
    )


def trace_patch_rings(cells: DataFrame, image: Sequence[str]) -> DataFrame:
    """Return one row per patch ring, with its ``eastings``, ``northings`` and ``area_m2``.

    Patches are defined as in ``find_connected_patches``. A ring starts and ends at its minimum (x, y) vertex, and
    ``ring_no`` is ordered by that vertex, so the exterior ring is 0. Holes have a negative area. Rings may touch
    each other at vertices, but no ring touches itself.
    """
    indexed_cells = cells.select(*image, "class_code", "cx", "cy", encode_cell_id())
    patch_keys = [*image, "anchor", "class_code"]
    schema = (
        "".join(f"{name} {dtype}, " for name, dtype in cells.select(*image).dtypes)
        + _ARCS
    )
    kernel = partial(_trace_tile_arcs, image=image, tile_side=TILE_SIDE)
    arcs = group_by_tile(indexed_cells, image, TILE_SIDE, rim=1).applyInPandas(
        lambda tile: kernel(tile), schema
    )
    arcs = arcs.join(
        resolve_fragment_anchors(cells, image, TILE_SIDE), [*image, "node"], "left"
    )
    arcs = arcs.withColumns(
        {"anchor": coalesce("anchor", "node"), "arc": monotonically_increasing_id()}
    )
    arcs = materialize_table(arcs, "arcs")

    closed_arcs = arcs.where("is_closed").select(*patch_keys, "corners")
    rings = closed_arcs.union(
        _stitch_rings(arcs.where("NOT is_closed"), patch_keys, image)
    )
    rings = materialize_table(rings.withColumn("start", array_min("corners")), "rings")
    start_pos = "int(array_position(corners, start))"
    area_term = "(x - eastings[0]) * (get(northings, i + 1) - northings[i])"
    return (
        with_running_totals(rings, [*image, "anchor"], ["start"], n_rings=lit(1))
        .withColumn(
            "corners",
            expr(
                f"concat(slice(corners, {start_pos}, size(corners)), slice(corners, 1, {start_pos}))"
            ),
        )
        .withColumns({"eastings": _coordinates(0), "northings": _coordinates(1)})
        .select(
            *image,
            *[
                axis.alias(name)
                for axis, name in zip(
                    decode_cell_id("anchor"), ("anchor_cx", "anchor_cy")
                )
            ],
            expr("int(n_rings - 1) AS ring_no"),
            "class_code",
            expr(
                f"aggregate(array_compact(transform(eastings, (x, i) -> {area_term})), 0L, (a, b) -> a + b) area_m2"
            ),
            "eastings",
            "northings",
        )
    )
