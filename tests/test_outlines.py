import numpy as np
import pytest

from coverloom.operators import outlines
from coverloom.plans import labels, maps
from tests.support import map_cell, collect_sorted_rows

# Maps each neighbour offset to the (start, end) corners of the shared edge, directed so the cell is on its left.
CELL_EDGES_BY_OFFSET = {
    (0, -1): ((0, 0), (1, 0)),
    (1, 0): ((1, 0), (1, 1)),
    (0, 1): ((1, 1), (0, 1)),
    (-1, 0): ((0, 1), (0, 0)),
}


def find_connected_components(cells: set) -> list[set]:
    components, cells = [], set(cells)
    while cells:
        component = [cells.pop()]
        for x, y in component:
            neighbours = cells & {(x + dx, y + dy) for dx, dy in CELL_EDGES_BY_OFFSET}
            cells -= neighbours
            component += neighbours
        components.append(set(component))
    return components


def border(component: set, adjacent_region: set) -> list[tuple[int, int]]:
    """Return the corner vertices, in metres, of the single ring between a component and an adjacent region."""
    next_vertex = {
        (x + start[0], y + start[1]): (x + end[0], y + end[1])
        for x, y in component
        for (dx, dy), (start, end) in CELL_EDGES_BY_OFFSET.items()
        if (x + dx, y + dy) in adjacent_region
    }
    ring = [min(next_vertex)]
    while len(ring) < len(next_vertex):
        ring.append(next_vertex[ring[-1]])
    corners = [
        vertex
        for prev, vertex in zip(ring[-1:] + ring, ring)
        if all(np.subtract(next_vertex[vertex], prev))
    ]
    return [(10 * x, 10 * y) for x, y in corners + corners[:1]]


def polygonize_brute_force(codes: dict, year: int):
    padded_grid = {(x, y) for x in range(-14, 14) for y in range(-14, 14)}
    for code in range(4):
        for component in find_connected_components(
            {cell for cell in codes if codes[cell] == code}
        ):
            for ring_no, ring in enumerate(
                sorted(
                    border(component, region)
                    for region in find_connected_components(padded_grid - component)
                )
            ):
                signed_area = (
                    sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:]))
                    // 2
                )
                yield year, *min(component), ring_no, code, signed_area, *map(
                    list, zip(*ring)
                )


@pytest.mark.parametrize("tile_side", [4, 256])
def test_rings_match_brute_force_across_tile_boundaries(
    spark, tables, monkeypatch, tile_side
):
    monkeypatch.setattr(outlines, "TILE_SIDE", tile_side)
    rng = np.random.default_rng(tile_side)
    codes_by_year = {
        year: {
            (x - 12, y - 12): int(rng.choice([2, 3, 255], p=probabilities))
            for x, y in np.ndindex(24, 24)
        }
        for year, probabilities in ((2019, (0.7, 0.25, 0.05)), (2024, (0.5, 0.5, 0)))
    }
    cells = [
        map_cell(*cell, code, year)
        for year, codes in codes_by_year.items()
        for cell, code in codes.items()
    ]
    expected = sorted(
        ring
        for year, codes in codes_by_year.items()
        for ring in polygonize_brute_force(codes, year)
    )
    assert max(ring[3] for ring in expected) > 10
    assert (
        collect_sorted_rows(maps.cover_map_polygons(spark, tables(cover_maps=cells)))
        == expected
    )


def test_exported_polygons_can_be_ingested_as_label_files(spark, tables, output_dir):
    island = [map_cell(x, y, 0 if (x, y) == (1, 1) else 3) for x, y in np.ndindex(3, 3)]
    rings_df = maps.cover_map_polygons(spark, tables(cover_maps=island), output_dir)
    assert collect_sorted_rows(rings_df, "class_code", "ring_no", "area_m2") == [
        (0, 0, 100),
        (3, 0, 900),
        (3, 1, -100),
    ]
    assert collect_sorted_rows(
        labels.label_file_ingest(spark, output_dir).drop("file_id", "feature_no")
    ) == [
        ("Barren", 32643, 1, 5, 10, 10, 20, 20),
        ("Water", 32643, 2, 10, 0, 0, 30, 30),
    ]


def test_empty_map_has_no_rings(spark, tables):
    assert maps.cover_map_polygons(spark, tables(cover_maps=[])).isEmpty()
