from collections import Counter, deque

import numpy as np
import pytest

from coverloom.operators import components, distance, patches
from coverloom.operators.metrics import accuracy, class_report, cross_tabulate
from coverloom.plans import maps
from coverloom.runtime import create_local_df
from coverloom.vocabulary import CLASSES
from tests.support import (
    field_sample,
    map_cell,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

FOUR_NEIGHBOUR_OFFSETS = [(1, 0), (-1, 0), (0, 1), (0, -1)]
EIGHT_NEIGHBOUR_OFFSETS = [*FOUR_NEIGHBOUR_OFFSETS, (1, 1), (1, -1), (-1, 1), (-1, -1)]


def test_metrics_for_known_confusion_matrix(spark):
    # Rows are actual classes; columns are predicted classes.
    counts = np.array(
        [[1950, 9, 21, 20], [9, 1985, 6, 0], [3, 1, 1996, 0], [73, 1, 1, 1925]]
    )
    rows = [(*pair, n) for pair, n in np.ndenumerate(counts)]
    pairs_df = create_local_df(spark, rows, "actual int, predicted int, n bigint")
    matrix_df = cross_tabulate(pairs_df, [], weight="n")
    assert accuracy(matrix_df).first() == pytest.approx((8000, 7856, 0.982, 0.982))
    report = {row.entry: row[1:] for row in class_report(matrix_df).collect()}
    assert [report[name] for name in CLASSES] == [
        pytest.approx((0.958231, 0.975, 0.966543, 2000), abs=1e-6),
        pytest.approx((0.994489, 0.9925, 0.993493, 2000), abs=1e-6),
        pytest.approx((0.986166, 0.998, 0.992048, 2000), abs=1e-6),
        pytest.approx((0.989717, 0.9625, 0.975919, 2000), abs=1e-6),
    ]
    assert report["macro avg"][2:] == pytest.approx((0.982001, 8000), abs=1e-6)


def test_metrics_are_zero_when_denominator_is_zero(spark):
    matrix_df = cross_tabulate(
        create_local_df(spark, [(0, 0), (0, 1), (2, 0)], "actual int, predicted int"),
        [],
    )
    assert matrix_df.count() == 16
    assert collect_sorted_rows(class_report(matrix_df))[:3] == [
        ("Barren", 0.5, 0.5, 0.5, 2),
        ("Builtup", 0, 0, 0, 0),
        ("Vegetation", 0, 0, 0, 1),
    ]
    assert accuracy(matrix_df).first().balanced_accuracy == 0.25


def test_confusion_matrix_excludes_unmatched_samples_cells_and_years(spark, tables):
    cells = [
        map_cell(0, 0, 3),
        map_cell(1, 0, 0),
        map_cell(0, 0, 0, 2014),
        map_cell(1, 0, 0, 2024),
    ]
    join_keys = [
        (2019, 0, 0),
        (2019, 0, 0),
        (2019, 5, 0),
        (2019, None, None),
        (2021, 0, 0),
        (2024, 0, 0),
    ]
    samples = [
        field_sample(n, "Barren", obs_year=year, cx=x, cy=y)
        for n, (year, x, y) in enumerate(join_keys)
    ]
    matrix = collect_sorted_rows(
        maps.confusion_matrix(spark, tables(cover_maps=cells, field_samples=samples))
    )
    assert matrix == [
        (2019, a, b, 2 if (a, b) == ("Barren", "Water") else 0)
        for a in CLASSES
        for b in CLASSES
    ]


@pytest.mark.parametrize("rows", [[], [(0, None), (None, 1)]])
def test_ungrouped_crosstab_without_valid_pairs_is_zero_filled(spark, rows):
    matrix_df = cross_tabulate(
        create_local_df(spark, rows, "actual int, predicted int"), []
    )
    assert collect_sorted_rows(matrix_df) == [
        (a, b, 0) for a in CLASSES for b in CLASSES
    ]


def test_area_estimates_adjust_for_misclassification(spark, tables):
    cells = [
        map_cell(x, 0, 2 if x < 300 else 3, year)
        for x in range(400)
        for year in (2014, 2019, 2024)
    ]
    labels = {
        0: "Vegetation",
        1: "Vegetation",
        2: "Vegetation",
        3: "Barren",
        300: "Water",
        301: "Water",
        302: "water",
    }
    samples = [field_sample(x, label, cx=x, cy=0) for x, label in labels.items()] * 2
    samples += [
        field_sample(1_000, "Builtup", obs_year=2024, cx=0, cy=0),
        field_sample(1_001, "Water"),
    ]
    margin = pytest.approx(1.96 * 3 * 0.25)
    assert collect_sorted_rows(
        maps.class_area_estimates(
            spark, tables(cover_maps=cells, field_samples=samples)
        )
    ) == [
        (2019, "Barren", 0, 0.75, margin),
        (2019, "Builtup", 0, 0, 0),
        (2019, "Vegetation", 3, 2.25, margin),
        (2019, "Water", 1, 1, 0),
        (2024, "Barren", 0, 0, None),
        (2024, "Builtup", 0, 3, None),
        (2024, "Vegetation", 3, 0, None),
        (2024, "Water", 1, 1, None),
    ]


@pytest.fixture(scope="module")
def tangled_maps(tmp_path_factory) -> str:
    """Write maps with noise and gaps near the origin, a distant patch, a winding corridor and a year without water."""
    rng = np.random.default_rng(7)
    codes = [0, 1, 2, 3, 255, None]
    probs = {2019: [0.2, 0.05, 0.7, 0.01, 0.02, 0.02], 2024: [0.2, 0.6, 0.2, 0, 0, 0]}
    cells = [
        map_cell(x, y, codes[rng.choice(6, p=probs[year])], year, district_id=x // 9)
        for year in probs
        for x in range(-25, 25)
        for y in range(-20, 20)
        if rng.random() < 0.85
    ]
    cells += [map_cell(-70_001 + x, 3_000, 2, year) for x in range(3) for year in probs]
    corridor = [
        (x, y)
        for x in range(20)
        for y in range(7)
        if y % 2 == 0 or x == (19 if y % 4 == 1 else 0)
    ]
    cells += [map_cell(x, y, 3 if (x, y) == (0, 0) else 0, 2014) for x, y in corridor]
    return write_tables(tmp_path_factory.mktemp("maps"), cover_maps=cells)


@pytest.fixture(params=["sample maps", "tangled maps in tiny tiles", "no maps"])
def map_dir(request, data_dir, tangled_maps, tables, monkeypatch) -> str:
    if request.param == "sample maps":
        return data_dir
    monkeypatch.setattr(patches, "TILE_SIDE", 6)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    monkeypatch.setattr(distance, "TILE_SIDE", 8)
    monkeypatch.setattr(distance, "TILE_RIM", 1)
    return tables(cover_maps=[]) if request.param == "no maps" else tangled_maps


def sheets(input_dir: str) -> dict[int, dict]:
    grids_by_year = {}
    for row in run_sql(input_dir, "FROM cover_maps").to_pylist():
        grids_by_year.setdefault(row["obs_year"], {})[row["cx"], row["cy"]] = row[
            "class_code"
        ]
    return grids_by_year


def compute_shortest_distances(sources, cells, offsets) -> dict:
    """Return each reachable cell's distance in steps from the nearest source, using breadth-first search."""
    distances = dict.fromkeys(sources, 0)
    queue = deque(distances)
    while queue:
        x, y = queue.popleft()
        for neighbour in ((x + dx, y + dy) for dx, dy in offsets):
            if neighbour in cells and neighbour not in distances:
                distances[neighbour] = distances[x, y] + 1
                queue.append(neighbour)
    return distances


def find_connected_components(cells: set, offsets) -> list[set]:
    connected_components, unvisited = [], set(cells)
    while unvisited:
        connected_components.append(
            set(compute_shortest_distances([unvisited.pop()], cells, offsets))
        )
        unvisited -= connected_components[-1]
    return connected_components


def test_patches_match_flood_fill(spark, map_dir):
    def compute_perimeter(patch: set) -> int:
        return sum(
            10
            for x, y in patch
            for dx, dy in FOUR_NEIGHBOUR_OFFSETS
            if (x + dx, y + dy) not in patch
        )

    expected = [
        (year, *min(patch), code, len(patch), compute_perimeter(patch))
        for year, grid in sheets(map_dir).items()
        for code in range(4)
        for patch in find_connected_components(
            {cell for cell in grid if grid[cell] == code}, FOUR_NEIGHBOUR_OFFSETS
        )
    ]
    assert collect_sorted_rows(maps.cover_patches(spark, map_dir)) == sorted(expected)


def test_growth_patches_match_flood_fill(spark, map_dir):
    before, after = (sheets(map_dir).get(year, {}) for year in (2019, 2024))
    growth_cells = {
        cell for cell in after if after[cell] == 1 and before.get(cell) in (0, 2, 3)
    }
    expected = [
        (
            *min(patch),
            len(patch),
            *[sum(before[cell] == code for cell in patch) for code in (0, 2, 3)],
            any(
                before.get((x + dx, y + dy)) == 1
                for x, y in patch
                for dx, dy in EIGHT_NEIGHBOUR_OFFSETS
            ),
        )
        for patch in find_connected_components(growth_cells, EIGHT_NEIGHBOUR_OFFSETS)
    ]
    assert collect_sorted_rows(maps.builtup_growth_patches(spark, map_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("min_cells", [1, 4])
def test_sieve_filter_matches_flood_fill(spark, map_dir, min_cells):
    expected = []
    for year, grid in sheets(map_dir).items():
        all_patches = [
            patch
            for code in range(4)
            for patch in find_connected_components(
                {cell for cell in grid if grid[cell] == code}, FOUR_NEIGHBOUR_OFFSETS
            )
        ]
        retained_cells = {
            cell for patch in all_patches if len(patch) >= min_cells for cell in patch
        }
        for patch in all_patches:
            neighbours = [
                (x + dx, y + dy)
                for x, y in patch - retained_cells
                for dx, dy in FOUR_NEIGHBOUR_OFFSETS
            ]
            edge_counts = Counter(
                grid[cell] for cell in neighbours if cell in retained_cells
            )
            code = max(
                sorted(edge_counts), key=edge_counts.get, default=grid[min(patch)]
            )
            expected += [
                (year, *cell, grid[cell], cell not in retained_cells, code)
                for cell in patch
            ]
    assert collect_sorted_rows(
        maps.small_patch_sieve(spark, map_dir, min_cells=min_cells)
    ) == sorted(expected)


def test_distances_match_breadth_first_search(spark, map_dir):
    expected = []
    for year, grid in sheets(map_dir).items():
        distances = compute_shortest_distances(
            [cell for cell in grid if grid[cell] == 3], grid, FOUR_NEIGHBOUR_OFFSETS
        )
        expected += [
            (year, *cell, 10 * distances[cell] if cell in distances else None)
            for cell in grid
        ]
    assert collect_sorted_rows(maps.distance_to_water(spark, map_dir)) == sorted(
        expected
    )
