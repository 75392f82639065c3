"""Small test cases with hand-computed results, covering each job's ties, nulls and boundary conditions."""

import math
from datetime import date

import numpy as np
import pytest

from coverloom.plans import composites, images, labels, maps, rasters, samples, scenes
from tests.support import (
    area,
    box,
    field_sample,
    image_pixel,
    map_cell,
    polygon,
    raster,
    collect_sorted_rows,
    scene,
    scene_pixel,
    score,
    write_rasters,
)


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row, abs=1e-7) for row in rows]


def test_coverage_deduplicates_pixels_and_measures_gaps_between_distinct_days(
    spark, tables
):
    scene_dates = {
        1: "2019-01-01",
        2: "2019-01-01 23:00",
        3: "2019-01-11",
        4: "2019-02-10",
        5: "2019-03-01",
        6: "2019-12-30",
    }
    pixels = [scene_pixel(scene_id, 0, 0, None) for scene_id in (*scene_dates, 7)] + [
        scene_pixel(1, 1, 0),
        scene_pixel(1, 2, 0),
    ]
    scores = [
        score(pixel, 0.59 if pixel["scene_id"] == 5 else 0.6) for pixel in pixels[:-1]
    ]
    catalogue = [
        *map(scene, scene_dates, scene_dates.values()),
        scene(7, cloudy_pct=2.0),
    ]
    input_dir = tables(scenes=catalogue, scene_pixels=pixels * 2, cloud_scores=scores)
    assert collect_sorted_rows(scenes.clear_observation_coverage(spark, input_dir)) == [
        (2019, 0, 0, 5, 4, date(2019, 1, 1), date(2019, 2, 10), 30),
        (2019, 1, 0, 1, 1, date(2019, 1, 1), date(2019, 1, 1), None),
        (2019, 2, 0, 1, 0, None, None, None),
    ]


def test_sweep_cloud_threshold_is_exclusive_and_score_threshold_is_inclusive(
    spark, tables
):
    pixels = [
        scene_pixel(1, 0, 0),
        scene_pixel(2, 0, 0),
        scene_pixel(2, 1, 0),
        scene_pixel(3, 5, 5),
    ]
    input_dir = tables(
        scenes=[
            scene(1, cloudy_pct=1.9),
            scene(2, cloudy_pct=10.0),
            scene(3, cloudy_pct=None),
        ],
        scene_pixels=pixels * 2,
        cloud_scores=map(score, pixels, (0.7, 0.8, 0.5, 1.0)),
    )
    counts = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(scenes.cloud_threshold_sweep(spark, input_dir))
    }
    assert len(counts) == 24 and counts[2024, 30, 50] == counts[2019, 2, 80] == (
        0,
        0,
        0,
    )
    assert (
        counts[2019, 2, 70] == counts[2019, 10, 50] == counts[2019, 30, 80] == (1, 1, 1)
    )
    assert (counts[2019, 30, 50], counts[2019, 30, 60]) == ((3, 2, 2), (2, 2, 1))


def test_monthly_ndvi_is_mean_of_cell_medians(spark, tables):
    pixels = [
        scene_pixel(1, 0, 0, b4=100, b8=300),
        scene_pixel(2, 0, 0, b4=100, b8=100),
        scene_pixel(1, 1, 0, b4=0, b8=5),
        scene_pixel(1, 2, 0, b4=0, b8=0),
        scene_pixel(3, 0, 0, b8=None),
    ]
    input_dir = tables(
        scenes=[
            scene(1, "2021-03-01", 90.0),
            scene(2, "2021-03-31 23:59:59"),
            scene(3, "2021-04-01"),
        ],
        scene_pixels=pixels + pixels[:1],
        cloud_scores=map(score, pixels),
        study_areas=[
            area(1, box(0, 0, 0.001, 0.001)),
            area(2, box(0, 0, 0.00005, 0.001)),
        ],
    )
    march = date(2021, 3, 1)
    assert collect_sorted_rows(composites.monthly_area_ndvi(spark, input_dir)) == [
        (1, march, 2, 0.625),
        (2, march, 1, 0.25),
    ]


def test_gap_fill_falls_back_to_cloudier_scenes_per_band(spark, tables):
    pixels = [
        scene_pixel(1, 0, 0, 1000, b2=None, b3=None),
        scene_pixel(2, 0, 0, 2000, b3=None),
        scene_pixel(3, 0, 0, 5000, b3=None),
        scene_pixel(3, 1, 0, 0),
    ]
    catalogue = [scene(1), scene(2, cloudy_pct=2.0), scene(3, cloudy_pct=None)]
    input_dir = tables(
        scenes=catalogue, scene_pixels=pixels, cloud_scores=map(score, pixels)
    )
    filled_df = composites.composite_gap_fill(spark, input_dir)
    assert collect_sorted_rows(filled_df, "gx", "n_filled", "b1", "b2", "b3") == [
        (0, 1, 0.1, 0.35, None),
        (1, 12, 0, 0, 0),
    ]


def test_coarse_bands_are_resampled_to_red_band_grid(spark, tmp_path, output_dir):
    input_dir = write_rasters(
        tmp_path / "input",
        raster(1, [[[1, 2, 3, np.nan, 5]]], kind="native", band_names=["B4"]),
        raster(
            2, [[[0, 8]], [[0, 8]]], kind="native", band_names=["B11", "B8"], res=20.0
        ),
        raster(3, [[[9, 9]]], kind="native", band_names=["B11"], res=20.0),
        raster(4, [[[1]]], kind="native", band_names=["B2"], layer_id=2),
    )
    assert collect_sorted_rows(
        rasters.raster_align_bands(spark, input_dir, output_dir),
        "px_col",
        "b2",
        "b4",
        "b8",
        "b11",
    ) == [
        (0, None, 1, 0, 0),
        (1, None, 2, 0, 2),
        (2, None, 3, 8, 6),
        (3, None, None, 8, 8),
        (4, None, 5, None, None),
    ]
    headers_df = spark.read.parquet(f"{output_dir}/headers")
    assert collect_sorted_rows(
        headers_df, "layer_id", "epsg", "x0", "res", "width", "height"
    ) == [(1, 32643, 500_000, 10, 5, 1)]


def test_raster_metadata_excludes_padding_nodata_and_duplicates(spark, tmp_path):
    header, blocks = raster(
        1,
        [[[1, -9, np.nan], [2, 6, -9]], [[-9] * 3] * 2],
        2,
        nodata=-9.0,
        x0=100.0,
        y0=50.0,
    )
    assert collect_sorted_rows(
        rasters.raster_metadata(
            spark, write_rasters(tmp_path, (header, blocks + blocks[:1]))
        )
    ) == [
        (1, 1, "B1", 32643, 10, 3, 2, 100, 30, 130, 50, 3, 0.5, 1, 6, 3),
        (1, 2, "B2", 32643, 10, 3, 2, 100, 30, 130, 50, 0, 0, None, None, None),
    ]


def test_mosaic_grid_rounds_offsets_half_up_and_reports_first_mismatch(spark, tmp_path):
    one_band = np.ones((1, 2, 3))
    two_bands = np.ones((2, 2, 3))
    files = [
        raster(1, one_band, x0=0.0, y0=100.0),
        raster(2, one_band, x0=25.0, y0=114.0),
    ]
    for layer, overrides in (
        (2, {"epsg": 4326, "res": 1.0}),
        (3, {"res": 20.0}),
        (4, {}),
    ):
        files += [
            raster(10 * layer, one_band, layer_id=layer),
            raster(10 * layer + 1, two_bands, layer_id=layer, **overrides),
        ]
    grid = collect_sorted_rows(
        rasters.mosaic_grid(spark, write_rasters(tmp_path, *files))
    )
    assert grid[:2] == [
        (1, 1, "ok", 0, 114, 6, 3, 0, 1),
        (2, 1, "ok", 0, 114, 6, 3, 3, 0),
    ]
    assert [row[2:] for row in grid[2::2]] == [
        (f"mixed_{mismatch}", *[None] * 6) for mismatch in ("crs", "res", "bands")
    ]


def test_bands_to_wide_matches_exact_band_names(spark, tmp_path):
    values = [[[1, np.nan, np.nan]], [[2, 2, 2]], [[3, 4, np.nan]]]
    wide_df = rasters.bands_to_wide(
        spark,
        write_rasters(tmp_path, raster(1, values, band_names=["B8A", "b2", "B1"])),
    )
    assert collect_sorted_rows(wide_df, "px_col", "b1", "b2", "b8a") == [
        (0, 3, None, 1),
        (1, 4, None, None),
    ]


def test_percentile_clamp_is_per_image_and_band_and_preserves_missing_values(
    spark, tables
):
    pixels = [
        image_pixel(x, 0, value, b2=7.0)
        for x, value in enumerate([0.0, 10.0, 110.0, None, np.nan])
    ]
    clamped_df = images.percentile_clamp(
        spark, tables(image_pixels=[*pixels, image_pixel(9, 0, -5.0, obs_year=2024)])
    )
    expected = approx_rows(
        (0, 0.2, 7), (1, 10, 7), (2, 108, 7), (3, None, 7), (4, None, 7), (9, -5, -5)
    )
    assert collect_sorted_rows(clamped_df, "cx", "b1", "b2") == expected


def test_focal_texture_is_per_image_and_skips_missing_values(spark, tables):
    pixels = [
        image_pixel(-1, 0, 1.0),
        image_pixel(0, 0, np.nan),
        image_pixel(1, 1, 3.0),
        image_pixel(0, 0, None, 2),
    ]
    assert collect_sorted_rows(
        images.focal_texture(spark, tables(image_pixels=pixels))
    ) == [
        (1, 2019, -1, 0, 1, 1, 0, 0),
        (1, 2019, 0, 0, 2, 2, 1, 2),
        (1, 2019, 1, 1, 1, 3, 0, 0),
        (2, 2019, 0, 0, 0, None, None, None),
    ]


def test_gradient_requires_all_neighbours_but_not_centre_pixel(spark, tables):
    # NDVI is 1 in the east (a division by zero), 0.5 in the north-west, null at the centre, and 0 elsewhere.
    overrides = {(1, 0): {"b4": -0.1}, (-1, 1): {"b8": 0.3}, (0, 0): {"b8": None}}
    pixels = [
        image_pixel(x, y, **overrides.get((x, y), {}))
        for x in (-1, 0, 1)
        for y in (-1, 0, 1)
    ]
    gradients = collect_sorted_rows(
        images.edge_strength(spark, tables(image_pixels=pixels)),
        "grad_x",
        "grad_y",
        "magnitude",
    )
    assert gradients == [(None, None, None)] * 8 + approx_rows(
        (1.5, 0.5, math.sqrt(2.5))
    )


def test_two_date_samples_require_both_years_from_same_site(spark, tables):
    pixels = [image_pixel(x, 0, 0.1) for x in range(3)] + [
        image_pixel(0, 0, 0.2, 1, 2024)
    ]
    pixels += [
        image_pixel(1, 0, 0.2, 1, 2024, b9=np.nan),
        image_pixel(2, 0, 0.2, 2, 2024),
    ]
    polygons = [
        polygon(i, label, box(1, 1, 29, 9))
        for i, label in enumerate(["Water", "Water", "water", None])
    ]
    paired_df = labels.two_date_samples(
        spark, tables(image_pixels=pixels, label_polygons=polygons)
    )
    assert collect_sorted_rows(paired_df, "cx", "label", "b1_t1", "b1_t2") == [
        (0, "Water", 0.1, 0.2),
        (0, "water", 0.1, 0.2),
    ]


def test_zonal_stats_include_pixels_touching_polygon_boundary(spark, tables):
    pixels = [
        image_pixel(0, 0, b8=0.3),
        image_pixel(1, 0, 0.0),
        image_pixel(2, 0, b8=-0.1),
        image_pixel(3, 0),
    ]
    polygons = [
        polygon(1, None, box(1, 1, 20, 9)),
        polygon(2, "Water", box(11, 1, 19, 9)),
    ]
    polygons.append(polygon(3, "off the image", box(1, 51, 9, 59)))
    stats_df = labels.polygon_zonal_stats(
        spark, tables(image_pixels=pixels, label_polygons=polygons)
    )
    expected = approx_rows(
        (1, 1, 2019, None, 3, 2, -1, 0.5, -0.25, 0.75),
        (2, 1, 2019, "Water", 1, 0, *[None] * 4),
    )
    assert collect_sorted_rows(stats_df) == expected


def test_disjoint_polygons_conflict_when_they_share_a_cell(spark, tables):
    lake = box(1, 1, 19, 3)
    polygons = [
        polygon(5, "Water", lake),
        polygon(1, "Water", lake),
        polygon(3, "water", box(1, 7, 29, 9)),
    ]
    polygons += [polygon(4, None, lake), polygon(6, "Barren", box(30, 10, 35, 15))]
    assert collect_sorted_rows(
        labels.label_conflicts(spark, tables(label_polygons=polygons))
    ) == [
        (1, 3, "Water", "water", 2),
        (3, 5, "water", "Water", 2),
        (3, 6, "water", "Barren", 1),
    ]


def test_labels_are_encoded_in_code_point_order(spark, tables):
    class_names = ["water", "Water", "Water", "Étang", " Water", None]
    rows = [field_sample(i, label, None) for i, label in enumerate(class_names)]
    assert collect_sorted_rows(
        samples.class_counts_and_codes(spark, tables(field_samples=rows * 2))
    ) == [
        (" Water", 0, 1, 0.2),
        ("Water", 1, 2, 0.4),
        ("water", 2, 1, 0.2),
        ("Étang", 3, 1, 0.2),
    ]


def test_class_signatures_exclude_duplicate_and_incomplete_samples(spark, tables):
    rows = [
        field_sample(i, "Water", value) for i, value in enumerate([-1.0, 0.0, 1.0, 4.0])
    ]
    rows += [
        rows[3],
        field_sample(8, "Water", 9.0, b2=np.nan),
        field_sample(9, "water", 9.0),
    ]
    signatures = collect_sorted_rows(
        samples.class_signatures(spark, tables(field_samples=rows))
    )
    assert len(signatures) == 12
    assert signatures[:1] == approx_rows(
        ("Water", "b1", 4, 1, math.sqrt(3.5), -0.25, 0.5, 1.75)
    )


def test_district_area_totals_include_unmapped_cells(spark, tables):
    cells = [
        *(map_cell(x, 0, code) for x, code in enumerate([3, None, 255, -1])),
        map_cell(9, 0, 0, district_id=2),
    ]
    assert collect_sorted_rows(
        maps.class_area_totals(spark, tables(cover_maps=cells))
    ) == [
        (1, 2019, "Unmapped", 3, 0.03, 0.75),
        (1, 2019, "Water", 1, 0.01, 0.25),
        (2, 2019, "Barren", 1, 0.01, 1),
    ]


def test_change_matrix_groups_by_district_of_later_year(spark, tables):
    transitions = [(2, 1), (2, 2), (2, 2), (2, 2), (2, None), (255, 1)]
    cells = [
        cell
        for x, (old, new) in enumerate(transitions)
        for cell in (map_cell(x, 0, old), map_cell(x, 0, new, 2024, 7))
    ]
    input_dir = tables(cover_maps=[*cells, map_cell(9, 0, 3)])
    matrix = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(maps.change_matrix(spark, input_dir))
    }
    assert len(matrix) == 16 and matrix[7, "Water", "Water"] == (0, 0, None)
    actual = [
        matrix[7, "Vegetation", to_class]
        for to_class in ("Barren", "Builtup", "Vegetation")
    ]
    assert actual == [(0, 0, 0), (1, 0.01, 0.25), (3, 0.03, 0.75)]


def test_trajectories_skip_unmapped_years(spark, tables):
    histories = [
        (2, 0, 2),
        (2, 0, 2),
        (2, 0, 1),
        (2, None, 2),
        (255, 3, 1),
        (None, None, None),
    ]
    years = (2014, 2019, 2024)
    cells = [
        map_cell(x, 0, code, year)
        for x, codes in enumerate(histories)
        for code, year in zip(codes, years)
    ]
    assert collect_sorted_rows(
        maps.change_trajectories(spark, tables(cover_maps=cells))
    ) == [
        ("2014:2>2019:0>2024:1", 1, 2, 2019, False),
        ("2014:2>2019:0>2024:2", 2, 2, 2019, True),
        ("2014:2>2024:2", 1, 0, None, False),
        ("2019:3>2024:1", 1, 1, 2024, False),
    ]


def test_majority_filter_breaks_ties_by_current_class_then_lowest_code(spark, tables):
    codes = {
        (0, 0): 0,
        (-1, -1): 3,
        (-1, 1): 3,
        (1, -1): 2,
        (1, 1): 2,
        (0, 1): 255,
        (0, -1): None,
    }
    cells = [map_cell(x, y, code, district_id=x) for (x, y), code in codes.items()] + [
        map_cell(1, 0, 3, 2024)
    ]
    assert collect_sorted_rows(
        maps.majority_filter(spark, tables(cover_maps=cells))
    ) == [
        (2019, -1, -1, 3, 3, 1),
        (2019, -1, 1, 3, 3, 1),
        (2019, 0, 0, 0, 2, 2),
        (2019, 1, -1, 2, 2, 1),
        (2019, 1, 1, 2, 2, 1),
        (2024, 1, 0, 3, 3, 1),
    ]
