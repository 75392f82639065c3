import math

import numpy as np
import pytest

from coverloom.errors import ImageTooLargeError, ResumeConflictError
from coverloom.operators.composite import IncrementalMedianComposite
from coverloom.operators.resample import append_resampled_bands
from coverloom.operators.scenes import SceneCriteria
from coverloom.plans import composites, composites_sql, scenes, scenes_sql
from coverloom.plans.common_sql import ALL_BANDS, from_utm_sql
from coverloom.sources.images import ResumableExport
from coverloom.sources.outputs import Output, Release
from coverloom.sources.tables import read_table
from coverloom.vocabulary import IMAGE_KEY, METRE_GRID, Grid
from tests.support import (
    area,
    assert_same_rows,
    box,
    get_file_mtimes,
    image_pixel,
    collect_sorted_rows,
    run_sql,
    scene,
    scene_pixel,
    score,
    sql_value,
)


def test_periods_are_start_inclusive_and_end_exclusive(spark, tables):
    timestamps = [
        "2018-12-31 23:59:59",
        "2019-01-01",
        "2019-12-29 23:59:59",
        "2019-12-30",
        "2024-12-14",
        "2024-12-15",
    ]
    catalogue = [
        scene(scene_id, timestamp) for scene_id, timestamp in enumerate(timestamps)
    ]
    catalogue += [
        scene(10, cloudy_pct=2.0),
        scene(11, cloudy_pct=None),
        scene(12, cloudy_pct=1.99),
    ]
    filtered_df = scenes.scene_filter(
        spark, tables(scenes=catalogue, study_areas=[area(1, box(0, 0, 1, 1))])
    )
    assert collect_sorted_rows(filtered_df, "scene_id", "obs_year") == [
        (1, 2019),
        (2, 2019),
        (4, 2024),
        (12, 2019),
    ]


def test_footprints_must_intersect_study_area(spark, tables):
    l_shape = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4)]
    footprints = {
        "inside": box(0.4, 0.4, 0.45, 0.45),
        "around": box(-1, -1, 5, 5),
        "crossing without a vertex inside": box(2, -1, 2.1, 2),
        "touching a corner": box(4, 1, 5, 2),
        "along an edge": box(-1, 2, 0, 3),
        "in the notch": box(2, 2, 3, 3),
        "in line with an edge": box(4.5, 0, 5, 1),
    }
    catalogue = [
        scene(scene_id, footprint=ring)
        for scene_id, ring in enumerate(footprints.values())
    ]
    areas = [area(1, l_shape), area(2, [*l_shape, l_shape[0]][::-1])]
    filtered_df = scenes.scene_filter(
        spark, tables(scenes=catalogue, study_areas=areas)
    )
    assert collect_sorted_rows(filtered_df, "area_id", "scene_id") == [
        (area_id, scene_id) for area_id in (1, 2) for scene_id in range(5)
    ]


def test_random_concave_polygons_match_brute_force(spark, tables):
    rng = np.random.default_rng(2)

    def make_star_polygon(radius: float, n_points: int) -> list[tuple[float, float]]:
        (x, y), radii = (
            rng.uniform(-0.6, 0.6, 2),
            rng.uniform(0.2, 1, n_points) * radius,
        )
        angles = np.linspace(0, 2 * math.pi, n_points, endpoint=False)
        return list(zip(x + radii * np.cos(angles), y + radii * np.sin(angles)))

    input_dir = tables(
        study_areas=[
            area(area_id, make_star_polygon(radius, 25))
            for area_id, radius in enumerate((0.02, 0.3, 0.8, 1.5))
        ],
        scenes=[
            scene(scene_id, footprint=make_star_polygon(rng.choice([0.01, 0.1, 1]), 6))
            for scene_id in range(150)
        ],
        scene_pixels=[
            scene_pixel(1, gx, gy)
            for gx, gy in rng.integers(-12_000, 12_000, (4_000, 2)).tolist()
        ],
    )
    assert_same_rows(
        scenes.scene_filter(spark, input_dir),
        run_sql(input_dir, scenes_sql.SCENE_FILTER),
    )
    assert_same_rows(
        scenes.clip_to_areas(spark, input_dir),
        run_sql(input_dir, scenes_sql.CLIP_TO_AREAS),
    )


def test_clipping_includes_cell_centres_on_boundary(spark, tables):
    # The east and north edges pass through cell centres that also lie on a lookup tile boundary.
    boundary = box(310.5 / 10_000, 310.5 / 10_000, 312.5 / 10_000, 312.5 / 10_000)
    pixels = [
        scene_pixel(1, gx, gy) for gx in range(308, 316) for gy in range(308, 316)
    ]
    clipped_df = scenes.clip_to_areas(
        spark, tables(study_areas=[area(1, boundary)], scene_pixels=pixels * 2)
    )
    assert collect_sorted_rows(clipped_df, "gx", "gy") == [
        (gx, gy) for gx in (310, 311, 312) for gy in (310, 311, 312)
    ]


def test_median_composite_ignores_clouds_nulls_and_duplicates(spark, tables):
    pixels = [
        scene_pixel(n, 0, 0, value, b2=None)
        for n, value in enumerate([0, 20, 30, 100, None, 9000, 9000, 9000])
    ]
    scores = [
        score(pixel, cs_cdf)
        for pixel, cs_cdf in zip(pixels, [0.6, 1, 1, 1, 1, 0.59, None])
    ]
    input_dir = tables(
        scenes=map(scene, range(8)),
        scene_pixels=pixels + pixels[3:4] * 5,
        cloud_scores=scores * 2,
    )
    assert collect_sorted_rows(
        composites.median_composite(spark, input_dir), "n_clear", "b1", "b2"
    ) == [(5, 0.0025, None)]


def test_gap_fill_handles_duplicate_rows_duplicate_ids_and_null_keys(spark, tables):
    # These synthetic rows deliberately violate the table constraints. Duplicate keys resolve to the maximum values.
    conflicting = [scene_pixel(1, 0, 0, 100, b2=None), scene_pixel(1, 0, 0, 50, b2=700)]
    clear = [
        *conflicting,
        *[scene_pixel(2, 0, 0, 300)] * 3,
        scene_pixel(3, 1, 0, 400),
        scene_pixel(1, 2, 0, None),
    ]
    clear += [
        scene_pixel(1, None, 0, 500),
        scene_pixel(None, 0, 0),
        scene_pixel(9, 0, 0),
    ]
    cloudy, unscored, score_only = (scene_pixel(1, gx, 0) for gx in (1, 3, 4))
    input_dir = tables(
        scenes=[
            scene(1),
            scene(2),
            scene(2),
            scene(3, cloudy_pct=None),
            scene(3, "2024-06-01"),
        ],
        scene_pixels=[*clear, cloudy, unscored],
        cloud_scores=[
            *map(score, clear),
            score(clear[0], 0.1),
            score(cloudy, None),
            score(score_only),
        ],
    )
    assert collect_sorted_rows(
        composites.composite_gap_fill(spark, input_dir),
        "obs_year",
        "gx",
        "n_filled",
        "b1",
        "b2",
    ) == [
        (2019, None, 0, 0.05, 0.05),
        (2019, 0, 0, 0.02, 0.05),
        (2019, 1, 12, 0.04, 0.04),
        (2019, 2, 0, None, None),
        (2024, 1, 0, 0.04, 0.04),
    ]


def test_pixel_stacks_are_not_split_when_partitions_exceed_advisory_size(
    spark, data_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    expected = run_sql(data_dir, composites_sql.COMPOSITE_GAP_FILL)
    assert_same_rows(composites.composite_gap_fill(session, data_dir), expected)


def test_archive_load_reconciles_row_counts_and_is_idempotent(
    spark, tables, output_dir
):
    pixels = [scene_pixel(1, 0, 0)] * 3 + [
        scene_pixel(1, 1, 0, None),
        scene_pixel(2, 0, 0),
        scene_pixel(9, 0, 0),
    ]
    input_dir = tables(
        scenes=[scene(1), scene(2, "2024-03-01"), scene(3)], scene_pixels=pixels
    )
    expected = [
        (1, 2019, 4, 2, 1, 1),
        (2, 2024, 1, 0, 0, 1),
        (3, 2019, 0, 0, 0, 0),
        (9, None, 1, 0, 1, 0),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(scenes.scene_archive_load(spark, input_dir, output_dir))
            == expected
        )

    output = Output(spark, output_dir)
    assert collect_sorted_rows(output.read("quarantine"), "scene_id", "reason") == [
        (1, "no_band_values"),
        (9, "unknown_scene"),
    ]
    year_partition_df = spark.read.parquet(
        f"{output.releases()[0].path('archive')}/obs_year=2024"
    )
    assert collect_sorted_rows(year_partition_df, "scene_id") == [(2,)]


def test_export_writes_headers_and_overwrites_on_rerun(
    spark, small_data_dir, output_dir
):
    output = Output(spark, output_dir)
    cells_pdf = composites.yearly_composite_export(
        spark, small_data_dir, output_dir
    ).toPandas()
    for header in output.read("composites_headers").collect():
        image_pdf = cells_pdf[
            (cells_pdf.area_id == header.area_id)
            & (cells_pdf.obs_year == header.obs_year)
        ]
        assert (header.epsg, header.res, len(header.band_names)) == (4326, 0.0001, 12)
        assert (header.x0, header.y0) == pytest.approx(
            (image_pdf.gx.min() / 10_000, (image_pdf.gy.max() + 1) / 10_000)
        )
        assert (header.width, header.height) == (
            np.ptp(image_pdf.gx) + 1,
            np.ptp(image_pdf.gy) + 1,
        )

    composites.yearly_composite_export(
        spark, small_data_dir, output_dir, rules=SceneCriteria().for_year(2024)
    )
    with pytest.raises(ImageTooLargeError):
        composites.yearly_composite_export(
            spark, small_data_dir, output_dir, max_pixels=3
        )
    assert (
        output.read("composites").count()
        == (cells_pdf.obs_year == 2024).sum()
        < len(cells_pdf)
    )


def test_resumed_export_processes_only_pending_images(
    spark, small_data_dir, output_dir, monkeypatch
):
    original_stage = ResumableExport.stage

    def interrupt_after_staging_2024(export, pending, *args):
        release = original_stage(export, pending, *args)
        if pending.year == 2024:
            raise KeyboardInterrupt
        return release

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(ResumableExport, "stage", interrupt_after_staging_2024)
        composites.resume_composite_export(spark, small_data_dir, output_dir)
    output = Output(spark, output_dir)
    assert collect_sorted_rows(
        output.read("composites").select("obs_year").distinct()
    ) == [(2019,)]

    first_run_mtimes = get_file_mtimes(output_dir)
    images_df = composites.resume_composite_export(spark, small_data_dir, output_dir)
    assert set(collect_sorted_rows(images_df, "obs_year", "run_no")) == {
        (2019, 1),
        (2024, 2),
    }
    assert_same_rows(
        output.read("composites"),
        run_sql(small_data_dir, composites_sql.YEARLY_COMPOSITE_EXPORT),
    )
    second_run_mtimes = get_file_mtimes(output_dir)
    assert first_run_mtimes.items() <= second_run_mtimes.items()

    composites.resume_composite_export(spark, small_data_dir, output_dir)
    assert get_file_mtimes(output_dir) == second_run_mtimes
    with pytest.raises(ResumeConflictError):
        composites.resume_composite_export(
            spark, small_data_dir, output_dir, rules=SceneCriteria(max_cloudy_pct=50)
        )


def test_late_scene_upsert_is_idempotent_and_atomic(
    spark, tables, output_dir, monkeypatch
):
    initial_pixels = [scene_pixel(1, 0, 0, 100), scene_pixel(1, 1, 0, 100)]
    late_pixels = [scene_pixel(2, 1, 0, 300), scene_pixel(2, 2, 0, 300)]
    input_dir = tables(
        scenes=[scene(1), scene(2, published="2024-07-01")],
        scene_pixels=initial_pixels + late_pixels,
        cloud_scores=map(score, initial_pixels + late_pixels),
    )
    original_publish = Release.publish
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(
            Release,
            "publish",
            lambda release: (
                1 / 0 if release.notes["late"] else original_publish(release)
            ),
        )
        composites.composite_late_scene_upsert(spark, input_dir, output_dir)
    stored_composite = IncrementalMedianComposite(Output(spark, output_dir))
    assert collect_sorted_rows(stored_composite.read(), "gx", "b1") == [
        (0, 0.01),
        (1, 0.01),
    ]

    for _ in range(2):
        merged_df = composites.composite_late_scene_upsert(spark, input_dir, output_dir)
        expected = [
            (0, "kept", 1, 0.01),
            (1, "updated", 2, 0.02),
            (2, "inserted", 1, 0.03),
        ]
        assert (
            collect_sorted_rows(merged_df, "gx", "outcome", "n_clear", "b1") == expected
        )


def test_resampling_keeps_cells_with_all_null_bands(spark, tables):
    coords = range(-3, 4)
    areas = [area(1, box(-1, -1, 1, 1))]
    pixels = [
        scene_pixel(1, gx, gy, None if gx == gy else 100 * gx + 9_000)
        for gx in coords
        for gy in coords
    ]
    input_dir = tables(
        scenes=[scene(1)],
        scene_pixels=pixels,
        cloud_scores=map(score, pixels),
        study_areas=areas,
    )
    expected = run_sql(input_dir, composites_sql.COMPOSITE_RESAMPLE_10M)
    assert expected["b1"].null_count > 0
    assert_same_rows(
        composites.composite_resample_10m(spark, input_dir), expected, 1e-9
    )


def test_resampling_deduplicates_keeps_null_image_keys_and_drops_null_coordinates(
    spark, tables
):
    cells = [image_pixel(0, 0, 0.2)] * 2 + [
        image_pixel(0, 0, 0.4, site_id=None),
        image_pixel(None, 0, 0.9),
    ]
    pixels_df = read_table(spark, tables(image_pixels=cells), "image_pixels")
    resampled_df = append_resampled_bands(
        pixels_df, IMAGE_KEY, METRE_GRID, Grid(METRE_GRID.epsg, "tx", "ty", 5), ["b1"]
    )
    assert collect_sorted_rows(resampled_df, "site_id", "tx", "ty", "b1", "b1_1") == [
        (site_id, tx, ty, value, value)
        for site_id, value in ((None, 0.4), (1, 0.2))
        for tx, ty in np.ndindex(2, 2)
    ]


def test_composites_can_be_resampled_into_utm(spark, tables):
    pixels = [
        scene_pixel(1, 750_000 + x, 200_000 + y, 500 + 100 * min(x, 8) // 4)
        for x, y in np.ndindex(12, 70)
    ]
    input_dir = tables(
        scenes=[scene(1)],
        scene_pixels=pixels,
        cloud_scores=map(score, pixels),
        study_areas=[area(1, box(74.9, 19.9, 75.1, 20.1))],
    )
    centres_sql = from_utm_sql(
        "(FROM range(49_990, 50_020) east(cx), range(221_100, 221_300) north(cy))"
    )
    expected_sql = f"""
        SELECT cx::INT AS tx, cy::INT AS ty, b1 / 10000 AS b1
        FROM {centres_sql} JOIN scene_pixels ON gx = floor(lon * 10000) AND gy = floor(lat * 10000)"""
    resampled = (
        composites.composite_resample_10m(spark, input_dir, epsg=32643)
        .select("tx", "ty", "b1")
        .toArrow()
    )
    assert resampled.num_rows > len(pixels)
    assert_same_rows(resampled, run_sql(input_dir, expected_sql))


def test_ndvi_seasonality_matches_least_squares_harmonic_fit(spark, tables):
    rng = np.random.default_rng(13)
    days = sorted(rng.choice(np.arange(1, 366), 40, replace=False).tolist())
    catalogue = [
        scene(day, str(np.datetime64("2018-12-31") + day), cloudy_pct=None)
        for day in days
    ]
    days_by_gx = {0: days, 1: days[::7], 2: days[::9], 3: days[:7]}
    pixels = [
        scene_pixel(day, gx, 0, b8=int(rng.integers(5_000)))
        for gx in days_by_gx
        for day in days_by_gx[gx]
    ]
    unusable = [
        scene_pixel(days[1], 1, 0, b8=None),
        scene_pixel(days[2], 1, 0, 0),
        scene_pixel(999, 1, 0),
    ]
    scores = [
        *map(score, pixels + unusable),
        score(cloudy := scene_pixel(days[3], 1, 0), 0.1),
    ]
    input_dir = tables(
        scenes=catalogue,
        scene_pixels=[*pixels, *pixels[::3], *unusable, cloudy],
        cloud_scores=scores,
    )
    fits = {
        row.gx: row for row in composites.ndvi_seasonality(spark, input_dir).collect()
    }

    assert {gx: fit.n_values for gx, fit in fits.items()} == {0: 40, 1: 6, 2: 5, 3: 7}
    assert fits[2][3:] == fits[3][3:] == (None, None, None)
    for gx in (0, 1):
        angles = 2 * np.pi * np.array(days_by_gx[gx]) / 365.25
        ndvi = [
            (pixel["b8"] - pixel["b4"]) / (pixel["b8"] + pixel["b4"])
            for pixel in pixels
            if pixel["gx"] == gx
        ]
        design_matrix = np.column_stack(
            [np.ones_like(angles), np.cos(angles), np.sin(angles)]
        )
        fitted = fits[gx].level + fits[gx].amplitude * np.cos(
            angles - 2 * np.pi * fits[gx].peak_day / 365.25
        )
        assert fitted == pytest.approx(
            design_matrix @ np.linalg.lstsq(design_matrix, ndvi, rcond=None)[0]
        )


def test_approximate_medians_are_within_rank_error_bound(spark, data_dir, tables):
    values = np.random.default_rng(3).permutation(20_000).tolist()
    large_stack = [scene_pixel(n, 0, 0, value) for n, value in enumerate(values)]
    for input_dir in (
        data_dir,
        tables(scene_pixels=large_stack, cloud_scores=map(score, large_stack)),
    ):
        estimates = composites.approx_median_composite(spark, input_dir).toArrow()
        clear_counts_sql = f"SELECT gx, gy, count(*) AS n_clear FROM {scenes_sql.CLEAR_PIXELS} GROUP BY ALL"
        assert_same_rows(
            estimates.select(["gx", "gy", "n_clear"]),
            run_sql(input_dir, clear_counts_sql),
        )
        violation_count_sql = f"""
            SELECT count(*)
            FROM (SELECT gx, gy, band, list(value / 10000 ORDER BY value) AS sorted, count(*) AS n
                  FROM (UNPIVOT {scenes_sql.CLEAR_PIXELS} ON {ALL_BANDS} INTO NAME band VALUE value) GROUP BY ALL)
            FULL JOIN (UNPIVOT estimates ON {ALL_BANDS} INTO NAME band VALUE estimate) USING (gx, gy, band)
            WHERE (estimate BETWEEN sorted[greatest(1, floor(0.49 * (n + 1)))::INT]
                                AND sorted[least(n, ceil(0.51 * (n + 1)))::INT]) IS NOT TRUE"""
        assert sql_value(input_dir, violation_count_sql, estimates=estimates) == 0


def test_approximate_cell_counts_are_within_five_percent(spark, data_dir):
    exact_counts_sql = f"""
        SELECT time_span, count(DISTINCT (gx, gy)) AS n_cells
        FROM (SELECT gx, gy, unnest([strftime(sensed_at, '%Y-%m'), strftime(sensed_at, '%Y'), 'all']) AS time_span
              FROM {scenes_sql.CLEAR_PIXELS})
        GROUP BY ALL"""
    expected = dict(zip(*run_sql(data_dir, exact_counts_sql).to_pydict().values()))
    assert dict(
        scenes.approx_clear_cell_counts(spark, data_dir).collect()
    ) == pytest.approx(expected, rel=0.05, abs=5)
