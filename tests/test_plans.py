"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from coverloom.cli import discover_jobs
from coverloom.operators import areas, joins, quantiles, resample
from coverloom.operators.mosaic import compute_file_placements
from coverloom.operators.polygons import label_pixels
from coverloom.plans import composites, images, labels, maps, rasters, samples, scenes
from coverloom.sources.tables import read_table, read_tables
from coverloom.vocabulary import BANDS, METRE_GRID
from tests.support import (
    area,
    assert_same_rows,
    box,
    field_sample,
    map_cell,
    polygon,
    scene,
    scene_pixel,
    score,
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    """Count shuffles by key. Round-robin exchanges are excluded, as they only spread small inputs across the cores."""
    return len(re.findall(r"\bExchange (?!RoundRobin)", plan))


@pytest.fixture(scope="module")
def static_spark(spark):
    """Return a session with adaptive query execution disabled, so plans are final before they run."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "20000")
    return session


EXPECTED_SHUFFLE_COUNTS = {
    images.valid_pixel_mask: 0,
    images.feature_scaling: 0,
    images.focal_texture: 1,
    images.edge_strength: 1,
    images.percentile_clamp: 1,
    scenes.cloud_mask_reflectance: 1,
    scenes.clip_to_areas: 1,
    scenes.scene_filter: 1,
    composites.median_composite: 2,
    composites.composite_gap_fill: 1,
    labels.polygon_rasterize: 1,
    labels.two_date_samples: 1,
    maps.majority_filter: 1,
    rasters.raster_resample_bilinear: 1,
    rasters.resample_bicubic: 1,
    samples.stratified_split: 2,
}


@pytest.mark.parametrize("job, limit", EXPECTED_SHUFFLE_COUNTS.items())
def test_jobs_run_in_jvm_within_shuffle_limit(static_spark, small_data_dir, job, limit):
    assert job.__name__ in discover_jobs()
    plan = get_physical_plan(job(static_spark, small_data_dir))
    assert count_shuffles(plan) <= limit
    assert not re.search(
        "SinglePartition|CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas",
        plan,
    )


def test_scans_use_predicate_pushdown_and_column_pruning(static_spark, small_data_dir):
    plan = get_physical_plan(
        scenes.clear_observation_coverage(static_spark, small_data_dir)
    )
    assert (
        "LessThan(cloudy_pct,2.0)" in plan and "GreaterThanOrEqual(cs_cdf,0.6)" in plan
    )
    assert "GreaterThanOrEqual(acquired_at,2019-01-01" in plan
    assert "ReadSchema: struct<scene_id:bigint,gx:int,gy:int>" in plan


@pytest.mark.parametrize(
    "job",
    [
        rasters.resample_nearest,
        rasters.resample_bicubic,
        composites.composite_resample_10m,
    ],
)
def test_windows_are_not_copied_for_each_target_cell(static_spark, small_data_dir, job):
    """All operators from the first target cell generator to the interpolation share one whole-stage codegen stage."""
    lines = get_physical_plan(job(static_spark, small_data_dir)).splitlines()
    lines_with_planes = [
        line for line in lines if "planes#" in line and " AS planes#" not in line
    ]
    stage_ids = {
        re.search(r"\*\((\d+)\)|$", line).group(1) for line in lines_with_planes
    }
    assert len(lines_with_planes) >= 3 and len(stage_ids) == 1 and None not in stage_ids


def test_small_balanced_sample_filters_rows_before_shuffling(
    static_spark, small_data_dir
):
    plan = get_physical_plan(
        samples.balanced_sample(static_spark, small_data_dir, per_class=5)
    )
    assert re.search(
        r"Filter .*xxhash64", plan[plan.rindex("Exchange hashpartitioning") :]
    )


def test_area_composites_push_down_scene_and_bounding_box_filters(
    static_spark, data_dir, monkeypatch
):
    inputs = read_tables(
        static_spark, data_dir, *composites.ARCHIVE_TABLES, "study_areas"
    )
    baseline_df = composites.build_area_composites(*inputs)
    for table in ("scene_pixels", "cloud_scores"):
        (pushed_filters,) = set(
            re.findall(
                rf"{table}\.parquet.*PushedFilters: (.*), ReadSchema",
                get_physical_plan(baseline_df),
            )
        )
        assert all(
            predicate in pushed_filters
            for predicate in (
                "In(scene_id",
                "GreaterThanOrEqual(gx",
                "LessThanOrEqual(gy",
            )
        )
    monkeypatch.setattr(areas, "MAX_BOXES", 3)
    assert_same_rows(composites.build_area_composites(*inputs), baseline_df)


def test_area_composites_join_scores_and_compute_medians_in_one_shuffle(
    static_spark, small_data_dir
):
    inputs = read_tables(
        static_spark, small_data_dir, *composites.ARCHIVE_TABLES, "study_areas"
    )
    assert (
        count_shuffles(get_physical_plan(composites.build_area_composites(*inputs)))
        == 1
    )


def test_gap_fill_coalesces_partitions_for_small_archive(spark, small_data_dir):
    filled_df = composites.composite_gap_fill(spark, small_data_dir)
    assert filled_df.collect()
    plan = get_physical_plan(filled_df).partition("== Initial Plan ==")[0]
    assert count_shuffles(plan) == 1 and "coalesced" in plan


def test_oversized_pixel_stack_is_joined_across_multiple_partitions(
    static_spark, tables, monkeypatch
):
    original_checkpoint = quantiles.checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(quantiles, "SORT_LIMIT", 3)
    monkeypatch.setattr(
        quantiles,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    pixels = [scene_pixel(scene_id, 0, 0, 100 * scene_id) for scene_id in range(21)]
    input_dir = tables(
        scenes=map(scene, range(21)),
        scene_pixels=pixels,
        cloud_scores=map(score, pixels),
    )
    assert [
        row.b1
        for row in composites.composite_gap_fill(static_spark, input_dir).collect()
    ] == [0.1]
    assert checkpointed_dfs[0].selectExpr("spark_partition_id()").distinct().count() > 1


def test_rasters_are_mosaicked_and_reprojected_in_one_shuffle(
    static_spark, small_data_dir
):
    blocks_df, headers_df = read_tables(
        static_spark, small_data_dir, *rasters.RASTER_TABLES
    )
    placements_df = static_spark.createDataFrame(
        compute_file_placements(headers_df.where("epsg = 4326")).toArrow()
    )
    assert (
        count_shuffles(
            get_physical_plan(
                rasters.prepared_images(blocks_df, placements_df, 4326, METRE_GRID)
            )
        )
        == 1
    )


def test_composites_are_resampled_in_one_shuffle(static_spark, small_data_dir):
    plan = get_physical_plan(
        composites.composite_resample_10m(static_spark, small_data_dir)
    )
    assert len(re.findall(r"Exchange hashpartitioning.*tile_row#", plan)) == 1


def test_resampling_partition_count_scales_with_pixel_count(static_spark):
    n_tasks = static_spark.sparkContext.defaultParallelism + 1
    cells_df = static_spark.range(
        n_tasks * resample.TARGET_CELLS_PER_TASK // resample.PIXEL_WEIGHT
    )
    pixels_df = cells_df.selectExpr(
        "id % 2 AS site_id",
        "id AS cx",
        "id AS cy",
        *[f"0.1D AS {band}" for band in BANDS],
    )
    plan = get_physical_plan(
        resample.reproject_images(pixels_df, ["site_id"], METRE_GRID, METRE_GRID)
    )
    assert re.findall(r"Exchange .*?(\d+)\), [A-Z]", plan) == [str(n_tasks)]


def count_shuffled_rows(plan) -> int:
    n_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return n_written + sum(
        count_shuffled_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def test_pixels_outside_labelled_tiles_are_not_shuffled(
    static_spark, tables, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    pixels_df = static_spark.range(200 * 200).selectExpr(
        "int(id DIV 200) AS cx", "int(id % 200) AS cy"
    )
    input_dir = tables(label_polygons=[polygon(1, "Water", box(1, 1, 49, 49))])
    labelled_df = label_pixels(
        pixels_df, read_table(static_spark, input_dir, "label_polygons")
    )
    assert len(labelled_df.collect()) == 25
    assert (
        count_shuffled_rows(labelled_df._jdf.queryExecution().executedPlan())
        == 25 + 16 * 16
    )


SURVEY_JOBS = [
    maps.accuracy_scores,
    maps.class_area_estimates,
    maps.classification_report,
    maps.confusion_matrix,
]


@pytest.mark.parametrize("job", SURVEY_JOBS)
def test_map_cells_are_not_broadcast_even_when_files_are_small(
    static_spark, tables, job
):
    input_dir = tables(
        field_samples=[field_sample(1, "Water", cx=0, cy=0)],
        cover_maps=[map_cell(0, 0, 3)],
    )
    result_df = job(static_spark, input_dir)
    assert re.findall(
        r"(\w+Join) \[obs_year#\d+, cx#", get_physical_plan(result_df)
    ) == ["SortMergeJoin"]
    assert {row.obs_year for row in result_df.collect()} == {2019}


@pytest.fixture(params=["false", "true"], ids=["static", "adaptive"])
def hintless_spark(spark, request):
    """Return a session with hints disabled, so join strategies depend only on size estimates."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", request.param)
    session.conf.set("spark.sql.optimizer.disableHints", "true")
    return session


@pytest.mark.parametrize(
    "job, n_rows",
    [
        (maps.accuracy_scores, 1),
        (maps.class_area_estimates, 4),
        (maps.classification_report, 3),
        (maps.confusion_matrix, 16),
    ],
)
def test_map_evaluation_avoids_broadcast_when_hints_are_disabled(
    hintless_spark, tables, job, n_rows
):
    input_dir = tables(
        field_samples=[field_sample(1, "Water", cx=0, cy=0)],
        cover_maps=[map_cell(0, 0, 3)],
    )
    result_df = job(hintless_spark, input_dir)
    assert len(result_df.collect()) == n_rows
    assert "BroadcastExchange" not in get_physical_plan(result_df)


def test_map_evaluation_partition_count_scales_with_row_count(
    spark, tables, monkeypatch
):
    """Adaptive execution sizes partitions by compressed bytes, which are a fraction of these rows' in-memory size."""
    monkeypatch.setattr(maps, "SAMPLES_PER_TASK", 8, raising=False)
    monkeypatch.setattr(maps, "CELLS_PER_TASK", 2, raising=False)
    sample_rows = [
        field_sample(n, "Water" if n % 4 else "Barren", cx=0, cy=0) for n in range(40)
    ]
    input_dir = tables(
        field_samples=sample_rows * 2, cover_maps=[map_cell(x, 0, 3) for x in range(25)]
    )
    report_df = maps.classification_report(spark, input_dir)
    assert {
        row.entry: (row.precision_score, row.support) for row in report_df.collect()
    } == {
        "Barren": (0, 10),
        "Water": (0.75, 30),
        "macro avg": (0.375, 40),
        "weighted avg": (0.5625, 40),
    }
    plan = get_physical_plan(report_df).partition("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in plan
    join_subplan = plan[plan.index("SortMergeJoin") :]
    assert "coalesced" not in join_subplan
    assert re.findall(r"Exchange .*?(\d+)\), [A-Z]", join_subplan) == ["13", "13", "10"]


def test_scans_for_many_scenes_and_areas_stay_within_jit_method_size_limit(
    static_spark, tables
):
    """The JVM does not JIT-compile methods larger than 8,000 bytes, which makes a scan several times slower."""
    pixels = [scene_pixel(0, 0, 0)]
    input_dir = tables(
        scenes=[scene(3 * index) for index in range(joins.PUSHDOWN_KEYS + 1)],
        scene_pixels=pixels,
        cloud_scores=map(score, pixels),
        study_areas=[
            area(index, box(index, 0, index + 0.01, 0.01)) for index in range(40)
        ],
    )
    cells_df = composites.build_area_composites(
        *read_tables(static_spark, input_dir, *composites.ARCHIVE_TABLES, "study_areas")
    )
    generated_code = static_spark._jvm.PythonSQLUtils.explainString(
        cells_df._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8_000
    )
    assert cells_df.count() == 1
