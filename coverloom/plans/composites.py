"""Jobs that aggregate the scene archive into cloud-free composites."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayofyear, explode, expr, lit, when

from coverloom.functions.projection import LONLAT
from coverloom.functions.spectral import unclipped_index
from coverloom.operators.archive import SceneArchive
from coverloom.operators.areas import AreaBounds, AreaMask
from coverloom.operators.bands import select_bands
from coverloom.operators.composite import (
    MEDIAN,
    IncrementalMedianComposite,
    approximate_median_spectra,
    clamp_outliers,
    median_spectra,
    median_spectra_with_fallback,
)
from coverloom.operators.quantiles import can_sort_in_one_task, exact_quantiles
from coverloom.operators.resample import append_resampled_bands, reproject_images
from coverloom.operators.scenes import (
    MIN_CLEAR_SCORE,
    SceneCriteria,
    filter_clear_pixels,
    get_clear_pixels_for_scenes,
    stack_depth_upper_bound,
    utc_literal,
)
from coverloom.operators.seasons import fit_annual_harmonic
from coverloom.runtime import checkpoint, run_in_parallel, materialize_table
from coverloom.sources.images import MAX_PIXELS, ImageSet, ResumableExport, metre_grid
from coverloom.sources.outputs import Output
from coverloom.sources.tables import Inputs, read_table, read_tables
from coverloom.vocabulary import (
    BANDS,
    COARSE_BANDS,
    DEGREE_GRID,
    IMAGE_KEY,
    METRE_GRID,
    NIR,
    OBSERVATION_KEY,
    RED,
    YEARLY_CELL_KEY,
)

__all__ = [
    "yearly_composite_export",
    "composite_resample_10m",
    "archive_to_utm_images",
    "resume_composite_export",
    "composite_export_resume",
    "composite_late_scene_upsert",
    "median_composite",
    "composite_gap_fill",
    "approx_median_composite",
    "monthly_area_ndvi",
    "ndvi_seasonality",
]

ARCHIVE_TABLES = ("scenes", "scene_pixels", "cloud_scores")
AREA_IMAGE_KEY = ("area_id", "obs_year")
COMPOSITES = ImageSet(
    "composites",
    AREA_IMAGE_KEY,
    DEGREE_GRID,
    BANDS,
    folders=AREA_IMAGE_KEY,
    regroup=True,
)


def build_area_composites(
    scenes: DataFrame,
    pixels: DataFrame,
    scores: DataFrame,
    areas: DataFrame,
    rules: SceneCriteria = SceneCriteria(),
) -> DataFrame:
    """Build one median composite per area and year.

    Scans are pruned to the selected scenes and the cells near the areas. Pixels are matched by their own coordinates;
    scene footprints only give an upper bound on stack depth. Medians are computed before cells are assigned to
    areas, so overlapping areas share that work.
    """
    bounds = AreaBounds(areas)
    selected_scenes = rules.select(scenes)
    nearby_scenes = bounds.scenes_in_reach(selected_scenes)
    mask, max_depth = run_in_parallel(
        scenes.sparkSession,
        [lambda: AreaMask(areas), lambda: stack_depth_upper_bound(nearby_scenes)],
    )
    pixels, scores = (
        mask.prefilter(bounds.narrow(table)) for table in (pixels, scores)
    )
    partition_by_cell = can_sort_in_one_task(max_depth)
    clear_pixels = get_clear_pixels_for_scenes(
        selected_scenes, pixels, scores, rules.min_clear_score, partition_by_cell
    )
    return mask.clip(
        median_spectra(
            clear_pixels, YEARLY_CELL_KEY, max_depth, gathered=partition_by_cell
        )
    )


def build_clamped_composites(
    scenes: DataFrame,
    pixels: DataFrame,
    scores: DataFrame,
    areas: DataFrame,
    rules: SceneCriteria = SceneCriteria(),
) -> DataFrame:
    """Run ``build_area_composites`` and clamp each band of each composite to its 1st and 99th percentiles."""
    return clamp_outliers(
        checkpoint(build_area_composites(scenes, pixels, scores, areas, rules)),
        AREA_IMAGE_KEY,
        ["gx", "gy"],
    )


def yearly_composite_export(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    areas: DataFrame | None = None,
    rules: SceneCriteria = SceneCriteria(),
    max_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Export one cloud-free, outlier-clamped twelve-band image per study area and year, and read it back.

    ``areas`` (``area_id`` and ``ring``) defaults to the ``study_areas`` table. A rerun overwrites the export.
    """
    areas = read_table(spark, data_dir, "study_areas") if areas is None else areas
    composites = build_clamped_composites(
        *read_tables(spark, data_dir, *ARCHIVE_TABLES), areas, rules
    )
    with Output.of_job(spark, output_dir, "composites").replace(
        rules=asdict(rules)
    ) as release:
        return COMPOSITES.write(release, composites, max_pixels)


def composite_resample_10m(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    rules: SceneCriteria = SceneCriteria(),
    epsg: int = LONLAT,
    metres: float = 10,
    bands: Sequence[str] = COARSE_BANDS,
    method: str = "bilinear",
) -> DataFrame:
    """Regrid the clamped composites to 10 m (on a degree grid by default) and append the resampled coarse bands."""
    target_grid = replace(metre_grid(epsg, metres), x="tx", y="ty")
    composites = build_clamped_composites(
        *read_tables(spark, data_dir, *ARCHIVE_TABLES, "study_areas"), rules
    )
    resampled = append_resampled_bands(
        composites, AREA_IMAGE_KEY, DEGREE_GRID, target_grid, bands, method
    )
    if output_dir is None:
        return resampled
    images = ImageSet(
        "composites",
        AREA_IMAGE_KEY,
        target_grid,
        resampled.drop(*AREA_IMAGE_KEY, "tx", "ty").columns,
    )
    with Output(spark, output_dir).replace(rules=asdict(rules)) as release:
        return images.write(release, resampled)


def archive_to_utm_images(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    rules: SceneCriteria = SceneCriteria(),
    target_epsg: int = METRE_GRID.epsg,
    metres: float = METRE_GRID.res,
    max_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Archive the scenes, build the yearly composites from the archive, and export them in the image CRS.

    The archive is stored in ``<output>/scenes``. Each study area becomes a site, so the sampling and
    classification jobs can read the output directly. A rerun overwrites the images.
    """
    images = ImageSet(
        "images",
        IMAGE_KEY,
        metre_grid(target_epsg, metres),
        BANDS,
        folders=["obs_year"],
    )
    scenes, scene_pixels, scores, areas = read_tables(
        spark, data_dir, *ARCHIVE_TABLES, "study_areas"
    )
    output = Output.of_job(spark, output_dir, "area-images")
    archive = SceneArchive(Output(spark, f"{output.path}/scenes"))
    archive.load(scene_pixels, scenes)
    composites = build_clamped_composites(
        scenes, archive.read(rules.years), scores, areas, rules
    )
    pixels = reproject_images(
        composites.withColumnRenamed("area_id", "site_id"),
        IMAGE_KEY,
        DEGREE_GRID,
        images.grid,
    )
    with output.replace(rules=asdict(rules)) as release:
        return images.write(
            release, materialize_table(pixels, "reprojected"), max_pixels
        )


def export_pending_composites(
    output: Output,
    data_dir: Inputs,
    rules: SceneCriteria,
    stop_in_year: int | None = None,
) -> ResumableExport:
    """Write and publish the composites missing from ``output``, one year at a time.

    The images for ``stop_in_year`` are staged but not published, to simulate an interrupted run.
    """
    *archive_tables, areas = read_tables(
        output.spark, data_dir, *ARCHIVE_TABLES, "study_areas"
    )
    planned_images = areas.select(
        "area_id", explode(lit(rules.years)).alias("obs_year")
    )
    export = ResumableExport(output, COMPOSITES, planned_images, asdict(rules))
    for batch in export.pending():
        pending_areas = areas.join(batch.images, "area_id", "semi")
        composites = build_clamped_composites(
            *archive_tables, pending_areas, rules.for_year(batch.year)
        )
        release = export.stage(batch, composites, MAX_PIXELS)
        if batch.year == stop_in_year:
            break
        release.publish()
    return export


def resume_composite_export(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    rules: SceneCriteria = SceneCriteria(),
) -> DataFrame:
    """Export the yearly composites missing from the output and return a summary of all completed images."""
    export = export_pending_composites(
        Output.of_job(spark, output_dir, "composites"), data_dir, rules
    )
    return export.summarise(
        "count(*) AS n_cells",
        f"{' + '.join(f'count({band})' for band in BANDS)} AS n_values",
        f"sum({' + '.join(f'coalesce({band}, 0)' for band in BANDS)}) AS value_sum",
    )


def composite_export_resume(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    rules: SceneCriteria = SceneCriteria(),
) -> DataFrame:
    """Simulate a restart: one run stops before publishing the last year, and a second run completes the export."""
    output = Output.of_job(spark, output_dir, "composites")
    export_pending_composites(output, data_dir, rules, stop_in_year=rules.years[-1])
    return resume_composite_export(spark, data_dir, output.path, rules=rules)


def composite_late_scene_upsert(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    rules: SceneCriteria = SceneCriteria(),
    late_from: str = "2024-07-01",
) -> DataFrame:
    """Store the composite of the scenes published before ``late_from``, then upsert the late-arriving scenes.

    ``outcome`` records whether the merge kept, inserted or updated each cell.
    """
    scenes, pixels, scores = read_tables(spark, data_dir, *ARCHIVE_TABLES)
    selected_scenes = rules.select(scenes)
    is_late = col("published_at") >= utc_literal(late_from)
    output = Output.of_job(spark, output_dir, "stored-composite")
    composite = IncrementalMedianComposite(
        output, stack_depth_upper_bound(selected_scenes)
    )
    for is_late_batch, batch_filter in ((False, ~is_late), (True, is_late)):
        clear_pixels = get_clear_pixels_for_scenes(
            selected_scenes.filter(batch_filter), pixels, scores, rules.min_clear_score
        )
        with output.append(late=is_late_batch) as release:
            composite.merge(clear_pixels, release)

    is_late_release = col("release").isin(
        [release.number for release in output.releases() if release.notes["late"]]
    )
    outcome = (
        when(F.min(is_late_release), "inserted")
        .when(F.max(is_late_release), "updated")
        .otherwise("kept")
    )
    latest_values = [
        expr(f"max_by({name}, release) AS {name}") for name in ("n_clear", *BANDS)
    ]
    return (
        output.history("composite")
        .groupBy(*YEARLY_CELL_KEY)
        .agg(outcome.alias("outcome"), *latest_values)
    )


def median_composite(
    spark: SparkSession, data_dir: Inputs, *, rules: SceneCriteria = SceneCriteria()
) -> DataFrame:
    """Compute the exact median spectrum of the clear observations per cell and year, over the whole archive."""
    scenes, pixels, scores = read_tables(spark, data_dir, *ARCHIVE_TABLES)
    selected_scenes = rules.select(scenes)
    clear_pixels = get_clear_pixels_for_scenes(
        selected_scenes, pixels, scores, rules.min_clear_score
    )
    return median_spectra(
        clear_pixels, YEARLY_CELL_KEY, stack_depth_upper_bound(selected_scenes)
    )


def composite_gap_fill(
    spark: SparkSession, data_dir: Inputs, *, rules: SceneCriteria = SceneCriteria()
) -> DataFrame:
    """Fill gaps in the yearly composite with clear pixels from cloudier scenes of the same year."""
    scenes, pixels, scores = read_tables(spark, data_dir, *ARCHIVE_TABLES)
    scenes_in_period = rules.in_period(scenes)
    scene_tiers = scenes_in_period.select(
        "scene_id", "obs_year", rules.has_few_clouds().alias("first_choice")
    )
    max_depth = stack_depth_upper_bound(scenes_in_period)
    partition_by_cell = can_sort_in_one_task(max_depth)
    clear_pixels = filter_clear_pixels(
        select_bands(pixels, OBSERVATION_KEY),
        scores,
        scene_tiers,
        rules.min_clear_score,
        partition_by_cell,
    )
    return median_spectra_with_fallback(
        clear_pixels,
        YEARLY_CELL_KEY,
        "first_choice",
        max_depth,
        gathered=partition_by_cell,
    )


def approx_median_composite(
    spark: SparkSession, data_dir: Inputs, *, min_clear_score: float = MIN_CLEAR_SCORE
) -> DataFrame:
    """Build an approximate median composite of all years, using sketches whose size is independent of stack depth."""
    pixels, scores = read_tables(spark, data_dir, "scene_pixels", "cloud_scores")
    clear_pixels = filter_clear_pixels(
        select_bands(pixels, OBSERVATION_KEY), scores, min_clear_score=min_clear_score
    )
    return approximate_median_spectra(clear_pixels, ["gx", "gy"])


def _compute_ndvi(pixels: DataFrame) -> DataFrame:
    """Compute ``ndvi`` per scene pixel, dropping pixels where it is undefined."""
    return pixels.filter(col(NIR) + col(RED) != 0).select(
        *OBSERVATION_KEY, unclipped_index("ndvi")
    )


def monthly_area_ndvi(
    spark: SparkSession, data_dir: Inputs, *, min_clear_score: float = MIN_CLEAR_SCORE
) -> DataFrame:
    """Compute monthly NDVI per study area as the mean of the per-cell median clear-sky NDVI."""
    scenes, pixels, scores, areas = read_tables(
        spark, data_dir, *ARCHIVE_TABLES, "study_areas"
    )
    mask, max_depth = run_in_parallel(
        spark, [lambda: AreaMask(areas), lambda: stack_depth_upper_bound(scenes)]
    )
    scene_months = scenes.selectExpr(
        "scene_id", "trunc(date(acquired_at), 'month') AS month_start"
    )
    clear_pixels = filter_clear_pixels(
        mask.prefilter(_compute_ndvi(pixels)),
        mask.prefilter(scores),
        scene_months,
        min_clear_score,
    )
    cell_medians = exact_quantiles(
        clear_pixels, ["month_start", "gx", "gy"], ["ndvi"], MEDIAN, max_depth
    )
    by_area_month = mask.clip(cell_medians).groupBy("area_id", "month_start")
    return by_area_month.agg(
        count("*").alias("n_cells"), avg("ndvi_median").alias("mean_ndvi")
    )


def ndvi_seasonality(
    spark: SparkSession, data_dir: Inputs, *, min_clear_score: float = MIN_CLEAR_SCORE
) -> DataFrame:
    """Fit an annual harmonic to each cell's clear-sky NDVI.

    Seasonality separates cropland from forest, which look alike in a composite.
    """
    scenes, pixels, scores = read_tables(spark, data_dir, *ARCHIVE_TABLES)
    scene_days = scenes.select(
        "scene_id", dayofyear("acquired_at").alias("day_of_year")
    )
    return fit_annual_harmonic(
        filter_clear_pixels(_compute_ndvi(pixels), scores, scene_days, min_clear_score),
        ["gx", "gy"],
        "ndvi",
    )
