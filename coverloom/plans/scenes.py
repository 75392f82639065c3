"""Scene archive jobs: ingestion, scene filtering, cloud masking and clear-sky coverage metrics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from coverloom.operators.archive import SceneArchive
from coverloom.operators.areas import AreaMask, join_intersecting_areas
from coverloom.operators.bands import select_bands
from coverloom.operators.coverage import (
    summarize_clear_observations,
    estimate_distinct_cells,
    count_passing_by_threshold,
)
from coverloom.operators.scenes import (
    MIN_CLEAR_SCORE,
    SceneCriteria,
    filter_clear_pixels,
    is_clear,
    join_cloud_scores,
)
from coverloom.runtime import ensure_min_parallelism
from coverloom.sources.outputs import Output
from coverloom.sources.tables import Inputs, read_tables
from coverloom.vocabulary import BANDS, OBSERVATION_KEY, REFLECTANCE_SCALE

__all__ = [
    "scene_archive_load",
    "scene_filter",
    "cloud_mask_reflectance",
    "clip_to_areas",
    "clear_observation_coverage",
    "cloud_threshold_sweep",
    "approx_clear_cell_counts",
]


def scene_archive_load(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load incoming pixels into an archive partitioned by year and return reconciliation counts per scene.

    Duplicates are dropped. Pixels with an unknown scene or all-null bands go to the ``quarantine`` table.
    Rows already in the archive are skipped, so the load is idempotent.
    """
    scenes, pixels = read_tables(spark, data_dir, "scenes", "scene_pixels")
    return SceneArchive(Output.of_job(spark, output_dir, "scene-archive")).load(
        pixels, scenes
    )


def scene_filter(
    spark: SparkSession, data_dir: Inputs, *, rules: SceneCriteria = SceneCriteria()
) -> DataFrame:
    """Return the low-cloud scenes in the configured periods whose footprint intersects each study area."""
    scenes, areas = read_tables(spark, data_dir, "scenes", "study_areas")
    return join_intersecting_areas(
        ensure_min_parallelism(rules.select(scenes)),
        areas,
        ["scene_id", "obs_year", "cloudy_pct"],
    )


def cloud_mask_reflectance(
    spark: SparkSession, data_dir: Inputs, *, min_clear_score: float = MIN_CLEAR_SCORE
) -> DataFrame:
    """Join pixels to their cloud scores, scale clear pixels to reflectance and null out the bands of the rest."""
    pixels, scores = read_tables(spark, data_dir, "scene_pixels", "cloud_scores")
    scored_pixels = join_cloud_scores(
        select_bands(pixels, OBSERVATION_KEY), scores
    ).withColumn("is_clear", is_clear(min_clear_score))
    masked_band_exprs = [
        f"if(is_clear, {band} / {REFLECTANCE_SCALE}D, NULL) AS {band}" for band in BANDS
    ]
    return scored_pixels.selectExpr(
        *OBSERVATION_KEY, "cs_cdf", "is_clear", *masked_band_exprs
    )


def clip_to_areas(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Clip scene pixels to the study area polygons. A pixel in multiple areas produces one row per area."""
    pixels, areas = read_tables(spark, data_dir, "scene_pixels", "study_areas")
    mask = AreaMask(areas)
    distinct_pixels = mask.prefilter(select_bands(pixels, OBSERVATION_KEY)).distinct()
    return mask.clip(distinct_pixels, spread_by=OBSERVATION_KEY)


def clear_observation_coverage(
    spark: SparkSession, data_dir: Inputs, *, rules: SceneCriteria = SceneCriteria()
) -> DataFrame:
    """Summarize clear observations per composite cell: count, first and last date, and longest gap."""
    scenes, pixels, scores = read_tables(
        spark, data_dir, "scenes", "scene_pixels", "cloud_scores"
    )
    selected_scenes = rules.select(scenes).selectExpr(
        "scene_id", "obs_year", "date(acquired_at) AS acquired_on"
    )
    observations = join_cloud_scores(
        pixels.select(*OBSERVATION_KEY),
        scores.filter(is_clear(rules.min_clear_score)),
        selected_scenes,
    )
    return summarize_clear_observations(
        observations.withColumn(
            "clear_on", when(col("cs_cdf").isNotNull(), col("acquired_on"))
        )
    )


def cloud_threshold_sweep(
    spark: SparkSession,
    data_dir: Inputs,
    *,
    rules: SceneCriteria = SceneCriteria(),
    cloud_limits: Sequence[int] = (2, 10, 30),
    score_pcts: Sequence[int] = (50, 60, 70, 80),
) -> DataFrame:
    """Count the pixels, scenes and cells that pass each combination of scene and pixel cloud thresholds."""
    scenes, pixels, scores = read_tables(
        spark, data_dir, "scenes", "scene_pixels", "cloud_scores"
    )
    selected_scenes = rules.in_period(scenes).filter(
        col("cloudy_pct") < max(cloud_limits)
    )
    clear_pixels = filter_clear_pixels(
        pixels.select(*OBSERVATION_KEY),
        scores,
        selected_scenes.select("scene_id", "obs_year", "cloudy_pct"),
        min(score_pcts) / 100,
    )
    return count_passing_by_threshold(
        clear_pixels, rules.years, list(product(cloud_limits, score_pcts))
    )


def approx_clear_cell_counts(
    spark: SparkSession, data_dir: Inputs, *, min_clear_score: float = MIN_CLEAR_SCORE
) -> DataFrame:
    """Estimate the number of distinct clear cells per month, per year and overall by merging monthly sketches."""
    pixels, scores = read_tables(spark, data_dir, "scene_pixels", "cloud_scores")
    pixels_with_month = pixels.selectExpr(
        *OBSERVATION_KEY, "trunc(date(sensed_at), 'month') AS month_start"
    )
    return estimate_distinct_cells(
        filter_clear_pixels(pixels_with_month, scores, min_clear_score=min_clear_score)
    )
