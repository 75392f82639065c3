"""Backfill jobs for the streaming outputs: replay the stored tables as micro-batches and return the result.

Rerunning a job with the same output directory resumes where it stopped. To consume a live landing directory instead,
pass the stream from ``read_deliveries`` to the ``start`` method of the same job classes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverloom.operators.composite import IncrementalMedianComposite
from coverloom.operators.scenes import SceneCriteria
from coverloom.plans.classification import get_pinned_model
from coverloom.sources.outputs import Output
from coverloom.sources.tables import Inputs, read_table
from coverloom.streaming.images import PixelClassificationJob
from coverloom.streaming.pixels import (
    LatestClearMosaicJob,
    MaskedIndicesJob,
    MonthlyCoverageJob,
    CloudScoreJoinJob,
    start_median_composite,
)
from coverloom.streaming.rasters import RasterProgressJob
from coverloom.streaming.runner import read_backfill

__all__ = [
    "stream_masked_indices",
    "stream_monthly_coverage",
    "stream_latest_clear_mosaic",
    "stream_score_link",
    "stream_median_composite",
    "stream_raster_arrivals",
    "stream_classify_pixels",
]


def _run_backfill(
    job: MaskedIndicesJob | MonthlyCoverageJob | LatestClearMosaicJob, data_dir: Inputs
) -> DataFrame:
    read_scores = partial(read_table, job.output.spark, data_dir, "cloud_scores")
    job.start(
        read_backfill(job.output, data_dir, "scene_pixels"), read_scores
    ).awaitTermination()
    return job.read()


def stream_masked_indices(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Cloud-mask incoming scene pixels, scale them to reflectance and compute spectral indices."""
    return _run_backfill(
        MaskedIndicesJob(Output.of_job(spark, output_dir, "masked-indices")), data_dir
    )


def stream_monthly_coverage(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly counts of total and clear pixels per map tile, allowing for out-of-order scenes."""
    return _run_backfill(
        MonthlyCoverageJob(Output.of_job(spark, output_dir, "monthly-coverage")),
        data_dir,
    )


def stream_latest_clear_mosaic(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Maintain a mosaic of the latest clear observation for each cell."""
    return _run_backfill(
        LatestClearMosaicJob(Output.of_job(spark, output_dir, "latest-mosaic")),
        data_dir,
    )


def stream_score_link(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Run a stream-stream join of pixels and cloud scores, and count the pixels scored within a week."""
    job = CloudScoreJoinJob(Output.of_job(spark, output_dir, "score-links"))
    pixels, scores = (
        read_backfill(job.output, data_dir, name)
        for name in ("scene_pixels", "cloud_scores")
    )
    job.start(pixels, scores).awaitTermination()
    return job.read()


def stream_median_composite(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    rules: SceneCriteria = SceneCriteria(),
) -> DataFrame:
    """Incrementally update the yearly median composite as scene pixels arrive."""
    read_scenes, read_scores = (
        partial(read_table, spark, data_dir, name)
        for name in ("scenes", "cloud_scores")
    )
    output = Output.of_job(spark, output_dir, "stored-composite")
    pixels = read_backfill(output, data_dir, "scene_pixels")
    start_median_composite(
        pixels, read_scenes, read_scores, output, rules
    ).awaitTermination()
    return IncrementalMedianComposite(output).read()


def stream_raster_arrivals(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Track incoming blocks per raster file and flag the rasters that are complete and ready for processing."""
    output = Output.of_job(spark, output_dir, "raster-arrivals")
    job = RasterProgressJob(output, partial(read_table, spark, data_dir, "rasters"))
    job.start(read_backfill(output, data_dir, "raster_blocks")).awaitTermination()
    return job.read()


def stream_classify_pixels(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify incoming image pixels with a saved model."""
    job = PixelClassificationJob(Output.of_job(spark, output_dir, "pixel-classes"))
    model = get_pinned_model(job.output, data_dir, model_dir)
    job.start(
        read_backfill(job.output, data_dir, "image_pixels"), model
    ).awaitTermination()
    return job.read()
