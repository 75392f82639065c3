"""Each stream must produce the same result regardless of batch boundaries, duplicates, late data or restarts."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coverloom.errors import ResumeConflictError
from coverloom.operators import joins
from coverloom.operators.composite import IncrementalMedianComposite
from coverloom.plans import streams, streams_sql
from coverloom.sources import state
from coverloom.sources.outputs import Output, Release
from coverloom.sources.tables import read_deliveries, read_table
from coverloom.streaming.pixels import (
    LatestClearMosaicJob,
    MaskedIndicesJob,
    MonthlyCoverageJob,
    CloudScoreJoinJob,
    start_median_composite,
)
from coverloom.streaming.rasters import RasterProgressJob
from tests.support import (
    assert_same_rows,
    raster,
    collect_sorted_rows,
    run_sql,
    scene,
    scene_pixel,
    score,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write out-of-order, duplicated rows: scenes overlapping across tiles, edge-case scores and corrupt blocks."""
    rng = np.random.default_rng(10)
    timestamps = [
        "2019-01-31 23:59:59",
        "2019-02-01",
        "2019-02-01",
        "2024-05-05",
        "2024-05-05",
        "2021-01-01",
    ]
    pixels = [
        scene_pixel(
            scene_id,
            gx,
            gy,
            int(rng.integers(3)) * 900,
            sensed_at,
            b8=[None, 0, 700, 2_500][rng.integers(4)],
        )
        for scene_id, sensed_at in enumerate(timestamps)
        for gx in (-257, -9, -1, 0, 7, 255, 256)
        for gy in (-1, 0, 63)
        if rng.random() < 0.8
    ]
    scores = [
        score(
            pixel,
            [None, 0.59, 0.6, 1.0][rng.integers(4)],
            [-1, 0, 168, 168.001][rng.integers(4)],
        )
        for pixel in [*pixels[5:], scene_pixel(99, 0, 0)]
    ]
    files = [raster(raster_id, np.ones((2, 3, 5)), 2) for raster_id in range(5)]
    first_block, *other_blocks = files[2][1]
    blocks = [*files[0][1], files[0][1][0] | {"band": 3}, *files[1][1][1:]]
    blocks += [first_block | {"cells": None}, *other_blocks, *files[4][1]]

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        return [
            rows[index % len(rows)] for index in rng.permutation(len(rows) * 3 // 2)
        ]

    return write_tables(
        tmp_path_factory.mktemp("streams"),
        scenes=[
            scene(scene_id, sensed_at)
            for scene_id, sensed_at in enumerate(timestamps[1:], start=1)
        ],
        scene_pixels=shuffle_with_duplicates(pixels),
        cloud_scores=shuffle_with_duplicates(scores),
        rasters=[header for header, _ in files[:4]],
        raster_blocks=shuffle_with_duplicates(blocks),
    )


@dataclass
class StreamCase:
    product: object
    tables: list[str]
    start: Callable


def make_table_readers(spark, input_dir, *table_names: str) -> list[Callable]:
    return [partial(read_table, spark, str(input_dir), name) for name in table_names]


def make_stream_case(name: str, output: Output, input_dir: str) -> StreamCase:
    read_scenes, read_scores, read_rasters = make_table_readers(
        output.spark, input_dir, "scenes", "cloud_scores", "rasters"
    )
    if name == "stream_score_link":
        return StreamCase(
            join_job := CloudScoreJoinJob(output),
            ["scene_pixels", "cloud_scores"],
            join_job.start,
        )
    if name == "stream_raster_arrivals":
        return StreamCase(
            progress_job := RasterProgressJob(output, read_rasters),
            ["raster_blocks"],
            progress_job.start,
        )
    if name == "stream_median_composite":
        return StreamCase(
            IncrementalMedianComposite(output),
            ["scene_pixels"],
            lambda df: start_median_composite(df, read_scenes, read_scores, output),
        )
    job_classes = {
        "indices": MaskedIndicesJob,
        "coverage": MonthlyCoverageJob,
        "mosaic": LatestClearMosaicJob,
    }
    job = job_classes[name.rpartition("_")[2]](output)
    return StreamCase(job, ["scene_pixels"], lambda df: job.start(df, read_scores))


STREAMS_WITH_SQL = [
    name for name in streams.__all__ if hasattr(streams_sql, name.upper())
]


@pytest.mark.parametrize("name", STREAMS_WITH_SQL)
def test_output_is_exactly_once_across_crashes_and_compaction(
    spark, folder, tmp_path, output_dir, monkeypatch, name
):
    monkeypatch.setattr(state, "MERGE_FAN_IN", 2)
    original_publish = Release.publish

    def fail_before_publish(release: Release) -> None:
        raise OSError("lost before publishing")

    def fail_after_publish(release: Release) -> None:
        original_publish(release)
        raise OSError("lost after publishing")

    def run_stream(*chunk_ids: int) -> StreamCase:
        case = make_stream_case(name, Output(spark, output_dir), folder)
        for table in case.tables:
            rows = pq.read_table(f"{folder}/{table}.parquet")
            Path(tmp_path, table).mkdir(exist_ok=True)
            for chunk_id in chunk_ids:
                pq.write_table(
                    rows.take(pa.array(range(chunk_id, len(rows), 5))),
                    tmp_path / table / f"{chunk_id}.parquet",
                )
        input_streams = [
            read_deliveries(spark, str(tmp_path / table), table, 1)
            for table in case.tables
        ]
        case.start(*input_streams).awaitTermination()
        return case

    run_stream(0)
    for chunk_id, failing_publish in (
        (1, fail_before_publish),
        (2, fail_after_publish),
    ):
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patched.setattr(Release, "publish", failing_publish)
            run_stream(chunk_id)
    assert_same_rows(
        run_stream(3, 4).product.read(),
        run_sql(folder, getattr(streams_sql, name.upper())),
    )
    assert len(Output(spark, output_dir).releases()) == 2


def test_backfill_resumes_after_failure_but_rejects_changed_input(
    spark, folder, tables, output_dir, monkeypatch
):
    original_publish = Release.publish

    def fail_on_second_batch(release: Release) -> None:
        if release.notes.get("last_batch", [None, 0])[1] == 1:
            raise OSError("lost in the second batch")
        original_publish(release)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patched.setattr(Release, "publish", fail_on_second_batch)
        streams.stream_masked_indices(spark, folder, output_dir)
    assert len(Output(spark, output_dir).releases()) == 1
    for _ in range(2):
        resumed_df = streams.stream_masked_indices(spark, folder, output_dir)
        assert_same_rows(resumed_df, run_sql(folder, streams_sql.STREAM_MASKED_INDICES))
        assert len(Output(spark, output_dir).releases()) == 3
    with pytest.raises(ResumeConflictError, match="scene_pixels"):
        streams.stream_masked_indices(
            spark, tables(scene_pixels=[], cloud_scores=[]), output_dir
        )


def test_multi_file_table_is_streamed_in_place_regardless_of_file_age(
    spark, folder, tmp_path, output_dir
):
    pixels = pq.read_table(f"{folder}/scene_pixels.parquet")
    (tmp_path / "cloud_scores.parquet").hardlink_to(f"{folder}/cloud_scores.parquet")
    table_path = tmp_path / "scene_pixels.parquet"
    pq.write_to_dataset(
        pixels[:100], table_path, ["scene_id"], basename_template="early-{i}.parquet"
    )
    streams.stream_monthly_coverage(spark, str(tmp_path), output_dir)

    pq.write_to_dataset(
        pixels[100:], table_path, ["scene_id"], basename_template="late-{i}.parquet"
    )
    for late_file in table_path.rglob("late-*"):
        os.utime(late_file, (0, 0))
    counts_df = streams.stream_monthly_coverage(spark, str(tmp_path), output_dir)
    assert_same_rows(counts_df, run_sql(folder, streams_sql.STREAM_MONTHLY_COVERAGE))
    assert not Path(output_dir, "_backfill").exists()


def run_coverage_batch(
    spark, base_dir: Path, pixels: list[dict], scores: list[dict]
) -> tuple[list[tuple], int]:
    """Run the coverage stream and return the monthly counts and the number of shuffle records written."""
    write_input_files(base_dir, "batch", scene_pixels=pixels, cloud_scores=scores)
    coverage_job = MonthlyCoverageJob(Output(spark, base_dir / "output"))
    pixel_stream = read_deliveries(
        spark, f"{base_dir}/scene_pixels.parquet", "scene_pixels"
    )
    query = coverage_job.start(
        pixel_stream, *make_table_readers(spark, base_dir, "cloud_scores")
    )
    query.awaitTermination()
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = map(
        context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return collect_sorted_rows(coverage_job.read()), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def test_coverage_shuffles_small_fraction_of_input_rows(spark, tmp_path):
    pixels = [scene_pixel(1, gx, gy) for gx, gy in np.ndindex(64, 64)]
    counts, n_shuffled = run_coverage_batch(
        spark, tmp_path, pixels, [score(pixel) for pixel in pixels[::2]]
    )
    assert counts == [(date(2019, 6, 1), 0, 0, 4096, 2048, 1)]
    assert 0 < n_shuffled < len(pixels) / 8


def test_coverage_deduplicates_pixels_across_months(spark, tmp_path):
    # Synthetic rows that violate the data contract: conflicting or null timestamps and null cell coordinates.
    june = [
        scene_pixel(1, 0, 0),
        scene_pixel(1, 1, 0),
        scene_pixel(2, 0, 0),
        scene_pixel(3, None, 0),
    ]
    july = [
        scene_pixel(scene_id, gx, 0, sensed="2019-07-01")
        for scene_id, gx in ((1, 1), (1, 2), (2, 0))
    ]
    undated = [scene_pixel(1, gx, 0) | {"sensed_at": None} for gx in (0, 3)]
    scores = [
        score(june[0], None),
        score(june[1]),
        score(june[1], 0.1),
        score(june[3]),
        score(scene_pixel(1, 4, 0)),
    ]
    counts, _ = run_coverage_batch(
        spark, tmp_path, [*june, *july, *undated] * 2, scores * 2
    )
    assert counts == [
        (None, 0, 0, 1, 0, 1),
        (date(2019, 6, 1), 0, 0, 1, 0, 1),
        (date(2019, 7, 1), 0, 0, 3, 1, 2),
    ]


def test_joined_pixels_are_written_once_with_bands_and_score(spark, folder, output_dir):
    streams.stream_score_link(spark, folder, output_dir)
    expected_sql = """
        SELECT DISTINCT * FROM scene_pixels JOIN cloud_scores USING (scene_id, gx, gy)
        WHERE scored_at BETWEEN sensed_at AND sensed_at + INTERVAL 7 DAYS"""
    assert_same_rows(
        Output(spark, output_dir).read("linked"), run_sql(folder, expected_sql)
    )
    assert len(Output(spark, output_dir).releases()) == 3


def test_ready_rasters_and_quarantined_blocks_are_written_once(
    spark, folder, output_dir
):
    progress_df = streams.stream_raster_arrivals(spark, folder, output_dir)
    output = Output(spark, output_dir)
    assert (
        collect_sorted_rows(output.read("ready"))
        == collect_sorted_rows(progress_df.filter("is_complete"), "raster_id")
        == [(0,)]
    )
    assert collect_sorted_rows(
        output.read("quarantine").groupBy("raster_id", "reason").count()
    ) == [
        (0, "unknown_band", 1),
        (2, "no_cells", 1),
        (4, "unknown_file", 12),
    ]


def write_input_files(input_dir: Path, batch_name: str, **tables) -> None:
    """Append one Parquet file to each input table."""
    staging_dir = write_tables(input_dir / batch_name, **tables)
    for table in tables:
        (input_dir / f"{table}.parquet").mkdir(exist_ok=True)
        (input_dir / f"{table}.parquet" / f"{batch_name}.parquet").hardlink_to(
            f"{staging_dir}/{table}.parquet"
        )


@pytest.mark.parametrize(
    "name", ["stream_latest_clear_mosaic", "stream_median_composite"]
)
def test_running_stream_reads_scenes_and_scores_added_after_start(
    spark, tmp_path, output_dir, name
):
    def write_scene(scene_id: int) -> None:
        pixel = scene_pixel(scene_id, scene_id, 0)
        write_input_files(
            tmp_path,
            str(scene_id),
            scenes=[scene(scene_id)],
            cloud_scores=[score(pixel)],
            scene_pixels=[pixel],
        )

    write_scene(1)
    output = Output(spark, output_dir)
    pixel_stream = read_deliveries(
        spark, f"{tmp_path}/scene_pixels.parquet", "scene_pixels"
    )
    read_scenes, read_scores = make_table_readers(
        spark, tmp_path, "scenes", "cloud_scores"
    )
    if name == "stream_median_composite":
        job = IncrementalMedianComposite(output)
        query = start_median_composite(
            pixel_stream, read_scenes, read_scores, output, interval="1 second"
        )
    else:
        job = LatestClearMosaicJob(output)
        query = job.start(pixel_stream, read_scores, interval="1 second")
    try:
        query.processAllAvailable()
        write_scene(2)
        while len(output.releases()) < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read(), "gx") == [(1,), (2,)]


@pytest.mark.parametrize("pushdown_keys", [0, joins.PUSHDOWN_KEYS])
def test_files_scanned_per_batch_stay_bounded_as_state_grows(
    spark, tmp_path, output_dir, monkeypatch, pushdown_keys
):
    monkeypatch.setattr(joins, "PUSHDOWN_KEYS", pushdown_keys)
    original_read = state.StateTable.read
    file_counts = []
    n_batches = 34

    def read_and_count_files(table, output, keys=None):
        if keys:
            scan = (
                original_read(table, output, keys)
                ._jdf.queryExecution()
                .sparkPlan()
                .collectLeaves()
                .head()
            )
            file_counts.append(scan.selectedPartitions().totalNumberOfFiles())
        return original_read(table, output, keys)

    monkeypatch.setattr(state.StateTable, "read", read_and_count_files)
    pixels = [scene_pixel(scene_id, 0, 0) for scene_id in range(n_batches)]
    for scene_id, pixel in enumerate(pixels):
        write_input_files(tmp_path, str(scene_id), scene_pixels=[pixel, pixels[0]])
    scores_df = read_table(
        spark, write_tables(tmp_path, cloud_scores=map(score, pixels)), "cloud_scores"
    )
    indices_job = MaskedIndicesJob(Output(spark, output_dir))
    pixel_stream = read_deliveries(
        spark, f"{tmp_path}/scene_pixels.parquet", "scene_pixels", 1
    )
    indices_job.start(pixel_stream, lambda: scores_df).awaitTermination()

    assert collect_sorted_rows(indices_job.read(), "scene_id") == [
        (scene_id,) for scene_id in range(n_batches)
    ]
    assert (
        len(file_counts) == n_batches - 1
        and 1 <= min(file_counts) <= max(file_counts) <= 3
    )
    assert len(indices_job.output.releases()) == 4
