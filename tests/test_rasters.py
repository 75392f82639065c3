import math

import numpy as np
import pytest

from coverloom.errors import UnsupportedCrsError
from coverloom.operators import mosaic, resample
from coverloom.operators.mosaic import IncrementalMosaics
from coverloom.operators.resample import resample_files
from coverloom.plans import rasters, rasters_sql
from coverloom.sources.outputs import Output
from coverloom.sources.tables import read_tables
from coverloom.vocabulary import METRE_GRID
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    raster,
    collect_sorted_rows,
    run_sql,
    write_rasters,
)

NAN = math.nan


@pytest.fixture(scope="module")
def awkward_files(tmp_path_factory) -> str:
    """Write multi-window rasters with irregular block sizes, gaps, duplicates and offset or overlapping band files."""
    rng = np.random.default_rng(4)

    def make_noise(*shape: int) -> np.ndarray:
        return rng.choice(
            [NAN, -9999.0, 1.0], shape, p=[0.02, 0.02, 0.96]
        ) * rng.choice([1, 0.5, 0.3], shape)

    wgs84_options = {"epsg": 4326, "res": 0.00009, "layer_id": 2, "nodata": -9999.0}
    native_options = {"kind": "native", "layer_id": 3}
    files = [
        raster(1, make_noise(2, 70, 135), 9, res=30.0, nodata=-9999.0),
        raster(2, make_noise(2, 5, 300), 100, res=30.0, x0=499_940.0, y0=2_000_030.0),
        raster(3, make_noise(1, 6, 5), 1, res=25.0, layer_id=4),
        raster(
            4, make_noise(13, 9, 70), 16, x0=73.5, y0=18.5, piece_no=1, **wgs84_options
        ),
        raster(
            5,
            make_noise(12, 68, 7),
            5,
            x0=73.5 + 66 * 0.00009,
            y0=18.5 + 3 * 0.00009,
            **wgs84_options,
        ),
        raster(6, make_noise(3, 4, 4), 4, x0=73.5, y0=18.5, **wgs84_options),
        raster(7, make_noise(2, 70, 11), 8, band_names=["B8", "B4"], **native_options),
        raster(
            8,
            make_noise(3, 40, 9),
            3,
            band_names=["B5", "B2", "b6"],
            res=20.0,
            x0=499_957.0,
            y0=2_000_013.0,
            **native_options,
        ),
        raster(
            9,
            make_noise(3, 20, 20),
            4,
            band_names=["B5", "B4", "B1"],
            res=60.0,
            x0=500_040.0,
            **native_options,
        ),
        raster(
            10,
            make_noise(1, 4, 4),
            4,
            band_names=["B9"],
            epsg=4326,
            x0=73.5,
            y0=18.5,
            res=0.0005,
            **native_options,
        ),
        raster(
            11,
            make_noise(1, 4, 4),
            4,
            band_names=["B12"],
            x0=700_000.0,
            **native_options,
        ),
    ]
    files_with_gaps_and_duplicates = [
        (header, [*blocks[1:], *blocks[1:4]]) for header, blocks in files
    ]
    return write_rasters(
        tmp_path_factory.mktemp("rasters"), *files_with_gaps_and_duplicates
    )


@pytest.mark.parametrize("name", rasters.__all__)
def test_raster_jobs_match_sql_on_edge_cases(spark, awkward_files, name):
    expected = run_sql(awkward_files, getattr(rasters_sql, name.upper()))
    assert expected.num_rows > 0
    tolerance = 1e-3 if "cx" in expected.schema.names else 1e-7
    assert_same_rows(getattr(rasters, name)(spark, awkward_files), expected, tolerance)


def test_invalid_blocks_are_quarantined_with_reason(spark, tmp_path, output_dir):
    header, (first, second, third) = raster(1, np.ones((1, 1, 5)), 2)
    invalid_blocks = [
        second | {"cells": None},
        third | {"cells": [1.0]},
        first | {"band": 2},
        first | {"block_row": 1},
        first | {"block_col": -1},
        first | {"raster_id": 2},
    ]
    pixels_df = rasters.raster_ingest(
        spark,
        write_rasters(tmp_path, (header, [first, *invalid_blocks] * 2)),
        output_dir,
    )
    assert collect_sorted_rows(pixels_df, "px_col", "cell_value") == [
        (0, 1),
        (1, 1),
        (2, None),
        (3, None),
        (4, None),
    ]
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            Output(spark, output_dir).read("quarantine"), "reason"
        )
    ]
    assert reasons == [
        "no_cells",
        "outside_file",
        "outside_file",
        "unknown_band",
        "unknown_file",
        "wrong_size",
    ]


def test_band_trimming_is_idempotent(spark, awkward_files, tmp_path, output_dir):
    report_df = rasters.raster_trim_bands(spark, awkward_files, output_dir).where(
        "status != 'too_few_bands'"
    )
    for table in rasters.RASTER_TABLES:
        Output(spark, output_dir).read(table).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    rerun_df = rasters.raster_trim_bands(spark, str(tmp_path))
    assert (
        collect_sorted_rows(rerun_df, "status", "bands_in") == [("unchanged", 12)] * 2
    )
    assert_same_rows(
        rerun_df.drop("status", "bands_in"), report_df.drop("status", "bands_in"), 1e-6
    )


@pytest.mark.parametrize("max_files_per_tile", [1, 32])
def test_mosaic_uses_first_valid_value(
    spark, tmp_path, output_dir, monkeypatch, max_files_per_tile
):
    monkeypatch.setattr(mosaic, "MAX_FILES_PER_TILE", max_files_per_tile)
    input_dir = write_rasters(
        tmp_path,
        raster(2, [[[1, 0]]], nodata=0.0),
        raster(1, [[[4, 9, 5, 6]]], 3, piece_no=1, x0=499_990.0),
        raster(3, [[[1]]], layer_id=2),
        raster(4, [[[1]]], layer_id=2, res=20.0),
    )
    mosaic_df = rasters.raster_mosaic(spark, input_dir, output_dir)
    assert collect_sorted_rows(
        mosaic_df, "px_col", "cell_value", "source_raster_id"
    ) == [(0, 4, 1), (1, 1, 2), (2, 5, 1), (3, 6, 1)]
    output = Output(spark, output_dir)
    assert collect_sorted_rows(
        output.read("headers"), "x0", "width", "height", "nodata", "block_size"
    ) == [(499_990, 4, 1, 0, 4)]
    assert collect_sorted_rows(output.read("refused")) == [(2, "mixed_res")]


def test_incremental_mosaics_add_cells_without_overwriting(spark, tmp_path, output_dir):
    input_dir = write_rasters(
        tmp_path,
        raster(1, [[[1, NAN]]]),
        raster(2, [[[2, 2, 2], [2, 2, 2]]], piece_no=1, x0=499_990.0, y0=2_000_010.0),
        raster(3, [[[3]]], piece_no=2, res=20.0),
        raster(4, [[[4, 4]]], piece_no=3, x0=500_010.0),
    )
    blocks_df, headers_df = read_tables(spark, input_dir, *rasters.RASTER_TABLES)
    mosaics = IncrementalMosaics(Output(spark, output_dir))
    for max_piece_no in (0, 2, 3):
        mosaics.merge(blocks_df, headers_df.where(f"piece_no <= {max_piece_no}"))

    assert collect_sorted_rows(mosaics.headers(), "x0", "y0", "width", "height") == [
        (499_990, 2_000_010, 4, 2)
    ]
    assert collect_sorted_rows(
        mosaics.cells().where("px_row = 0"), "px_col", "cell_value"
    ) == [(-1, 2), (0, 1), (1, 2), (2, 4)]
    assert collect_sorted_rows(
        mosaics.report(), "merge_no", "accepted", "n_valid", "n_added", "n_mosaic"
    ) == [
        (1, True, 1, 1, 1),
        (2, True, 6, 5, 6),
        (3, False, 1, 0, 6),
        (4, True, 2, 1, 7),
    ]
    mtimes_before = get_file_mtimes(output_dir)
    mosaics.merge(blocks_df, headers_df)
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize("method", ["nearest", "bilinear", "bicubic"])
def test_resampling_preserves_constant_band(spark, tmp_path, method):
    values = np.full((1, 9, 70), 0.25)
    values[0, 4, 63] = NAN
    tables = read_tables(
        spark,
        write_rasters(tmp_path, raster(1, values, res=30.0)),
        *rasters.RASTER_TABLES,
    )
    resampled_values = resample_files(*tables, 10, method).toPandas().cell_value
    assert len(resampled_values) == 9 * (values.size - 1)
    assert np.allclose(resampled_values, 0.25, rtol=0, atol=1e-15)


def test_cubic_convolution_reproduces_a_parabola(spark, tmp_path):
    input_dir = write_rasters(
        tmp_path, raster(1, np.tile(np.arange(80.0) ** 2, (1, 6, 1)), res=20.0)
    )
    interior_pdf = (
        rasters.resample_bicubic(spark, input_dir)
        .where("px_row = 6 AND px_col BETWEEN 4 AND 154")
        .toPandas()
    )
    assert len(interior_pdf) == 151
    assert np.allclose(
        interior_pdf.cell_value, ((interior_pdf.px_col + 0.5) / 2 - 0.5) ** 2
    )


def test_resampling_supports_non_square_target_cells(spark, tmp_path):
    rows, columns = np.mgrid[:70, :140]
    tables = read_tables(
        spark,
        write_rasters(tmp_path, raster(1, [1000 * rows + columns], 16)),
        *rasters.RASTER_TABLES,
    )
    cells_pdf = resample_files(*tables, (40, 5), "bilinear").toPandas()
    assert len(cells_pdf) == 35 * 140
    source_row = ((cells_pdf.px_row + 0.5) / 2 - 0.5).clip(0, 69)
    assert np.allclose(
        cells_pdf.cell_value,
        1000 * source_row + (cells_pdf.px_col + 0.5) * 4 - 0.5,
        rtol=1e-12,
    )


def test_resampling_rejects_invalid_arguments(spark, awkward_files):
    with pytest.raises(ValueError, match="lanczos"):
        resample_files(
            *read_tables(spark, awkward_files, *rasters.RASTER_TABLES), 10, "lanczos"
        )
    with pytest.raises(UnsupportedCrsError):
        rasters.raster_reproject_utm(spark, awkward_files, target_epsg=27700)
    with pytest.raises(ValueError, match="output path"):
        rasters.raster_reproject_utm(spark, awkward_files, "")


def test_raster_prepare_writes_headers_and_rejection_reasons(
    spark, awkward_files, output_dir
):
    rasters.raster_prepare(spark, awkward_files, output_dir)
    output = Output(spark, output_dir)
    assert collect_sorted_rows(
        output.read("images_headers"), "layer_id", "epsg", "res"
    ) == [(2, 32643, 10)]
    reasons = dict(collect_sorted_rows(output.read("refused"), "raster_id", "reason"))
    assert (reasons[1], reasons[6]) == ("other_crs", "too_few_bands")
    assert reasons.keys().isdisjoint({4, 5})


@pytest.mark.parametrize("n_files", [10, 30])
def test_reprojection_partition_count_scales_with_target_cell_count(
    spark, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(resample, "TARGET_CELLS_PER_TASK", 145)
    input_dir = write_rasters(
        tmp_path,
        *[
            raster(raster_id, np.ones((1, 2, 2)), res=60.0)
            for raster_id in range(n_files)
        ],
    )
    cells_df = resample.reproject_named_bands(
        *read_tables(spark, input_dir, *rasters.RASTER_TABLES), 32643, METRE_GRID, []
    )
    assert (cells_df.rdd.getNumPartitions(), cells_df.count()) == (
        n_files,
        144 * n_files,
    )
