import math

import numpy as np
import pytest

from coverloom.errors import ImageTooLargeError
from coverloom.operators import fill
from coverloom.operators.scaling import Scaler
from coverloom.plans import images
from coverloom.sources.outputs import Output
from coverloom.sources.tables import read_table
from coverloom.vocabulary import BANDS
from tests.support import (
    assert_same_rows,
    field_sample,
    image_pixel,
    collect_sorted_rows,
    run_sql,
)

NAN = math.nan


def is_missing(value) -> bool:
    return value is None or math.isnan(value)


def fill_gaps_brute_force(pixels: list[dict]) -> dict:
    filled = {}
    for band in BANDS:
        cells = {
            (row["site_id"], row["obs_year"], row["cx"], row["cy"]): row[band]
            for row in pixels
        }
        valid_cells = {
            cell: value for cell, value in cells.items() if not is_missing(value)
        }
        gaps, round_no = cells.keys() - valid_cells.keys(), 0
        while True:
            round_no, newly_filled = round_no + 1, {}
            for site, year, x, y in gaps:
                neighbours = [
                    (site, year, x + dx, y + dy)
                    for dx in (-1, 0, 1)
                    for dy in (-1, 0, 1)
                ]
                if values := [
                    valid_cells[cell] for cell in neighbours if cell in valid_cells
                ]:
                    newly_filled[site, year, x, y] = sum(values) / len(values)
            if not newly_filled:
                break
            valid_cells |= newly_filled
            gaps -= newly_filled.keys()
            filled |= {
                (*cell, band): (pytest.approx(value, abs=1e-12), round_no)
                for cell, value in newly_filled.items()
            }
        filled |= {(*cell, band): (None, None) for cell in gaps}
    return filled


def assert_gap_fill_matches_brute_force(spark, input_dir: str, output_dir: str) -> dict:
    pixels = run_sql(input_dir, "FROM image_pixels").to_pylist()
    rows = images.nodata_fill(spark, input_dir, output_dir).collect()
    actual = {tuple(row[:5]): tuple(row[5:]) for row in rows}
    assert len(actual) == len(rows)
    assert actual == fill_gaps_brute_force(pixels)
    assert Output(spark, output_dir).read("images").count() == len(pixels)
    return actual


def test_gap_fill_matches_brute_force_on_sample_images(spark, data_dir, output_dir):
    assert_gap_fill_matches_brute_force(spark, data_dir, output_dir)


def test_fills_gaps_across_multiple_passes_and_tiles(
    spark, tables, output_dir, monkeypatch
):
    monkeypatch.setattr(fill, "TILE_SIDE", 7)
    monkeypatch.setattr(fill, "ROUNDS_PER_PASS", 4)
    rng = np.random.default_rng(6)
    pixels = [
        image_pixel(
            x,
            y,
            NAN if math.hypot(x, y) < 9 else rng.random(),
            b9=None,
            b2=0.3 if x < -8 else None,
        )
        for x in range(-11, 11)
        for y in range(-11, 11)
        if rng.random() < 0.85
    ]
    pixels += [
        image_pixel(40, 40, NAN),
        image_pixel(0, 0, 0.5, site_id=2),
        image_pixel(1, 1, None, site_id=2),
    ]
    filled = assert_gap_fill_matches_brute_force(
        spark, tables(image_pixels=pixels), output_dir
    )
    assert (
        max(round_no or 0 for _, round_no in filled.values()) > 3 * fill.ROUNDS_PER_PASS
    )


def test_exported_blocks_unpack_to_source_images(spark, small_data_dir, output_dir):
    unpacked = {}
    for block in images.image_block_export(
        spark, small_data_dir, output_dir, block_size=5
    ).collect():
        for index, value in enumerate(block.cells):
            cx = block.x0 / 10 + block.block_col * 5 + index % 5
            cy = block.y0 / 10 - 1 - block.block_row * 5 - index // 5
            if value != -9999:
                unpacked[
                    block.site_id, block.obs_year, cx, cy, BANDS[block.band - 1]
                ] = value
    assert unpacked == {
        (row["site_id"], row["obs_year"], row["cx"], row["cy"], band): np.float32(
            row[band]
        )
        for row in run_sql(small_data_dir, "FROM image_pixels").to_pylist()
        for band in BANDS
        if not is_missing(row[band])
    }
    headers_df = Output(spark, output_dir).read("headers")
    assert set(collect_sorted_rows(headers_df, "epsg", "block_size", "nodata")) == {
        (32643, 5, -9999)
    }


def test_export_rejects_oversized_image(spark, tables, output_dir):
    input_dir = tables(
        image_pixels=[image_pixel(0, 0), image_pixel(4_000_000, 4_000_000)]
    )
    with pytest.raises(ImageTooLargeError):
        images.image_block_export(spark, input_dir, output_dir)
    assert not Output(spark, output_dir).releases()


def test_scaler_is_saved_and_handles_constant_band(spark, tables, output_dir):
    samples = [
        field_sample(1, "Water", 0.1, b1=1.0),
        field_sample(2, "Barren", 0.1, b1=5.0),
    ]
    samples += [field_sample(3, "water", 9.0)]
    input_dir = tables(
        field_samples=samples + samples[:1],
        image_pixels=[image_pixel(0, 0, 0.6, b1=7.0, b3=NAN)],
    )
    scaled_df = images.feature_scaling(spark, input_dir, output_dir)
    assert collect_sorted_rows(scaled_df, "b1", "b2", "b3") == [(2.0, 0.5, None)]
    loaded_scaler = Scaler.from_table(Output(spark, output_dir).read("scaling"))
    assert_same_rows(
        loaded_scaler.apply(read_table(spark, input_dir, "image_pixels")), scaled_df
    )


def test_z_score_is_null_when_changes_have_zero_variance(spark, tables):
    pixels = [
        image_pixel(x, 0, obs_year=year, b8=nir)
        for x in range(3)
        for year, nir in ((2019, 0.7), (2024, 0.2))
    ]
    changes_df = images.index_change(spark, tables(image_pixels=pixels))
    assert collect_sorted_rows(changes_df, "z_score", "trend") == [(None, "stable")] * 3


def test_approximate_percentiles_are_null_for_empty_band(spark, tables):
    estimates_df = images.approx_band_percentiles(
        spark, tables(image_pixels=[image_pixel(0, 0, 0.3, b1=NAN, b11=None)])
    )
    assert collect_sorted_rows(estimates_df, "band_name", "n_values", "p1", "p99")[
        :3
    ] == [
        ("b1", 0, None, None),
        ("b11", 0, None, None),
        ("b12", 1, 0.3, 0.3),
    ]


@pytest.mark.parametrize("scale", ["data_dir", "large_data_dir"])
def test_approximate_percentiles_are_within_rank_error_bound(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    pixels = run_sql(data_dir, "FROM image_pixels").to_pandas()
    estimates = images.approx_band_percentiles(spark, data_dir).collect()
    assert len(estimates) == pixels.obs_year.nunique() * len(BANDS)
    for row in estimates:
        values = np.sort(
            pixels.loc[pixels.obs_year == row.obs_year, row.band_name].dropna()
        )
        n = len(values)
        assert row.n_values == n
        for estimate, p in ((row.p1, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            min_rank, max_rank = np.clip(
                [math.floor((p - 0.001) * n), math.ceil((p + 0.001) * n) + 1], 1, n
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
