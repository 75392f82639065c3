"""Helpers for building small input tables and for comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverloom.sources.tables import SCHEMAS
from coverloom.vocabulary import BANDS


def run_sql(data_dir: str, sql: str, **arrow_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL, in process, over the tables in ``data_dir`` and the given Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                # Without can_have_nan, DuckDB infers from a file's min/max statistics that it contains no NaN.
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}', can_have_nan = true)"
                )
        for name, table in arrow_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def sql_value(data_dir: str, sql: str, **arrow_tables: pa.Table):
    return run_sql(data_dir, sql, **arrow_tables)[0][0].as_py()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-12,
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats may differ by up to ``tolerance``. Null and NaN are treated as distinct.
    """
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        assert (
            field not in scalar_fields or left.type == right.type
        ), f"{field.name} is {left.type}, expected {right.type}"
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=0,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())],
                dtype=bool,
            )
        for row_index in np.flatnonzero(~matches)[:1]:
            actual_row, expected_row = (
                table.slice(row_index, 1).to_pylist()[0] for table in (actual, expected)
            )
            raise AssertionError(
                f"{field.name} differs in {(~matches).sum()} rows, such as {actual_row}; expected {expected_row}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write test rows as Parquet input tables. Omitted columns default to null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_band_values(value, **bands) -> dict:
    return dict.fromkeys(BANDS, value) | bands


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north)]


def area(area_id: int, points: Sequence[tuple[float, float]]) -> dict:
    return {
        "area_id": area_id,
        "ring": [{"lon": lon, "lat": lat} for lon, lat in points],
    }


def scene(
    scene_id: int,
    acquired="2019-06-01",
    cloudy_pct=0.0,
    published=None,
    footprint=box(-1, -1, 1, 1),
) -> dict:
    return {
        "scene_id": scene_id,
        "product_name": f"scene {scene_id}",
        "acquired_at": datetime.fromisoformat(acquired),
        "published_at": datetime.fromisoformat(published or acquired),
        "cloudy_pct": cloudy_pct,
        "footprint": area(0, footprint)["ring"],
    }


def scene_pixel(
    scene_id: int, gx: int, gy: int, value=1000, sensed="2019-06-01", **bands
) -> dict:
    return {
        "scene_id": scene_id,
        "gx": gx,
        "gy": gy,
        "sensed_at": datetime.fromisoformat(sensed),
    } | make_band_values(value, **bands)


def score(pixel: dict, cs_cdf=0.9, hours: float = 1) -> dict:
    key = {name: pixel[name] for name in ("scene_id", "gx", "gy")}
    return key | {
        "scored_at": pixel["sensed_at"] + timedelta(hours=hours),
        "cs_cdf": cs_cdf,
    }


def image_pixel(
    cx: int, cy: int, value=0.1, site_id: int = 1, obs_year: int = 2019, **bands
) -> dict:
    return {
        "site_id": site_id,
        "obs_year": obs_year,
        "cx": cx,
        "cy": cy,
    } | make_band_values(value, **bands)


def field_sample(
    sample_id: int, label: str | None, value=0.1, obs_year: int = 2019, **columns
) -> dict:
    return {
        "sample_id": sample_id,
        "obs_year": obs_year,
        "label": label,
    } | make_band_values(value, **columns)


def map_cell(
    cx: int, cy: int, class_code: int | None, obs_year: int = 2019, district_id: int = 1
) -> dict:
    return {
        "district_id": district_id,
        "obs_year": obs_year,
        "cx": cx,
        "cy": cy,
        "class_code": class_code,
    }


def polygon(
    polygon_id: int, label: str | None, *rings: Sequence[tuple[float, float]]
) -> dict:
    closed_rings = [[{"x": x, "y": y} for x, y in [*ring, ring[0]]] for ring in rings]
    return {"polygon_id": polygon_id, "label": label, "rings": closed_rings}


def label_file(
    file_id: int, body: str | dict | None, class_field: str | None = None
) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.geojson",
        "class_field": class_field,
        "uploaded_at": datetime(2024, 1, 1),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def raster(
    raster_id: int, values, block_size: int = 4, **header
) -> tuple[dict, list[dict]]:
    """Build a raster's header and blocks from ``values`` indexed by (band, row, column), padding edge blocks with 7."""
    values = np.asarray(values, dtype=np.float32)
    n_bands, height, width = values.shape
    band_names = [band.upper() for band in BANDS] + [
        f"EXTRA{i}" for i in range(n_bands)
    ]
    header = {
        "raster_id": raster_id,
        "layer_id": 1,
        "kind": "export",
        "piece_no": 0,
        "file_name": f"{raster_id}.tif",
        "epsg": 32643,
        "x0": 500_000.0,
        "y0": 2_000_000.0,
        "res": 10.0,
        "width": width,
        "height": height,
        "block_size": block_size,
        "band_names": band_names[:n_bands],
    } | header
    padded = np.pad(
        values,
        ((0, 0), (0, -height % block_size), (0, -width % block_size)),
        constant_values=7,
    )
    blocks = [
        {
            "raster_id": raster_id,
            "band": band + 1,
            "block_row": row,
            "block_col": col,
            "cells": padded[band, row * block_size :, col * block_size :][
                :block_size, :block_size
            ]
            .ravel()
            .tolist(),
        }
        for band, row, col in np.ndindex(
            n_bands, math.ceil(height / block_size), math.ceil(width / block_size)
        )
    ]
    return header, blocks


def write_rasters(folder: Path, *rasters: tuple[dict, list[dict]]) -> str:
    blocks = [block for _, raster_blocks in rasters for block in raster_blocks]
    return write_tables(
        folder, rasters=[header for header, _ in rasters], raster_blocks=blocks
    )


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
