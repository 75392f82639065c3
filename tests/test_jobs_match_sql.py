"""Compare each job that can be expressed in SQL with its reference query on the sample tables."""

import importlib
import importlib.util

import pytest

from coverloom.cli import discover_jobs
from coverloom.operators import mosaic, neighbourhood, quantiles
from coverloom.sources.tables import SCHEMAS
from tests.support import assert_same_rows, run_sql

# Map projections and long sums accumulate floating-point error, so these jobs need looser tolerances.
TOLERANCES = {
    "archive_to_utm_images": 1e-6,
    "composite_export_resume": 1e-8,
    "mixed_rasters_to_images": 1e-6,
    "pixel_coordinates": 1e-5,
    "polygon_reproject_utm": 1e-5,
    "raster_prepare": 1e-6,
    "raster_reproject_utm": 1e-6,
}


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{discover_jobs()[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in discover_jobs() if get_reference_sql(name)]


def assert_matches_sql(spark, job_name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, get_reference_sql(job_name))
    assert_same_rows(
        discover_jobs()[job_name](spark, data_dir),
        expected,
        TOLERANCES.get(job_name, 1e-9),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_with_large_and_skewed_data_strategies(
    spark, small_data_dir, nothing_is_small, monkeypatch, name
):
    monkeypatch.setattr(quantiles, "SORT_LIMIT", 3)
    monkeypatch.setattr(mosaic, "MAX_FILES_PER_TILE", 1)
    monkeypatch.setattr(neighbourhood, "TILE_SIDE", 5)
    assert_matches_sql(spark, name, small_data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, tables, name):
    assert_matches_sql(spark, name, tables(**dict.fromkeys(SCHEMAS, [])))
