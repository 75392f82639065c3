"""Input table schemas and readers with schema validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import StructType

from coverloom.errors import MissingInputError, SchemaMismatchError
from coverloom.sources.files import HadoopDirectory
from coverloom.sources.outputs import Output
from coverloom.vocabulary import BANDS, METRE_GRID

FILES_PER_BATCH = 10_000
# By default Spark skips files that are a week older than the newest one, which could drop late-arriving data.
MAX_FILE_AGE = "36500d"

_BAND_DN_FIELDS = ", ".join(f"{band} int" for band in BANDS)
_BAND_REFLECTANCE_FIELDS = ", ".join(f"{band} double" for band in BANDS)
_LONLAT_RING = "array<struct<lon: double, lat: double>>"

SCHEMAS = {
    "study_areas": f"area_id bigint, area_name string, ring {_LONLAT_RING}",
    "scenes": (
        "scene_id bigint, product_name string, platform string, acquired_at timestamp_ntz, "
        f"published_at timestamp_ntz, cloudy_pct double, footprint {_LONLAT_RING}"
    ),
    "scene_pixels": f"scene_id bigint, gx int, gy int, sensed_at timestamp_ntz, {_BAND_DN_FIELDS}",
    "cloud_scores": "scene_id bigint, gx int, gy int, scored_at timestamp_ntz, cs double, cs_cdf double",
    "rasters": (
        "raster_id bigint, layer_id bigint, kind string, piece_no int, file_name string, obs_year int, "
        "epsg int, x0 double, y0 double, res double, width int, height int, block_size int, "
        "nodata double, band_names array<string>"
    ),
    "raster_blocks": "raster_id bigint, band int, block_row int, block_col int, cells array<float>",
    "image_pixels": f"site_id bigint, obs_year int, cx int, cy int, {_BAND_REFLECTANCE_FIELDS}",
    "label_polygons": "polygon_id bigint, label string, rings array<array<struct<x: double, y: double>>>",
    "label_files": (
        "file_id bigint, file_name string, class_field string, uploaded_at timestamp_ntz, body string"
    ),
    "field_samples": (
        f"sample_id bigint, plot_id bigint, obs_year int, cx int, cy int, {_BAND_REFLECTANCE_FIELDS}, label string"
    ),
    "cover_maps": "district_id bigint, obs_year int, cx int, cy int, class_code int",
}

# Stored types accepted in place of a declared type. Spark infers small ids in partition directory names as ints.
_COMPATIBLE_TYPES = {"bigint": "int", "timestamp_ntz": "timestamp"}

# Maps an input table to the upstream job output table that can be read in its place.
PRODUCTS = {
    "scene_pixels": "archive",
    "rasters": "rasters",
    "raster_blocks": "raster_blocks",
    "image_pixels": "images",
    "label_files": "label_files",
    "cover_maps": "maps",
}
# Placeholder year for an image whose files do not specify one.
UNKNOWN_YEAR = 0

# One or more table directories or job output directories. The first one that contains a table takes precedence.
Inputs = str | Sequence[str]


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def locate_table(spark: SparkSession, data_dir: Inputs, name: str) -> str | Output:
    """Return the path of ``<directory>/<name>.parquet``, or the upstream job output that provides the table."""
    directories = data_dir if isinstance(data_dir, (list, tuple)) else [data_dir]
    for directory in directories:
        if HadoopDirectory(spark, path := table_path(directory, name)).exists():
            return path
        if name in PRODUCTS and (output := Output(spark, directory)).has(
            PRODUCTS[name]
        ):
            return output
    raise MissingInputError(
        f"Input table {name} not found in {', '.join(map(str, directories))}"
    )


def _read_output_as_input(output: Output, name: str) -> DataFrame:
    """Read a job's output and adapt it to the schema of the input table ``name``.

    ``layer_id`` maps to ``site_id``, and ``site_id`` to ``district_id``. Where maps overlap, each cell comes from
    the lowest district id that has a non-null class.
    """
    df = output.read(PRODUCTS[name])
    headers_table = f"{PRODUCTS[name]}_headers"
    if not output.has(headers_table):
        return df
    if (
        not output.read(headers_table)
        .filter(f"epsg != {METRE_GRID.epsg} OR res != {METRE_GRID.res}")
        .isEmpty()
    ):
        raise SchemaMismatchError(
            f"The {PRODUCTS[name]} in {output.path} are not on the metre grid"
        )
    df = df.withColumnRenamed("layer_id", "site_id").fillna(UNKNOWN_YEAR, ["obs_year"])
    if name != "cover_maps":
        return df
    first = F.min(
        struct(isnull("class_code"), col("site_id").alias("district_id"), "class_code")
    ).alias("first")
    return (
        df.groupBy("obs_year", "cx", "cy")
        .agg(first)
        .select("*", "first.district_id", "first.class_code")
    )


def read_table(spark: SparkSession, data_dir: Inputs, name: str) -> DataFrame:
    """Read an input table from a file or directory with its declared schema; see ``locate_table``.

    The stored schema is validated first, because the Parquet reader fills a missing column with nulls, which
    would be indistinguishable from a fully masked band.
    """
    source = locate_table(spark, data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    is_job_output = isinstance(source, Output)
    df = (
        _read_output_as_input(source, name)
        if is_job_output
        else spark.read.parquet(source)
    )
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in (dtype, _COMPATIBLE_TYPES.get(dtype, dtype))
    ]
    if mismatches:
        path = source.path if is_job_output else source
        raise SchemaMismatchError(
            f"Input table {name} at {path}: {'; '.join(mismatches)}"
        )
    return (
        df.select(*expected_types)
        if is_job_output
        else spark.read.schema(schema).parquet(source)
    )


def read_tables(spark: SparkSession, data_dir: Inputs, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_deliveries(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` from ``landing_dir`` and its partition directories."""
    if not HadoopDirectory(spark, landing_dir).exists():
        raise MissingInputError(f"Landing folder of {name} not found at {landing_dir}")
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    ).parquet(landing_dir)


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaMismatchError(
            f"Missing columns for {purpose}: {', '.join(missing)}"
        )
