"""Jobs that process training polygons: label file ingestion, polygon validation and pixel sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    avg,
    col,
    count,
    flatten,
    size,
    stddev_pop,
    transform,
    when,
)

from coverloom.functions.spectral import spectral_index
from coverloom.functions.values import is_complete
from coverloom.operators.bands import pivot_years
from coverloom.operators.change import AFTER, BEFORE
from coverloom.operators.polygons import (
    LABEL_EPSG_CODES,
    find_conflicting_polygons,
    label_pixels,
    join_pixels_to_polygons,
    reproject_polygons,
    rasterize_polygons,
)
from coverloom.runtime import cached, ensure_min_parallelism
from coverloom.sources.geojson import (
    explode_features,
    feature_label,
    parse_documents,
    validate_features,
)
from coverloom.sources.outputs import Output, Release
from coverloom.sources.tables import Inputs, read_table, read_tables
from coverloom.vocabulary import BANDS, IMAGE_KEY, IMAGE_PIXEL_KEY, METRE_GRID

__all__ = [
    "class_column_detect",
    "label_file_ingest",
    "polygon_reproject_utm",
    "polygon_rasterize",
    "label_conflicts",
    "training_sample_extract",
    "two_date_samples",
    "polygon_zonal_stats",
]

FEATURE = ("file_id", "feature_no")


def _read_documents(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    return parse_documents(
        ensure_min_parallelism(read_table(spark, data_dir, "label_files"))
    )


def class_column_detect(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Detect which property holds the land-cover class in each label file, or report why the file is unusable."""
    labels = array_distinct(array_compact(transform("features", feature_label)))
    return _read_documents(spark, data_dir).select(
        "file_id",
        "status",
        "class_column",
        array_size("features").alias("n_features"),
        when(col("status") == "ok", size(labels)).alias("n_labels"),
    )


def ingest_polygons(
    label_files: DataFrame, release: Release, epsg_codes: Sequence[int] | None = None
) -> DataFrame:
    """Write the labelled polygons from the label files to the ``polygons`` table and return them.

    Rejected files and features go to ``quarantine`` with a reason. If ``epsg_codes`` is given, any other CRS is
    also rejected.
    """
    validated_features = validate_features(
        parse_documents(ensure_min_parallelism(label_files)), epsg_codes
    )
    with cached(validated_features) as features:
        release.write(
            "polygons",
            features.filter("reason IS NULL").select(
                *FEATURE, "label", "epsg", "rings"
            ),
        )
        release.write(
            "quarantine",
            features.filter("reason IS NOT NULL").select(
                *FEATURE, "file_name", "reason"
            ),
        )
    return release.read("polygons")


def label_file_ingest(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded GeoJSON files into a polygon table, quarantine invalid input, and summarise each polygon."""
    with Output.of_job(spark, output_dir, "label-polygons").replace() as release:
        polygons = ingest_polygons(read_table(spark, data_dir, "label_files"), release)
    bounds = [
        f"array_{agg}(points.{axis}) AS {agg}_{axis}"
        for agg in ("min", "max")
        for axis in "xy"
    ]
    return polygons.withColumn("points", flatten("rings")).selectExpr(
        *FEATURE,
        "label",
        "epsg",
        "size(rings) AS n_rings",
        "size(points) AS n_points",
        *bounds,
    )


def polygon_reproject_utm(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    target_epsg: int = METRE_GRID.epsg,
    source_codes: Sequence[int] = LABEL_EPSG_CODES,
) -> DataFrame:
    """Reproject every vertex of the uploaded polygons to the image CRS.

    Files whose CRS is not in ``source_codes`` are listed in the ``unsupported_files`` table.
    """
    documents = _read_documents(spark, data_dir).filter("status != 'unreadable'")
    unsupported = documents.filter(
        col("epsg").isNull() | ~col("epsg").isin(*source_codes)
    )
    with Output.of_job(spark, output_dir, "reprojected-outlines").replace() as release:
        release.write(
            "unsupported_files", unsupported.select("file_id", "file_name", "epsg")
        )
    return (
        reproject_polygons(explode_features(documents), target_epsg, source_codes)
        .selectExpr(*FEATURE, "epsg", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(
            *FEATURE, "epsg", "ring_no", "posexplode(ring) AS (point_no, point)"
        )
        .selectExpr(
            *FEATURE, "ring_no", "point_no", "epsg AS source_epsg", "point.x", "point.y"
        )
    )


def polygon_rasterize(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the cells that each training polygon intersects, flagging those whose centre it covers."""
    cells = rasterize_polygons(
        read_table(spark, data_dir, "label_polygons"), ["polygon_id", "label"]
    )
    return cells.select("polygon_id", "cx", "cy", "label", "centre_inside")


def label_conflicts(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find the pairs of training polygons that would assign different labels to the same pixel."""
    return find_conflicting_polygons(read_table(spark, data_dir, "label_polygons"))


def training_samples(pixels: DataFrame, polygons: DataFrame) -> DataFrame:
    """Label the pixels that have all bands, returning one row per pixel and distinct intersecting polygon label."""
    return label_pixels(pixels.filter(is_complete()), polygons).select(
        *IMAGE_PIXEL_KEY, "label", *BANDS
    )


def training_sample_extract(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the training table: the bands and label of every complete pixel that intersects a labelled polygon."""
    samples = training_samples(
        *read_tables(spark, data_dir, "image_pixels", "label_polygons")
    )
    with Output.of_job(spark, output_dir, "training-samples").replace() as release:
        release.write("samples", samples.hint("rebalance"))
    return release.read("samples")


def two_date_samples(
    spark: SparkSession, data_dir: Inputs, *, before: int = BEFORE, after: int = AFTER
) -> DataFrame:
    """Build two-date training samples by pivoting both years' spectra into one row per pixel and label."""
    samples = training_samples(
        *read_tables(spark, data_dir, "image_pixels", "label_polygons")
    )
    return pivot_years(
        samples, ["site_id", "cx", "cy", "label"], BANDS, {"t1": before, "t2": after}
    )


def polygon_zonal_stats(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute zonal NDVI statistics per training polygon and image, to identify mixed or mislabelled polygons."""
    pixels, polygons = read_tables(spark, data_dir, "image_pixels", "label_polygons")
    polygon_pixels = join_pixels_to_polygons(pixels, polygons).select(
        "polygon_id", *IMAGE_KEY, "label", spectral_index("ndvi")
    )
    return polygon_pixels.groupBy("polygon_id", *IMAGE_KEY, "label").agg(
        count("*").alias("n_pixels"),
        count("ndvi").alias("n_values"),
        F.min("ndvi").alias("ndvi_min"),
        F.max("ndvi").alias("ndvi_max"),
        avg("ndvi").alias("ndvi_mean"),
        stddev_pop("ndvi").alias("ndvi_std"),
    )
