"""GeoJSON FeatureCollections of labelled polygons: parsing uploaded ones, without a shuffle, and writing new ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    from_json,
    get,
    get_json_object,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from coverloom.errors import MissingInputError
from coverloom.functions.projection import LONLAT
from coverloom.sources.files import HadoopDirectory

# Lowercase property names used to auto-detect the land-cover class column.
CLASS_PROPERTY_NAMES = (
    "class",
    "classname",
    "lulc",
    "landcover",
    "land_cover",
    "land_use",
    "category",
)
MIN_RING_POINTS = 3

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark returns both nested JSON values and string contents as plain text. To distinguish them, every string in a
# document, including keys, is prefixed with this character, which cannot start any other JSON value.
_STRING_MARKER = "_"
_STRING_CONTENT = r'((?:[^"\\]++|\\.)*+)'


def read_geojson_files(
    spark: SparkSession, path: str, class_field: str | None = None
) -> DataFrame:
    """Read a GeoJSON file or directory into a DataFrame with the ``label_files`` schema."""
    if not HadoopDirectory(spark, path).exists():
        raise MissingInputError(f"No label files found at {path}")
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            xxhash64("path").alias("file_id"),
            col("path").alias("file_name"),
            lit(class_field).cast("string").alias("class_field"),
            col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
            col("content").cast("string").alias("body"),
        )
    )


def _parse_json(text: str | Column, schema: str) -> Column:
    """Parse one level of JSON. Nested values declared as strings stay JSON text, which isolates their parse errors."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def _strip_marker(value: Column) -> Column:
    """Remove string markers, returning the content of a string or the JSON text of any other value."""
    unmarked_json = regexp_replace(
        value, f'"{_STRING_MARKER}{_STRING_CONTENT}"', '"$1"'
    )
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2))).otherwise(
        unmarked_json
    )


def _parse_feature(text: Column) -> Column:
    return _parse_json(text, "_properties string, _geometry string")


def _with_properties(feature: Column) -> Column:
    properties = _parse_json(feature["_properties"], "map<string, string>")
    return struct(
        properties.alias("properties"), feature["_geometry"].alias("geometry")
    )


def feature_label(feature: Column) -> Column:
    """Return the feature property named by the document's ``class_column``, as a string."""
    return _strip_marker(
        try_element_at(
            feature["properties"], concat(lit(_STRING_MARKER), "class_column")
        )
    )


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each file into ``status``, ``epsg``, ``class_column`` and ``features`` (null if the file is unreadable).

    The class column is ``class_field`` if the uploader specified one, otherwise the first property in the document
    that matches ``CLASS_PROPERTY_NAMES``.
    """
    # The parser stops after the first complete value, so append a sentinel that is reached only if the body is not
    # truncated and has no trailing content. A body cannot spoof the sentinel, because its key has no string marker.
    marked = regexp_replace("body", f'"{_STRING_CONTENT}("?)', f'"{_STRING_MARKER}$1$2')
    wrapped = concat(lit("["), marked, lit(', {"complete": true}]'))
    parts = _parse_json(
        wrapped,
        "array<struct<_features: array<string>, _crs: string, complete: string>>",
    )
    parsed = files.select("file_id", "file_name", "class_field", parts.alias("parts"))

    document = expr(
        "if(array_size(parts) = 2 AND parts[1].complete = 'true', parts[0], NULL)"
    )
    epsg_code = regexp_extract(
        get_json_object(document["_crs"], "$._properties._name"), r"EPSG::(\d+)$", 1
    )
    documents = parsed.select(
        "file_id",
        "file_name",
        "class_field",
        when(epsg_code != "", epsg_code.try_cast("int"))
        .otherwise(LONLAT)
        .alias("epsg"),
        transform(
            transform(document["_features"], _parse_feature), _with_properties
        ).alias("features"),
    )

    names = expr(
        "flatten(transform(features, f -> coalesce(map_keys(f.properties), array())))"
    )
    names = transform(names, lambda name: substr(name, lit(2)))
    matches = F.filter(
        names,
        lambda name: coalesce(
            name == col("class_field"), lower(name).isin(*CLASS_PROPERTY_NAMES)
        ),
    )
    status = """CASE WHEN features IS NULL THEN 'unreadable'
                     WHEN class_column IS NULL THEN 'no_class_column' ELSE 'ok' END AS status"""
    documents_with_status = documents.withColumn(
        "class_column", get(matches, 0)
    ).selectExpr("*", status)
    return _with_pushdown_barrier(documents_with_status.drop("class_field"))


def _with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown with a one-row generator, so downstream filters do not repeat the JSON parsing."""
    return df.selectExpr("inline(array(struct(*)))")


def explode_features(documents: DataFrame) -> DataFrame:
    """Explode readable files into one row per feature with ``feature_no``, ``label``, ``geometry_type`` and ``rings``.

    ``rings`` lists all outer rings and holes as written, without Z coordinates. It is null unless the geometry is
    a Polygon or MultiPolygon with well-formed coordinates.
    """
    file_columns = ["file_id", "file_name", "status", "epsg"]
    features = documents.select(
        *file_columns,
        "class_column",
        posexplode("features").alias("feature_no", "feature"),
    ).select(
        *file_columns,
        "feature_no",
        feature_label(col("feature")).alias("label"),
        _parse_json("feature.geometry", "_type string, _coordinates string").alias(
            "geometry"
        ),
    )
    polygons = expr(
        """CASE geometry._type WHEN '_Polygon' THEN concat('[', geometry._coordinates, ']')
                               WHEN '_MultiPolygon' THEN geometry._coordinates END"""
    )
    positions = flatten(_parse_json(polygons, "array<array<array<array<double>>>>"))
    is_valid_position = "array_size(p) >= 2 AND abs(p[0]) + abs(p[1]) < double('inf')"
    is_valid_ring = f"array_size(ring) >= {MIN_RING_POINTS} AND forall(ring, p -> {is_valid_position})"
    rings = f"""if(array_size(positions) > 0 AND forall(positions, ring -> {is_valid_ring}),
                   transform(positions, ring -> transform(ring, p -> named_struct('x', p[0], 'y', p[1]))),
                   NULL) AS rings"""
    features_with_rings = features.withColumn("positions", positions).selectExpr(
        *file_columns,
        "feature_no",
        "label",
        "substr(geometry._type, 2) AS geometry_type",
        rings,
    )
    return _with_pushdown_barrier(features_with_rings)


def validate_features(
    documents: DataFrame, epsg_codes: Sequence[int] | None = None
) -> DataFrame:
    """Return the features of valid files with a rejection ``reason``, which is null for valid labelled polygons.

    An invalid file yields a single row with a null ``feature_no``. If ``epsg_codes`` is given, a file with any
    other CRS is also invalid.
    """
    if epsg_codes is not None:
        keep_status = (col("status") != "ok") | col("epsg").isin(*epsg_codes)
        documents = documents.withColumn(
            "status", when(keep_status, col("status")).otherwise("unsupported_crs")
        )
    with_placeholders = documents.withColumn(
        "features", expr("if(status = 'ok', features, array(NULL))")
    )
    reason = """CASE WHEN status != 'ok' THEN status
                     WHEN coalesce(geometry_type, '') NOT IN ('Polygon', 'MultiPolygon') THEN 'not_a_polygon'
                     WHEN rings IS NULL THEN 'malformed_coordinates'
                     WHEN label IS NULL THEN 'no_label' END"""
    return explode_features(with_placeholders).withColumns(
        {
            "feature_no": expr("if(status = 'ok', feature_no, NULL)"),
            "reason": expr(reason),
        }
    )


def build_feature_collections(polygons: DataFrame, epsg: int) -> DataFrame:
    """Build one FeatureCollection per ``file_name``, returned with the columns of the ``label_files`` table.

    Each polygon needs GeoJSON ``coordinates`` and a ``properties`` struct whose first field is its class.
    """
    geometry = struct(lit("Polygon").alias("type"), "coordinates").alias("geometry")
    features = sort_array(
        collect_list(struct(lit("Feature").alias("type"), "properties", geometry))
    )
    crs = expr(
        f"named_struct('type', 'name', 'properties', named_struct('name', 'urn:ogc:def:crs:EPSG::{epsg}'))"
    )
    body = struct(
        lit("FeatureCollection").alias("type"),
        crs.alias("crs"),
        features.alias("features"),
    )
    return polygons.groupBy("file_name").agg(
        xxhash64("file_name").alias("file_id"),
        lit(polygons.schema["properties"].dataType.names[0]).alias("class_field"),
        expr("convert_timezone('UTC', localtimestamp()) AS uploaded_at"),
        to_json(body).alias("body"),
    )
