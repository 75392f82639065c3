"""DuckDB reference queries for the training polygon jobs."""

from coverloom.plans.common_sql import (
    ALL_BANDS,
    HAS_ALL_BANDS,
    NDVI,
    format_per_band,
    ring_edges_sql,
    covers_point_sql,
    to_utm_sql,
    turn,
)

_PARSED = """
    WITH documents AS (
        SELECT file_id, class_field, doc,
               coalesce(TRY_CAST(regexp_extract(doc ->> '$.crs.properties.name', 'EPSG::([0-9]+)$', 1) AS INT),
                        4326) AS epsg
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM label_files)
        WHERE json_type(doc, '$.features') = 'ARRAY'),
    features AS (
        SELECT file_id, class_field, epsg, unnest(range(len(items)))::INT AS feature_no, unnest(items) AS feature
        FROM (SELECT *, json_extract(doc, '$.features[*]') AS items FROM documents)),
    properties AS (
        SELECT file_id, class_field, feature_no, unnest(names) AS name, unnest(range(len(names))) AS place,
               unnest(json_extract_string(feature, '$.properties.*')) AS text
        FROM (SELECT *, json_keys(feature, '$.properties') AS names FROM features)),
    class_columns AS (
        SELECT file_id, first(name ORDER BY feature_no, place) AS name FROM properties
        WHERE if(class_field IS NULL,
                 lower(name) IN ('class', 'classname', 'lulc', 'landcover', 'land_cover', 'land_use', 'category'),
                 name = class_field)
        GROUP BY ALL),
    labels AS (
        SELECT file_id, feature_no, name, text AS label FROM properties JOIN class_columns USING (file_id, name)),
    outlines AS (
        SELECT file_id, feature_no, epsg,
               CASE feature ->> '$.geometry.type'
                    WHEN 'Polygon' THEN TRY_CAST(feature -> '$.geometry.coordinates' AS DOUBLE[][][])
                    WHEN 'MultiPolygon' THEN flatten(TRY_CAST(feature -> '$.geometry.coordinates' AS DOUBLE[][][][]))
               END AS rings
        FROM features),
    positions AS (
        SELECT * EXCLUDE (ring), unnest(range(len(ring)))::INT AS point_no, unnest(ring) AS p
        FROM (SELECT * EXCLUDE (rings), unnest(range(len(rings)))::INT AS ring_no, unnest(rings) AS ring
              FROM outlines))"""

CLASS_COLUMN_DETECT = f"""{_PARSED}
    SELECT file_id,
           CASE WHEN doc IS NULL THEN 'unreadable' WHEN name IS NULL THEN 'no_class_column' ELSE 'ok' END AS status,
           name AS class_column, json_array_length(doc, '$.features')::INT AS n_features, n_labels
    FROM label_files LEFT JOIN documents USING (file_id)
    LEFT JOIN (SELECT file_id, name, count(DISTINCT label)::INT AS n_labels FROM labels GROUP BY ALL) USING (file_id)"""

LABEL_FILE_INGEST = f"""{_PARSED}
    SELECT file_id, feature_no, label, epsg, count(DISTINCT ring_no)::INT AS n_rings, count(*)::INT AS n_points,
           min(p[1]) AS min_x, min(p[2]) AS min_y, max(p[1]) AS max_x, max(p[2]) AS max_y
    FROM positions JOIN labels USING (file_id, feature_no) WHERE label IS NOT NULL GROUP BY ALL"""

POLYGON_REPROJECT_UTM = f"""{_PARSED},
    in_degrees AS (
        SELECT *, CASE epsg WHEN 4326 THEN p[1] WHEN 3857 THEN degrees(p[1] / 6378137) END AS lon,
               CASE epsg WHEN 4326 THEN p[2] WHEN 3857 THEN degrees(2 * atan(exp(p[2] / 6378137))) - 90 END AS lat
        FROM positions WHERE epsg IN (4326, 3857, 32643))
    SELECT file_id, feature_no, ring_no, point_no, epsg AS source_epsg,
           coalesce(easting, p[1]) AS x, coalesce(northing, p[2]) AS y
    FROM {to_utm_sql("in_degrees")}"""

_CORNER_TURNS = ", ".join(
    turn(f"(10e0 * cx + {dx})", f"(10e0 * cy + {dy})")
    for dx in (0, 10)
    for dy in (0, 10)
)

POLYGON_RASTERIZE = f"""
    WITH edges AS {ring_edges_sql("(SELECT *, unnest(rings) AS ring FROM label_polygons)", "polygon_id, label")},
    candidates AS (
        SELECT polygon_id, cx::INT AS cx, unnest(range(south, north))::INT AS cy
        FROM (SELECT polygon_id, unnest(range((min(x1) / 10)::INT - 2, (max(x1) / 10)::INT + 2)) AS cx,
                     (min(y1) / 10)::INT - 2 AS south, (max(y1) / 10)::INT + 2 AS north
              FROM edges GROUP BY polygon_id))
    SELECT polygon_id, cx, cy, label, {covers_point_sql("(10e0 * cx + 5)", "(10e0 * cy + 5)")} AS centre_inside
    FROM candidates JOIN edges e USING (polygon_id)
    GROUP BY polygon_id, cx, cy, label
    HAVING centre_inside OR bool_or(
        least(x1, x2) <= 10e0 * cx + 10 AND greatest(x1, x2) >= 10e0 * cx
        AND least(y1, y2) <= 10e0 * cy + 10 AND greatest(y1, y2) >= 10e0 * cy
        AND least({_CORNER_TURNS}) <= 0 AND greatest({_CORNER_TURNS}) >= 0)"""

LABEL_CONFLICTS = f"""
    WITH cells AS MATERIALIZED ({POLYGON_RASTERIZE})
    SELECT a.polygon_id AS polygon_a, b.polygon_id AS polygon_b, a.label AS label_a, b.label AS label_b,
           count(*) AS n_cells
    FROM cells a JOIN cells b USING (cx, cy) WHERE a.polygon_id < b.polygon_id AND a.label != b.label GROUP BY ALL"""

TRAINING_SAMPLE_EXTRACT = f"""
    SELECT DISTINCT site_id, obs_year, cx, cy, label, {ALL_BANDS}
    FROM image_pixels JOIN ({POLYGON_RASTERIZE}) USING (cx, cy) WHERE label IS NOT NULL AND {HAS_ALL_BANDS}"""

TWO_DATE_SAMPLES = f"""
    WITH samples AS MATERIALIZED ({TRAINING_SAMPLE_EXTRACT})
    SELECT site_id, cx, cy, label, {format_per_band("a.{b} AS {b}_t1")}, {format_per_band("b.{b} AS {b}_t2")}
    FROM samples a JOIN samples b USING (site_id, cx, cy, label) WHERE a.obs_year = 2019 AND b.obs_year = 2024"""

POLYGON_ZONAL_STATS = f"""
    SELECT polygon_id, site_id, obs_year, label, count(*) AS n_pixels, count(ndvi) AS n_values, min(ndvi) AS ndvi_min,
           max(ndvi) AS ndvi_max, avg(ndvi) AS ndvi_mean, stddev_pop(ndvi) AS ndvi_std
    FROM (SELECT *, {NDVI} AS ndvi FROM image_pixels) JOIN ({POLYGON_RASTERIZE}) USING (cx, cy) GROUP BY ALL"""
