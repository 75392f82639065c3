"""DuckDB reference queries for the raster jobs."""

from coverloom.plans.common_sql import bilinear, format_per_band, metre_cells_sql

IS_SOUND = """coalesce(
    band BETWEEN 1 AND len(band_names) AND block_row::BIGINT * block_size BETWEEN 0 AND height - 1
    AND block_col::BIGINT * block_size BETWEEN 0 AND width - 1 AND len(cells) = block_size * block_size, false)"""
_SOUND_BLOCKS = f"(SELECT DISTINCT * FROM raster_blocks JOIN rasters USING (raster_id) WHERE {IS_SOUND})"
VALID_CELLS = f"""(
    SELECT raster_id, band, (block_row * block_size + i // block_size)::INT AS r,
           (block_col * block_size + i % block_size)::INT AS c, value
    FROM (SELECT * EXCLUDE (cells), unnest(cells) AS value, unnest(range(len(cells))) AS i FROM {_SOUND_BLOCKS})
    WHERE r < height AND c < width AND NOT isnan(value) AND value IS DISTINCT FROM nodata)"""

RASTER_INGEST = f"""
    SELECT raster_id, band::INT AS band, r::INT AS px_row, c::INT AS px_col,
           x0 + (c + 0.5e0) * res AS x, y0 - (r + 0.5e0) * res AS y, value AS cell_value
    FROM (SELECT *, unnest(range(width)) AS c
          FROM (SELECT *, unnest(range(height)) AS r
                FROM (SELECT *, unnest(range(1, len(band_names) + 1)) AS band FROM rasters)))
    LEFT JOIN {VALID_CELLS} USING (raster_id, band, r, c)"""

RASTER_TRIM_BANDS = f"""
    WITH copies AS (
        SELECT raster_id, array_to_string(band_names[1:12], ',') AS kept_names, coalesce(n_blocks, 0) AS n_blocks,
               coalesce(n_valid, 0) AS n_valid, coalesce(value_sum, 0) AS value_sum
        FROM rasters
        LEFT JOIN (SELECT raster_id, count(*) AS n_blocks FROM {_SOUND_BLOCKS} WHERE band <= 12 GROUP BY ALL)
             USING (raster_id)
        LEFT JOIN (SELECT raster_id, count(*) AS n_valid, sum(value::DOUBLE) AS value_sum
                   FROM {VALID_CELLS} WHERE band <= 12 GROUP BY ALL) USING (raster_id)
        WHERE len(band_names) >= 12)
    SELECT raster_id, ['too_few_bands', 'unchanged', 'trimmed'][sign(len(band_names) - 12) + 2] AS status,
           len(band_names)::INT AS bands_in, kept_names, n_blocks, n_valid, value_sum
    FROM rasters LEFT JOIN copies USING (raster_id)"""

RASTER_METADATA = f"""
    SELECT raster_id, band::INT AS band, band_names[band] AS band_name, epsg, res, width, height,
           x0 AS min_x, y0 - height * res AS min_y, x0 + width * res AS max_x, y0 AS max_y,
           count(value) AS n_valid, count(value) / any_value(width * height) AS valid_share,
           min(value) AS min_value, max(value) AS max_value, avg(value::DOUBLE) AS mean_value
    FROM (SELECT *, unnest(range(1, len(band_names) + 1)) AS band FROM rasters)
    LEFT JOIN {VALID_CELLS} USING (raster_id, band)
    GROUP BY ALL"""

BANDS_TO_WIDE = f"""
    SELECT raster_id, r AS px_row, c AS px_col, {format_per_band("max(value) FILTER (band_names[band] = '{B}') AS {b}")}
    FROM {VALID_CELLS} JOIN rasters USING (raster_id)
    WHERE band_names[band] IN ({format_per_band("'{B}'")})
    GROUP BY ALL"""


def _placed(files: str) -> str:
    return f"""(
        SELECT *, floor((x0 - mosaic_x0) / res + 0.5)::BIGINT AS col_offset,
               floor((mosaic_y0 - y0) / res + 0.5)::BIGINT AS row_offset
        FROM {files} JOIN (
            SELECT layer_id,
                   CASE WHEN count(DISTINCT epsg) > 1 THEN 'mixed_crs' WHEN count(DISTINCT res) > 1 THEN 'mixed_res'
                        WHEN count(DISTINCT len(band_names)) > 1 THEN 'mixed_bands' ELSE 'ok' END AS status,
                   CASE status WHEN 'ok' THEN min(x0) END AS mosaic_x0,
                   CASE status WHEN 'ok' THEN max(y0) END AS mosaic_y0
            FROM {files} GROUP BY layer_id) USING (layer_id))"""


def _mosaic_sql(placements: str) -> str:
    return f"""(
        SELECT layer_id, band, (v.r + row_offset)::INT AS r, (v.c + col_offset)::INT AS c, value, raster_id
        FROM {VALID_CELLS} v JOIN {placements} USING (raster_id)
        WHERE col_offset IS NOT NULL AND band <= len(band_names)
        QUALIFY row_number() OVER (PARTITION BY layer_id, band, v.r + row_offset, v.c + col_offset
                                   ORDER BY piece_no, raster_id) = 1)"""


MOSAIC_GRID = f"""
    SELECT raster_id, layer_id, status, mosaic_x0, mosaic_y0,
           max(col_offset + width) OVER (PARTITION BY layer_id) AS mosaic_width,
           max(row_offset + height) OVER (PARTITION BY layer_id) AS mosaic_height, col_offset, row_offset
    FROM {_placed("rasters")}"""

RASTER_MOSAIC = f"""
    SELECT layer_id, band, r AS px_row, c AS px_col, value AS cell_value, raster_id AS source_raster_id
    FROM {_mosaic_sql(_placed("rasters"))}"""

MOSAIC_APPEND_PIECES = f"""
    WITH pieces AS (
        SELECT *, (row_number() OVER turn)::INT AS merge_no,
               [epsg, res, len(band_names)] = first([epsg, res, len(band_names)]) OVER turn AS accepted,
               CASE WHEN accepted THEN round((x0 - first(x0) OVER turn) / res) END AS col_offset,
               CASE WHEN accepted THEN round((first(y0) OVER turn - y0) / res) END AS row_offset
        FROM rasters WINDOW turn AS (PARTITION BY layer_id ORDER BY piece_no, raster_id))
    SELECT raster_id, layer_id, merge_no, accepted, coalesce(valid.n, 0) AS n_valid, coalesce(added.n, 0) AS n_added,
           (sum(coalesce(added.n, 0)) OVER (PARTITION BY layer_id ORDER BY merge_no))::BIGINT AS n_mosaic
    FROM pieces
    LEFT JOIN (SELECT raster_id, count(*) AS n FROM {VALID_CELLS} GROUP BY ALL) valid USING (raster_id)
    LEFT JOIN (SELECT raster_id, count(*) AS n FROM {_mosaic_sql("pieces")} GROUP BY ALL) added USING (raster_id)"""


RASTER_REPROJECT_UTM = f"""
    WITH cells AS MATERIALIZED {VALID_CELLS},
    points AS (
        SELECT * FROM {metre_cells_sql("(SELECT * FROM rasters WHERE epsg = 4326)", "raster_id")}
        JOIN (SELECT DISTINCT raster_id, band FROM cells) USING (raster_id))
    SELECT raster_id, band, cx, cy, blended AS cell_value
    FROM {bilinear("points", "cells", "raster_id, band", "cx, cy")}"""

RASTER_PREPARE = f"""
    WITH files AS (
        SELECT * REPLACE (band_names[1:12] AS band_names) FROM rasters WHERE epsg = 4326 AND len(band_names) >= 12),
    placed AS {_placed("files")},
    cells AS MATERIALIZED {_mosaic_sql("placed")},
    grids AS (
        SELECT layer_id, mosaic_x0 AS x0, mosaic_y0 AS y0, res,
               max(col_offset + width) AS width, max(row_offset + height) AS height
        FROM placed WHERE status = 'ok' GROUP BY ALL),
    points AS (SELECT * FROM {metre_cells_sql("grids", "layer_id")}, range(1, 13) bands(band))
    SELECT layer_id, cx, cy, {format_per_band("max(blended) FILTER (band = {n}) AS {b}")}
    FROM {bilinear("points", "cells", "layer_id, band", "cx, cy")} GROUP BY ALL"""


def _regrid_sql(predicate: str, size: int) -> str:
    return f"""
        WITH cells AS MATERIALIZED {VALID_CELLS},
        points AS (
            SELECT raster_id, band::INT AS band, px_row::INT AS px_row, px_col::INT AS px_col,
                   (px_col + 0.5e0) * {size} / res AS u, (px_row + 0.5e0) * {size} / res AS v
            FROM (SELECT *, unnest(range(ceil(width * res / {size})::INT)) AS px_col
                  FROM (SELECT *, unnest(range(ceil(height * res / {size})::INT)) AS px_row
                        FROM (SELECT *, unnest(range(1, len(band_names) + 1)) AS band FROM rasters WHERE {predicate})))),
        sampled AS {bilinear("points", "cells", "raster_id, band", "px_row, px_col")}"""


RASTER_RESAMPLE_BILINEAR = f"""
    {_regrid_sql("epsg = 32643", 15)} SELECT raster_id, band, px_row, px_col, blended AS cell_value FROM sampled"""

RESAMPLE_NEAREST = f"""
    {_regrid_sql("epsg = 32643 AND res > 10", 10)}
    SELECT raster_id, band, px_row, px_col, own AS cell_value FROM sampled"""


def _cubic_kernel_sql(dist: str) -> str:
    return f"if({dist} <= 1, 1.5 * {dist} ** 3 - 2.5 * {dist} ** 2 + 1, -0.5 * {dist} ** 3 + 2.5 * {dist} ** 2 - 4 * {dist} + 2)"


RESAMPLE_BICUBIC = f"""
    {_regrid_sql("epsg = 32643 AND res > 10", 10)},
    support AS (
        SELECT *, floor(v) + j AS r, floor(u) + i AS c, abs(c + 0.5 - u) AS du, abs(r + 0.5 - v) AS dv
        FROM points, range(-2, 3) across(i), range(-2, 3) down(j) WHERE du < 2 AND dv < 2),
    convolved AS (
        SELECT raster_id, band, px_row, px_col, sum({_cubic_kernel_sql("du")} * {_cubic_kernel_sql("dv")} * value) AS cubic
        FROM support LEFT JOIN cells USING (raster_id, band, r, c)
        GROUP BY ALL HAVING count(value) = count(*))
    SELECT raster_id, band, px_row, px_col, coalesce(cubic, blended) AS cell_value
    FROM sampled LEFT JOIN convolved USING (raster_id, band, px_row, px_col)"""

RASTER_ALIGN_BANDS = f"""
    WITH cells AS MATERIALIZED {VALID_CELLS},
    grids AS (
        SELECT * FROM rasters WHERE kind = 'native' AND 'B4' IN band_names
        QUALIFY raster_id = min(raster_id) OVER (PARTITION BY layer_id)),
    targets AS (
        SELECT layer_id, epsg, px_row::INT AS px_row, px_col::INT AS px_col,
               x0 + (px_col + 0.5e0) * res AS x, y0 - (px_row + 0.5e0) * res AS y
        FROM (SELECT *, unnest(range(width)) AS px_col FROM (SELECT *, unnest(range(height)) AS px_row FROM grids))),
    sources AS (
        SELECT * FROM (SELECT *, unnest(band_names) AS name, unnest(range(1, len(band_names) + 1)) AS band
                       FROM rasters WHERE kind = 'native')
        QUALIFY raster_id = min(raster_id) OVER (PARTITION BY layer_id, epsg, name)),
    points AS (
        SELECT raster_id, band, layer_id, name, px_row, px_col, (x - x0) / res AS u, (y0 - y) / res AS v
        FROM targets JOIN sources USING (layer_id, epsg)),
    sampled AS (
        SELECT *, if(name IN ('B2', 'B3', 'B4', 'B8'), own::DOUBLE, blended) AS value
        FROM {bilinear("points", "cells", "raster_id, band", "layer_id, name, px_row, px_col")})
    SELECT layer_id, px_row, px_col, {format_per_band("max(value) FILTER (name = '{B}') AS {b}")}
    FROM targets LEFT JOIN sampled USING (layer_id, px_row, px_col) GROUP BY ALL"""

MIXED_RASTERS_TO_IMAGES = f"""
    WITH cells AS MATERIALIZED {VALID_CELLS},
    centres AS (
        FROM {metre_cells_sql("(SELECT * FROM rasters WHERE epsg = 4326)", "raster_id")}
        UNION ALL
        SELECT raster_id, cx::INT, cy::INT, (10 * cx + 5 - x0) / res, (y0 - 10 * cy - 5) / res
        FROM (SELECT *, unnest(range((x0 / 10)::INT - 2, ((x0 + width * res) / 10)::INT + 2)) AS cx
              FROM (SELECT *, unnest(range(((y0 - height * res) / 10)::INT - 2, (y0 / 10)::INT + 2)) AS cy
                    FROM rasters WHERE epsg = 32643))),
    points AS (SELECT * FROM centres JOIN (SELECT DISTINCT raster_id, band FROM cells) USING (raster_id)),
    winners AS (
        SELECT *, band_names[band] AS name
        FROM {bilinear("points", "cells", "raster_id, band", "cx, cy")} JOIN rasters USING (raster_id)
        WHERE name IN ({format_per_band("'{B}'")})
        QUALIFY row_number() OVER (PARTITION BY layer_id, cx, cy, name ORDER BY piece_no, raster_id) = 1),
    years AS (SELECT layer_id, first(obs_year ORDER BY piece_no, raster_id) AS obs_year FROM rasters GROUP BY ALL)
    SELECT layer_id, years.obs_year, cx, cy, count(DISTINCT raster_id)::INT AS n_sources,
           {format_per_band("max(blended) FILTER (name = '{B}') AS {b}")}
    FROM winners JOIN years USING (layer_id) GROUP BY ALL"""
