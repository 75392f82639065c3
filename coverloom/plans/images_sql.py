"""DuckDB reference queries for the jobs that process prepared images."""

from coverloom.plans.common_sql import (
    ALL_BANDS,
    FIVE_INDICES,
    NDVI,
    USABLE_SAMPLES,
    format_per_band,
    from_utm_sql,
)
from coverloom.plans.composites_sql import CLAMPED_BANDS

_PIXEL_KEY = "site_id, obs_year, cx, cy"
IMAGES = f"(SELECT {_PIXEL_KEY}, {format_per_band('CASE WHEN NOT isnan({b}) THEN {b} END AS {b}')} FROM image_pixels)"
_BAND_NAMES = format_per_band("'{b}'")
_BAND_VALUES = f"""(
    SELECT {_PIXEL_KEY}, unnest(range(1, 13))::INT AS band, unnest([{_BAND_NAMES}]) AS band_name,
           unnest([{ALL_BANDS}]) AS value
    FROM {IMAGES})"""
_NEIGHBOURS = f"""
    image_pixels p CROSS JOIN range(-1, 2) across(i) CROSS JOIN range(-1, 2) up(j)
    JOIN (SELECT {_PIXEL_KEY}, b8 AS nir, {NDVI} AS ndvi FROM {IMAGES}) n
      ON n.site_id = p.site_id AND n.obs_year = p.obs_year AND n.cx = p.cx + i AND n.cy = p.cy + j"""

SPECTRAL_INDICES = f"SELECT *, {FIVE_INDICES} FROM {IMAGES}"

VALID_PIXEL_MASK = f"""
    SELECT {_PIXEL_KEY}, (12 - count(value))::INT AS n_missing, (count(*) FILTER (value <= 0))::INT AS n_not_positive,
           count(*) FILTER (value > 0) = 12 AS is_valid
    FROM {_BAND_VALUES} GROUP BY ALL"""

PIXEL_COORDINATES = f"""
    SELECT cx, cy, 10e0 * cx + 5 AS easting, 10e0 * cy + 5 AS northing, lon, lat,
           6378137 * radians(lon) AS web_x, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS web_y
    FROM {from_utm_sql("(SELECT DISTINCT cx, cy FROM image_pixels)")}"""

BAND_PERCENTILES = f"""
    SELECT site_id, obs_year, band_name, count(value) AS n_values,
           quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.99) AS p99
    FROM {_BAND_VALUES} GROUP BY ALL"""

PERCENTILE_CLAMP = f"SELECT {_PIXEL_KEY}, {CLAMPED_BANDS} FROM {IMAGES} WINDOW image AS (PARTITION BY site_id, obs_year)"

FEATURE_SCALING = f"""
    SELECT {_PIXEL_KEY}, {format_per_band("({b} - {b}_mean) / if({b}_std = 0, 1, {b}_std) AS {b}")}
    FROM {IMAGES}, (SELECT {format_per_band("avg({b}) AS {b}_mean, stddev_pop({b}) AS {b}_std")} FROM {USABLE_SAMPLES})"""

FOCAL_TEXTURE = f"""
    SELECT p.site_id, p.obs_year, p.cx, p.cy, count(nir)::INT AS n_values, avg(nir) AS b8_mean,
           stddev_pop(nir) AS b8_std, max(nir) - min(nir) AS b8_range
    FROM {_NEIGHBOURS} GROUP BY ALL"""

EDGE_STRENGTH = f"""
    SELECT *, sqrt(grad_x ** 2 + grad_y ** 2) AS magnitude
    FROM (SELECT p.site_id, p.obs_year, p.cx, p.cy,
                 if(count(ndvi) FILTER (i != 0 OR j != 0) = 8, sum(i * if(j = 0, 2, 1) * ndvi), NULL) AS grad_x,
                 if(count(ndvi) FILTER (i != 0 OR j != 0) = 8, sum(j * if(i = 0, 2, 1) * ndvi), NULL) AS grad_y
          FROM {_NEIGHBOURS} GROUP BY ALL)"""

INDEX_CHANGE = f"""
    WITH greenness AS (SELECT {_PIXEL_KEY}, {NDVI} AS ndvi FROM image_pixels),
    changes AS (
        SELECT site_id, cx, cy, a.ndvi AS ndvi_2019, b.ndvi AS ndvi_2024, b.ndvi - a.ndvi AS delta
        FROM greenness a JOIN greenness b USING (site_id, cx, cy)
        WHERE a.obs_year = 2019 AND b.obs_year = 2024 AND delta IS NOT NULL)
    SELECT changes.*, (delta - mean) / deviation AS z_score,
           CASE WHEN z_score < -2 THEN 'loss' WHEN z_score > 2 THEN 'gain' ELSE 'stable' END AS trend
    FROM changes JOIN (
        SELECT site_id, avg(delta) AS mean, if(count(DISTINCT delta) > 1, stddev_pop(delta), NULL) AS deviation
        FROM changes GROUP BY ALL) USING (site_id)"""

IMAGE_BLOCK_EXPORT = f"""
    WITH placed AS (
        SELECT site_id, obs_year, band, ((north - cy) // 32)::INT AS block_row, ((cx - west) // 32)::INT AS block_col,
               10e0 * west AS x0, 10e0 * (north + 1) AS y0, (north - cy) % 32 * 32 + (cx - west) % 32 AS slot, value
        FROM {_BAND_VALUES}
        JOIN (SELECT site_id, obs_year, min(cx) AS west, max(cy) AS north FROM image_pixels GROUP BY ALL)
             USING (site_id, obs_year)
        WHERE value IS NOT NULL)
    SELECT site_id, obs_year, band, block_row, block_col, x0, y0, count(value)::INT AS n_valid,
           list(coalesce(value, -9999)::FLOAT ORDER BY slot) AS cells
    FROM (SELECT * FROM (SELECT DISTINCT * EXCLUDE (slot, value) FROM placed), range(1024) slots(slot))
    NATURAL LEFT JOIN placed
    GROUP BY ALL"""
