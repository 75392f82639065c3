"""DuckDB reference queries for the composite jobs."""

from coverloom.plans.common_sql import (
    ALL_BANDS,
    bilinear,
    format_per_band,
    metre_cells_sql,
)
from coverloom.plans.scenes_sql import (
    AREA_CELLS,
    SELECTED_SCENES,
    CLEAR_PIXELS,
    DATED_SCENES,
)
from coverloom.vocabulary import COARSE_BANDS

_CLEAR_OBSERVATIONS = f"{CLEAR_PIXELS} JOIN {SELECTED_SCENES} USING (scene_id)"
_MEDIANS = "count(*) AS n_clear, " + format_per_band(
    "median({b}::DOUBLE) / 10000 AS {b}"
)
CLAMPED_BANDS = format_per_band("""CASE WHEN {b} IS NOT NULL
            THEN least(greatest({b}, quantile_cont({b}, 0.01) OVER image), quantile_cont({b}, 0.99) OVER image)
       END AS {b}""")

MEDIAN_COMPOSITE = (
    f"SELECT obs_year, gx, gy, {_MEDIANS} FROM {_CLEAR_OBSERVATIONS} GROUP BY ALL"
)

YEARLY_COMPOSITE_EXPORT = f"""
    SELECT area_id, obs_year, gx, gy, n_clear, {CLAMPED_BANDS}
    FROM ({MEDIAN_COMPOSITE}) JOIN {AREA_CELLS} USING (gx, gy)
    WINDOW image AS (PARTITION BY area_id, obs_year)"""

COMPOSITE_RESAMPLE_10M = f"""
    WITH composite AS MATERIALIZED ({YEARLY_COMPOSITE_EXPORT}),
    cells AS (
        SELECT area_id, obs_year, band, gy AS r, gx AS c, value
        FROM (UNPIVOT composite ON {ALL_BANDS} INTO NAME band VALUE value)),
    targets AS (
        SELECT * FROM (
            SELECT area_id, obs_year, gx, gy, 10 / 111319.49079327357e0 AS d,
                   (floor(gx / 10000 / d) + i)::INT AS tx, (floor(gy / 10000 / d) + j)::INT AS ty,
                   (tx + 0.5e0) * d * 10000 AS u, (ty + 0.5e0) * d * 10000 AS v
            FROM composite, range(3) across(i), range(3) down(j))
        WHERE floor(u) = gx AND floor(v) = gy),
    points AS (SELECT * FROM targets, (SELECT DISTINCT band FROM cells))
    SELECT area_id, obs_year, tx, ty, {format_per_band("max(own) FILTER (band = '{b}') AS {b}")},
           {format_per_band("max(blended) FILTER (band = '{b}') AS {b}_1", COARSE_BANDS)}
    FROM targets
    LEFT JOIN {bilinear("points", "cells", "area_id, obs_year, band", "tx, ty")} USING (area_id, obs_year, tx, ty)
    GROUP BY ALL"""

COMPOSITE_EXPORT_RESUME = f"""
    SELECT area_id, obs_year, CASE obs_year WHEN 2019 THEN 1 ELSE 2 END AS run_no, count(*) AS n_cells,
           {format_per_band("count({b})", separator=" + ")} AS n_values,
           {format_per_band("coalesce(sum({b}), 0)", separator=" + ")} AS value_sum
    FROM ({YEARLY_COMPOSITE_EXPORT}) GROUP BY ALL"""

COMPOSITE_LATE_SCENE_UPSERT = f"""
    SELECT obs_year, gx, gy,
           CASE WHEN max(published_at) < '2024-07-01' THEN 'kept'
                WHEN min(published_at) >= '2024-07-01' THEN 'inserted' ELSE 'updated' END AS outcome, {_MEDIANS}
    FROM {_CLEAR_OBSERVATIONS} GROUP BY ALL"""

MONTHLY_AREA_NDVI = f"""
    SELECT area_id, month_start, count(*) AS n_cells, avg(ndvi) AS mean_ndvi
    FROM (SELECT date_trunc('month', acquired_at)::DATE AS month_start, gx, gy, median((b8 - b4) / (b8 + b4)) AS ndvi
          FROM {CLEAR_PIXELS} JOIN scenes USING (scene_id) WHERE b8 + b4 != 0 GROUP BY ALL)
    JOIN {AREA_CELLS} USING (gx, gy)
    GROUP BY ALL"""

COMPOSITE_GAP_FILL = f"""
    SELECT obs_year, gx, gy,
           {format_per_band("({b}_first IS NULL AND {b}_any IS NOT NULL)::INT", separator=" + ")} AS n_filled,
           {format_per_band("coalesce({b}_first, {b}_any) / 10000 AS {b}")}
    FROM (SELECT obs_year, gx, gy,
                 {format_per_band("median({b}::DOUBLE) FILTER (cloudy_pct < 2) AS {b}_first, median({b}::DOUBLE) AS {b}_any")}
          FROM {CLEAR_PIXELS} JOIN {DATED_SCENES} USING (scene_id) GROUP BY ALL)"""

ARCHIVE_TO_UTM_IMAGES = f"""
    WITH composite AS MATERIALIZED (
        SELECT *, area_id AS site_id, min(gx) OVER image AS west, max(gy) OVER image AS north
        FROM ({YEARLY_COMPOSITE_EXPORT}) WINDOW image AS (PARTITION BY area_id, obs_year, gx // 64, gy // 64)),
    cells AS (
        SELECT site_id, obs_year, band, -1 - gy AS r, gx AS c, value
        FROM (UNPIVOT composite ON {ALL_BANDS} INTO NAME band VALUE value)),
    sheets AS (
        SELECT site_id, obs_year, west AS first_gx, north AS last_gy, west / 10000 AS x0, (north + 1) / 10000 AS y0,
               1e-4 AS res, max(gx) - west + 1 AS width, north - min(gy) + 1 AS height
        FROM composite GROUP BY site_id, obs_year, west, north),
    centres AS (
        SELECT DISTINCT ON (site_id, obs_year, cx, cy)
               site_id, obs_year, cx, cy, u + first_gx AS u, v - last_gy - 1 AS v
        FROM {metre_cells_sql("sheets", "site_id, obs_year, first_gx, last_gy")}),
    points AS (SELECT * FROM centres, (SELECT DISTINCT band FROM cells))
    SELECT site_id, obs_year, cx, cy, {format_per_band("max(blended) FILTER (band = '{b}') AS {b}")}
    FROM {bilinear("points", "cells", "site_id, obs_year, band", "cx, cy")} GROUP BY ALL"""
