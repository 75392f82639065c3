"""DuckDB SQL reference queries for the scene archive jobs."""

from coverloom.plans.common_sql import (
    ALL_BANDS,
    format_per_band,
    ring_edges_sql,
    covers_point_sql,
    turn,
)

DATED_SCENES = """(
    SELECT *, year(acquired_at)::INT AS obs_year FROM scenes
    WHERE acquired_at >= '2019-01-01' AND acquired_at < '2019-12-30'
       OR acquired_at >= '2024-01-01' AND acquired_at < '2024-12-15')"""
SELECTED_SCENES = f"(SELECT * FROM {DATED_SCENES} WHERE cloudy_pct < 2)"
SCORED_PIXELS = """(
    SELECT * FROM (SELECT DISTINCT * FROM scene_pixels)
    LEFT JOIN (SELECT DISTINCT * FROM cloud_scores) USING (scene_id, gx, gy))"""
CLEAR_PIXELS = f"(SELECT * FROM {SCORED_PIXELS} WHERE cs_cdf >= 0.6e0)"

_AREA_EDGES = ring_edges_sql("study_areas", "area_id", "lon", "lat")
AREA_CELLS = f"""(
    SELECT area_id, gx, gy
    FROM (SELECT DISTINCT gx, gy, (gx + 0.5e0) / 10000 AS lon, (gy + 0.5e0) / 10000 AS lat FROM scene_pixels)
    JOIN {_AREA_EDGES} e ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY area_id, gx, gy HAVING {covers_point_sql("lon", "lat")})"""

SCENE_ARCHIVE_LOAD = f"""
    SELECT scene_id, year(acquired_at)::INT AS obs_year,
           coalesce(sum(copies), 0)::BIGINT AS n_received, coalesce(sum(copies - 1), 0)::BIGINT AS n_repeated,
           count(copies) FILTER (acquired_at IS NULL OR is_blank) AS n_rejected,
           count(copies) FILTER (acquired_at IS NOT NULL AND NOT is_blank) AS n_loaded
    FROM scenes
    FULL JOIN (SELECT scene_id, gx, gy, coalesce({ALL_BANDS}) IS NULL AS is_blank, count(*) AS copies
               FROM scene_pixels GROUP BY ALL) USING (scene_id)
    GROUP BY ALL"""

SCENE_FILTER = f"""
    WITH area_edges AS {_AREA_EDGES},
    scene_edges AS {ring_edges_sql(f"(SELECT scene_id, footprint AS ring FROM {SELECTED_SCENES})", "scene_id", "lon", "lat")},
    pairs AS (
        SELECT area_id, scene_id FROM area_edges e, scene_edges f
        WHERE {turn("f.x1", "f.y1")} * {turn("f.x2", "f.y2")} < 0
          AND {turn("e.x1", "e.y1", "f")} * {turn("e.x2", "e.y2", "f")} < 0
        UNION
        SELECT area_id, scene_id FROM area_edges e
        JOIN (SELECT DISTINCT scene_id, x1 AS x, y1 AS y FROM scene_edges)
          ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY area_id, scene_id, x, y HAVING {covers_point_sql("x", "y")}
        UNION
        SELECT area_id, scene_id FROM scene_edges e
        JOIN (SELECT DISTINCT area_id, x1 AS x, y1 AS y FROM area_edges) ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY area_id, scene_id, x, y HAVING {covers_point_sql("x", "y")})
    SELECT area_id, scene_id, obs_year, cloudy_pct FROM pairs JOIN {SELECTED_SCENES} USING (scene_id)"""

CLOUD_MASK_REFLECTANCE = f"""
    SELECT scene_id, gx, gy, cs_cdf, coalesce(cs_cdf >= 0.6e0, false) AS is_clear,
           {format_per_band("CASE WHEN cs_cdf >= 0.6e0 THEN {b} / 10000 END AS {b}")}
    FROM {SCORED_PIXELS}"""

CLIP_TO_AREAS = f"""
    SELECT DISTINCT area_id, scene_id, gx, gy, {ALL_BANDS} FROM scene_pixels JOIN {AREA_CELLS} USING (gx, gy)"""

CLEAR_OBSERVATION_COVERAGE = f"""
    WITH seen AS (
        SELECT obs_year, gx, gy, CASE WHEN cs_cdf >= 0.6e0 THEN acquired_at::DATE END AS clear_on
        FROM {SCORED_PIXELS} JOIN {SELECTED_SCENES} USING (scene_id))
    SELECT obs_year, gx, gy, count(*) AS n_seen, count(clear_on) AS n_clear, min(clear_on) AS first_clear,
           max(clear_on) AS last_clear, nullif(max(gap), 0)::INT AS longest_gap_days
    FROM (SELECT *, clear_on - lag(clear_on) OVER (PARTITION BY obs_year, gx, gy ORDER BY clear_on) AS gap FROM seen)
    GROUP BY ALL"""

CLOUD_THRESHOLD_SWEEP = f"""
    SELECT y.obs_year, cloud_limit, score_pct, count(scene_id) AS n_rows, count(DISTINCT scene_id) AS n_scenes,
           count(DISTINCT gx || ' ' || gy) AS n_cells
    FROM unnest([2019, 2024]) y(obs_year)
    CROSS JOIN unnest([2, 10, 30]) l(cloud_limit) CROSS JOIN unnest([50, 60, 70, 80]) s(score_pct)
    LEFT JOIN (SELECT * FROM {SCORED_PIXELS} JOIN {DATED_SCENES} USING (scene_id)) p
           ON p.obs_year = y.obs_year AND cloudy_pct < cloud_limit AND cs_cdf >= score_pct / 100
    GROUP BY ALL"""
