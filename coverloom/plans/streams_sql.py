"""DuckDB SQL reference queries for the streaming job results after all input has been processed."""

from coverloom.plans.common_sql import FIVE_INDICES, format_per_band
from coverloom.plans.composites_sql import MEDIAN_COMPOSITE
from coverloom.plans.rasters_sql import IS_SOUND
from coverloom.plans.scenes_sql import CLEAR_PIXELS, SCORED_PIXELS

_REFLECTANCES = format_per_band("{b} / 10000 AS {b}")

STREAM_MASKED_INDICES = f"""
    SELECT scene_id, gx, gy, {FIVE_INDICES} FROM (SELECT scene_id, gx, gy, {_REFLECTANCES} FROM {CLEAR_PIXELS})"""

STREAM_SCORE_LINK = f"""
    SELECT scene_id, count(*) AS n_pixels, count(*) FILTER (on_time) AS n_linked,
           count(*) FILTER (on_time AND cs_cdf >= 0.6e0) AS n_clear
    FROM (SELECT *, scored_at BETWEEN sensed_at AND sensed_at + INTERVAL 168 HOURS AS on_time FROM {SCORED_PIXELS})
    GROUP BY ALL"""

STREAM_MONTHLY_COVERAGE = f"""
    SELECT date_trunc('month', sensed_at)::DATE AS month_start, floor(gx / 256)::INT AS tile_x,
           floor(gy / 256)::INT AS tile_y, count(*) AS n_pixels, count(*) FILTER (cs_cdf >= 0.6e0) AS n_clear,
           count(DISTINCT scene_id) AS n_scenes
    FROM {SCORED_PIXELS} GROUP BY ALL"""

STREAM_LATEST_CLEAR_MOSAIC = f"""
    SELECT gx, gy, scene_id, sensed_at::DATE AS sensed_on, {_REFLECTANCES}
    FROM {CLEAR_PIXELS} WHERE {format_per_band("{b} IS NOT NULL", separator=" AND ")}
    QUALIFY row_number() OVER (PARTITION BY gx, gy ORDER BY sensed_at DESC, scene_id DESC) = 1"""

STREAM_MEDIAN_COMPOSITE = MEDIAN_COMPOSITE

STREAM_RASTER_ARRIVALS = f"""
    SELECT *, n_sound = n_expected AS is_complete FROM (
        SELECT raster_id,
               (len(band_names) * ceil(width / block_size) * ceil(height / block_size))::BIGINT AS n_expected,
               count(copies) FILTER ({IS_SOUND}) AS n_sound, count(copies) FILTER (NOT {IS_SOUND}) AS n_damaged,
               coalesce(sum(copies - 1), 0)::BIGINT AS n_repeated
        FROM rasters LEFT JOIN (SELECT *, count(*) AS copies FROM raster_blocks GROUP BY ALL) USING (raster_id)
        GROUP BY ALL)"""
