"""DuckDB SQL reference queries for the field sample profiling jobs."""

from coverloom.plans.common_sql import ALL_BANDS, CLASS_TABLE, USABLE_SAMPLES

CLASS_COUNTS_AND_CODES = """
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_code, count(*) AS n_samples,
           count(*) / sum(count(*)) OVER () AS sample_share
    FROM (SELECT DISTINCT * FROM field_samples) WHERE label IS NOT NULL GROUP BY label"""

MAX_SAFE_FOLDS = f"""
    SELECT *, n_samples = min(n_samples) OVER () AS is_rarest, min(n_samples) OVER () // 100 AS max_folds,
           max_folds >= 3 AS enough
    FROM (SELECT name AS label, count(sample_id) AS n_samples
          FROM {CLASS_TABLE} LEFT JOIN {USABLE_SAMPLES} s ON s.label = name GROUP BY name)"""

CLASS_SIGNATURES = f"""
    SELECT label, band_name, count(*) AS n_samples, avg(value) AS mean_value, stddev_pop(value) AS std_value,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
    FROM (UNPIVOT {USABLE_SAMPLES} ON {ALL_BANDS} INTO NAME band_name VALUE value) GROUP BY ALL"""
