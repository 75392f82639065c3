"""DuckDB reference queries for the land-cover map jobs."""

from coverloom.plans.common_sql import CLASS_NAMES, CLASS_TABLE

_MAPPED_CELLS = "(SELECT * FROM cover_maps WHERE class_code BETWEEN 0 AND 3)"
_LABEL_PREDICTION_PAIRS = f"""(
    SELECT obs_year, label AS actual, {CLASS_NAMES}[class_code + 1] AS predicted
    FROM (SELECT DISTINCT * FROM field_samples WHERE label IN {CLASS_NAMES}) JOIN {_MAPPED_CELLS} USING (obs_year, cx, cy))"""

CONFUSION_MATRIX = f"""
    SELECT obs_year, a.name AS actual, p.name AS predicted,
           count(*) FILTER (pairs.actual = a.name AND pairs.predicted = p.name) AS n_samples
    FROM {_LABEL_PREDICTION_PAIRS} pairs, {CLASS_TABLE} a, {CLASS_TABLE} p GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
    WITH tallies AS (
        SELECT obs_year, name AS entry, count(*) FILTER (actual = name) AS support,
               count(*) FILTER (predicted = name) AS called, count(*) FILTER (actual = predicted) AS correct
        FROM {_LABEL_PREDICTION_PAIRS} JOIN {CLASS_TABLE} ON name IN (actual, predicted) GROUP BY ALL),
    classes AS (
        SELECT obs_year, entry, if(called = 0, 0, correct / called) AS precision_score,
               if(support = 0, 0, correct / support) AS recall_score,
               if(correct = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score,
               support
        FROM tallies)
    SELECT * FROM classes
    UNION ALL
    SELECT obs_year, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
    FROM classes GROUP BY obs_year
    UNION ALL
    SELECT obs_year, 'weighted avg', sum(precision_score * support) / sum(support),
           sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY obs_year"""

ACCURACY_SCORES = f"""
    SELECT obs_year, sum(n)::BIGINT AS n_samples, sum(correct)::BIGINT AS n_correct, sum(correct) / sum(n) AS accuracy,
           avg(correct / n) AS balanced_accuracy
    FROM (SELECT obs_year, actual, count(*) AS n, count(*) FILTER (actual = predicted) AS correct
          FROM {_LABEL_PREDICTION_PAIRS} GROUP BY ALL)
    GROUP BY ALL"""

CLASS_AREA_TOTALS = f"""
    SELECT district_id, obs_year, coalesce(name, 'Unmapped') AS class_name, count(*) AS n_cells,
           count(*) / 100 AS hectares, count(*) / sum(count(*)) OVER (PARTITION BY district_id, obs_year) AS area_share
    FROM cover_maps LEFT JOIN {CLASS_TABLE} ON code = class_code GROUP BY district_id, obs_year, name"""

CLASS_AREA_ESTIMATES = f"""
    WITH areas AS (
        SELECT obs_year, {CLASS_NAMES}[class_code + 1] AS predicted, count(*) / 100 AS hectares
        FROM {_MAPPED_CELLS} WHERE obs_year IN (SELECT obs_year FROM {_LABEL_PREDICTION_PAIRS}) GROUP BY ALL),
    strata AS (
        SELECT obs_year, name, predicted, hectares, count(actual) AS n,
               coalesce(avg((actual = name)::INT), (predicted = name)::INT) AS p
        FROM areas LEFT JOIN {_LABEL_PREDICTION_PAIRS} USING (obs_year, predicted), {CLASS_TABLE}
        GROUP BY obs_year, name, predicted, hectares)
    SELECT obs_year, name AS class_name, sum(if(predicted = name, hectares, 0)) AS mapped_hectares,
           sum(hectares * p) AS estimated_hectares,
           if(min(n) > 1, 1.96 * sqrt(sum(hectares ** 2 * p * (1 - p) / (n - 1))), NULL) AS margin_hectares
    FROM strata GROUP BY ALL"""

CHANGE_MATRIX = f"""
    SELECT later.district_id, f.name AS from_class, t.name AS to_class,
           count(*) FILTER (earlier.class_code = f.code AND later.class_code = t.code) AS n_cells,
           n_cells / 100 AS hectares, n_cells / nullif(count(*) FILTER (earlier.class_code = f.code), 0) AS from_share
    FROM {_MAPPED_CELLS} earlier JOIN {_MAPPED_CELLS} later USING (cx, cy), {CLASS_TABLE} f, {CLASS_TABLE} t
    WHERE earlier.obs_year = 2019 AND later.obs_year = 2024
    GROUP BY later.district_id, f.name, t.name"""

CHANGE_TRAJECTORIES = f"""
    WITH entries AS (
        SELECT *, class_code != lag(class_code) OVER (PARTITION BY cx, cy ORDER BY obs_year) AS changed,
               obs_year > min(obs_year) OVER (PARTITION BY cx, cy, class_code) AS had_before
        FROM {_MAPPED_CELLS}),
    cells AS (
        SELECT string_agg(obs_year || ':' || class_code, '>' ORDER BY obs_year) AS trajectory,
               (count(*) FILTER (changed))::INT AS n_changes, min(obs_year) FILTER (changed) AS first_change_year,
               bool_or(changed AND had_before) AS reverts
        FROM entries GROUP BY cx, cy)
    SELECT trajectory, count(*) AS n_cells, n_changes, first_change_year, reverts FROM cells GROUP BY ALL"""

MAJORITY_FILTER = f"""
    SELECT * FROM (
        SELECT m.obs_year, m.cx, m.cy, m.class_code, voter.class_code AS smoothed_code, count(*)::INT AS n_votes
        FROM {_MAPPED_CELLS} m CROSS JOIN range(-1, 2) across(i) CROSS JOIN range(-1, 2) up(j)
        JOIN {_MAPPED_CELLS} voter ON voter.obs_year = m.obs_year AND voter.cx = m.cx + i AND voter.cy = m.cy + j
        GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY obs_year, cx, cy
                               ORDER BY n_votes DESC, smoothed_code = class_code DESC, smoothed_code) = 1"""
