"""DuckDB SQL batch queries that reproduce the final results of :mod:`tabscore.plans.streams` from the full tables."""

from tabscore.plans.common_sql import (
    LABELLED_SCORES,
    SCORES,
    even_cuts,
    nan_to_null_sql,
    psi_sql,
)
from tabscore.plans.deliveries_sql import CHECKED_LINES

STREAM_MANIFEST_INGEST = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason <> 'header') AS rejected,
       count(DISTINCT passenger_id) FILTER (reason IS NULL) AS passengers,
       count(survived) FILTER (reason IS NULL) AS labelled
FROM {CHECKED_LINES} GROUP BY file_name"""

STREAM_DAILY_ACCURACY = f"""
SELECT model_name, scored_at::DATE AS day, count(*) AS n, count(*) - count(score) AS unscored,
       avg(score) AS mean_score, count(score + label) AS judged, avg(((score > 0.5)::INT = label)::INT) AS accuracy
FROM (SELECT DISTINCT * REPLACE ({nan_to_null_sql("score")} AS score) FROM score_log) GROUP BY ALL"""

STREAM_PSI_MONITOR = f"""
WITH monthly AS (SELECT *, score AS value, date_trunc('month', scored_at)::DATE AS month FROM {SCORES}),
earlier AS (SELECT * FROM monthly WHERE scored_at < '2024-04-01'),
streamed AS (SELECT * FROM monthly WHERE scored_at >= '2024-04-01')
SELECT model_name, month, sample_rows, psi
FROM {psi_sql("earlier", "streamed", "model_name", "model_name, month", "streamed")}"""

STREAM_KS_MONITOR = f"""
WITH earlier AS (SELECT * FROM {LABELLED_SCORES} WHERE scored_at < '2024-04-01'),
cuts AS {even_cuts("earlier", "model_name", "score")},
streamed AS (
    SELECT score_id, model_name, label, coalesce(min(bin) FILTER (score <= cut), max(bin)) AS bin
    FROM {LABELLED_SCORES} JOIN cuts USING (model_name) WHERE scored_at >= '2024-04-01' GROUP BY ALL),
counted AS (
    SELECT model_name, bin, cut AS upper,
           count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM cuts LEFT JOIN streamed USING (model_name, bin) GROUP BY ALL)
SELECT *, 100 * abs(sum(positives) OVER so_far / nullif(sum(positives) OVER whole, 0)
                  - sum(negatives) OVER so_far / nullif(sum(negatives) OVER whole, 0)) AS ks_pct
FROM counted WINDOW whole AS (PARTITION BY model_name), so_far AS (PARTITION BY model_name ORDER BY bin)"""
