"""DuckDB reference queries for :mod:`tabscore.plans.experiments`."""

from tabscore.plans.common_sql import nan_to_null_sql

CV_SUMMARY = f"""
WITH entries AS (SELECT DISTINCT * REPLACE ({nan_to_null_sql("score")} AS score) FROM fold_scores),
candidates AS (
    SELECT search_id, candidate, arg_min(params, fold) AS params, count(*)::INT AS folds,
           (count(*) - count(score))::INT AS failed,
           CASE WHEN count(*) = count(score) THEN round(avg(score), 9) END AS mean_score,
           CASE WHEN count(*) = count(score) THEN round(stddev_pop(score), 9) END AS std_score
    FROM entries GROUP BY search_id, candidate),
ranked AS (
    SELECT *, CASE WHEN mean_score IS NOT NULL THEN
        row_number() OVER (PARTITION BY search_id ORDER BY mean_score DESC NULLS LAST, candidate)::INT END AS rank
    FROM candidates)
SELECT *, coalesce(rank = 1, false) AS is_best FROM ranked"""

EARLY_STOP_ROUNDS = f"""
WITH entries AS (SELECT DISTINCT * FROM round_scores),
complete AS (
    SELECT run_id, round_no, round(avg(auc), 9) AS mean FROM entries AS own WHERE {nan_to_null_sql("auc")} IS NOT NULL
    GROUP BY run_id, round_no
    HAVING count(*) = (SELECT count(DISTINCT fold) FROM entries WHERE run_id = own.run_id)),
peaks AS (SELECT *, max(mean) OVER (PARTITION BY run_id ORDER BY round_no) AS best_auc FROM complete),
leaders AS (SELECT *, min(round_no) OVER (PARTITION BY run_id, best_auc) AS best_round FROM peaks),
stops AS (
    SELECT *, count(*) OVER run::INT AS complete_rounds, max(round_no) OVER run AS last_round,
           min(round_no) FILTER (round_no >= best_round + 30) OVER run AS stop_round
    FROM leaders WINDOW run AS (PARTITION BY run_id))
SELECT run_id, complete_rounds, best_round, best_auc, stop_round
FROM stops WHERE round_no = coalesce(stop_round, last_round)"""

SWEEP_STOP_POINT = f"""
WITH numbered AS (
    SELECT sweep_id, run_id, test_acc, row_number() OVER in_order::INT AS place,
           {nan_to_null_sql("train_acc")} = lag(train_acc) OVER in_order
               AND train_acc = lag(train_acc, 2) OVER in_order AS steady
    FROM (SELECT DISTINCT * FROM run_log WHERE sweep_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY sweep_id ORDER BY finished_at, run_id)),
stopped AS (SELECT *, min(place) FILTER (steady AND place >= 4) OVER (PARTITION BY sweep_id) AS stop FROM numbered),
judged AS (SELECT *, {nan_to_null_sql("test_acc")} IS NOT NULL AND (stop IS NULL OR place <= stop) AS counts FROM stopped)
SELECT sweep_id, count(*)::INT AS runs, stop AS stop_position, max(run_id) FILTER (place = stop) AS stop_run_id,
       first(run_id ORDER BY test_acc DESC, place) FILTER (counts) AS best_run_id,
       max(test_acc) FILTER (counts) AS best_test_acc
FROM judged GROUP BY sweep_id, stop"""

TOP_FEATURES_UNION = f"""
WITH kept AS (
    SELECT *, list_position(['forest', 'adaboost', 'extra_trees'], model_name) AS turn,
           row_number() OVER (PARTITION BY selection_id, model_name
                              ORDER BY {nan_to_null_sql("importance")} DESC NULLS LAST, feature)::INT AS rank
    FROM (SELECT DISTINCT * FROM importance_log WHERE model_name IN ('forest', 'adaboost', 'extra_trees'))
    QUALIFY rank <= 250),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY selection_id, feature)::INT AS lists FROM kept
    QUALIFY turn = min(turn) OVER (PARTITION BY selection_id, feature))
SELECT selection_id, feature, row_number() OVER (PARTITION BY selection_id ORDER BY turn, rank)::INT AS position,
       model_name AS first_model, rank AS first_rank, lists
FROM firsts"""
