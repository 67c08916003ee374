"""DuckDB SQL equivalents of the jobs in :mod:`tabscore.plans.scores`."""

from tabscore.plans.common_sql import (
    INFINITY,
    LABELLED_SCORES,
    SCORES,
    even_cuts,
    round_half_up,
    psi_sql,
)


def _cumulative_counts_at_cuts(scores: str, group_cols: str) -> str:
    """Build SQL for the cumulative class counts, class totals and exact KS numerator per group and cut point."""
    return f"""(
        SELECT *, abs(cum_pos::HUGEINT * neg - cum_neg::HUGEINT * pos) AS gap,
               100 * gap / nullif(pos::HUGEINT * neg, 0) AS ks_pct
        FROM (
            SELECT {group_cols}, bin, cut, min(score) AS lowest, count(*) AS total,
                   count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 1 AND score <= cut) AS cum_pos,
                   count(*) FILTER (label = 0) AS neg, count(*) FILTER (label = 0 AND score <= cut) AS cum_neg
            FROM {even_cuts(scores, group_cols, "score")} JOIN {scores} USING ({group_cols}) GROUP BY ALL))"""


def _max_ks_cut(scores: str, group_cols: str) -> str:
    return f"""(
        SELECT *, max(bin) OVER (PARTITION BY {group_cols}) AS bins,
               CASE WHEN ks_pct IS NOT NULL THEN {round_half_up("cut", 3)}::DOUBLE END AS cutoff
        FROM {_cumulative_counts_at_cuts(scores, group_cols)} QUALIFY row_number() OVER (PARTITION BY {group_cols} ORDER BY gap DESC, bin) = 1)"""


def _format_number(expr: str, decimals: int) -> str:
    return f"coalesce(CASE WHEN isinf({expr}) THEN 'inf' ELSE {round_half_up(expr, decimals)}::VARCHAR END, 'nan')"


def _latest(condition: str) -> str:
    return f"""(
        SELECT * FROM {SCORES} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY passenger_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1)"""


SCORE_KS_TABLE = f"""
WITH counted AS (
    SELECT *, coalesce(lag(cut) OVER so_far, lowest) AS lower,
           cum_pos - lag(cum_pos, 1, 0) OVER so_far AS positives, cum_neg - lag(cum_neg, 1, 0) OVER so_far AS negatives
    FROM {_cumulative_counts_at_cuts(LABELLED_SCORES, "model_name")} WINDOW so_far AS (PARTITION BY model_name ORDER BY bin)),
weighed AS (
    SELECT *, positives + negatives AS n, positives / nullif(pos, 0) AS p, negatives / nullif(neg, 0) AS q,
           CASE WHEN p + q IS NULL THEN NULL WHEN p = 0 THEN 0 WHEN q = 0 THEN {INFINITY} ELSE ln(p / q) END AS woe
    FROM counted)
SELECT model_name, bin, lower, cut AS upper, n, positives, negatives, 100 * n / total AS row_pct,
       100 * positives / n AS positive_rate_pct, 100 * cum_pos / nullif(pos, 0) AS cum_positive_pct,
       100 * cum_neg / nullif(neg, 0) AS cum_negative_pct, ks_pct, woe, (p - q) * woe AS iv,
       max(ks_pct) OVER whole AS total_ks_pct, sum((p - q) * woe) OVER whole AS total_iv
FROM weighed WINDOW whole AS (PARTITION BY model_name)"""

_PERCENTAGES = (
    "row_pct",
    "positive_rate_pct",
    "cum_positive_pct",
    "cum_negative_pct",
    "ks_pct",
)
_PERCENT_TEXTS = ", ".join(_format_number(name, 2) + " || '%'" for name in _PERCENTAGES)
KS_REPORT = f"""
WITH bins AS ({SCORE_KS_TABLE})
SELECT model_name, 1 AS line_no, 'iv' || chr(9) || {_format_number("total_iv", 4)} AS line FROM bins WHERE bin = 1
UNION ALL SELECT model_name, 2, 'ks' || chr(9) || {_format_number("total_ks_pct", 2)} || '%' FROM bins WHERE bin = 1
UNION ALL SELECT model_name, 3, replace('bin span n positives negatives {" ".join(_PERCENTAGES)} woe iv', ' ', chr(9))
FROM bins WHERE bin = 1
UNION ALL SELECT model_name, bin + 3, concat_ws(chr(9), bin,
    concat(CASE WHEN bin = 1 THEN '[' ELSE '(' END,
           {round_half_up("lower", 3)}::DOUBLE, ',', {round_half_up("upper", 3)}::DOUBLE, ']'),
    n, positives, negatives, {_PERCENT_TEXTS}, {_format_number("woe", 4)}, {_format_number("iv", 4)})
FROM bins"""

KS_THRESHOLD = f"""
SELECT model_name, total AS n, bin, ks_pct, cutoff, avg(((score > cutoff)::INT = label)::INT) AS accuracy
FROM {_max_ks_cut(LABELLED_SCORES, "model_name")} JOIN {LABELLED_SCORES} USING (model_name)
WHERE cutoff IS NOT NULL GROUP BY ALL"""

SEGMENT_KS = f"""
WITH segmented AS (
    SELECT model_name, sex, pclass, score, label FROM {LABELLED_SCORES} JOIN passengers_train USING (passenger_id)
    WHERE sex IS NOT NULL AND pclass IS NOT NULL)
SELECT model_name, sex, pclass, total AS n, pos AS positives, bins, ks_pct
FROM {_max_ks_cut("segmented", "model_name, sex, pclass")}"""

BEST_FOLD_FROM_SCORES = f"""
WITH validated AS (SELECT * FROM {LABELLED_SCORES} WHERE fold IS NOT NULL),
accuracies AS (SELECT model_name, fold, count(*) FILTER ((score > 0.5)::INT = label) / count(*) AS accuracy
               FROM validated GROUP BY ALL)
SELECT model_name, fold, total AS n, accuracy, ks_pct, cutoff,
       row_number() OVER (PARTITION BY model_name ORDER BY accuracy DESC, fold) = 1 AS best_by_accuracy,
       row_number() OVER (PARTITION BY model_name ORDER BY ks_pct DESC NULLS LAST, fold) = 1
           AND ks_pct IS NOT NULL AS best_by_ks
FROM {_max_ks_cut("validated", "model_name, fold")} JOIN accuracies USING (model_name, fold)"""

SCORE_ACCURACY = f"""
SELECT model_name, cutoff, count(*) AS n, count(*) FILTER (score > cutoff) AS predicted_positive,
       count(*) FILTER ((score > cutoff)::INT = label) AS correct, avg(((score > cutoff)::INT = label)::INT) AS accuracy
FROM (SELECT *, unnest([0.5, 0.62]::DOUBLE[]) AS cutoff FROM {LABELLED_SCORES}) GROUP BY model_name, cutoff"""


def _auc(scores: str, group_cols: str) -> str:
    return f"""
        SELECT {group_cols}, positives, negatives,
               (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT {group_cols}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
                   sum(label * mid_rank) AS rank_sum
            FROM (
                SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                          + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mid_rank
                FROM {scores})
            GROUP BY ALL)"""


ROC_AUC = _auc(LABELLED_SCORES, "model_name")
MONTHLY_ROC_AUC = _auc(
    f"(SELECT *, date_trunc('month', scored_at)::DATE AS month FROM {LABELLED_SCORES})",
    "model_name, month",
)

_PERIOD_CTES = f"""
earlier AS (SELECT *, score AS value FROM {SCORES} WHERE scored_at < '2024-07-01'),
afterwards AS (SELECT *, score AS value FROM {SCORES} WHERE scored_at >= '2024-07-01')"""

APPLY_SCORE_BINS = f"""
WITH {_PERIOD_CTES}
SELECT score_id, model_name, CASE WHEN scored_at < '2024-07-01' THEN 'baseline' ELSE 'later' END AS period,
       coalesce(min(bin) FILTER (score <= cut), nullif(max(bin), 1)) AS bin
FROM {SCORES} LEFT JOIN {even_cuts("earlier", "model_name", "score")} USING (model_name) GROUP BY ALL"""

SCORE_PSI = f"WITH {_PERIOD_CTES} SELECT * FROM {psi_sql('earlier', 'afterwards', 'model_name', 'model_name', SCORES)}"

SOFT_VOTE_SCORES = f"""
WITH weights(model_name, weight) AS (
    VALUES ('forest', 3), ('logistic', 4), ('boosting', 5), ('extra_trees', 2), ('tree', 2))
SELECT *, (round(probability, 9) > 0.5)::INT AS predicted
FROM (
    SELECT passenger_id, count(*)::INT AS members,
           CASE WHEN count(*) = 5 THEN sum(weight * score) / sum(weight) END AS probability
    FROM {_latest("true")} JOIN weights USING (model_name) GROUP BY passenger_id)"""

ATTACH_SCORES = f"""
SELECT passenger_id, name, survived, score_id, score, (score > 0.5)::INT AS predicted
FROM passengers_train LEFT JOIN {_latest("model_name = 'boosting'")} USING (passenger_id)"""
