"""DuckDB SQL equivalents of the jobs in :mod:`tabscore.plans.screening`."""

from tabscore.plans.common_sql import (
    ordered_train_split,
    unpivot_features,
    nan_to_null_sql,
    psi_sql,
    stride_cuts,
)
from tabscore.plans.passengers import CATEGORICAL_FEATURES, COUNT_FEATURES
from tabscore.plans.preparation_sql import ENCODED_FEATURE_ROWS, ONE_HOT_FEATURES
from tabscore.sources.tables import CASE_FEATURES


def bin_table(binned_sql: str) -> str:
    """Build SQL for per-bin statistics from rows of ``feature``, ``label`` and ``upper`` (null for missing values)."""
    return f"""(
        WITH binned AS {binned_sql},
        counted AS (
            SELECT feature, upper, count(label) AS n, count(*) FILTER (label = 1) AS positives,
                   count(*) FILTER (label = 0) AS negatives
            FROM (SELECT feature, upper, label FROM binned UNION ALL SELECT DISTINCT feature, NULL, NULL FROM binned)
            GROUP BY ALL),
        shares AS (
            SELECT *, row_number() OVER so_far AS bin, n / sum(n) OVER whole AS row_share,
                   CASE WHEN n > 0 THEN positives / n ELSE 0 END AS positive_rate,
                   CASE WHEN upper IS NULL THEN sign(n) ELSE sum(positives) OVER so_far
                        / nullif(sum(positives) FILTER (upper IS NOT NULL) OVER whole, 0) END AS cum_positive_share,
                   CASE WHEN upper IS NULL THEN sign(n) ELSE sum(negatives) OVER so_far
                        / nullif(sum(negatives) FILTER (upper IS NOT NULL) OVER whole, 0) END AS cum_negative_share,
                   positives / nullif(sum(positives) OVER whole, 0) AS p,
                   negatives / nullif(sum(negatives) OVER whole, 0) AS q
            FROM counted
            WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY upper NULLS LAST))
        SELECT * EXCLUDE (p, q), abs(cum_positive_share - cum_negative_share) AS ks,
               CASE WHEN p > 0 AND q > 0 THEN (p - q) * ln(p / q) ELSE 0 END AS iv
        FROM shares)"""


def numeric_bins(values_sql: str, bins: int = 10) -> str:
    """Build SQL that bins rows of ``feature``, ``label`` and ``value`` and computes per-bin statistics."""
    return bin_table(f"""(
        WITH numbers AS (SELECT feature, label, nullif({nan_to_null_sql("value")}, -999) AS value FROM {values_sql}),
        cuts AS (SELECT feature, list(cut) AS cuts FROM {stride_cuts("numbers", "feature", "value", bins)} GROUP BY 1)
        SELECT feature, label, list_min(list_filter(cuts, lambda cut: cut >= value)) AS upper
        FROM numbers LEFT JOIN cuts USING (feature))""")


def _ks_iv(values_sql: str) -> str:
    return f"""SELECT feature, count(upper)::INT AS bins, sum(iv) AS iv, coalesce(max(ks), 0) AS ks
        FROM {numeric_bins(values_sql)} GROUP BY feature"""


_LABELLED_CASES = "(SELECT * FROM feature_matrix WHERE label IS NOT NULL)"
_LABELLED_PASSENGERS = "(SELECT * FROM passengers_train WHERE survived IS NOT NULL)"
CASE_VALUES = unpivot_features(_LABELLED_CASES, CASE_FEATURES, "label")
_MEASURES = "n, positives, negatives, row_share, positive_rate, cum_positive_share, cum_negative_share, ks, iv"

FEATURE_KS_IV = _ks_iv(CASE_VALUES)

FEATURE_BINS_NUMERIC = f"""
SELECT feature, bin::INT AS bin, upper IS NULL AS is_missing,
       CASE WHEN upper IS NOT NULL
            THEN coalesce(lag(upper) OVER (PARTITION BY feature ORDER BY bin), lowest) END AS lower,
       upper, {_MEASURES}
FROM {numeric_bins(CASE_VALUES)}
LEFT JOIN (SELECT feature, min(value) AS lowest FROM {CASE_VALUES} WHERE value <> -999 GROUP BY 1) USING (feature)"""

_TEXT_VALUES = unpivot_features(
    _LABELLED_PASSENGERS,
    ("sex", "embarked", "cabin", "ticket"),
    "survived AS label",
    "VARCHAR",
)
FEATURE_BINS_DISCRETE = f"""
SELECT feature, bin, upper AS value, {_MEASURES}
FROM {bin_table(f"(SELECT feature, label, value AS upper FROM {_TEXT_VALUES})")}"""

SELECT_BY_KS_IV = f"""
SELECT feature, iv, ks, round(iv, 9) > 0.02 AS by_iv, round(ks, 9) > 0.02 AS by_ks, by_iv OR by_ks AS selected
FROM ({_ks_iv(unpivot_features(ordered_train_split(_LABELLED_CASES, "case_id"), CASE_FEATURES, "label"))})"""

LABEL_CORRELATION = f"""
SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature)::INT AS rank
FROM (
    SELECT feature, count(*) AS pairs, corr(value, label) AS correlation
    FROM {CASE_VALUES} WHERE isfinite(value) AND value <> -999
    GROUP BY feature HAVING count(DISTINCT value) > 1 AND count(DISTINCT label) > 1)
QUALIFY rank <= 25"""

FEATURE_CORRELATIONS = f"""
WITH numbers AS (
    SELECT case_id, feature, CASE WHEN isfinite(value) AND value <> -999 THEN value END AS value
    FROM {unpivot_features("feature_matrix", CASE_FEATURES, "case_id")}),
complete AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM numbers AS a JOIN numbers AS b ON a.case_id = b.case_id AND a.feature < b.feature)
SELECT feature_a, feature_b, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM complete GROUP BY ALL"""

FEATURE_PSI_MONTHLY = f"""
WITH monthly AS {unpivot_features("feature_matrix", CASE_FEATURES, "date_trunc('month', observed_at)::DATE AS month")},
opening AS (SELECT * FROM monthly WHERE month = (SELECT min(month) FROM monthly)),
afterwards AS (SELECT * FROM monthly WHERE month > (SELECT min(month) FROM monthly))
SELECT * EXCLUDE (bins) FROM {psi_sql("opening", "afterwards", "feature", "feature, month", "afterwards")}"""

TRAIN_TEST_PSI = f"""
WITH numbers AS {unpivot_features(ENCODED_FEATURE_ROWS, CATEGORICAL_FEATURES, "dataset")},
training AS (SELECT * FROM numbers WHERE dataset = 'train'),
scoring AS (SELECT * FROM numbers WHERE dataset = 'test')
SELECT * FROM {psi_sql("training", "scoring", "feature", "feature", "numbers")}"""

FEATURE_RANKING_REPORT = f"""
WITH trains AS (SELECT passenger_id FROM {ordered_train_split(_LABELLED_PASSENGERS, "passenger_id")}),
encoded AS ({ONE_HOT_FEATURES}),
encoded_training AS (SELECT * FROM encoded SEMI JOIN trains USING (passenger_id)),
coded_training AS (SELECT * FROM {ENCODED_FEATURE_ROWS} SEMI JOIN trains USING (passenger_id)),
unflagged AS (SELECT DISTINCT feature FROM {unpivot_features("encoded", COUNT_FEATURES, "survived")} WHERE value IS NOT NULL),
one_hot AS (
    SELECT * FROM {unpivot_features("encoded_training", ("age", "fare", *COUNT_FEATURES), "survived AS label")}
    WHERE feature IN ('age', 'fare') OR feature IN (SELECT feature FROM unflagged)
    UNION ALL
    SELECT survived, feature, list_contains(flags, feature)::DOUBLE
    FROM (SELECT *, unnest((SELECT list_distinct(flatten(list(flags))) FROM encoded)) AS feature
          FROM encoded_training)),
statistics AS (
    SELECT 'one_hot' AS feature_set, feature, iv, ks FROM ({_ks_iv("one_hot")})
    UNION ALL
    SELECT 'categorical', feature, iv, ks
    FROM ({_ks_iv(unpivot_features("coded_training", CATEGORICAL_FEATURES, "survived AS label"))}))
SELECT *, row_number() OVER (PARTITION BY feature_set ORDER BY round(iv, 9) DESC, feature)::INT AS iv_rank,
       row_number() OVER (PARTITION BY feature_set ORDER BY round(ks, 9) DESC, feature)::INT AS ks_rank
FROM statistics"""
