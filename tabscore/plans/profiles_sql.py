"""DuckDB SQL equivalents of the jobs in :mod:`tabscore.plans.profiles`."""

from tabscore.plans.common_sql import (
    CASE_COLUMNS,
    ALL_PASSENGERS,
    TRAINING,
    unpivot_features,
    nan_to_null_sql,
    union,
    with_base_features,
    with_split_fare,
)
from tabscore.sources.tables import PASSENGER_COLUMNS

_SCORING_COLUMNS = [name for name in PASSENGER_COLUMNS if name != "survived"]
_TABLES = {
    "passengers_train": PASSENGER_COLUMNS,
    "passengers_test": _SCORING_COLUMNS,
    "feature_matrix": CASE_COLUMNS,
}
_DATASETS = {
    "passengers": (ALL_PASSENGERS, PASSENGER_COLUMNS),
    "feature_matrix": ("feature_matrix", CASE_COLUMNS),
}


def _value_expr(name: str) -> str:
    is_double = name in ("age", "fare") or name.startswith("x")
    return nan_to_null_sql(name) if is_double else name


_MISSING_COUNTS = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({_value_expr(name)}) AS missing FROM {table}"""
    for table, columns in _TABLES.items()
    for name in columns
)
MISSING_PROFILE = f"SELECT *, missing / row_count AS missing_share FROM {_MISSING_COUNTS} WHERE missing > 0"

MISSINGNESS_SURVIVAL = "SELECT * FROM " + union(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS missing_rows, count({name}) AS present_rows,
               avg(survived) FILTER ({name} IS NULL) AS missing_rate,
               avg(survived) FILTER ({name} IS NOT NULL) AS present_rate
        FROM {TRAINING} WHERE survived IS NOT NULL"""
    for name in _SCORING_COLUMNS[1:]
)

_DISTINCT_COUNTS = union(
    f"""SELECT '{dataset}' AS dataset, '{name}' AS column_name, count(DISTINCT {_value_expr(name)}) AS distinct_values,
               count({_value_expr(name)}) < count(*) AS has_missing FROM {relation}"""
    for dataset, (relation, columns) in _DATASETS.items()
    for name in columns
)
CARDINALITY_PROFILE = f"SELECT *, distinct_values + has_missing::INT <= 8 AS few_levels FROM {_DISTINCT_COUNTS}"

_BREAKDOWNS = ("sex", "pclass", "sexpclass", "embarked", "parch", "sibsp")
_LEVELS = f"""(
    SELECT feature AS breakdown, value AS level, survived
    FROM {unpivot_features(with_base_features(TRAINING), _BREAKDOWNS, "survived", "VARCHAR")}
    WHERE value IS NOT NULL AND survived IS NOT NULL)"""
LABEL_COUNTS = f"""
SELECT breakdown, level, survived, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY breakdown, level) AS share
FROM (SELECT * FROM {_LEVELS} UNION ALL SELECT 'all', 'all', survived FROM passengers_train WHERE survived IS NOT NULL)
GROUP BY breakdown, level, survived"""

DISTRIBUTION_VALUES = union(
    f"""SELECT '{value_col}_by_{group_col}' AS analysis, {group_col}::VARCHAR AS level, survived, {value_col} AS value
        FROM {with_split_fare(TRAINING)}
        WHERE {group_col} IS NOT NULL AND survived IS NOT NULL AND {value_col} IS NOT NULL"""
    for value_col, group_col in (("age", "pclass"), ("age", "sex"), ("fare", "pclass"))
)
GROUPED_QUARTILES = f"""
SELECT analysis, level, survived, count(*) AS n, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM {DISTRIBUTION_VALUES} GROUP BY ALL"""

GROUPED_DENSITY = f"""
WITH numbers AS {DISTRIBUTION_VALUES},
curves AS (
    SELECT analysis, level, survived, min(value) AS low, max(value) AS high,
           stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM numbers GROUP BY ALL HAVING count(DISTINCT value) > 1),
grid AS (
    SELECT *, low - 2 * h + (high - low + 4 * h) * point / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point FROM curves)),
estimates AS (
    SELECT analysis, level, survived, point, h AS bandwidth, x,
           avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN numbers USING (analysis, level, survived) GROUP BY ALL)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM estimates"""

REPEATED_TICKET_ROWS = f"""
SELECT *, row_number() OVER (ORDER BY ticket, passenger_id) AS position
FROM (SELECT passenger_id, ticket, fare, count(ticket) OVER (PARTITION BY ticket) AS ticket_rows FROM {TRAINING})
WHERE ticket_rows > 1"""

FARE_BAND_SURVIVAL = f"""
SELECT pclass,
       CASE WHEN fare <= 10 THEN 0 WHEN fare < 60 THEN 1 WHEN fare < 100 THEN 2 WHEN fare >= 100 THEN 3
            ELSE -1 END AS fare_band,
       count(*) AS n, avg(fare) AS mean_fare, avg(survived) AS survival_rate
FROM {with_split_fare(TRAINING)} WHERE survived IS NOT NULL AND pclass IS NOT NULL GROUP BY ALL"""

PROFILE_REPORT = f"""
SELECT replace(table_name, 'passengers', 'missing') AS section, column_name AS item, missing_share AS value
FROM ({MISSING_PROFILE}) WHERE table_name <> 'feature_matrix'
UNION ALL SELECT 'rate_' || breakdown, level, avg(survived) FROM {_LEVELS} GROUP BY ALL
UNION ALL SELECT 'title', title, count(*) FROM {with_base_features(TRAINING)} WHERE title IS NOT NULL GROUP BY title
UNION ALL SELECT 'shared_ticket', ticket, count(*) FROM passengers_train GROUP BY ticket HAVING count(ticket) > 1
UNION ALL SELECT analysis, level || '|' || survived, median FROM ({GROUPED_QUARTILES})"""
