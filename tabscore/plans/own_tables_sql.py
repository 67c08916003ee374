"""DuckDB reference query for :func:`tabscore.plans.own_tables.table_screening_report` with its default arguments."""

from tabscore.plans.common_sql import unpivot_features, psi_sql, union
from tabscore.plans.screening_sql import bin_table, numeric_bins

_CONTINUOUS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
_DISCRETE = {"l_linestatus": "l_linestatus", "l_suppkey": "nullif(l_suppkey, -999)"}
_LABELLED = "(SELECT *, (l_returnflag = 'R')::INT AS label FROM lineitem WHERE l_returnflag IS NOT NULL)"
_BIN_TABLES = [numeric_bins(unpivot_features(_LABELLED, _CONTINUOUS, "label"), 20)] + [
    bin_table(f"(SELECT '{name}' AS feature, label, {expr} AS upper FROM {_LABELLED})")
    for name, expr in _DISCRETE.items()
]

TABLE_SCREENING_REPORT = f"""
WITH dated AS {unpivot_features("lineitem", _CONTINUOUS, "l_shipdate < '1999-01-01' AS early")},
opening AS (SELECT * FROM dated WHERE early),
afterwards AS (SELECT * FROM dated WHERE NOT early),
separation AS (
    SELECT feature, sum(n) FILTER (gap)::BIGINT AS missing, count(*) FILTER (NOT gap)::INT AS bins,
           sum(iv) AS iv, coalesce(max(ks), 0) AS ks
    FROM {union(f"SELECT feature, upper IS NULL AS gap, n, iv, ks FROM {table}" for table in _BIN_TABLES)}
    GROUP BY feature)
SELECT separation.*, round(iv, 9) > 0.02 OR round(ks, 9) > 0.02 AS selected, psi
FROM separation LEFT JOIN {psi_sql("opening", "afterwards", "feature", "feature", "dated", 20)} USING (feature)"""
