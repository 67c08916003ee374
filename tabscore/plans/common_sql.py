"""DuckDB SQL fragments shared by several reference queries.

They implement the definitions directly, by sorting and ranking entire groups, so they share no logic
with the distributed operators that are tested against them.
"""

from tabscore.sources.tables import CASE_FEATURES, PASSENGER_COLUMNS


def nan_to_null_sql(expr: str) -> str:
    """Convert NaN to null in ``expr``. DuckDB may evaluate ``isnan`` from Parquet statistics, which omit NaN."""
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


_NAN_TO_NULL_COLUMNS = (
    f"* REPLACE ({nan_to_null_sql('age')} AS age, {nan_to_null_sql('fare')} AS fare)"
)

TRAINING = f"(SELECT {_NAN_TO_NULL_COLUMNS} FROM passengers_train)"
SCORING = f"(SELECT {_NAN_TO_NULL_COLUMNS} FROM passengers_test)"
ALL_PASSENGERS = f"(SELECT *, 'train' AS dataset FROM {TRAINING} UNION ALL BY NAME SELECT *, 'test' AS dataset FROM {SCORING})"

TITLE = r"nullif(regexp_extract(name, '([A-Za-z]+)\.', 1), '')"
ATTRIBUTES = ", ".join(list(PASSENGER_COLUMNS)[1:])
CASE_COLUMNS = ("case_id", "observed_at", "label", *CASE_FEATURES)
INFINITY = "'inf'::DOUBLE"

SCORES = (
    f"(SELECT DISTINCT * FROM score_log WHERE {nan_to_null_sql('score')} IS NOT NULL)"
)
LABELLED_SCORES = f"(SELECT * FROM {SCORES} WHERE label IS NOT NULL)"


def union(queries) -> str:
    """Combine ``queries`` into one subquery with ``UNION ALL``."""
    return "(" + "\nUNION ALL ".join(queries) + ")"


def with_split_fare(relation: str) -> str:
    """Replace the ticket fare in ``relation`` with the per-person fare."""
    per_person_fare = "CASE WHEN ticket IS NOT NULL THEN fare / count(fare) OVER (PARTITION BY ticket) END"
    return f"(SELECT * REPLACE ({per_person_fare} AS fare) FROM {relation})"


def with_base_features(relation: str) -> str:
    """Add the ``title``, ``sexpclass`` and ``family`` columns to ``relation``."""
    return f"(SELECT *, {TITLE} AS title, sex || pclass AS sexpclass, sibsp + parch AS family FROM {relation})"


def ordered_train_split(relation: str, sort_key: str) -> str:
    """Select the first ``floor(0.8 N)`` rows of ``relation``, ordered by ``sort_key``."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (ORDER BY {sort_key}) <= count(*) OVER () * 4 // 5)"


def unpivot_features(
    relation: str, features, id_columns: str, value_type: str = "DOUBLE"
) -> str:
    """Unpivot ``features`` into ``feature`` and ``value`` columns, retaining ``id_columns``."""
    names = ", ".join(f"'{name}'" for name in features)
    values = ", ".join(f"{name}::{value_type}" for name in features)
    return f"(SELECT {id_columns}, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM {relation})"


def even_cuts(relation: str, keys: str, value: str, bins: int = 10) -> str:
    """Select ``keys``, ``bin`` and ``cut``, with cut points at sorted positions ``max(1, floor(N j / bins))``."""
    return _cuts(
        relation, keys, value, bins, f"greatest(1, total * j // {bins}) = place"
    )


def stride_cuts(relation: str, keys: str, value: str, bins: int = 10) -> str:
    """Select cut points at positions ``min(N, 1 + j ceil(N / bins))``, or all distinct values if fewer than ``bins``."""
    cut_predicate = f"kinds < {bins} OR least(total, 1 + j * ((total + {bins - 1}) // {bins})) = place"
    return _cuts(relation, keys, value, bins, cut_predicate)


def _cuts(relation: str, keys: str, value: str, bins: int, cut_predicate: str) -> str:
    return f"""(
        SELECT {keys}, cut, row_number() OVER (PARTITION BY {keys} ORDER BY cut)::INT AS bin
        FROM (
            SELECT DISTINCT {keys}, cut
            FROM (
                SELECT {keys}, {value} AS cut,
                       row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS place,
                       count(*) OVER (PARTITION BY {keys}) AS total,
                       count(DISTINCT {value}) OVER (PARTITION BY {keys}) AS kinds
                FROM {relation} WHERE {value} IS NOT NULL)
            WHERE len(list_filter(range(1, {bins + 1}), lambda j: {cut_predicate})) > 0))"""


def round_half_up(expr: str, scale: int) -> str:
    """Round the decimal string representation of ``expr`` to ``scale`` places, with ties away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 22), {scale})"


def psi_sql(
    baseline: str,
    sample: str,
    key: str,
    group_keys: str,
    group_relation: str,
    bins: int = 10,
) -> str:
    """Compute the PSI of ``value``, selecting ``group_keys``, ``baseline_rows``, ``sample_rows``, ``bins`` and ``psi``."""
    return f"""(
        WITH base AS (SELECT {key}, value FROM {baseline} WHERE {nan_to_null_sql("value")} IS NOT NULL),
        later AS (SELECT {group_keys}, value FROM {sample} WHERE {nan_to_null_sql("value")} IS NOT NULL),
        edges AS (
            SELECT *, lag(cut) OVER (PARTITION BY {key} ORDER BY bin) AS low, max(bin) OVER (PARTITION BY {key}) AS bins
            FROM {even_cuts("base", key, "value", bins)}),
        expected AS (
            SELECT {key}, bin, low, cut, bins, count(*) AS baseline_rows,
                   count(*) FILTER (value <= cut AND (low IS NULL OR value > low)) / count(*) AS e
            FROM edges JOIN base USING ({key}) GROUP BY ALL),
        actual AS (
            SELECT {group_keys}, bin, bins, baseline_rows, e, count(value) AS sample_rows,
                   count(value) FILTER ((value <= cut OR bin = bins AND bins > 1) AND (low IS NULL OR value > low))
                       / nullif(count(value), 0) AS a
            FROM (SELECT DISTINCT {group_keys} FROM {group_relation})
            LEFT JOIN expected USING ({key}) LEFT JOIN later USING ({group_keys}) GROUP BY ALL)
        SELECT {group_keys}, coalesce(baseline_rows, 0) AS baseline_rows, sample_rows, coalesce(bins, 0) AS bins,
               sum(CASE WHEN e IS NULL THEN NULL WHEN a = 0 THEN {INFINITY} ELSE (e - a) * ln(e / a) END) AS psi
        FROM actual GROUP BY ALL)"""
