"""DuckDB SQL equivalents of the jobs in :mod:`tabscore.plans.preparation`."""

from tabscore.plans.common_sql import (
    ATTRIBUTES,
    INFINITY,
    SCORING,
    ALL_PASSENGERS,
    TITLE,
    TRAINING,
    ordered_train_split,
    unpivot_features,
    with_base_features,
    with_split_fare,
)
from tabscore.plans.passengers import (
    BASE_FEATURES,
    CATEGORICAL_FEATURES,
    CATEGORIES,
    COUNT_FEATURES,
    STRING_FEATURES,
)

BASE_FEATURE_ROWS = with_base_features(with_split_fare(ALL_PASSENGERS))

_CABIN_PATTERN = "'^([A-Za-z]+)([0-9]+)'"
CATEGORICAL_FEATURE_ROWS = f"""(
    SELECT *,
           CASE WHEN sibsp = 0 AND parch IS NOT NULL THEN {INFINITY} ELSE (parch + 1) / sibsp END AS parch_sibsp_ratio,
           coalesce(age > 18, false) AS adult,
           coalesce(regexp_extract(cabin, {_CABIN_PATTERN}, 1), '') AS cabin_letter,
           CASE WHEN cabin IS NULL THEN ''
                WHEN regexp_matches(cabin, {_CABIN_PATTERN}) THEN regexp_extract(cabin, {_CABIN_PATTERN}, 2)
                ELSE '9999' END AS cabin_number,
           coalesce(len(string_split(cabin, ' ')), 9999)::INT AS cabin_count
    FROM {BASE_FEATURE_ROWS})"""

_ORDINAL_CODE_EXPRS = ", ".join(
    f"(CASE WHEN {name} IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1 END)::INT AS {name}"
    for name in CATEGORIES
)
ENCODED_FEATURE_ROWS = (
    f"(SELECT * REPLACE ({_ORDINAL_CODE_EXPRS}) FROM {CATEGORICAL_FEATURE_ROWS})"
)

_IS_LOW_CARDINALITY = {
    name: f"(SELECT count(*) <= 8 FROM (SELECT DISTINCT {name} FROM base))"
    for name in COUNT_FEATURES
}
_ONE_HOT_EXPRS = [f"'{name}_' || {name}" for name in STRING_FEATURES]
_ONE_HOT_EXPRS += [
    f"CASE WHEN {_IS_LOW_CARDINALITY[name]} THEN '{name}_' || {name} END"
    for name in COUNT_FEATURES
]

STACK_AND_SPLIT = f"""
SELECT passenger_id, dataset, CASE WHEN survived IS NULL THEN 'score' ELSE 'labelled' END AS role, {ATTRIBUTES}
FROM {ALL_PASSENGERS}"""

ORDERED_HOLDOUT = """
SELECT passenger_id, survived, row_number() OVER (ORDER BY passenger_id) AS position,
       CASE WHEN 5 * row_number() OVER (ORDER BY passenger_id) <= 4 * count(*) OVER ()
            THEN 'train' ELSE 'holdout' END AS role
FROM passengers_train WHERE survived IS NOT NULL"""

IMPUTED_FEATURES = f"""
WITH base AS {BASE_FEATURE_ROWS},
filled AS (
    SELECT * REPLACE (
        coalesce(age, CASE WHEN title IS NOT NULL THEN avg(age) OVER (PARTITION BY title) END) AS age,
        coalesce(fare, CASE WHEN pclass IS NOT NULL THEN avg(fare) OVER (PARTITION BY pclass) END) AS fare,
        coalesce(embarked, (SELECT embarked FROM base WHERE embarked IS NOT NULL
                            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS embarked)
    FROM base)
SELECT passenger_id, survived, {", ".join(BASE_FEATURES)},
       CASE WHEN sibsp < 1 THEN 0 WHEN sibsp <= 2 THEN 1 WHEN sibsp <= 4 THEN 2
            WHEN sibsp > 4 THEN 3 END AS sibsp_class,
       CASE WHEN parch < 1 THEN 0 WHEN parch <= 3 THEN 1 WHEN parch > 3 THEN 2 END AS parch_class
FROM filled"""

CATEGORICAL_FEATURE_TABLE = f"SELECT passenger_id, survived, {', '.join(CATEGORICAL_FEATURES)} FROM {CATEGORICAL_FEATURE_ROWS}"

ORDINAL_CODES = (
    f"SELECT passenger_id, {', '.join(CATEGORIES)} FROM {ENCODED_FEATURE_ROWS}"
)

ONE_HOT_FEATURES = f"""
WITH base AS {BASE_FEATURE_ROWS}
SELECT passenger_id, survived, age, fare,
       {", ".join(f"CASE WHEN NOT {_IS_LOW_CARDINALITY[name]} THEN {name} END AS {name}" for name in COUNT_FEATURES)},
       list_sort(list_filter(names, lambda flag: flag IS NOT NULL)) AS flags
FROM (SELECT *, [{", ".join(_ONE_HOT_EXPRS)}] AS names FROM base)"""

_ALIGNED_FLAGS = "['pclass_' || pclass, 'sex_' || sex, 'embarked_' || embarked, 'parch_' || parch, 'title_' || title]"
ALIGN_SCORING_COLUMNS = f"""
WITH scoring AS (
    SELECT passenger_id, list_sort(list_filter({_ALIGNED_FLAGS}, lambda flag: flag IS NOT NULL)) AS flags
    FROM {with_base_features(SCORING)}),
with_layouts AS (
    SELECT *,
           (SELECT coalesce(list_sort(list_distinct(flatten(list({_ALIGNED_FLAGS})))), [])
            FROM {with_base_features(TRAINING)}) AS layout,
           (SELECT list_distinct(flatten(list(flags))) FROM scoring) AS available
    FROM scoring)
SELECT passenger_id,
       list_transform(layout, lambda flag:
           CASE WHEN list_contains(available, flag) THEN list_contains(flags, flag)::INT END) AS aligned,
       list_filter(flags, lambda flag: NOT list_contains(layout, flag)) AS dropped
FROM with_layouts"""

_Z_SCORES = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM {TRAINING}))
        / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM {TRAINING}) AS z_{name}"""
    for name in ("pclass", "age", "sibsp", "parch", "fare")
)
STANDARD_SCALE = f"SELECT passenger_id, dataset, {_Z_SCORES} FROM {ALL_PASSENGERS}"

IMPUTE_FROM_TRAINING = f"""
WITH training AS {with_base_features(TRAINING)},
offered AS (
    SELECT *,
           (SELECT avg(age) FROM training WHERE training.title = scoring.title) AS mean_age,
           (SELECT avg(fare) FROM training WHERE training.pclass = scoring.pclass) AS mean_fare,
           (SELECT embarked FROM training WHERE embarked IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_port
    FROM {with_base_features(SCORING)} AS scoring)
SELECT passenger_id, title, coalesce(age, mean_age) AS age, coalesce(fare, mean_fare) AS fare,
       coalesce(embarked, usual_port) AS embarked,
       list_filter([CASE WHEN offered.age IS NULL AND mean_age IS NOT NULL THEN 'age' END,
                    CASE WHEN offered.embarked IS NULL AND usual_port IS NOT NULL THEN 'embarked' END,
                    CASE WHEN offered.fare IS NULL AND mean_fare IS NOT NULL THEN 'fare' END],
                   lambda item: item IS NOT NULL) AS filled
FROM offered"""

_IMPUTATION_METHODS = ("title", "pclass", "overall")
AGE_IMPUTATION_ERROR = f"""
WITH known AS (SELECT *, {TITLE} AS title, 'all' AS overall FROM {TRAINING} WHERE age IS NOT NULL),
fitting AS {ordered_train_split("known", "passenger_id")},
held_out AS (SELECT * FROM known WHERE passenger_id NOT IN (SELECT passenger_id FROM fitting)),
means AS (
    SELECT feature, value, avg(age) AS prediction FROM {unpivot_features("fitting", _IMPUTATION_METHODS, "age", "VARCHAR")} GROUP BY ALL)
SELECT feature AS method, count(prediction) AS n, count(age) - count(prediction) AS unpredicted,
       avg(pow(age - prediction, 2)) AS mse, sqrt(avg(pow(age - prediction, 2))) AS rmse
FROM (SELECT unnest({list(_IMPUTATION_METHODS)}) AS feature)
LEFT JOIN {unpivot_features("held_out", _IMPUTATION_METHODS, "age", "VARCHAR")} USING (feature)
LEFT JOIN means USING (feature, value)
GROUP BY feature"""
