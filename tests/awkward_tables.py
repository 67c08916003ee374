"""Small input tables covering edge cases. All names and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabscore.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
NEW_YEAR = datetime(2024, 1, 1)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = {
    **SCHEMAS,
    "lineitem": "l_suppkey bigint, l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
    "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
}
_NAMES = [
    "Doe, Mr. A",
    "Doe, MR. B",
    'Roe, Mrs. C "Cee"',
    "St. Ives, Miss. D",
    "No Title",
    " Señor. É ",
    "",
    None,
]
_CABINS = [
    None,
    None,
    "C85",
    "B5 B7",
    "F G63",
    "",
    " A1",
    "a007  b2 ",
    "12",
    "C9",
    "C10",
]

TRAINING_LINES = [
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
    '3,1,2,"Doe, Mrs. A ""Ann""",female,30.5,1,0,T 1,7.25,,S',
    '"900","0","3","Roe, Mr. B","male","","0","0","X\\","8","",""',
    '900,1,3,"""",male,1,0,0, padded ,0, ,C ',
    '901,,-1,"' + 'long, ""name"" ' * 2000 + '",male,007,0,0,T,-0.5,,',
    "9223372036854775807,0,1,N,male,1,0,0,T,1,,S",
    "",
    " ",
    '902,0,3,"Open, Mr. Q,male,1,0,0,T,1,,S',
    '903,0,3,In"side,male,1,0,0,T,1,,S',
    '904,0,3,"After"x,male,1,0,0,T,1,,S',
    "905,0,3,Doe, Mr. Comma,male,1,0,0,T,1,,S",
    "906,0,3",
    ",0,3,N,male,1,0,0,T,1,,S",
    '"",0,3,N,male,x,0,0,T,1,,S',
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
    "9223372036854775808,0,3,N,male,1,0,0,T,1,,S",
    "907,0,2147483648,N,male,1,0,0,T,1,,S",
    "908,0,3.0,N,male,1,0,0,T,1,,S",
    *[
        f"909,0,3,N,male,{age},0,0,T,1,,S"
        for age in ("1e3", "7d", "NaN", " 5", "5.", ".5", "+5", "٣", "9" * 400)
    ],
    "910,0,3,N,male,5 ,0,0,T,1,,S",
]
SCORING_LINES = [
    "1,3,Header,male,1,0,0,T,1,,S",
    "3,1,Later,female,,0,0,T,2,,Q",
    "911,2,N,male,4,0,0,17,3,,S",
    '913,2,""",""",",",4,0,0,17,3,"",""""""',
    "912,0,3,N,male,1,0,0,T,1,,S",
]


def write_rows(path, table, rows):
    """Write tuples to a single Parquet file using the declared schema of ``table``."""
    schema = pa.schema(
        [
            (name, _TYPES[dtype])
            for name, dtype in map(str.split, _SCHEMAS[table].split(","))
        ]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def _with_skewed_duplicates(rng, rows):
    """Duplicate a sample of rows, and add skew by repeating the first until it is about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _random_passenger(rng, names):
    return (
        rng.choice([1, 2, 3, 3, None]),
        rng.choice(names),
        rng.choice(["male", "male", "female", "female", "Female", None]),
        rng.choice(
            [None, NAN, 0.0, 18.0, rng.randrange(160) / 2, rng.randrange(160) / 2]
        ),
        rng.choice([0, 0, 1, 2, 3, 4, 5, 8, None]),
        rng.choice([0, 0, 1, 2, 3, 4, 5, 6, 9, None]),
        rng.choice(
            [
                "HOT",
                "HOT",
                "hot",
                "HOT ",
                None,
                "",
                f"T{rng.randrange(40)}",
                f"É{rng.randrange(9)}",
            ]
        ),
        rng.choice([None, NAN, 0.0, 10.0, 60.0, 100.0, rng.randrange(90000) / 16]),
        rng.choice(_CABINS),
        rng.choice(["S", "C", "s", "C ", "\U0001f6a2", "Ｓ", None]),
    )


def _manifest_lines():
    files = [
        ("train_1.csv", 9, TRAINING_LINES),
        ("test_1.csv", 20, SCORING_LINES),
        ("train_early.csv", 2, TRAINING_LINES[:3]),
        ("train_empty.csv", 3, TRAINING_LINES[:1]),
        ("trainX.csv", 4, SCORING_LINES),
    ]
    lines = [
        (name, line_no, NEW_YEAR + timedelta(day), line)
        for name, day, content in files
        for line_no, line in enumerate(content, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _random_case(rng, case_id):
    label = rng.choice([0, 0, 1, None])
    day = rng.choice([10, 20, 40, 100, 130])
    noise = rng.gauss(label or 0, 1)
    edge_case_features = [
        noise,
        noise,
        1e3 + rng.randrange(40) * 1e-3,
        rng.choice([None, NAN, -999.0, noise]),
        rng.choice([INF, INF, -INF, rng.random()]),
        0.1,
        None,
        *[float(rng.randrange(cardinality)) for cardinality in (9, 10, 11)],
        rng.choice([0.0, -0.0, 1.0]),
        float(label == 1),
        noise if label == 1 else None,
        noise if day > 50 else None,
        noise if day < 31 else NAN,
        1.0 if day < 31 else float(rng.randrange(3)),
        0.3 if label == 1 else 1e9 * rng.random(),
        0.0 if rng.random() < 0.9 else rng.random(),
        -999.0,
        5.0 if case_id == 7 else None,
        rng.randrange(30) * 1e-7,
    ]
    flags = [float(rng.random() < 0.2) for _ in range(32 - len(edge_case_features))]
    return (case_id, NEW_YEAR + timedelta(day), label, *edge_case_features, *flags)


def _random_fold_scores(rng):
    return [
        (
            search_id,
            candidate,
            fold,
            f'{{"depth": {candidate}, "fold": {fold}}}',
            rng.choice(scores),
        )
        for search_id, num_candidates, scores in [
            (1, 60, [0.5, 0.75] * 6 + [None, NAN]),
            (2, 1, [0.8]),
            (3, 2, [None]),
        ]
        for candidate in range(1, num_candidates + 1)
        for fold in range(rng.randrange(2), 3)
    ]


def _random_run(rng, run_id):
    finished_at = NEW_YEAR + timedelta(
        rng.choice([0, 31, 100]), microseconds=rng.choice([0, 1, 999_999])
    )
    params = (
        0.1 + rng.random() * 1e-9,
        3,
        None,
        1e-300,
        0.7,
        1.0,
        rng.choice([1, None]),
        50,
    )
    accuracies = (
        rng.choice([0.8] * 5 + [0.9, None, NAN]),
        rng.choice([0.7, 0.8, None, NAN]),
    )
    return (
        run_id,
        rng.choice([1, 1, 1, 2, 3, None, 100 + run_id]),
        finished_at,
        *params,
        *accuracies,
    )


def _learning_curves(rng):
    curves = [
        lambda step: 0.7,
        lambda step: 0.5 + step / 1000,
        lambda step: 0.9 if step == 31 else 0.6,
        lambda step: 0.9 if step == 32 else 0.6,
        lambda step: rng.choice([0.8 - abs(step - 20) / 500] * 8 + [None, NAN]),
        lambda step: None,
    ]
    return [
        (run_id, fold, step, curve(step))
        for run_id, curve in enumerate(curves)
        for fold in range(2)
        for step in range(1, 75 - 5 * fold)
    ]


def _random_line_item(rng):
    return (
        rng.choice([None, -999, 2, 10, 2**53, 2**53 + 1]),
        float(rng.randrange(20)),
        rng.choice([None, NAN, -999.0, INF, rng.random(), rng.random()]),
        rng.randrange(19) / 100,
        None,
        rng.choice(["R", "R", "r", "R ", None]),
        rng.choice(["O", "o", "O ", "-999", None]),
        rng.choice([None, datetime(1998, 12, 31, 23, 59, 59), datetime(1999, 1, 1)]),
    )
