"""Content fingerprints that identify the input used to produce persisted results."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tabscore.functions.names import quoted
from tabscore.functions.numeric import EXACT_INTEGER_TYPE


def fingerprint(df: DataFrame, *settings: object) -> str:
    """Return a hash of the schema, the rows and the ``repr`` of each setting, independent of row order."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in df.columns
    )
    totals = df.agg(
        count("*"), expr(f"sum(CAST(xxhash64({hash_inputs}) AS {EXACT_INTEGER_TYPE}))")
    ).first()
    return hashlib.sha256(repr([df.dtypes, *totals, *settings]).encode()).hexdigest()[
        :32
    ]
