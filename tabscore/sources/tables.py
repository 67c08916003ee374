"""Schemas, path resolution and readers for the input tables."""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tabscore.functions.names import column
from tabscore.storage import join_path, exists

# A folder containing <table>.parquet or <table>.csv, or a mapping from table name to path.
DataLocation = str | Mapping[str, str]

PASSENGER_COLUMNS = {
    "passenger_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
CASE_FEATURES = tuple(f"x{number:02d}" for number in range(1, 33))

SCHEMAS = {
    "passengers_train": ", ".join(
        f"{name} {dtype}" for name, dtype in PASSENGER_COLUMNS.items()
    ),
    "passengers_test": ", ".join(
        f"{name} {dtype}"
        for name, dtype in PASSENGER_COLUMNS.items()
        if name != "survived"
    ),
    "manifest_lines": "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, line string",
    "feature_matrix": "case_id bigint, observed_at timestamp_ntz, label int, "
    + ", ".join(f"{name} double" for name in CASE_FEATURES),
    "score_log": "score_id bigint, passenger_id bigint, model_name string, fold int, "
    "scored_at timestamp_ntz, score double, label int",
    "fold_scores": "search_id bigint, candidate int, fold int, params string, score double",
    "run_log": "run_id bigint, sweep_id bigint, finished_at timestamp_ntz, learning_rate double, "
    "max_depth int, num_leaves int, min_child_weight double, subsample double, colsample_bytree double, "
    "bagging_freq int, num_boost_round int, train_acc double, test_acc double",
    "round_scores": "run_id bigint, fold int, round_no int, auc double",
    "importance_log": "selection_id bigint, model_name string, feature string, importance double",
}

# Quotes inside a quoted field are escaped by doubling. Spark's default backslash escape would corrupt such values.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_CSV = {**CSV_DIALECT, "mode": "FAILFAST", "enforceSchema": "false"}


def resolve_table_path(spark: SparkSession, source: DataLocation, table: str) -> str:
    """Return the path of ``table``, preferring Parquet over CSV when ``source`` is a folder."""
    if isinstance(source, Mapping):
        return str(source[table])
    for extension in ("parquet", "csv"):
        path = join_path(source, f"{table}.{extension}")
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"{source} holds neither {table}.parquet nor {table}.csv.")


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV with a header. With a schema, a malformed line fails the read; without one, types are inferred.

    Columns are matched by name in any order, ignoring case and underscores. The read fails if a column is
    missing or if headers differ between files. Use :mod:`tabscore.sources.csv_lines` for files that may have
    malformed lines or differing column orders, and :mod:`tabscore.sources.csv_records` for a file with
    multiline fields.
    """
    if schema is None:
        return spark.read.options(**_STRICT_CSV, inferSchema="true").csv(path)
    return _read_by_header(spark, spark.read, path, schema)


def read_table(spark: SparkSession, source: DataLocation, table: str) -> DataFrame:
    """Read an input table with its declared schema, if any. The extension selects CSV; the default is Parquet."""
    path = resolve_table_path(spark, source, table)
    schema = SCHEMAS.get(table)
    if _is_csv(path):
        return read_csv(spark, path, schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def stream_table(
    spark: SparkSession,
    source: DataLocation,
    table: str,
    batch_bytes: int = 64 * 1024**3,
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    path = resolve_table_path(spark, source, table).rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A file stream accepts a folder or a glob but not a single file; a glob can match either.
    pattern = (
        path if any(char in path for char in "*?[{") else f"{path[:-1]}[{path[-1]}]"
    )
    return (
        _read_by_header(spark, reader, pattern, SCHEMAS[table])
        if _is_csv(path)
        else reader.parquet(pattern)
    )


def get_header_indices(
    header: Sequence[str], names: Sequence[str], path: str
) -> list[int]:
    """Return the index of each of ``names`` in ``header``, ignoring case and underscores."""
    normalized_header = [_normalize_column_name(name) for name in header]
    if unresolved := [
        name
        for name in names
        if normalized_header.count(_normalize_column_name(name)) != 1
    ]:
        raise ValueError(
            f"The header of {path} does not name {unresolved} exactly once."
        )
    return [normalized_header.index(_normalize_column_name(name)) for name in names]


def _read_by_header(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: str,
) -> DataFrame:
    """Read CSV using one file's header, which Spark enforces on all files, and return columns in schema order."""
    lines_df = spark.read.text(path)
    declared_schema = StructType.fromDDL(schema)
    first_row = lines_df.where("_metadata.file_block_start = 0").first()
    header = next(csv.reader([first_row.value])) if first_row else declared_schema.names
    indices = get_header_indices(header, declared_schema.names, path)
    types = {
        _normalize_column_name(field.name): field.dataType for field in declared_schema
    }
    fields = [
        StructField(name, types.get(_normalize_column_name(name), StringType()))
        for name in header
    ]
    df = reader.options(**_STRICT_CSV).schema(StructType(fields)).csv(path)
    return df.select(*[column(header[index]) for index in indices]).toDF(
        *declared_schema.names
    )


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\W_]", "", name).lower()


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith((".csv", ".csv.gz"))
