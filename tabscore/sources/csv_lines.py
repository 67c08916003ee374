"""Strict CSV parsing of text lines, with a rejection reason for every invalid line.

Spark's CSV reader repairs stray quotes and accepts numbers such as ``1e3`` or ``7d``. This module
validates input files against a stricter grammar using regular expressions. Each line is validated
independently, so this also works on streams, and a malformed line cannot affect adjacent lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from tabscore.functions.names import collection_literal
from tabscore.operators.joins import join_summary
from tabscore.operators.ordering import with_position

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent the regex engine from recursing, regardless of field length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Captures each field without its enclosing quotes. Expects a valid line with a comma appended.
_FIELD_CAPTURE_PATTERN = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)"?+,'
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

HEADER = "header"


@dataclass(frozen=True)
class CsvLayout:
    """Field names and SQL types for a set of CSV files. The first field is the required ID.

    ``optional`` names a field that is present only in files whose name starts with ``optional_prefix``.
    """

    fields: Mapping[str, str]
    optional: str | None = None
    optional_prefix: str = ""

    def lacks_optional(self) -> Column:
        return ~col("file_name").startswith(self.optional_prefix)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines, with per-file line numbers and each file's modification time.

    Large files are still read in parallel. ``line_id`` is a hash of the file path plus the line number,
    so it increases within a file and is stable across reads.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS serial",
        "_metadata.file_name",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
        "value AS line",
    )
    return with_position(
        lines_df, ["file_block_start", "serial"], ["file_path"]
    ).selectExpr(
        "xxhash64(file_path) div 2 + position AS line_id",
        "file_name",
        "CAST(position AS int) AS line_no",
        "received_at",
        "line",
    )


def validate_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add the typed fields and a ``reason`` to rows of ``file_name``, ``line_no`` and ``line``.

    ``reason`` is null for an accepted line and ``header`` for line 1. Otherwise it is the first of
    ``blank``, ``quotes``, ``field_count``, ``missing_id`` and ``bad_number`` that applies.
    """
    return _validate_fields(_split(lines_df, layout), layout)


def validate_lines_by_header(
    lines_df: DataFrame, layout: CsvLayout, header_names: Mapping[str, str]
) -> DataFrame:
    """Like :func:`validate_lines`, but locate fields by looking up ``header_names`` in each file's header.

    A valid header lists every field exactly once, in any order; it may omit the optional field and include
    extra columns. Valid headers are dropped from the result. If a header is invalid, every line of that file
    gets the reason ``header``.
    """
    header = F.max(when(col("line_no") == 1, col("line"))).alias("line")
    files_df = lines_df.groupBy("file_name").agg(header, count("*").alias("_lines"))
    files_df = files_df.withColumn("_pieces", split_fields(col("line")))
    is_valid, indices = lit(True), []
    for name in layout.fields:
        occurrences = array_size("_pieces") - array_size(
            array_remove("_pieces", header_names[name])
        )
        is_valid &= occurrences.between(0 if name == layout.optional else 1, 1)
        indices.append((array_position("_pieces", header_names[name]) - 1).cast("int"))
    field_count = when(is_valid, array_size("_pieces")).alias("_width")
    headers_df = files_df.select(
        "file_name", "_lines", field_count, array(*indices).alias("_places")
    )
    body_df = join_summary(
        lines_df, headers_df, "file_name", "_lines", ["line_no"]
    ).where("line_no > 1 OR _width IS NULL")
    fields_df = _fields(
        body_df,
        "_width IS NULL",
        "_width",
        [f"_places[{index}]" for index in range(len(indices))],
    )
    return _validate_fields(fields_df.drop("_lines", "_width", "_places"), layout)


def accepted(checked: DataFrame) -> DataFrame:
    """Return the lines that passed :func:`validate_lines`."""
    return checked.where("reason IS NULL").drop("reason", "line")


def get_rejected_lines(checked: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the lines that failed :func:`validate_lines`, with their raw text and rejection reason."""
    return checked.where(col("reason") != HEADER).drop(*layout.fields)


def infer_types(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per file and field.

    Lines that cannot be split are ignored. ``filled`` and ``empty`` count values in the remaining lines.
    """

    def build_stats_sql(index: int) -> str:
        raw_col = f"_field_{index}"
        type_rank_sql = f"""CASE WHEN {_try_cast_sql(raw_col, "bigint")} IS NOT NULL THEN 0
            WHEN {raw_col} RLIKE r'{DECIMAL_PATTERN}' THEN 1 WHEN {raw_col} IS NOT NULL THEN 2 END"""
        return f"""struct(
            get(array('bigint', 'double', 'string'), max({type_rank_sql})) AS inferred_type,
            count({raw_col}) AS filled,
            count_if(reason IS NULL) - count({raw_col}) AS empty)"""

    name = get(collection_literal(list(layout.fields), "array<string>"), "place")
    return (
        _split(lines_df, layout)
        .groupBy("file_name")
        .agg(
            expr(
                f"array({', '.join(map(build_stats_sql, range(len(layout.fields))))}) AS measures"
            )
        )
        .select("file_name", posexplode("measures").alias("place", "measure"))
        .where(~(layout.lacks_optional() & name.eqNullSafe(layout.optional)))
        .select("file_name", name.alias("column_name"), "measure.*")
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, leaving inner quotes doubled. Return null if its quoting is invalid."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_CAPTURE_PATTERN), 1
    )
    return when(record.rlike(VALID_LINE_PATTERN), fields)


def _split(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Extract fields in layout order with :func:`_fields`, ignoring the header's contents."""
    optional_index = (
        list(layout.fields).index(layout.optional)
        if layout.optional
        else len(layout.fields)
    )
    index_exprs = [
        f"if(_absent = 0, {index}, {-1 if index == optional_index else index - (index > optional_index)})"
        for index in range(len(layout.fields))
    ]
    flagged_df = lines_df.withColumn("_absent", layout.lacks_optional().cast("int"))
    return _fields(
        flagged_df, "line_no = 1", f"{len(index_exprs)} - _absent", index_exprs
    ).drop("_absent")


def _fields(
    lines_df: DataFrame,
    is_header_sql: str,
    field_count_sql: str,
    index_exprs: Sequence[str],
) -> DataFrame:
    """Add each raw field as ``_field_N`` (null if empty or missing), or a ``reason`` if the line is not parsed.

    The SQL arguments give the condition for the ``header`` reason, the expected field count and the field indices.
    """
    reason_sql = f"""CASE WHEN {is_header_sql} THEN '{HEADER}' WHEN line = '' THEN 'blank' WHEN _pieces IS NULL THEN 'quotes'
        WHEN array_size(_pieces) <> {field_count_sql} THEN 'field_count' END AS reason"""
    field_exprs = [
        f"if(reason IS NULL AND get(_pieces, {index_expr}) <> '', get(_pieces, {index_expr}), NULL) AS _field_{field_no}"
        for field_no, index_expr in enumerate(index_exprs)
    ]
    validated_df = lines_df.select(
        "*", _evaluate_once(_pieces=split_fields(col("line")))
    ).selectExpr("*", reason_sql)
    return validated_df.selectExpr(*lines_df.columns, "reason", *field_exprs)


def _validate_fields(fields_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Cast raw fields to typed columns and set ``reason`` for missing IDs and invalid numbers."""
    raw_cols = {name: f"_field_{index}" for index, name in enumerate(layout.fields)}
    numeric_cols = [name for name, dtype in layout.fields.items() if dtype != "string"]
    cast_failed_sql = (
        " OR ".join(
            f"{raw_cols[name]} IS NOT NULL AND {name} IS NULL" for name in numeric_cols
        )
        or "false"
    )
    reason_sql = f"""coalesce(reason, CASE
        WHEN _field_0 IS NULL THEN 'missing_id' WHEN {cast_failed_sql} THEN 'bad_number' END)"""
    typed_cols = _evaluate_once(
        **{
            name: expr(_try_cast_sql(raw_cols[name], dtype))
            for name, dtype in layout.fields.items()
        }
    )
    return (
        fields_df.select("*", typed_cols)
        .withColumn("reason", expr(reason_sql))
        .drop(*raw_cols.values())
    )


def _evaluate_once(**columns: Column) -> Column:
    """Add columns through a one-row generator, so that downstream filters do not re-evaluate them."""
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def _try_cast_sql(raw_col: str, dtype: str) -> str:
    """Build SQL to cast ``raw_col`` to ``dtype``. Numeric casts yield null unless it is a plain, in-range number."""
    if dtype == "string":
        return f"""replace({raw_col}, '""', '"')"""
    if dtype == "double":
        is_finite_sql = f"abs(try_cast({raw_col} AS double)) < double('inf')"
        return f"if({raw_col} RLIKE r'{DECIMAL_PATTERN}' AND {is_finite_sql}, try_cast({raw_col} AS double), NULL)"
    return f"if({raw_col} RLIKE r'{INTEGER_PATTERN}', try_cast({raw_col} AS {dtype}), NULL)"
