"""Writers and matching readers for Parquet tables, JSON documents, sorted CSV files and text reports.

Each writer takes a folder and an output name within it. A rerun replaces that output using
Spark's overwrite mode and leaves the rest of the folder unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    split,
    url_decode,
    url_encode,
)

from tabscore.operators.ordering import with_position
from tabscore.operators.reshaping import create_small_table
from tabscore.sources.tables import CSV_DIALECT, read_csv
from tabscore.storage import (
    SUCCESS_MARKER_OPTIONS,
    join_path,
    matching_paths,
    claim_output_path,
)

# Export format for predictions.
PREDICTION_HEADER = ("PassengerId", "Survived")
PREDICTIONS = "predictions"


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that it is computed only once."""
    path = claim_output_path(df.sparkSession, folder, name)
    df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(spark: SparkSession, content: dict, folder: str, name: str) -> None:
    """Write fitted state of bounded size as one line of JSON."""
    json_df = create_small_table(spark, [[json.dumps(content)]], "value string")
    json_df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).text(
        claim_output_path(spark, folder, name)
    )


def read_json(spark: SparkSession, folder: str, name: str) -> dict:
    """Read a JSON document written by :func:`write_json`."""
    return json.loads(spark.read.text(join_path(folder, name)).first().value)


def write_sorted_csv(
    df: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str] = ("*",),
) -> None:
    """Write range-partitioned CSV files. Each has a header, and the file names sort in row order."""
    path = claim_output_path(df.sparkSession, folder, name)
    df.orderBy(*order_by).select(*columns).write.mode("overwrite").options(
        **CSV_DIALECT
    ).csv(path)


def read_sorted_csv(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read the output of :func:`write_sorted_csv`, adding each row's 1-based ``position`` across the files."""
    df = read_csv(spark, join_path(folder, name), schema)
    sort_cols = {
        "_file": col("_metadata.file_name"),
        "_block": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    return with_position(df.withColumns(sort_cols), list(sort_cols)).drop(*sort_cols)


def write_predictions(
    df: DataFrame, folder: str, id_col: str, prediction_col: str
) -> None:
    """Write IDs and predicted 0/1 classes in the export format, sorted by ID."""
    predictions_df = df.select(id_col, col(prediction_col).cast("int")).toDF(
        *PREDICTION_HEADER
    )
    write_sorted_csv(predictions_df, folder, PREDICTIONS, PREDICTION_HEADER[:1])


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read a prediction file back as ``passenger_id``, ``survived`` and ``position``."""
    return read_sorted_csv(
        spark, folder, PREDICTIONS, "passenger_id bigint, survived int"
    )


def write_reports(
    lines_df: DataFrame, folder: str, name: str, partition_col: str
) -> DataFrame:
    """Write one short UTF-8 text file per ``partition_col`` value from ``line_no`` and ``line``, and read them back.

    Values are percent-encoded in the folder name, so any string is safe to use.
    """
    spark, suffix = lines_df.sparkSession, ".tsv"
    path = claim_output_path(spark, folder, name)
    (
        lines_df.withColumn("report", concat(url_encode(partition_col), lit(suffix)))
        .repartition("report")
        .sortWithinPartitions("report", "line_no")
        .select("report", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("report")
        .text(path)
    )
    if not matching_paths(spark, join_path(path, "report=*")):
        return lines_df.select(partition_col, "line_no", "line").limit(0)
    reports_df = spark.read.schema("value string, report string").text(
        path, wholetext=True
    )
    return reports_df.select(
        url_decode(left("report", length("report") - len(suffix))).alias(partition_col),
        posexplode(split(rtrim("value", lit("\n")), "\n")).alias("line_no", "line"),
    ).withColumn("line_no", col("line_no") + 1)
