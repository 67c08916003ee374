"""Jobs that ingest passenger files and export predictions.

Input comes from the ``manifest_lines`` table, or from the files at ``data["deliveries"]`` if that key is set.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabscore.operators.reshaping import conform_to_schema, union_tables
from tabscore.plans import passengers
from tabscore.plans.passengers import ID, LABEL
from tabscore.session import run_concurrently
from tabscore.sources import csv_lines
from tabscore.sources.csv_records import read_records
from tabscore.sources.sinks import read_predictions, write_predictions, write_table
from tabscore.sources.snapshots import KEPT, SnapshotTable
from tabscore.sources.tables import PASSENGER_COLUMNS, SCHEMAS, DataLocation, read_table
from tabscore.storage import join_path, output_folder

# Only training files include the label column.
MANIFEST_LAYOUT = csv_lines.CsvLayout(
    PASSENGER_COLUMNS, optional=LABEL, optional_prefix="train_"
)
# Passenger column names as they appear in the source CSV header.
HEADER_LINE = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
RECENCY_COLUMNS = ("received_at", "line_id")
QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "reason", "line")


def csv_scan(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming CSV lines into a typed table and write invalid lines to a quarantine table."""
    accepted_df = ingest_lines(
        read_delivered_lines(spark, data), output_folder(spark, output_dir, "csv_scan")
    )
    return accepted_df.select("line_id", *PASSENGER_COLUMNS)


def csv_folder_intake(
    spark: SparkSession, data: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files in the folder ``data``, mapping columns by each file's header, and return every line's status.

    Valid lines are written to a typed table. Invalid lines, and entire files with an invalid header, are quarantined.
    """
    folder = output_folder(spark, output_dir, "csv_folder_intake")
    header_names = dict(zip(PASSENGER_COLUMNS, HEADER_LINE.split(","), strict=True))
    validated_df = csv_lines.validate_lines_by_header(
        csv_lines.read_lines(spark, data), MANIFEST_LAYOUT, header_names
    )
    output_dfs = run_concurrently(
        spark,
        lambda: write_table(csv_lines.accepted(validated_df), folder, "accepted"),
        lambda: write_table(
            validated_df.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS),
            folder,
            "quarantine",
        ),
    )
    return union_tables(output_dfs).select(
        "file_name", "line_no", "reason", *PASSENGER_COLUMNS
    )


def csv_quarantine(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming CSV lines and quarantine malformed ones with their source location and rejection reason."""
    validated_df = csv_lines.validate_lines(
        read_delivered_lines(spark, data), MANIFEST_LAYOUT
    )
    return _write_quarantine(
        validated_df, output_folder(spark, output_dir, "csv_quarantine")
    )


def csv_infer_types(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Infer the column types of each input file to reveal schema differences between files."""
    return csv_lines.infer_types(read_delivered_lines(spark, data), MANIFEST_LAYOUT)


def csv_multiline_scan(
    spark: SparkSession,
    data: str,
    output_dir: str | None = None,
    schema: str = SCHEMAS["passengers_train"],
) -> DataFrame:
    """Load the single CSV file ``data``, whose quoted fields may contain line breaks, into a typed table."""
    folder = output_folder(spark, output_dir, "csv_multiline_scan")
    return write_table(read_records(spark, data, schema), folder, "records")


def manifest_upsert(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming records into the snapshot table, keeping the latest record for each passenger.

    The first run in an output folder initialises the table from the training and scoring tables.
    """
    folder = output_folder(spark, output_dir, "manifest_upsert")
    updates_df = ingest_lines(read_delivered_lines(spark, data), folder).select(
        *PASSENGER_COLUMNS, *RECENCY_COLUMNS
    )
    table = SnapshotTable(spark, join_path(folder, "passengers"), ID)
    if not table.exists():
        table.write(
            conform_to_schema(
                passengers.union_train_test(spark, data), updates_df.schema
            ).withColumn("action", lit(KEPT))
        )
    table.merge(updates_df, RECENCY_COLUMNS)
    return table.read().drop("received_at")


def prediction_sink(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Write the prediction file for the baseline rule that women survive, then read it back."""
    folder = output_folder(spark, output_dir, "prediction_sink")
    baseline_df = passengers.scoring_table(spark, data).withColumn(
        "predicted", col("sex").eqNullSafe("female")
    )
    write_predictions(baseline_df, folder, ID, "predicted")
    return read_predictions(spark, folder)


def read_delivered_lines(spark: SparkSession, tables: DataLocation) -> DataFrame:
    """Read raw lines from the files at ``tables["deliveries"]`` if set, otherwise from ``manifest_lines``."""
    if isinstance(tables, Mapping) and "deliveries" in tables:
        return csv_lines.read_lines(spark, tables["deliveries"])
    return read_table(spark, tables, "manifest_lines")


def ingest_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Validate the lines, write the accepted and quarantine tables, and return the accepted rows."""
    spark = lines_df.sparkSession
    validated_df = csv_lines.validate_lines(lines_df, MANIFEST_LAYOUT)
    accepted_df, _ = run_concurrently(
        spark,
        lambda: write_table(csv_lines.accepted(validated_df), folder, "accepted"),
        lambda: _write_quarantine(validated_df, folder),
    )
    return accepted_df


def _write_quarantine(validated_df: DataFrame, folder: str) -> DataFrame:
    return write_table(
        csv_lines.get_rejected_lines(validated_df, MANIFEST_LAYOUT).select(
            *QUARANTINE_COLUMNS
        ),
        folder,
        "quarantine",
    )
