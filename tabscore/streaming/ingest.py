"""Streaming ingestion of CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabscore.sources.csv_lines import (
    CsvLayout,
    accepted,
    validate_lines,
    get_rejected_lines,
)
from tabscore.storage import claim_output_path
from tabscore.streaming.sinks import ResultTable, start


def ingest_lines(
    lines_df: DataFrame,
    layout: CsvLayout,
    folder: str,
    trigger_interval: str | None = None,
) -> dict[str, DataFrame]:
    """Validate a stream of lines once, append the results to three tables, and return the tables by name.

    ``accepted`` holds the typed rows, ``quarantine`` the rejected lines with their reason, and
    ``receipts`` the line count per file, against which the other two can be reconciled.
    """
    transforms = {
        "accepted": accepted,
        "quarantine": lambda df: get_rejected_lines(df, layout),
        "receipts": lambda df: df.groupBy("file_name")
        .count()
        .withColumnRenamed("count", "lines"),
    }
    spark = lines_df.sparkSession
    validated_df = validate_lines(lines_df, layout)
    tables = {
        name: ResultTable(
            spark,
            claim_output_path(spark, folder, name),
            transform(validated_df).schema,
        )
        for name, transform in transforms.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for name, transform in transforms.items():
                tables[name].write_batch(transform(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    start(validated_df, write_batch, folder, trigger_interval).awaitTermination()
    return {name: table.read() for name, table in tables.items()}
