"""Structured Streaming jobs that process a table's files incrementally.

Each job processes the available files and returns its result table; with ``every`` set, it keeps running instead.
When restarted with the same ``output_dir``, it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date, trunc

from tabscore.operators import stability
from tabscore.plans.deliveries import MANIFEST_LAYOUT
from tabscore.plans.passengers import ID, LABEL
from tabscore.plans.scores import HAS_SCORE, MODEL, deduplicate_scores, scored_before
from tabscore.sources.tables import DataLocation, read_table, stream_table
from tabscore.storage import output_folder
from tabscore.streaming import monitors
from tabscore.streaming.ingest import ingest_lines
from tabscore.streaming.sinks import write_stream_to_table

SECOND_QUARTER = "2024-04-01"


def stream_manifest_ingest(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route incoming CSV lines to a typed table or to quarantine, and return ingestion counts per file."""
    output_path = output_folder(spark, output_dir, "stream_manifest_ingest")
    tables = ingest_lines(
        stream_table(spark, data, "manifest_lines"), MANIFEST_LAYOUT, output_path, every
    )
    by_file = {name: table.groupBy("file_name") for name, table in tables.items()}
    received = by_file["receipts"].agg(F.sum("lines").alias("lines"))
    rejected = by_file["quarantine"].agg(count("*").alias("rejected"))
    accepted = by_file["accepted"].agg(
        count("*").alias("accepted"),
        count_distinct(ID).alias("passengers"),
        count(LABEL).alias("labelled"),
    )
    file_counts = (
        received.join(accepted, "file_name", "left")
        .join(rejected, "file_name", "left")
        .fillna(0)
    )
    return file_counts.select(
        "file_name", "lines", "accepted", "rejected", "passengers", "labelled"
    )


def stream_daily_accuracy(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each model's daily volume, missing score count and accuracy, handling late and duplicate rows."""
    keys = [*MODEL, "day"]
    scores = _deduplicate_stream(stream_table(spark, data, "score_log")).withColumn(
        "day", to_date("scored_at")
    )
    output_path = output_folder(spark, output_dir, "stream_daily_accuracy")
    return write_stream_to_table(
        monitors.running_accuracy(scores, keys, "score", "label"),
        output_path,
        "daily_accuracy",
        keys,
        every,
    )


def stream_psi_monitor(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    baseline_end: str = SECOND_QUARTER,
    every: str | None = None,
) -> DataFrame:
    """Track each model's monthly PSI using fixed bins fitted on a baseline period."""
    output_path = output_folder(spark, output_dir, "stream_psi_monitor")
    in_baseline = scored_before(baseline_end)
    baseline = _load_or_fit_score_baseline(
        read_table(spark, data, "score_log").where(in_baseline), output_path
    )
    scores = _deduplicate_stream(
        stream_table(spark, data, "score_log").where(HAS_SCORE).where(~in_baseline)
    )
    monthly_scores = scores.withColumn("month", trunc("scored_at", "month"))
    drift = stability.psi_from_baseline(
        baseline, monthly_scores, MODEL, "score", periods=["month"]
    )
    return write_stream_to_table(
        drift.drop("baseline_rows", "bins"),
        output_path,
        "monthly_psi",
        [*MODEL, "month"],
        every,
    )


def stream_ks_monitor(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    baseline_end: str = SECOND_QUARTER,
    every: str | None = None,
) -> DataFrame:
    """Update each model's KS table as labelled scores arrive, using fixed bins fitted on a baseline period."""
    output_path = output_folder(spark, output_dir, "stream_ks_monitor")
    in_baseline = scored_before(baseline_end)
    has_score_and_label = f"{HAS_SCORE} AND label IS NOT NULL"
    baseline = _load_or_fit_score_baseline(
        read_table(spark, data, "score_log")
        .where(has_score_and_label)
        .where(in_baseline),
        output_path,
    )
    scores = _deduplicate_stream(
        stream_table(spark, data, "score_log")
        .where(has_score_and_label)
        .where(~in_baseline)
    )
    counts = monitors.running_class_counts(scores, baseline, MODEL, "score", "label")
    updates_df = monitors.running_ks_table(counts, baseline, MODEL)
    initial_df = monitors.empty_ks_table(baseline, MODEL)
    return write_stream_to_table(
        updates_df, output_path, "ks_table", [*MODEL, "bin"], every, initial_df
    )


def _deduplicate_stream(scores: DataFrame) -> DataFrame:
    """Deduplicate by ``score_id``. Duplicates can arrive arbitrarily late, so every id stays in state (no watermark)."""
    return scores.select(
        "score_id", *MODEL, "scored_at", "score", "label"
    ).dropDuplicates(["score_id"])


def _load_or_fit_score_baseline(log: DataFrame, output_path: str) -> DataFrame:
    return monitors.load_or_fit_baseline(
        log.sparkSession,
        output_path,
        lambda: stability.fit_baseline(deduplicate_scores(log), MODEL, "score"),
    )
