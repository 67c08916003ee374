"""Five-stage pipeline that converts raw documents into packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscore.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_benchmark_leaks),
    ("secret_scan", stages.mask_secrets),
    ("packing", stages.pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``. Each stage writes its output for the next to read."""
    return stages.run_stages(spark, sf_dir, STAGES, output_dir, resume)
