"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents, and the location of the other tables.
All but the last preserve the input columns. Every stage processes texts of any length without truncation,
ignores columns that it does not need, and returns no rows for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tabscore.llm.decontamination import drop_contaminated
from tabscore.llm.inputs import default_tokenizer_path, is_holdout, read_corpus_table
from tabscore.llm.language import LanguageModel, filter_by_language
from tabscore.llm.packing import pack_documents
from tabscore.llm.secret_scan import SecretScanner, redact_secrets
from tabscore.llm.simhash import drop_near_duplicates
from tabscore.operators.fingerprints import fingerprint
from tabscore.operators.reshaping import union_tables
from tabscore.sources.sinks import write_table
from tabscore.sources.tables import DataLocation
from tabscore.storage import join_path, exists, output_folder, write_new_file

Stage = Callable[[SparkSession, DataFrame, DataLocation], DataFrame]

_INPUT_TABLES = ("documents", "benchmark")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data: DataLocation
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``."""
    return filter_by_language(docs, LanguageModel.fit(docs.where(~is_holdout())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data: DataLocation
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Identical rows are deduplicated too. Null, empty and blank texts are near duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data: DataLocation
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data: DataLocation) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``, keeping every document.

    Null and empty texts are unchanged, and duplicate rows are preserved.
    """
    return redact_secrets(docs, SecretScanner.fit(docs), length="n_chars")


def pack_sequences(
    spark: SparkSession, docs: DataFrame, data: DataLocation
) -> DataFrame:
    """Return the segments of the packed training sequences, with their token ``ids`` and a checksum of the ids.

    A null or empty text produces only the end-of-text token. Duplicate rows are each packed.
    """
    return pack_documents(docs, default_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )


def run_stages(
    spark: SparkSession,
    data: DataLocation,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Apply ``stages`` to the ``documents`` table, writing each result as Parquet under the stage's name.

    With ``resume``, stages completed by an earlier run in ``output_dir`` are skipped, unless a file in the
    ``documents`` or ``benchmark`` table has changed since.
    """
    folder = output_folder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, data, "documents")
    success_marker = (
        f"_FROM_{_input_version(spark, data)}" if output_dir else "_FINISHED"
    )
    for name, stage in stages:
        if resume := resume and exists(spark, join_path(folder, name, success_marker)):
            docs = spark.read.parquet(join_path(folder, name))
        else:
            docs = write_table(stage(spark, docs, data), folder, name)
            write_new_file(spark, join_path(folder, name, success_marker), b"")
    return docs


def _input_version(spark: SparkSession, data: DataLocation) -> str:
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    return fingerprint(
        union_tables(
            read_corpus_table(spark, data, table).select(*metadata_cols)
            for table in _INPUT_TABLES
        )
    )
