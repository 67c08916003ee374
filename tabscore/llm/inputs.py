"""Helpers for reading corpus tables, selecting the classifier holdout set and locating the tokenizer.

``data`` is a directory of Parquet tables, or a mapping from table name to location: ``documents`` (doc_id, text,
lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tabscore.sources.tables import DataLocation, resolve_table_path

TOKENIZER_FILENAME = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(resolve_table_path(spark, data, table))


def is_holdout() -> Column:
    """Flag documents in the 25% holdout set excluded from classifier training. False for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def default_tokenizer_path() -> str:
    """Return the path of the tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Give a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)
