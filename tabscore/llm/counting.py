"""Corpus-wide feature counts, aggregated into a fixed-size histogram."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.text import prepare_workers, clean_text_column, text_slices


def count_buckets(
    docs: DataFrame,
    text: str,
    bucket_fn: Callable[[list[str]], Iterable[np.ndarray]],
    num_buckets: int,
) -> np.ndarray:
    """Count how often ``bucket_fn`` emits each bucket index in ``[0, num_buckets)`` across all texts.

    Each task pre-aggregates locally, so it shuffles at most ``num_buckets`` rows regardless of feature skew,
    and at most ``num_buckets`` rows are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                for buckets in bucket_fn(texts):
                    np.add.at(histogram, buckets, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(histogram), "n": histogram[histogram > 0]}
        )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(clean_text_column(text).alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts
