"""Deterministic, size-bounded sampling of classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    md5,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from tabscore.storage import materialize

MAX_LABELS = 1_000
# Number of partitions in a sample, which also bounds the partial results aggregated during training.
SAMPLE_TASKS = 12


def uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def sample_per_label(examples: DataFrame, max_rows: int) -> tuple[DataFrame, dict]:
    """Return a stratified sample of at most ``max_rows`` rows, and the input row count per label.

    ``examples`` has columns ``id``, ``label`` and ``text``. Each label gets an equal quota, and ``rank`` numbers
    its rows from 1 in pseudo-random order. Rows are pre-filtered by a hash of their id during the scan, so only
    about the quota is shuffled. The sample is deduplicated. Ranking uses row digests, which avoids shuffling
    all texts of a label to a single task.
    """
    label_counts = dict(examples.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > min(MAX_LABELS, max_rows):
        raise ValueError(
            f"There are more than {min(MAX_LABELS, max_rows)} distinct labels."
        )
    quota = max_rows // max(len(label_counts), 1)
    fractions = [
        when(col("label") == label, (1.2 * quota + 50) / count)
        for label, count in label_counts.items()
    ]
    candidates = materialize(
        examples.withColumn("draw", uniform(coalesce(col("id").cast("string"), "text")))
        .where(col("draw") < coalesce(*fractions, lit(0.0)))
        .distinct()
        .withColumn("digest", md5(to_json(struct(*examples.columns))))
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "digest"))
    selected_digests = candidates.select("digest", rank.alias("rank")).where(
        col("rank") <= quota
    )
    # Safe to broadcast: there are at most ``max_rows`` selected digests.
    sample = candidates.join(broadcast(selected_digests), "digest").select(
        "label", "rank", "text"
    )
    return materialize(sample.repartition(SAMPLE_TASKS)), label_counts
