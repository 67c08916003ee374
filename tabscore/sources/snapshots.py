"""A keyed Parquet table with upserts that keep the latest record per key."""

from __future__ import annotations

import re
from collections.abc import Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, expr, when

from tabscore.functions.names import quoted
from tabscore.operators.joins import prepare_lookup, latest_per_key
from tabscore.operators.reshaping import union_tables
from tabscore.storage import (
    SUCCESS_MARKER_OPTIONS,
    join_path,
    is_complete,
    matching_paths,
)

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


@dataclass(frozen=True)
class SnapshotTable:
    """A table bucketed by an integer ``key``. Each write creates a numbered version of the affected buckets.

    Readers see the latest committed version of each bucket. Earlier versions are immutable, so an interrupted
    write leaves the table unchanged. Ranges of ``span`` consecutive keys share a bucket, so a batch of new
    records affects few buckets. ``span`` and ``buckets`` must not change after the table is created.
    """

    spark: SparkSession
    location: str
    key: str
    span: int = 16_384
    buckets: int = 1_024

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions("/_SUCCESS"))

    def read(self, buckets: Container[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``buckets``."""
        committed_versions = sorted(self._versions("/_SUCCESS"))
        paths = matching_paths(
            self.spark, join_path(self.location, "v[0-9]*", "bucket=*")
        )
        partitions = sorted(
            tuple(map(int, re.search(r"/v(\d+)/bucket=(\d+)$", path).groups()))
            for path in paths
        )
        latest_versions = {
            bucket: version
            for version, bucket in partitions
            if version in committed_versions
        }
        bucket_paths = [
            join_path(self.location, f"v{version}", f"bucket={bucket}")
            for bucket, version in latest_versions.items()
            if buckets is None or bucket in buckets
        ]
        return self.spark.read.option("recursiveFileLookup", "true").parquet(
            join_path(self.location, "schema"), *bucket_paths
        )

    def write(self, df: DataFrame) -> None:
        """Replace the buckets covered by ``df`` in a new version, numbered after all others, committed or not."""
        if not is_complete(self.spark, join_path(self.location, "schema")):
            df.limit(0).write.mode("append").options(**SUCCESS_MARKER_OPTIONS).parquet(
                join_path(self.location, "schema")
            )
        version = max(self._versions(""), default=0) + 1
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").options(
            **SUCCESS_MARKER_OPTIONS
        ).parquet(join_path(self.location, f"v{version}"))

    def merge(self, updates_df: DataFrame, recency_cols: Sequence[str]) -> None:
        """Apply :func:`upsert_latest`, reading and rewriting only the buckets affected by ``updates_df``."""
        affected_buckets = {
            bucket
            for (bucket,) in updates_df.select(self._bucket()).distinct().collect()
        }
        self.write(
            upsert_latest(
                self.read(affected_buckets), updates_df, self.key, recency_cols
            )
        )

    def _bucket(self) -> Column:
        return expr(f"pmod({quoted(self.key)} div {self.span}, {self.buckets})")

    def _versions(self, suffix: str) -> list[int]:
        paths = matching_paths(self.spark, join_path(self.location, f"v[0-9]*{suffix}"))
        return [int(re.findall(r"/v([0-9]+)", path)[-1]) for path in paths]


def upsert_latest(
    target_df: DataFrame, updates_df: DataFrame, key: str, recency_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, keeping the entire latest row per key by ``recency_cols``.

    Both tables have the recency columns, which are null for rows of the initial snapshot, so merges
    are commutative and idempotent. ``target_df`` also has ``action``, which records how a row changed
    relative to the initial snapshot. Target rows without an update are not shuffled, provided the
    update keys are small enough to broadcast.
    """
    update_keys_df = prepare_lookup(updates_df.select(key).distinct())
    candidates_df = union_tables(
        [
            target_df.join(update_keys_df, key, "left_semi"),
            latest_per_key(updates_df, [key], recency_cols),
        ]
    )
    in_initial_snapshot = bool_or(col("action") != INSERTED).over(
        Window.partitionBy(key)
    )
    flagged_df = candidates_df.withColumn(
        "action", when(in_initial_snapshot, UPDATED).otherwise(INSERTED)
    )
    return union_tables(
        [
            target_df.join(update_keys_df, key, "left_anti"),
            latest_per_key(flagged_df, [key], recency_cols),
        ]
    )
