"""Exactly-once streaming sinks backed by plain Parquet."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tabscore.operators.joins import latest_per_key
from tabscore.operators.reshaping import create_small_table, union_tables
from tabscore.storage import (
    SUCCESS_MARKER_OPTIONS,
    join_path,
    matching_paths,
    claim_output_path,
)

FULL_WRITE_EVERY = 100

_BATCH_COLUMN = "micro_batch"
_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class ResultTable:
    """A table partitioned by micro-batch; a replayed batch overwrites its own partition.

    Without ``keys``, rows are appended. With ``keys``, they are upserted: each batch writes only the
    changed rows, and reads return the latest row per key. A full snapshot is written every
    :data:`FULL_WRITE_EVERY` batches, so readers can skip earlier partitions.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: Sequence[str] = ()

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Can be used as a ``foreachBatch`` callback."""
        if self.keys and batch_id > 0 and batch_id % FULL_WRITE_EVERY == 0:
            df = self._latest(
                union_tables(
                    [
                        df.withColumn(_BATCH_COLUMN, lit(batch_id)),
                        self._written(before=batch_id),
                    ]
                )
            )
        df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(batch_id)
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._latest(self._written())

    def _folder(self, batch_id: int | str) -> str:
        return join_path(self.location, f"{_BATCH_COLUMN}={batch_id}")

    def _latest(self, df: DataFrame) -> DataFrame:
        return (
            latest_per_key(df, self.keys, [_BATCH_COLUMN]) if self.keys else df
        ).drop(_BATCH_COLUMN)

    def _written(self, before: float = math.inf) -> DataFrame:
        markers = matching_paths(self.spark, join_path(self._folder("*"), "_SUCCESS"))
        committed_ids = [
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        ]
        batch_ids = [batch_id for batch_id in committed_ids if batch_id < before]
        if self.keys and max(batch_ids, default=0) >= FULL_WRITE_EVERY:
            last_snapshot_id = max(batch_ids) // FULL_WRITE_EVERY * FULL_WRITE_EVERY
            batch_ids = [
                batch_id for batch_id in batch_ids if batch_id >= last_snapshot_id
            ]
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not batch_ids:
            return create_small_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*map(self._folder, batch_ids))
        )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder`` and resumes from any existing checkpoint.

    The query processes the available data and stops, or keeps running if given a ``trigger_interval`` such as
    ``"1 minute"``. Unless the session configures a state store, RocksDB is used so that state can exceed memory.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(folder, "progress"))
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    conf = stream_df.sparkSession.conf
    with _QUERY_START_LOCK:
        if conf.get(_STATE_STORE_CONF_KEY, None):
            return writer.start()
        conf.set(_STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            conf.unset(_STATE_STORE_CONF_KEY)


def write_stream_to_table(
    stream_df: DataFrame,
    folder: str,
    name: str,
    keys: Sequence[str] = (),
    trigger_interval: str | None = None,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Write a stream to the result table ``name``, wait for termination, and return the table.

    If given, ``initial_df`` seeds the table as batch -1.
    """
    table = ResultTable(
        stream_df.sparkSession,
        claim_output_path(stream_df.sparkSession, folder, name),
        stream_df.schema,
        keys,
    )
    if initial_df is not None:
        table.write_batch(initial_df, -1)
    start(stream_df, table.write_batch, folder, trigger_interval).awaitTermination()
    return table.read()
