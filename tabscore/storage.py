"""Shared storage: checkpoints, default output folders and small files.

Data that must survive executor loss is written to the folder set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Writer options for outputs whose readers rely on the _SUCCESS marker, which a cluster may have disabled.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# A DataFrame is considered large if its input files total at least this many bytes.
LARGE_INPUT_BYTES = 8 * 1024 * 1024

_SETUP_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting the checkpoint directory if needed.

    If none is configured, fall back to a temporary folder, but only in local mode.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="tabscore-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so that all downstream readers see the same data."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but without guaranteeing row order or partitioning.

    Large DataFrames are stored as Parquet, which is much smaller than a checkpoint and supports column pruning.
    """
    if not is_large(rows):
        return materialize(rows)
    spark = rows.sparkSession
    location = output_folder(spark, None, "rows")
    rows.write.parquet(location, compression="zstd")
    # Spark retains upstream shuffle files until the next garbage collection in the driver JVM.
    spark._jvm.System.gc()
    return spark.read.schema(rows.schema).parquet(location)


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` total at least :data:`LARGE_INPUT_BYTES`. Runs no Spark job."""
    files = (
        _resolve_hadoop_path(rows.sparkSession, unquote(location))
        for location in rows.inputFiles()
    )
    sizes = (file_system.getFileStatus(path).getLen() for file_system, path in files)
    return any(total >= LARGE_INPUT_BYTES for total in accumulate(sizes))


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def output_folder(spark: SparkSession, requested: str | None, job: str) -> str:
    """Return the ``requested`` folder, defaulting to a unique path in shared storage."""
    return (
        str(requested)
        if requested
        else join_path(shared_folder(spark), f"{job}-{uuid.uuid4().hex}")
    )


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve and return the path of the output ``name`` in ``folder``, which a rerun may overwrite.

    The first run writes a hidden ownership marker next to it. If the path exists without that marker,
    raise ``FileExistsError`` to avoid overwriting data that tabscore did not write.
    """
    location = join_path(folder, name)
    marker = join_path(folder, f"_{name}.tabscore")
    if not exists(spark, marker):
        if exists(spark, location):
            raise FileExistsError(
                f"{location} was not written by tabscore; choose another output folder."
            )
        write_new_file(spark, marker, b"")
    return location


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, on any file system that Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether a Spark write to ``location`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, join_path(location, "_SUCCESS"))


def write_new_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write one small file, which must not exist yet."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
