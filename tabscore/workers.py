"""Utilities for setting up the Python workers of a Spark session."""

from __future__ import annotations

import gc
import io
import os
import socket
import threading
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

from tabscore.storage import join_path, matching_paths, shared_folder, write_new_file

Item = TypeVar("Item")

_LOOPBACK = ("127.0.0.1", "::1")
_SHIP_LOCK = threading.Lock()
_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the executors, once per application.

    Operators that run NumPy inside tasks call this first, so the library only needs to be installed
    on the driver.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_LOCK:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        sc.addPyFile(
            _write_shared_file(
                spark, f"{package_dir.name}-{uuid.uuid4().hex}.zip", buffer.getvalue()
            )
        )
        _shipped_to.add(sc.applicationId)


def ship_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file to all current and future executors and return its ``SparkFiles`` name."""
    name = f"shipped-{uuid.uuid4().hex}"
    spark.sparkContext.addFile(_write_shared_file(spark, name, content))
    return name


@cache
def settle_worker() -> None:
    """Exclude this worker's loaded modules from garbage collection.

    Workers run GC after every task, and traversing NumPy, pandas and Arrow objects takes longer than a short task.
    """
    gc.collect()
    gc.freeze()


def without_delays(items: Iterable[Item]) -> Iterator[Item]:
    """Yield a partition's items unchanged, avoiding TCP delays. Apply first to RDDs whose tasks take milliseconds.

    Between an executor and its worker, Nagle's algorithm buffers a small packet until the previous one is ACKed, and
    Linux delays ACKs by 40 ms. This sends them immediately. It is a no-op on other systems or over Unix domain sockets.
    """
    settle_worker()
    _send_tcp_acks()
    for item in items:
        _send_tcp_acks()
        yield item


def _send_tcp_acks() -> None:
    # If a default timeout is set, wrapping a file descriptor would make it non-blocking.
    if (
        not hasattr(socket, "TCP_QUICKACK")
        or socket.getdefaulttimeout() is not None
        or not os.path.isdir("/dev/fd")
    ):
        return
    for fd in os.listdir("/dev/fd"):
        with suppress(OSError):
            sock = socket.socket(fileno=int(fd))
            try:
                if (
                    sock.family in (socket.AF_INET, socket.AF_INET6)
                    and sock.getpeername()[0] in _LOOPBACK
                ):
                    sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, True)
                    sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, True)
            finally:
                sock.detach()


def _write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    path = join_path(shared_folder(spark), name)
    write_new_file(spark, path, content)
    (full_uri,) = matching_paths(spark, path)
    return full_uri
