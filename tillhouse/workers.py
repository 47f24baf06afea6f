"""Utilities for running this library's functions on executors, even where it is not installed."""

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, suppress
from functools import lru_cache
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import scratch
from tillhouse.session import changed_settings
from tillhouse.sources import filesystem

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parent
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "16000000"}
_shipped_contexts = WeakSet()
_ship_lock = Lock()
_worker_caches = []


def ship_library(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        scratch_dir = scratch.create_scratch_folder(spark)
        zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
        filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with a function that depends on this library.

    Python workers are reused across tasks, so each task releases unused memory when it finishes.
    """
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        _switch_workload(function.__qualname__)
        yield from function(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches sent to Python to about 16 MB, for wide rows such as text."""
    return changed_settings(spark, _SMALL_BATCH_CONF)


def worker_cache(function: Callable) -> Callable:
    """Cache a function's latest result across tasks until the worker switches workloads."""
    _worker_caches.append(lru_cache(maxsize=1)(function))
    return _worker_caches[-1]


@lru_cache(maxsize=1)
def _switch_workload(work: str) -> None:
    """Clear caches and release memory only if `work` changed since the worker's previous task."""
    for cache in _worker_caches:
        cache.cache_clear()
    _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # glibc retains freed pages until malloc_trim is called. Other C libraries lack this function.
    with suppress(OSError, AttributeError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
