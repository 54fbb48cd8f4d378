"""Utilities for limiting executor memory overhead across consecutive Python steps."""

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 2**20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a size.

    Several copies of a batch are held during the JVM-Python round trip. Plans run lazily, so the setting is not restored.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def release_freed_memory() -> None:
    """Return freed memory to the OS so reused workers do not retain one step's peak usage in later steps."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is specific to glibc, which retains freed pages until it is called.
    if sys.platform == "linux" and (
        trim_heap := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim_heap(0)
