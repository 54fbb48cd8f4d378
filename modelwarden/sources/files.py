"""File utilities for any Hadoop-compatible file system."""

import time

from pyspark.sql import SparkSession

# Marker file written last, to distinguish a completed write from an interrupted one.
COMPLETE_MARKER = "_COMPLETE"


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.isDirectory(path)


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_in_order(
    spark: SparkSession, source: str, target: str, prefix: str
) -> None:
    """Move files to `target` in name order, giving each a later modification time than the files already there.

    A streaming file source reads files in modification time order. After an interruption, a rerun moves the rest.
    """
    fs, _ = resolve_hadoop_path(spark, target)
    latest_paths = (
        resolve_hadoop_path(spark, f"{target}/{name}")[1]
        for name in list_folder(spark, target)[-1:]
    )
    base_ms = max(
        [
            time.time_ns() // 10**6,
            *(fs.getFileStatus(path).getModificationTime() for path in latest_paths),
        ]
    )
    for offset, name in enumerate(list_folder(spark, source), start=1):
        _, path = resolve_hadoop_path(spark, f"{source}/{name}")
        fs.setTimes(path, base_ms + offset, -1)
        if not fs.rename(
            path, resolve_hadoop_path(spark, f"{target}/{prefix}{name}")[1]
        ):
            raise OSError(f"cannot move {source}/{name} to {target}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_text(spark, f"{folder}/{COMPLETE_MARKER}", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")
