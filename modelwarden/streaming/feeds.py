"""File sources and sinks for streaming jobs that ingest from a landing folder."""

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from modelwarden.sources import files
from modelwarden.sources.schemas import TABLE_SCHEMAS, to_ddl
from modelwarden.sources.tables import Inputs, locate_table, require_columns
from modelwarden.sources.workspace import scratch_scope, create_small_df

# Micro-batch limits: bytes for landing tables, and file count and approximate rows per file for sorted input. These
# bound how much data one stream can send to a single task.
TRIGGER_BYTES = 64 * 2**20
TRIGGER_FILES, FILE_ROWS = 16, 250_000
# By default, Spark skips files more than a week older than the newest file it has seen.
_NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# A streaming job takes a streaming DataFrame and returns an unstarted writer for its results.
StreamJob = Callable[[DataFrame], DataStreamWriter]


def stream_table(
    spark: SparkSession,
    data: Inputs,
    table: str,
    trigger_bytes: int | None = TRIGGER_BYTES,
) -> DataFrame:
    """Stream a table's Parquet files, oldest first, using its declared schema.

    If `trigger_bytes` is None, each micro-batch includes all new files.
    """
    location = locate_table(spark, data, table).rstrip("/")
    if files.list_folder(spark, location):
        require_columns(
            spark.read.parquet(location).columns, TABLE_SCHEMAS[table], table
        )
    parent, _, name = location.rpartition("/")
    rate_limit = {"maxBytesPerTrigger": trigger_bytes} if trigger_bytes else {}
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).options(
        **rate_limit, **_NO_MAX_FILE_AGE_OPTIONS
    )
    # Use a glob pattern so that the location can also be a single file.
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def stream_in_bulk(spark: SparkSession, data: Inputs, table: str) -> DataFrame:
    """Stream a table with micro-batches scaled to the cluster's parallelism, for jobs without per-stream state."""
    return stream_table(
        spark, data, table, TRIGGER_BYTES * spark.sparkContext.defaultParallelism
    )


def stream_file_names(spark: SparkSession, data: Inputs, table: str) -> DataFrame:
    """Stream only the source path of each row, as `file`. Each micro-batch includes all new files."""
    return stream_table(spark, data, table, trigger_bytes=None).selectExpr(
        "_metadata.file_path as file"
    )


def read_named_files(paths_df: DataFrame, data: Inputs, table: str) -> DataFrame:
    """Read the files listed in a micro-batch from `stream_file_names`.

    Every scan of a micro-batch reads all its rows and columns. Reading the files directly allows pushdown and pruning.
    """
    spark = paths_df.sparkSession
    schema = to_ddl(TABLE_SCHEMAS[table])
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        for (uri,) in paths_df.distinct().collect()
    ]
    if not paths:
        return create_small_df(spark, [], schema)
    location = locate_table(spark, data, table)
    fs, path = files.resolve_hadoop_path(spark, location)
    options = {"basePath": location} if fs.isDirectory(path) else {}
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*sorted(paths))
        .select(*TABLE_SCHEMAS[table])
    )


def build_append_writer(df: DataFrame, folder: str, table: str) -> DataStreamWriter:
    """Build an exactly-once append writer for a Parquet table, with its checkpoint in a sibling folder."""
    return (
        build_checkpointed_writer(df, folder)
        .format("parquet")
        .option("path", f"{folder}/{table}")
    )


def build_checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. A later run resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_in_order(
    source_df: DataFrame,
    order: Sequence[str],
    folder: str,
    job: StreamJob,
    preprocess: Callable[[DataFrame, int], DataFrame] = lambda rows, batch_id: rows,
    schema: str | None = None,
) -> None:
    """Run a job incrementally over new files, with their rows sorted by `order`.

    An ingestion query reads all new files as one micro-batch, applies `preprocess`, sorts the result and publishes it
    as sequential files in `ordered`. The job's query then reads that folder in bounded micro-batches. Both track files
    in their checkpoints, so no row is lost or duplicated, even if it is out of order relative to earlier batches.
    Pass `schema` if the output schema of `preprocess` differs from that of `source_df`.
    """
    spark = source_df.sparkSession
    ordered_folder = f"{folder}/ordered"

    def publish_batch(rows: DataFrame, batch_id: int) -> None:
        staging_folder = f"{ordered_folder}/_{batch_id}"
        if not files.is_complete(spark, staging_folder):
            with scratch_scope(spark):
                _range_partition_and_sort(
                    preprocess(rows, batch_id), order
                ).write.parquet(staging_folder, mode="overwrite")
            files.mark_complete(spark, staging_folder)
        files.publish_in_order(
            spark, staging_folder, ordered_folder, f"{batch_id:012d}-"
        )

    run_available_now(
        source_df.writeStream.option(
            "checkpointLocation", f"{folder}/deliveries"
        ).foreachBatch(publish_batch)
    )
    reader = spark.readStream.schema(schema or source_df.schema).options(
        maxFilesPerTrigger=TRIGGER_FILES, **_NO_MAX_FILE_AGE_OPTIONS
    )
    run_available_now(job(reader.parquet(ordered_folder)))


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    # Use the input partition ID as the last range key so that heavily duplicated keys can span multiple files.
    tagged_df = rows.withColumn("_origin", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        rows.count() // FILE_ROWS + 1, *order, "_origin"
    ).drop("_origin")
    # Sorting within each file keeps a stream's rows contiguous, so they pack into fewer blocks.
    return partitioned_df.sortWithinPartitions(*order)
