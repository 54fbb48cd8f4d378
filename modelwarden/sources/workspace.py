"""Storage locations and writers for intermediate and output tables.

Intermediate tables are Parquet folders under `spark.checkpoint.dir`. They survive executor loss,
allow column pruning downstream, and give the planner accurate sizes for choosing join strategies.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelwarden.session import run_concurrently, is_local
from modelwarden.sources import files

_scope_name: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="modelwarden-"))
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_scratch_root(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/modelwarden/scratch/{_scope_name.get() or spark.sparkContext.applicationId}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table."""
    return f"{_get_scratch_root(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary folder that is deleted on exit.

    DataFrames created in the block may depend on those tables, so write them out before exiting.
    """
    token = _scope_name.set(uuid.uuid4().hex)
    fs, scratch_path = files.resolve_hadoop_path(spark, _get_scratch_root(spark))
    fs.mkdirs(scratch_path)
    try:
        yield
    finally:
        _scope_name.reset(token)
        fs.delete(scratch_path, True)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if set, otherwise a unique output path under the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return (
        f"{get_shared_folder(spark)}/modelwarden/outputs/{job_name}-{uuid.uuid4().hex}"
    )


def write_table(
    rows: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite `location` with `rows` as Parquet and return a DataFrame backed by the written files."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        location, "overwrite", partition_by
    )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(location)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write tables concurrently to `folder/<name>` and return the stored DataFrames by name."""
    writes = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` in a scratch folder to truncate its lineage."""
    return write_table(rows, new_scratch_folder(rows.sparkSession), partition_by)


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and no Python worker is needed."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(StructType.fromDDL(schema)))
    )
