"""Utilities for reclaiming disk space in jobs whose intermediate tables are as large as their input."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from modelwarden.session import configured
from modelwarden.sources import files
from modelwarden.sources.workspace import new_scratch_folder, write_table


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files after each action. Intended for steps that materialize their results as tables."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


class RollingCheckpoint:
    """Checkpoints a sequence of DataFrames, each derived from the previous one, keeping only the latest on disk."""

    def __init__(self, spark: SparkSession):
        self._spark, self._latest = spark, None

    def stage(self, df: DataFrame) -> DataFrame:
        folder = new_scratch_folder(self._spark)
        staged_df = write_table(df, folder)
        self.close()
        self._latest = folder
        return staged_df

    def close(self) -> None:
        if self._latest:
            fs, checkpoint_path = files.resolve_hadoop_path(self._spark, self._latest)
            fs.delete(checkpoint_path, True)
            self._latest = None
