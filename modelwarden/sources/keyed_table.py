"""Upserts into plain Parquet folders."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from modelwarden.sources import files
from modelwarden.sources.workspace import write_table

# Once this many change sets accumulate, the next upsert compacts them into one.
MOST_CHANGE_SETS = 16
# Compaction rewrites the whole table only if the change sets reach this fraction of the snapshot's size in bytes.
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus change sets.

    Each write goes to a new versioned folder and becomes visible only once complete, so an interrupted
    run leaves the previous version readable. Apart from compaction, an upsert writes only its own rows.
    The latest row per key is used, unless `merge` provides a custom reduction to one row per key. Folders
    older than the latest snapshot are ignored; their cleanup is left to the storage retention policy.
    """

    spark: SparkSession
    location: str
    schema: StructType | str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        return self._combined([self._read(name) for name in self._current_folders()])

    def is_new(self) -> bool:
        return not self._current_folders()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._commit(rows, self._next_version(self._current_folders()), "snapshot")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key. Streaming jobs pass the micro-batch ID as `version` to make the write idempotent."""
        folders = self._current_folders()
        next_version = self._next_version(folders)
        version = next_version if version is None else version
        if version < next_version:
            # Upstream stateful operators commit their state only when their output is consumed.
            rows.write.format("noop").mode("append").save()
        elif 0 < len(folders) <= MOST_CHANGE_SETS:
            self._commit(rows, version, "changes")
        elif folders and self._size(folders[1:]) < COMPACTION_RATIO * self._size(
            folders[:1]
        ):
            self._commit(
                self._combined([*map(self._read, folders[1:]), rows]), version, "merged"
            )
        else:
            self._commit(
                self._combined([*map(self._read, folders), rows]), version, "snapshot"
            )

    def _current_folders(self) -> list[str]:
        """List the committed folders from the latest snapshot on, skipping change sets superseded by compaction."""
        folders = []
        for name in reversed(files.list_folder(self.spark, self.location)):
            is_superseded = (
                folders
                and folders[0].endswith("merged")
                and not name.endswith("snapshot")
            )
            if not is_superseded and files.is_complete(
                self.spark, f"{self.location}/{name}"
            ):
                folders.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return folders

    @staticmethod
    def _next_version(folders: Sequence[str]) -> int:
        return int(folders[-1].partition("-")[0]) + 1 if folders else 0

    def _size(self, names: Sequence[str]) -> int:
        return sum(
            files.get_size_bytes(self.spark, f"{self.location}/{name}")
            for name in names
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.location}/{name}")

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        folder = f"{self.location}/{version:012d}-{kind}"
        write_table(rows, folder)
        files.mark_complete(self.spark, folder)

    def _combined(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if len(dfs) < 2:
            return (
                dfs[0] if dfs else self.spark.createDataFrame([], self.schema).limit(0)
            )
        snapshot_df, *change_dfs = (
            df.withColumn("_part", lit(i)) for i, df in enumerate(dfs)
        )
        changes_df = reduce(DataFrame.unionByName, change_dfs)
        keys = list(self.keys)
        affected_df = snapshot_df.join(changes_df, keys, "left_semi").unionByName(
            changes_df
        )
        merged_df = (
            self.merge(affected_df.drop("_part"))
            if self.merge
            else self._newest(affected_df)
        )
        return (
            snapshot_df.join(changes_df, keys, "left_anti")
            .select(*dfs[0].columns)
            .unionByName(merged_df)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = struct(
            *(name for name in rows.columns if name not in (*self.keys, "_part"))
        )
        return (
            rows.groupBy(*self.keys)
            .agg(max_by(values, "_part").alias("_row"))
            .select(*self.keys, "_row.*")
        )
