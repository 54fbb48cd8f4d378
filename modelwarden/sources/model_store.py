"""Model storage: a Parquet table partitioned by version, with one row per model or per tree group."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from modelwarden.kernels.models import GROUP_NODES, Model
from modelwarden.sources import files
from modelwarden.sources.schemas import TABLE_SCHEMAS, to_ddl
from modelwarden.sources.tables import Inputs, MissingInput, locate_table, read_table
from modelwarden.sources.workspace import create_small_df


@dataclass(frozen=True)
class ModelStore:
    spark: SparkSession
    location: str

    @classmethod
    def among(cls, spark: SparkSession, data: Inputs) -> "ModelStore":
        """Return the store backed by a job's `stored_models` input."""
        return cls(spark, locate_table(spark, data, "stored_models"))

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "ModelStore":
        """Return the store in a job's output folder. Downstream jobs can use it as their `stored_models` input."""
        return cls(spark, f"{folder}/stored_models")

    def table(self) -> DataFrame:
        if not files.list_folder(self.spark, self.location):
            return create_small_df(
                self.spark, [], to_ddl(TABLE_SCHEMAS["stored_models"])
            )
        return read_table(self.spark, {"stored_models": self.location}, "stored_models")

    def versions(self) -> list[int]:
        return sorted(
            version
            for (version,) in self.table().select("model_version").distinct().collect()
        )

    def inputs(self, condition: Column | str = "true") -> list[str]:
        """Return the sorted names of the features used by any model matching `condition`."""
        features_df = (
            self.table()
            .filter(condition)
            .selectExpr("explode(array_union(terms.feature, nodes.feature))")
        )
        return sorted(
            feature for (feature,) in features_df.dropna().distinct().collect()
        )

    def load_in_turns(self, condition: Column | str = "true") -> Iterator[list[Model]]:
        """Yield models in version order, in batches of up to `GROUP_NODES` nodes. A larger model is yielded alone."""
        table = self.table()
        batch_versions = []
        batch_nodes = 0
        node_counts_df = (
            table.filter(condition).groupBy("model_version").agg(F.sum(size("nodes")))
        )
        for version, node_count in sorted(node_counts_df.collect()):
            if batch_versions and batch_nodes + node_count > GROUP_NODES:
                yield _load_models(table, batch_versions)
                batch_versions, batch_nodes = [], 0
            batch_versions = [*batch_versions, version]
            batch_nodes = batch_nodes + node_count
        if batch_versions:
            yield _load_models(table, batch_versions)

    def load(self, version: int | None = None, *, default: str = "latest") -> Model:
        """Load a model by version. If `version` is omitted, `default` selects the 'first' or 'latest' one."""
        table = self.table()
        versions = [
            stored
            for (stored,) in table.select("model_version").collect()
            if version in (None, stored)
        ]
        if not versions:
            raise MissingInput(
                f"{self.location} holds no model"
                + ("" if version is None else f" version {version}")
            )
        return _load_models(
            table, [min(versions) if default == "first" else max(versions)]
        )[0]

    def save(self, model: Model, version: int) -> None:
        first_group, *other_groups = model.tree_groups() or [model.nodes]
        parts = [
            replace(model, nodes=first_group),
            *(Model(model.name, nodes=nodes) for nodes in other_groups),
        ]
        arrow_table = pa.concat_tables(
            pa.Table.from_struct_array(part.to_arrow()) for part in parts
        )
        self.save_all(
            self.spark.createDataFrame(arrow_table).withColumn(
                "model_version", lit(version)
            )
        )

    def save_all(self, models_df: DataFrame) -> None:
        """Overwrite the partitions for the versions in `models_df`, leaving other versions unchanged."""
        models_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.location, "overwrite", "model_version"
        )

    def preparation_folder(self, version: int | None = None) -> str:
        """Return the folder for a version's preprocessing artifacts, or the shared one. Table scans ignore both."""
        return (
            f"{self.location}/_preparations/{'shared' if version is None else version}"
        )


def _load_models(table: DataFrame, versions: list[int]) -> list[Model]:
    arrow_table = (
        table.filter(col("model_version").isin(versions))
        .toArrow()
        .sort_by("model_version")
    )
    models = []
    for version, version_rows in groupby(
        arrow_table.to_struct_array(), lambda row: row["model_version"].as_py()
    ):
        parts = list(map(Model.from_arrow, version_rows))
        terms = pa.concat_tables(part.terms for part in parts)
        nodes = pa.concat_tables(part.nodes for part in parts)
        models.append(
            Model(
                parts[0].name,
                sum(part.intercept for part in parts),
                terms,
                nodes,
                version,
            )
        )
    return models
