"""Sweep a fixed parameter grid in one pass and count the events for each parameter combination."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from modelwarden.functions.values import explode_literals

# Maps each parameter name to its candidate values.
ParamGrid = Mapping[str, Sequence[int]]

RULE_GRID = {"drop_percent": range(5, 51, 5), "min_features": range(1, 11)}


def expand_by_param_grid(df: DataFrame, grid: ParamGrid) -> DataFrame:
    for name, values in grid.items():
        df = df.withColumn(name, explode_literals(values))
    return df


def build_param_grid_df(spark: SparkSession, grid: ParamGrid) -> DataFrame:
    """Build one row per parameter combination. Union it with the events to retain combinations that have none."""
    return expand_by_param_grid(spark.sql("select 1"), grid).select(*grid)


def count_events_by_params(
    events: DataFrame,
    grid: ParamGrid,
    count_exprs: Mapping[str, Column],
    stream_count_col: str,
) -> DataFrame:
    """Aggregate `count_exprs` and count the streams with events per parameter combination, including zero counts."""
    per_stream = events.groupBy(*grid, "stream_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return (
        per_stream.unionByName(
            build_param_grid_df(events.sparkSession, grid), allowMissingColumns=True
        )
        .groupBy(*grid)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_exprs),
            count("stream_id").alias(stream_count_col)
        )
    )
