"""Compute exact quantiles without collecting a group's values into a single buffer."""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from modelwarden.functions.values import double_array_sql, to_numeric_array
from modelwarden.operators.enrichment import group_columns_by_table
from modelwarden.operators.ordering import with_running_totals
from modelwarden.sources.workspace import create_small_df, stage

# Sample fraction and number of quantile grid steps used to estimate bounds on each median.
SAMPLED_SHARE, STEPS = 1 / 16, 400

_MEDIANS_SCHEMA = (
    "feature string, present_count bigint, missing_count bigint, median_value double"
)


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group from a frequency table of `value` and `rows`.

    Null values count towards `missing_count`, all others towards `present_count`. Any
    `extra_aggs` over `counts_df` are computed in the same pass.
    """
    non_null_count = when(col("value").isNotNull(), col("rows")).otherwise(0)
    counts_df = stage(counts_df)
    ranked_df = with_running_totals(
        counts_df,
        keys,
        ["value"],
        {"present": non_null_count},
        longest=counts_df.count(),
    )

    def get_value_at(rank: Column) -> Column:
        contains_rank = rank.between(
            col("present_so_far") - non_null_count, col("present_so_far") - 1
        )
        return F.max(when(contains_rank, col("value")))

    def interpolate_quantile(probability: float) -> Column:
        rank = (col("present_total") - 1) * probability
        lower = get_value_at(floor(rank))
        upper = get_value_at(ceil(rank))
        fraction = F.max(rank - floor(rank))
        return when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return ranked_df.groupBy(*keys).agg(
        F.sum(non_null_count).alias("present_count"),
        F.sum(col("rows") - non_null_count).alias("missing_count"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
        *extra_aggs,
    )


def unpivot_numeric_columns(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format, with `feature_no` (the column's index in `columns`) and `value`."""
    return rows.select(
        *id_cols, posexplode(to_numeric_array(columns)).alias("feature_no", "value")
    )


def unpivot_by_table(
    columns: Sequence[str], unpivot: Callable[[Sequence[str]], DataFrame]
) -> DataFrame:
    """Return the same `feature_no` and `value` as `unpivot(columns)`, using a separate scan per source table."""

    def unpivot_table(table_cols: Sequence[str]) -> DataFrame:
        indices = lit([columns.index(name) for name in table_cols]).cast("array<int>")
        return unpivot(table_cols).select(
            indices[col("feature_no")].alias("feature_no"), "value"
        )

    return reduce(DataFrame.union, map(unpivot_table, group_columns_by_table(columns)))


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count `rows` per `feature_no` and `value`, with partial aggregation before the shuffle."""
    return _counted(unpivot_numeric_columns(rows, columns))


def column_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact median, returning `feature`, `present_count`, `missing_count` and `median_value`.

    Bounds on each median are estimated from a sample. Values outside them are mapped to -inf or inf, which preserves
    ranks and leaves only in-bounds values to sort. A non-finite median means the bounds missed it, in which case
    the function falls back to a full sort.
    """
    values = unpivot_by_table(
        columns, lambda table_cols: unpivot_numeric_columns(rows, table_cols)
    )
    lower, upper = (
        f"{double_array_sql(bounds)}[feature_no]" for bounds in _brackets(rows, columns)
    )
    clamped_sql = f"case when value < {lower} then double('-inf') when value > {upper} then double('inf') else value end"
    for candidate_df in (values.withColumn("value", expr(clamped_sql)), values):
        medians_df = exact_quantiles(
            _counted(candidate_df), ["feature_no"], {"median_value": 0.5}
        )
        stats_by_index = {
            row["feature_no"]: row.asDict() for row in medians_df.collect()
        }
        if all(
            math.isfinite(row["median_value"] or 0) for row in stats_by_index.values()
        ):
            break
    empty_stats = {"present_count": 0, "missing_count": 0}
    records = [
        stats_by_index.get(i, empty_stats) | {"feature": name}
        for i, name in enumerate(columns)
    ]
    return create_small_df(rows.sparkSession, records, _MEDIANS_SCHEMA)


def _counted(values: DataFrame) -> DataFrame:
    return values.groupBy("feature_no", "value").agg(F.count("*").alias("rows"))


def _brackets(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[list[float], list[float]]:
    """Return the sample quantiles six standard errors below and above each median.

    Columns with too few sampled values get the full float range as bounds.
    """
    sample_df = unpivot_by_table(
        columns,
        lambda table_cols: unpivot_numeric_columns(
            rows.select(*table_cols).sample(SAMPLED_SHARE, seed=0), table_cols
        ),
    )
    quantile_grid = percentile_approx(
        "value", expr(double_array_sql(i / STEPS for i in range(STEPS + 1))), 4 * STEPS
    )
    lower_bounds = [-sys.float_info.max] * len(columns)
    upper_bounds = [sys.float_info.max] * len(columns)
    for i, count, quantiles in (
        sample_df.dropna()
        .groupBy("feature_no")
        .agg(F.count("*"), quantile_grid)
        .collect()
    ):
        margin = math.ceil(STEPS * 3 / math.sqrt(count)) + 1
        if margin < STEPS // 2:
            lower_bounds[i], upper_bounds[i] = (
                quantiles[STEPS // 2 - margin],
                quantiles[STEPS // 2 + margin],
            )
    return lower_bounds, upper_bounds
