"""Time-based train/holdout splits, and stratified sampling and fold assignment for the training rows."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, when, xxhash64

from modelwarden.operators.ordering import SortedTable, number_rows_by_key, sort_rows
from modelwarden.session import run_concurrently
from modelwarden.settings import Settings
from modelwarden.sources.schemas import EVENT_TIME_COLUMN, TIME_ORDER
from modelwarden.sources.workspace import stage

# Oversampling margin for sample candidates, in standard deviations above each class's quota.
SHORTLIST_MARGIN = 6
# Accuracy of the initial split time estimate: the relative rank error is at most 1 / accuracy.
SPLIT_QUANTILE_ACCURACY = 1_000


@dataclass(frozen=True)
class Split:
    """A time-ordered train/holdout split. Each side has its own zero-based `row_no`."""

    timeline: SortedTable
    train_rows: int
    holdout_rows: int

    @property
    def training(self) -> DataFrame:
        return self.timeline.between(0, self.train_rows)

    @property
    def holdout(self) -> DataFrame:
        return self.holdout_between(0, self.holdout_rows)

    def holdout_between(self, start: int, stop: int) -> DataFrame:
        return self.timeline.between(
            self.train_rows + start, self.train_rows + min(stop, self.holdout_rows)
        )


def split_by_time(rows: DataFrame, settings: Settings) -> Split:
    timeline = sort_rows(rows, TIME_ORDER)
    train_rows = math.floor(timeline.total * settings.train_ratio)
    return Split(timeline, train_rows, timeline.total - train_rows)


class UnorderedSplit(NamedTuple):
    """The full dataset and its training and holdout sets, without row numbers."""

    rows: DataFrame
    training: DataFrame
    holdout: DataFrame
    train_rows: int
    holdout_rows: int


def split_by_time_unordered(rows: DataFrame, settings: Settings) -> UnorderedSplit:
    """Split like `split_by_time`, without ordering either side. Only rows near the split point are sorted."""
    return split_parquet_by_time(stage(rows), settings)


def split_parquet_by_time(rows: DataFrame, settings: Settings) -> UnorderedSplit:
    """Split like `split_by_time_unordered`, for rows that are read directly from Parquet and need no staging.

    The quantile sketch has a guaranteed error bound, so the two estimated times always bracket the split point.
    """
    ratio = settings.train_ratio
    event_time = col(EVENT_TIME_COLUMN)
    quantiles = [
        max(ratio - 2 / SPLIT_QUANTILE_ACCURACY, 0.0),
        min(ratio + 2 / SPLIT_QUANTILE_ACCURACY, 1.0),
    ]
    total, bounds = rows.agg(
        F.count("*"), percentile_approx(event_time, quantiles, SPLIT_QUANTILE_ACCURACY)
    ).first()
    lower, upper = bounds or (0, 0)
    offset, boundary_rows = run_concurrently(
        rows.sparkSession,
        rows.filter(event_time < lower).count,
        lambda: sort_rows(rows.filter(event_time.between(lower, upper)), TIME_ORDER),
    )
    train_rows = math.floor(total * ratio)
    training = rows.filter(event_time < lower).union(
        boundary_rows.between(0, train_rows - offset).drop("row_no")
    )
    holdout = rows.filter(event_time > upper).union(
        boundary_rows.between(train_rows - offset, boundary_rows.total).drop("row_no")
    )
    return UnorderedSplit(rows, training, holdout, train_rows, total - train_rows)


def profile_splits(timeline: SortedTable, cutoffs: Mapping[int, int]) -> DataFrame:
    """Compute size, fraud rate and time range per split side. `cutoffs` maps `train_percent` to training row count."""
    segment_expr = " + ".join(f"int(row_no >= {cutoff})" for cutoff in cutoffs.values())
    segments = timeline.rows.groupBy(expr(segment_expr)).agg(
        F.min("row_no").alias("first_row"),
        F.count("*").alias("row_count"),
        F.sum("is_fraud").alias("fraud_count"),
        F.min("transaction_dt").alias("min_dt"),
        F.max("transaction_dt").alias("max_dt"),
    )
    stack_args = ", ".join(
        f"{percent}, if(first_row < {cutoff}, 'train', 'holdout')"
        for percent, cutoff in cutoffs.items()
    )
    return (
        segments.selectExpr(
            "*", f"stack({len(cutoffs)}, {stack_args}) as (train_percent, side)"
        )
        .groupBy("train_percent", "side")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("fraud_count").alias("fraud_count"),
            expr("sum(fraud_count) / sum(row_count) as fraud_rate"),
            F.min("min_dt").alias("min_dt"),
            F.max("max_dt").alias("max_dt"),
        )
    )


def _lot(seed: int) -> Column:
    """Hash the seed and `row_no` to a pseudorandom value in [0, 1], independent of partitioning and retries."""
    return xxhash64(lit(seed), "row_no") / 2.0**64 + 0.5


def allocate_class_quotas(class_counts: Mapping[int, int], size: int) -> dict[int, int]:
    """Allocate `size` samples across classes by the largest remainder method. Ties go to the lower label."""
    total = sum(class_counts.values())
    quotas = {label: size * count // total for label, count in class_counts.items()}
    by_remainder = sorted(
        class_counts, key=lambda label: (-(size * class_counts[label] % total), label)
    )
    for label in by_remainder[: size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def sample_stratified(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` numbered rows, preserving class proportions. Return all rows if there are fewer.

    Selects the rows with the lowest pseudorandom values. Only a candidate subset is ranked, and it is
    enlarged in the unlikely case that a class falls short of its quota.
    """
    class_counts = dict(rows.groupBy("is_fraud").count().collect())
    if sum(class_counts.values()) <= size:
        return rows
    quotas = allocate_class_quotas(class_counts, size)

    def lookup_by_class(values: Mapping[int, float]) -> Column:
        return when(col("is_fraud") == 1, values.get(1, 0)).otherwise(values.get(0, 0))

    target_counts = {
        label: quota + SHORTLIST_MARGIN * (math.sqrt(quota) + 3)
        for label, quota in quotas.items()
    }
    while True:
        threshold = lookup_by_class(
            {label: target_counts[label] / class_counts[label] for label in quotas}
        )
        candidates = stage(
            rows.withColumn("_lot", _lot(seed)).filter(col("_lot") <= threshold)
        )
        candidate_counts = dict(candidates.groupBy("is_fraud").count().collect())
        if all(
            candidate_counts.get(label, 0) >= quota for label, quota in quotas.items()
        ):
            break
        target_counts = {label: 2 * count for label, count in target_counts.items()}
    ranked = number_rows_by_key(
        candidates.withColumnRenamed("row_no", "_row"), "is_fraud", ["_lot", "_row"]
    ).rows
    return (
        ranked.filter(col("row_no") < lookup_by_class(quotas))
        .withColumn("row_no", col("_row"))
        .select(*rows.columns)
    )


def assign_stratified_folds(rows: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add `fold_no` to numbered rows by ordering each class randomly and assigning folds round-robin."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {folds}")
    with_sort_key = rows.withColumn("_lot", _lot(seed)).withColumnRenamed(
        "row_no", "_row"
    )
    with_folds = sort_rows(with_sort_key, ["is_fraud", "_lot", "_row"]).rows.selectExpr(
        "*", f"int(row_no % {folds}) as fold_no"
    )
    return with_folds.withColumn("row_no", col("_row")).select(*rows.columns, "fold_no")
