"""Detect feature drift between consecutive batches and apply the streak rule to trigger retraining."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    when,
)

from modelwarden.functions.decisions import has_shifted, relative_drop
from modelwarden.functions.values import explode_literals, name_at
from modelwarden.operators.batches import BATCH_KEYS, assign_full_batches
from modelwarden.operators.ordering import Numbered
from modelwarden.operators.quantiles import unpivot_numeric_columns
from modelwarden.operators.state_scan import scan_states
from modelwarden.settings import Settings


def feature_shifts(
    rows: DataFrame, features: Sequence[str], settings: Settings
) -> DataFrame:
    """Compute each feature's mean and standard deviation per full batch, and flag drift from the previous batch."""
    values_df = unpivot_numeric_columns(
        assign_full_batches(rows, settings.batch_size), features, BATCH_KEYS
    )
    # Merging partial moments adds rounding error, so force the standard deviation of a constant feature to zero.
    moments_df = values_df.groupBy(*BATCH_KEYS, "feature_no").agg(
        count("value").alias("count"),
        avg("value").alias("mean"),
        expr("if(min(value) = max(value), 0, 1) * stddev_samp(value) as std"),
    )

    def get_stat(lag: int, statistic: str) -> Column:
        return F.max(when(col("age") == lag, col(statistic)))

    # Emit each batch's moments under its own batch ID and the next, so no task needs a stream's whole series.
    paired_df = (
        moments_df.select("*", explode_literals([0, 1]).alias("age"))
        .groupBy(
            "stream_id", (col("batch_id") + col("age")).alias("batch_id"), "feature_no"
        )
        .agg(
            get_stat(0, "count").alias("value_count"),
            get_stat(0, "mean").alias("mean_value"),
            get_stat(0, "std").alias("std_value"),
            has_shifted(
                get_stat(0, "mean"), get_stat(1, "mean"), settings.mean_shift
            ).alias("mean_drift"),
            has_shifted(
                get_stat(0, "std"), get_stat(1, "std"), settings.std_shift
            ).alias("std_drift"),
        )
    )
    derived_cols = {
        "feature": name_at(features, "feature_no"),
        "drifted": col("mean_drift") | col("std_drift"),
    }
    return (
        paired_df.filter(col("value_count").isNotNull())
        .withColumns(derived_cols)
        .drop("feature_no")
    )


def with_shifted_features(
    batches_df: DataFrame,
    traffic: Numbered,
    features: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Add `drift_features`, the names of the features that drifted in each batch, and their `drift_count`."""
    drifted_df = (
        feature_shifts(traffic.rows, features, settings)
        .filter("drifted")
        .groupBy(*BATCH_KEYS)
        .agg(collect_list("feature").alias("drift_features"))
    )
    drift_features = coalesce("drift_features", array())
    joined_df = batches_df.join(drifted_df, BATCH_KEYS, "left")
    return joined_df.withColumns(
        {"drift_features": drift_features, "drift_count": size(drift_features)}
    )


def apply_streak_rule(
    batches_df: DataFrame,
    max_batches: int,
    settings: Settings,
    keys: Sequence[str] = ("stream_id",),
    drop_threshold: Column | None = None,
    min_features: Column | None = None,
) -> DataFrame:
    """Add `streak`, the count of consecutive degraded batches, and `retrain_trigger`, which resets it.

    A streak that reaches `settings.streak_length` triggers retraining as soon as at least `min_features`
    features drift. The first batch has no predecessor and never counts as degraded. To evaluate several
    settings at once, pass them as columns and add them to `keys`.
    """
    drop_threshold = (
        lit(settings.drop_threshold) if drop_threshold is None else drop_threshold
    )
    min_features = (
        lit(settings.min_drifting_features) if min_features is None else min_features
    )
    is_degraded = (col("batch_id") > 0) & (
        relative_drop(col("pr_auc"), col("baseline_pr_auc")) > drop_threshold
    )
    drift_confirmed = col("drift_count") >= min_features

    def update_streak(streak: Column) -> Column:
        return when(is_degraded, streak + 1).otherwise(0)

    def should_retrain(streak: Column) -> Column:
        return (update_streak(streak) >= settings.streak_length) & drift_confirmed

    states = map(lit, range(settings.streak_length))
    transitions = array(
        *(
            when(should_retrain(streak), 0).otherwise(update_streak(streak))
            for streak in states
        )
    )
    scanned_df = scan_states(
        batches_df.withColumn("moves", transitions), keys, "batch_id", max_batches
    )
    previous_streak = col("state_before")
    output_cols = {
        "streak": update_streak(previous_streak),
        "retrain_trigger": should_retrain(previous_streak),
    }
    return scanned_df.withColumns(output_cols).drop("state_before", "state_after")


def run_rolling_monitor(
    batches_df: DataFrame,
    traffic: Numbered,
    features: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Check `features` for drift and apply the streak rule to the evaluated batches of `traffic`."""
    drift_df = with_shifted_features(batches_df, traffic, features, settings)
    return apply_streak_rule(drift_df, traffic.longest // settings.batch_size, settings)
