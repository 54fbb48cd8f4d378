"""Detect feature drift between consecutive batches and apply the streak rule to every stream."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, zeroifnull

from modelwarden.operators.batches import BATCH_KEYS, rated_batches
from modelwarden.operators.enrichment import group_columns_by_table
from modelwarden.operators.ordering import number_rows_by_key
from modelwarden.operators.preparation import Preparation, numeric_features
from modelwarden.operators.shift import (
    feature_shifts,
    run_rolling_monitor,
    apply_streak_rule,
    with_shifted_features,
)
from modelwarden.operators.sweeps import (
    RULE_GRID,
    expand_by_param_grid,
    count_events_by_params,
)
from modelwarden.plans.inputs import read_labelled_transactions, read_numbered_scores
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.schemas import (
    EVENT_TIME_COLUMN,
    MONITORED_FEATURES,
    TIME_ORDER,
)
from modelwarden.sources.tables import Inputs
from modelwarden.sources.workspace import create_small_df


def batch_feature_shift(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each monitored feature's batch mean and standard deviation, and flag drift from the previous batch."""
    shifts_df = feature_shifts(
        read_numbered_scores(spark, data, MONITORED_FEATURES).rows,
        MONITORED_FEATURES,
        settings,
    )
    return shifts_df.select(
        *BATCH_KEYS,
        "feature",
        "value_count",
        "mean_value",
        "std_value",
        "mean_drift",
        "std_drift"
    )


def feature_drift_frequency(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each stream's monitored features by the number of batches in which they drifted."""
    drifted_df = batch_feature_shift(spark, data, settings).filter(
        "mean_drift or std_drift"
    )
    drift_counts_df = drifted_df.groupBy("stream_id", "feature").agg(
        count("*").alias("drift_count")
    )
    rank_window = Window.partitionBy("stream_id").orderBy(
        desc("drift_count"), "feature"
    )
    return drift_counts_df.withColumn("drift_rank", row_number().over(rank_window))


def all_feature_drift_scan(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count batch-to-batch shifts for every retained numeric feature, to detect drift in unmonitored features."""
    transactions_df = read_labelled_transactions(spark, data)
    candidate_features = [
        name for name in numeric_features(transactions_df) if name != EVENT_TIME_COLUMN
    ]
    preprocessor = Preparation.learn(
        transactions_df, candidate_features, settings.max_missing
    )

    def compute_shifts(features: list[str]) -> DataFrame:
        imputed_df = preprocessor.apply(transactions_df, features).select(
            "stream_id", *TIME_ORDER, *features
        )
        return feature_shifts(
            number_rows_by_key(imputed_df, "stream_id", TIME_ORDER).rows,
            features,
            settings,
        )

    stream_counts_df = (
        reduce(
            DataFrame.union,
            map(compute_shifts, group_columns_by_table(preprocessor.features)),
        )
        .groupBy("feature", "stream_id")
        .agg(
            count_if(col("batch_id") > 0).alias("compared"),
            count_if("drifted").alias("drifts"),
        )
    )
    all_features_df = create_small_df(
        spark, [{"feature": name} for name in preprocessor.features], "feature string"
    )
    return (
        stream_counts_df.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            zeroifnull(F.sum("compared")).alias("compared_batches"),
            zeroifnull(F.sum("drifts")).alias("drift_count"),
            count_if(col("drifts") > 0).alias("drifting_streams"),
        )
    )


def rolling_rule_triggers(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each batch's degradation streak and whether, combined with feature drift, it triggers retraining."""
    numbered_scores = read_numbered_scores(spark, data, MONITORED_FEATURES)
    streaks_df = run_rolling_monitor(
        rated_batches(numbered_scores, settings),
        numbered_scores,
        MONITORED_FEATURES,
        settings,
    )
    return streaks_df.select(
        *BATCH_KEYS,
        "pr_auc",
        "baseline_pr_auc",
        "drift_count",
        "streak",
        "retrain_trigger"
    )


def rolling_rule_sweep(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count streak rule triggers for drop thresholds from 5% to 50% and a minimum of 1 to 10 drifted features."""
    numbered_scores = read_numbered_scores(spark, data, MONITORED_FEATURES)
    batches_df = with_shifted_features(
        rated_batches(numbered_scores, settings),
        numbered_scores,
        MONITORED_FEATURES,
        settings,
    )
    streaks_df = apply_streak_rule(
        expand_by_param_grid(
            batches_df.select(*BATCH_KEYS, "pr_auc", "baseline_pr_auc", "drift_count"),
            RULE_GRID,
        ),
        numbered_scores.longest // settings.batch_size,
        settings,
        keys=["stream_id", *RULE_GRID],
        drop_threshold=col("drop_percent") / 100,
        min_features=col("min_features"),
    )
    return count_events_by_params(
        streaks_df.filter("retrain_trigger"),
        RULE_GRID,
        {"trigger_count": count("*")},
        "triggered_streams",
    )
