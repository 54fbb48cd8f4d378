"""Evaluate the production model from its logged scores: per row, batch, stream and segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    stddev_pop,
    when,
    zeroifnull,
)

from modelwarden.functions.decisions import has_both_classes, relative_drop
from modelwarden.functions.signals import error_signal, loss_signal, predicted_label
from modelwarden.functions.values import fill_null_category, double_sql
from modelwarden.operators import batches
from modelwarden.operators.batches import BATCH_KEYS
from modelwarden.operators.enrichment import collapse_copies
from modelwarden.operators.metrics import (
    compute_group_metrics,
    compute_window_metrics,
    with_confusion_metrics,
)
from modelwarden.operators.skew import get_max_group_size
from modelwarden.operators.sweeps import build_param_grid_df, expand_by_param_grid
from modelwarden.plans.inputs import (
    read_current_baselines,
    read_numbered_scores,
    read_valid_scores,
)
from modelwarden.session import run_concurrently
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.baselines import METRICS, confusion_matrix
from modelwarden.sources.schemas import MONITORED_FEATURES
from modelwarden.sources.tables import Inputs, read_table
from modelwarden.sources.workspace import resolve_output_folder, write_table

THRESHOLD_PERCENTS = range(10, 91, 5)
BATCH_SIZES = {"batch_size": range(250, 2_001, 250)}


def row_error_signals(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the per-row error and loss signals used as input to the drift detectors."""
    return read_valid_scores(spark, data).select(
        "transaction_id",
        "stream_id",
        predicted_label(settings.classification_threshold).alias("predicted"),
        error_signal(settings.classification_threshold).alias("error_signal"),
        loss_signal().alias("loss_signal"),
    )


def assign_stream_batches(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign row numbers and batch IDs per stream. Rows in a trailing partial batch get a null batch ID.

    Writes `numbered_scores` with score, label and the monitored features.
    """
    scores_df = read_numbered_scores(spark, data, MONITORED_FEATURES).rows
    batch_id = when(
        batches.in_full_batch(settings.batch_size),
        expr(f"row_no div {settings.batch_size}"),
    )
    output_folder = resolve_output_folder(spark, output_dir, "assign_stream_batches")
    written_df = write_table(
        scores_df.withColumn("batch_id", batch_id).drop("group_rows"),
        f"{output_folder}/numbered_scores",
    )
    return written_df.select("stream_id", "row_no", "transaction_id", "batch_id")


def batch_quality_metrics(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute PR-AUC, ROC-AUC, log-loss, F1 and error rate for every full batch. Writes `batch_metrics`."""
    metrics_df = batches.compute_batch_metrics(
        read_numbered_scores(spark, data).rows, settings
    ).select(
        *BATCH_KEYS,
        "rows_seen",
        "fraud_count",
        "pr_auc",
        "roc_auc",
        "avg_log_loss",
        "f1",
        "error_rate",
    )
    return write_table(
        metrics_df,
        f"{resolve_output_folder(spark, output_dir, 'batch_quality_metrics')}/batch_metrics",
    )


def stream_baseline_metrics(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compute each stream's overall metrics. Writes `baselines`, one JSON record per stream, and reads it back."""
    scores_df = read_valid_scores(spark, data)
    metrics_df = compute_group_metrics(
        scores_df, ["stream_id"], longest=get_max_group_size(scores_df, "stream_id")
    )
    baselines_df = metrics_df.select(
        "stream_id", "row_count", *METRICS, confusion_matrix()
    )
    output_path = f"{resolve_output_folder(spark, output_dir, 'stream_baseline_metrics')}/baselines"
    baselines_df.write.json(output_path, mode="overwrite", ignoreNullFields=False)
    return spark.read.json(output_path, baselines_df.schema, mode="FAILFAST")


def classification_threshold_sweep(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each stream's confusion counts, F1 and error rate at thresholds from 10% to 90%."""
    prediction_exprs = {
        percent: f"int(score >= {double_sql(percent / 100)})"
        for percent in THRESHOLD_PERCENTS
    }
    count_exprs = (
        f"struct({percent} as threshold_percent, sum({prediction} * is_fraud) as tp, sum({prediction} * (1 - is_fraud)) as fp)"
        for percent, prediction in prediction_exprs.items()
    )
    stream_counts_df = (
        read_valid_scores(spark, data)
        .groupBy("stream_id")
        .agg(
            count("*").alias("row_count"),
            F.sum("is_fraud").alias("fraud_count"),
            expr(f"array({', '.join(count_exprs)}) as outcomes"),
        )
    )
    metrics_df = with_confusion_metrics(
        stream_counts_df.selectExpr("*", "inline(outcomes)")
    )
    return metrics_df.select(
        "stream_id", "threshold_percent", "tn", "fp", "fn", "tp", "f1", "error_rate"
    )


def segment_quality_metrics(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the production model per product and device type to find its worst-performing segments."""
    segment_columns = {
        "card_transactions": "product_code",
        "device_identities": "device_type",
    }
    # Deduplicate every join input before the shuffle, so the joins are one-to-one and have no hot key.
    scores_df = collapse_copies(read_valid_scores(spark, data), ["score", "is_fraud"])
    for table, column in segment_columns.items():
        lookup_df = collapse_copies(read_table(spark, data, table), [column]).drop(
            "copies"
        )
        scores_df = scores_df.join(lookup_df, "transaction_id", "left").withColumn(
            column, fill_null_category(column)
        )
    metrics_df = compute_group_metrics(
        scores_df,
        list(segment_columns.values()),
        settings.classification_threshold,
        copies="copies",
    )
    return metrics_df.select(
        *segment_columns.values(),
        "row_count",
        "fraud_count",
        "pr_auc",
        "roc_auc",
        "error_rate",
    )


def performance_drift_vs_baseline(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each batch's PR-AUC with its stream's saved baseline under both drift rules.

    The streak rule flags a raw relative drop strictly above the threshold. The detector rule clamps the
    drop at 0 and flags it at or above the threshold. Neither rule flags a batch that has no baseline.
    """
    numbered_scores, baselines_df = run_concurrently(
        spark,
        lambda: read_numbered_scores(spark, data),
        lambda: read_current_baselines(spark, data),
    )
    comparison_df = batches.with_pr_auc_drop(
        batches.compute_batch_metrics(numbered_scores.rows, settings).join(
            baselines_df, "stream_id", "left"
        )
    )
    raw_drop = relative_drop(col("pr_auc"), col("baseline_pr_auc"))
    clamped_drop = col("relative_pr_auc_drop")
    return comparison_df.select(
        *BATCH_KEYS,
        "pr_auc",
        "baseline_pr_auc",
        raw_drop.alias("raw_drop"),
        (raw_drop > settings.drop_threshold).alias("rolling_drift"),
        clamped_drop.alias("clamped_drop"),
        (clamped_drop >= settings.drop_threshold).alias("detector_drift"),
    ).fillna(False)


def batch_size_sweep(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure PR-AUC variability and count degraded batches for batch sizes from 250 to 2000."""
    numbered_scores = read_numbered_scores(spark, data)
    baselines_df = batches.compute_stream_baselines(numbered_scores)
    batched_df = batches.assign_full_batches(
        expand_by_param_grid(numbered_scores.rows, BATCH_SIZES), "batch_size"
    )
    metrics_df = batches.with_batch_position(
        compute_window_metrics(batched_df, [*BATCH_KEYS, "batch_size"]), "batch_size"
    )
    comparison_df = batches.with_pr_auc_drop(
        batches.with_stream_baseline(metrics_df, baselines_df)
    )

    remainders_df = expand_by_param_grid(baselines_df, BATCH_SIZES).selectExpr(
        "batch_size", "stream_rows % batch_size as tail_rows"
    )
    combined_df = comparison_df.unionByName(remainders_df, True).unionByName(
        build_param_grid_df(spark, BATCH_SIZES), True
    )
    return combined_df.groupBy("batch_size").agg(
        count("batch_id").alias("batch_count"),
        zeroifnull(F.sum("tail_rows")).alias("dropped_rows"),
        count_if(~has_both_classes(col("fraud_count"), col("row_count"))).alias(
            "one_class_batches"
        ),
        avg("pr_auc").alias("mean_pr_auc"),
        stddev_pop("pr_auc").alias("std_pr_auc"),
        count_if(col("relative_pr_auc_drop") >= settings.drop_threshold).alias(
            "degraded_batches"
        ),
    )
