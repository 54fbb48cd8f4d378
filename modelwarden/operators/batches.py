"""Split time-ordered scored traffic into fixed-size batches per stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from modelwarden.functions.decisions import clamped_relative_drop
from modelwarden.functions.signals import has_valid_label_and_score
from modelwarden.operators.metrics import compute_group_metrics, compute_window_metrics
from modelwarden.operators.ordering import Numbered, number_rows_by_key
from modelwarden.settings import Settings
from modelwarden.sources.schemas import TIME_ORDER

BATCH_KEYS = ["stream_id", "batch_id"]
# A stream's baseline is replicated once per this many rows, so the join doesn't send all its batches to one task.
SECTION_ROWS = 50_000_000


def number_stream_rows(
    scores: DataFrame, extra_columns: Sequence[str] = ()
) -> Numbered:
    """Number the valid rows of each stream in time order, keeping the score, label and `extra_columns`."""
    valid_df = scores.filter(has_valid_label_and_score()).select(
        "stream_id", *TIME_ORDER, "score", "is_fraud", *extra_columns
    )
    return number_rows_by_key(valid_df, "stream_id", TIME_ORDER)


def in_full_batch(batch_size: int | str) -> Column:
    return expr(f"row_no < group_rows - group_rows % {batch_size}")


def assign_full_batches(numbered_df: DataFrame, batch_size: int | str) -> DataFrame:
    """Add `batch_id` to numbered rows and drop each stream's trailing partial batch.

    `batch_size` is a row count or a column name.
    """
    return numbered_df.filter(in_full_batch(batch_size)).selectExpr(
        "*", f"row_no div {batch_size} as batch_id"
    )


def with_batch_position(batches: DataFrame, batch_size: int | str) -> DataFrame:
    """Add the 1-based `batch_idx` and the stream's `rows_seen` at the end of the batch."""
    return batches.selectExpr(
        "*", "batch_id + 1 as batch_idx", f"(batch_id + 1) * {batch_size} as rows_seen"
    )


def compute_batch_metrics(
    numbered_df: DataFrame, settings: Settings, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute the metrics and position of each full batch of numbered rows."""
    batched = assign_full_batches(numbered_df, settings.batch_size)
    metrics = compute_window_metrics(
        batched, BATCH_KEYS, settings.classification_threshold, extra_aggs
    )
    return with_batch_position(
        metrics.withColumnRenamed("log_loss", "avg_log_loss"), settings.batch_size
    )


def compute_stream_baselines(traffic: Numbered) -> DataFrame:
    """Compute each stream's row count (`stream_rows`) and its PR-AUC over all rows (`baseline_pr_auc`)."""
    metrics = compute_group_metrics(
        traffic.rows, ["stream_id"], longest=traffic.longest
    )
    return metrics.selectExpr(
        "stream_id", "row_count as stream_rows", "pr_auc as baseline_pr_auc"
    )


def with_pr_auc_drop(batches: DataFrame) -> DataFrame:
    return batches.withColumn(
        "relative_pr_auc_drop",
        clamped_relative_drop(col("pr_auc"), col("baseline_pr_auc")),
    )


def with_stream_baseline(batches: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join the output of `compute_stream_baselines` to batches that already have their position columns."""
    salted_baselines = baselines.selectExpr(
        "*", f"explode(sequence(0, stream_rows div {SECTION_ROWS})) as _section"
    )
    salted_batches = batches.selectExpr(
        "*", f"rows_seen div {SECTION_ROWS} as _section"
    )
    return salted_batches.join(salted_baselines, ["stream_id", "_section"]).drop(
        "_section"
    )


def rated_batches(
    traffic: Numbered, settings: Settings, baselines: DataFrame | None = None
) -> DataFrame:
    """Return batch metrics with the relative PR-AUC drop from each stream's baseline."""
    baselines = compute_stream_baselines(traffic) if baselines is None else baselines
    return with_pr_auc_drop(
        with_stream_baseline(compute_batch_metrics(traffic.rows, settings), baselines)
    )
