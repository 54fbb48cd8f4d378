"""Exact classification metrics per group, computed from the `score` and `is_fraud` columns.

PR-AUC is the step-wise average precision, with tied scores forming one threshold. It is not the
trapezoidal area that MLlib's evaluator reports. Both exact operators return `row_count`, `fraud_count`,
`pr_auc` (0 with no positives), `roc_auc` (null with one class), `log_loss`, `tn`, `fp`, `fn`, `tp`,
`f1` (0 if undefined) and `error_rate`.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, rank

from modelwarden.functions.signals import ABOVE_HALF, METRIC_CLIP, clipped_score_sql
from modelwarden.functions.values import double_sql
from modelwarden.operators.ordering import with_running_totals

# With this many score buckets, the error is at most 0.003 for PR-AUC and 0.0003 for ROC-AUC.
SCORE_BANDS = 4_000


def compute_group_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    threshold: float = ABOVE_HALF,
    longest: int | None = None,
    copies: str = "1",
) -> DataFrame:
    """Compute metrics for groups of any size.

    Tied scores are aggregated before the shuffle, and the result is range-partitioned.
    `longest` is a known upper bound on group size; `copies` names a frequency weight column.
    """
    score_counts_df = scored_df.groupBy(*keys, "score").agg(
        expr(f"sum({copies}) as rows"), expr(f"sum({copies} * is_fraud) as frauds")
    )
    measures = {"rows": col("rows"), "frauds": col("frauds")}
    ranked_df = with_running_totals(
        score_counts_df, keys, [desc("score")], measures, longest
    )
    return _aggregate_metrics(
        ranked_df.selectExpr("*", "rows_so_far - rows as rows_above"), keys, threshold
    )


def compute_window_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    threshold: float = ABOVE_HALF,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute metrics in a single shuffle for groups whose size is fixed by a setting, such as batches.

    `extra_aggs` lists additional aggregates to compute over the same rows.
    """
    score_window = Window.partitionBy(*keys).orderBy(desc("score"))
    ranked_df = scored_df.select(
        "*",
        lit(1).alias("rows"),
        col("is_fraud").alias("frauds"),
        (rank().over(score_window) - 1).alias("rows_above"),
        count("*").over(score_window).alias("rows_so_far"),
        F.sum("is_fraud").over(score_window).alias("frauds_so_far"),
    )
    return _aggregate_metrics(ranked_df, keys, threshold, extra_aggs)


def estimate_ranking_metrics(scored_df: DataFrame, key: str) -> DataFrame:
    """Estimate PR-AUC and ROC-AUC for a single very large group in two scans, without sorting it.

    Scores are bucketed by the quantiles of the fraud scores and treated as tied within a bucket. A score
    on a boundary gets its own bucket, so the error depends only on the fraction of frauds per bucket,
    regardless of the score distribution.
    """
    probabilities = [i / SCORE_BANDS for i in range(SCORE_BANDS + 1)]
    boundaries = scored_df.filter("is_fraud = 1").approxQuantile(
        "score", probabilities, 0.25 / SCORE_BANDS
    )
    splits = sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *boundaries,
            *(math.nextafter(boundary, 2.0) for boundary in boundaries),
        }
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol="score", outputCol="band"
    ).transform(scored_df)
    metrics_df = compute_group_metrics(
        bucketed_df.withColumn("score", col("band")), [key], longest=len(splits)
    )
    return metrics_df.select(key, "row_count", "fraud_count", "pr_auc", "roc_auc")


def with_confusion_metrics(counts_df: DataFrame) -> DataFrame:
    """Derive `tn`, `fn`, `f1` and `error_rate` from `row_count`, `fraud_count`, `tp` and `fp`."""
    return counts_df.selectExpr(
        "*",
        "row_count - fraud_count - fp as tn",
        "fraud_count - tp as fn",
        "coalesce(try_divide(2 * tp, tp + fp + fraud_count), 0d) as f1",
        "(fp + fraud_count - tp) / row_count as error_rate",
    )


def _aggregate_metrics(
    ranked_df: DataFrame,
    keys: Sequence[str],
    threshold: float,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    is_flagged = f"score >= {double_sql(threshold)}"
    clipped_score = clipped_score_sql(METRIC_CLIP)
    agg_exprs = [
        "sum(rows) as row_count",
        "sum(frauds) as fraud_count",
        f"sum(if({is_flagged}, frauds, 0)) as tp",
        f"sum(if({is_flagged}, rows - frauds, 0)) as fp",
        "sum(frauds * (frauds_so_far / rows_so_far)) as precision_sum",
        "sum(frauds * ((rows_above + rows_so_far) / 2)) as rank_sum",
        f"sum(-frauds * ln({clipped_score}) - (rows - frauds) * ln(1 - {clipped_score})) as loss_sum",
    ]
    totals_df = ranked_df.groupBy(*keys).agg(*map(expr, agg_exprs), *extra_aggs)
    # A fraud's mid-rank counts the rows ranked above it. Subtracting fraud-fraud pairs leaves the discordant pairs.
    discordant_pairs = "rank_sum - fraud_count / 2 * fraud_count"
    metrics_df = with_confusion_metrics(totals_df).selectExpr(
        "*",
        "coalesce(try_divide(precision_sum, fraud_count), 0d) as pr_auc",
        f"1 - try_divide({discordant_pairs}, double(fraud_count) * (row_count - fraud_count)) as roc_auc",
        "loss_sum / row_count as log_loss",
    )
    return metrics_df.drop("precision_sum", "rank_sum", "loss_sum")
