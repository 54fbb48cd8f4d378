"""Model selection and promotion from logged scores, and preparation of retraining data."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    posexplode,
    transform,
    when,
)

from modelwarden.functions.decisions import (
    best_challenger,
    clamped_relative_drop,
    has_both_classes,
    promotion_label,
    beats_champion,
)
from modelwarden.functions.signals import has_valid_label_and_score
from modelwarden.functions.values import name_at, to_numeric_array, texts
from modelwarden.operators import batches
from modelwarden.operators.batches import BATCH_KEYS
from modelwarden.operators.challengers import fit_challengers, window_rows, with_windows
from modelwarden.operators.metrics import compute_group_metrics, compute_window_metrics
from modelwarden.operators.ordering import Numbered
from modelwarden.operators.selection import champions, summarize_folds
from modelwarden.operators.skew import get_max_group_size
from modelwarden.operators.state_scan import scan_states
from modelwarden.plans.inputs import (
    read_numbered_scores,
    read_scores_with_shadow,
    read_numbered_scores_with_shadow,
)
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.schemas import CANDIDATE_MODELS, MONITORED_FEATURES
from modelwarden.sources.tables import Inputs, read_table
from modelwarden.sources.workspace import resolve_output_folder, stage, write_table

# The production model and its challengers, indexed by `model_no`.
_MODELS = ("champion", *CANDIDATE_MODELS)


def _unpivot_model_scores(scores_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the score columns to one row per input row and model, with `model_no` and `score`."""
    return scores_df.select(
        *id_columns,
        "is_fraud",
        posexplode(array("score", *CANDIDATE_MODELS)).alias("model_no", "score"),
    )


def _collect_pr_aucs(condition: str = "true") -> Column:
    """Aggregate the metric rows matching `condition` into a PR-AUC array indexed by `model_no`."""
    pr_auc_exprs = (
        f"max(if(model_no = {model_no} and {condition}, pr_auc, null))"
        for model_no in range(len(_MODELS))
    )
    return expr(f"array({', '.join(pr_auc_exprs)})")


def _select_best_challenger(pr_aucs: Column) -> Column:
    return best_challenger(
        {name: pr_aucs[_MODELS.index(name)] for name in CANDIDATE_MODELS}
    )


def _find_degraded_batches(numbered_scores: Numbered, settings: Settings) -> DataFrame:
    degraded_df = batches.rated_batches(numbered_scores, settings).filter(
        col("relative_pr_auc_drop") >= settings.drop_threshold
    )
    return degraded_df.select(*BATCH_KEYS, "rows_seen", "stream_rows")


def cross_validation_summary(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute cross-validation metrics per run and model from logged held-out scores, weighting folds equally."""
    scores_df = read_table(spark, data, "fold_scores").filter(
        has_valid_label_and_score()
    )
    fold_keys = ["run_id", "model_name", "fold_no"]
    return summarize_folds(
        compute_group_metrics(
            scores_df, fold_keys, longest=get_max_group_size(scores_df, *fold_keys)
        ),
        ["run_id"],
    )


def select_champion(spark: SparkSession, data: Inputs) -> DataFrame:
    """Select the best model of each logged run by PR-AUC, breaking ties by ROC-AUC, log-loss and name."""
    champions_df = champions(cross_validation_summary(spark, data), ["run_id"])
    return champions_df.select(
        "run_id",
        "model_name",
        "mean_pr_auc",
        "mean_roc_auc",
        "mean_logloss",
        "candidate_count",
    )


def challenger_comparison(spark: SparkSession, data: Inputs) -> DataFrame:
    """Evaluate the production model and its challengers per stream, on the rows scored by every model."""
    metrics_df = compute_group_metrics(
        _unpivot_model_scores(read_scores_with_shadow(spark, data), "stream_id"),
        ["stream_id", "model_no"],
    )
    model_name = name_at(_MODELS, "model_no").alias("model_name")
    return metrics_df.select(
        "stream_id", model_name, "row_count", "pr_auc", "roc_auc", "log_loss"
    )


def promotion_decisions(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decide whether to promote each stream's best challenger, based on the latest rows. Writes `decisions`."""
    scores_df = read_numbered_scores_with_shadow(spark, data).rows
    latest_df = _unpivot_model_scores(
        scores_df.filter(col("row_no") >= col("group_rows") - settings.eval_rows),
        "stream_id",
    )
    stream_metrics_df = (
        compute_window_metrics(latest_df, ["stream_id", "model_no"])
        .filter(has_both_classes(col("fraud_count"), col("row_count")))
        .groupBy("stream_id")
        .agg(F.max("row_count").alias("eval_rows"), _collect_pr_aucs().alias("pr_aucs"))
        .withColumns(
            {
                "champion_pr_auc": col("pr_aucs")[0],
                "best": _select_best_challenger(col("pr_aucs")),
            }
        )
    )
    challenger_wins = beats_champion(
        col("best.pr_auc"), col("champion_pr_auc"), settings.promotion_margin
    )
    decisions_df = stream_metrics_df.select(
        "stream_id",
        "eval_rows",
        "champion_pr_auc",
        col("best.name").alias("best_challenger"),
        col("best.pr_auc").alias("challenger_pr_auc"),
        promotion_label(when(challenger_wins, col("best.name"))).alias("promotion"),
    )
    return write_table(
        decisions_df,
        f"{resolve_output_folder(spark, output_dir, 'promotion_decisions')}/decisions",
    )


def retrain_windows(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute training and evaluation windows anchored at the start and at the end of each degraded batch.

    Retraining requires at least one batch of training rows, and both classes in both windows.
    """
    numbered_scores = read_numbered_scores(spark, data)
    anchored_df = _find_degraded_batches(numbered_scores, settings).selectExpr(
        "*", "explode(array('start', 'end')) as anchor"
    )
    windows_df = with_windows(
        anchored_df,
        expr(f"rows_seen - if(anchor = 'start', {settings.batch_size}, 0)"),
        settings,
    )

    # Window boundaries never fall inside a bucket, so fraud counts can be pre-aggregated per bucket.
    bucket_size = math.gcd(
        settings.batch_size, settings.retrain_rows, settings.eval_rows
    )
    buckets_df = numbered_scores.rows.groupBy(
        "stream_id", expr(f"row_no - row_no % {bucket_size} as row_no")
    ).agg(F.sum("is_fraud").alias("frauds"))
    window_counts_df = (
        window_rows(buckets_df, windows_df)
        .groupBy(*BATCH_KEYS, "anchor", "train_start", "train_end", "eval_end")
        .agg(
            *(
                expr(f"sum(if(side = '{side}', frauds, 0)) as {side}_frauds")
                for side in ("train", "eval")
            )
        )
    )
    train_rows = expr("train_end - train_start")
    eval_rows = expr("eval_end - train_end")
    both_classes_present = has_both_classes(
        col("train_frauds"), train_rows
    ) & has_both_classes(col("eval_frauds"), eval_rows)
    return window_counts_df.withColumn(
        "can_retrain", (train_rows >= settings.batch_size) & both_classes_present
    )


def retrain_training_sets(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the challenger training and evaluation sets for retraining after each degraded batch.

    Writes `training_sets` with the monitored features. Each set is stored contiguously in one file
    sorted by stream and batch, so a lookup skips nearly all row groups.
    """
    numbered_scores = read_numbered_scores(spark, data, MONITORED_FEATURES)
    windows_df = with_windows(
        _find_degraded_batches(numbered_scores, settings), col("rows_seen"), settings
    )
    columns = [*BATCH_KEYS, "row_no", "side", "transaction_id", "is_fraud"]
    training_sets_df = window_rows(
        numbered_scores.rows, windows_df.hint("shuffle_hash")
    ).select(*columns, *MONITORED_FEATURES)
    clustered_df = training_sets_df.repartition(*BATCH_KEYS).sortWithinPartitions(
        *BATCH_KEYS, "row_no"
    )
    output_folder = resolve_output_folder(spark, output_dir, "retrain_training_sets")
    return write_table(clustered_df, f"{output_folder}/training_sets").select(*columns)


def shadow_promotion_backtest(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the promotion policy on logged scores to show which model would have served each batch.

    Every model is evaluated on each batch and its lookahead window. This gives each batch's state
    transition for every possible active model, and a state scan then resolves which model is active.
    """
    numbered_scores = read_numbered_scores_with_shadow(spark, data)
    batch_size = settings.batch_size
    # Assign each row to its own batch and to every earlier batch whose lookahead window contains it.
    batch_ids_expr = f"explode(sequence(greatest(row_no - {settings.eval_rows}, 0) div {batch_size}, row_no div {batch_size})) as batch_id"
    scores_df = numbered_scores.rows.selectExpr("*", batch_ids_expr).filter(
        f"batch_id < group_rows div {batch_size}"
    )
    scores_df = _unpivot_model_scores(
        scores_df.selectExpr("*", f"batch_id < row_no div {batch_size} as ahead"),
        *BATCH_KEYS,
        "ahead",
    )
    metrics_df = (
        compute_window_metrics(scores_df, [*BATCH_KEYS, "ahead", "model_no"])
        .groupBy(*BATCH_KEYS)
        .agg(
            _collect_pr_aucs("not ahead").alias("own"),
            _collect_pr_aucs("ahead and roc_auc is not null").alias("next"),
        )
    )
    comparison_df = batches.with_stream_baseline(
        batches.with_batch_position(metrics_df, batch_size),
        batches.compute_stream_baselines(numbered_scores),
    )
    comparison_df = comparison_df.select(
        *BATCH_KEYS,
        "own",
        "next",
        "baseline_pr_auc",
        _select_best_challenger(col("next")).alias("best"),
    )

    def is_degraded(active_model_no: Column) -> Column:
        return (
            clamped_relative_drop(col("own")[active_model_no], col("baseline_pr_auc"))
            >= settings.drop_threshold
        )

    def select_next_model(active_model_no: Column) -> Column:
        challenger_wins = beats_champion(
            col("best.pr_auc"), col("next")[active_model_no], settings.promotion_margin
        )
        best_model_no = array_position(texts(_MODELS), col("best.name")) - 1
        return when(
            is_degraded(active_model_no) & challenger_wins, best_model_no
        ).otherwise(active_model_no)

    transitions = transform(lit(list(range(len(_MODELS)))), select_next_model)
    states_df = scan_states(
        comparison_df.withColumn("moves", transitions),
        ["stream_id"],
        "batch_id",
        numbered_scores.longest // batch_size,
    )
    active_model_no = col("state_before").cast("int")
    return states_df.select(
        *BATCH_KEYS,
        name_at(_MODELS, "state_before").alias("active_model"),
        col("own")[active_model_no].alias("pr_auc"),
        is_degraded(active_model_no).alias("triggered"),
        when(
            col("state_after") != active_model_no, name_at(_MODELS, "state_after")
        ).alias("promoted_model"),
    )


def per_stream_challengers(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a logistic challenger on each stream's recent rows and compare it with production on the latest rows.

    Writes `promoted_models`: one row per promoted challenger, with the model and the `fill_values` of its terms.
    """
    eval_start = f"group_rows - {settings.eval_rows}"
    recent_df = (
        read_numbered_scores(spark, data, MONITORED_FEATURES)
        .rows.filter(f"row_no >= {eval_start} - {settings.retrain_rows}")
        .filter(
            f"least({eval_start}, {settings.retrain_rows}) >= {settings.batch_size}"
        )
        .selectExpr("*", f"if(row_no < {eval_start}, 'train', 'eval') as side")
    )
    examples_df = recent_df.withColumn("features", to_numeric_array(MONITORED_FEATURES))
    challengers_df = fit_challengers(
        examples_df,
        ["stream_id"],
        MONITORED_FEATURES,
        settings,
        ["logistic_regression"],
    )
    champion_metrics_df = compute_window_metrics(
        recent_df.filter("side = 'eval'"), ["stream_id"]
    )
    comparison_df = stage(
        challengers_df.join(
            champion_metrics_df.selectExpr("stream_id", "pr_auc as champion_pr_auc"),
            "stream_id",
        )
        .withColumn(
            "promoted",
            beats_champion(
                col("pr_auc"), col("champion_pr_auc"), settings.promotion_margin
            ),
        )
        .withColumnRenamed("pr_auc", "challenger_pr_auc")
    )
    output_folder = resolve_output_folder(spark, output_dir, "per_stream_challengers")
    write_table(
        comparison_df.filter("promoted").select("stream_id", "model.*", "fill_values"),
        f"{output_folder}/promoted_models",
    )
    return comparison_df.select(
        "stream_id", "train_rows", "champion_pr_auc", "challenger_pr_auc", "promoted"
    )
