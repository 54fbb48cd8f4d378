"""Score transactions with the saved models and compare model versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, rint

from modelwarden.functions.signals import METRIC_CLIP, loss_signal, predicted_label
from modelwarden.operators.enrichment import collapse_copies
from modelwarden.operators.metrics import (
    estimate_ranking_metrics,
    compute_group_metrics,
)
from modelwarden.operators.scoring import rank_features, score_with_models, with_score
from modelwarden.operators.skew import split_duplicate_keys
from modelwarden.operators.splitting import split_by_time_unordered
from modelwarden.operators.versions import load_or_fit_preprocessor
from modelwarden.plans.inputs import (
    read_enriched_transactions,
    read_labelled_transactions,
)
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.model_store import ModelStore
from modelwarden.sources.tables import Inputs
from modelwarden.sources.workspace import resolve_output_folder, stage, write_table


def _score_with_model(
    spark: SparkSession, data: Inputs, rows: DataFrame, model_version: int | None
) -> DataFrame:
    store = ModelStore.among(spark, data)
    model = store.load(model_version)
    scores_df = with_score(rows, model, load_or_fit_preprocessor(model, store, rows))
    return scores_df.withColumn("model_version", lit(model.version).cast("bigint"))


def score_with_current_model(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_version: int | None = None,
) -> DataFrame:
    """Score every transaction, labelled or not, with `model_version` (default: latest).

    Writes `scores` with event time and label.
    """
    scores_df = _score_with_model(
        spark, data, read_enriched_transactions(spark, data), model_version
    ).select(
        "transaction_id",
        "stream_id",
        "transaction_dt",
        "is_fraud",
        "model_version",
        "score",
        predicted_label(settings.classification_threshold).alias("predicted"),
    )
    written_df = write_table(
        scores_df,
        f"{resolve_output_folder(spark, output_dir, 'score_with_current_model')}/scores",
    )
    return written_df.drop("transaction_dt", "is_fraud")


def score_with_tree_models(spark: SparkSession, data: Inputs) -> DataFrame:
    """Score each distinct transaction with every saved random forest and gradient boosting model."""
    store = ModelStore.among(spark, data)
    transactions_df = read_enriched_transactions(spark, data)
    is_tree_model = col("model_name").isin("random_forest", "gradient_boosting")
    columns = ["is_fraud", *store.inputs(is_tree_model)]
    # Grouping holds all of a task's wide rows in memory, so only rows with duplicate IDs are grouped.
    unique_df, duplicates_df = split_duplicate_keys(
        transactions_df.select("transaction_id", *columns), "transaction_id"
    )
    deduplicated_df = unique_df.unionByName(
        collapse_copies(duplicates_df, columns).drop("copies")
    )
    return score_with_models(
        deduplicated_df, store, transactions_df, is_tree_model
    ).drop("is_fraud")


def compare_stored_versions(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate every saved model on the same out-of-time holdout set.

    Scores are rounded to 9 decimals for ranking, so equal random forest scores tie regardless of
    floating-point error in summing the leaf values.
    """
    store = ModelStore.among(spark, data)
    split = split_by_time_unordered(
        read_labelled_transactions(spark, data, store.inputs()), settings
    )
    scores_df = score_with_models(split.holdout, store, split.rows)

    rounded_df = scores_df.withColumn("score", rint(col("score") * 1e9) / 1e9)
    ranking_metrics_df = compute_group_metrics(
        rounded_df, ["model_version"], longest=split.holdout_rows
    ).drop("log_loss")
    log_loss_df = scores_df.groupBy("model_version").agg(
        avg(loss_signal(METRIC_CLIP)).alias("log_loss")
    )
    model_names_df = store.table().select("model_version", "model_name").distinct()
    comparison_df = model_names_df.join(ranking_metrics_df, "model_version").join(
        log_loss_df, "model_version"
    )
    return comparison_df.selectExpr(
        "model_version",
        "model_name",
        "row_count as holdout_rows",
        "pr_auc",
        "roc_auc",
        "log_loss",
    )


def top_monitor_features(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top features to monitor for each saved model, ranked by its feature importances."""
    return rank_features(
        ModelStore.among(spark, data).table(), ["model_version"], settings.top_features
    )


def approx_history_baseline(
    spark: SparkSession, data: Inputs, model_version: int | None = None
) -> DataFrame:
    """Estimate PR-AUC and ROC-AUC of a model (default: latest) over all labelled history, without sorting scores."""
    scores_df = _score_with_model(
        spark, data, read_labelled_transactions(spark, data), model_version
    )
    return estimate_ranking_metrics(
        stage(scores_df.select("model_version", "score", "is_fraud")), "model_version"
    )
