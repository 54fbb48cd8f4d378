"""Monitor a saved model on the time-based holdout set, treated as a single stream.

All four jobs use the first saved model unless `model_version` is given. The three monitoring jobs read
their baseline from `baseline_document`. If it is omitted, they write `baseline.json` first, as
`evaluate_baseline_job` does.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from modelwarden.functions.values import join_sorted_names
from modelwarden.kernels.models import Model
from modelwarden.operators.batches import (
    BATCH_KEYS,
    compute_batch_metrics,
    with_pr_auc_drop,
)
from modelwarden.operators.detectors import apply_detector_rule
from modelwarden.operators.metrics import compute_group_metrics
from modelwarden.operators.ordering import Numbered
from modelwarden.operators.reports import (
    importance_table,
    run_tables,
    single_stream,
    with_promotion,
)
from modelwarden.operators.scoring import with_score
from modelwarden.operators.shift import run_rolling_monitor
from modelwarden.operators.splitting import split_by_time_unordered, split_by_time
from modelwarden.operators.versions import load_or_fit_preprocessor
from modelwarden.plans.inputs import read_labelled_transactions
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.baselines import (
    CONFUSION_COLUMNS,
    METRICS,
    read_document,
    write_document,
)
from modelwarden.sources.model_store import ModelStore
from modelwarden.sources.tables import Inputs
from modelwarden.sources.workspace import (
    resolve_output_folder,
    create_small_df,
    stage,
    write_tables,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Holdout:
    """The scored holdout set, with imputed values for the model's most important `features`."""

    model: Model
    traffic: Numbered
    features: list[str]
    settings: Settings

    @classmethod
    def score(
        cls,
        spark: SparkSession,
        data: Inputs,
        settings: Settings,
        model_version: int | None,
    ) -> "_Holdout":
        store = ModelStore.among(spark, data)
        model = store.load(model_version, default="first")
        features = list(model.top_features(settings.top_features))
        log.info(
            "the most important features of model version %s are %s",
            model.version,
            ", ".join(features),
        )
        split = split_by_time(
            read_labelled_transactions(spark, data, model.features), settings
        )
        preprocessor = load_or_fit_preprocessor(model, store, split.timeline.rows)
        scored_df = with_score(split.holdout, model, preprocessor).select(
            "row_no", "score", "is_fraud", *features
        )
        stream_df = stage(
            scored_df.selectExpr(
                "*", "0L as stream_id", f"{split.holdout_rows}L as group_rows"
            )
        )
        return cls(model, Numbered(stream_df, split.holdout_rows), features, settings)

    def saved_baseline(self, folder: str, baseline_path: str | None) -> float | None:
        if not self.traffic.longest:
            return None
        if baseline_path is None:
            _compute_and_save_baseline(
                self.traffic.rows, self.traffic.longest, self.model, folder
            )
        return read_document(
            self.traffic.rows.sparkSession, baseline_path or f"{folder}/baseline.json"
        )["pr_auc"]

    def rated_batches(self, baseline_pr_auc: float | None) -> DataFrame:
        metrics_df = compute_batch_metrics(self.traffic.rows, self.settings)
        return with_pr_auc_drop(
            metrics_df.withColumn(
                "baseline_pr_auc", lit(baseline_pr_auc).cast("double")
            )
        )

    def streaks(self, baseline_pr_auc: float | None) -> DataFrame:
        metrics_df = self.rated_batches(baseline_pr_auc).select(
            *BATCH_KEYS, "pr_auc", "roc_auc", "avg_log_loss", "baseline_pr_auc"
        )
        return stage(
            run_rolling_monitor(metrics_df, self.traffic, self.features, self.settings)
        )


def _compute_and_save_baseline(
    scores: DataFrame, row_count: int, model: Model, folder: str
) -> DataFrame:
    """Measure all rows and, unless there are none, write the figures to `baseline.json`."""
    metrics_df = compute_group_metrics(
        scores, ["stream_id"], longest=row_count
    ).selectExpr(
        f"{model.version}L as model_version",
        "row_count as holdout_rows",
        *METRICS,
        *CONFUSION_COLUMNS,
    )
    metric_records = [row.asDict() for row in metrics_df.collect()]
    if metric_records:
        write_document(
            scores.sparkSession, f"{folder}/baseline.json", metric_records[0]
        )
    return create_small_df(
        scores.sparkSession, metric_records, metrics_df.schema.toDDL()
    )


def evaluate_baseline_job(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_version: int | None = None,
) -> DataFrame:
    """Measure a saved model on all later traffic, and write the figures to `baseline.json`."""
    folder = resolve_output_folder(spark, output_dir, "evaluate_baseline_job")
    store = ModelStore.among(spark, data)
    model = store.load(model_version, default="first")
    split = split_by_time_unordered(
        read_labelled_transactions(spark, data, model.features), settings
    )
    scores_df = with_score(
        split.holdout, model, load_or_fit_preprocessor(model, store, split.rows)
    )
    scores_df = stage(scores_df.selectExpr("0L as stream_id", "score", "is_fraud"))
    return _compute_and_save_baseline(scores_df, split.holdout_rows, model, folder)


def rolling_monitor_job(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_version: int | None = None,
    baseline_document: str | None = None,
) -> DataFrame:
    """Monitor a saved model per batch, flagging it for retraining when a sustained PR-AUC drop coincides with feature drift.

    Writes `monitored_features`, `triggers` with their batch metrics, and a `summary` of batch and trigger counts.
    """
    folder = resolve_output_folder(spark, output_dir, "rolling_monitor_job")
    holdout = _Holdout.score(spark, data, settings, model_version)
    batches_df = holdout.streaks(holdout.saved_baseline(folder, baseline_document))
    batches_df = batches_df.withColumn(
        "drift_features", join_sorted_names("drift_features")
    )
    triggers_df = batches_df.filter("retrain_trigger")
    write_tables(
        spark,
        folder,
        monitored_features=importance_table(spark, holdout.model, settings),
        triggers=triggers_df.select(
            "batch_id", "pr_auc", "roc_auc", "avg_log_loss", "drift_features"
        ),
        summary=batches_df.selectExpr(
            "count(*) as batch_count", "count_if(retrain_trigger) as trigger_count"
        ),
    )
    return batches_df.select(
        "batch_id",
        "pr_auc",
        "baseline_pr_auc",
        "drift_features",
        "streak",
        "retrain_trigger",
    )


def drift_report_job(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_version: int | None = None,
    baseline_document: str | None = None,
) -> DataFrame:
    """Return the monitoring chart data in long format, with columns `series`, `item` and `amount`.

    Also writes it as three tables: the PR-AUC `timeline`, `triggers`, and `feature_frequency`,
    which counts the batches in which each feature drifted.
    """
    folder = resolve_output_folder(spark, output_dir, "drift_report_job")
    holdout = _Holdout.score(spark, data, settings, model_version)
    baseline_pr_auc = holdout.saved_baseline(folder, baseline_document)
    batches_df = holdout.streaks(baseline_pr_auc)
    drifted_features_df = batches_df.select(explode("drift_features").alias("feature"))
    timeline_df, triggers_df, frequency_df = write_tables(
        spark,
        folder,
        timeline=batches_df.select("batch_id", "pr_auc", "baseline_pr_auc"),
        triggers=batches_df.filter("retrain_trigger").select("batch_id", "pr_auc"),
        feature_frequency=drifted_features_df.groupBy("feature").agg(
            count("*").alias("drift_count")
        ),
    ).values()
    return (
        single_stream(spark, holdout.traffic.longest, baseline_pr_auc)
        .selectExpr("'baseline' as series", "'' as item", "baseline_pr_auc as amount")
        .filter("amount is not null")
        .union(timeline_df.selectExpr("'pr_auc'", "string(batch_id)", "pr_auc"))
        .union(triggers_df.selectExpr("'trigger'", "string(batch_id)", "1D"))
        .union(
            frequency_df.selectExpr("'feature_drift'", "feature", "double(drift_count)")
        )
    )


def detector_monitor_job(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_version: int | None = None,
    baseline_document: str | None = None,
) -> DataFrame:
    """Report metrics, detector signals and retrain triggers per batch for a saved model, without retraining.

    Writes `batch_metrics`, `trigger_events`, `feature_alarms` and a `summary`.
    """
    folder = resolve_output_folder(spark, output_dir, "detector_monitor_job")
    holdout = _Holdout.score(spark, data, settings, model_version)
    baseline_pr_auc = holdout.saved_baseline(folder, baseline_document)
    batches_df = apply_detector_rule(
        holdout.rated_batches(baseline_pr_auc),
        holdout.traffic,
        holdout.features,
        settings,
    )
    batches_df = stage(
        with_promotion(batches_df, lit(None)).withColumn(
            "model_name", lit(holdout.model.name)
        )
    )
    stream_df = single_stream(spark, holdout.traffic.longest, baseline_pr_auc)
    write_tables(spark, folder, **run_tables(batches_df, stream_df, holdout.model.name))

    metric_columns = [
        "pr_auc",
        "roc_auc",
        "f1",
        "error_rate",
        "avg_log_loss",
        "relative_pr_auc_drop",
    ]
    signal_columns = [
        "feature_drift_count",
        "detector_alert",
        "error_drift",
        "loss_drift",
        "retrain_trigger",
    ]
    return batches_df.select("batch_idx", "rows_seen", *metric_columns, *signal_columns)
