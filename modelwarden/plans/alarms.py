"""Run the online change detectors over the production log, and apply the detector rule to every stream."""

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from modelwarden.functions.decisions import detector_trigger
from modelwarden.operators import change_points, detectors
from modelwarden.operators.batches import (
    BATCH_KEYS,
    assign_full_batches,
    compute_stream_baselines,
    rated_batches,
)
from modelwarden.operators.coarse_alarms import find_coarse_alarms
from modelwarden.operators.detectors import (
    SignalMonitor,
    build_all_monitors,
    build_error_monitor,
    build_feature_monitors,
    build_loss_monitor,
)
from modelwarden.operators.ordering import rank_small_table
from modelwarden.operators.shift import run_rolling_monitor
from modelwarden.operators.sweeps import (
    RULE_GRID,
    ParamGrid,
    expand_by_param_grid,
    count_events_by_params,
)
from modelwarden.plans.inputs import read_numbered_scores, read_valid_scores
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.schemas import MONITORED_FEATURES
from modelwarden.sources.tables import Inputs
from modelwarden.sources.workspace import resolve_output_folder, stage, write_table

ADWIN_GRID = {"delta_ppm": (500, 2_000, 5_000, 10_000, 20_000)}
PAGE_HINKLEY_GRID = {
    "delta_permille": (1, 10, 50),
    "alarm_threshold": (5, 15, 30, 60, 100),
}

_DIRECTION_EXPR = "if(rising, 'up', 'down') as direction"


def _alarms(
    spark: SparkSession, data: Inputs, watches: list[SignalMonitor]
) -> DataFrame:
    scores = read_numbered_scores(
        spark,
        data,
        [monitor.signal for monitor in watches if monitor.kind == "feature"],
    )
    return detectors.find_alarms(scores.rows, watches, scores.longest)


def _sweep_alarms(
    spark: SparkSession, data: Inputs, grid: ParamGrid, watches: list[SignalMonitor]
) -> DataFrame:
    """Run one monitor per parameter combination in the grid and tag each alarm with its parameters."""
    scores = read_numbered_scores(spark, data)
    alarms = detectors.find_alarms(
        scores.rows.drop("transaction_id"), watches, scores.longest
    )
    param_values = zip(*product(*grid.values()))
    return alarms.withColumns(
        {
            name: lit(list(values))[col("watch_no")]
            for name, values in zip(grid, param_values)
        }
    )


def _monitor_batches(
    spark: SparkSession, data: Inputs, settings: Settings
) -> DataFrame:
    scores = read_numbered_scores(spark, data, MONITORED_FEATURES).staged()
    return detectors.apply_detector_rule(
        rated_batches(scores, settings), scores, MONITORED_FEATURES, settings
    )


def error_adwin_alarms(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows where ADWIN detects a change in a stream's error rate, with the remaining window's size and mean."""
    alarms = _alarms(spark, data, [build_error_monitor(settings)])
    return alarms.selectExpr(
        "stream_id",
        "row_no",
        "transaction_id",
        "window_size",
        "statistic as window_mean",
    )


def feature_adwin_alarms(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows where ADWIN detects a change in a monitored feature's mean. Missing values are skipped."""
    alarms = _alarms(spark, data, build_feature_monitors(MONITORED_FEATURES, settings))
    return alarms.selectExpr(
        "stream_id", "signal as feature", "row_no", "transaction_id", "window_size"
    )


def loss_page_hinkley_alarms(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows where Page-Hinkley detects an increase or decrease in a stream's log-loss and resets."""
    alarms = _alarms(spark, data, [build_loss_monitor(settings)])
    detector_exprs = [
        _DIRECTION_EXPR,
        "statistic as test_value",
        "window_size as rows_since_reset",
    ]
    return alarms.selectExpr("stream_id", "row_no", "transaction_id", *detector_exprs)


def adwin_delta_sweep(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the error alarms under several ADWIN confidence levels, to tune its sensitivity."""
    monitors = [
        build_error_monitor(replace(settings, adwin_delta=ppm / 1e6))
        for ppm in ADWIN_GRID["delta_ppm"]
    ]
    alarms = _sweep_alarms(spark, data, ADWIN_GRID, monitors)
    return count_events_by_params(
        alarms, ADWIN_GRID, {"alarm_count": count("*")}, "alarmed_streams"
    )


def page_hinkley_sweep(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count the loss alarms under a grid of Page-Hinkley tolerances and thresholds."""
    monitors = [
        build_loss_monitor(
            Settings(
                page_hinkley_delta=permille / 1e3, page_hinkley_threshold=threshold
            )
        )
        for permille, threshold in product(*PAGE_HINKLEY_GRID.values())
    ]
    count_exprs = {"alarm_count": count("*"), "up_alarms": count_if("rising")}
    return count_events_by_params(
        _sweep_alarms(spark, data, PAGE_HINKLEY_GRID, monitors),
        PAGE_HINKLEY_GRID,
        count_exprs,
        "alarmed_streams",
    )


def adwin_cut_scan(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test every split of each feature's full history for a mean shift and locate the strongest change point."""
    return change_points.scan_adwin_splits(
        read_valid_scores(spark, data),
        MONITORED_FEATURES,
        build_error_monitor(settings).detector,
    )


def page_hinkley_first_alarm(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the first significant log-loss increase in each stream, if any."""
    return change_points.find_first_loss_alarm(
        read_valid_scores(spark, data), build_loss_monitor(settings).detector
    )


def approx_whole_traffic_alarms(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect error rate and log-loss changes across all streams combined, at a resolution of `slice_seconds`.

    For error alarms, `statistic` and `window_size` are the mean and size of ADWIN's remaining window. For
    loss alarms, they are the Page-Hinkley test statistic and the row count since the last reset.
    """
    monitors = [build_error_monitor(settings), build_loss_monitor(settings)]
    alarms = find_coarse_alarms(
        read_valid_scores(spark, data), monitors, settings.slice_seconds
    )
    slice_cols = ["row_no", "slice_rows", "first_dt", "last_dt"]
    return alarms.selectExpr(
        "signal as signal_name",
        *slice_cols,
        _DIRECTION_EXPR,
        "statistic",
        "window_size",
    )


def batch_detector_alerts(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate alarms per batch, reporting both alarms anywhere in the batch and the state at its last row."""
    scores = read_numbered_scores(spark, data, MONITORED_FEATURES)
    batch_size = settings.batch_size
    batches = (
        assign_full_batches(scores.rows, batch_size)
        .filter(col("row_no") % batch_size == 0)
        .select(*BATCH_KEYS)
    )
    alarms = detectors.find_batch_alarms(
        scores, build_all_monitors(MONITORED_FEATURES, settings), batch_size
    )
    flag_cols = ["detector_alert", "error_drift", "loss_drift"]
    return detectors.with_alerts(batches, alarms, batch_size).select(
        *BATCH_KEYS,
        "error_alarms",
        "loss_alarms",
        *flag_cols,
        "feature_alarms",
        "feature_drift_count",
    )


def feature_alarm_counts(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the monitored features by alarm count across the full batches of all streams."""
    scores = read_numbered_scores(spark, data, MONITORED_FEATURES)
    batch_size = settings.batch_size
    alarms = detectors.find_batch_alarms(
        scores, build_feature_monitors(MONITORED_FEATURES, settings), batch_size
    )
    counts = alarms.groupBy(col("signal").alias("feature")).agg(
        count("*").alias("drift_count"),
        F.expr(
            f"count(distinct stream_id, row_no div {batch_size}) as drifting_batches"
        ),
    )
    return rank_small_table(counts, [-col("drift_count"), "feature"], "drift_rank")


def detector_trigger_events(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the batches whose PR-AUC drop is confirmed by a detector or by feature drift. Writes `trigger_events`."""
    triggers = _monitor_batches(spark, data, settings).filter("retrain_trigger")
    events = triggers.select(
        "stream_id",
        "batch_idx",
        "rows_seen",
        "pr_auc",
        "relative_pr_auc_drop",
        "detector_alert",
        "feature_drifts",
    )
    return write_table(
        events,
        f"{resolve_output_folder(spark, output_dir, 'detector_trigger_events')}/trigger_events",
    )


def drift_signal_series(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the time series for each stream's charts: PR-AUC against its baseline, drift signals and triggers."""
    base_cols = ["stream_id", "batch_idx", "pr_auc", "baseline_pr_auc"]
    signal_cols = [
        "error_rate",
        "feature_drift_count",
        "relative_pr_auc_drop",
        "retrain_trigger",
    ]
    return _monitor_batches(spark, data, settings).select(*base_cols, *signal_cols)


def detector_rule_sweep(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the detector rule's triggers for PR-AUC drop thresholds of 5% to 50% and 1 to 10 drifting features."""
    expanded = expand_by_param_grid(_monitor_batches(spark, data, settings), RULE_GRID)
    triggers = expanded.filter(
        detector_trigger(col("drop_percent") / 100, col("min_features"))
    )
    return count_events_by_params(
        triggers, RULE_GRID, {"trigger_count": count("*")}, "triggered_streams"
    )


def stream_run_summary(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each stream: size, baseline and latest PR-AUC, and trigger counts for both rules and their overlap."""
    scores = read_numbered_scores(spark, data, MONITORED_FEATURES).staged()
    baselines = stage(compute_stream_baselines(scores))
    batch_metrics = rated_batches(scores, settings, baselines)
    detector_results = detectors.apply_detector_rule(
        batch_metrics, scores, MONITORED_FEATURES, settings
    ).selectExpr(
        *BATCH_KEYS, "pr_auc", "baseline_pr_auc", "retrain_trigger as detector"
    )
    combined_results = run_rolling_monitor(
        detector_results, scores, MONITORED_FEATURES, settings
    )
    count_exprs = {
        "rolling_triggers": "count_if(retrain_trigger)",
        "detector_triggers": "count_if(detector)",
        "shared_triggers": "count_if(retrain_trigger and detector)",
    }
    agg_exprs = {
        "final_pr_auc": "max_by(pr_auc, batch_id)",
        **count_exprs,
        "first_rolling_batch": "min(if(retrain_trigger, batch_id, null))",
        "first_detector_batch": "min(if(detector, batch_id, null))",
    }
    per_stream = combined_results.groupBy("stream_id").agg(
        *(F.expr(f"{expr} as {name}") for name, expr in agg_exprs.items())
    )
    streams = baselines.selectExpr(
        "stream_id",
        "stream_rows",
        f"stream_rows div {settings.batch_size} as batch_count",
        "baseline_pr_auc",
    )
    return streams.join(per_stream, "stream_id", "left").fillna(0, list(count_exprs))
