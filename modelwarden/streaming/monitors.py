"""Streaming monitors over the production model's score log. Each processes rows in arrival order."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelwarden.functions.decisions import EPSILON
from modelwarden.kernels.detectors import summarize_alarms_by_batch
from modelwarden.kernels.quality import moments, quality
from modelwarden.operators import detectors
from modelwarden.operators.batches import (
    BATCH_KEYS,
    with_batch_position,
    with_pr_auc_drop,
)
from modelwarden.settings import Settings
from modelwarden.streaming.keyed_state import (
    GroupInput,
    CarryoverState,
    apply_per_batch,
    apply_per_stream,
)


def _outcome_columns(*features: str) -> dict[str, Column]:
    return {name: col(name) for name in ("score", "is_fraud", *features)}


def batch_metrics(scores: DataFrame, settings: Settings) -> DataFrame:
    """Compute quality metrics for each batch as it completes."""

    def compute_metrics(rows: np.ndarray) -> dict:
        metrics = quality(
            rows["score"], rows["is_fraud"], settings.classification_threshold
        )
        return metrics | {
            "last_transaction_id": rows["transaction_id"][-1],
            "avg_log_loss": metrics["log_loss"],
        }

    def process_batches(
        batches: GroupInput, state: CarryoverState
    ) -> tuple[list[dict], CarryoverState]:
        return list(map(compute_metrics, batches.rows)), state

    integer_fields = "last_transaction_id bigint, fraud_count bigint"
    schema = f"{integer_fields}, pr_auc double, roc_auc double, avg_log_loss double, f1 double, error_rate double"
    return apply_per_batch(
        scores, [_outcome_columns()], settings.batch_size, process_batches, schema
    )


def streaks(
    scores: DataFrame, baselines: DataFrame, features: Sequence[str], settings: Settings
) -> DataFrame:
    """Evaluate the streak rule for each batch as it completes. A stream without a baseline never counts as degraded."""
    shift_thresholds = np.array([[settings.mean_shift], [settings.std_shift]])

    def update_streak(
        rows: np.ndarray, baseline: float, state: CarryoverState
    ) -> tuple[dict, CarryoverState]:
        pr_auc = quality(rows["score"], rows["is_fraud"])["pr_auc"]
        current = moments(np.stack([rows[name] for name in features]))
        streak = drift_count = 0
        if state:
            [previous_streak], previous = state[0], np.array(state[1:])
            drift_count = int(
                (
                    np.abs(current - previous) / (np.abs(previous) + EPSILON)
                    > shift_thresholds
                )
                .any(axis=0)
                .sum()
            )
            if (
                baseline > 0
                and (baseline - pr_auc) / baseline > settings.drop_threshold
            ):
                streak = int(previous_streak) + 1
        should_retrain = (
            streak >= settings.streak_length
            and drift_count >= settings.min_drifting_features
        )
        result = {
            "pr_auc": pr_auc,
            "drift_count": drift_count,
            "streak": streak,
            "retrain_trigger": should_retrain,
        }
        return result, [[0.0 if should_retrain else float(streak)], *current.tolist()]

    def process_batches(
        batches: GroupInput, state: CarryoverState
    ) -> tuple[list[dict], CarryoverState]:
        results = []
        for rows in batches.rows:
            result, state = update_streak(rows, batches.facts["baseline_pr_auc"], state)
            results.append(result)
        return results, state

    schema = "pr_auc double, drift_count int, streak bigint, retrain_trigger boolean"
    return apply_per_batch(
        scores,
        [_outcome_columns(*features)],
        settings.batch_size,
        process_batches,
        schema,
        baselines,
    )


def detect_signal_alerts(
    scores: DataFrame, features: Sequence[str], settings: Settings
) -> DataFrame:
    """Summarize each signal's alarms per completed batch. The first signal's row also includes the batch's PR-AUC.

    Streams without a baseline are monitored too, so their detectors are warmed up when a baseline is added.
    """
    monitors = detectors.build_all_monitors(features, settings)
    signal_detectors = [
        ({"kind": monitor.kind, "signal": monitor.signal}, monitor.detector)
        for monitor in monitors
    ]
    lane_columns = [{"value": monitor.values.cast("double")} for monitor in monitors]
    lane_columns[0] |= _outcome_columns()

    def process_batches(
        batches: GroupInput, state: CarryoverState
    ) -> tuple[list[dict], CarryoverState]:
        signal_fields, detector = signal_detectors[batches.lane]
        alarms, detector_state = detector.feed(
            state[0] if state else [], batches.rows["value"].ravel()
        )
        results = [
            signal_fields | summary
            for summary in summarize_alarms_by_batch(alarms, *batches.rows.shape)
        ]
        if batches.lane == 0:
            results = [
                result | quality(rows["score"], rows["is_fraud"])
                for result, rows in zip(results, batches.rows)
            ]
        return results, [detector_state.tolist()]

    schema = "kind string, signal string, alarms bigint, ends_in_alarm boolean, pr_auc double"
    return apply_per_batch(
        scores, lane_columns, settings.batch_size, process_batches, schema
    )


def find_triggered_batches(
    alerts: DataFrame, baselines: DataFrame, settings: Settings
) -> DataFrame:
    """Return the batches that meet the detector rule in a micro-batch of `detect_signal_alerts` output.

    Streams without a baseline are excluded.
    """
    batches = alerts.groupBy(*BATCH_KEYS).agg(
        F.max("pr_auc").alias("pr_auc"), *detectors.alert_aggregates()
    )
    pr_auc_drops = with_pr_auc_drop(
        with_batch_position(batches.join(baselines, "stream_id"), settings.batch_size)
    )
    triggered = detectors.with_detector_trigger(
        detectors.with_alert_summary(pr_auc_drops), settings
    ).filter("retrain_trigger")
    return triggered.select(
        "stream_id",
        "batch_idx",
        "pr_auc",
        "relative_pr_auc_drop",
        "detector_alert",
        "feature_drifts",
    )


def detect_alarms(
    scores: DataFrame, monitors: Sequence[detectors.SignalMonitor]
) -> DataFrame:
    """Return each monitor's alarms with the position and transaction ID of the row that raised them."""
    signal_detectors = [(monitor.signal, monitor.detector) for monitor in monitors]

    def update_detector(
        group: GroupInput, state: tuple | None
    ) -> tuple[list[dict], tuple]:
        (signal, detector), (rows_seen, detector_state), results = (
            signal_detectors[group.lane],
            state or (0, []),
            [],
        )
        alarms, new_detector_state = detector.feed(detector_state, group.rows["value"])
        for index, window_size, *_ in alarms:
            position = {
                "arrival_no": rows_seen + index,
                "transaction_id": group.rows["transaction_id"][index],
            }
            results.append(
                {"signal_name": signal, **position, "window_size": window_size}
            )
        return results, (rows_seen + len(group.rows), new_detector_state.tolist())

    lane_columns = [{"value": monitor.values.cast("double")} for monitor in monitors]
    schema = "signal_name string, arrival_no bigint, transaction_id bigint, window_size bigint"
    return apply_per_stream(
        scores,
        lane_columns,
        update_detector,
        schema,
        "rows_seen bigint, detector array<double>",
    )
