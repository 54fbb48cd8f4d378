"""Naive reference implementations of the detectors, metrics and rules that process one value at a time."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from modelwarden.sources.schemas import MONITORED_FEATURES, TIME_ORDER


def is_missing(value: float | None) -> bool:
    return value is None or math.isnan(value)


def adwin(
    values: Iterable[float | None], delta: float = 0.002
) -> list[tuple[int, int, float]]:
    """Return the position, window size and window mean of each alarm. The window stores its values uncompressed."""
    window = []
    bucket_sizes = []
    alarms = []
    values_seen = 0

    def has_cut() -> bool:
        count, total = len(window), math.fsum(window)
        variance = math.dist(window, [total / count] * count) ** 2 / count
        old_count, old_total = 0, 0.0
        for size in bucket_sizes[:-1]:
            old_count, old_total = old_count + size, old_total + math.fsum(
                window[old_count : old_count + size]
            )
            confidence_term = (1 / old_count + 1 / (count - old_count)) * math.log(
                2 * count / delta
            )
            mean_diff = abs(
                old_total / old_count - (total - old_total) / (count - old_count)
            )
            if (
                min(old_count, count - old_count) >= 5
                and mean_diff
                > math.sqrt(2 * variance * confidence_term) + 2 * confidence_term / 3
            ):
                return True
        return False

    for position, value in enumerate(values):
        if is_missing(value):
            continue
        window.append(value)
        bucket_sizes.append(size := 1)
        while bucket_sizes.count(size) == 6:
            oldest = bucket_sizes.index(size)
            bucket_sizes[oldest : oldest + 2] = [size := 2 * size]
        values_seen += 1
        if values_seen % 32 == 0 and has_cut():
            while has_cut():
                del window[: bucket_sizes.pop(0)]
            alarms.append((position, len(window), math.fsum(window) / len(window)))
    return alarms


def page_hinkley(
    values: Iterable[float], delta: float = 0.01, threshold: float = 30
) -> list[tuple]:
    """Return each alarm's position, direction, test statistic and number of values since the last reset."""
    alarms, count = [], 0
    for position, value in enumerate(values):
        if count == 0:
            total = 0.0
            sum_up = 0.0
            sum_down = 0.0
            min_up = math.inf
            max_down = -math.inf
        count, total = count + 1, total + value
        sum_up = 0.9999 * sum_up + value - total / count - delta
        sum_down = 0.9999 * sum_down + value - total / count + delta
        min_up = min(min_up, sum_up)
        max_down = max(max_down, sum_down)
        if count >= 30 and max(sum_up - min_up, max_down - sum_down) > threshold:
            outcome = (
                ("up", sum_up - min_up)
                if sum_up - min_up > threshold
                else ("down", max_down - sum_down)
            )
            alarms.append((position, *outcome, count))
            count = 0
    return alarms


def average_precision(rows: Sequence[dict]) -> float:
    scores = [row["score"] for row in rows]
    fraud_scores = [row["score"] for row in rows if row["is_fraud"]]
    precisions = [
        sum(map(threshold.__le__, fraud_scores)) / sum(map(threshold.__le__, scores))
        for threshold in fraud_scores
    ]
    return math.fsum(precisions) / max(len(precisions), 1)


def error(row: dict) -> float:
    return float((row["score"] >= 0.5) != row["is_fraud"])


def loss(row: dict) -> float:
    score = min(max(row["score"], 1e-6), 1 - 1e-6)
    return -math.log(score if row["is_fraud"] else 1 - score)


def group_valid_scores_by_stream(
    score_log: Iterable[dict], order_by: Sequence[str] = TIME_ORDER
) -> dict[int, list[dict]]:
    streams = defaultdict(list)
    for row in sorted(score_log, key=lambda row: [row[name] for name in order_by]):
        if (
            row["is_fraud"] in (0, 1)
            and row["score"] is not None
            and 0 <= row["score"] <= 1
        ):
            streams[row["stream_id"]].append(row)
    return streams


def compute_secondary_metrics(rows: Sequence[dict]) -> dict:
    """Compute ROC-AUC (over all pairs of a fraudulent and a genuine transaction), F1 and log-loss."""
    genuine_scores, fraud_scores = (
        [row["score"] for row in rows if row["is_fraud"] == label] for label in (0, 1)
    )
    concordance = [
        (fraud > genuine) + (fraud == genuine) / 2
        for fraud in fraud_scores
        for genuine in genuine_scores
    ]
    true_positives = sum(score >= 0.5 for score in fraud_scores)
    predicted_positives = sum(row["score"] >= 0.5 for row in rows)
    likelihoods = fraud_scores + [1 - score for score in genuine_scores]
    return {
        "roc_auc": sum(concordance) / len(concordance) if concordance else None,
        "f1": 2 * true_positives / max(predicted_positives + len(fraud_scores), 1),
        "avg_log_loss": -sum(
            math.log(max(likelihood, 2**-52)) for likelihood in likelihoods
        )
        / len(rows),
    }


def evaluate_detector_rule(
    rows: Sequence[dict],
    baseline: float,
    features: Sequence[str] = MONITORED_FEATURES,
    batch_size: int = 500,
) -> list[dict]:
    """Return the detector rule's metrics, alarms and retrain decision for each full batch of one stream."""
    error_alarms = [alarm[0] for alarm in adwin(map(error, rows))]
    loss_alarms = [alarm[0] for alarm in page_hinkley(map(loss, rows))]
    feature_alarms = [
        (name, alarm[0])
        for name in features
        for alarm in adwin(row[name] for row in rows)
    ]
    batches = []
    for batch_id in range(len(rows) // batch_size):
        batch_range = range(batch_id * batch_size, (batch_id + 1) * batch_size)
        pr_auc = average_precision(rows[batch_range.start : batch_range.stop])
        relative_drop = max(0.0, (baseline - pr_auc) / max(baseline, 1e-8))
        alarmed_features = [
            name for name, position in feature_alarms if position in batch_range
        ]
        has_alert = any(
            position in batch_range for position in error_alarms + loss_alarms
        )
        batches.append(
            {
                "batch_id": batch_id,
                "batch_idx": batch_id + 1,
                "rows_seen": batch_range.stop,
                "pr_auc": pr_auc,
                "error_rate": sum(
                    map(error, rows[batch_range.start : batch_range.stop])
                )
                / batch_size,
                "baseline_pr_auc": baseline,
                "relative_pr_auc_drop": relative_drop,
                "error_alarms": sum(
                    position in batch_range for position in error_alarms
                ),
                "loss_alarms": sum(position in batch_range for position in loss_alarms),
                "detector_alert": has_alert,
                "error_drift": batch_range[-1] in error_alarms,
                "loss_drift": batch_range[-1] in loss_alarms,
                "alarmed_features": alarmed_features,
                "feature_alarms": len(alarmed_features),
                "feature_drift_count": len(set(alarmed_features)),
                "feature_drifts": ", ".join(sorted(set(alarmed_features))),
                "retrain_trigger": relative_drop >= 0.2
                and (has_alert or len(set(alarmed_features)) >= 3),
            }
        )
    return batches
