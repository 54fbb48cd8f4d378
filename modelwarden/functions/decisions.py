"""Decision rules for drift flags, retraining triggers and model promotion."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

# Avoids division by zero when computing relative changes.
EPSILON = 1e-8
# Differences in PR-AUC below this are rounding noise and count as ties.
TIE_TOLERANCE = 1e-9


def relative_drop(pr_auc: Column, baseline: Column) -> Column:
    """Return the PR-AUC drop relative to the baseline: negative for an improvement, null if the baseline is 0."""
    return try_divide(baseline - pr_auc, baseline)


def clamped_relative_drop(pr_auc: Column, baseline: Column) -> Column:
    """Return the PR-AUC drop relative to the baseline: 0 for an improvement, null only if an input is null."""
    drop = (baseline - pr_auc) / greatest(baseline, lit(EPSILON))
    return when(drop < 0, 0.0).otherwise(drop)


def has_shifted(current: Column, previous: Column, threshold: float) -> Column:
    """Check whether a statistic's absolute relative change exceeds `threshold`. False if either value is null."""
    return coalesce(
        F.abs(current - previous) / (F.abs(previous) + EPSILON) > threshold, lit(False)
    )


def detector_trigger(
    drop_threshold: Column | float, min_features: Column | int
) -> Column:
    """Check for a PR-AUC drop that is confirmed by an error or loss alarm, or by feature drift."""
    is_confirmed = col("detector_alert") | (col("feature_drift_count") >= min_features)
    return (col("relative_pr_auc_drop") >= drop_threshold) & is_confirmed


def has_both_classes(fraud_count: Column, row_count: Column) -> Column:
    return (fraud_count > 0) & (fraud_count < row_count)


def best_challenger(pr_aucs: Mapping[str, Column]) -> Column:
    """Return a (`name`, `pr_auc`) struct for the highest PR-AUC, breaking ties by name in ascending order."""
    max_pr_auc = array_max(array(*pr_aucs.values()))
    candidates = [
        when(
            max_pr_auc - pr_auc < TIE_TOLERANCE,
            struct(lit(name).alias("name"), pr_auc.alias("pr_auc")),
        )
        for name, pr_auc in sorted(pr_aucs.items())
    ]
    return coalesce(*candidates)


def beats_champion(challenger: Column, champion: Column, margin: float) -> Column:
    """Check whether the challenger's PR-AUC exceeds the champion's by strictly more than `margin`."""
    return challenger - champion - margin >= TIE_TOLERANCE


def promotion_label(promoted_name: Column) -> Column:
    """Return 'promoted:<name>', or 'retained' if the name is null."""
    return coalesce(concat(lit("promoted:"), promoted_name), lit("retained"))
