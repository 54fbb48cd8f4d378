"""Row-level expressions over the label `is_fraud` and the probability `score`."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from modelwarden.functions.values import double_sql

# Epsilons that clip scores away from 0 and 1 before taking logs, for metrics and detector signals respectively.
METRIC_CLIP = 2.0**-52
SIGNAL_CLIP = 1e-6
# Default decision threshold: a model predicts fraud only for scores strictly above 0.5.
ABOVE_HALF = math.nextafter(0.5, 1.0)


def has_valid_label() -> Column:
    return expr("is_fraud in (0, 1)")


def is_probability(column: str) -> Column:
    return col(column).between(0.0, 1.0)


def has_valid_label_and_score() -> Column:
    return has_valid_label() & is_probability("score")


def predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int")


def error_signal(threshold: float) -> Column:
    return (predicted_label(threshold) != col("is_fraud")).cast("int")


def clipped_score_sql(eps: float) -> str:
    return f"least(greatest(score, {double_sql(eps)}), {double_sql(1 - eps)})"


def loss_signal(eps: float = SIGNAL_CLIP) -> Column:
    score = clipped_score_sql(eps)
    return expr(f"-ln(if(is_fraud = 1, {score}, 1 - {score}))")
