"""Test metrics and decision rules against hand-computed values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelwarden.functions import decisions
from modelwarden.operators.metrics import compute_group_metrics, with_confusion_metrics

CASES = [
    (
        [0.1, 0.4, 0.35, 0.8, 0.8],
        [0, 0, 1, 1, 0],
        {"pr_auc": 0.5, "roc_auc": 3.5 / 6, "f1": 0.5, "error_rate": 0.4},
    ),
    ([0.2, 0.3], [0, 0], {"pr_auc": 0.0, "roc_auc": None, "f1": 0.0}),
    ([0.2, 0.5], [1, 1], {"pr_auc": 1.0, "roc_auc": None, "f1": 2 / 3}),
    ([0.9, 0.2, 0.6], [1, 0, 1], {"log_loss": 0.2797765635793423}),
    ([0.0, 1.0], [1, 0], {"log_loss": 52 * math.log(2), "roc_auc": 0.0}),
]


def make_scores_df(spark, cases):
    frames = [
        pd.DataFrame({"case": case_id, "score": case[0], "is_fraud": case[1]})
        for case_id, case in enumerate(cases)
    ]
    return spark.createDataFrame(pd.concat(frames))


def test_score_of_one_half_is_classified_as_non_fraud(spark):
    assert (
        compute_group_metrics(make_scores_df(spark, [([0.5], [1])]), ["case"]).first()[
            "fn"
        ]
        == 1
    )


def test_f1_from_confusion_counts(spark):
    counts_df = spark.sql(
        "select 177162 as row_count, 6125 as fraud_count, 1957 as tp, 765 as fp"
    )
    assert with_confusion_metrics(counts_df).select("tn", "fn", "f1").first() == (
        170_272,
        4_168,
        0.4424098564485136,
    )


def test_decision_rules_at_threshold_boundaries(spark):
    lit = F.lit
    cases = [
        (decisions.has_shifted(lit(13.5), lit(10.0), 0.35), False),
        (decisions.has_shifted(lit(13.6), lit(10.0), 0.35), True),
        (decisions.has_shifted(lit(None), lit(10.0), 0.35), False),
        (decisions.relative_drop(lit(0.4), lit(0.5)) >= 0.2, False),
        (decisions.relative_drop(lit(0.4), lit(0.0)), None),
        (decisions.clamped_relative_drop(lit(0.4), lit(0.0)), 0.0),
        (decisions.beats_champion(lit(0.42), lit(0.40), 0.02), False),
        (decisions.beats_champion(lit(0.43), lit(0.40), 0.02), True),
        (
            decisions.best_challenger({"b": lit(0.5 + 1e-12), "a": lit(0.5)})["name"],
            "a",
        ),
    ]
    expressions, expected = zip(*cases)
    assert spark.range(1).select(*expressions).first() == expected
