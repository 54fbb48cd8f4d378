"""Test that query plans scale: column pruning, predicate pushdown, no cross joins and no row-wise Python UDFs."""

import re

import pytest

from modelwarden.operators.ordering import sort_rows
from modelwarden.operators.preparation import Preparation
from modelwarden.plans import alarms, promotion, quality, scoring, shifts


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        shifts.rolling_rule_sweep,
        alarms.stream_run_summary,
        promotion.retrain_windows,
        promotion.shadow_promotion_backtest,
        scoring.score_with_tree_models,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, awkward, plan_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython",
        plan_of(job(spark, awkward)),
    )


def test_run_summary_does_not_recompute_row_numbers(spark, awkward, plan_of):
    assert not re.search(
        "row_number|served_scores", plan_of(alarms.stream_run_summary(spark, awkward))
    )


def test_scan_prunes_columns_and_pushes_down_filters(spark, awkward, plan_of):
    plan = plan_of(quality.classification_threshold_sweep(spark, awkward))
    assert "ReadSchema: struct<stream_id:bigint,score:double,is_fraud:int>" in plan
    assert re.search(
        r"PushedFilters:.*In\(is_fraud.*LessThanOrEqual\(score,1.0\)", plan
    )


def test_sorted_row_range_is_pushed_down_without_shuffle(spark, plan_of):
    plan = plan_of(sort_rows(spark.range(100), ["id"]).between(70, 80))
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(_place,[1-9]\d*\), LessThan\(_place,[1-9]\d*\)",
        plan,
    )
    assert "Exchange" not in plan
