"""Test that order-dependent operations, such as time splits and medians, give exact results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import count, spark_partition_id

from modelwarden.operators import quantiles
from modelwarden.operators.ordering import sort_rows
from modelwarden.operators.quantiles import column_medians
from modelwarden.operators.splitting import split_by_time_unordered, split_by_time
from modelwarden.settings import DEFAULTS, Settings


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(df.columns[-1]))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about two thirds of the rows have key 0, and half of those are identical."""
    df = spark.range(12_000, numPartitions=8)
    return df.selectExpr(
        "if(id % 3 = 0, id % 40, 0) as key", "if(id % 3 = 1, 5, id) as time"
    )


@pytest.mark.parametrize(
    ("rows", "settings", "sides"),
    [
        (90, DEFAULTS, (62, 28)),
        (100, Settings(train_ratio=0.29), (28, 72)),
        (90, Settings(train_ratio=1), (90, 0)),
    ],
)
def test_training_size_truncates_floating_point_product(spark, rows, settings, sides):
    split = split_by_time(
        spark.range(rows).selectExpr("id as transaction_id", "0 as transaction_dt"),
        settings,
    )
    assert (split.training.count(), split.holdout.count()) == sides


@pytest.mark.parametrize("ratio", [0, 0.3, 0.7, 1])
def test_unordered_split_matches_sorted_split_with_duplicates_at_boundary(spark, ratio):
    ids_df = spark.range(9_000).selectExpr(
        "if(id between 5000 and 8000, 5000, id) as transaction_id"
    )
    df = ids_df.selectExpr("*", "transaction_id div 7 as transaction_dt")
    settings = Settings(train_ratio=ratio)
    split = split_by_time_unordered(df, settings)
    expected = sorted(df.collect())
    assert sorted(split.training.collect()) == expected[: int(9_000 * ratio)]
    assert sorted(split.holdout.collect()) == expected[split.train_rows :]


def test_median_is_exact_inside_or_outside_estimated_bounds(spark, monkeypatch):
    df = spark.range(40_000).selectExpr("id * id as square", "id % 2 as flag")
    expected = [
        ("square", 40_000, 0, (19_999**2 + 20_000**2) / 2),
        ("flag", 40_000, 0, 0.5),
    ]
    [low, _], [high, _] = quantiles._brackets(df, df.columns)
    assert (
        16_000**2 < low < high < 24_000**2
        and column_medians(df, df.columns).collect() == expected
    )
    monkeypatch.setattr(quantiles, "_brackets", lambda *_: ([0, 0.2], [19_999**2, 0.8]))
    assert column_medians(df, df.columns).collect() == expected


def test_median_averages_two_middle_values(spark):
    df = spark.sql(
        "values (1d, null), (4d, null), (2d, double('nan')), (3d, null), (null, null) as rows(full, void)"
    )
    assert sorted(column_medians(df, ["full", "void"]).collect()) == [
        ("full", 4, 1, 2.5),
        ("void", 0, 5, None),
    ]
