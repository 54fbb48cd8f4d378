"""Test that wide transaction rows are shuffled only where needed when identities are too large to broadcast."""

import pytest

from modelwarden.operators import preparation, quantiles
from modelwarden.operators.enrichment import with_identity
from modelwarden.session import configured
from modelwarden.sources.workspace import stage
from tests.support import assert_same_rows


@pytest.fixture
def sides(spark):
    """Yield transaction and identity DataFrames, each with a few duplicate and null join keys."""
    join_key_expr = "if(id % 5000 = 7, null, id % 19990) as transaction_id"
    ids_df = spark.range(20_000, numPartitions=1)
    transactions_df = stage(
        ids_df.selectExpr(
            join_key_expr, "double(id) as v1", "string(id % 3) as product_code"
        )
    )
    identities_df = stage(
        ids_df.filter("id % 4 > 0").selectExpr(
            join_key_expr, "if(id % 3 = 0, null, string(id)) as device_type"
        )
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4096"}):
        yield transactions_df, identities_df


def test_with_identity_matches_left_join(sides):
    transactions_df, identities_df = sides
    assert_same_rows(
        with_identity(*sides),
        transactions_df.join(identities_df, "transaction_id", "left"),
    )


def test_selecting_only_transaction_columns_avoids_shuffle(sides, capsys):
    projected_df = with_identity(*sides).select("v1")
    projected_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(
        projected_df, sides[0].join(sides[1], "transaction_id", "left").select("v1")
    )


def test_medians_exclude_transaction_columns_from_shuffle_join(
    sides, monkeypatch, capsys
):
    original_counted = quantiles._counted
    columns = ["device_type", "v1"]
    expected = quantiles.column_medians(
        sides[0].join(sides[1], "transaction_id", "left"), columns
    )
    monkeypatch.setattr(
        quantiles,
        "_counted",
        lambda values: values.explain() or original_counted(values),
    )
    assert_same_rows(quantiles.column_medians(with_identity(*sides), columns), expected)
    _, shuffle_join_plan = capsys.readouterr().out.split("ShuffledHashJoin")
    assert "v1" not in shuffle_join_plan


def test_category_counts_exclude_transaction_columns_from_shuffle_join(
    sides, monkeypatch, capsys
):
    original_sort_rows = preparation.sort_rows
    monkeypatch.setattr(
        preparation,
        "sort_rows",
        lambda counts, order: counts.explain() or original_sort_rows(counts, order),
    )
    fitted = preparation.Preparation.learn(
        with_identity(*sides), ["device_type", "product_code"]
    )
    codes_df = fitted.dictionary.filter("column_name = 'product_code'").select(
        "category", "code"
    )
    _, shuffle_join_plan = capsys.readouterr().out.split("ShuffledHashJoin")
    assert "product_code" not in shuffle_join_plan and sorted(codes_df.collect()) == [
        ("0", 0),
        ("1", 1),
        ("2", 2),
    ]
