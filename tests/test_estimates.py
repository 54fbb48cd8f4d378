"""Test that the approximate jobs stay within their documented error bounds."""

import pytest

from modelwarden.plans import profiles, scoring
from modelwarden.plans.inputs_sql import (
    JOINED,
    LABELLED,
    NUMERIC_FEATURES,
    STRING_COLUMNS,
    number,
    unpivot_features_sql,
)
from modelwarden.plans.scoring_sql import EXACT_HISTORY_QUALITY
from tests.support import connect_duckdb, to_records, write_inputs


@pytest.fixture(scope="module")
def varied(tmp_path_factory, awkward_rows):
    """Write the edge-case rows plus enough distinct, long-tailed values to force sketch compression."""
    extra_rows = [
        {"transaction_id": -n, "stream_id": 1, "is_fraud": 0, "transaction_dt": 9 * n}
        | {
            "transaction_amt": 1.0001 ** (n * 7_919 % 150_001),
            "card_token": str(n % 90_000),
        }
        for n in range(150_000)
    ]
    tables = awkward_rows | {
        "card_transactions": awkward_rows["card_transactions"] + extra_rows
    }
    return write_inputs(tmp_path_factory.mktemp("varied"), **tables)


def run_validation_query(input_dir: str, result_df, query: str) -> list[dict]:
    """Run a DuckDB query with the job output registered as `result`, asserting equal, nonzero row counts."""
    connection = connect_duckdb(input_dir)
    table = result_df.toArrow()
    connection.register("result", table)
    rows = to_records(connection.sql(query))
    assert len(rows) == len(table) > 0
    return rows


def test_median_rank_error_is_within_tenth_of_percent(spark, varied):
    query = f"""
        select feature, present_count, median_value, count(value) as count,
            greatest(count(*) filter (value < median_value), count(*) filter (value > median_value)) as larger_side
        from {unpivot_features_sql(LABELLED, "stream_id", NUMERIC_FEATURES)} left join result using (feature) group by all"""
    for row in run_validation_query(
        varied, profiles.approx_numeric_medians(spark, varied), query
    ):
        assert row["present_count"] == row["count"] and (
            row["median_value"] is None
        ) == (row["count"] == 0)
        assert row["larger_side"] <= 0.501 * row["count"] + 1


def test_quartile_rank_error_is_within_one_percent(spark, varied):
    within_bounds = " and ".join(
        f"count(*) filter (amount < {name}) <= ({quantile} + 0.01) * count(*) + 1"
        f" and count(*) filter (amount > {name}) <= (1.01 - {quantile}) * count(*) + 1"
        for name, quantile in profiles.AMOUNT_QUARTILES.items()
    )
    query = f"""
        select {within_bounds} and (count(*), min(amount), max(amount)) = any_value((amount_count, amount_min, amount_max)) ok
        from (
            select *, floor(transaction_dt / 604800) as week_no, {number("transaction_amt")} as amount
            from card_transactions)
        left join result using (stream_id, week_no) where amount is not null group by stream_id, week_no"""
    assert all(
        row["ok"]
        for row in run_validation_query(
            varied, profiles.approx_amount_quantiles(spark, varied), query
        )
    )


def test_distinct_counts_are_within_five_percent(spark, varied):
    query = f"""
        with cells as (
            select floor(transaction_dt / 604800) as week_no, unnest({STRING_COLUMNS}) as column_name,
                coalesce(unnest([{", ".join(STRING_COLUMNS)}]), 'UNKNOWN') as value
            from {JOINED}),
        exact as (
            select column_name, week_no, count(*) as rows, count(distinct value) as in_week,
                sum(count(distinct value) filter (is_first)) over (partition by column_name order by week_no) as so_far
            from (select *, week_no = min(week_no) over (partition by column_name, value) as is_first from cells)
            group by column_name, week_no)
        from exact left join result using (column_name, week_no)"""
    for row in run_validation_query(
        varied, profiles.approx_category_cardinality(spark, varied), query
    ):
        assert row["row_count"] == row["rows"]
        assert row["distinct_in_week"] == pytest.approx(row["in_week"], rel=0.05)
        assert row["distinct_so_far"] == pytest.approx(int(row["so_far"]), rel=0.05)


def test_approx_history_baseline_is_close_to_exact(spark, awkward):
    [estimate] = to_records(scoring.approx_history_baseline(spark, awkward))
    assert [pytest.approx(estimate, abs=0.002)] == to_records(
        connect_duckdb(awkward).sql(EXACT_HISTORY_QUALITY)
    )


def test_approx_jobs_handle_empty_tables(spark, empty):
    assert sorted(profiles.approx_numeric_medians(spark, empty).collect()) == [
        (name, 0, None) for name in NUMERIC_FEATURES
    ]
    assert profiles.approx_amount_quantiles(spark, empty).count() == 0
    assert profiles.approx_category_cardinality(spark, empty).count() == 0
    assert scoring.approx_history_baseline(spark, empty).count() == 0
