"""Test that stratified sampling preserves class proportions, is spread over time and is independent of input order."""

from collections import Counter
from statistics import mean

import pytest

from modelwarden.operators import splitting
from modelwarden.plans.splits import stratified_folds, stratified_sample
from modelwarden.settings import Settings
from tests.support import assert_same_rows, select_columns, to_records, write_inputs

SAMPLE_SETTINGS = Settings(sample_size=2_000)


@pytest.fixture(scope="module")
def training(awkward_rows):
    labelled_rows = [
        row for row in awkward_rows["card_transactions"] if row["is_fraud"] in (0, 1)
    ]
    labelled_rows.sort(key=lambda row: (row["transaction_dt"], row["transaction_id"]))
    return select_columns(
        labelled_rows[: int(0.7 * len(labelled_rows))],
        ["transaction_id", "transaction_dt", "is_fraud"],
    )


@pytest.fixture(scope="module")
def reordered(tmp_path_factory, awkward_rows):
    return write_inputs(
        tmp_path_factory.mktemp("reordered"),
        card_transactions=awkward_rows["card_transactions"][::-1],
    )


def test_sample_has_exact_size_and_preserves_fraud_rate(
    spark, awkward, reordered, training
):
    sample = to_records(stratified_sample(spark, awkward, SAMPLE_SETTINGS))
    assert len(sample) == 2_000
    assert (
        abs(
            sum(row["is_fraud"] for row in sample)
            - 2_000 * mean(row["is_fraud"] for row in training)
        )
        <= 0.5
    )
    assert Counter(tuple(row.values()) for row in sample) <= Counter(
        tuple(row.values()) for row in training
    )
    sample_mean_dt, training_mean_dt = (
        mean(row["transaction_dt"] for row in rows) for rows in (sample, training)
    )
    assert sample_mean_dt == pytest.approx(training_mean_dt, rel=0.05)
    assert_same_rows(stratified_sample(spark, reordered, SAMPLE_SETTINGS), sample)


def test_undersized_candidate_pool_is_expanded(spark, awkward, monkeypatch):
    expected = to_records(stratified_sample(spark, awkward, SAMPLE_SETTINGS))
    monkeypatch.setattr(splitting, "SHORTLIST_MARGIN", -5)
    assert_same_rows(stratified_sample(spark, awkward, SAMPLE_SETTINGS), expected)


def test_returns_all_rows_when_sample_size_exceeds_training_set(
    spark, awkward, training
):
    assert_same_rows(stratified_sample(spark, awkward), training)


def test_class_quotas_use_largest_remainder_with_ties_to_non_fraud():
    assert splitting.allocate_class_quotas({0: 92, 1: 8}, 10) == {0: 9, 1: 1}
    assert splitting.allocate_class_quotas({0: 95, 1: 5}, 10) == {0: 10, 1: 0}
    assert splitting.allocate_class_quotas({1: 40}, 10) == {1: 10}
