"""Test that the micro-batch identity lookup returns all matches and prunes the scan."""

import pytest

from modelwarden.operators.enrichment import lookup_identities
from modelwarden.sources.workspace import create_small_df, stage


def make_ids_df(spark, ids):
    return stage(
        create_small_df(
            spark,
            [{"transaction_id": txn_id} for txn_id in ids],
            "transaction_id bigint",
        )
    )


@pytest.mark.parametrize(
    "wanted", [[], [4], [4, 4, 5], [2, *range(900, 1_010)], [-(2**63), 0, 2**63 - 1]]
)
def test_lookup_returns_all_matching_identities(spark, wanted):
    known_ids = [-(2**63), 4, *range(0, 1_000, 2), 2**63 - 1]
    matched_df = lookup_identities(
        make_ids_df(spark, wanted), make_ids_df(spark, known_ids)
    )
    assert sorted(row.transaction_id for row in matched_df.collect()) == sorted(
        txn_id for txn_id in known_ids if txn_id in wanted
    )


def test_late_transaction_does_not_widen_scan_range(spark, capsys):
    lookup_identities(
        make_ids_df(spark, [2, 990, 991, 999]), make_ids_df(spark, range(1_000))
    ).explain("formatted")
    pushed_filters = "".join(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "LessThanOrEqual(transaction_id,2)" in pushed_filters
        and "GreaterThanOrEqual(transaction_id,990)" in pushed_filters
    )
