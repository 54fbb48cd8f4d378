"""Test that the all-feature drift scan keeps the wide transaction rows out of the identity join."""

from modelwarden.plans import shifts
from modelwarden.sources.schemas import IDENTITY_SCHEMA


def test_transaction_and_identity_features_are_scanned_separately(
    spark, awkward, monkeypatch
):
    features_per_call = []
    feature_shifts = shifts.feature_shifts
    monkeypatch.setattr(
        shifts,
        "feature_shifts",
        lambda *args: features_per_call.append(args[1]) or feature_shifts(*args),
    )
    shifts.all_feature_drift_scan(spark, awkward)
    assert [
        {name in IDENTITY_SCHEMA for name in features} for features in features_per_call
    ] == [{False}, {True}]
