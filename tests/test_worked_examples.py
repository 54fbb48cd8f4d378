"""Tests with hand-computed expected values, and checks on the auxiliary tables that jobs write."""

import math
from statistics import fmean, pstdev

import pytest

from modelwarden.plans import ingest, monitoring, promotion, quality, splits
from modelwarden.sources.schemas import (
    CANDIDATE_MODELS,
    IDENTITY_SCHEMA,
    MONITORED_FEATURES,
    TRANSACTION_SCHEMA,
)
from tests.samples import make_export_lines, make_logistic_model
from tests.support import to_records, write_inputs


def make_transaction(transaction_id: int, is_fraud: int | None, **columns) -> dict:
    return {
        "transaction_id": transaction_id,
        "stream_id": 1,
        "transaction_dt": transaction_id,
        "is_fraud": is_fraud,
    } | columns


def write_scores(data_dir, num_rows: int, bad_batches: tuple[int, ...]) -> str:
    """Write served and shadow scores.

    The champion ranks perfectly except in `bad_batches`, where its ranking is inverted.
    One challenger is perfect throughout.
    """
    served_rows, shadow_rows = [], []
    for i in range(num_rows):
        is_fraud = int(i % 10 == 0)
        score_by_label = (0.6, 0.4) if i // 500 in bad_batches else (0.1, 0.9)
        served_rows.append(
            make_transaction(i, is_fraud, score=score_by_label[is_fraud], v1=i / 2)
        )
        shadow_rows.append(
            make_transaction(i, is_fraud)
            | dict.fromkeys(CANDIDATE_MODELS, 0.5)
            | {"random_forest": float(is_fraud)}
        )
    return write_inputs(data_dir, served_scores=served_rows, shadow_scores=shadow_rows)


@pytest.fixture(scope="module")
def two_bad_batches(tmp_path_factory):
    return write_scores(tmp_path_factory.mktemp("bad"), 27_800, bad_batches=(2, 53))


def test_validate_inputs_counts_each_issue_type_including_duplicates(spark, tmp_path):
    data = write_inputs(
        tmp_path,
        card_transactions=[
            make_transaction(*row)
            for row in [(1, 0), (1, 0), (2, None), (3, -1), (4, 1)]
        ],
        device_identities=[{"transaction_id": n} for n in (1, 1, 1, 9, 9)],
        served_scores=[
            make_transaction(n, 0, score=score)
            for n, score in [(1, 0.5), (1, 0.5), (2, math.nan), (4, 1), (8, 87)]
        ],
    )
    assert dict(ingest.validate_inputs(spark, data).collect()) == {
        "transaction_rows": 5,
        "repeated_transactions": 1,
        "pending_labels": 1,
        "invalid_labels": 1,
        "without_identity": 3,
        "never_scored": 1,
        "join_extra_rows": 4,
        "repeated_identities": 3,
        "orphan_identities": 2,
        "repeated_scores": 1,
        "invalid_scores": 2,
        "orphan_scores": 1,
    }


def test_schema_inference_widens_integers_to_double_for_nulls_and_string_for_text(
    spark, tmp_path
):
    # The duplicate header and the last two lines are intentionally invalid.
    header = "whole,gappy,ratio,stray"
    lines = [header, "1,NA,1e3,2", '"-2",7,5,n/a', header, "x,x", 'x,x,x,"x']
    data = write_inputs(tmp_path, transaction_lines=make_export_lines({"a.csv": lines}))
    assert sorted(ingest.infer_export_schema(spark, data).collect()) == [
        ("transaction", "gappy", "double", 2, 1, 0),
        ("transaction", "ratio", "double", 2, 0, 0),
        ("transaction", "stray", "string", 2, 0, 1),
        ("transaction", "whole", "bigint", 2, 0, 0),
    ]


def test_challenger_is_promoted_only_if_champion_stays_degraded(spark, tmp_path):
    data = write_scores(tmp_path, 4_200, bad_batches=(1, 4, 5, 6))
    assert sorted(
        promotion.shadow_promotion_backtest(spark, data).drop("stream_id").collect()
    ) == [
        (0, "champion", 1, False, None),
        (1, "champion", pytest.approx(0.1), True, None),
        (2, "champion", 1, False, None),
        (3, "champion", 1, False, None),
        (4, "champion", pytest.approx(0.1), True, "random_forest"),
        *((batch_id, "random_forest", 1, False, None) for batch_id in (5, 6, 7)),
    ]


def test_large_batch_sizes_mask_brief_degradation(spark, two_bad_batches):
    metrics_by_size = {
        batch_size: metrics
        for batch_size, *metrics in quality.batch_size_sweep(
            spark, two_bad_batches
        ).collect()
    }
    for batch_size, dropped_rows, pr_aucs, degraded_count in [
        (250, 50, [0.1] * 4 + [1] * 107, 4),
        (500, 300, [0.1] * 2 + [1] * 53, 2),
        (1_000, 800, [1 / 2 + 50 / 550] * 2 + [1] * 25, 2),
        (2_000, 1_800, [3 / 4 + 50 / 650] + [1] * 12, 0),
    ]:
        assert metrics_by_size[batch_size] == pytest.approx(
            [
                len(pr_aucs),
                dropped_rows,
                0,
                fmean(pr_aucs),
                pstdev(pr_aucs),
                degraded_count,
            ]
        )


def test_drift_report_triggers_on_feature_shift_in_third_degraded_batch(
    spark, tmp_path
):
    """The score depends only on `v1`, whose relationship to the label is inverted in batches 1 to 3.

    The count features double from batch 3 onward, but their weights cancel out.
    """
    transactions = []
    for i in range(10_000):
        is_fraud, batch_id = int(i % 10 == 0), (i - 7_000) // 500
        v1_by_label = (12, 11) if 1 <= batch_id <= 3 else (10, 13)
        transactions.append(
            make_transaction(i, is_fraud, v1=v1_by_label[is_fraud])
            | dict.fromkeys(["c1", "c2", "c3"], 1 + (batch_id >= 3))
        )
    model = make_logistic_model(1, -20.0, v1=1.0, c1=0.5, c2=-0.25, c3=-0.25)
    data = write_inputs(tmp_path, card_transactions=transactions, stored_models=[model])
    expected = {
        ("baseline", ""): 1 / 2 + 150 / 1_650,
        ("trigger", "3"): 1,
        ("feature_drift", "v1"): 2,
    }
    expected |= {("feature_drift", name): 1 for name in ("c1", "c2", "c3")}
    expected |= {
        ("pr_auc", str(batch_id)): value
        for batch_id, value in enumerate([1, 0.1, 0.1, 0.1, 1, 1])
    }
    report_rows = monitoring.drift_report_job(spark, data).collect()
    assert {
        (series, item): amount for series, item, amount in report_rows
    } == pytest.approx(expected)


def test_retrain_windows_are_clipped_to_stream_bounds(spark, two_bad_batches):
    assert sorted(promotion.retrain_windows(spark, two_bad_batches).collect()) == [
        (1, 2, "end", 0, 1_500, 2_500, 150, 100, True),
        (1, 2, "start", 0, 1_000, 2_000, 100, 100, True),
        (1, 53, "end", 22_000, 27_000, 27_800, 500, 80, True),
        (1, 53, "start", 21_500, 26_500, 27_500, 500, 100, True),
    ]


def test_training_sets_are_written_with_their_features(
    spark, two_bad_batches, tmp_path
):
    promotion.retrain_training_sets(spark, two_bad_batches, tmp_path)
    rows = to_records(tmp_path / "training_sets")
    assert sorted(row["row_no"] for row in rows) == [
        *range(2_500),
        *range(22_000, 27_800),
    ]
    assert set(MONITORED_FEATURES) < set(rows[0]) and all(
        row["v1"] == row["row_no"] / 2 for row in rows
    )


def test_numbered_scores_are_written_with_their_features(
    spark, two_bad_batches, tmp_path
):
    quality.assign_stream_batches(spark, two_bad_batches, tmp_path)
    batch_id_by_v1 = {
        row["v1"]: row["batch_id"] for row in to_records(tmp_path / "numbered_scores")
    }
    assert batch_id_by_v1 == {
        i / 2: i // 500 if i < 27_500 else None for i in range(27_800)
    }


def test_split_and_enriched_tables_preserve_all_columns(spark, tmp_path):
    transactions = [
        {
            "transaction_id": n,
            "stream_id": 1,
            "transaction_dt": -n,
            "is_fraud": 0,
            "c1": n,
        }
        for n in range(10)
    ]
    identities = [{"transaction_id": 4, "browser": "lynx"}]
    data = write_inputs(
        tmp_path / "in", card_transactions=transactions, device_identities=identities
    )
    splits.temporal_split(spark, data, tmp_path)
    ingest.enrich_with_identity(spark, data, tmp_path)
    split = to_records(tmp_path / "split")
    enriched = to_records(tmp_path / "enriched_transactions")
    assert set(TRANSACTION_SCHEMA) < set(split[0]) and {
        *TRANSACTION_SCHEMA,
        *IDENTITY_SCHEMA,
    } <= set(enriched[0])
    assert {row["c1"] for row in split if row["side"] == "holdout"} == {0, 1, 2}
    assert {row["c1"]: row["browser"] for row in enriched} == dict.fromkeys(
        range(10)
    ) | {4: "lynx"}


def test_malformed_identity_lines_are_quarantined(spark, tmp_path):
    # The last two lines are intentionally malformed.
    valid_line = "7" + "," * (len(IDENTITY_SCHEMA) - 1)
    lines = [",".join(IDENTITY_SCHEMA), valid_line, valid_line[:-1], "x" + valid_line]
    data = write_inputs(
        tmp_path / "in", identity_lines=make_export_lines({"a.csv": lines})
    )
    assert ingest.ingest_identity_csv(spark, data, tmp_path).count() == 1
    assert {
        row["line_no"]: row["line_text"] for row in to_records(tmp_path / "quarantine")
    } == {3: lines[2], 4: lines[3]}
