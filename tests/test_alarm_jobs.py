"""Test the online drift detection jobs against row-by-row reference implementations."""

from collections import Counter
from itertools import product

import pytest

from modelwarden.operators.coarse_alarms import find_coarse_alarms
from modelwarden.operators.detectors import build_error_monitor, build_loss_monitor
from modelwarden.plans import alarms, inputs_sql, monitoring, shifts_sql
from modelwarden.settings import DEFAULTS
from tests import by_hand
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    select_columns,
    to_records,
    write_inputs,
)


@pytest.fixture(scope="module")
def streams(awkward_rows):
    return by_hand.group_valid_scores_by_stream(awkward_rows["served_scores"])


@pytest.fixture(scope="module")
def batches(streams):
    evaluated_batches = [
        {"stream_id": stream_id} | batch
        for stream_id, rows in streams.items()
        for batch in by_hand.evaluate_detector_rule(
            rows, by_hand.average_precision(rows)
        )
    ]
    assert {batch["retrain_trigger"] for batch in evaluated_batches} == {False, True}
    return evaluated_batches


def assert_rows_match_tuples(result_df, expected: list[tuple]) -> None:
    assert expected
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


def test_error_adwin_alarms_match_reference(spark, awkward, streams):
    expected = [
        (stream_id, position, rows[position]["transaction_id"], window_size, mean)
        for stream_id, rows in streams.items()
        for position, window_size, mean in by_hand.adwin(map(by_hand.error, rows))
    ]
    assert_rows_match_tuples(alarms.error_adwin_alarms(spark, awkward), expected)


@pytest.mark.parametrize(
    "job", [alarms.batch_detector_alerts, alarms.drift_signal_series]
)
def test_batch_alarms_match_reference(spark, awkward, batches, job):
    result_df = job(spark, awkward)
    assert_same_rows(result_df, select_columns(batches, result_df.columns))


def test_trigger_events_are_returned_and_logged(spark, awkward, batches, tmp_path):
    result_df = alarms.detector_trigger_events(spark, awkward, tmp_path)
    assert_same_rows(
        result_df,
        select_columns(
            (batch for batch in batches if batch["retrain_trigger"]), result_df.columns
        ),
    )
    assert_same_rows(tmp_path / "trigger_events", result_df)


def test_feature_alarm_counts_match_reference(spark, awkward, batches):
    alarm_counts = Counter(
        name for batch in batches for name in batch["alarmed_features"]
    )
    batch_counts = Counter(
        name for batch in batches for name in set(batch["alarmed_features"])
    )
    ranked = enumerate(
        sorted(alarm_counts, key=lambda name: (-alarm_counts[name], name)), start=1
    )
    assert_rows_match_tuples(
        alarms.feature_alarm_counts(spark, awkward),
        [(name, alarm_counts[name], batch_counts[name], rank) for rank, name in ranked],
    )


def test_detector_rule_sweep_matches_reference(spark, awkward, batches):
    expected = []
    for drop_percent, min_drift_count in product(range(5, 51, 5), range(1, 11)):
        drifted_batches = (
            batch
            for batch in batches
            if batch["detector_alert"]
            or batch["feature_drift_count"] >= min_drift_count
        )
        triggered_ids = [
            batch["stream_id"]
            for batch in drifted_batches
            if batch["relative_pr_auc_drop"] >= drop_percent / 100
        ]
        expected.append(
            (drop_percent, min_drift_count, len(triggered_ids), len(set(triggered_ids)))
        )
    assert_rows_match_tuples(alarms.detector_rule_sweep(spark, awkward), expected)


def test_adwin_sweep_matches_reference(spark, awkward, streams):
    expected = []
    for delta_ppm in (500, 2_000, 5_000, 10_000, 20_000):
        alarm_counts = [
            len(by_hand.adwin(map(by_hand.error, rows), delta_ppm / 1e6))
            for rows in streams.values()
        ]
        expected.append((delta_ppm, sum(alarm_counts), sum(map(bool, alarm_counts))))
    assert_rows_match_tuples(alarms.adwin_delta_sweep(spark, awkward), expected)


def test_page_hinkley_sweep_matches_reference(spark, awkward, streams):
    expected = []
    for delta_permille, threshold in product((1, 10, 50), (5, 15, 30, 60, 100)):
        alarms_by_stream = [
            by_hand.page_hinkley(
                map(by_hand.loss, rows), delta_permille / 1e3, threshold
            )
            for rows in streams.values()
        ]
        directions = [
            alarm[1] for stream_alarms in alarms_by_stream for alarm in stream_alarms
        ]
        expected.append(
            (
                delta_permille,
                threshold,
                len(directions),
                directions.count("up"),
                sum(map(bool, alarms_by_stream)),
            )
        )
    assert_rows_match_tuples(alarms.page_hinkley_sweep(spark, awkward), expected)


def test_run_summary_covers_rolling_and_detector_rules(
    spark, awkward, streams, batches
):
    rolling_triggers = to_records(
        connect_duckdb(awkward).sql(shifts_sql.STREAKS).filter("retrain_trigger")
    )
    expected = []
    for stream_id, rows in streams.items():
        stream_batches = [batch for batch in batches if batch["stream_id"] == stream_id]
        rolling_ids = {
            batch["batch_id"]
            for batch in rolling_triggers
            if batch["stream_id"] == stream_id
        }
        detector_ids = {
            batch["batch_id"] for batch in stream_batches if batch["retrain_trigger"]
        }
        pr_aucs = by_hand.average_precision(rows), (
            stream_batches[-1]["pr_auc"] if stream_batches else None
        )
        trigger_counts = (
            len(rolling_ids),
            len(detector_ids),
            len(rolling_ids & detector_ids),
        )
        first_triggers = min(rolling_ids, default=None), min(detector_ids, default=None)
        expected.append(
            (
                stream_id,
                len(rows),
                len(stream_batches),
                *pr_aucs,
                *trigger_counts,
                *first_triggers,
            )
        )
    assert_rows_match_tuples(alarms.stream_run_summary(spark, awkward), expected)


def test_detector_monitor_job_matches_reference(spark, awkward, tmp_path):
    holdout_query = f"""
        with recursive {inputs_sql.scoring_ctes(inputs_sql.LABELLED, inputs_sql.FIRST_MODEL)}
        select score, is_fraud, map(list(feature), list(value)) as inputs
        from {inputs_sql.time_split_sql(inputs_sql.LABELLED)} natural join scores natural join filled
        where row_no >= train_rows and feature != 'transaction_dt' group by row_no, score, is_fraud order by row_no"""
    rows = [
        row | dict(row["inputs"])
        for row in to_records(connect_duckdb(awkward).sql(holdout_query))
    ]
    expected = by_hand.evaluate_detector_rule(
        rows, by_hand.average_precision(rows), list(dict(rows[0]["inputs"]))
    )
    triggers = [batch for batch in expected if batch["retrain_trigger"]]

    for batch in expected:
        batch |= by_hand.compute_secondary_metrics(
            rows[batch["rows_seen"] - 500 : batch["rows_seen"]]
        )

    result_df = monitoring.detector_monitor_job(spark, awkward, tmp_path)
    assert_same_rows(result_df, select_columns(expected, result_df.columns))
    events = to_records(tmp_path / "trigger_events")
    assert_same_rows(
        select_columns(events, ["batch_idx", "feature_drifts"]),
        select_columns(triggers, ["batch_idx", "feature_drifts"]),
    )
    assert {event["promotion"] for event in events} == {"retained"}
    drift_counts = {
        row["feature"]: row["drift_count"]
        for row in to_records(tmp_path / "feature_alarms")
    }
    assert drift_counts == Counter(
        name for batch in expected for name in batch["alarmed_features"]
    )
    [summary] = to_records(tmp_path / "summary")
    assert (
        summary["stream_rows"],
        summary["trigger_count"],
        summary["promotion_count"],
    ) == (len(rows), len(events), 0)


@pytest.mark.parametrize(
    "job",
    [
        alarms.stream_run_summary,
        alarms.approx_whole_traffic_alarms,
        monitoring.detector_monitor_job,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_adwin_cut_scan_on_step_plateau_and_constant_series(spark, tmp_path):
    def make_row(i: int) -> dict:
        base_row = {
            "transaction_id": i,
            "stream_id": 1,
            "transaction_dt": 0,
            "score": 0.5,
            "is_fraud": 0,
        }
        feature_values = {
            "c1": i // 100 if i < 200 else None,
            "c2": 7.7 * (100 <= i < 200),
            "c3": 1e17 / 3,
        }
        return base_row | feature_values | {"d1": i if i < 9 else None}

    result_df = alarms.adwin_cut_scan(
        spark, write_inputs(tmp_path, served_scores=map(make_row, range(300)))
    )
    step, plateau, constant = (
        result_df.sort("feature").drop("stream_id", "feature").collect()
    )
    assert step == (200, 109, 100, pytest.approx(0.48788, abs=1e-5))
    assert (plateau["best_split"], constant) == (100, (300, 0, None, None))


def test_first_coarse_alarm_fires_shortly_after_change_point(spark, tmp_path):
    def make_row(i: int) -> dict:
        is_fraud = i % (25 if i < 12_000 else 3) == 0
        base_row = {"transaction_id": i, "stream_id": i % 50, "transaction_dt": i // 3}
        return base_row | {
            "score": None if i % 1_001 == 0 else 0.1,
            "is_fraud": int(is_fraud),
        }

    input_dir = write_inputs(tmp_path, served_scores=map(make_row, range(20_000)))
    alarm_rows = to_records(
        alarms.approx_whole_traffic_alarms(spark, input_dir).orderBy("row_no")
    )
    for signal in ("error", "loss"):
        first_alarm = next(
            alarm for alarm in alarm_rows if alarm["signal_name"] == signal
        )
        assert (
            first_alarm["direction"] == "up" and 4_000 <= first_alarm["last_dt"] < 4_100
        )


@pytest.mark.parametrize("quiet_rows", [100_000, 10_000_000])
def test_short_burst_is_detected_after_long_stable_period(spark, quiet_rows):
    scores_df = spark.range(-quiet_rows, 5_000).selectExpr(
        "floor(id / 50) as transaction_dt",
        "0.1D as score",
        "int(id % if(id between 0 and 499, 3, 25) = 0) as is_fraud",
    )
    alarms_df = find_coarse_alarms(
        scores_df,
        [build_error_monitor(DEFAULTS), build_loss_monitor(DEFAULTS)],
        DEFAULTS.slice_seconds,
    )
    assert dict(alarms_df.groupBy("signal").min("first_dt").collect()) == {
        "error": 0,
        "loss": 0,
    }


def test_alarms_are_independent_of_arrow_batch_size(spark, awkward):
    expected = to_records(alarms.feature_adwin_alarms(spark, awkward))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert_same_rows(alarms.feature_adwin_alarms(spark, awkward), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
