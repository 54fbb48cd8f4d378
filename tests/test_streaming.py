"""Test that streaming results are unaffected by micro-batch boundaries, restarts, and micro-batch replays."""

import math
from datetime import UTC, datetime
from pathlib import Path

import pytest

from modelwarden.settings import Settings
from modelwarden.sources.schemas import ARRIVAL_ORDER, MONITORED_FEATURES
from modelwarden.streaming import (
    feeds,
    live_monitoring,
    live_monitoring_sql,
    live_scoring,
    live_scoring_sql,
    monitors,
)
from tests import by_hand
from tests.support import (
    append_rows,
    assert_same_rows,
    connect_duckdb,
    select_columns,
    to_records,
    write_inputs,
)

CUTOFF_TIME = datetime(2024, 6, 10, tzinfo=UTC)


def is_early(row: dict) -> bool:
    """Return whether the row arrives before the restart.

    Stream 2 lags: all its rows arrive after the restart, although most were logged long before it.
    """
    return row["logged_at"] < CUTOFF_TIME and row["stream_id"] != 2


@pytest.fixture(scope="module")
def arrivals(awkward_rows):
    return by_hand.group_valid_scores_by_stream(
        awkward_rows["served_scores"], ARRIVAL_ORDER
    )


@pytest.fixture
def run_with_a_stop(spark, awkward_rows, tmp_path, monkeypatch):
    """Run a job on a table's early rows, delete its latest commits to simulate a crash, and restart on all rows."""
    monkeypatch.setattr(feeds, "FILE_ROWS", 400)

    def run(job, table: str = "served_scores", is_early=is_early):
        rows = awkward_rows[table]
        data = write_inputs(
            tmp_path / "in", **awkward_rows | {table: filter(is_early, rows)}
        )
        job(spark, data, tmp_path)
        for commits_dir in Path(tmp_path).glob("*/commits"):
            latest_commit = max(commits_dir.glob("[0-9]*")).name
            for name in (latest_commit, f".{latest_commit}.crc"):
                (commits_dir / name).unlink()
        append_rows(data, table, (row for row in rows if not is_early(row)))
        return job(spark, data, tmp_path)

    return run


def test_partial_batches_survive_restart(run_with_a_stop, awkward):
    result = run_with_a_stop(live_monitoring.live_batch_metrics)
    assert_same_rows(
        result, connect_duckdb(awkward).sql(live_monitoring_sql.ARRIVAL_BATCH_METRICS)
    )


def test_streaks_and_previous_moments_survive_restart(
    spark, run_with_a_stop, awkward, tmp_path
):
    expected = connect_duckdb(awkward).sql(live_monitoring_sql.ARRIVAL_STREAKS)
    assert_same_rows(run_with_a_stop(live_monitoring.live_rolling_monitor), expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/triggers").drop("micro_batch"),
        expected.filter("retrain_trigger"),
    )


def test_adwin_windows_survive_restart(run_with_a_stop, arrivals):
    expected = [
        (stream_id, signal, index, rows[index]["transaction_id"], window_size)
        for stream_id, rows in arrivals.items()
        for signal in ("error", *MONITORED_FEATURES)
        for index, window_size, _ in by_hand.adwin(
            by_hand.error(row) if signal == "error" else row[signal] for row in rows
        )
    ]
    assert sorted(
        run_with_a_stop(live_monitoring.live_adwin_alarms).collect()
    ) == sorted(expected)


def test_detector_triggers_are_logged_exactly_once(run_with_a_stop, arrivals):
    result = run_with_a_stop(live_monitoring.live_detector_triggers)
    expected = [
        batch | {"stream_id": stream_id}
        for stream_id, baseline in {1: 0.75, 2: 0.7, -3: 0.0}.items()
        for batch in by_hand.evaluate_detector_rule(arrivals[stream_id], baseline)
        if batch["retrain_trigger"]
    ]
    assert expected
    assert_same_rows(result, select_columns(expected, result.columns))


def test_buffered_rows_survive_restart_and_late_rows_are_counted(
    run_with_a_stop, arrivals, tmp_path
):
    expected, late_counts = [], {}
    for stream_id, rows in arrivals.items():
        max_event_time, accepted = -math.inf, []
        for row in rows:
            accepted += [row] * (row["transaction_dt"] >= max_event_time - 3_600)
            max_event_time = max(max_event_time, row["transaction_dt"])
        accepted, late_counts[stream_id] = by_hand.group_valid_scores_by_stream(
            accepted
        )[stream_id], len(rows) - len(accepted)
        alarms = by_hand.page_hinkley(map(by_hand.loss, accepted))
        expected += [
            (stream_id, index, accepted[index]["transaction_id"], direction)
            for index, direction, *_ in alarms
        ]
    assert sorted(
        run_with_a_stop(live_monitoring.live_loss_alarms).collect()
    ) == sorted(expected)
    assert {
        row["stream_id"]: row["too_late_rows"]
        for row in to_records(tmp_path / "late_rows")
    } == late_counts


def test_redelivered_row_is_ordered_after_rows_from_earlier_files(spark, tmp_path):
    def make_scores(stream_id: int, keys) -> list[dict]:
        base_row = {
            "stream_id": stream_id,
            "logged_at": CUTOFF_TIME,
            "score": 0.5,
            "is_fraud": 1,
        }
        return [base_row | {"transaction_id": key} for key in keys]

    data = write_inputs(tmp_path / "in", served_scores=make_scores(1, [12, 11, 10]))
    settings = Settings(batch_size=2)
    live_monitoring.live_batch_metrics(spark, data, tmp_path, settings)
    append_rows(data, "served_scores", make_scores(1, [10]) + make_scores(2, [2, 1]))
    published_df = live_monitoring.live_batch_metrics(spark, data, tmp_path, settings)
    assert sorted(row[:3] for row in published_df.collect()) == [
        (1, 0, 11),
        (1, 1, 10),
        (2, 0, 2),
    ]


def test_hot_stream_signals_are_spread_across_state_partitions(
    spark, awkward, tmp_path
):
    live_monitoring.live_adwin_alarms(spark, awkward, tmp_path)
    state_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/checkpoint")
        .where("key.stream_id = 1")
    )
    assert len({state.partition_id for state in state_df.collect()}) > 3


def test_rows_buffered_at_end_of_input_raise_pending_alarms(spark, tmp_path):
    base_row = {"stream_id": 1, "logged_at": CUTOFF_TIME, "score": 0.0}
    rows = [
        base_row | {"transaction_id": n, "transaction_dt": -n, "is_fraud": n // 40}
        for n in range(80)
    ]
    result = live_monitoring.live_loss_alarms(
        spark, write_inputs(tmp_path / "in", served_scores=rows), tmp_path
    )
    assert (
        result.collect() == [(1, 42, 37, "down")]
        and len(to_records(tmp_path / "pending_alarms")) == 1
    )


def test_daily_quality_includes_late_rows_and_ignores_duplicates(
    spark, run_with_a_stop, awkward, awkward_rows, tmp_path
):
    run_with_a_stop(
        live_monitoring.live_daily_quality,
        is_early=lambda row: row["transaction_id"] % 3,
    )
    append_rows(tmp_path / "in", "served_scores", awkward_rows["served_scores"][:500])
    result = live_monitoring.live_daily_quality(spark, tmp_path / "in", tmp_path)
    assert_same_rows(
        result, connect_duckdb(awkward).sql(live_monitoring_sql.DAILY_QUALITY)
    )


def test_late_arriving_export_does_not_overwrite_newer_records(
    run_with_a_stop, awkward, awkward_rows, tmp_path
):
    job = live_scoring.live_transaction_ingest
    lines = awkward_rows["transaction_lines"]
    result = to_records(
        run_with_a_stop(
            job, "transaction_lines", lambda line: line["file_name"] == "a.csv"
        )
    )
    assert_same_rows(
        result, connect_duckdb(awkward).sql(live_scoring_sql.LATEST_TRANSACTIONS)
    )
    valid_count = sum(row["record_count"] for row in result)
    assert valid_count + len(to_records(tmp_path / "quarantine")) == sum(
        line["line_no"] > 1 for line in lines
    )


def test_each_transaction_is_scored_once_with_initial_imputation_values(
    spark, awkward_rows, tmp_path
):
    def make_transaction(key: int, v1: float | None) -> dict:
        return {"transaction_id": key, "stream_id": 1, "transaction_dt": 0, "v1": v1}

    initial_rows = [make_transaction(1, 2.0), make_transaction(2, None)]
    data = write_inputs(
        tmp_path / "in",
        card_transactions=initial_rows,
        stored_models=awkward_rows["stored_models"],
    )
    live_scoring.live_enrich_and_score(spark, data, tmp_path)
    append_rows(
        data,
        "card_transactions",
        [*initial_rows, make_transaction(3, None), *[make_transaction(4, 0.0)] * 9],
    )
    scores = (
        live_scoring.live_enrich_and_score(spark, data, tmp_path)
        .toPandas()
        .sort_values("transaction_id")
    )
    assert list(scores["transaction_id"]) == [1, 2, 3, 4]
    assert scores["score"][:3].nunique() == 1 and scores["score"].nunique() == 2


def test_running_monitor_processes_new_files_in_landing_directory(spark, tmp_path):
    def make_scores(keys: range) -> list[dict]:
        return [
            {
                "transaction_id": key,
                "stream_id": 1,
                "logged_at": CUTOFF_TIME,
                "score": 0.5,
                "is_fraud": 1,
            }
            for key in keys
        ]

    data = write_inputs(tmp_path / "in", served_scores=make_scores(range(3)))
    metrics_df = monitors.batch_metrics(
        feeds.stream_table(spark, data, "served_scores"), Settings(batch_size=2)
    )
    query = feeds.build_append_writer(
        metrics_df, str(tmp_path), "batch_metrics"
    ).start()
    try:
        query.processAllAvailable()
        append_rows(data, "served_scores", make_scores(range(3, 7)))
        query.processAllAvailable()
    finally:
        query.stop()
    published_df = spark.read.parquet(f"{tmp_path}/batch_metrics").select(
        "batch_id", "last_transaction_id", "roc_auc"
    )
    assert sorted(published_df.collect()) == [(0, 1, None), (1, 3, None), (2, 5, None)]
