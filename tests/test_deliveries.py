"""Test that live monitor input is clustered by stream to minimize per-stream state access."""

from datetime import UTC, datetime

import pyarrow.parquet as pq

from modelwarden.streaming import feeds, live_monitoring
from tests.support import write_inputs


def test_files_are_clustered_by_stream(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "FILE_ROWS", 100)
    valid_row = {
        "score": 0.5,
        "is_fraud": 1,
        "logged_at": datetime(2024, 6, 10, tzinfo=UTC),
    }
    scores = [
        valid_row | {"transaction_id": i, "stream_id": i % 20} for i in range(600)
    ]
    live_monitoring.live_batch_metrics(
        spark, write_inputs(tmp_path / "in", served_scores=scores), tmp_path
    )
    streams_per_file = [
        pq.read_table(path)["stream_id"].unique()
        for path in tmp_path.glob("ordered/0*.parquet")
    ]
    assert 20 <= sum(map(len, streams_per_file)) < 20 + len(streams_per_file)


def test_range_partitioned_rows_are_sorted(spark):
    df = spark.range(200).selectExpr("id % 7 as stream_id", "id as transaction_id")
    assert feeds._range_partition_and_sort(df, df.columns).collect() == sorted(
        df.collect()
    )
