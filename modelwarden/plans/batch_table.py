"""Incrementally update the batch metrics table as new and late-arriving scores are logged."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_micros, when

from modelwarden.operators.batches import (
    BATCH_KEYS,
    compute_batch_metrics,
    number_stream_rows,
)
from modelwarden.operators.skew import find_hot_keys, salted_join
from modelwarden.plans.inputs import read_valid_scores
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.keyed_table import KeyedTable
from modelwarden.sources.schemas import to_ddl
from modelwarden.sources.tables import Inputs
from modelwarden.sources.workspace import resolve_output_folder, stage

_METRICS_SCHEMA = {
    "stream_id": "bigint",
    "batch_id": "bigint",
    "outcome": "string",
    "first_transaction_id": "bigint",
    "last_transaction_id": "bigint",
    "fraud_count": "bigint",
    "pr_auc": "double",
}
# Metadata that incremental loads use to select the batches to recompute and detect which of them changed.
_METADATA_SCHEMA = {
    "load_no": "int",
    "last_dt": "bigint",
    "logged_until": "bigint",
    "fingerprint": "string",
}


def get_batch_metrics_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/batch_metrics",
        to_ddl(_METRICS_SCHEMA | _METADATA_SCHEMA),
        BATCH_KEYS,
    )


def upsert_batch_metrics(
    table: KeyedTable,
    valid_scores: DataFrame,
    load_no: int,
    settings: Settings = DEFAULTS,
) -> None:
    """Update the table from all valid scores logged so far, upserting only new or changed batches."""
    existing = table.read()
    numbered = (
        number_stream_rows(valid_scores, ["logged_at"]).rows
        if table.is_new()
        else _get_rows_to_recompute(valid_scores, existing, settings)
    )
    agg_exprs = [
        "min_by(transaction_id, row_no) as first_transaction_id",
        "max_by(transaction_id, row_no) as last_transaction_id",
        "max(transaction_dt) as last_dt",
        "max(unix_micros(logged_at)) as logged_until",
        "sha2(string(sort_array(collect_list(transaction_id))), 256) as fingerprint",
    ]
    changed = (
        compute_batch_metrics(numbered, settings, list(map(expr, agg_exprs)))
        .join(
            existing.selectExpr(*BATCH_KEYS, "fingerprint as stored_fingerprint"),
            BATCH_KEYS,
            "left",
        )
        .filter("not fingerprint <=> stored_fingerprint")
        .selectExpr(
            "*",
            "if(stored_fingerprint is null, 'inserted', 'updated') as outcome",
            f"{load_no} as load_no",
        )
    )
    table.upsert(changed.select(*_METRICS_SCHEMA, *_METADATA_SCHEMA))


def _get_rows_to_recompute(
    valid_scores: DataFrame, existing: DataFrame, settings: Settings
) -> DataFrame:
    """Return each stream's numbered rows after the last batch that ends before its earliest new row."""
    [high_watermark] = existing.agg(F.max("logged_until")).first()
    is_new = (
        lit(True)
        if high_watermark is None
        else unix_micros("logged_at") >= high_watermark
    )
    first_new_dt = F.min(when(is_new, col("transaction_dt"))).alias("first_new_dt")
    streams = valid_scores.groupBy("stream_id").agg(
        count("*").alias("stream_rows"), first_new_dt
    )
    streams = streams.filter("first_new_dt is not null")
    hot_keys = find_hot_keys(valid_scores, "stream_id")
    unaffected = (
        salted_join(existing, streams, "stream_id", "inner", hot_keys)
        .filter("last_dt < first_new_dt")
        .groupBy("stream_id")
    )
    unaffected = unaffected.agg(
        count("*").alias("settled"), F.max("last_dt").alias("resume_dt")
    )
    resume_points = stage(
        streams.join(unaffected, "stream_id", "left").fillna({"settled": 0})
    )
    recent_scores = salted_join(
        valid_scores, resume_points, "stream_id", "inner", hot_keys
    )
    recent_scores = recent_scores.filter(
        "resume_dt is null or transaction_dt >= resume_dt"
    )
    numbered = number_stream_rows(
        recent_scores, ["logged_at", "stream_rows", "settled"]
    ).rows
    full_stream_cols = {
        "row_no": expr("row_no + stream_rows - group_rows"),
        "group_rows": col("stream_rows"),
    }
    return numbered.withColumns(full_stream_cols).filter(
        f"row_no >= settled * {settings.batch_size}"
    )


def update_batch_metrics_table(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    first_load_before: str = "2024-06-01",
) -> DataFrame:
    """Load the scores logged before a UTC date into `batch_metrics`, then all scores, and return the table.

    Late-arriving rows shift subsequent batch boundaries. `outcome` records whether the second load
    'inserted', 'updated' or 'kept' a batch. A scheduled job calls `upsert_batch_metrics` once per run instead.
    """
    table = get_batch_metrics_table(
        spark, resolve_output_folder(spark, output_dir, "update_batch_metrics_table")
    )
    valid_scores = read_valid_scores(spark, data)
    cutoff = datetime.fromisoformat(first_load_before).replace(tzinfo=UTC)
    upsert_batch_metrics(
        table, valid_scores.filter(col("logged_at") < cutoff), 1, settings
    )
    upsert_batch_metrics(table, valid_scores, 2, settings)
    return (
        table.read()
        .withColumn("outcome", expr("if(load_no = 2, outcome, 'kept')"))
        .select(*_METRICS_SCHEMA)
    )
