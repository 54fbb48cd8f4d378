"""Run the streaming monitors over the available score log files and return their output.

Each job stores its checkpoints and tables in the output folder. When rerun with the same folder, it reads
only new files and orders their rows after all previously processed rows. To monitor a landing folder
continuously, start the same monitor on `feeds.stream_table` with a trigger of your choice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, unix_seconds, when

from modelwarden.functions.signals import (
    error_signal,
    has_valid_label_and_score,
    loss_signal,
)
from modelwarden.functions.values import SECONDS_PER_DAY, floor_div
from modelwarden.operators.detectors import build_error_monitor, build_feature_monitors
from modelwarden.plans.inputs import read_current_baselines
from modelwarden.session import ROCKSDB_STATE_OPTIONS, configured
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.keyed_table import KeyedTable
from modelwarden.sources.schemas import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORIGIN,
    MONITORED_FEATURES,
)
from modelwarden.sources.tables import Inputs
from modelwarden.sources.workspace import (
    resolve_output_folder,
    write_table,
    write_tables,
)
from modelwarden.streaming import feeds, loss_monitor, monitors


def _run_on_score_log(
    spark: SparkSession,
    data: Inputs,
    folder: str,
    job: feeds.StreamJob,
    features: bool = True,
) -> None:
    """Run `job` on the valid score log rows, sorting each delivery by stream and then by arrival order.

    Monitor state is keyed by stream, so this loads and saves it about once per delivery rather than in every micro-batch.
    """
    score_log = feeds.stream_table(
        spark, data, "served_scores", trigger_bytes=None
    ).filter(has_valid_label_and_score())
    feeds.run_in_order(
        score_log if features else score_log.drop(*MONITORED_FEATURES),
        ["stream_id", *ARRIVAL_ORDER],
        folder,
        job,
    )


def live_batch_metrics(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append quality metrics to `batch_metrics` whenever a stream completes a batch of scores."""
    folder = resolve_output_folder(spark, output_dir, "live_batch_metrics")

    def build_writer(scores: DataFrame):
        return feeds.build_append_writer(
            monitors.batch_metrics(scores, settings), folder, "batch_metrics"
        )

    _run_on_score_log(spark, data, folder, build_writer, features=False)
    return spark.read.parquet(f"{folder}/batch_metrics")


def live_rolling_monitor(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the streak rule to each completed batch using the saved baselines. Appends to `batches` and `triggers`."""
    folder = resolve_output_folder(spark, output_dir, "live_rolling_monitor")
    baselines = read_current_baselines(spark, data)

    def write_micro_batch(completed_batches: DataFrame, micro_batch_id: int) -> None:
        batches = write_table(
            completed_batches, f"{folder}/batches/micro_batch={micro_batch_id}"
        )
        write_table(
            batches.filter("retrain_trigger"),
            f"{folder}/triggers/micro_batch={micro_batch_id}",
        )

    def build_writer(scores: DataFrame):
        batches = monitors.streaks(scores, baselines, MONITORED_FEATURES, settings)
        return feeds.build_checkpointed_writer(batches, folder).foreachBatch(
            write_micro_batch
        )

    _run_on_score_log(spark, data, folder, build_writer)
    return spark.read.parquet(f"{folder}/batches").drop("micro_batch")


def live_adwin_alarms(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ADWIN on each stream's prediction errors and monitored features. Appends to `alarms`."""
    folder = resolve_output_folder(spark, output_dir, "live_adwin_alarms")
    signal_monitors = [
        build_error_monitor(settings),
        *build_feature_monitors(MONITORED_FEATURES, settings),
    ]

    def build_writer(scores: DataFrame):
        return feeds.build_append_writer(
            monitors.detect_alarms(scores, signal_monitors), folder, "alarms"
        )

    _run_on_score_log(spark, data, folder, build_writer)
    return spark.read.parquet(f"{folder}/alarms")


def live_detector_triggers(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append to `triggers` when the detectors confirm a batch's PR-AUC drop from its stream's saved baseline."""
    folder = resolve_output_folder(spark, output_dir, "live_detector_triggers")
    baselines = read_current_baselines(spark, data)

    def write_micro_batch(alerts: DataFrame, micro_batch_id: int) -> None:
        # Write the alerts first, because the detectors save their state only if all their output is consumed.
        saved_alerts = write_table(
            alerts, f"{folder}/signal_alerts/micro_batch={micro_batch_id}"
        )
        write_table(
            monitors.find_triggered_batches(saved_alerts, baselines, settings),
            f"{folder}/triggers/micro_batch={micro_batch_id}",
        )

    def build_writer(scores: DataFrame):
        alerts = monitors.detect_signal_alerts(scores, MONITORED_FEATURES, settings)
        return feeds.build_checkpointed_writer(alerts, folder).foreachBatch(
            write_micro_batch
        )

    _run_on_score_log(spark, data, folder, build_writer)
    return spark.read.parquet(f"{folder}/triggers").drop("micro_batch")


def live_loss_alarms(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run Page-Hinkley on each stream's log-loss in event-time order, buffering rows to allow for late arrivals.

    Appends final alarms, which no later row can change, to `alarms`. On stopping, writes `pending_alarms` for
    the rows still buffered and each stream's dropped row count to `late_rows`. Returns final and pending alarms.
    """
    folder = resolve_output_folder(spark, output_dir, "live_loss_alarms")

    def build_writer(scores: DataFrame):
        return feeds.build_append_writer(
            loss_monitor.detect_final_alarms(scores, settings), folder, "alarms"
        )

    with configured(spark, ROCKSDB_STATE_OPTIONS):
        _run_on_score_log(spark, data, folder, build_writer, features=False)
        state_tables = write_tables(
            spark,
            folder,
            pending_alarms=loss_monitor.pending_alarms(
                spark, f"{folder}/checkpoint", settings
            ),
            late_rows=loss_monitor.progress(spark, f"{folder}/checkpoint").select(
                "stream_id", "too_late_rows"
            ),
        )
    return spark.read.parquet(f"{folder}/alarms").unionByName(
        state_tables["pending_alarms"]
    )


def live_daily_quality(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate fraud, error and loss metrics per stream and day, upserting changed days into `daily_quality`.

    Transactions are deduplicated without a watermark, so their IDs stay in state indefinitely. Use the RocksDB
    state store, as `build_session` does, to keep them off the heap.
    """
    folder = resolve_output_folder(spark, output_dir, "live_daily_quality")
    scores = feeds.stream_in_bulk(spark, data, "served_scores").drop(
        *MONITORED_FEATURES
    )
    delay_seconds = (
        unix_seconds("logged_at") - EVENT_TIME_ORIGIN - col("transaction_dt")
    )
    daily_metrics = (
        scores.dropDuplicates(["transaction_id"])
        .groupBy(
            "stream_id", floor_div("transaction_dt", SECONDS_PER_DAY).alias("day_no")
        )
        .agg(
            count("*").alias("row_count"),
            count_if(delay_seconds > settings.lateness).alias("late_count"),
            count_if(has_valid_label_and_score()).alias("usable_count"),
            count_if(has_valid_label_and_score() & (col("is_fraud") == 1)).alias(
                "fraud_count"
            ),
            count_if(
                has_valid_label_and_score()
                & (error_signal(settings.classification_threshold) == 1)
            ).alias("error_count"),
            avg(when(has_valid_label_and_score(), loss_signal())).alias("avg_loss"),
        )
    )
    table = KeyedTable(
        spark, f"{folder}/daily_quality", daily_metrics.schema, ["stream_id", "day_no"]
    )
    feeds.run_available_now(
        feeds.build_checkpointed_writer(daily_metrics, folder)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )
    return table.read()
