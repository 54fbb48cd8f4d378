"""Run online change detectors over numbered traffic and aggregate their alarms by batch.

A detector must process its series in order, but all other work can run in parallel. Rows are sorted and
packed into arrays block by block on the JVM. The blocks of each stream and signal are then fed in order
to one detector, so a task holds only a few blocks at a time. Very long streams are processed in multiple passes: the
detector state (a few hundred numbers) is checkpointed after each pass, so a failed task recomputes only that pass.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from modelwarden.functions.decisions import detector_trigger
from modelwarden.functions.signals import error_signal, loss_signal
from modelwarden.functions.values import floor_div, name_at, join_sorted_names
from modelwarden.kernels.detectors import Adwin, DriftDetector, PageHinkley
from modelwarden.operators.batches import BATCH_KEYS, in_full_batch
from modelwarden.operators.ordering import Numbered
from modelwarden.operators.skew import repartition_by_keys
from modelwarden.settings import Settings
from modelwarden.sources.workspace import new_scratch_folder, stage, write_table

# One pass covers about 270 million values per signal: a minute or two of work, and 4 GB for its task to sort.
BLOCK_ROWS = 1_024
BLOCKS_PER_PASS = 262_144
# Number of blocks unpacked at a time from an Arrow batch, which can hold thousands.
BLOCKS_PER_CHUNK = 128

_SERIES_KEYS = ["stream_id", "watch_no"]
_OUTPUT_SCHEMA = pa.schema(
    {
        "stream_id": pa.int64(),
        "watch_no": pa.int32(),
        "row_no": pa.int64(),
        "transaction_id": pa.int64(),
        "window_size": pa.int64(),
        "statistic": pa.float64(),
        "rising": pa.bool_(),
        "state": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class SignalMonitor:
    """A drift detector and the signal it monitors. `kind` is 'error', 'loss' or 'feature'."""

    kind: str
    signal: str
    values: Column
    detector: DriftDetector


def build_error_monitor(settings: Settings) -> SignalMonitor:
    return SignalMonitor(
        "error",
        "error",
        error_signal(settings.classification_threshold),
        Adwin(settings.adwin_delta),
    )


def build_loss_monitor(settings: Settings) -> SignalMonitor:
    detector = PageHinkley(settings.page_hinkley_delta, settings.page_hinkley_threshold)
    return SignalMonitor("loss", "loss", loss_signal(), detector)


def build_feature_monitors(
    features: Sequence[str], settings: Settings
) -> list[SignalMonitor]:
    return [
        SignalMonitor("feature", name, col(name), Adwin(settings.adwin_delta))
        for name in features
    ]


def build_all_monitors(
    features: Sequence[str], settings: Settings
) -> list[SignalMonitor]:
    return [
        build_error_monitor(settings),
        build_loss_monitor(settings),
        *build_feature_monitors(features, settings),
    ]


def find_alarms(
    numbered_df: DataFrame, monitors: Sequence[SignalMonitor], max_stream_rows: int
) -> DataFrame:
    """Return one row per alarm in `numbered_df`, whose streams must have at most `max_stream_rows` rows.

    Columns: `stream_id`, `watch_no`, `kind`, `signal`, `row_no`, `window_size`, `statistic`, `rising`,
    and `transaction_id`, which is null unless the input has that column.
    """
    min_stream_rows = min(monitor.detector.earliest_alarm for monitor in monitors)
    blocks = _pack_signal_blocks(
        numbered_df.where(col("group_rows") >= min_stream_rows), monitors
    )
    num_passes = math.ceil(max_stream_rows / (BLOCK_ROWS * BLOCKS_PER_PASS))
    if num_passes <= 1:
        return _extract_alarms(_run_detectors(blocks, monitors), monitors)

    blocks = blocks.withColumn(
        "leg", floor_div("first_row", BLOCK_ROWS * BLOCKS_PER_PASS)
    )
    blocks = stage(blocks.hint("rebalance", "leg"), partition_by="leg")
    checkpoint_dir = new_scratch_folder(numbered_df.sparkSession)
    states = None
    for pass_no in range(num_passes):
        results = _run_detectors(
            blocks.where(col("leg") == pass_no).drop("leg"), monitors, states
        )
        states = _extract_states(
            write_table(results, f"{checkpoint_dir}/leg={pass_no}")
        )
        states = states.join(
            blocks.where(col("leg") == pass_no + 1), "stream_id", "left_semi"
        )
    return _extract_alarms(
        numbered_df.sparkSession.read.parquet(checkpoint_dir).drop("leg"), monitors
    )


def _pack_signal_blocks(
    numbered_df: DataFrame, monitors: Sequence[SignalMonitor]
) -> DataFrame:
    """Return one row per stream, monitor and block of consecutive rows, with the signal values as an array."""
    signals = {
        f"{monitor.kind}_{monitor.signal}": monitor.values.cast("double")
        for monitor in monitors
    }
    id_columns = ["transaction_id"] if "transaction_id" in numbered_df.columns else []
    record = struct(
        "row_no", *id_columns, *(values.alias(name) for name, values in signals.items())
    )
    blocks = (
        numbered_df.select(
            "stream_id",
            floor_div("row_no", BLOCK_ROWS).alias("block"),
            record.alias("record"),
        )
        .groupBy("stream_id", "block")
        .agg(sort_array(collect_list("record")).alias("records"))
    )
    records = col("records")
    series = array(
        *(records[f"{monitor.kind}_{monitor.signal}"] for monitor in monitors)
    )
    return blocks.select(
        "stream_id",
        records[0]["row_no"].alias("first_row"),
        (records["transaction_id"] if id_columns else lit(None))
        .cast("array<bigint>")
        .alias("ids"),
        posexplode(series).alias("watch_no", "values"),
    )


def _run_detectors(
    blocks: DataFrame,
    monitors: Sequence[SignalMonitor],
    states: DataFrame | None = None,
) -> DataFrame:
    """For each stream and monitor, return one row per alarm and one row with the final detector state."""
    detectors = [monitor.detector for monitor in monitors]

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for [key], chunks in groupby(
            _iter_series_chunks(batches),
            lambda chunk: chunk.select(_SERIES_KEYS)[:1].to_pylist(),
        ):
            state = None
            for chunk in chunks:
                restored_state, values, ids = (
                    np.asarray(pc.list_flatten(chunk[name]))
                    for name in ("state", "values", "ids")
                )
                alarms, state = detectors[key["watch_no"]].feed(
                    restored_state if state is None else state, values
                )
                for alarm in alarms:
                    row_no = pc.min(chunk["first_row"]).as_py() + alarm.position
                    transaction_id = ids[alarm.position] if len(ids) else None
                    yield {
                        **key,
                        **alarm._asdict(),
                        "row_no": row_no,
                        "transaction_id": transaction_id,
                    }
            yield {**key, "state": state}

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(iter_records(batches), BLOCK_ROWS):
            yield pa.RecordBatch.from_pylist(list(records), _OUTPUT_SCHEMA)

    blocks = blocks.withColumn("state", lit(None).cast("array<double>"))
    if states is not None:
        blocks = blocks.unionByName(states, allowMissingColumns=True)
    # A restored state row has a null `first_row`, so it sorts before the blocks of its series.
    sorted_blocks = repartition_by_keys(blocks, *_SERIES_KEYS).sortWithinPartitions(
        *_SERIES_KEYS, "first_row"
    )
    return sorted_blocks.mapInArrow(detect, from_arrow_schema(_OUTPUT_SCHEMA))


def _iter_series_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted Arrow batches at series boundaries, into chunks of at most `BLOCKS_PER_CHUNK` blocks."""
    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in _SERIES_KEYS])
        boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield from (
                batch[i : min(i + BLOCKS_PER_CHUNK, end)]
                for i in range(start, end, BLOCKS_PER_CHUNK)
            )


def _extract_alarms(results: DataFrame, monitors: Sequence[SignalMonitor]) -> DataFrame:
    monitor_columns = {
        "kind": name_at([monitor.kind for monitor in monitors], "watch_no"),
        "signal": name_at([monitor.signal for monitor in monitors], "watch_no"),
    }
    return (
        results.where(col("row_no").isNotNull())
        .drop("state")
        .withColumns(monitor_columns)
    )


def _extract_states(results: DataFrame) -> DataFrame:
    return results.where(col("row_no").isNull()).select(
        "stream_id", "watch_no", "state"
    )


def find_batch_alarms(
    traffic: Numbered, monitors: Sequence[SignalMonitor], batch_size: int
) -> DataFrame:
    """Return the alarms raised within full batches."""
    full_batch_rows = traffic.rows.where(in_full_batch(batch_size)).drop(
        "transaction_id"
    )
    return find_alarms(full_batch_rows, monitors, traffic.longest)


def with_alerts(batches: DataFrame, alarms: DataFrame, batch_size: int) -> DataFrame:
    """Add alarm counts and drift flags to each batch.

    `detector_alert` is set by any error or loss alarm in the batch, while `error_drift` and `loss_drift` reflect
    only its last row. `alarmed_features` has one entry per feature alarm.
    """
    is_last_row = (col("row_no") + 1) % batch_size == 0
    is_error, is_loss, is_feature = (
        col("kind") == kind for kind in ("error", "loss", "feature")
    )
    alerts = alarms.groupBy(
        "stream_id", floor_div("row_no", batch_size).alias("batch_id")
    ).agg(
        count_if(is_error).alias("error_alarms"),
        count_if(is_loss).alias("loss_alarms"),
        bool_or(is_error & is_last_row).alias("error_drift"),
        bool_or(is_loss & is_last_row).alias("loss_drift"),
        collect_list(when(is_feature, col("signal"))).alias("alarmed_features"),
    )
    defaults = {
        "error_alarms": 0,
        "loss_alarms": 0,
        "error_drift": False,
        "loss_drift": False,
    }
    joined = batches.join(alerts, BATCH_KEYS, "left").fillna(defaults)
    return with_alert_summary(
        joined.withColumn("alarmed_features", coalesce("alarmed_features", array()))
    )


def alert_aggregates() -> list[Column]:
    """Return aggregate expressions that build the alarm columns of `with_alerts` from per-signal, per-batch rows."""
    feature_alarms_sql = "if(kind = 'feature', array_repeat(signal, int(alarms)), null)"
    return [
        *(
            expr(f"sum(if(kind = '{kind}', alarms, 0)) as {kind}_alarms")
            for kind in ("error", "loss")
        ),
        *(
            expr(f"bool_or(kind = '{kind}' and ends_in_alarm) as {kind}_drift")
            for kind in ("error", "loss")
        ),
        expr(f"flatten(collect_list({feature_alarms_sql})) as alarmed_features"),
    ]


def with_alert_summary(batches: DataFrame) -> DataFrame:
    """Derive the batch-level `detector_alert` flag and the feature drift summary from a batch's alarms."""
    features = array_distinct("alarmed_features")
    return batches.withColumns(
        {
            "detector_alert": expr("error_alarms + loss_alarms > 0"),
            "feature_alarms": size("alarmed_features").cast("bigint"),
            "feature_drift_count": size(features).cast("bigint"),
            "feature_drifts": join_sorted_names(features),
        }
    )


def with_detector_trigger(batches: DataFrame, settings: Settings) -> DataFrame:
    trigger = detector_trigger(settings.drop_threshold, settings.min_drifting_features)
    return batches.withColumn("retrain_trigger", trigger)


def apply_detector_rule(
    batches: DataFrame, traffic: Numbered, features: Sequence[str], settings: Settings
) -> DataFrame:
    """Apply the detector retraining rule to the `rated_batches` of `traffic`, monitoring errors, loss and `features`."""
    alarms = find_batch_alarms(
        traffic, build_all_monitors(features, settings), settings.batch_size
    )
    return with_detector_trigger(
        with_alerts(batches, alarms, settings.batch_size), settings
    )
