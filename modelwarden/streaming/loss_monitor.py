"""Streaming Page-Hinkley drift detection on each stream's log-loss in event-time order.

A row is buffered until its stream's maximum event time is more than `lateness` ahead of it, after which no earlier row
is accepted. Spark's watermark is shared by all streams and advances only between micro-batches, so using it would make
the alarms depend on micro-batch boundaries.

Buffered rows are stored in map state keyed by time slot, so a micro-batch touches only the slots that receive rows or
close. This state requires the RocksDB state store.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from modelwarden.kernels.detectors import DriftDetector
from modelwarden.operators.detectors import build_loss_monitor
from modelwarden.settings import Settings
from modelwarden.streaming.keyed_state import GroupInput, pack_and_group_scores

SLOT_SECONDS = 30

_ALARM_SCHEMA = (
    "stream_id bigint, fed_no bigint, transaction_id bigint, direction string"
)
_PROGRESS_SCHEMA = (
    "fed_rows bigint, too_late_rows bigint, clock bigint, test array<double>"
)
_ROW_DTYPE = np.dtype(
    [("transaction_id", "i8"), ("transaction_dt", "i8"), ("loss", "f8")]
)


class _LossProcessor(StatefulProcessor):
    def __init__(
        self,
        unpack: Callable[[int, Iterable[pd.DataFrame]], GroupInput],
        detector: DriftDetector,
        lateness: int,
    ):
        self.unpack = unpack
        self.detector = detector
        self.lateness = lateness

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.progress = handle.getValueState("progress", _PROGRESS_SCHEMA)
        self.waiting = handle.getMapState("waiting", "slot bigint", "rows binary")

    def handleInputRows(
        self, key: tuple, frames: Iterable[pd.DataFrame], timerValues
    ) -> Iterator[pd.DataFrame]:
        stream_id, lane = key
        new_rows = self.unpack(lane, frames).rows
        event_times = new_rows["transaction_dt"]
        processed_count, dropped_count, max_event_time, detector_state = (
            self.progress.get() or (0, 0, event_times[0], [])
        )
        running_max = np.maximum(np.maximum.accumulate(event_times), max_event_time)
        accepted = _sort_by_event_time(
            new_rows[event_times >= running_max - self.lateness][
                list(_ROW_DTYPE.names)
            ].astype(_ROW_DTYPE)
        )
        for rows in self._release(
            accepted, int(running_max[-1] - self.lateness) // SLOT_SECONDS
        ):
            alarm_frames, processed_count, detector_state = _update_detector(
                self.detector, stream_id, rows, processed_count, detector_state
            )
            yield from alarm_frames
        self.progress.update(
            (
                processed_count,
                dropped_count + len(new_rows) - len(accepted),
                int(running_max[-1]),
                detector_state,
            )
        )

    def _release(
        self, accepted: np.ndarray, first_open_slot: int
    ) -> Iterator[np.ndarray]:
        """Yield the rows of all closed slots, one buffered slot at a time, and buffer the remaining new rows."""
        slots = accepted["transaction_dt"] // SLOT_SECONDS
        offset = 0
        for key in sorted(
            key for key in self.waiting.keys() if key[0] < first_open_slot
        ):
            end = np.searchsorted(slots, key[0], side="right")
            yield np.concatenate(
                [
                    np.frombuffer(self.waiting.getValue(key)[0], _ROW_DTYPE),
                    accepted[offset:end],
                ]
            )
            self.waiting.removeKey(key)
            offset = end
        end = np.searchsorted(slots, first_open_slot)
        yield accepted[offset:end]
        for slot in np.unique(slots[end:]).tolist():
            (buffered_bytes,) = self.waiting.getValue((slot,)) or (b"",)
            start, stop = np.searchsorted(slots, [slot, slot + 1])
            self.waiting.updateValue(
                (slot,), (buffered_bytes + accepted[start:stop].tobytes(),)
            )


def detect_final_alarms(scores: DataFrame, settings: Settings) -> DataFrame:
    """Return the stream of alarms that no later row can change."""
    monitor = build_loss_monitor(settings)
    grouped, unpack = pack_and_group_scores(
        scores, [{"transaction_dt": col("transaction_dt"), "loss": monitor.values}]
    )
    processor = _LossProcessor(unpack, monitor.detector, settings.lateness)
    return grouped.transformWithStateInPandas(
        processor, _ALARM_SCHEMA, "append", "none"
    )


def progress(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read each stream's `fed_rows`, `too_late_rows`, `clock` and `test` state from the `detect_final_alarms` checkpoint."""
    return spark.read.load(checkpoint, "statestore", stateVarName="progress").select(
        "key.stream_id", "value.*"
    )


def pending_alarms(
    spark: SparkSession, checkpoint: str, settings: Settings
) -> DataFrame:
    """Return the alarms that the rows buffered in the `detect_final_alarms` checkpoint would raise if no more arrived."""
    detector = build_loss_monitor(settings).detector

    def flush(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for entry in (entry for frame in frames for entry in frame.itertuples()):
            if entry.rows is None:
                processed_count = int(entry.fed_rows)
                detector_state = entry.test
            else:
                alarm_frames, processed_count, detector_state = _update_detector(
                    detector,
                    entry.stream_id,
                    np.frombuffer(entry.rows, _ROW_DTYPE),
                    processed_count,
                    detector_state,
                )
                yield from alarm_frames

    slots = spark.read.load(checkpoint, "statestore", stateVarName="waiting")
    slots = slots.select("key.stream_id", "user_map_key.slot", "user_map_value.rows")
    # A stream's progress row has a null slot, so it sorts before the buffered rows.
    entries = progress(spark, checkpoint).unionByName(slots, allowMissingColumns=True)
    return (
        entries.repartition("stream_id")
        .sortWithinPartitions("stream_id", "slot")
        .mapInPandas(flush, _ALARM_SCHEMA)
    )


def _sort_by_event_time(rows: np.ndarray) -> np.ndarray:
    return rows[np.lexsort((rows["transaction_id"], rows["transaction_dt"]))]


def _update_detector(
    detector: DriftDetector,
    stream_id: int,
    rows: np.ndarray,
    processed_count: int,
    detector_state: Sequence[float],
) -> tuple[list[pd.DataFrame], int, list[float]]:
    """Run the detector on `rows`. Return zero or one alarm frames, the updated row count and the new detector state."""
    rows = _sort_by_event_time(rows)
    alarms, detector_state = detector.feed(detector_state, rows["loss"])
    records = [
        (
            stream_id,
            processed_count + index,
            rows["transaction_id"][index],
            "up" if is_increase else "down",
        )
        for index, *_, is_increase in alarms
    ]
    frames = (
        [
            pd.DataFrame(
                records, columns=["stream_id", "fed_no", "transaction_id", "direction"]
            )
        ]
        if alarms
        else []
    )
    return frames, processed_count + len(rows), detector_state.tolist()
