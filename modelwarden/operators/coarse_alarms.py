"""Change detection for a single very large stream, using time-slice aggregates instead of individual rows.

Input rows are neither sorted nor shuffled. Each task pre-aggregates them to a count, sum and sum of squared deviations
per slice. A detector then consumes one slice per step, with its bounds still computed from the true row counts.
Slices have a fixed duration, so their number depends on the time span rather than the row count.
"""

from collections.abc import Sequence
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, posexplode

from modelwarden.functions.values import floor_div, name_at
from modelwarden.kernels.detectors import Adwin, Alarm
from modelwarden.operators.detectors import SignalMonitor

_ALARM_SCHEMA = (
    "watch_no int, row_no bigint, slice_rows bigint, first_dt bigint, last_dt bigint, "
    "window_size bigint, statistic double, rising boolean"
)


def find_coarse_alarms(
    valid_df: DataFrame, monitors: Sequence[SignalMonitor], slice_seconds: int
) -> DataFrame:
    """Return one row per alarm, with its slice's `first_dt`, `last_dt`, `slice_rows` and last `row_no`."""
    sliced = valid_df.withColumn("slice", floor_div("transaction_dt", slice_seconds))
    signals = array(*(monitor.values.cast("double") for monitor in monitors))
    summaries = (
        sliced.select(
            "slice", "transaction_dt", posexplode(signals).alias("watch_no", "value")
        )
        .groupBy("watch_no", "slice")
        .agg(
            count("*").alias("slice_rows"),
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
            F.sum("value").alias("total"),
            expr("count(*) * var_pop(value) as squares"),
        )
    )
    detectors = [monitor.detector for monitor in monitors]
    detectors = [
        replace(detector, test_every=1) if isinstance(detector, Adwin) else detector
        for detector in detectors
    ]

    def detect(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("slice", ignore_index=True)
        slice_stats = (
            series[name].to_numpy(float) for name in ("slice_rows", "total", "squares")
        )
        alarms, _ = detectors[series["watch_no"][0]].feed_groups([], *slice_stats)
        slice_positions = series.assign(row_no=series["slice_rows"].cumsum() - 1).drop(
            columns=["slice", "total", "squares"]
        )
        return slice_positions.join(
            pd.DataFrame(alarms, columns=Alarm._fields).set_index("position"),
            how="inner",
        )

    alarms = summaries.groupBy("watch_no").applyInPandas(detect, _ALARM_SCHEMA)
    return alarms.withColumn(
        "signal", name_at([monitor.signal for monitor in monitors], "watch_no")
    )
