"""Test that detectors keep memory usage low on long series."""

import tracemalloc

import numpy as np
import pyarrow as pa

from modelwarden.kernels.detectors import Adwin
from modelwarden.operators import detectors


def test_adwin_peak_memory_is_below_twice_input_size():
    values = np.append(np.zeros(1_000_000), np.ones(96))
    tracemalloc.start()
    alarms, _ = Adwin(0.002).feed([], values)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * values.nbytes and alarms[0].position == 1_000_031


def test_large_record_batch_is_split_into_chunks():
    batch = pa.record_batch({"stream_id": [1] * 300 + [2], "watch_no": [0] * 301})
    assert [len(chunk) for chunk in detectors._iter_series_chunks([batch])] == [
        128,
        128,
        44,
        1,
    ]
