"""Vectorized online drift detectors that store their state in a compact vector.

`feed(state, values)` returns the alarms and the updated state. Processing a series in chunks gives the
same alarms as processing it in one call. An empty state initializes a new detector. NaN values are skipped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Maximum values processed at a time. Bounds memory use, since a detector makes about a dozen copies of its input.
CHUNK_SIZE = 131_072


class Alarm(NamedTuple):
    position: int
    window_size: int
    statistic: float
    rising: bool


class DriftDetector:
    """Base detector. Subclasses process pre-aggregated groups: count, sum and sum of squared deviations."""

    @property
    def earliest_alarm(self) -> int:
        """Minimum number of values required to raise an alarm."""
        raise NotImplementedError

    def feed(self, state, values: np.ndarray) -> tuple[list[Alarm], np.ndarray]:
        alarms = []
        for start in range(0, max(len(values), 1), CHUNK_SIZE):
            valid_idx = start + np.flatnonzero(
                ~np.isnan(values[start : start + CHUNK_SIZE])
            )
            new_alarms, state = self.feed_groups(
                state,
                np.ones(len(valid_idx)),
                values[valid_idx],
                np.zeros(len(valid_idx)),
            )
            alarms += [
                alarm._replace(position=int(valid_idx[alarm.position]))
                for alarm in new_alarms
            ]
        return alarms, state

    def feed_groups(
        self, state, counts, sums, squared_devs
    ) -> tuple[list[Alarm], np.ndarray]:
        raise NotImplementedError


@dataclass(frozen=True)
class Adwin(DriftDetector):
    """Adaptive windowing (Bifet and Gavalda, 2007). An alarm reports the size and mean of the remaining window.

    Bucket sizes depend only on the window length. Until a cut is found, the bucket layouts for upcoming
    tests are therefore known in advance and can be evaluated in one batch using prefix sums.
    """

    delta: float
    test_every: int = 32
    buckets_per_size: int = 5
    min_side: int = 5
    tests_at_once: int = 96

    @property
    def earliest_alarm(self):
        return self.test_every

    def feed_groups(self, state, counts, sums, squared_devs):
        # Each bucket is a column of: merged group count, value count, sum, sum of squared deviations.
        # State layout: the bucket count at the last test, then those buckets and the groups received since.
        num_buckets, stored = (
            (int(state[0]), np.reshape(state[1:], (4, -1)))
            if len(state)
            else (0, np.empty((4, 0)))
        )
        window = stored[:, :num_buckets]
        pending = np.hstack(
            [stored[:, num_buckets:], [np.ones(len(sums)), counts, sums, squared_devs]]
        )
        alarms = []
        offset = 0
        num_buffered = pending.shape[1] - len(sums)
        while num_tests := min(
            (pending.shape[1] - offset) // self.test_every, self.tests_at_once
        ):
            test_offsets = self.test_every * np.arange(1, num_tests + 1)
            buckets = np.hstack(
                [window, pending[:, offset : offset + test_offsets[-1]]]
            )
            boundaries = self._layouts(window[0].astype(int), test_offsets)
            has_cut = self._cuts(buckets, boundaries)
            test_idx = has_cut.argmax() if has_cut.any() else -1
            window = _merge_buckets(buckets, boundaries[test_idx])
            offset = offset + int(test_offsets[test_idx])
            if has_cut[test_idx]:
                old_mean = window[2].sum() / window[1].sum()
                window = self._shrink(window)
                new_mean = window[2].sum() / window[1].sum()
                alarms.append(
                    Alarm(
                        offset - num_buffered - 1,
                        int(window[1].sum()),
                        float(new_mean),
                        bool(new_mean > old_mean),
                    )
                )
        return alarms, np.append(
            window.shape[1], np.hstack([window, pending[:, offset:]])
        )

    def _layouts(
        self, bucket_sizes: np.ndarray, test_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the new bucket boundaries per test offset, as end indices into the current buckets and new groups."""
        total = int(bucket_sizes.sum())
        max_buckets = self.buckets_per_size
        lengths = total + test_offsets[:, None]
        sizes = 1 << np.arange(int(lengths.max()).bit_length())[::-1]
        # Buckets merge in pairs as long as `max_buckets - 1` remain at that size and at every smaller size.
        starts = np.maximum(lengths - (max_buckets - 1) * (2 * sizes - 1), 0) & -(
            2 * sizes
        )
        stops = np.hstack([starts[:, 1:], lengths])
        steps = np.outer(sizes, range(1, max_buckets + 1)).ravel()
        bucket_ends = np.minimum(
            starts.repeat(max_buckets, axis=1) + steps,
            stops.repeat(max_buckets, axis=1),
        )
        return np.searchsorted(
            np.cumsum(bucket_sizes), bucket_ends, side="right"
        ) + np.maximum(bucket_ends - total, 0)

    def _cuts(self, buckets: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Check each row of `boundaries` for a cut point in the window that ends at the row's last boundary."""
        centered_sums = buckets[2] - buckets[1] * (buckets[2, 0] / buckets[1, 0])
        prefix_sums = np.zeros((3, buckets.shape[1] + 1))
        np.cumsum(
            [buckets[1], centered_sums, buckets[3] + centered_sums**2 / buckets[1]],
            axis=1,
            out=prefix_sums[:, 1:],
        )
        size, total, sum_squares = prefix_sums[:, boundaries[:, -1:]]
        mean = total / size
        log_term = np.log(2 * size / self.delta)
        variance = np.maximum(sum_squares / size - mean**2, 0.0)
        left_size = prefix_sums[0].take(boundaries)
        right_size = size - left_size
        # The difference between the subwindow means and its bound, both scaled by left_size * right_size / size.
        mean_diff = np.abs(prefix_sums[1].take(boundaries) - mean * left_size)
        bound = (
            np.sqrt(2 * variance * log_term / size * left_size * right_size)
            + 2 * log_term / 3
        )
        return (
            (mean_diff > bound) & (np.minimum(left_size, right_size) >= self.min_side)
        ).any(axis=1)

    def _shrink(self, window: np.ndarray) -> np.ndarray:
        """Drop the oldest bucket, repeating until the window has no cut point."""
        # Sum from the newest bucket so rounding error from a dropped outlier can't affect the remaining windows.
        bucket_counts = np.arange(window.shape[1] - 1, 0, -1)
        has_cut = self._cuts(
            window[:, ::-1], np.minimum(bucket_counts[::-1], bucket_counts[:, None])
        )
        return window[:, -bucket_counts[has_cut.argmin()] :]


def _merge_buckets(buckets: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Merge consecutive buckets into larger ones that end at `boundaries`."""
    edges = np.array(sorted({0, *boundaries.tolist()}))
    buckets = buckets[:, : edges[-1]]
    merged = np.add.reduceat(buckets, edges[:-1], axis=1)
    means = np.repeat(merged[2] / merged[1], np.diff(edges))
    merged[3] += np.add.reduceat(
        buckets[1] * (buckets[2] / buckets[1] - means) ** 2, edges[:-1]
    )
    return merged


@dataclass(frozen=True)
class PageHinkley(DriftDetector):
    """Two-sided Page-Hinkley test (Page, 1954) with exponentially decayed sums, reset after each alarm.

    An alarm reports the number of values since the last reset and the increase or decrease that exceeded the threshold.
    Decay is applied once per value. A group of n values is treated as n copies of its mean.
    """

    delta: float
    threshold: float
    min_values: int = 30
    fading: float = 0.9999

    @property
    def earliest_alarm(self):
        return self.min_values

    def feed_groups(self, state, counts, sums, squared_devs):
        # State layout: value count, value sum, upward and downward cumulative sums, and the running minimum of each.
        initial_state = np.array([0.0, 0.0, 0.0, 0.0, math.inf, math.inf])
        state = np.asarray(state) if len(state) else initial_state
        # Inverting the decay over more steps than this, or 100 times as many values, would lose precision.
        max_steps = int(1 / max(1 - self.fading, 1e-4))
        alarms, offset = [], 0
        while offset < len(counts):
            next_counts = counts[
                offset + 1 : offset + min(max(256, int(state[0])), max_steps)
            ]
            exponents = np.cumsum(
                np.append(0, next_counts[: int(100 * max_steps / counts[offset])])
            )
            decay = self.fading ** exponents[exponents <= 100 * max_steps]
            chunk = slice(offset, offset + len(decay))
            running_count = np.cumsum(np.append(state[0], counts[chunk]))[1:]
            running_sum = np.cumsum(np.append(state[1], sums[chunk]))[1:]
            deviations = sums[chunk] - counts[chunk] * (running_sum / running_count)
            steps = np.stack([deviations, -deviations]) - counts[chunk] * self.delta
            if self.fading < 1 and running_count[-1] - state[0] > len(running_count):
                steps *= (1 - self.fading ** counts[chunk]) / (
                    counts[chunk] * (1 - self.fading)
                )
            cusums = decay * (
                state[2:4, None] * self.fading ** counts[offset]
                + np.cumsum(steps / decay, axis=1)
            )
            running_min = np.minimum(
                np.minimum.accumulate(cusums, axis=1), state[4:, None]
            )
            rise, fall = cusums - running_min
            is_alarm = (running_count >= self.min_values) & (
                np.maximum(rise, fall) > self.threshold
            )
            if is_alarm.any():
                idx = int(is_alarm.argmax())
                rising = bool(rise[idx] > self.threshold)
                alarms.append(
                    Alarm(
                        offset + idx,
                        int(running_count[idx]),
                        float(rise[idx] if rising else fall[idx]),
                        rising,
                    )
                )
                state, offset = initial_state, offset + idx + 1
            else:
                state = np.array(
                    [
                        running_count[-1],
                        running_sum[-1],
                        *cusums[:, -1],
                        *running_min[:, -1],
                    ]
                )
                offset += len(running_count)
        return alarms, state


def summarize_alarms_by_batch(
    alarms: Sequence[Alarm], num_batches: int, batch_size: int
) -> list[dict]:
    """Return each batch's alarm count (`alarms`) and whether its last value raised an alarm (`ends_in_alarm`)."""
    summaries = [{"alarms": 0, "ends_in_alarm": False} for _ in range(num_batches)]
    for batch, row in (divmod(alarm.position, batch_size) for alarm in alarms):
        summaries[batch] = {
            "alarms": summaries[batch]["alarms"] + 1,
            "ends_in_alarm": row == batch_size - 1,
        }
    return summaries
