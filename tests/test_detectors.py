"""Test that the vectorized detectors raise the same alarms as the scalar reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelwarden.kernels.detectors import Adwin, PageHinkley, summarize_alarms_by_batch
from tests import by_hand

segments = st.lists(
    st.tuples(st.integers(1, 700), st.sampled_from([0, 0.3, 1, 8, 1e3, -1e9])),
    min_size=1,
    max_size=6,
)
seeds = st.integers(0, 2**32)
many_examples = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def make_series(segment_specs, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [mean + rng.normal(size=length) for length, mean in segment_specs]
    )


def update_in_chunks(detector, values: np.ndarray, seed: int) -> list:
    split_points = np.sort(
        np.random.default_rng(seed).integers(len(values) + 1, size=seed % 9)
    )
    alarms, state = [], []
    for offset, chunk in zip([0, *split_points], np.split(values, split_points)):
        chunk_alarms, state = detector.feed(list(state), chunk)
        alarms += [
            alarm._replace(position=alarm.position + offset) for alarm in chunk_alarms
        ]
    return alarms


@many_examples
@given(segments, seeds, st.sampled_from([0.0005, 0.002, 0.02]))
def test_adwin_matches_reference_for_any_chunking(segment_specs, seed, delta):
    values = make_series(segment_specs, seed)
    values[seed % 7 :: 11] = np.nan
    alarms = update_in_chunks(Adwin(delta), values, seed)
    expected = by_hand.adwin(values.tolist(), delta)
    assert [alarm[:2] for alarm in alarms] == [alarm[:2] for alarm in expected]
    assert [alarm.statistic for alarm in alarms] == pytest.approx(
        [mean for *_, mean in expected]
    )


@many_examples
@given(segments, seeds, st.sampled_from([5, 30, 100]))
def test_page_hinkley_matches_reference_for_any_chunking(
    segment_specs, seed, threshold
):
    values = make_series(segment_specs, seed)
    alarms = update_in_chunks(PageHinkley(0.01, threshold), values, seed)
    expected = by_hand.page_hinkley(values.tolist(), 0.01, threshold)
    assert [(pos, rising, n) for pos, n, _, rising in alarms] == [
        (pos, direction == "up", n) for pos, direction, _, n in expected
    ]
    assert [alarm.statistic for alarm in alarms] == pytest.approx(
        [alarm[2] for alarm in expected]
    )


def test_small_shift_after_long_stable_period_matches_reference():
    values = make_series([(20_000, 0), (4_000, 0.3)], 1)
    assert [alarm[:2] for alarm in Adwin(0.002).feed([], values)[0]] == [
        a[:2] for a in by_hand.adwin(values.tolist())
    ]
    [(position, _, statistic, count), *_] = by_hand.page_hinkley((values / 5).tolist())
    assert PageHinkley(0.01, 30).feed([], values / 5)[0][0] == (
        position,
        count,
        pytest.approx(statistic, rel=1e-10),
        True,
    )


@pytest.mark.parametrize("level", [0.0, 0.1, 5.0, 1e12 + 0.1])
def test_constant_series_raises_no_alarms(level):
    assert Adwin(0.002).feed([], np.full(10_000, level))[0] == []


def test_batch_summary_counts_all_alarms_but_flags_only_last_row():
    step_series = np.repeat([0.0, 100.0], [32, 96])
    for detector, ends_in_alarm in (
        (Adwin(0.002), True),
        (PageHinkley(0.01, 30), False),
    ):
        first_batch, _ = summarize_alarms_by_batch(
            detector.feed([], step_series)[0], 2, 64
        )
        assert first_batch == {"alarms": 1, "ends_in_alarm": ends_in_alarm}


@pytest.mark.parametrize("group_rows", [7, 30_000])
def test_grouped_updates_decay_by_row_count(group_rows):
    detector = PageHinkley(0.01, 1e9)
    counts = np.full(50, float(group_rows))
    _, grouped_state = detector.feed_groups([], counts, 0.3 * counts, 0 * counts)
    np.testing.assert_allclose(
        grouped_state[:4],
        detector.feed([], np.full(50 * group_rows, 0.3))[1][:4],
        rtol=1e-6,
    )
