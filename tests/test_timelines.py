"""Test the day-partitioned time series operators against plain Python loops over the full series."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from sunledger.operators import timelines
from tests.comparison import assert_same_rows
from tests.tables import make_df

SERIES_SCHEMA = "name int, ts timestamp"
pytestmark = pytest.mark.usefixtures("many_tasks")


def generate_random_series(
    seed: int, steps: list[int], length: int = 400
) -> dict[int, list[datetime]]:
    """Generate series of ascending timestamps that start before the Unix epoch and span multiple days."""
    rng, series = random.Random(seed), {}
    for series_id in range(4):
        series[series_id] = [datetime(1969, 12, 30, 22)]
        for _ in range(length if series_id else 0):
            series[series_id].append(
                series[series_id][-1] + timedelta(seconds=rng.choice(steps))
            )
    return series


def series_to_rows(series: dict[int, list[datetime]]) -> list[tuple]:
    return [
        (series_id, ts) for series_id, timestamps in series.items() for ts in timestamps
    ]


def test_find_gaps(spark):
    series = generate_random_series(
        1, [1, 900, 900, 900, 1799, 1800, 1801] * 9 + [86_400, 400_000]
    )
    expected = [
        (series_id, prev_ts, ts)
        for series_id, timestamps in series.items()
        for prev_ts, ts in pairwise(timestamps)
        if ts - prev_ts >= timedelta(seconds=1800)
    ]
    assert_same_rows(
        timelines.find_gaps(
            make_df(spark, SERIES_SCHEMA, series_to_rows(series) * 2), ["name"], 1800
        ),
        expected,
    )


@pytest.mark.parametrize(
    "steps", [[900], [1, 899, 900, 900, 901], [900] * 200 + [901, 86_400]]
)
def test_sessionize(spark, steps):
    series = generate_random_series(2, steps, length=1500)
    expected = []
    for series_id, timestamps in series.items():
        sessions = [[timestamps[0]]]
        for prev_ts, ts in pairwise(timestamps):
            if ts - prev_ts > timedelta(seconds=900):
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (series_id, session[0], session[-1], len(session)) for session in sessions
        ]
    assert_same_rows(
        timelines.sessionize(
            make_df(spark, SERIES_SCHEMA, series_to_rows(series)), ["name"], 900
        ),
        expected,
    )


@pytest.mark.parametrize(
    "steps", [[900, 1800, 3600, 7200], [1, 2, 899, 3599, 3600, 3601, 5000]]
)
def test_nearest_join(spark, steps):
    candidates = generate_random_series(3, steps, length=100)
    rows = series_to_rows(generate_random_series(4, [0, 450, 900])) + [(9, None)]
    expected = []
    for series_id, ts in rows:
        matches = [
            other_ts
            for other_ts in candidates.get(series_id, [])
            if abs(other_ts - ts) <= timedelta(seconds=1800)
        ]
        expected.append(
            (
                series_id,
                ts,
                min(
                    matches,
                    key=lambda other_ts: (abs(other_ts - ts), other_ts),
                    default=None,
                ),
            )
        )
    candidates_df = make_df(spark, SERIES_SCHEMA, series_to_rows(candidates))
    assert_same_rows(
        timelines.nearest_join(
            make_df(spark, SERIES_SCHEMA, rows), candidates_df, ["name"], 1800, "found"
        ),
        expected,
    )
