"""Test that skew-aware queries return the same rows when most keys are treated as hot keys."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airstate.operators import skew
from tests.support import Results, assert_rows_equal, collect_tuples

# Roughly the row count per aircraft in `awkward_dir`, so both the hot-key and regular paths run.
HOT_KEY_ROW_THRESHOLD = 30

HOT_KEY_QUERIES = [
    "aircraft_callsign_groups",
    "alert_episodes",
    "answer_overview_requests",
    "answer_track_requests",
    "callsign_history",
    "fleet_turnover",
    "flight_legs",
    "learn_route_corridors",
    "position_as_of_request",
    "position_jumps",
    "resample_tracks",
    "route_counts",
    "takeoffs_and_landings",
    "track_path",
    "turnarounds",
]


@pytest.fixture(scope="module")
def with_hot_keys(spark, awkward_dir) -> Results:
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(skew, "MAX_ROWS_PER_KEY", HOT_KEY_ROW_THRESHOLD)
        patch.setattr(skew, "fair_share", lambda rows: 0)
        cache = Results(spark, pool)
        for name in HOT_KEY_QUERIES:
            cache.start(name, awkward_dir)
    return cache


@pytest.mark.parametrize("name", HOT_KEY_QUERIES)
def test_hot_key_handling_preserves_results(with_hot_keys, results, awkward_dir, name):
    expected = collect_tuples(results.table(name, awkward_dir))
    assert_rows_equal(collect_tuples(with_hot_keys.table(name, awkward_dir)), expected)
