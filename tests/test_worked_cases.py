"""Small cases with hand-computed results that validate both the queries and their reference SQL."""

from datetime import date

import pytest

from tests.awkward import write_tables
from tests.support import (
    DAY,
    QUERIES,
    T0,
    assert_rows_equal,
    at,
    great_circle_km,
    make_state,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, curated=(), **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, {"curated_states": curated} | tables)
        )

    return run_query


def parked(icao24: str, t: int, lon: float = 0.0, lat: float = 0.0) -> dict:
    return make_state(
        icao24, t, lon, lat, on_ground=True, baro_altitude=0.0, velocity=0.0
    )


TRAJECTORY = [
    make_state("b", 600, 3.0, 2.0, callsign="QZX101"),
    make_state(
        "a", None, 5.0, 6.0, callsign="QZX101", baro_altitude=99.9, velocity_kmh=0.25
    ),
    make_state("a", 600, 4.0, 1.0, callsign="QZX101"),
    make_state("a", 0, 7.0, 0.0, callsign="", baro_altitude=None),
    make_state("a", 0, 7.0, 0.0, callsign=""),
]


def test_track_last_point(run):
    expected = [
        ("QZX101", 6.0, 5.0, 99.9, 0.25, "Veldoria", None),
        ("", 0.0, 7.0, None, 900.0, "Veldoria", T0),
    ]
    assert_rows_equal(run("track_last_point", stored_tracks=TRAJECTORY), expected)


def test_track_panel(run, spark, tmp_path):
    path = [[4.0, 1.0], [3.0, 2.0], [5.0, 6.0]]
    expected = ("QZX101", 3, 99, 0.2, 3.0, 4.0, path, 6.0, 5.0, None, "Veldoria")
    assert_rows_equal(run("track_panel", stored_tracks=TRAJECTORY), [expected])
    for search_text in ("", "qzx101 ", "QZX%"):
        assert_rows_equal(QUERIES["track_panel"](spark, str(tmp_path), search_text), [])


def test_position_as_of_request(run):
    rows = [
        make_state("a", 0, 1.0),
        make_state("c", 590, 2.0, poll=600),
        make_state("b", None, 3.0, poll=600),
    ]
    lookups = [
        (-1, "tst1"),
        (599, "Tst1"),
        (600, "TST1"),
        (600, "tst1 "),
        (600, ""),
        (600, None),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": at(offset),
            "callsign_text": search_text,
        }
        for request_id, (offset, search_text) in enumerate(lookups)
    ]
    expected = [(1, at(0), "a", T0, 1.0, 0.0), (2, at(600), "c", T0 + 590, 2.0, 0.0)]
    expected += [(request_id, *[None] * 5) for request_id in (0, 3)]
    assert_rows_equal(
        run("position_as_of_request", rows, dashboard_requests=requests), expected
    )


def test_alert_episodes(run):
    speeds = [(0, 350), (1800, 350), (3601, 350), (3700, 250), (3800, 350), (3800, 500)]
    rows = [make_state("a", t, velocity=float(speed)) for t, speed in speeds]
    expected = [
        ("a", T0, T0 + 1800, "unusual_speed", 2),
        ("a", T0 + 3601, T0 + 3601, "unusual_speed", 1),
        ("a", T0 + 3800, T0 + 3800, "sensor_error", 1),
    ]
    assert_rows_equal(run("alert_episodes", rows), expected)


def test_alert_track_context(run):
    rows = [make_state(icao24, 0, baro_altitude=14_000.0) for icao24 in "ab"]
    rows += [make_state("a", t) for t in (-1801, -1800, -1800, 0, 1801)] + [
        parked("a", 1800)
    ]
    expected = [("a", T0, 2, 1, 600.0, 20_000 / 3), ("b", T0, 0, 0, None, None)]
    assert_rows_equal(run("alert_track_context", rows), expected)


POLLS = [
    *[make_state("a", 0)] * 2,
    parked("b", 0),
    *[make_state("a", 0, poll=1199)] * 2,
    make_state(None, None, poll=1199),
    parked("b", 2399),
    make_state("c", 2398, poll=2399),
]


def test_poll_health(run):
    expected = [
        (at(0), None, False, 3, 1, 0, 0),
        (at(1199), 1199, False, 3, 1, 1, 2),
        (at(2399), 1200, True, 2, 0, 0, 0),
    ]
    assert_rows_equal(run("poll_health", POLLS), expected)


def test_fleet_turnover(run):
    expected = [(at(0), 2, 2, 0, 2), (at(1199), 1, 0, 1, 0), (at(2399), 2, 2, 1, 1)]
    assert_rows_equal(run("fleet_turnover", POLLS), expected)


def test_replay_dashboard_history(run):
    expected = [
        (at(0), T0, 3, 2, 1, 900.0, 3),
        (at(1199), T0, 5, 4, 1, 900.0, 3),
        (at(2399), T0 + 2399, 1, 0, 1, None, 2),
    ]
    assert_rows_equal(run("replay_dashboard_history", POLLS), expected)


def test_reconcile_tracks(run):
    rows = [
        make_state("same"),
        make_state("same"),
        make_state("moved"),
        make_state("new", DAY),
        make_state("x", callsign=None),
    ]
    stored = [
        make_state("same"),
        make_state("moved"),
        make_state("moved", lon=1.0),
        make_state("old"),
        make_state(None),
    ]
    expected = [
        (date(2024, 1, 1), "equal", 1, 2, 1),
        (date(2024, 1, 1), "different", 1, 1, 2),
        (date(2024, 1, 1), "stored_only", 1, 0, 1),
        (date(2024, 1, 2), "missing", 1, 1, 0),
    ]
    assert_rows_equal(run("reconcile_tracks", rows, stored_tracks=stored), expected)


def test_resample_tracks(run):
    rows = [
        make_state("a", 300, 179.0, 0.0),
        make_state("a", 1200, -178.0, 3.0),
        make_state("a", 3001),
    ]
    rows += [make_state("b", 150, 179.0), make_state("b", 750, -179.0)]
    expected = [
        ("a", T0 + 1200, -178.0, 3.0, False),
        ("b", T0 + 600, -179.5, 0.0, True),
    ]
    resampled = run("resample_tracks", rows)
    assert_rows_equal(resampled.filter("abs(longitude) < 180"), expected)
    assert_rows_equal(
        resampled.filter("abs(longitude) = 180").select("tick", "latitude"),
        [(T0 + 600, 1.0)],
    )


JOURNEYS = [
    *(parked("a", 0), make_state("a", 600), parked("a", 1000, 1.0, -0.1)),
    *(parked("a", 1500, 1.0, -0.1), make_state("a", 2000), parked("a", 9000)),
    *(
        parked("b", 0, 0.2, 0.2),
        make_state("b", 600),
        parked("b", 2000, 1.1, -0.2),
        make_state("b", 2000),
    ),
]


def test_route_counts(run):
    expected = [(0, 0, -1, 4, 2, 2, 1500.0), (-1, 4, 0, 0, 1, 1, 7500.0)]
    assert_rows_equal(run("route_counts", JOURNEYS), expected)


def test_turnarounds(run):
    assert_rows_equal(
        run("turnarounds", JOURNEYS), [("a", T0 + 1000, T0 + 1500, 1.0, -0.1, 500)]
    )


def test_conflicting_positions(run):
    rows = [
        make_state("a", 0, lon, lat)
        for lon, lat in [(0.0, 0.0), (0.001, 60.0), (0.002, 0.0)]
    ]
    expected = [("a", T0, 3, great_circle_km(0, 0, 0.001, 60))]
    assert_rows_equal(
        run(
            "conflicting_positions", [*rows, rows[0], make_state("b"), make_state("b")]
        ),
        expected,
    )
