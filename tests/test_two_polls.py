"""Tests on fourteen synthetic states across two polls, with hand-computed expected results."""

import pytest

from airstate import schemas
from airstate.functions.alerts import AlertThresholds
from airstate.operators import cleaning, dashboard, marts, spot_checks, staging, tracks
from airstate.plans.models import append_tracks
from airstate.session import materialize
from tests.support import T0, assert_rows_equal, at, make_df, make_state, collect_tuples

COLUMNS = ("callsign", "origin_country", "baro_altitude", "on_ground", "velocity")
ROWS = [
    (0, "a00001", 0, -3.5, 40.5, "IBE1    ", "Spain", 10000, False, 250),
    (0, "a00002", 0, 8.5, 50, "DLH2    ", "Germany", None, True, None),
    (0, "a00003", None, None, None, "AFR3    ", "France", 9000, False, 200),
    (600, "a00001", 600, -2.5, 41.5, "IBE1    ", "Spain", 13000, False, 250),
    (600, "a00002", 0, 8.5, 50, "DLH2    ", "Germany", 120, True, 5),
    (600, "a00004", 600, -100, 40, "UAL4    ", "United States", 14000, False, 450),
    (600, "a00005", 600, -90, 35, "UAL5\t", "United States", None, False, 350),
    (600, "a00006", 600, 0, 39, "        ", "Spain", 30000, False, None),
    (600, "a00007", 600, -4, 5, None, "Côte d'Ivoire", -50, False, 150),
    (600, "a00008", 600, 2, 41, "VLG8    ", None, 499, False, 125),
    (600, "a00009", 599, -6, 53, "RYR9    ", "Ireland", 500, False, 200),
    (600, "a0000a", None, -9, 38.5, "TAP10   ", "Portugal", 2000, False, 100),
    (600, "a0000b", 600, 4.5, None, "KLM11   ", "Netherlands", 3000, False, 100),
    (600, "a0000c", 600, -3.5, 40.5, "IBE12   ", "Spain", None, True, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    states = [
        make_state(*row[1:5], poll=row[0], **dict(zip(COLUMNS, row[5:])))
        for row in ROWS
    ]
    return make_df(spark, states, schemas.RAW)


@pytest.fixture(scope="module")
def staged(raw):
    return materialize(staging.stage_states(cleaning.curate(raw)))


def test_cleaning_drops_only_rows_without_a_position(staged):
    expected_ids = [row[1] for row in ROWS if row[1] not in ("a00003", "a0000b")]
    assert_rows_equal(staged.select("icao24"), zip(expected_ids))


def test_normalize_is_idempotent(raw):
    normalized_df = cleaning.normalize(raw)
    assert_rows_equal(cleaning.normalize(normalized_df), normalized_df)


def test_current_states_selects_latest_position_time_not_latest_poll(staged):
    expected_ids = [
        "a00001",
        "a00004",
        "a00005",
        "a00006",
        "a00007",
        "a00008",
        "a0000c",
    ]
    assert_rows_equal(
        staging.current_states(staged).select("icao24"), zip(expected_ids)
    )
    assert staging.current_states(staged, ["Ireland"]).isEmpty()


def test_active_alerts(staged):
    expected = [
        ("UAL4", "Posible Error de sensor 1620.0 km/h", 1620.0),
        ("UAL5", "Velocidad inusual 1260.0 km/h", 1260.0),
        ("", "Altitud técnica extrema 22000.0 m", None),
        (None, "Descenso a alta velocidad 0.0 m - 540.0 km/h", 540.0),
    ]
    alerts = marts.flight_alerts(staged)
    assert alerts.count() == 9
    assert_rows_equal(dashboard.active_alerts(alerts), expected)
    assert_rows_equal(dashboard.active_alerts(alerts, ["Côte d'Ivoire"]), expected[3:])


def test_alert_thresholds_are_exclusive_and_values_round_half_away_from_zero(spark):
    cases = [
        (1500.0, 9000.0, "Velocidad inusual 1500.0 km/h"),
        (1200.0, 13000.0, "Normal"),
        (1200.25, None, "Velocidad inusual 1200.3 km/h"),
        (3.6e7, None, "Posible Error de sensor 36000000.0 km/h"),
        (450.0, 0.0, "Normal"),
        (450.01, 190.5, "Descenso a alta velocidad 191.0 m - 450.0 km/h"),
        (None, None, "Normal"),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], ["velocity_kmh", "baro_altitude"]
    )
    assert_rows_equal(marts.classify_alert(df), cases)


def test_alert_thresholds_are_configurable(staged):
    relaxed_thresholds = AlertThresholds(2000, 1600, 25000, low_altitude_m=0)
    alerts = dashboard.active_alerts(marts.flight_alerts(staged, relaxed_thresholds))
    assert_rows_equal(alerts, [("UAL4", "Velocidad inusual 1620.0 km/h", 1620.0)])


def test_altitude_summaries_handle_nulls_and_outliers_differently(staged):
    buckets = [(0.0, 6, 288.0), (2e3, 1, 360.0), (1e4, 1, 900.0), (12e3, 1, 900.0)]
    assert_rows_equal(
        marts.altitude_buckets(staged), [*buckets, (14e3, 1, 1620.0), (22e3, 1, None)]
    )
    density = [(0.0, 7), (1e4, 3), (2e4, 1), (None, 1)]
    assert_rows_equal(spot_checks.altitude_density(staged), density, ordered=True)
    histogram = collect_tuples(
        dashboard.altitude_histogram(staging.current_states(staged))
    )
    assert len(histogram) == 16
    nonempty_bands = [
        (14000, 1, "14000m - 15000m"),
        (13000, 1, "13000m - 14000m"),
        (0, 3, "0m - 1000m"),
    ]
    assert [band for band in histogram if band[1]] == nonempty_bands


def test_country_weight_counts_groups_not_flights(staged):
    spain = marts.country_traffic(staged).filter("origin_country = 'Spain'")
    assert_rows_equal(
        spain.select("num_flights", "country_total_weight"), [(1, 3), (1, 3), (2, 3)]
    )


def test_overview(staged):
    current_df = staging.current_states(staged)
    assert_rows_equal(
        dashboard.overview(current_df), [(at(600), 7, 6, 1, 954.0, 242 / 7, -198 / 7)]
    )
    top_countries = [("Spain", 3), ("United States", 2), ("Côte d'Ivoire", 1)]
    assert_rows_equal(
        dashboard.top_countries_current(current_df), top_countries, ordered=True
    )


def test_overview_handles_empty_and_ground_only_input(staged):
    empty_df = staging.current_states(staged, ["Atlantis"])
    assert_rows_equal(dashboard.overview(empty_df), [(None, 0, 0, 0, 0.0, 40.0, -3.0)])
    on_ground_df = staging.filter_ground_status(staging.current_states(staged), True)
    assert_rows_equal(dashboard.mean_airborne_speed(on_ground_df), [(None,)])


def test_trajectory(staged):
    points = tracks.track_points(staged)
    assert collect_tuples(tracks.track_lookup(points, "ibe1"), "time_position") == [
        (T0,),
        (T0 + 600,),
    ]
    for search_text in ("ibe1 ", "IBE%", "' OR ''='"):
        assert tracks.track_lookup(points, search_text).isEmpty()
    flight = points.filter("callsign = 'IBE1'")
    assert_rows_equal(
        tracks.track_summary(flight), [("IBE1", 2, 13000, 900.0, 41.0, -3.0)]
    )
    path = tracks.path_lists(tracks.track_path(flight))
    assert_rows_equal(path, [("IBE1", [[-3.5, 40.5], [-2.5, 41.5]])])


def test_stale_position_is_deduplicated_across_loads(staged, store):
    counts = []
    for poll in (0, 600, 600):
        poll_df = staged.filter(f"extracted_at = TIMESTAMP_NTZ '{at(poll)}'")
        append_tracks(store.tracks, tracks.track_points(poll_df))
        counts.append(store.tracks.read().count())
    assert counts == [2, 9, 9]


def test_stale_position_is_not_deduplicated_within_a_load(staged, store):
    for _ in range(2):
        append_tracks(store.tracks, tracks.track_points(staged))
        assert store.tracks.read().count() == 10
