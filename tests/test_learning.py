"""Test model accuracy on holdout data and guard against label leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airstate import schemas
from airstate.functions import times
from airstate.learning import (
    altitude,
    corridors,
    forecast,
    ground_status,
    hidden_alerts,
    next_position,
    phases,
    speed_envelope,
    unusual_flights,
)
from airstate.sources import inputs
from tests.support import (
    DAY,
    assert_rows_equal,
    make_df,
    great_circle_km,
    make_state,
    collect_tuples,
)


@pytest.fixture
def learned(results, data_dir):
    return lambda name: results.table(name, data_dir).to_pandas()


def test_flight_phases_explain_most_of_the_variance(learned, data_dir):
    raw = pd.read_parquet(inputs.RAW.path(data_dir)).eval(
        "velocity_kmh = velocity * 3.6"
    )
    is_valid = (
        raw.on_ground.eq(False)
        & raw.baro_altitude.between(0, 22000)
        & raw.velocity_kmh.le(1500)
    )
    points = raw[is_valid][list(phases.FEATURE_COLUMNS)].dropna().to_numpy()
    clusters = learned("learn_flight_phases").sort_values("phase")
    centroids = clusters[list(phases.FEATURE_COLUMNS)].to_numpy()
    squared_distances = (((points[:, None] - centroids) / points.std(0)) ** 2).sum(2)

    assert (
        clusters.phase.tolist() == [1, 2, 3, 4, 5]
        and clusters.baro_altitude.is_monotonic_increasing
    )
    assert (
        clusters.observations.tolist()
        == np.bincount(squared_distances.argmin(1)).tolist()
    )
    assert squared_distances.min(1).sum() <= 0.3 * points.size


@pytest.mark.parametrize(
    "altitudes, expected",
    [
        ([900.0] * 3, [(900.0, 3)]),
        ([1.0, 2.0, 2.0, 9e3], [(1.0, 1), (2.0, 2), (9e3, 1)]),
    ],
)
def test_phase_count_is_capped_by_distinct_points(spark, altitudes, expected):
    raw = make_df(
        spark,
        [make_state(baro_altitude=a, vertical_rate=0.0) for a in altitudes],
        schemas.RAW,
    )
    actual = phases.learn_flight_phases(raw)
    assert_rows_equal(
        actual,
        [(n + 1, alt, 900.0, 0.0, count) for n, (alt, count) in enumerate(expected)],
    )


def test_altitude_model_beats_geometric_altitude_baseline(learned):
    rows = learned("learn_missing_altitude")
    assert (
        rows.predicted_altitude.between(0, 22000).all()
        and rows.baro_altitude.isna().any()
    )
    holdout = rows.dropna(subset="baro_altitude")
    assert len(holdout) >= 1000 and (holdout.snapshot_time % 5 == 0).all()
    error = (holdout.predicted_altitude - holdout.baro_altitude).abs().median()
    assert error <= 0.5 * (holdout.geo_altitude - holdout.baro_altitude).abs().median()


def test_ground_status_has_high_balanced_accuracy(learned):
    rows = learned("learn_ground_status")
    assert rows.ground_probability.between(0, 1).all() and rows.on_ground.isna().any()
    assert rows.predicted_on_ground.equals(rows.ground_probability >= 0.5)
    recalls = [
        rows[rows.on_ground.eq(s)].predicted_on_ground.eq(s).mean()
        for s in (True, False)
    ]
    assert np.mean(recalls) >= 0.97


@pytest.mark.parametrize("known", [True, False, None])
def test_ground_status_handles_single_class_or_unlabeled_data(spark, known):
    raw = make_df(
        spark,
        [make_state(t=1, on_ground=known), make_state("b", on_ground=None)],
        schemas.RAW,
    )
    predicted = ground_status.learn_ground_status(raw).filter("icao24 = 'b'")
    assert collect_tuples(predicted, "predicted_on_ground") == [(bool(known),)]


def test_next_position_beats_last_position_baseline(learned, data_dir):
    history = pd.read_parquet(inputs.CURATED.path(data_dir))
    starts = history.sort_values(["longitude", "latitude"])
    starts = starts.drop_duplicates(["icao24", "time_position"])
    steps = learned("learn_next_position").merge(starts, on=["icao24", "time_position"])

    def median_error_km(prefix: str) -> float:
        coords = steps[
            [
                "next_longitude",
                "next_latitude",
                f"{prefix}longitude",
                f"{prefix}latitude",
            ]
        ]
        return np.median([great_circle_km(*row) for row in coords.to_numpy()])

    assert len(steps) >= 1000 and median_error_km(
        "predicted_"
    ) <= 0.2 * median_error_km("")
    assert steps.predicted_longitude.abs().max() <= 180
    assert steps.predicted_latitude.abs().max() <= 90


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_next_position_holds_out_last_twelve_hours(request, results, tables):
    input_dir = request.getfixturevalue(tables)
    history = pd.read_parquet(inputs.CURATED.path(input_dir))
    columns = [
        "icao24",
        "time_position",
        "longitude",
        "latitude",
        "velocity",
        "true_track",
    ]
    fixes = history[history.on_ground.eq(False)][columns].dropna().sort_values(columns)
    fixes = list(fixes.drop_duplicates(columns[:2]).itertuples(index=False))
    expected = [
        (a.icao24, int(a.time_position), int(b.time_position), b.longitude, b.latitude)
        for a, b in zip(fixes, fixes[1:])
        if a.icao24 == b.icao24
        and b.time_position - a.time_position <= 900
        and history.time_position.max() - a.time_position < 43_200
    ]
    assert_rows_equal(
        [
            row[:5]
            for row in collect_tuples(results.table("learn_next_position", input_dir))
        ],
        expected,
    )


def test_speed_envelope_is_calibrated_and_narrow(learned):
    rows = learned("learn_speed_envelope")
    below = rows.velocity_kmh < rows.low_kmh
    above = rows.velocity_kmh > rows.high_kmh
    assert len(rows) >= 2000 and rows.unusual.equals(below | above)
    assert 0.01 <= below.mean() <= 0.05 and 0.01 <= above.mean() <= 0.05
    global_width = rows.velocity_kmh.quantile(0.975) - rows.velocity_kmh.quantile(0.025)
    assert (rows.low_kmh <= rows.high_kmh).all()
    assert (rows.high_kmh - rows.low_kmh).mean() <= 0.7 * global_width


def test_altitude_band_smoothing_decreases_with_sample_size(spark):
    def fit_high_kmh(num_rows: int) -> float:
        band_df = spark.range(num_rows).selectExpr(
            "100D AS baro_altitude", "300D AS velocity_kmh"
        )
        upper_band_df = spark.range(500).selectExpr("400D", "400D + id")
        return (
            speed_envelope.fit(band_df.union(upper_band_df))
            .filter("band = 0")
            .first()
            .high_kmh
        )

    upper_bounds = [fit_high_kmh(num_rows) for num_rows in (0, 199, 200, 600, 5_000)]
    assert (
        upper_bounds == sorted(upper_bounds, reverse=True)
        and upper_bounds[1] - upper_bounds[2] <= 1
    )
    assert upper_bounds[0] == pytest.approx(887, abs=1) and upper_bounds[-1] == 300


def test_forecast_beats_country_mean_baseline(learned, data_dir):
    history = pd.read_parquet(inputs.CURATED.path(data_dir)).dropna(subset="icao24")
    hour = history.extracted_at.dt.floor("h").rename("hour_start")
    counts = (
        history.groupby([hour, "origin_country"]).icao24.nunique().unstack(fill_value=0)
    )
    counts = counts.asfreq("h", fill_value=0)
    rows = learned("forecast_traffic").pivot(
        index="hour_start", columns="origin_country"
    )

    assert rows.aircraft.to_dict() == counts[-12:].to_dict() and (
        rows.forecast >= 0
    ).all(axis=None)
    error = (rows.forecast - rows.aircraft).abs().to_numpy().sum()
    assert error <= 0.9 * (counts[-12:] - counts[:-12].mean()).abs().to_numpy().sum()


@pytest.mark.parametrize(
    "learn, table, answer, falsified, predictions",
    [
        (
            altitude.learn_missing_altitude,
            inputs.RAW,
            "baro_altitude",
            7.0,
            ["predicted_altitude"],
        ),
        (
            ground_status.learn_ground_status,
            inputs.RAW,
            "on_ground",
            True,
            ["ground_probability"],
        ),
        (
            speed_envelope.learn_speed_envelope,
            inputs.CURATED,
            "velocity",
            7.0,
            ["low_kmh", "high_kmh"],
        ),
    ],
    ids=["altitude", "ground_status", "speed_envelope"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, data_dir, learn, table, answer, falsified, predictions
):
    df = table.read(spark, data_dir)
    poll_time = (
        F.col("snapshot_time")
        if table is inputs.RAW
        else times.epoch_seconds(df.extracted_at)
    )
    is_holdout = (poll_time % 5 == 0) & F.isnotnull(answer)
    corrupted_df = df.withColumn(
        answer, F.when(is_holdout, falsified).otherwise(F.col(answer))
    )
    columns = ["icao24", *predictions]
    assert_rows_equal(learn(corrupted_df).select(columns), learn(df).select(columns))


def test_holdout_positions_do_not_leak_into_predictions(spark):
    def predict(end_longitude: float):
        longitude_by_time = {0: 0.0, 600: 1.0, DAY: 0.0, DAY + 600: end_longitude}
        rows = [
            make_state(str(n), t, lon)
            for n in range(20)
            for t, lon in longitude_by_time.items()
        ]
        steps = next_position.learn_next_position(make_df(spark, rows))
        return collect_tuples(
            steps, "icao24", "predicted_longitude", "predicted_latitude"
        )

    baseline = predict(1.0)
    assert_rows_equal(predict(-3.0), baseline)
    assert [row[1] for row in baseline] == pytest.approx([1.0] * 20, abs=0.05)


def test_holdout_hours_do_not_leak_into_forecast(spark):
    rows = [
        make_state(str(n), hour * 3600)
        for hour in range(60)
        for n in range(1 + hour % 24)
    ]
    spike_rows = [make_state(f"x{n}", 50 * 3600 + n) for n in range(100)]
    forecasts = [
        forecast.forecast_traffic(make_df(spark, states))
        for states in (rows, rows + spike_rows)
    ]
    assert_rows_equal(*(result.drop("aircraft") for result in forecasts))


def make_flight(
    name: str, start: tuple, end: tuple, detour_deg: float = 0.0, **overrides
) -> list[dict]:
    """Generate a synthetic two-hour leg across midnight, with noisy position, altitude and speed."""
    rng = random.Random(name)
    rows = []
    for step in range(13):
        lon, lat = (
            a + (b - a) * step / 12 + rng.gauss(0, 0.1) for a, b in zip(start, end)
        )
        defaults = {
            "baro_altitude": rng.gauss(10_500, 200),
            "velocity": rng.gauss(240, 5),
        }
        position = (lon + 180) % 360 - 180, lat + detour_deg * min(step, 12 - step) / 6
        rows.append(
            make_state(name, DAY - 3600 + 600 * step, *position, **defaults | overrides)
        )
    return rows


def test_corridors_distinguish_direction_and_shape_and_cross_antimeridian(spark):
    routes = {
        "east": ((0, 40), (20, 40)),
        "west": ((20, 40), (0, 40)),
        "detour": ((0, 40), (20, 40), 6.0),
        "pacific": ((170, 0), (190, 0)),
    }
    flights = [
        make_flight(f"{name}{n}", *route)
        for name, route in routes.items()
        for n in range(8)
    ]
    rows = [row for fixes in flights for row in fixes]
    rows += make_flight("lonely0", (60, 0), (70, 10)) + make_flight(
        "circuit0", (5, 5), (5, 5)
    )
    history = make_df(spark, rows)

    assignments = corridors.assign_corridors(
        corridors.resample_legs(history)
    ).toPandas()
    routes_by_corridor = (
        assignments.icao24.str[:-1].groupby(assignments.corridor_id).agg(list)
    )
    assert sorted(routes_by_corridor) == sorted(
        [["lonely"], *([name] * 8 for name in routes)]
    )

    paths = corridors.learn_route_corridors(history).toPandas()
    assert len(paths) == 4 * corridors.NUM_WAYPOINTS and set(paths.legs) == set(
        paths.aircraft
    ) == {8}
    for point in paths[paths.corridor_id.str.startswith("pacific")].itertuples():
        expected_lon = 170 + 20 * (point.waypoint_no - 1) / (
            corridors.NUM_WAYPOINTS - 1
        )
        assert great_circle_km(point.longitude, point.latitude, expected_lon, 0) < 20


def test_corridor_leg_counts_match_assignments(learned, results, data_dir):
    all_legs = results.table("flight_legs", data_dir)
    legs = learned("corridor_legs")
    paths = learned("learn_route_corridors")
    key = ["icao24", "start_time", "end_time"]
    assert sorted(legs[key].values.tolist()) == sorted(
        map(list, collect_tuples(all_legs, *key))
    )
    assert legs.groupby("corridor_id").size().to_dict() == dict(
        zip(paths.corridor_id, paths.legs)
    )
    assert (legs.corridor_id.isna() == legs.reason.notna()).all()
    assert set(legs.reason.dropna()) == {"single_fix", "too_short", "rare_route"}


def test_detects_unusual_flights_that_trigger_no_alert_rule(spark):
    route = (0, 41), (20, 41)
    rows = [row for n in range(200) for row in make_flight(f"usual{n}", *route)]
    # The detour flight stays on the usual route but oscillates between two longitudes.
    base_flight = make_flight("detour", *route)
    rows += [
        fix | {"longitude": base_flight[n % 2]["longitude"]}
        for n, fix in enumerate(base_flight)
    ]
    rows += make_flight("route", (0, 10), (0, -10))
    rows += make_flight("altitude", *route, baro_altitude=3_000.0) + make_flight(
        "speed", *route, velocity=120.0
    )
    scored = unusual_flights.learn_unusual_flights(
        make_df(spark, rows), unusual_share=0.02
    )
    flagged = scored.filter("unusual").select("icao24", "reason")
    assert_rows_equal(
        flagged,
        [(component, component) for component in unusual_flights.SCORE_COMPONENTS],
    )


def test_every_leg_has_an_anomaly_score(results, data_dir):
    scored = results.table("learn_unusual_flights", data_dir)
    legs = results.table("flight_legs", data_dir)
    assert_rows_equal(collect_tuples(scored, *legs.column_names), collect_tuples(legs))
    assert scored["score"].null_count == 0
    assert scored["unusual"].to_numpy().mean() == pytest.approx(0.01, abs=0.002)


def test_imputation_reports_only_alerts_masked_by_missing_values(spark):
    def make_airborne_state(name: str, altitude_m: float, **overrides) -> dict:
        defaults = {
            "baro_altitude": altitude_m,
            "geo_altitude": altitude_m,
            "vertical_rate": 0.0,
        }
        return make_state(name, **defaults | overrides)

    parked = {"on_ground": True, "baro_altitude": None, "velocity": 0.0}
    rows = [make_airborne_state(f"f{n}", 7_000.0 + 500 * n) for n in range(20)]
    rows += [make_state(f"p{n}", **parked) for n in range(20)]
    rows += [
        make_airborne_state("high", 14_000.0, baro_altitude=None),
        make_airborne_state(None, 14_000.0, baro_altitude=None, on_ground=None),
        make_airborne_state("fast", 9_000.0, on_ground=None, velocity=350.0),
        make_airborne_state("ordinary", 9_000.0, baro_altitude=None, on_ground=None),
        make_airborne_state(
            "already alerted", 14_000.0, baro_altitude=None, velocity=350.0
        ),
        make_airborne_state("nowhere", 14_000.0, baro_altitude=None, latitude=None),
        make_airborne_state(
            "no altitudes", 14_000.0, baro_altitude=None, geo_altitude=None
        ),
        make_state("parked", **parked | {"on_ground": None}),
    ]
    alerts = hidden_alerts.find_imputed_alerts(make_df(spark, rows, schemas.RAW))
    expected = [
        ("high", "Altitud técnica extrema 14000.0 m", False, True),
        (None, "Altitud técnica extrema 14000.0 m", True, True),
        ("fast", "Velocidad inusual 1260.0 km/h", True, False),
    ]
    assert_rows_equal(alerts.drop("callsign", "snapshot_time"), expected)
