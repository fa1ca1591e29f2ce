"""Test grid joins against brute-force comparison in the cases most likely to miss a pair."""

import math
import random

import pytest

from airstate.operators import proximity
from tests.support import assert_rows_equal, at, make_df, great_circle_km, make_state


def generate_nearby_states(
    count: int, lon: float, lat: float, lon_spread: float, lat_spread: float, seed=0
) -> list[dict]:
    rng = random.Random(seed)
    return [
        make_state(
            f"{seed}{index:05}",
            rng.randrange(-60, 1),
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            min(lat + rng.uniform(-lat_spread, lat_spread), 90.0),
            poll=0,
            baro_altitude=12_400.0 + 100 * rng.randrange(12),
        )
        for index in range(count)
    ]


def distance_km(a: dict, b: dict) -> float:
    return great_circle_km(a["longitude"], a["latitude"], b["longitude"], b["latitude"])


def close_pairs(rows: list[dict]) -> list[tuple[dict, dict]]:
    return [
        (a, b)
        for a in rows
        for b in rows
        if a["icao24"] < b["icao24"]
        and abs(a["time_position"] - b["time_position"]) <= 30
        and abs(a["baro_altitude"] - b["baro_altitude"]) < 300
        and distance_km(a, b) <= 9.26
    ]


@pytest.mark.parametrize("rows_per_shard", [3, proximity.ROWS_PER_SHARD])
def test_finds_encounters_across_antimeridian_equator_and_pole(
    spark, monkeypatch, rows_per_shard
):
    monkeypatch.setattr(proximity, "ROWS_PER_SHARD", rows_per_shard)
    rows = generate_nearby_states(150, 180, 0, 0.3, 0.3, 1) + generate_nearby_states(
        150, 0, 89.9, 180, 0.15, 2
    )
    expected = [
        (at(0), a["icao24"], b["icao24"], distance_km(a, b))
        for a, b in close_pairs(rows)
    ]
    assert len(expected) > 500
    assert_rows_equal(
        proximity.close_encounters(make_df(spark, rows + rows[:50])), expected
    )


def test_finds_all_encounters_for_hot_icao24_keys(spark, monkeypatch):
    monkeypatch.setattr(proximity, "MAX_ROWS_PER_SIGHTING", 10)
    rows = generate_nearby_states(150, 5, 50, 0.15, 0.1)
    for index, row in enumerate(rows[:90]):
        row["icao24"] = ("", "000100+", "zzzzzz")[index % 3]
    min_distances = {}
    for a, b in close_pairs(rows):
        pair = at(0), a["icao24"], b["icao24"]
        min_distances[pair] = min(distance_km(a, b), min_distances.get(pair, math.inf))
    assert (at(0), "", "zzzzzz") in min_distances
    expected = [(*pair, distance) for pair, distance in min_distances.items()]
    assert_rows_equal(proximity.close_encounters(make_df(spark, rows)), expected)


@pytest.mark.parametrize("crowded_sites", [8, 10_000])
def test_nearest_traffic_in_and_around_dense_cluster(spark, crowded_sites):
    rows = generate_nearby_states(80, 180, 40, 2, 2, 1) + generate_nearby_states(
        200, 180, 40, 0.1, 0.1, 2
    )
    rows += generate_nearby_states(12, 179.95, 40, 0, 0, 3)
    expected = []
    for row in (row for row in rows if row["baro_altitude"] > 13_000):
        neighbours = sorted(
            (distance_km(row, other), other["icao24"])
            for other in rows
            if other is not row
        )
        expected += [
            (at(0), row["icao24"], rank, icao24, distance)
            for rank, (distance, icao24) in enumerate(neighbours[:3], start=1)
            if distance <= 50
        ]
    actual = proximity.nearest_traffic_to_alerts(
        make_df(spark, rows), crowded_sites=crowded_sites
    )
    assert_rows_equal(actual, expected)
