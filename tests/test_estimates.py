"""Test that sketches stay within their error bounds and samples are unbiased and deterministic."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airstate.operators import sketches, traffic
from airstate.queries.models import BUILD_ALERT_MART_SQL
from airstate.sources import inputs
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    make_df,
    make_state,
    collect_tuples,
)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(folder) -> pd.DataFrame:
    return pd.read_parquet(inputs.CURATED.path(folder))


def query_row_counts(folder: str, sql: str) -> Counter:
    with connect_duckdb(folder) as connection:
        return Counter(connection.sql(sql).fetchall())


def test_daily_and_cumulative_distinct_aircraft_are_within_tolerance(results, folder):
    observation_counts = query_row_counts(
        folder,
        """SELECT origin_country, extracted_at::DATE, icao24
           FROM curated_states WHERE icao24 NOTNULL""",
    )
    rows = collect_tuples(results.table("approx_distinct_aircraft", folder))
    assert Counter(row[:2] for row in rows) == Counter(
        {key[:2] for key in observation_counts}
    )
    for country, day, observations, daily_estimate, cumulative_estimate in rows:
        daily_keys = [key for key in observation_counts if key[:2] == (country, day)]
        cumulative_aircraft = {
            key[2] for key in observation_counts if key[0] == country and key[1] <= day
        }
        assert observations == sum(observation_counts[key] for key in daily_keys)
        assert daily_estimate == pytest.approx(len(daily_keys), rel=0.05, abs=2)
        assert cumulative_estimate == pytest.approx(
            len(cumulative_aircraft), rel=0.05, abs=2
        )


def test_high_cardinality_estimate_is_unaffected_by_duplicates(spark):
    def estimate_cardinality(num_rows: int, num_partitions: int):
        states = spark.range(0, num_rows, numPartitions=num_partitions).select(
            (F.col("id") % 60_000).cast("string").alias("icao24"),
            F.lit("Veldoria").alias("origin_country"),
            F.expr("TIMESTAMP_NTZ '2024-01-01'").alias("extracted_at"),
        )
        daily_sketches = sketches.daily_aircraft_sketches(states)
        assert daily_sketches.select(F.length("sketch")).first()[0] < 17_000
        return collect_tuples(
            sketches.estimate_distinct_aircraft(daily_sketches),
            "aircraft",
            "aircraft_to_date",
        )

    baseline = estimate_cardinality(60_000, 1)
    assert baseline == estimate_cardinality(150_000, 7)
    assert baseline[0] == pytest.approx((60_000, 60_000), rel=0.05)


def test_speed_percentiles_are_within_rank_error_bounds(results, folder, history):
    airborne = history[history.on_ground.eq(False)].dropna(
        subset=["baro_altitude", "velocity"]
    )
    speeds_by_band = dict(
        list((airborne.velocity * 3.6).groupby(airborne.baro_altitude // 2000 * 2000))
    )
    rows = collect_tuples(results.table("approx_speed_percentiles", folder))
    band_counts = [(band, len(speeds)) for band, speeds in speeds_by_band.items()]
    assert sorted(row[:2] for row in rows) == band_counts
    for band, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                (speeds_by_band[band] < estimate).sum() + 1,
                (speeds_by_band[band] <= estimate).sum() + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def assert_frequency_estimates(rows: list[tuple], counts: Counter) -> None:
    n = counts.total()
    assert {name for name, count in counts.items() if count >= 0.001 * n} <= {
        r[0] for r in rows
    }
    for callsign, estimate, total in rows:
        assert total == n and counts[callsign] >= 0.0005 * n
        assert abs(estimate - counts[callsign]) <= 0.0005 * n


def test_frequent_callsigns_are_within_error_bounds(results, folder, history):
    rows = collect_tuples(results.table("approx_frequent_callsigns", folder))
    assert_frequency_estimates(rows, Counter(history.callsign.dropna()))


def test_frequent_callsigns_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    callsign = (
        F.when(row_id % 1_000 == 1, "EXACTLY")
        .when(row_id % 2_200 == 2, "TOO RARE")
        .when(row_id % 3 == 0, "")
        .otherwise(row_id.cast("string"))
    )
    states = spark.range(0, 400_000, numPartitions=5).select(callsign.alias("callsign"))
    counts = Counter(name for name, in collect_tuples(states))
    assert_frequency_estimates(
        collect_tuples(sketches.frequent_callsigns(states)), counts
    )


@pytest.mark.parametrize(
    "name, population",
    [
        (
            "speed_sample",
            """SELECT callsign, origin_country, velocity, velocity * 3.6
               FROM curated_states WHERE velocity NOTNULL""",
        ),
        (
            "alert_sample",
            f"""SELECT callsign, alert_level FROM ({BUILD_ALERT_MART_SQL})
                WHERE alert_level <> 'Normal'""",
        ),
    ],
    ids=["speeds", "alerts"],
)
def test_spot_samples_contain_five_source_rows(results, folder, name, population):
    sample = Counter(collect_tuples(results.table(name, folder)))
    assert sample.total() == 5 and sample <= query_row_counts(folder, population)


def test_map_sample_contains_up_to_twenty_source_rows_per_cell(results, folder):
    population = query_row_counts(
        folder,
        """SELECT floor(latitude / 4)::INT, floor(longitude / 4)::INT,
                  icao24, extracted_at, longitude, latitude FROM curated_states""",
    )
    cell_sizes = Counter(row[:2] for row in population.elements())
    rows = collect_tuples(results.table("sample_map_points", folder))
    assert Counter(row[:2] + row[4:] for row in rows) <= population
    expected = [
        (*cell, n + 1, size)
        for cell, size in cell_sizes.items()
        for n in range(min(size, 20))
    ]
    assert_rows_equal([row[:4] for row in rows], expected)


def test_map_sample_treats_duplicates_independently_and_ignores_row_order(spark):
    rows = [
        make_state("copy" if i < 50 else str(i), lon=4.0 * cell - 180)
        for cell in range(80)
        for i in range(200)
    ]
    sample = collect_tuples(traffic.sample_map_points(make_df(spark, rows)))
    duplicates_per_cell = Counter(row[1] for row in sample if row[4] == "copy")
    assert duplicates_per_cell.total() / len(sample) == pytest.approx(0.25, abs=0.04)
    assert max(duplicates_per_cell.values()) < 13 and len(duplicates_per_cell) > 75
    assert_rows_equal(
        traffic.sample_map_points(make_df(spark, rows[::-1]).repartition(3)), sample
    )
