"""Exact and approximate traffic reports over the full history."""

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import sketches, traffic
from airstate.sources import inputs
from airstate.sources.store import Store


def replay_dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the dashboard's summary metrics as of each poll."""
    return traffic.replay_dashboard_history(inputs.CURATED.read(spark, data_dir))


REPLAY_DASHBOARD_HISTORY_SQL = """
    WITH polls AS (
        SELECT extracted_at, count(*) AS poll_rows,
               max(max(time_position)) OVER (ORDER BY extracted_at) AS last_update
        FROM curated_states GROUP BY extracted_at
    )
    SELECT p.extracted_at, last_update, count(c.extracted_at) AS active,
           count(*) FILTER (NOT on_ground) AS airborne, count(*) FILTER (on_ground) AS grounded,
           if(active = 0, 0, avg(velocity * 3.6) FILTER (NOT on_ground)) AS mean_speed_kmh,
           poll_rows
    FROM polls p LEFT JOIN curated_states c
        ON c.time_position = last_update AND c.extracted_at <= p.extracted_at
    GROUP BY p.extracted_at, last_update, poll_rows"""


def hourly_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten countries by observation count, with their previous-hour rank."""
    return traffic.hourly_top_countries(inputs.CURATED.read(spark, data_dir))


HOURLY_TOP_COUNTRIES_SQL = """
    WITH counts AS (
        SELECT date_trunc('hour', extracted_at) AS hour_start, origin_country,
               count(*) AS observations
        FROM curated_states WHERE origin_country NOTNULL GROUP BY ALL
    ), ranked AS (
        SELECT hour_start,
               row_number() OVER (in_hour ORDER BY observations DESC, origin_country)::INT
                   AS country_rank,
               origin_country, observations, observations / sum(observations) OVER in_hour AS share
        FROM counts WINDOW in_hour AS (PARTITION BY hour_start)
    )
    SELECT r.*, p.country_rank AS previous_rank
    FROM ranked r LEFT JOIN ranked p
        ON p.origin_country = r.origin_country AND p.hour_start = r.hour_start - INTERVAL 1 HOUR
    WHERE r.country_rank <= 10"""


def hourly_altitude_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly altitude histograms over all history, zero-filling empty hours and bands."""
    return traffic.hourly_altitude_profile(inputs.CURATED.read(spark, data_dir))


HOURLY_ALTITUDE_PROFILE_SQL = """
    WITH states AS (
        SELECT date_trunc('hour', extracted_at) AS hour_start, baro_altitude,
               floor(baro_altitude / 1000)::BIGINT * 1000 AS alt_low
        FROM curated_states
    ), hours AS (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
            AS hour_start
        FROM states
    ), counts AS (
        SELECT hour_start, alt_low, count(baro_altitude) AS observations
        FROM (SELECT hour_start, unnest(range(0, 16000, 1000)) AS alt_low FROM hours)
        LEFT JOIN states USING (hour_start, alt_low) GROUP BY ALL
    )
    SELECT *, observations / nullif(sum(observations) OVER (PARTITION BY hour_start), 0) AS share
    FROM counts"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up observations, distinct aircraft and mean speed by day, country and ground status."""
    return traffic.traffic_rollup(inputs.CURATED.read(spark, data_dir))


TRAFFIC_ROLLUP_SQL = """
    SELECT (3 - grouping(snapshot_date) - grouping(origin_country) - grouping(on_ground))::INT
               AS depth,
           snapshot_date, origin_country, on_ground, count(*) AS observations,
           count(DISTINCT icao24) AS aircraft, avg(velocity * 3.6) AS mean_speed_kmh
    FROM (SELECT *, extracted_at::DATE AS snapshot_date FROM curated_states)
    GROUP BY ROLLUP (snapshot_date, origin_country, on_ground) HAVING observations > 0"""


def traffic_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all positions into map grid cells at four resolutions."""
    return traffic.traffic_density_tiles(inputs.CURATED.read(spark, data_dir))


TRAFFIC_DENSITY_TILES_SQL = """
    SELECT cell_size, floor(latitude / cell_size)::INT AS cell_row,
           floor(longitude / cell_size)::INT AS cell_col, count(*) AS observations,
           count(*) FILTER (on_ground) AS grounded, count(DISTINCT icao24) AS aircraft,
           avg(baro_altitude) AS mean_altitude
    FROM (SELECT *, unnest([16, 4, 1, 0.25]::DOUBLE[]) AS cell_size FROM curated_states)
    GROUP BY ALL"""


def fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft that appeared, disappeared or were first seen in each poll."""
    return traffic.fleet_turnover(inputs.CURATED.read(spark, data_dir))


FLEET_TURNOVER_SQL = """
    WITH fleets AS (
        SELECT extracted_at, list_distinct(list(icao24)) AS fleet,
               count(DISTINCT icao24) FILTER (extracted_at = debut) AS first_seen
        FROM (SELECT *, min(extracted_at) OVER (PARTITION BY icao24) AS debut FROM curated_states)
        GROUP BY extracted_at
    )
    SELECT extracted_at, len(fleet) AS aircraft,
           len(fleet) - len(list_intersect(fleet, earlier)) AS appeared,
           len(earlier) - len(list_intersect(fleet, earlier)) AS vanished, first_seen
    FROM (SELECT *, lag(fleet, 1, []) OVER (ORDER BY extracted_at) AS earlier FROM fleets)"""


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 20 rows per 4-degree cell so that low-traffic areas stay visible."""
    return traffic.sample_map_points(inputs.CURATED.read(spark, data_dir))


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct aircraft per country from stored daily sketches."""
    daily_sketches_df = sketches.daily_aircraft_sketches(
        inputs.CURATED.read(spark, data_dir)
    )
    table = Store(spark, root).table("aircraft_sketches", daily_sketches_df.schema)
    table.replace(daily_sketches_df)
    return sketches.estimate_distinct_aircraft(table.read())


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate airborne speed percentiles for each altitude band."""
    return sketches.speed_percentiles(inputs.CURATED.read(spark, data_dir))


def approx_frequent_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which callsigns account for at least 0.1% of all track points."""
    return sketches.frequent_callsigns(inputs.CURATED.read(spark, data_dir))
