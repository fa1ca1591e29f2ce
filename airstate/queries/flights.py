"""Aircraft movement queries: legs, take-offs, position jumps, track resampling and cleaning."""

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import flights, paths
from airstate.queries import shared_sql as sql
from airstate.sources import inputs


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive position fixes whose implied speed exceeds the sensor-error threshold."""
    return flights.position_jumps(inputs.CURATED.read(spark, data_dir))


POSITION_JUMPS_SQL = f"""
    SELECT b.icao24, b.time_position, a.time_position AS previous_time,
           {sql.DISTANCE_KM} AS distance_km,
           distance_km / ((b.time_position - a.time_position) / 3600) AS implied_kmh
    FROM {sql.steps(sql.POSITION_FIXES)} WHERE implied_kmh > 1500"""


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's history into airborne legs and compute the distance flown."""
    return flights.flight_legs(inputs.CURATED.read(spark, data_dir))


FLIGHT_LEGS_SQL = f"""
    WITH flown AS (
        SELECT b.icao24, b.time_position,
               CASE WHEN NOT a.on_ground AND b.time_position - a.time_position <= 1800
                    THEN {sql.DISTANCE_KM} END AS step_km
        FROM {sql.steps(sql.STATUS_FIXES)} WHERE NOT b.on_ground
    )
    SELECT icao24, min(time_position) AS start_time, max(time_position) AS end_time,
           count(*) AS n_points, coalesce(sum(step_km), 0) AS distance_km
    FROM (
        SELECT *, count(*) FILTER (step_km ISNULL)
            OVER (PARTITION BY icao24 ORDER BY time_position) AS leg
        FROM flown
    ) GROUP BY icao24, leg"""


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leg count, airborne seconds and kilometres flown per aircraft and day."""
    return flights.aircraft_utilization(inputs.CURATED.read(spark, data_dir))


AIRCRAFT_UTILIZATION_SQL = f"""
    SELECT icao24, flight_date, count(*) FILTER (flown IS NOT TRUE) AS legs,
           coalesce(sum(seconds) FILTER (flown), 0)::BIGINT AS airborne_seconds,
           coalesce(sum(km) FILTER (flown), 0) AS distance_km
    FROM (
        SELECT b.icao24, make_timestamp(b.time_position * 1000000)::DATE AS flight_date,
               b.time_position - a.time_position AS seconds, {sql.DISTANCE_KM} AS km,
               NOT a.on_ground AND seconds <= 1800 AS flown
        FROM {sql.steps(sql.STATUS_FIXES)} WHERE NOT b.on_ground
    ) GROUP BY ALL"""


def turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground time and location of each aircraft's stops between two flights."""
    return flights.turnarounds(inputs.CURATED.read(spark, data_dir))


TURNAROUNDS_SQL = f"""
    WITH fixes AS (
        SELECT *, NOT lag(on_ground) OVER own AS arrives, NOT lead(on_ground) OVER own AS departs
        FROM {sql.STATUS_FIXES} WINDOW own AS (PARTITION BY icao24 ORDER BY time_position)
    )
    SELECT b.icao24, a.time_position AS arrival_time, b.time_position AS departure_time,
           a.longitude, a.latitude, departure_time - arrival_time AS ground_seconds
    FROM (FROM fixes WHERE on_ground AND departs) b
    ASOF JOIN (FROM fixes WHERE on_ground AND arrives) a
        ON a.icao24 = b.icao24 AND a.time_position <= b.time_position
    WHERE {sql.DISTANCE_KM} <= 10"""


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect take-offs and landings from ground status transitions."""
    return flights.takeoffs_and_landings(inputs.CURATED.read(spark, data_dir))


TAKEOFFS_AND_LANDINGS_SQL = f"""
    SELECT b.icao24, b.time_position AS time_after, a.time_position AS time_before,
           if(a.on_ground, 'takeoff', 'landing') AS movement,
           if(a.on_ground, a.longitude, b.longitude) AS longitude,
           if(a.on_ground, a.latitude, b.latitude) AS latitude
    FROM {sql.steps(sql.STATUS_FIXES)}
    WHERE a.on_ground <> b.on_ground AND time_after - time_before <= 1800"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all trajectories to aligned ten-minute intervals."""
    return flights.resample_tracks(inputs.CURATED.read(spark, data_dir))


RESAMPLE_TRACKS_SQL = f"""
    WITH ticks AS (
        SELECT a, b, unnest(range(a.time_position // 600 * 600 + 600, b.time_position, 600)) AS tick
        FROM {sql.steps(sql.POSITION_FIXES)} WHERE b.time_position - a.time_position <= 1800
    ), moved AS (
        SELECT *, (tick - a.time_position) / (b.time_position - a.time_position) AS part,
               b.longitude - a.longitude AS east,
               a.longitude + part * if(abs(east) > 180, east - 360 * sign(east), east) AS lon
        FROM ticks
    )
    SELECT b.icao24 AS icao24, tick, if(abs(lon) > 180, lon - 360 * sign(lon), lon) AS longitude,
           a.latitude + part * (b.latitude - a.latitude) AS latitude, true AS interpolated
    FROM moved
    UNION ALL
    SELECT icao24, time_position, longitude, latitude, false
    FROM {sql.POSITION_FIXES} WHERE time_position = time_position // 600 * 600"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each aircraft's track for rendering while preserving its shape."""
    return paths.simplify_tracks(inputs.CURATED.read(spark, data_dir))


def despike_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each position fix is reachable from the last accepted fix."""
    return paths.despike_tracks(inputs.CURATED.read(spark, data_dir))
