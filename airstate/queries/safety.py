"""Safety queries: alert analysis, emergency codes and aircraft separation."""

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import alerts, proximity
from airstate.queries import shared_sql as sql
from airstate.sources import inputs


def alert_rates_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts by kind and the overall alert rate per day and country."""
    return alerts.alert_rates_by_country(inputs.CURATED.read(spark, data_dir))


ALERT_RATES_BY_COUNTRY_SQL = f"""
    SELECT extracted_at::DATE AS snapshot_date, origin_country, count(*) AS airborne,
           count(*) FILTER (kind = 'sensor_error') AS sensor_error,
           count(*) FILTER (kind = 'unusual_speed') AS unusual_speed,
           count(*) FILTER (kind = 'extreme_altitude') AS extreme_altitude,
           count(*) FILTER (kind = 'low_fast') AS low_fast,
           count(*) FILTER (kind <> 'normal') / count(*) AS alert_rate,
           count(DISTINCT icao24) FILTER (kind <> 'normal') AS alerted_aircraft
    FROM (SELECT *, {sql.ALERT_KIND} AS kind FROM {sql.STAGED} WHERE NOT on_ground) GROUP BY ALL"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's consecutive alerts of the same kind into episodes."""
    return alerts.alert_episodes(inputs.CURATED.read(spark, data_dir))


ALERT_EPISODES_SQL = f"""
    WITH points AS (
        SELECT icao24, time_position, arg_min(kind, list_position(
            ['sensor_error', 'unusual_speed', 'extreme_altitude', 'low_fast', 'normal'], kind
        )) AS kind
        FROM (SELECT *, {sql.ALERT_KIND} AS kind FROM {sql.IDENTIFIED_STATES} WHERE NOT on_ground) GROUP BY ALL
    ), marked AS (
        SELECT *, kind <> lag(kind) OVER w OR time_position - lag(time_position) OVER w > 1800
            AS cut
        FROM points WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)
    )
    SELECT icao24, min(time_position) AS start_time, max(time_position) AS end_time, kind,
           count(*) AS n_points
    FROM (
        SELECT *, count(*) FILTER (cut) OVER (PARTITION BY icao24 ORDER BY time_position) AS episode
        FROM marked
    ) WHERE kind <> 'normal' GROUP BY icao24, episode, kind"""


def alert_track_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the aircraft's track in the 30 minutes before and after each alert."""
    return alerts.alert_track_context(inputs.CURATED.read(spark, data_dir))


ALERT_TRACK_CONTEXT_SQL = f"""
    SELECT a.icao24, a.time_position,
           count(*) FILTER (c.time_position < a.time_position) AS rows_before,
           count(*) FILTER (c.time_position > a.time_position) AS rows_after,
           avg(velocity_kmh) AS mean_speed_kmh, avg(baro_altitude) AS mean_altitude
    FROM (SELECT DISTINCT icao24, time_position FROM {sql.IDENTIFIED_STATES} WHERE {sql.IS_ALERT}) a
    LEFT JOIN {sql.IDENTIFIED_STATES} c
        ON c.icao24 = a.icao24 AND abs(c.time_position - a.time_position) BETWEEN 1 AND 1800
    GROUP BY ALL"""


def emergency_squawks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emergency transponder codes in the raw archive, since curated data omits squawks."""
    return alerts.emergency_squawks(inputs.RAW.read(spark, data_dir))


EMERGENCY_SQUAWKS_SQL = """
    SELECT icao24, squawk, make_timestamp(snapshot_time * 1000000)::DATE AS snapshot_date,
           min(snapshot_time) AS first_seen, max(snapshot_time) AS last_seen,
           count(DISTINCT snapshot_time) AS polls,
           count(DISTINCT snapshot_time) FILTER (NOT on_ground) AS airborne_polls
    FROM raw_states WHERE icao24 NOTNULL AND squawk IN ('7500', '7600', '7700') GROUP BY ALL"""


def confirm_descent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate high-speed descent alerts against the vertical rate in the raw archive."""
    return alerts.confirm_descent_alerts(inputs.RAW.read(spark, data_dir))


CONFIRM_DESCENT_ALERTS_SQL = """
    SELECT *, alerts / sum(alerts) OVER (PARTITION BY snapshot_date) AS share
    FROM (
        SELECT make_timestamp(snapshot_time * 1000000)::DATE AS snapshot_date,
               coalesce(['descending', 'level', 'climbing'][sign(vertical_rate) + 2], 'unknown')
                   AS trend,
               count(*) AS alerts, count(DISTINCT icao24) AS aircraft
        FROM raw_states
        WHERE NOT on_ground AND longitude NOTNULL AND latitude NOTNULL AND baro_altitude < 500
            AND velocity * 3.6 > 450 AND velocity * 3.6 <= 1200
        GROUP BY ALL
    )"""


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft within the separation thresholds in each poll."""
    return proximity.close_encounters(inputs.CURATED.read(spark, data_dir))


CLOSE_ENCOUNTERS_SQL = f"""
    WITH flying AS (SELECT * FROM {sql.IDENTIFIED_STATES} WHERE NOT on_ground)
    SELECT extracted_at, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
           min({sql.DISTANCE_KM}) AS distance_km
    FROM flying a JOIN flying b USING (extracted_at)
    WHERE a.icao24 < b.icao24 AND abs(a.time_position - b.time_position) <= 30
        AND abs(a.baro_altitude - b.baro_altitude) < 300
    GROUP BY ALL HAVING distance_km <= 9.26"""


def nearest_traffic_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest airborne neighbours of each alerted aircraft, per poll."""
    return proximity.nearest_traffic_to_alerts(inputs.CURATED.read(spark, data_dir))


NEAREST_TRAFFIC_TO_ALERTS_SQL = f"""
    WITH flying AS (
        SELECT *, bool_or({sql.IS_ALERT}) OVER in_poll AS alerted
        FROM {sql.STAGED} WHERE NOT on_ground AND icao24 NOTNULL
        WINDOW in_poll AS (PARTITION BY extracted_at, icao24)
        QUALIFY row_number() OVER (in_poll ORDER BY longitude, latitude) = 1
    ), pairs AS (
        SELECT extracted_at, a.icao24, b.icao24 AS neighbour_icao24,
               {sql.DISTANCE_KM} AS distance_km
        FROM flying a JOIN flying b USING (extracted_at) WHERE a.alerted AND a.icao24 <> b.icao24
    )
    SELECT extracted_at, icao24, row_number() OVER (
               PARTITION BY extracted_at, icao24 ORDER BY distance_km, neighbour_icao24
           )::INT AS neighbour_rank, neighbour_icao24, distance_km
    FROM pairs WHERE distance_km <= 50 QUALIFY neighbour_rank <= 3"""
