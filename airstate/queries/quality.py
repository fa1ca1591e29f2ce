"""Data quality and pipeline audit queries."""

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import quality
from airstate.queries import shared_sql as sql
from airstate.sources import inputs
from airstate.sources.feed import assess_payloads


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure payload arrival latency per poll and flag polls that overran the polling interval."""
    return quality.feed_latency(assess_payloads(inputs.PAYLOADS.read(spark, data_dir)))


FEED_LATENCY_SQL = f"""
    SELECT json_extract_string(doc, '$.time')::BIGINT AS snapshot_time, count(*) AS responses,
           sum(json_array_length(doc, '$.states'))::BIGINT AS n_states,
           min(fetched_at) AS first_landed, max(fetched_at) AS last_landed,
           (epoch_us(last_landed) - snapshot_time * 1000000) // 1000000 AS delay_seconds,
           delay_seconds >= 600 AS is_late
    FROM {sql.PARSED_PAYLOADS} WHERE status = 'ok' GROUP BY snapshot_time"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule modifies or drops, per poll."""
    return quality.cleaning_audit(inputs.RAW.read(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
    SELECT snapshot_time, count(*) AS raw_rows,
           count(*) FILTER (callsign <> {sql.STRIPPED_CALLSIGN}) AS trimmed,
           count(*) FILTER (on_ground AND baro_altitude ISNULL) AS altitude_filled,
           count(*) FILTER (on_ground AND velocity ISNULL) AS velocity_filled,
           count(*) FILTER (baro_altitude < 0) AS clamped_low,
           count(*) FILTER (baro_altitude > 22000) AS clamped_high,
           count(*) FILTER (longitude ISNULL OR latitude ISNULL) AS dropped,
           raw_rows - dropped AS kept
    FROM raw_states GROUP BY snapshot_time"""


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed cycles, duplicate snapshots and stale positions per poll."""
    return quality.poll_health(inputs.CURATED.read(spark, data_dir))


POLL_HEALTH_SQL = """
    SELECT extracted_at,
           date_sub('second', lag(extracted_at) OVER (ORDER BY extracted_at), extracted_at)
               AS gap_seconds,
           (gap_seconds >= 1200) IS TRUE AS missed_cycle, count(*) AS row_count,
           count(*) - count(DISTINCT whole_row) AS repeated_rows,
           count(*) FILTER (unkeyed) AS unkeyed_rows,
           count(*) FILTER (NOT unkeyed AND first_poll < extracted_at) AS stale_rows
    FROM (
        SELECT extracted_at, c AS whole_row, (icao24 ISNULL OR time_position ISNULL) AS unkeyed,
               min(extracted_at) OVER (PARTITION BY icao24, time_position) AS first_poll
        FROM curated_states c
    ) GROUP BY extracted_at"""


def conflicting_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which an aircraft has multiple distinct positions."""
    return quality.conflicting_positions(inputs.CURATED.read(spark, data_dir))


CONFLICTING_POSITIONS_SQL = f"""
    SELECT icao24, time_position, count(DISTINCT b) AS positions,
           max({sql.DISTANCE_KM}) AS distance_km
    FROM (
        SELECT icao24, time_position, b, min(b) OVER (PARTITION BY icao24, time_position) AS a
        FROM (SELECT *, struct_pack(longitude, latitude) AS b FROM {sql.IDENTIFIED_STATES})
    ) GROUP BY icao24, time_position HAVING positions > 1"""


def reconcile_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the incremental track table by key against a full rebuild from history."""
    stored_tracks = inputs.TRACKS.read(spark, data_dir)
    return quality.reconcile_tracks(inputs.CURATED.read(spark, data_dir), stored_tracks)


_READINGS_PER_KEY = """
    SELECT icao24, time_position, count(*) AS n, list_sort(list(DISTINCT
        (callsign, origin_country, latitude, longitude, baro_altitude, velocity_kmh))) AS readings
    FROM {} WHERE callsign NOTNULL AND icao24 NOTNULL AND time_position NOTNULL GROUP BY ALL"""

RECONCILE_TRACKS_SQL = f"""
    SELECT make_timestamp(time_position * 1000000)::DATE AS position_date,
           CASE WHEN s.n ISNULL THEN 'missing' WHEN h.n ISNULL THEN 'stored_only'
                WHEN h.readings IS NOT DISTINCT FROM s.readings THEN 'equal'
                ELSE 'different' END AS status,
           count(*) AS n_keys, coalesce(sum(h.n), 0)::BIGINT AS history_rows,
           coalesce(sum(s.n), 0)::BIGINT AS stored_rows
    FROM ({_READINGS_PER_KEY.format(sql.STAGED)}) h
    FULL JOIN ({_READINGS_PER_KEY.format("stored_tracks")}) s USING (icao24, time_position)
    GROUP BY ALL"""


def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ground receiver's total and exclusive coverage."""
    return quality.receiver_coverage(inputs.RAW.read(spark, data_dir))


RECEIVER_COVERAGE_SQL = """
    SELECT sensor_id, count(*) AS observations,
           count(*) FILTER (list_unique(sensors) = 1) AS sole_observations,
           count(DISTINCT icao24) AS aircraft, min(snapshot_time) AS first_seen,
           max(snapshot_time) AS last_seen, min(latitude) AS min_latitude,
           max(latitude) AS max_latitude
    FROM (SELECT *, unnest(list_distinct(sensors)) AS sensor_id FROM raw_states) GROUP BY ALL"""
