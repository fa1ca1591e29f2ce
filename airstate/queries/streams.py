"""Streaming queries that replay an input table in micro-batches and return their output table."""

from pyspark.sql import DataFrame, SparkSession

from airstate.queries import shared_sql as sql
from airstate.sources import inputs
from airstate.sources.feed import repartition_payloads
from airstate.sources.store import Store
from airstate.streaming import alerts, feed, lost_contact, models, sessions, totals
from airstate.streaming.runner import StreamJob, replay


def _run_payload_stream(spark: SparkSession, data_dir: str, job: StreamJob) -> Store:
    store = Store(spark)
    replay(
        repartition_payloads(inputs.PAYLOADS.read(spark, data_dir)),
        "fetched_at",
        job,
        store,
    )
    return store


def _run_poll_stream(
    spark: SparkSession, data_dir: str, job: StreamJob, *columns: str
) -> Store:
    """Replay the history through ``job``, pruned to ``extracted_at`` and ``columns`` if given."""
    store = Store(spark)
    df = inputs.CURATED.read(spark, data_dir)
    replay(
        df.select("extracted_at", *columns) if columns else df,
        "extracted_at",
        job,
        store,
    )
    return store


def stream_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, clean and append each feed response as it arrives."""
    return _run_payload_stream(spark, data_dir, feed.stream_curate).curated.read()


STREAM_CURATE_SQL = f"SELECT * FROM {sql.curated(sql.DECODED_STATES)}"


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh cycle on each micro-batch of responses and return the final staging table."""
    return _run_payload_stream(spark, data_dir, feed.stream_refresh).staging.read()


STREAM_REFRESH_SQL = (
    f"WITH history AS ({STREAM_CURATE_SQL}) SELECT * FROM {sql.staged('history')}"
)


def stream_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load track points incrementally, deduplicating by key and keeping the first to arrive."""
    return _run_poll_stream(spark, data_dir, models.stream_tracks).tracks.read()


_DEDUPLICATED_STATES = sql.first_per_second(
    f"{sql.IDENTIFIED_STATES} WHERE callsign NOTNULL",
    "extracted_at, callsign, origin_country, latitude, longitude, baro_altitude, velocity_kmh",
)

STREAM_TRACKS_SQL = f"SELECT * FROM {sql.track_points(_DEDUPLICATED_STATES)}"


def stream_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep staging and the three full-refresh marts up to date; return the final country mart."""
    return _run_poll_stream(spark, data_dir, models.stream_marts).country_mart.read()


STREAM_MARTS_SQL = sql.COUNTRY_MART


def stream_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit deduplicated alerts as observations arrive."""
    columns = ("icao24", "time_position", "on_ground", "velocity", "baro_altitude")
    store = _run_poll_stream(spark, data_dir, alerts.stream_alert_feed, *columns)
    return alerts.alert_feed(store).read()


STREAM_ALERT_FEED_SQL = f"""
    SELECT DISTINCT icao24, time_position, {sql.ALERT_LEVEL} AS alert_level
    FROM {sql.IDENTIFIED_STATES} WHERE {sql.IS_ALERT}"""


def stream_aircraft_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert observations to maintain one current record per aircraft."""
    columns = ("icao24", "time_position", "callsign", "longitude", "latitude")
    store = _run_poll_stream(spark, data_dir, totals.stream_aircraft_upsert, *columns)
    return totals.aircraft(store).read()


STREAM_AIRCRAFT_UPSERT_SQL = f"""
    SELECT icao24, min(time_position) OVER own AS first_seen, time_position AS last_seen,
           count(*) OVER own AS observations, callsign, longitude, latitude
    FROM {sql.IDENTIFIED_STATES} WINDOW own AS (PARTITION BY icao24)
    QUALIFY row_number() OVER (
        own ORDER BY time_position DESC, extracted_at DESC, longitude, latitude, callsign
    ) = 1"""


def stream_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per country over 30-minute windows that slide every 10 minutes."""
    columns = ("origin_country", "time_position", "on_ground", "velocity")
    store = _run_poll_stream(spark, data_dir, totals.stream_country_windows, *columns)
    return totals.country_windows(store).read()


STREAM_COUNTRY_WINDOWS_SQL = """
    SELECT make_timestamp((floor(time_position / 600)::BIGINT - back) * 600 * 1000000)
               AS window_start,
           origin_country, count(*) AS observations, count(*) FILTER (NOT on_ground) AS airborne,
           avg(velocity * 3.6) FILTER (NOT on_ground) AS mean_speed_kmh
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM curated_states WHERE time_position NOTNULL)
    GROUP BY ALL"""


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's messages into periods of continuous contact as they arrive."""
    columns = ("icao24", "last_contact", "baro_altitude")
    store = _run_poll_stream(
        spark, data_dir, sessions.stream_contact_sessions, *columns
    )
    return sessions.contact_sessions(store).read()


STREAM_CONTACT_SESSIONS_SQL = """
    WITH messages AS (
        SELECT *, last_contact - lag(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact)
            AS gap
        FROM curated_states WHERE icao24 NOTNULL AND last_contact NOTNULL
    )
    SELECT icao24, min(last_contact) AS session_start, max(last_contact) AS session_end,
           count(*) AS observations, max(baro_altitude) AS max_altitude
    FROM (
        SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY icao24 ORDER BY last_contact)
            AS session_no
        FROM messages
    ) GROUP BY icao24, session_no"""


def stream_lost_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aircraft that drop out of the feed while airborne, and when contact is regained."""
    columns = ("icao24", "on_ground", "baro_altitude")
    store = _run_poll_stream(
        spark, data_dir, lost_contact.stream_lost_contact, *columns
    )
    return lost_contact.losses(store).read()


STREAM_LOST_CONTACT_SQL = """
    WITH sightings AS (
        SELECT icao24, extracted_at, dense_rank() OVER (ORDER BY extracted_at) AS poll_no,
               bool_or(NOT on_ground) AS airborne,
               max(baro_altitude) FILTER (NOT on_ground) AS last_altitude
        FROM curated_states GROUP BY icao24, extracted_at
    )
    SELECT icao24, extracted_at AS last_seen_at, last_altitude,
           lead(extracted_at) OVER own AS regained_at
    FROM sightings WHERE icao24 NOTNULL WINDOW own AS (PARTITION BY icao24 ORDER BY poll_no)
    QUALIFY airborne AND poll_no + 3
        < coalesce(lead(poll_no) OVER own, (SELECT max(poll_no) + 1 FROM sightings))"""
