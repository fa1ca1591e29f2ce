"""Queries for the latest aircraft states and callsign usage."""

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import aircraft
from airstate.queries import shared_sql as sql
from airstate.sources import inputs

_STATES_WITH_CALLSIGN = (
    "(SELECT * FROM curated_states WHERE icao24 NOTNULL AND callsign <> '')"
)


def latest_state_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's latest state and its age, regardless of the ``is_latest`` flag."""
    return aircraft.latest_state_per_aircraft(inputs.CURATED.read(spark, data_dir))


LATEST_STATE_PER_AIRCRAFT_SQL = f"""
    SELECT icao24, callsign, origin_country, time_position, longitude, latitude, baro_altitude,
           on_ground, velocity_kmh,
           (SELECT max(time_position) FROM curated_states) - time_position AS age_seconds
    FROM {sql.IDENTIFIED_STATES}
    QUALIFY row_number() OVER (
        PARTITION BY icao24 ORDER BY time_position DESC, extracted_at DESC, longitude, latitude,
            baro_altitude, velocity, on_ground, callsign, origin_country
    ) = 1"""


def shared_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return callsigns used by multiple aircraft at once. Searching for one mixes their tracks."""
    return aircraft.shared_callsigns(inputs.CURATED.read(spark, data_dir))


SHARED_CALLSIGNS_SQL = f"""
    SELECT callsign, count(DISTINCT extracted_at) AS shared_polls,
           min(extracted_at) AS first_shared,
           max(extracted_at) AS last_shared, max(at_once) AS max_at_once, aircraft
    FROM (
        SELECT *, count(DISTINCT icao24) OVER (PARTITION BY callsign, extracted_at) AS at_once,
               count(DISTINCT icao24) OVER (PARTITION BY callsign) AS aircraft
        FROM {_STATES_WITH_CALLSIGN}
    ) WHERE at_once > 1 GROUP BY ALL"""


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's callsign history as validity intervals (SCD Type 2)."""
    return aircraft.callsign_history(inputs.CURATED.read(spark, data_dir))


CALLSIGN_HISTORY_SQL = f"""
    WITH polls AS (
        SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY extracted_at)
            - row_number() OVER (PARTITION BY icao24, callsign ORDER BY extracted_at) AS period
        FROM (SELECT icao24, extracted_at, min(callsign) AS callsign FROM {_STATES_WITH_CALLSIGN} GROUP BY ALL)
    )
    SELECT icao24, min(extracted_at) AS valid_from,
           lead(min(extracted_at)) OVER (PARTITION BY icao24 ORDER BY min(extracted_at))
               AS valid_to,
           callsign, count(*) AS polls
    FROM polls GROUP BY icao24, callsign, period"""


def aircraft_callsign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft into connected components linked by shared callsigns."""
    return aircraft.aircraft_callsign_groups(inputs.CURATED.read(spark, data_dir))


AIRCRAFT_CALLSIGN_GROUPS_SQL = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT icao24, callsign FROM {_STATES_WITH_CALLSIGN} WHERE callsign <> '00000000'
    ), reached(icao24, member) AS (
        SELECT icao24, icao24 FROM curated_states WHERE icao24 NOTNULL
        UNION
        SELECT r.icao24, b.icao24
        FROM reached r JOIN uses a ON a.icao24 = r.member JOIN uses b USING (callsign)
    )
    SELECT icao24, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""
