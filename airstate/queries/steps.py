"""Individual pipeline transformations, each applied to a full input table in isolation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import cleaning, dashboard, marts, staging, tracks
from airstate.queries import shared_sql as sql
from airstate.queries.dashboard import COUNTRIES, DASHBOARD_OVERVIEW_SQL, STATUS_COLORS
from airstate.sources import feed, inputs


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_states(inputs.CURATED.read(spark, data_dir))


def decode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode feed responses into typed state vectors without persisting them."""
    return feed.decode_states(inputs.PAYLOADS.read(spark, data_dir))


DECODE_STATES_SQL = f"SELECT * FROM {sql.DECODED_STATES}"


def trim_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the padding from callsigns in the raw states."""
    return cleaning.trim_callsign(inputs.RAW.read(spark, data_dir))


TRIM_CALLSIGN_SQL = (
    f"SELECT * REPLACE ({sql.STRIPPED_CALLSIGN} AS callsign) FROM raw_states"
)


def fill_ground_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null altitudes with 0 for grounded aircraft in the raw states."""
    return cleaning.fill_ground_altitude(inputs.RAW.read(spark, data_dir))


FILL_GROUND_ALTITUDE_SQL = f"""
    SELECT * REPLACE ({sql.fill_zero_on_ground("baro_altitude")} AS baro_altitude) FROM raw_states"""


def fill_ground_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null velocities with 0 for grounded aircraft in the raw states."""
    return cleaning.fill_ground_velocity(inputs.RAW.read(spark, data_dir))


FILL_GROUND_VELOCITY_SQL = f"""
    SELECT * REPLACE ({sql.fill_zero_on_ground("velocity")} AS velocity) FROM raw_states"""


def clamp_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp altitudes in the raw states to the plausible range."""
    return cleaning.clamp_altitude(inputs.RAW.read(spark, data_dir))


CLAMP_ALTITUDE_SQL = f"""
    SELECT * REPLACE ({sql.clamped("baro_altitude")} AS baro_altitude) FROM raw_states"""


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the archive-only columns from the raw states."""
    return cleaning.drop_unused_columns(inputs.RAW.read(spark, data_dir))


DROP_UNUSED_COLUMNS_SQL = """
    SELECT * EXCLUDE (vertical_rate, sensors, geo_altitude, squawk) FROM raw_states"""


def require_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw states to rows with non-null longitude and latitude."""
    return cleaning.require_position(inputs.RAW.read(spark, data_dir))


REQUIRE_POSITION_SQL = (
    "SELECT * FROM raw_states WHERE longitude NOTNULL AND latitude NOTNULL"
)


def stamp_extracted_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``extracted_at``, the poll time as a UTC timestamp, to the raw states."""
    return cleaning.add_extracted_at(inputs.RAW.read(spark, data_dir))


STAMP_EXTRACTED_AT_SQL = """
    SELECT *, make_timestamp(snapshot_time * 1000000) AS extracted_at FROM raw_states"""


def with_speed_kmh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add speed in km/h to the curated history."""
    return staging.with_speed_kmh(inputs.CURATED.read(spark, data_dir))


WITH_SPEED_KMH_SQL = f"SELECT * EXCLUDE (is_latest) FROM {sql.STAGED}"


def flag_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows with the latest position time in the curated history."""
    return staging.flag_latest(inputs.CURATED.read(spark, data_dir))


FLAG_LATEST_SQL = f"SELECT * EXCLUDE (velocity_kmh) FROM {sql.STAGED}"


def filter_ground_status(
    spark: SparkSession, data_dir: str, on_ground: bool = False
) -> DataFrame:
    """Filter the curated history by ground status, keeping airborne rows by default."""
    return staging.filter_ground_status(inputs.CURATED.read(spark, data_dir), on_ground)


FILTER_GROUND_STATUS_SQL = "SELECT * FROM curated_states WHERE NOT on_ground"


def filter_countries(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Filter the curated history to the given countries."""
    return staging.filter_countries(inputs.CURATED.read(spark, data_dir), countries)


FILTER_COUNTRIES_SQL = f"""
    SELECT * FROM curated_states WHERE origin_country IN {sql.string_literal_list(COUNTRIES)}"""


def classify_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alert rules to all staging rows, regardless of ground status."""
    return marts.classify_alert(_read_staged(spark, data_dir))


CLASSIFY_ALERT_SQL = f"SELECT *, {sql.ALERT_LEVEL} AS alert_level FROM {sql.STAGED}"


def country_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by country, ground status and latest flag."""
    return marts.country_status_counts(_read_staged(spark, data_dir))


COUNTRY_STATUS_COUNTS_SQL = f"SELECT * FROM {sql.country_counts(sql.STAGED)}"


def with_track_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``track_id`` key to the curated history."""
    return tracks.with_track_id(inputs.CURATED.read(spark, data_dir))


WITH_TRACK_ID_SQL = """
    SELECT *, printf('%s_%d', icao24, time_position) AS track_id FROM curated_states"""


def new_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track points not yet in the track table, as a dry run of its next incremental load."""
    points_df = tracks.track_points(_read_staged(spark, data_dir))
    return tracks.new_track_points(points_df, inputs.TRACKS.read(spark, data_dir))


NEW_TRACK_POINTS_SQL = f"""
    SELECT * FROM {sql.track_points(sql.STAGED)} ANTI JOIN stored_tracks USING (track_id)
    WHERE track_id NOTNULL"""


def current_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging rows with the latest position time, across all countries."""
    return staging.current_states(_read_staged(spark, data_dir))


CURRENT_STATES_SQL = f"SELECT * FROM {sql.CURRENT_STATES}"


def with_status_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a display colour to the current states based on ground status."""
    return dashboard.with_status_color(current_states(spark, data_dir))


WITH_STATUS_COLOR_SQL = f"SELECT *, {STATUS_COLORS} FROM {sql.CURRENT_STATES}"


def last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position time of the current states."""
    return dashboard.last_update(current_states(spark, data_dir))


LAST_UPDATE_SQL = f"SELECT last_update FROM ({DASHBOARD_OVERVIEW_SQL})"


def fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the currently active, airborne and grounded aircraft."""
    return dashboard.fleet_counts(current_states(spark, data_dir))


FLEET_COUNTS_SQL = f"SELECT active, airborne, grounded FROM ({DASHBOARD_OVERVIEW_SQL})"


def mean_airborne_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed of the currently airborne aircraft."""
    return dashboard.mean_airborne_speed(current_states(spark, data_dir))


MEAN_AIRBORNE_SPEED_SQL = f"SELECT mean_speed_kmh FROM ({DASHBOARD_OVERVIEW_SQL})"


def fleet_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of the current positions, used to centre the live map."""
    return dashboard.fleet_centroid(current_states(spark, data_dir))


FLEET_CENTROID_SQL = f"SELECT latitude, longitude FROM ({DASHBOARD_OVERVIEW_SQL})"


def altitude_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current aircraft per non-empty 1,000 m band, even above the histogram range."""
    return dashboard.altitude_counts(current_states(spark, data_dir))


ALTITUDE_COUNTS_SQL = f"""
    SELECT floor(baro_altitude / 1000)::BIGINT * 1000 AS alt_low, count(*) AS aircraft_count
    FROM {sql.CURRENT_STATES} WHERE baro_altitude NOTNULL GROUP BY ALL"""
