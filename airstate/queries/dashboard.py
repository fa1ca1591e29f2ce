"""Queries for dashboard datasets and logged user requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import dashboard, requests, spot_checks
from airstate.operators.marts import flight_alerts
from airstate.operators.staging import current_states, stage_states
from airstate.plans.publish import publish_page
from airstate.queries import shared_sql as sql
from airstate.session import create_work_dir
from airstate.sources import inputs

# Default arguments for the parameterized queries.
COUNTRIES = ("Veldoria", "Côte d'Ulmère", "Énsavia")
PAGE_COUNTRIES = ("Veldoria", "Côte d'Ulmère")
SEARCH_TEXT = "qzx101"


def _read_current_states(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = ()
) -> DataFrame:
    return current_states(stage_states(inputs.CURATED.read(spark, data_dir)), countries)


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics: last update, aircraft counts, mean airborne speed and map center."""
    return dashboard.overview(_read_current_states(spark, data_dir))


DASHBOARD_OVERVIEW_SQL = f"""
    SELECT make_timestamp(max(time_position) * 1000000) AS last_update, count(*) AS active,
           count(*) FILTER (NOT on_ground) AS airborne, count(*) FILTER (on_ground) AS grounded,
           if(active = 0, 0, round_even(avg(velocity_kmh) FILTER (NOT on_ground), 1))
               AS mean_speed_kmh,
           coalesce(avg(latitude), 40) AS latitude, coalesce(avg(longitude), -3) AS longitude
    FROM {sql.CURRENT_STATES}"""


def radar_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for the live map, colored by ground status."""
    return dashboard.radar_points(_read_current_states(spark, data_dir))


STATUS_COLORS = """if(on_ground, 255, 0) AS color_r, if(on_ground, 120, 100) AS color_g,
    if(on_ground, 0, 255) AS color_b"""

RADAR_POINTS_SQL = f"""
    SELECT icao24, callsign, origin_country, longitude, latitude, on_ground, {STATUS_COLORS}
    FROM {sql.CURRENT_STATES}"""


def current_states_by_country(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return current states filtered by ``countries``. An empty list applies no filter."""
    return _read_current_states(spark, data_dir, countries)


CURRENT_STATES_BY_COUNTRY_SQL = f"""
    SELECT * FROM {sql.CURRENT_STATES} WHERE origin_country IN {sql.string_literal_list(COUNTRIES)}"""


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft with an alert at the latest timestamp in the history."""
    return dashboard.active_alerts(
        flight_alerts(stage_states(inputs.CURATED.read(spark, data_dir)))
    )


ACTIVE_ALERTS_SQL = sql.active_alerts(sql.STAGED)


def country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries for the dashboard's filter."""
    return dashboard.country_list(inputs.CURATED.read(spark, data_dir))


COUNTRY_LIST_SQL = """
    SELECT origin_country FROM curated_states GROUP BY ALL HAVING origin_country NOTNULL
    ORDER BY origin_country"""


def top_countries_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by current aircraft count."""
    return dashboard.top_countries_current(_read_current_states(spark, data_dir))


TOP_COUNTRIES_CURRENT_SQL = f"""
    SELECT origin_country, count(*) AS num_flights FROM {sql.CURRENT_STATES} WHERE origin_country NOTNULL
    GROUP BY ALL ORDER BY num_flights DESC, origin_country LIMIT 10"""


def altitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current aircraft in sixteen 1,000 m altitude buckets, including empty buckets."""
    return dashboard.altitude_histogram(_read_current_states(spark, data_dir))


ALTITUDE_HISTOGRAM_SQL = f"""
    SELECT alt_low, count(baro_altitude) AS aircraft_count,
           printf('%dm - %dm', alt_low, alt_low + 1000) AS band_label
    FROM range(0, 16000, 1000) bands(alt_low)
    LEFT JOIN {sql.CURRENT_STATES} ON baro_altitude >= alt_low AND baro_altitude < alt_low + 1000
    GROUP BY alt_low ORDER BY alt_low DESC"""


def publish_dashboard_data(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = PAGE_COUNTRIES,
    search_text: str = SEARCH_TEXT,
) -> DataFrame:
    """Write the seven datasets for a dashboard page and return the counts for each."""
    curated_df, tracks_df = (
        table.read(spark, data_dir) if table.exists(spark, data_dir) else None
        for table in (inputs.CURATED, inputs.TRACKS)
    )
    staged_df = None if curated_df is None else stage_states(curated_df)
    return publish_page(
        spark, staged_df, tracks_df, create_work_dir(spark), countries, search_text
    )


PUBLISH_DASHBOARD_DATA_SQL = f"""
    WITH chosen AS (
        SELECT * FROM {sql.CURRENT_STATES} WHERE origin_country IN {sql.string_literal_list(PAGE_COUNTRIES)}
    )
    SELECT 'dashboard_overview' AS dataset, 1::BIGINT AS row_count, count(*) AS observations
    FROM chosen
    UNION ALL SELECT 'radar_points', count(*), count(*) FROM chosen
    UNION ALL SELECT 'active_alerts', count(*), count(*) FROM chosen WHERE {sql.IS_ALERT}
    UNION ALL SELECT 'top_countries_current', count(DISTINCT origin_country), count(*) FROM chosen
    UNION ALL SELECT 'altitude_histogram', 16, count(*) FROM chosen WHERE baro_altitude < 16000
    UNION ALL SELECT 'country_list', count(*), count(*) FROM ({COUNTRY_LIST_SQL})
    UNION ALL SELECT 'track_lookup', count(*), count(*) FROM stored_tracks
    WHERE callsign = upper('{SEARCH_TEXT}')"""


def answer_track_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trajectory panel's metrics for each callsign search in the request log."""
    tracks_df = inputs.TRACKS.read(spark, data_dir)
    return requests.answer_track_requests(
        inputs.REQUESTS.read(spark, data_dir), tracks_df
    )


# DuckDB maps case one-to-one, whereas full Unicode uppercasing can expand one character into two.
_SEARCHES = """(
    SELECT *, upper(replace(callsign_text, 'ß', 'ss')) AS callsign
    FROM dashboard_requests WHERE callsign_text <> ''
)"""

ANSWER_TRACK_REQUESTS_SQL = f"""
    SELECT request_id, callsign, coalesce(n_points, 0) AS n_points, last_altitude_m, last_speed_kmh
    FROM {_SEARCHES} LEFT JOIN {sql.TRACK_METRICS} USING (callsign)"""


def answer_overview_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current aircraft counts, alerts and mean speed for each request's country filter."""
    requests_df = inputs.REQUESTS.read(spark, data_dir)
    return requests.answer_overview_requests(
        requests_df, _read_current_states(spark, data_dir)
    )


ANSWER_OVERVIEW_REQUESTS_SQL = f"""
    SELECT request_id, count(is_latest) AS active, count(*) FILTER (NOT on_ground) AS airborne,
           count(*) FILTER (on_ground) AS grounded, count(*) FILTER ({sql.IS_ALERT}) AS alerts,
           if(active = 0, 0, avg(velocity_kmh) FILTER (NOT on_ground)) AS mean_speed_kmh
    FROM dashboard_requests LEFT JOIN {sql.CURRENT_STATES}
        ON coalesce(len(countries), 0) = 0 OR list_contains(countries, origin_country)
    GROUP BY request_id"""


def position_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each searched flight's last known position as of the request time."""
    curated_df = inputs.CURATED.read(spark, data_dir)
    return requests.position_as_of_request(
        inputs.REQUESTS.read(spark, data_dir), curated_df
    )


POSITION_AS_OF_REQUEST_SQL = f"""
    SELECT request_id, extracted_at, icao24, time_position, longitude, latitude
    FROM {_SEARCHES} s
    LEFT JOIN curated_states c ON c.callsign = s.callsign AND extracted_at <= requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY extracted_at DESC, time_position DESC, icao24, longitude, latitude
    ) = 1"""


def top_countries_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by observation count across the full history."""
    return spot_checks.top_countries_history(inputs.CURATED.read(spark, data_dir))


TOP_COUNTRIES_HISTORY_SQL = """
    SELECT origin_country, count(*) AS total FROM curated_states
    GROUP BY ALL ORDER BY total DESC, origin_country LIMIT 5"""


def altitude_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all observations per 5,000 m altitude bucket, including null altitudes."""
    return spot_checks.altitude_density(inputs.CURATED.read(spark, data_dir))


ALTITUDE_DENSITY_SQL = """
    SELECT baro_altitude - baro_altitude % 5000 AS altitude_floor, count(*) AS aircraft_count
    FROM curated_states GROUP BY ALL ORDER BY altitude_floor"""


def speed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary observations with their speed in m/s and km/h."""
    return spot_checks.speed_sample(inputs.CURATED.read(spark, data_dir))


def alert_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary alerts from the full history."""
    return spot_checks.alert_sample(
        flight_alerts(stage_states(inputs.CURATED.read(spark, data_dir)))
    )
