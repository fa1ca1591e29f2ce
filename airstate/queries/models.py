"""Queries that build the staging table, marts and track table, individually or together."""

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import marts
from airstate.operators.staging import stage_states
from airstate.operators.tracks import track_points
from airstate.plans import audit, models
from airstate.plans.checks import run_checks
from airstate.queries import shared_sql as sql
from airstate.session import run_concurrently, create_work_dir
from airstate.sources import inputs
from airstate.sources.store import Store


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_states(inputs.CURATED.read(spark, data_dir))


def build_staging(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild staging from the full history, adding speed in km/h and a latest-timestamp flag."""
    table = Store(spark, root).staging
    table.replace(_read_staged(spark, data_dir))
    return table.read()


BUILD_STAGING_SQL = f"SELECT * FROM {sql.STAGED}"


def build_altitude_mart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the altitude mart: observation count and mean speed per 2,000 m bucket."""
    table = Store(spark, root).altitude_mart
    table.replace(marts.altitude_buckets(_read_staged(spark, data_dir)))
    return table.read().orderBy("altitude_range")


BUILD_ALTITUDE_MART_SQL = """
    SELECT baro_altitude - baro_altitude % 2000 AS altitude_range, count(*) AS aircraft_count,
           avg(velocity * 3.6) AS avg_velocity_in_range
    FROM curated_states WHERE baro_altitude NOTNULL GROUP BY ALL ORDER BY altitude_range"""


def build_country_mart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the country mart: observation count per country, ground status and latest flag."""
    table = Store(spark, root).country_mart
    table.replace(marts.country_traffic(_read_staged(spark, data_dir)))
    return marts.sort_country_mart(table.read())


BUILD_COUNTRY_MART_SQL = f"""{sql.COUNTRY_MART}
    ORDER BY country_total_weight DESC, origin_country, on_ground DESC, is_latest"""


def build_alert_mart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the alert mart: every airborne observation with its speed or altitude alert."""
    table = Store(spark, root).alert_mart
    table.replace(marts.flight_alerts(_read_staged(spark, data_dir)))
    return table.read()


BUILD_ALERT_MART_SQL = f"""
    SELECT callsign, origin_country, velocity_kmh, baro_altitude, is_latest,
           {sql.ALERT_LEVEL} AS alert_level
    FROM {sql.STAGED} WHERE NOT on_ground"""


def load_tracks_first_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the initial load of the track table from the full history."""
    table = Store(spark, root).tracks
    models.append_tracks(table, track_points(_read_staged(spark, data_dir)))
    return table.read()


LOAD_TRACKS_FIRST_RUN_SQL = (
    f"SELECT * FROM {sql.track_points(sql.STAGED)} WHERE track_id NOTNULL"
)


def append_tracks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append rows with new keys to a copy of the stored track table; return the full table."""
    table = Store(spark, root).tracks
    table.commit(inputs.TRACKS.read(spark, data_dir), inputs.INPUT_LOAD)
    models.append_tracks(table, track_points(_read_staged(spark, data_dir)))
    return table.read()


APPEND_TRACKS_SQL = f"SELECT * FROM {sql.extended_tracks(sql.STAGED)}"


def _create_store_with_models(
    spark: SparkSession, data_dir: str, root: str | None
) -> Store:
    store = Store(spark, root)
    store.tracks.commit(inputs.TRACKS.read(spark, data_dir), inputs.INPUT_LOAD)
    models.build_models(store, inputs.CURATED.read(spark, data_dir))
    return store


def build_all_models(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build staging, the three marts and the track table; return control totals per table."""
    return models.compute_control_totals(
        _create_store_with_models(spark, data_dir, root).models
    )


BUILD_ALL_MODELS_SQL = f"""
    WITH staging AS {sql.STAGED}, tracks AS {sql.extended_tracks("staging")} {sql.MODEL_TOTALS}"""


def audit_models(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build all models, then reconcile their totals against the curated history."""
    store = _create_store_with_models(spark, data_dir, root)
    return audit.audit_models(store, inputs.CURATED.read(spark, data_dir))


AUDIT_MODELS_SQL = f"""
    WITH figures AS (
        SELECT count(*) AS staging_rows, count(*) FILTER (is_latest) AS staging_latest_rows,
               count(baro_altitude) AS altitude_mart_observations,
               staging_rows AS country_mart_observations,
               staging_latest_rows AS country_mart_latest_observations,
               count(*) FILTER (NOT on_ground) AS alert_mart_rows,
               count(*) FILTER (NOT on_ground AND is_latest) AS alert_mart_latest_rows,
               count(*) FILTER ({sql.IS_ALERT}) AS alert_mart_alerts,
               0::BIGINT AS malformed_track_ids, 0::BIGINT AS missing_track_points
        FROM {sql.STAGED}
    ), faults AS (
        SELECT 'malformed_track_ids' AS rule, count(*) AS n FROM stored_tracks
        WHERE track_id IS DISTINCT FROM printf('%s_%d', icao24, time_position)
    )
    SELECT rule, expected, coalesce(n, expected) AS found, expected = found AS passed
    FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME rule VALUE expected)
    LEFT JOIN faults USING (rule)"""


def run_check_suite(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build staging and the alert mart, then report which predefined checks return rows."""
    store = Store(spark, root)
    staged = _read_staged(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store.staging.replace(staged),
        lambda: store.alert_mart.replace(marts.flight_alerts(staged)),
    )
    return run_checks(store, create_work_dir(spark))


RUN_CHECK_SUITE_SQL = f"""
    WITH results(check_name, n) AS (
        (SELECT 'speed_sample', 1 FROM curated_states WHERE velocity NOTNULL LIMIT 5)
        UNION ALL (SELECT 'top_countries', count(*) AS n FROM curated_states
                   GROUP BY origin_country ORDER BY n DESC LIMIT 5)
        UNION ALL (SELECT 'alert_sample', 1 FROM {sql.STAGED} WHERE {sql.IS_ALERT} LIMIT 5)
        UNION ALL (SELECT 'altitude_density', count(*) FROM curated_states
                   GROUP BY floor(baro_altitude / 5000))
    )
    SELECT check_name, if(count(n) > 0, 'ok', 'empty') AS status, count(n) AS row_count,
           coalesce(sum(n), 0)::BIGINT AS observations
    FROM unnest(['speed_sample', 'top_countries', 'alert_sample', 'altitude_density']) c(check_name)
    LEFT JOIN results USING (check_name) GROUP BY ALL"""


def query_marts_by_name(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write three marts, expose them to SQL and combine them into a per-country scorecard."""
    store = Store(spark, root)
    staged = _read_staged(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store.country_mart.replace(marts.country_traffic(staged)),
        lambda: store.alert_mart.replace(marts.flight_alerts(staged)),
        lambda: models.append_tracks(store.tracks, track_points(staged)),
    )
    return models.country_scorecard(store)


QUERY_MARTS_BY_NAME_SQL = f"""
    SELECT origin_country, count(*) AS observations, count(*) FILTER ({sql.IS_ALERT}) AS alerts,
           count(tracked) AS track_points, count(DISTINCT tracked) AS tracked_aircraft
    FROM (
        SELECT *, CASE WHEN callsign NOTNULL AND time_position NOTNULL THEN icao24 END AS tracked
        FROM {sql.STAGED}
    ) GROUP BY ALL"""
