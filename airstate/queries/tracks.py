"""Queries for track points and per-callsign trajectories."""

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import tracks
from airstate.operators.staging import with_speed_kmh
from airstate.queries import shared_sql as sql
from airstate.queries.dashboard import SEARCH_TEXT
from airstate.session import create_work_dir
from airstate.sources import inputs


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the curated history to track points, including those with a null ``track_id``."""
    return tracks.track_points(with_speed_kmh(inputs.CURATED.read(spark, data_dir)))


TRACK_POINTS_SQL = f"SELECT * FROM {sql.track_points(sql.STAGED)}"


def track_lookup(
    spark: SparkSession, data_dir: str, search_text: str = SEARCH_TEXT
) -> DataFrame:
    """Look up the stored trajectory for a callsign, in chronological order."""
    return tracks.track_lookup(inputs.TRACKS.read(spark, data_dir), search_text)


_PANEL = ", ".join(tracks.PANEL_COLUMNS)

TRACK_LOOKUP_SQL = (
    f"SELECT {_PANEL} FROM stored_tracks WHERE callsign = upper('{SEARCH_TEXT}')"
)


def track_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each trajectory, used to centre the map."""
    return tracks.track_centroid(inputs.TRACKS.read(spark, data_dir))


TRACK_CENTROID_SQL = """
    SELECT callsign, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM stored_tracks GROUP BY ALL"""


def track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point count, latest altitude, latest speed and centroid of each trajectory."""
    return tracks.track_summary(inputs.TRACKS.read(spark, data_dir))


TRACK_SUMMARY_SQL = f"""
    SELECT * FROM {sql.TRACK_METRICS} JOIN ({TRACK_CENTROID_SQL}) USING (callsign)"""


def track_path(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each trajectory's numbered points and write path arrays for plotting to ``output``."""
    points_df = tracks.track_path(inputs.TRACKS.read(spark, data_dir))
    tracks.path_lists(points_df).write.parquet(
        output or f"{create_work_dir(spark)}/paths"
    )
    return points_df


TRACK_PATH_SQL = (
    f"SELECT callsign, point_no, longitude, latitude FROM {sql.NUMBERED_POINTS}"
)


def track_last_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest point of each trajectory, used for the map marker."""
    return tracks.track_last_point(inputs.TRACKS.read(spark, data_dir))


TRACK_LAST_POINT_SQL = f"""
    SELECT callsign, {_PANEL} FROM {sql.NUMBERED_POINTS} WHERE point_no = n_points"""


def track_panel(
    spark: SparkSession, data_dir: str, search_text: str = SEARCH_TEXT
) -> DataFrame:
    """Return a callsign's trajectory panel data: metrics, centroid, path and latest point."""
    return tracks.track_panel(inputs.TRACKS.read(spark, data_dir), search_text)


TRACK_PANEL_SQL = f"""
    SELECT figures.*, centre_latitude, centre_longitude, path, latitude AS last_latitude,
           longitude AS last_longitude, time_position AS last_time_position, origin_country
    FROM {sql.TRACK_METRICS} AS figures JOIN ({TRACK_LAST_POINT_SQL}) USING (callsign) JOIN (
        SELECT callsign, avg(latitude) AS centre_latitude, avg(longitude) AS centre_longitude,
               list([longitude, latitude] ORDER BY point_no) AS path
        FROM {sql.NUMBERED_POINTS} GROUP BY callsign
    ) USING (callsign)
    WHERE callsign = upper('{SEARCH_TEXT}')"""
