"""Track points and the trajectories they form.

A trajectory is all points with the same callsign, so aircraft that share a callsign share a
trajectory, and the empty callsign forms a very large one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate import schemas
from airstate.functions.ordering import sort_key
from airstate.functions.text import normalize_search_callsign
from airstate.operators.skew import sample_hot_keys, first_per_key, row_number_per_key

# Sort order within a trajectory: time first, then the remaining columns as tiebreakers.
POINT_ORDER = (
    "time_position",
    "icao24",
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity_kmh",
)

# The non-key columns of a track point.
READINGS = (
    "callsign",
    "origin_country",
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity_kmh",
)

PANEL_COLUMNS = (
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity_kmh",
    "origin_country",
    "time_position",
)

POINTS_PER_PATH_PART = 500_000

# A point takes 40 bytes in an array, and Spark limits a single value to 2 GB.
MAX_PATH_POINTS = 50_000_000


def track_id() -> Column:
    """Build the key ``<icao24>_<time_position>``, which is null if either part is null."""
    return F.concat("icao24", F.lit("_"), F.col("time_position").cast("string"))


def with_track_id(states: DataFrame) -> DataFrame:
    return states.withColumn("track_id", track_id())


def track_points(staged: DataFrame) -> DataFrame:
    """Convert rows with a non-null callsign, including an empty one, to track points."""
    return with_track_id(staged.filter(F.isnotnull("callsign"))).select(
        schemas.TRACKS.names
    )


def deduplicate_track_points(staged: DataFrame) -> DataFrame:
    """Keep the earliest-polled point per ``track_id``, breaking ties by ascending ``READINGS``."""
    points = with_track_id(
        staged.dropna(subset=["callsign", "icao24", "time_position"])
    )
    earliest_first = [F.asc_nulls_last(name) for name in ("extracted_at", *READINGS)]
    return first_per_key(points, ["track_id"], earliest_first).select(
        schemas.TRACKS.names
    )


def new_track_points(points: DataFrame, stored: DataFrame) -> DataFrame:
    """Return points with a non-null key that is not in ``stored``, without deduplicating them.

    Uses an anti-join because ``NOT IN`` would broadcast every stored key and reject all points once
    a null key is stored. Both sides come directly from a single shuffle, so adaptive query
    execution can split skewed keys. Hot keys in ``stored`` are already known to exist, so they are
    filtered out before the join.
    """
    key = F.col("track_id")
    is_candidate = key.isNotNull() & ~key.isin(sample_hot_keys(stored, "track_id"))
    return points.filter(is_candidate).join(
        stored.select(key).filter(is_candidate), "track_id", "left_anti"
    )


def _filter_by_callsign(tracks: DataFrame, search_text: str) -> DataFrame:
    return tracks.filter(
        F.col("callsign") == normalize_search_callsign(F.lit(search_text))
    )


def track_lookup(tracks: DataFrame, search_text: str) -> DataFrame:
    """Return a callsign's trajectory, oldest first. ``search_text`` is never parsed as SQL."""
    matches = _filter_by_callsign(tracks, search_text)
    return matches.select(*PANEL_COLUMNS).orderBy(F.asc_nulls_last("time_position"))


def _centroid_aggregates() -> list[Column]:
    return [F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")]


def track_centroid(tracks: DataFrame) -> DataFrame:
    """Compute each trajectory's map centre as a simple mean, inaccurate across the antimeridian."""
    return tracks.groupBy("callsign").agg(*_centroid_aggregates())


def _last_point_display_columns(last_point: Column) -> list[Column]:
    return [
        last_point["baro_altitude"].try_cast("long").alias("last_altitude_m"),
        F.bround(last_point["velocity_kmh"], 1).alias("last_speed_kmh"),
    ]


def track_summary(tracks: DataFrame) -> DataFrame:
    """Return each trajectory's point count, last altitude and speed for display, and centroid."""
    last_point = F.max_by(
        F.struct("baro_altitude", "velocity_kmh"), sort_key(*POINT_ORDER)
    )
    return tracks.groupBy("callsign").agg(
        F.count("*").alias("n_points"),
        *_last_point_display_columns(last_point),
        *_centroid_aggregates(),
    )


def track_last_point(tracks: DataFrame) -> DataFrame:
    """Return the last point of each trajectory, taking all values from the same row."""
    latest_first = [
        F.desc_nulls_first(name) for name in (*POINT_ORDER, "origin_country")
    ]
    return first_per_key(tracks, ["callsign"], latest_first).select(
        "callsign", *PANEL_COLUMNS
    )


def track_path(tracks: DataFrame) -> DataFrame:
    """Return each point's coordinates and ``point_no``, its row number within the trajectory."""
    # Points that tie on these columns share coordinates, so their order does not affect the result.
    sort_columns = POINT_ORDER[: POINT_ORDER.index("latitude") + 1]
    order = [F.asc_nulls_last(name) for name in sort_columns]
    numbered = row_number_per_key(
        tracks.select("callsign", *sort_columns), "callsign", order, "point_no"
    )
    return numbered.select("callsign", "point_no", "longitude", "latitude")


def path_parts(
    numbered: DataFrame, points_per_part: int = POINTS_PER_PATH_PART
) -> DataFrame:
    """Collect ``track_path`` output into bounded-length arrays of [longitude, latitude].

    Longer paths span multiple rows with increasing ``part_no``. The empty callsign is excluded
    because it does not represent a flight.
    """
    part_no = (F.floor((F.col("point_no") - 1) / points_per_part) + 1).alias("part_no")
    point = F.struct("point_no", F.array("longitude", "latitude").alias("pair"))
    return (
        numbered.filter(F.col("callsign") != "")
        .groupBy("callsign", part_no)
        .agg(F.sort_array(F.collect_list(point))["pair"].alias("path"))
    )


def path_lists(
    numbered: DataFrame, points_per_part: int = POINTS_PER_PATH_PART
) -> DataFrame:
    """Collect ``track_path`` output into one drawable ``path`` per non-empty callsign.

    Parts are sorted in parallel and then concatenated. Paths are never truncated: one that is too
    large for a single value fails the job and must be fetched with ``path_parts``.
    """
    message = F.format_string(
        "The path of %s is too long for one list; use path_parts", "callsign"
    )
    full_path = F.flatten(
        F.sort_array(F.collect_list(F.struct("part_no", "path")))["path"]
    )
    cumulative_points = (F.col("part_no") - 1) * points_per_part + F.size("path")
    return (
        path_parts(numbered, points_per_part)
        .filter(F.assert_true(cumulative_points <= MAX_PATH_POINTS, message).isNull())
        .groupBy("callsign")
        .agg(full_path.alias("path"))
    )


def track_panel(tracks: DataFrame, search_text: str) -> DataFrame:
    """Return one dashboard row for the searched callsign, or no rows if it has no points."""
    matches = _filter_by_callsign(tracks, search_text)
    last_point = F.max_by(
        F.struct(*PANEL_COLUMNS), sort_key(*POINT_ORDER, "origin_country")
    )
    summary = matches.groupBy("callsign").agg(
        F.count("*").alias("n_points"),
        last_point.alias("last"),
        *_centroid_aggregates(),
    )
    return summary.join(path_lists(track_path(matches)), "callsign").select(
        "callsign",
        "n_points",
        *_last_point_display_columns(F.col("last")),
        F.col("latitude").alias("centre_latitude"),
        F.col("longitude").alias("centre_longitude"),
        "path",
        F.col("last.latitude").alias("last_latitude"),
        F.col("last.longitude").alias("last_longitude"),
        F.col("last.time_position").alias("last_time_position"),
        "last.origin_country",
    )
