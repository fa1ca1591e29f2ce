"""Data quality audits for the feed, cleaning rules, receivers and track table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate import schemas
from airstate.functions import geo, text, times
from airstate.functions.numbers import total
from airstate.operators.cleaning import (
    MAX_ALTITUDE,
    MIN_ALTITUDE,
    has_position,
    is_null_on_ground,
)
from airstate.operators.fixes import COORDINATES, filter_identified_states
from airstate.operators.skew import salted_join
from airstate.operators.staging import with_speed_kmh
from airstate.operators.timelines import poll_window
from airstate.operators.tracks import READINGS


def payload_report(assessed: DataFrame) -> DataFrame:
    """Report assessed payloads, flagging ``is_repeat`` if one with a lower id has the same body."""
    report_cols = ("payload_id", "status", "n_states", "n_misshapen")
    duplicate_hashes = (
        assessed.groupBy("body_hash")
        .agg(F.min("payload_id").alias("original_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_duplicate = (F.col("payload_id") > F.col("original_id")).eqNullSafe(True)
    payloads = assessed.select(*report_cols, "body_hash")
    joined = salted_join(payloads, duplicate_hashes, ["body_hash"], "left")
    return joined.select(*report_cols, is_duplicate.alias("is_repeat"))


def feed_latency(
    assessed: DataFrame, poll_seconds: int = times.POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Report the latency of valid responses per poll. A delay of a full poll interval is late."""
    polled_at = times.seconds_to_timestamp(F.col("snapshot_time"))
    return (
        assessed.filter(F.col("status") == "ok")
        .groupBy("snapshot_time")
        .agg(
            F.count("*").alias("responses"),
            F.sum("n_states").alias("n_states"),
            F.min("fetched_at").alias("first_landed"),
            F.max("fetched_at").alias("last_landed"),
        )
        .withColumn(
            "delay_seconds", times.seconds_between(polled_at, F.col("last_landed"))
        )
        .withColumn("is_late", F.col("delay_seconds") >= poll_seconds)
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count the rows that each cleaning rule modifies or drops, per poll."""
    callsign = F.col("callsign")
    altitude = F.col("baro_altitude")
    return raw.groupBy("snapshot_time").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(text.strip(callsign) != callsign).alias("trimmed"),
        F.count_if(is_null_on_ground("baro_altitude")).alias("altitude_filled"),
        F.count_if(is_null_on_ground("velocity")).alias("velocity_filled"),
        F.count_if(altitude < MIN_ALTITUDE).alias("clamped_low"),
        F.count_if(altitude > MAX_ALTITUDE).alias("clamped_high"),
        F.count_if(~has_position()).alias("dropped"),
        F.count_if(has_position()).alias("kept"),
    )


def poll_health(
    curated: DataFrame, poll_seconds: int = times.POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Report the gap before each poll and its duplicate, null-key and stale row counts.

    A position is fresh in the first poll that contains it and stale in every later one, so the
    stale count is derived by subtraction, avoiding a self-join on the history.
    """
    has_null_key = F.isnull("icao24") | F.isnull("time_position")
    poll_counts = (
        curated.groupBy(*schemas.CURATED.names)
        .count()
        .groupBy("extracted_at")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            total(F.when(has_null_key, F.col("count"))).alias("unkeyed_rows"),
        )
    )
    fresh_counts = (
        filter_identified_states(curated)
        .groupBy("icao24", "time_position", F.col("extracted_at").alias("poll"))
        .count()
        .groupBy("icao24", "time_position")
        .agg(
            F.min("poll").alias("extracted_at"),
            F.min_by("count", "poll").alias("count"),
        )
        .groupBy("extracted_at")
        .agg(F.sum("count").alias("fresh_rows"))
    )
    gap = times.seconds_between(
        F.lag("extracted_at").over(poll_window()), F.col("extracted_at")
    )
    keyed_row_count = F.col("row_count") - F.col("unkeyed_rows")
    return poll_counts.join(fresh_counts, "extracted_at", "left").select(
        "extracted_at",
        gap.alias("gap_seconds"),
        (gap >= 2 * poll_seconds).eqNullSafe(True).alias("missed_cycle"),
        "row_count",
        "repeated_rows",
        "unkeyed_rows",
        (keyed_row_count - F.coalesce("fresh_rows", F.lit(0))).alias("stale_rows"),
    )


def conflicting_positions(curated: DataFrame) -> DataFrame:
    """Find timestamps at which one address reported multiple positions.

    These indicate a glitch or a shared transponder. ``distance_km`` is the maximum distance from
    the position that the flight jobs keep, the one with the smallest longitude and latitude.
    """
    position = geo.position()
    keys = ["icao24", "time_position"]
    positions = filter_identified_states(curated).select(*keys, *COORDINATES)
    bounds = positions.groupBy(*keys).agg(
        F.min(position).alias("kept"), F.max(position).alias("other")
    )
    conflicts = bounds.filter(F.col("kept") != F.col("other"))
    return (
        salted_join(positions, conflicts, keys)
        .groupBy(*keys)
        .agg(
            F.count_distinct(*COORDINATES).alias("positions"),
            F.max(geo.distance_km(F.col("kept"), position)).alias("distance_km"),
        )
    )


def reconcile_tracks(curated: DataFrame, stored_tracks: DataFrame) -> DataFrame:
    """Count the track keys per day that are equal, different, missing or only in the track table."""
    keys = ("icao24", "time_position")

    def tag_source(points: DataFrame, is_stored: bool) -> DataFrame:
        valid_points = filter_identified_states(points).filter(F.isnotnull("callsign"))
        return valid_points.select(
            *keys, *READINGS, F.lit(is_stored).alias("is_stored")
        )

    in_history = F.col("history_rows") > 0
    in_store = F.col("stored_rows") > 0
    row_counts = [F.sum(name).alias(name) for name in ("history_rows", "stored_rows")]
    status = (
        F.when(~in_store, "missing")
        .when(~in_history, "stored_only")
        .when(F.col("all_shared"), "equal")
        .otherwise("different")
    )
    position_date = times.seconds_to_date(F.col("time_position"))
    return (
        tag_source(with_speed_kmh(curated), False)
        .unionByName(tag_source(stored_tracks, True))
        .groupBy(*keys, *READINGS)
        .agg(
            F.count_if(~F.col("is_stored")).alias("history_rows"),
            F.count_if("is_stored").alias("stored_rows"),
        )
        .groupBy(*keys)
        .agg(F.bool_and(in_history & in_store).alias("all_shared"), *row_counts)
        .groupBy(position_date.alias("position_date"), status.alias("status"))
        .agg(F.count("*").alias("n_keys"), *row_counts)
    )


def receiver_coverage(raw: DataFrame) -> DataFrame:
    """Summarize each ground receiver's coverage, including observations exclusive to it."""
    observations = raw.filter(F.size("sensors") > 0).withColumn(
        "receivers", F.array_except("sensors", F.array(F.lit(None).cast("long")))
    )
    return (
        observations.withColumn("is_sole", F.size("receivers") == 1)
        .withColumn("sensor_id", F.explode("receivers"))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("observations"),
            F.count_if("is_sole").alias("sole_observations"),
            F.count_distinct("icao24").alias("aircraft"),
            F.min("snapshot_time").alias("first_seen"),
            F.max("snapshot_time").alias("last_seen"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
        )
    )
