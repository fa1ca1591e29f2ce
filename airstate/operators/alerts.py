"""Historical alert analysis: rates, episode durations and supporting flight data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions import times
from airstate.functions.alerts import (
    ALERT_KINDS,
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    alert_kind,
    alert_rank,
    is_alert,
)
from airstate.operators.cleaning import require_position
from airstate.operators.fixes import (
    deduplicate_per_second,
    seconds_since_previous,
    filter_identified_states,
)
from airstate.operators.skew import prefilter_by_keys
from airstate.operators.staging import airborne, with_speed_kmh
from airstate.operators.timelines import with_overlapping_blocks

# The transponder codes for hijacking, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")


def alert_rates_by_country(
    curated: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count airborne observations per day and country, broken down by alert kind."""
    ranked = with_speed_kmh(airborne(curated)).withColumn(
        "rank", alert_rank(thresholds)
    )
    rank = F.col("rank")
    return ranked.groupBy(
        F.to_date("extracted_at").alias("snapshot_date"), "origin_country"
    ).agg(
        F.count("*").alias("airborne"),
        *(
            F.count_if(rank == index).alias(kind)
            for index, kind in enumerate(ALERT_KINDS)
        ),
        (F.count(rank) / F.count("*")).alias("alert_rate"),
        F.count_distinct(F.when(rank.isNotNull(), F.col("icao24"))).alias(
            "alerted_aircraft"
        ),
    )


def alert_episodes(
    curated: DataFrame,
    max_gap: int = times.MAX_GAP_SECONDS,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Sessionize each aircraft's consecutive alerts of the same kind into episodes.

    A non-alert point or a gap over ``max_gap`` seconds ends an episode. If rows for the same second
    conflict, the most severe alert kind is used.
    """
    rank = F.col("rank")
    same_episode = (F.col("previous.rank") == rank) & (
        seconds_since_previous() <= max_gap
    )
    return (
        deduplicate_per_second(
            with_speed_kmh(airborne(curated)), alert_rank(thresholds).alias("rank")
        )
        .with_previous("rank")
        .filter(rank.isNotNull())
        .with_run_start(same_episode)
        .points()
        .groupBy("icao24", "start_time")
        .agg(
            F.max("time_position").alias("end_time"),
            alert_kind(F.min(rank)).alias("kind"),
            F.count("*").alias("n_points"),
        )
    )


def alert_track_context(
    curated: DataFrame,
    window_seconds: int = 1_800,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarize the aircraft's track within ``window_seconds`` before and after each alert."""
    bucket = F.floor(F.col("time_position") / window_seconds)
    states = with_speed_kmh(filter_identified_states(curated)).withColumn(
        "slot", bucket
    )
    nearby_buckets = F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("slot")
    points = (
        prefilter_by_keys(
            states, states.filter(is_alert(thresholds)).select("icao24", nearby_buckets)
        )
        .groupBy("icao24", "time_position")
        .agg(
            F.bool_or(is_alert(thresholds)).alias("alerted"),
            F.count("*").alias("rows"),
            F.sum("velocity_kmh").alias("speed_sum"),
            F.count("velocity_kmh").alias("speed_count"),
            F.sum("baro_altitude").alias("altitude_sum"),
            F.count("baro_altitude").alias("altitude_count"),
        )
    )
    block_window = Window.partitionBy("icao24", "block").orderBy("time_position")

    def sum_before(column: str) -> Column:
        return F.coalesce(
            F.sum(column).over(block_window.rangeBetween(-window_seconds, -1)), F.lit(0)
        )

    def sum_after(column: str) -> Column:
        return F.coalesce(
            F.sum(column).over(block_window.rangeBetween(1, window_seconds)), F.lit(0)
        )

    def window_mean(sum_col: str, count_col: str) -> Column:
        return F.try_divide(
            sum_before(sum_col) + sum_after(sum_col),
            sum_before(count_col) + sum_after(count_col),
        )

    context_cols = {
        "rows_before": sum_before("rows"),
        "rows_after": sum_after("rows"),
        "mean_speed_kmh": window_mean("speed_sum", "speed_count"),
        "mean_altitude": window_mean("altitude_sum", "altitude_count"),
    }
    return (
        with_overlapping_blocks(points, "time_position", window_seconds)
        .withColumns(context_cols)
        .filter(F.col("alerted") & ~F.col("is_copy"))
        .select("icao24", "time_position", *context_cols)
    )


def emergency_squawks(raw: DataFrame) -> DataFrame:
    """Summarize polls with an emergency squawk per aircraft, code and day."""
    polls = (
        raw.filter(F.isnotnull("icao24") & F.col("squawk").isin(*EMERGENCY_SQUAWKS))
        .groupBy("icao24", "squawk", "snapshot_time")
        .agg(F.bool_or(~F.col("on_ground")).alias("airborne"))
    )
    snapshot_date = times.seconds_to_date(F.col("snapshot_time")).alias("snapshot_date")
    return polls.groupBy("icao24", "squawk", snapshot_date).agg(
        F.min("snapshot_time").alias("first_seen"),
        F.max("snapshot_time").alias("last_seen"),
        F.count("*").alias("polls"),
        F.count_if("airborne").alias("airborne_polls"),
    )


def confirm_descent_alerts(
    raw: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count daily ``low_fast`` alerts by vertical trend, using the archived ``vertical_rate``."""
    rate = F.col("vertical_rate")
    trend = (
        F.when(rate < 0, "descending")
        .when(rate == 0, "level")
        .when(rate > 0, "climbing")
    )
    daily_total = F.sum("alerts").over(Window.partitionBy("snapshot_date"))
    return (
        with_speed_kmh(airborne(require_position(raw)))
        .filter(alert_kind(alert_rank(thresholds)) == "low_fast")
        .groupBy(
            times.seconds_to_date(F.col("snapshot_time")).alias("snapshot_date"),
            trend.otherwise("unknown").alias("trend"),
        )
        .agg(F.count("*").alias("alerts"), F.count_distinct("icao24").alias("aircraft"))
        .withColumn("share", F.col("alerts") / daily_total)
    )
