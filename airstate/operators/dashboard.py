"""Datasets for the live dashboard. ``current_df`` is the result of ``staging.current_states``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions import fleet_totals, times
from airstate.functions.alerts import NORMAL_LEVEL
from airstate.functions.numbers import floor_to_bin
from airstate.operators.staging import current_states

# RGB colours for map points.
GROUNDED_COLOR = (255, 120, 0)
AIRBORNE_COLOR = (0, 100, 255)
COLOR_COLUMNS = ("color_r", "color_g", "color_b")

# Fallback map centre when there are no points to display.
DEFAULT_CENTRE = {"latitude": 40.0, "longitude": -3.0}

HISTOGRAM_BIN_WIDTH_M = 1_000
NUM_HISTOGRAM_BINS = 16


def _last_update() -> Column:
    return times.seconds_to_timestamp(F.max("time_position")).alias("last_update")


def _mean_airborne_speed() -> Column:
    mean = F.bround(F.avg(fleet_totals.airborne_speed()), 1)
    return F.when(F.count("*") == 0, 0.0).otherwise(mean).alias("mean_speed_kmh")


def _centroid_aggregates() -> list[Column]:
    return [
        F.coalesce(F.avg(name), F.lit(default)).alias(name)
        for name, default in DEFAULT_CENTRE.items()
    ]


def last_update(current_df: DataFrame) -> DataFrame:
    """Return the latest position timestamp, or null if there are no positions."""
    return current_df.agg(_last_update())


def fleet_counts(current_df: DataFrame) -> DataFrame:
    """Count active, airborne and on-ground rows. A null status counts only as active."""
    return current_df.agg(*fleet_totals.counts())


def mean_airborne_speed(current_df: DataFrame) -> DataFrame:
    """Compute the mean airborne speed in km/h, rounded to one decimal place.

    The result is 0 for empty input, and otherwise null if no airborne row has a speed.
    """
    return current_df.agg(_mean_airborne_speed())


def fleet_centroid(current_df: DataFrame) -> DataFrame:
    """Compute the map centre by averaging coordinates. Inaccurate across the antimeridian."""
    return current_df.agg(*_centroid_aggregates())


def overview(current_df: DataFrame) -> DataFrame:
    """Compute all summary metrics as one row, in a single pass over the current states."""
    return current_df.agg(
        _last_update(),
        *fleet_totals.counts(),
        _mean_airborne_speed(),
        *_centroid_aggregates(),
    )


def with_status_color(current_df: DataFrame) -> DataFrame:
    """Add RGB columns based on ground status. A null status uses the airborne colour."""
    channels = zip(COLOR_COLUMNS, GROUNDED_COLOR, AIRBORNE_COLOR)
    return current_df.withColumns(
        {
            name: F.when(F.col("on_ground"), ground).otherwise(air)
            for name, ground, air in channels
        }
    )


def radar_points(current_df: DataFrame) -> DataFrame:
    """Return the points to display on the live map."""
    output_cols = (
        "icao24",
        "callsign",
        "origin_country",
        "longitude",
        "latitude",
        "on_ground",
    )
    return with_status_color(current_df.select(*output_cols))


def active_alerts(alerts: DataFrame, countries: Sequence[str] = ()) -> DataFrame:
    """Return the current rows of the alert mart whose level is not ``Normal``."""
    active = current_states(alerts, countries).filter(
        F.col("alert_level") != NORMAL_LEVEL
    )
    return active.select("callsign", "alert_level", "velocity_kmh")


def country_list(states: DataFrame) -> DataFrame:
    """Return the country filter options: all distinct countries in the history, sorted."""
    countries = states.select("origin_country").filter(F.isnotnull("origin_country"))
    return countries.distinct().orderBy("origin_country")


def top_countries_current(current_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` non-null countries by current row count, breaking ties by name."""
    return (
        current_df.filter(F.isnotnull("origin_country"))
        .groupBy("origin_country")
        .agg(F.count("*").alias("num_flights"))
        .orderBy(F.desc("num_flights"), "origin_country")
        .limit(k)
    )


def histogram_bucket(bin_width: int = HISTOGRAM_BIN_WIDTH_M) -> Column:
    return floor_to_bin(F.col("baro_altitude"), bin_width).cast("long").alias("alt_low")


def altitude_counts(
    current_df: DataFrame, bin_width: int = HISTOGRAM_BIN_WIDTH_M
) -> DataFrame:
    """Count current rows per non-empty altitude bin."""
    with_altitude = current_df.filter(F.isnotnull("baro_altitude"))
    return with_altitude.groupBy(histogram_bucket(bin_width)).agg(
        F.count("*").alias("aircraft_count")
    )


def altitude_histogram(
    current_df: DataFrame,
    bin_width: int = HISTOGRAM_BIN_WIDTH_M,
    num_bins: int = NUM_HISTOGRAM_BINS,
) -> DataFrame:
    """Count current rows in fixed, labelled altitude bins, highest first, including empty bins."""
    lower_bound = F.col("alt_low")
    bins = current_df.sparkSession.range(
        0, num_bins * bin_width, bin_width, numPartitions=1
    ).toDF("alt_low")
    return (
        bins.join(altitude_counts(current_df, bin_width), "alt_low", "left")
        .fillna(0, "aircraft_count")
        .withColumn(
            "band_label",
            F.format_string("%dm - %dm", lower_bound, lower_bound + bin_width),
        )
        .orderBy(lower_bound.desc())
    )
