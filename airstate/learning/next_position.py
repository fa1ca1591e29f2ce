"""Predict an aircraft's next reported position by dead reckoning with a learned correction.

Extrapolating the reported track and speed overshoots for decelerating aircraft and undershoots for
accelerating ones. The model learns ``pace``, the ratio of actual to dead-reckoning distance, binned
by speed and by the change in speed since the previous fix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions import geo, times
from airstate.functions.numbers import clamped_bin_index, clamp
from airstate.operators.fixes import deduplicate_per_second, seconds_since_previous
from airstate.operators.staging import airborne, max_position_time

MAX_STEP_SECONDS = 900
HOLDOUT_SECONDS = 12 * times.HOUR

# Pseudo-count that shrinks each pace towards 1. It only matters for sparse bins.
PRIOR_STEPS = 2

# In metres per second. Faster readings are sensor errors and are clamped to this speed.
MAX_SPEED = 420.0

MEASUREMENT_COLUMNS = ("longitude", "latitude", "velocity", "true_track")
BIN_COLUMNS = ["speed_band", "trend_band"]
UNKNOWN_TREND = -1


def steps(curated: DataFrame, max_seconds: int = MAX_STEP_SECONDS) -> DataFrame:
    """Pair consecutive airborne fixes as ``start`` and ``end``, with the start's feature bins."""
    airborne_states = airborne(curated).dropna(subset=["velocity", "true_track"])
    start = F.col("previous")
    is_step = seconds_since_previous() <= max_seconds
    speed_delta = F.when(is_step, F.col("velocity") - start["velocity"])
    return (
        deduplicate_per_second(airborne_states, *MEASUREMENT_COLUMNS)
        .with_previous(*MEASUREMENT_COLUMNS)
        .carry(
            trend_band=F.coalesce(
                clamped_bin_index(speed_delta, 30, -45, 44), F.lit(UNKNOWN_TREND)
            )
        )
        .points()
        .filter(is_step)
        .select(
            "icao24",
            start.alias("start"),
            F.struct("time_position", "longitude", "latitude").alias("end"),
            clamped_bin_index(start["velocity"], 20, 0, MAX_SPEED).alias("speed_band"),
            "trend_band",
        )
    )


def _dead_reckoning_km() -> Column:
    seconds = F.col("end.time_position") - F.col("start.time_position")
    return clamp(F.col("start.velocity"), 0.0, MAX_SPEED) * seconds / 1_000


def fit(train_df: DataFrame) -> DataFrame:
    """Compute each bin's smoothed median ``pace``: along-track over dead-reckoning distance."""
    start, end = F.col("start"), F.col("end")
    track_error = F.radians(geo.bearing(start, end) - start["true_track"])
    pace = F.try_divide(
        geo.distance_km(start, end) * F.cos(track_error), _dead_reckoning_km()
    )
    median = F.percentile_approx(pace, 0.5, 1_000)
    step_count = F.count(pace)
    smoothed_pace = (median * step_count + PRIOR_STEPS) / (step_count + PRIOR_STEPS)
    return train_df.groupBy(*BIN_COLUMNS).agg(smoothed_pace.alias("pace"))


def predict(paces: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Add the ``predicted`` position. Only the timestamp of each step's ``end`` is used."""
    distance_km = _dead_reckoning_km() * F.coalesce("pace", F.lit(1.0))
    predicted = geo.destination(F.col("start"), F.col("start.true_track"), distance_km)
    joined = steps_df.join(F.broadcast(paces), BIN_COLUMNS, "left")
    return joined.select(*steps_df.columns, predicted.alias("predicted"))


def learn_next_position(curated: DataFrame) -> DataFrame:
    """Predict the steps in the last twelve hours with a model trained on all earlier steps."""
    all_steps = steps(curated)
    age = F.try_subtract(max_position_time(curated), "start.time_position")
    held_out = age < HOLDOUT_SECONDS
    return predict(fit(all_steps.filter(~held_out)), all_steps.filter(held_out)).select(
        "icao24",
        "start.time_position",
        F.col("end.time_position").alias("next_time"),
        F.col("end.longitude").alias("next_longitude"),
        F.col("end.latitude").alias("next_latitude"),
        F.col("predicted.longitude").alias("predicted_longitude"),
        F.col("predicted.latitude").alias("predicted_latitude"),
    )
