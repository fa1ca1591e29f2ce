"""Impute barometric altitude from geometric altitude.

The difference is modelled as an offset that grows with altitude plus a smaller per-aircraft bias.
Both are estimated with medians, which makes them robust to altitude outliers in the archive.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.numbers import clamped_bin_index, clamp
from airstate.learning.holdout import is_held_out
from airstate.operators.cleaning import MAX_ALTITUDE, MIN_ALTITUDE
from airstate.operators.skew import salted_join
from airstate.operators.staging import airborne

BIN_WIDTH_M = 500

# Shrink the median of n rows by a factor of n / (n + PRIOR_ROWS) to regularize small samples.
PRIOR_ROWS = 2

# Maximum plausible error of an in-service altimeter, as a fraction of altitude.
MAX_BIAS = 0.05


class AltitudeModel(NamedTuple):
    """An ``offset`` in metres per ``band`` and a ``bias`` per ``icao24`` as a fraction of altitude."""

    bands: DataFrame
    aircraft: DataFrame


def _altitude_bin() -> Column:
    return clamped_bin_index(
        F.col("geo_altitude"), BIN_WIDTH_M, MIN_ALTITUDE, MAX_ALTITUDE
    )


def _clamped_altitude() -> Column:
    return clamp(F.col("geo_altitude"), BIN_WIDTH_M, MAX_ALTITUDE)


def _shrunk_median(value: Column) -> Column:
    return (
        F.percentile_approx(value, 0.5, 1_000)
        * F.count("*")
        / (F.count("*") + PRIOR_ROWS)
    )


def _with_bin_estimate(states_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    binned_df = states_df.withColumn("band", _altitude_bin()).join(
        F.broadcast(offsets_df), "band", "left"
    )
    return binned_df.withColumn(
        "estimate", F.col("geo_altitude") + F.coalesce("offset", F.lit(0.0))
    )


def fit(train_df: DataFrame) -> AltitudeModel:
    """Fit the model on rows that have both barometric and geometric altitude."""
    offset = _shrunk_median(F.col("baro_altitude") - F.col("geo_altitude"))
    offsets_df = train_df.groupBy(_altitude_bin().alias("band")).agg(
        offset.alias("offset")
    )
    relative_error = clamp(
        (F.col("baro_altitude") - F.col("estimate")) / _clamped_altitude(),
        -MAX_BIAS,
        MAX_BIAS,
    )
    by_aircraft = _with_bin_estimate(train_df, offsets_df).groupBy("icao24")
    return AltitudeModel(
        offsets_df, by_aircraft.agg(_shrunk_median(relative_error).alias("bias"))
    )


def predict(model: AltitudeModel, states_df: DataFrame) -> DataFrame:
    """Add ``predicted_altitude`` to rows that have a geometric altitude."""
    estimates_df = _with_bin_estimate(states_df, model.bands)
    corrected_altitude = (
        F.col("estimate") + F.coalesce("bias", F.lit(0.0)) * _clamped_altitude()
    )
    return salted_join(estimates_df, model.aircraft, ["icao24"], "left").select(
        *states_df.columns,
        clamp(corrected_altitude, MIN_ALTITUDE, MAX_ALTITUDE).alias(
            "predicted_altitude"
        ),
    )


def learn_missing_altitude(raw: DataFrame) -> DataFrame:
    """Predict barometric altitude for airborne rows that lack it or belong to held-out polls."""
    airborne_df = airborne(raw).filter(F.isnotnull("geo_altitude"))
    airborne_df = airborne_df.select(
        "icao24", "snapshot_time", "geo_altitude", "baro_altitude"
    )
    is_train = F.isnotnull("baro_altitude") & ~is_held_out(F.col("snapshot_time"))
    return predict(fit(airborne_df.filter(is_train)), airborne_df.filter(~is_train))
