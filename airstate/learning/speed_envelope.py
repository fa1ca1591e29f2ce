"""Estimate the normal speed range at each altitude, as an alternative to fixed alert thresholds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions import times
from airstate.functions.alerts import DEFAULT_THRESHOLDS
from airstate.functions.numbers import clamped_bin_index, clamp
from airstate.learning.holdout import is_held_out
from airstate.operators.cleaning import MAX_ALTITUDE, MIN_ALTITUDE
from airstate.operators.staging import airborne, with_speed_kmh

QUANTILES = [0.025, 0.975]
BIN_WIDTH_M = 250
MAX_SPEED_KMH = 10_000.0

# Number of adjacent bands pooled at each smoothing level; the last level covers all bands.
POOL_SIZES = (1, 2, 4, 16, 128)

# Pseudo-count that weights the estimate from wider pools against a pool's own rows.
PRIOR_ROWS = 30

# F.percentile requires integer frequencies, so each band's weights are scaled to about this sum.
_TOTAL_WEIGHT = 1e12


def _altitude_bin() -> Column:
    return clamped_bin_index(
        F.col("baro_altitude"), BIN_WIDTH_M, MIN_ALTITUDE, MAX_ALTITUDE
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Estimate ``low_kmh`` and ``high_kmh`` for each altitude ``band`` (at most 128).

    Quantiles come from a bounded-size histogram per band with 1 km/h bins. Each histogram is
    smoothed with those of wider pools, whose weight decreases as the band's row count grows.
    """
    pool_size = F.col("size")
    first_band = F.col("first_band")
    row_count = F.col("rows")
    speed = F.rint(clamp(F.col("velocity_kmh"), 0.0, MAX_SPEED_KMH)).alias("speed")
    pools = (
        train_df.groupBy(_altitude_bin().alias("band"), speed)
        .count()
        .withColumn("size", F.explode(F.lit(list(POOL_SIZES))))
        .groupBy(
            pool_size,
            (F.col("band") - F.col("band") % pool_size).alias("first_band"),
            "speed",
        )
        .agg(F.sum("count").alias("count"))
        .groupBy(pool_size, first_band)
        .agg(
            F.sum("count").alias("rows"),
            F.collect_list(F.struct("speed", "count")).alias("bins"),
        )
    )
    smaller_pools = (
        Window.partitionBy("band")
        .orderBy(pool_size)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    backoff_weight = F.coalesce(
        F.product(PRIOR_ROWS / (row_count + PRIOR_ROWS)).over(smaller_pools), F.lit(1.0)
    )
    weight = F.ceil(_TOTAL_WEIGHT * F.col("per_row") * F.col("count"))
    quantiles = F.percentile("speed", QUANTILES, weight)
    return (
        pools.withColumn(
            "band", F.explode(F.sequence(first_band, first_band + pool_size - 1))
        )
        .withColumn("per_row", backoff_weight / (row_count + PRIOR_ROWS))
        .select("band", "per_row", F.inline("bins"))
        .groupBy("band")
        .agg(quantiles[0].alias("low_kmh"), quantiles[1].alias("high_kmh"))
    )


def predict(envelope: DataFrame, states: DataFrame) -> DataFrame:
    """Add the speed range for each row's altitude and flag speeds outside it as ``unusual``."""
    return (
        states.withColumn("band", _altitude_bin())
        .join(F.broadcast(envelope), "band", "left")
        .fillna({"low_kmh": 0.0, "high_kmh": DEFAULT_THRESHOLDS.unusual_speed_kmh})
        .withColumn(
            "unusual",
            ~F.col("velocity_kmh").between(F.col("low_kmh"), F.col("high_kmh")),
        )
        .drop("band")
    )


def learn_speed_envelope(curated: DataFrame) -> DataFrame:
    """Score airborne rows from held-out polls against an envelope fitted on all other polls."""
    states = with_speed_kmh(airborne(curated)).dropna(
        subset=["baro_altitude", "velocity"]
    )
    states = states.select("icao24", "extracted_at", "baro_altitude", "velocity_kmh")
    held_out = is_held_out(times.epoch_seconds(F.col("extracted_at")))
    return predict(fit(states.filter(~held_out)), states.filter(held_out))
