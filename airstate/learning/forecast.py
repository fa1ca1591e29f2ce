"""Forecast hourly active aircraft per country from its daily seasonality.

Countries peak at different times of day, so the forecast for an hour is a weighted mean of the
country's earlier counts at about that time of day. Weights decay exponentially with age. Hours
with missed polls undercount the fleet and are down-weighted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions import times
from airstate.session import materialize

HOURS_PER_DAY = 24
HALF_LIFE_HOURS = 7 * HOURS_PER_DAY

# Smoothing weights for an hour's contribution to the previous, same and next hour of day.
NEIGHBOUR_WEIGHTS = (0.3, 1.0, 0.3)


def forecast_traffic(curated_df: DataFrame, horizon: int = 12) -> DataFrame:
    """Backtest the last ``horizon`` hours per country: actuals and forecasts from earlier hours."""
    hour = F.col("hour")
    states_df = curated_df.dropna(subset=["icao24", "origin_country"]).withColumn(
        "hour", times.to_epoch_hour(F.col("extracted_at"))
    )
    counts_df = states_df.groupBy("origin_country", hour).agg(
        F.count_distinct("icao24").alias("aircraft")
    )
    counts_df = materialize(counts_df)
    polls_df = states_df.groupBy(hour).agg(
        F.count_distinct("extracted_at").alias("polls")
    )

    min_hour, max_hour = (
        bound or 0 for bound in counts_df.agg(F.min(hour), F.max(hour)).first()
    )
    cutoff_hour = max(min_hour, max_hour - horizon + 1)
    forecast_df = forecast_daily_seasonality(
        counts_df.filter(hour < cutoff_hour),
        polls_df.filter(hour < cutoff_hour),
        cutoff_hour,
    )
    return (
        counts_df.select("origin_country")
        .distinct()
        .withColumn(
            "hour",
            F.explode(F.sequence(F.lit(cutoff_hour).cast("long"), F.lit(max_hour))),
        )
        .withColumn("hour_of_day", F.pmod(hour, F.lit(HOURS_PER_DAY)))
        .join(counts_df, ["origin_country", "hour"], "left")
        .join(forecast_df, ["origin_country", "hour_of_day"], "left")
        .withColumn("hour_start", times.epoch_hour_to_timestamp(hour))
        .select("origin_country", "hour_start", "aircraft", "forecast")
        .fillna(0, ["aircraft", "forecast"])
    )


def forecast_daily_seasonality(
    counts_df: DataFrame, polls_df: DataFrame, cutoff_hour: int
) -> DataFrame:
    """Compute ``forecast`` per country and ``hour_of_day`` from hourly aircraft and poll counts.

    A missing count is treated as zero: the hour still adds to the weights, which all countries share.
    """
    hour_weight = F.col("polls") ** 2 * F.pow(
        0.5, (cutoff_hour - F.col("hour")) / HALF_LIFE_HOURS
    )
    weights_df = polls_df.select(
        "*", F.posexplode(F.lit(list(NEIGHBOUR_WEIGHTS))).alias("place", "closeness")
    ).select(
        "hour",
        F.pmod(F.col("hour") + F.col("place") - 1, F.lit(HOURS_PER_DAY)).alias(
            "hour_of_day"
        ),
        (hour_weight * F.col("closeness")).alias("weight"),
    )
    total_weight = F.sum("weight").over(Window.partitionBy("hour_of_day"))
    return (
        counts_df.join(
            weights_df.withColumn("share", F.try_divide("weight", total_weight)), "hour"
        )
        .groupBy("origin_country", "hour_of_day")
        .agg(F.sum(F.col("aircraft") * F.col("share")).alias("forecast"))
    )
