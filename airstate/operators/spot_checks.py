"""Four queries on staging and the alert mart for sanity-checking a build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.alerts import NORMAL_LEVEL
from airstate.functions.numbers import floor_to_bin, speed_kmh


def speed_sample(states: DataFrame, n: int = 5) -> DataFrame:
    """Return ``n`` arbitrary rows with speed in m/s and km/h. The scan stops at the limit."""
    with_speed = states.filter(F.isnotnull("velocity")).withColumn("kmh", speed_kmh())
    return with_speed.select("callsign", "origin_country", "velocity", "kmh").limit(n)


def top_countries_history(states: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` countries by all-time observation count, ranking null as a country."""
    totals = states.groupBy("origin_country").agg(F.count("*").alias("total"))
    return totals.orderBy(F.desc("total"), F.asc_nulls_last("origin_country")).limit(k)


def alert_sample(alerts: DataFrame, n: int = 5) -> DataFrame:
    """Return ``n`` arbitrary alert mart rows whose level is not ``Normal``."""
    raised_alerts = alerts.filter(F.col("alert_level") != NORMAL_LEVEL)
    return raised_alerts.select("callsign", "alert_level").limit(n)


def altitude_density(states: DataFrame, width: int = 5_000) -> DataFrame:
    """Count observations per altitude bin, in ascending order with null altitudes last."""
    return (
        states.groupBy(
            floor_to_bin(F.col("baro_altitude"), width).alias("altitude_floor")
        )
        .agg(F.count("*").alias("aircraft_count"))
        .orderBy(F.asc_nulls_last("altitude_floor"))
    )
