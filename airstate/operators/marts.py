"""The three marts that are rebuilt from staging: altitude bands, country traffic and alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate import schemas
from airstate.functions.alerts import DEFAULT_THRESHOLDS, AlertThresholds, alert_level
from airstate.functions.numbers import floor_to_bin
from airstate.operators.staging import airborne

ALTITUDE_BAND_M = 2_000
COUNTRY_KEYS = ("origin_country", "on_ground", "is_latest")


def altitude_range(width: int = ALTITUDE_BAND_M) -> Column:
    return floor_to_bin(F.col("baro_altitude"), width).alias("altitude_range")


def altitude_buckets(staged: DataFrame, width: int = ALTITUDE_BAND_M) -> DataFrame:
    """Compute the observation count and mean speed per altitude band, including on-ground rows."""
    return (
        staged.filter(F.isnotnull("baro_altitude"))
        .groupBy(altitude_range(width))
        .agg(
            F.count("*").alias("aircraft_count"),
            F.avg("velocity_kmh").alias("avg_velocity_in_range"),
        )
    )


def country_status_counts(staged: DataFrame) -> DataFrame:
    """Count observations by country, ground status and latest flag, including null keys."""
    return staged.groupBy(*COUNTRY_KEYS).agg(F.count("*").alias("num_flights"))


def with_country_weight(counts: DataFrame) -> DataFrame:
    """Add ``country_total_weight``: the country's group count (1 to 6), not its flight count."""
    group_count = F.count("*").over(Window.partitionBy("origin_country"))
    return counts.withColumn("country_total_weight", group_count)


def country_traffic(staged: DataFrame) -> DataFrame:
    """Build the country mart. Stored rows are unordered, so readers apply ``sort_country_mart``."""
    return with_country_weight(country_status_counts(staged))


def sort_country_mart(mart: DataFrame) -> DataFrame:
    """Sort the country mart for display: by group count descending, then by country name."""
    return mart.orderBy(
        F.desc("country_total_weight"),
        F.asc_nulls_last("origin_country"),
        F.desc_nulls_last("on_ground"),
        "is_latest",
    )


def classify_alert(
    staged: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``alert_level``, the label of the most severe rule that each row violates."""
    return staged.withColumn("alert_level", alert_level(thresholds))


def flight_alerts(
    staged: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the alert mart: each airborne observation and its alert level, including ``Normal``."""
    return classify_alert(airborne(staged), thresholds).select(schemas.ALERT_MART.names)
