"""Machine learning queries that fit models on the input tables and score the same tables."""

from pyspark.sql import DataFrame, SparkSession

from airstate.learning import (
    altitude,
    corridors,
    forecast,
    ground_status,
    hidden_alerts,
    next_position,
    phases,
    speed_envelope,
    unusual_flights,
)
from airstate.sources import inputs


def learn_flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster observations into five flight phases by altitude, speed and climb rate."""
    return phases.learn_flight_phases(inputs.RAW.read(spark, data_dir))


def learn_missing_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing barometric altitude for airborne rows, which altitude alerts would skip."""
    return altitude.learn_missing_altitude(inputs.RAW.read(spark, data_dir))


def learn_ground_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ground status; rows without it count as neither airborne nor on the ground."""
    return ground_status.learn_ground_status(inputs.RAW.read(spark, data_dir))


def find_hidden_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that trigger only after imputing missing ground status and altitude."""
    return hidden_alerts.find_imputed_alerts(inputs.RAW.read(spark, data_dir))


def learn_next_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each airborne aircraft's position at its next report."""
    return next_position.learn_next_position(inputs.CURATED.read(spark, data_dir))


def learn_speed_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal speed range at each altitude and identify outliers."""
    return speed_envelope.learn_speed_envelope(inputs.CURATED.read(spark, data_dir))


def forecast_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly active aircraft counts per country over a twelve-hour horizon."""
    return forecast.forecast_traffic(inputs.CURATED.read(spark, data_dir))


def learn_route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similarly shaped legs into air corridors, each with a representative path."""
    return corridors.learn_route_corridors(inputs.CURATED.read(spark, data_dir))


def corridor_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight leg's assigned corridor, or the reason it is unassigned."""
    return corridors.corridor_legs(inputs.CURATED.read(spark, data_dir))


def learn_unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flights by their deviation from learned route, altitude and speed baselines."""
    return unusual_flights.learn_unusual_flights(inputs.CURATED.read(spark, data_dir))
