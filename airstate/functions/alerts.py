"""Speed and altitude alert rules, evaluated on ``velocity_kmh`` and ``baro_altitude``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstate.functions.numbers import format_rounded

NORMAL_KIND = "normal"
NORMAL_LEVEL = "Normal"

# User-facing message template for each alert kind, in descending order of severity.
# %1$s is the speed in km/h and %2$s the altitude in metres.
ALERT_MESSAGE_TEMPLATES = {
    "sensor_error": "Posible Error de sensor %1$s km/h",
    "unusual_speed": "Velocidad inusual %1$s km/h",
    "extreme_altitude": "Altitud técnica extrema %2$s m",
    "low_fast": "Descenso a alta velocidad %2$s m - %1$s km/h",
}
ALERT_KINDS = tuple(ALERT_MESSAGE_TEMPLATES)


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for the alert rules. All comparisons are strict."""

    sensor_error_kmh: float = 1_500
    unusual_speed_kmh: float = 1_200
    extreme_altitude_m: float = 13_000
    low_altitude_m: float = 500
    low_speed_kmh: float = 450


DEFAULT_THRESHOLDS = AlertThresholds()


def alert_rank(thresholds: AlertThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the ``ALERT_KINDS`` index of the most severe rule a row triggers, or null if none.

    A null speed or altitude does not trigger the rules that depend on it.
    """
    speed = F.col("velocity_kmh")
    altitude = F.col("baro_altitude")
    conditions = {
        "sensor_error": speed > thresholds.sensor_error_kmh,
        "unusual_speed": speed > thresholds.unusual_speed_kmh,
        "extreme_altitude": altitude > thresholds.extreme_altitude_m,
        "low_fast": (altitude < thresholds.low_altitude_m)
        & (speed > thresholds.low_speed_kmh),
    }
    return F.coalesce(
        *(F.when(conditions[kind], rank) for rank, kind in enumerate(ALERT_KINDS))
    )


def is_alert(thresholds: AlertThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return whether a row is airborne and triggers a rule. The result is never null."""
    return F.col("on_ground").eqNullSafe(False) & alert_rank(thresholds).isNotNull()


def alert_kind(rank: Column) -> Column:
    return F.coalesce(F.get(F.lit(list(ALERT_KINDS)), rank), F.lit(NORMAL_KIND))


def alert_level(thresholds: AlertThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the alert message formatted with the readings that triggered it, or ``Normal``."""
    template = F.get(
        F.lit(list(ALERT_MESSAGE_TEMPLATES.values())), alert_rank(thresholds)
    )
    readings = format_rounded(F.col("velocity_kmh"), 1), format_rounded(
        F.col("baro_altitude"), 0
    )
    return F.when(template.isNull(), NORMAL_LEVEL).otherwise(
        F.printf(template, *readings)
    )
