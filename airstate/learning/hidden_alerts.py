"""Detect alerts that the fixed rules miss because ground status or altitude is null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.alerts import (
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    alert_level,
    is_alert,
)
from airstate.learning import altitude, ground_status
from airstate.operators.cleaning import normalize, require_position
from airstate.operators.staging import airborne, with_speed_kmh


def find_imputed_alerts(
    raw: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return rows with a position that trigger an alert only after missing values are imputed.

    Both models are trained on all complete rows. ``status_filled`` and ``altitude_filled`` flag
    which values were imputed.
    """
    states = with_speed_kmh(normalize(require_position(raw)))
    # Train the status model on raw rows to avoid label leakage: cleaning zero-fills grounded rows,
    # but never rows with a null status.
    status_model = ground_status.fit(raw.filter(F.isnotnull("on_ground")))
    altitude_model = altitude.fit(
        airborne(states).dropna(subset=["baro_altitude", "geo_altitude"])
    )

    status_filled = F.isnull("on_ground")
    altitude_filled = F.isnull("baro_altitude") & F.isnotnull("geo_altitude")
    incomplete = states.filter(
        (status_filled | altitude_filled) & ~is_alert(thresholds)
    )
    predicted = altitude.predict(
        altitude_model, ground_status.predict(status_model, incomplete)
    )
    imputed = predicted.withColumns(
        {
            "status_filled": status_filled,
            "altitude_filled": altitude_filled,
            "on_ground": F.coalesce("on_ground", "predicted_on_ground"),
            "baro_altitude": F.coalesce("baro_altitude", "predicted_altitude"),
        }
    )
    return imputed.filter(is_alert(thresholds)).select(
        "icao24",
        "callsign",
        "snapshot_time",
        alert_level(thresholds).alias("alert_level"),
        "status_filled",
        "altitude_filled",
    )
