"""Build audit: rules that reconcile the models with the curated history.

The default checks only verify that tables return rows. These rules compare a metric *expected*
from the history with the value *found* in a model, to detect missing, duplicate or stale rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.alerts import NORMAL_LEVEL, is_alert
from airstate.functions.numbers import total
from airstate.operators.staging import stage_states
from airstate.operators.tracks import new_track_points, track_id, track_points
from airstate.sources.store import Store


def audit_models(store: Store, curated: DataFrame | None = None) -> DataFrame:
    """Return one row per ``rule`` with ``expected`` and ``found`` values and a ``passed`` flag.

    ``curated`` is the history the models were built from, and defaults to the store's curated
    table. Rules that count violations expect zero.
    """
    staged = stage_states(store.curated.read() if curated is None else curated)
    tracks = store.tracks.read()
    row_count = F.count("*")
    is_airborne = ~F.col("on_ground")
    is_latest = F.col("is_latest")
    expected = _compute_audit_metrics(
        staged,
        staging_rows=row_count,
        staging_latest_rows=F.count_if(is_latest),
        altitude_mart_observations=F.count("baro_altitude"),
        country_mart_observations=row_count,
        country_mart_latest_observations=F.count_if(is_latest),
        alert_mart_rows=F.count_if(is_airborne),
        alert_mart_latest_rows=F.count_if(is_airborne & is_latest),
        alert_mart_alerts=F.count_if(is_alert()),
    )
    actual = [
        _compute_audit_metrics(
            store.staging.read(),
            staging_rows=row_count,
            staging_latest_rows=F.count_if(is_latest),
        ),
        _compute_audit_metrics(
            store.altitude_mart.read(),
            altitude_mart_observations=F.sum("aircraft_count"),
        ),
        _compute_audit_metrics(
            store.country_mart.read(),
            country_mart_observations=F.sum("num_flights"),
            country_mart_latest_observations=F.sum(
                F.when(is_latest, F.col("num_flights"))
            ),
        ),
        _compute_audit_metrics(
            store.alert_mart.read(),
            alert_mart_rows=row_count,
            alert_mart_latest_rows=F.count_if(is_latest),
            alert_mart_alerts=F.count_if(F.col("alert_level") != NORMAL_LEVEL),
        ),
        _compute_audit_metrics(
            tracks,
            malformed_track_ids=F.count_if(~F.col("track_id").eqNullSafe(track_id())),
        ),
        _compute_audit_metrics(
            new_track_points(track_points(staged), tracks),
            missing_track_points=row_count,
        ),
    ]
    metrics = reduce(DataFrame.union, actual).unionByName(
        expected.withColumnRenamed("figure", "expected"), allowMissingColumns=True
    )
    return (
        metrics.groupBy("rule")
        .agg(total("expected").alias("expected"), total("figure").alias("found"))
        .withColumn("passed", F.col("expected") == F.col("found"))
    )


def _compute_audit_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute all aggregates in one pass and unpivot them into (``rule``, ``figure``) rows."""
    totals = df.agg(*(aggregate.alias(rule) for rule, aggregate in aggregates.items()))
    return totals.unpivot([], list(aggregates), "rule", "figure")
