"""The model build: staging, the three fully rebuilt marts and the incremental track table."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.numbers import total
from airstate.operators import marts
from airstate.operators.staging import stage_states
from airstate.operators.tracks import new_track_points, track_points
from airstate.session import run_concurrently
from airstate.sources.store import Store
from airstate.sources.tables import Load, Table

# Use a union instead of a join so a null origin_country needs no special handling.
_SCORECARD_SQL = """
    SELECT origin_country, sum(observations) AS observations, sum(alerts) AS alerts,
           sum(track_points) AS track_points, sum(tracked_aircraft) AS tracked_aircraft
    FROM (
        SELECT origin_country, num_flights, 0, 0, 0 FROM fct_country_traffic
        UNION ALL
        SELECT origin_country, 0, 1, 0, 0 FROM fct_flight_alerts WHERE alert_level <> 'Normal'
        UNION ALL
        SELECT origin_country, 0, 0, count(*), count(DISTINCT icao24) FROM fct_flight_tracks
        GROUP BY origin_country
    ) AS parts(origin_country, observations, alerts, track_points, tracked_aircraft)
    GROUP BY origin_country
"""


def append_tracks(
    tracks: Table, points_df: DataFrame, load: Load | None = None
) -> None:
    """Append points with new keys, creating the table if needed. Existing rows are never updated.

    Keys include the timestamp, so only the dates of the incoming points need to be read.
    """
    load = load or tracks.next_load("build")
    if not tracks.has(load):
        tracks.commit(
            new_track_points(points_df, tracks.read_dates_of(points_df)), load
        )


def build_models(
    store: Store, curated_df: DataFrame | None = None, load: Load | None = None
) -> None:
    """Rebuild all models from ``curated_df`` and register them for SQL queries.

    ``curated_df`` defaults to the store's history. Staging is written first, then the four marts
    are built from it concurrently. Any failure is raised. If ``load`` is given, models that
    already contain it are skipped.
    """
    store.staging.replace(
        stage_states(store.curated.read() if curated_df is None else curated_df), load
    )
    staged_df = store.staging.read()
    run_concurrently(
        store.spark,
        lambda: store.altitude_mart.replace(marts.altitude_buckets(staged_df), load),
        lambda: store.country_mart.replace(marts.country_traffic(staged_df), load),
        lambda: store.alert_mart.replace(marts.flight_alerts(staged_df), load),
        lambda: append_tracks(store.tracks, track_points(staged_df), load),
    )
    store.register(*store.models)


def country_scorecard(store: Store) -> DataFrame:
    """Count observations, alerts, track points and tracked aircraft per country from the marts."""
    store.register(store.country_mart, store.alert_mart, store.tracks)
    return store.spark.sql(_SCORECARD_SQL)


def compute_control_totals(
    tables: Iterable[Table], **extra_counts: Callable[[Table], Column]
) -> DataFrame:
    """Read each table and compute its control totals. A total is null if its column is missing.

    ``extra_counts`` maps additional output columns to functions that build a table's aggregate.
    """

    def compute_table_totals(table: Table) -> DataFrame:
        columns = table.schema.names
        latest_count = (
            F.count_if("is_latest") if "is_latest" in columns else F.lit(None)
        )
        altitude_sum = (
            total("baro_altitude") if "baro_altitude" in columns else F.lit(None)
        )
        return table.read().agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            latest_count.cast("long").alias("latest_rows"),
            altitude_sum.cast("double").alias("altitude_sum"),
            *(
                count_fn(table).cast("long").alias(name)
                for name, count_fn in extra_counts.items()
            ),
        )

    return reduce(DataFrame.unionByName, map(compute_table_totals, tables))
