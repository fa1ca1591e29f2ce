"""End-to-end refresh cycles, from feed responses to models and active alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.operators import dashboard
from airstate.operators.cleaning import curate
from airstate.operators.marts import flight_alerts
from airstate.operators.staging import stage_states
from airstate.plans import history, ingest
from airstate.plans.models import build_models, compute_control_totals
from airstate.plans.refresh import refresh
from airstate.queries import shared_sql as sql
from airstate.session import materialize, run_concurrently
from airstate.sources import inputs
from airstate.sources.feed import decode_states, repartition_payloads
from airstate.sources.store import Store


def _create_seeded_store(spark: SparkSession, data_dir: str, root: str | None) -> Store:
    store = Store(spark, root)
    run_concurrently(
        spark,
        lambda: store.curated.commit(
            inputs.CURATED.read(spark, data_dir), inputs.INPUT_LOAD
        ),
        lambda: store.tracks.commit(
            inputs.TRACKS.read(spark, data_dir), inputs.INPUT_LOAD
        ),
    )
    return store


def refresh_cycle(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run one cycle on a copy of the stored history and tracks; return control totals per table."""
    store = _create_seeded_store(spark, data_dir, root)
    refresh(store, inputs.PAYLOADS.read(spark, data_dir))
    return compute_control_totals(store.history + store.models)


REFRESH_CYCLE_SQL = f"""
    WITH raw AS {sql.DECODED_STATES},
    history AS (SELECT * FROM curated_states UNION ALL SELECT * FROM {sql.curated("raw")}),
    staging AS {sql.staged("history")},
    tracks AS {sql.extended_tracks("staging")}
    {sql.STORE_TOTALS}"""


def expire_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and refresh the models, delete the superseded files, and return control totals."""
    store = _create_seeded_store(spark, data_dir, root=None)
    build_models(store)
    refresh(store, inputs.PAYLOADS.read(spark, data_dir))
    return history.expire(store.history + store.models)


def resume_refresh_cycle(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run one cycle per fetch date, interrupting the last after archiving and then resuming it.

    The restart reopens the store, so it relies only on persisted state. The first cycle is then
    replayed. The returned control totals must match those from running each cycle exactly once.
    """
    store = Store(spark, root)
    payloads_df = inputs.PAYLOADS.read(spark, data_dir)
    fetch_date = F.to_date("fetched_at")
    dates = payloads_df.agg(F.sort_array(F.collect_set(fetch_date))).first()[0]
    batches = [payloads_df.filter(fetch_date == date) for date in dates] or [
        payloads_df
    ]
    *earlier_batches, interrupted_df = batches
    for batch_df in earlier_batches:
        refresh(store, batch_df)

    ingest.write_raw(store, interrupted_df)
    ingest.write_normalized(store)

    reopened_store = Store(spark, store.root)
    refresh(reopened_store, interrupted_df)
    refresh(reopened_store, batches[0])
    return compute_control_totals(reopened_store.history + reopened_store.models)


RESUME_REFRESH_CYCLE_SQL = f"""
    WITH raw AS {sql.LANDED_STATES},
    history AS {sql.curated("raw")},
    staging AS {sql.staged("history")},
    tracks AS (
        SELECT * FROM history WHERE callsign NOTNULL AND icao24 NOTNULL AND time_position NOTNULL
        QUALIFY landed_on = min(landed_on) OVER (PARTITION BY icao24, time_position)
    )
    {sql.STORE_TOTALS}"""


def feed_to_active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft with active alerts, computed directly from feed responses."""
    curated_df = curate(
        decode_states(repartition_payloads(inputs.PAYLOADS.read(spark, data_dir)))
    )
    # Materialize to decode only once: both the latest timestamp and its alerts need these rows.
    projected_df = curated_df.select(
        "callsign",
        "origin_country",
        "time_position",
        "baro_altitude",
        "on_ground",
        "velocity",
    )
    return dashboard.active_alerts(
        flight_alerts(stage_states(materialize(projected_df)))
    )


FEED_TO_ACTIVE_ALERTS_SQL = f"""
    WITH history AS {sql.curated(sql.DECODED_STATES)} {sql.active_alerts(sql.staged("history"))}"""
