"""Migration of poll files and the track table from a legacy single-node installation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate import schemas
from airstate.operators.tracks import with_track_id
from airstate.plans.history import append_missing_rows
from airstate.plans.increments import update_models
from airstate.plans.models import compute_control_totals
from airstate.session import run_concurrently
from airstate.sources.legacy import read_with_schema_drift
from airstate.sources.store import Store
from airstate.sources.tables import Load, Table

SOURCE = "migration"


def migrate(store: Store, history_dir: str, tracks_path: str) -> DataFrame:
    """Import a legacy history and track table, build all models, and return their control totals.

    Track keys are regenerated because a writer that stored times as doubles gave them a ``.0``
    suffix. Legacy files are never modified. A rerun only imports rows added to the history since
    the last run. ``untimed_rows`` counts rows with a null ``time_position`` or ``last_contact``,
    for tables that have both columns.
    """
    spark = store.spark

    def import_tracks() -> None:
        points_df = with_track_id(
            read_with_schema_drift(spark, tracks_path, schemas.TRACKS)
        )
        store.tracks.commit(points_df, Load(SOURCE))

    run_concurrently(
        spark,
        lambda: append_missing_rows(
            store.curated, read_with_schema_drift(spark, history_dir), SOURCE
        ),
        import_tracks,
    )
    update_models(store)
    return compute_control_totals(
        [store.curated, *store.models], untimed_rows=_count_missing_timestamps
    )


def _count_missing_timestamps(table: Table) -> Column:
    if "last_contact" not in table.schema.names:
        return F.lit(None)
    return F.count_if(F.isnull("time_position") | F.isnull("last_contact"))
