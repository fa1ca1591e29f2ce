"""Incremental model updates that match a full rebuild, at a cost proportional to the new rows."""

import json
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate import schemas
from airstate.operators import marts
from airstate.operators.staging import stage_states, with_speed_kmh
from airstate.operators.tracks import track_points
from airstate.plans.models import append_tracks
from airstate.session import run_concurrently
from airstate.sources import files
from airstate.sources.store import Store
from airstate.sources.tables import Load, Table

# Altitude mart files also store a sum and count for incremental averages, hidden from readers.
_ALTITUDE_TOTALS_SCHEMA = schemas.schema(
    schemas.ALTITUDE_MART, speed_sum=schemas.DOUBLE, speed_count=schemas.BIGINT
)


class _UpdateCheckpoint(NamedTuple):
    """The range of history loads in one update, as high-water marks of load numbers per source.

    The checkpoint is saved before any model is written, so a restart processes the same rows.
    If ``since`` is None, the models are fully rebuilt.
    """

    number: int
    since: dict[str, int] | None
    until: dict[str, int]

    def load(self, back: int = 0) -> Load:
        return Load("update", self.number - back)

    def added(self, store: Store) -> list[Load]:
        return [
            load
            for load in store.curated.loads()
            if self.since.get(load.source, -1)
            < load.number
            <= self.until.get(load.source, -1)
        ]


def update_models(store: Store) -> None:
    """Incrementally update all models from the store's history and register them for SQL queries.

    An interrupted update is completed first, then only later loads are read. The full history is
    read on the first update, or if another job has overwritten the models.
    """
    checkpoint_dir = f"{store.root}/_updates"
    high_water_marks = dict(store.curated.loads())
    checkpoint_files = files.find(store.spark, checkpoint_dir, "[0-9]*")
    checkpoint = _UpdateCheckpoint(0, None, high_water_marks)
    if checkpoint_files:
        last_checkpoint = _UpdateCheckpoint(
            **json.loads(
                files.read_text(store.spark, f"{checkpoint_dir}/{checkpoint_files[-1]}")
            )
        )
        if not _is_update_committed(store, last_checkpoint) and _can_apply_update(
            store, last_checkpoint
        ):
            _apply_update(store, last_checkpoint)
        checkpoint = _UpdateCheckpoint(
            last_checkpoint.number + 1, last_checkpoint.until, high_water_marks
        )
        if not _can_apply_update(store, checkpoint):
            checkpoint = checkpoint._replace(since=None)
    if checkpoint.since != high_water_marks:
        files.write_text(
            store.spark,
            f"{checkpoint_dir}/{checkpoint.number:09d}",
            json.dumps(checkpoint._asdict()),
        )
        _apply_update(store, checkpoint)
    store.register(*store.models)


def merge_batch(store: Store, batch_df: DataFrame, load: Load, replacing: bool) -> None:
    """Merge curated rows into all five models as ``load``.

    If ``replacing`` is set, every model except the track table is overwritten.
    """
    run_concurrently(
        store.spark,
        lambda: update_marts(store, batch_df, load, replacing),
        lambda: append_tracks(
            store.tracks, track_points(with_speed_kmh(batch_df)), load
        ),
    )


def update_marts(
    store: Store, batch_df: DataFrame, load: Load, replacing: bool
) -> None:
    """Merge a batch into staging and the three marts, or overwrite them if ``replacing`` is set.

    The maximum timestamp never decreases, so a row that is not the latest can never become so.
    The flag only needs recomputing for the currently flagged rows and the new batch.
    """

    def read_existing(table: Table) -> DataFrame:
        return table.read(loads=[] if replacing else None)

    def write(table: Table, df: DataFrame) -> None:
        if not replacing and all(
            existing_load.source != load.source for existing_load in table.loads()
        ):
            raise RuntimeError(
                f"{table.path} was rebuilt by another job since the last batch"
            )
        table.commit(df, load, replacing)

    provisional_df = (
        batch_df.limit(0) if replacing else store.staging.read_provisional()
    )
    write(
        store.staging,
        stage_states(batch_df.unionByName(provisional_df.select(batch_df.columns))),
    )

    staged_df = store.staging.read_loads(load)
    altitude_table = replace(store.altitude_mart, schema=_ALTITUDE_TOTALS_SCHEMA)
    run_concurrently(
        store.spark,
        lambda: write(
            altitude_table,
            _merge_altitude_totals(
                read_existing(altitude_table), with_speed_kmh(batch_df)
            ),
        ),
        lambda: write(
            store.country_mart,
            _merge_country_counts(read_existing(store.country_mart), staged_df),
        ),
        lambda: write(store.alert_mart, marts.flight_alerts(staged_df)),
    )


def _is_update_committed(store: Store, checkpoint: _UpdateCheckpoint) -> bool:
    return all(table.has(checkpoint.load()) for table in store.models)


def _can_apply_update(store: Store, checkpoint: _UpdateCheckpoint) -> bool:
    """Check that the update's rows can still be isolated and the models are in the expected state."""
    if checkpoint.since is None:
        return checkpoint.until == dict(store.curated.loads())
    new_loads = checkpoint.added(store)
    return set(new_loads) <= set(
        store.curated.uncompacted(store.curated.loads())
    ) and all(
        table.has(checkpoint.load(back=1)) or table.has(checkpoint.load())
        for table in store.models
    )


def _apply_update(store: Store, checkpoint: _UpdateCheckpoint) -> None:
    is_full_rebuild = checkpoint.since is None
    batch_df = (
        store.curated.read()
        if is_full_rebuild
        else store.curated.read_loads(*checkpoint.added(store))
    )
    merge_batch(store, batch_df, checkpoint.load(), replacing=is_full_rebuild)


def _merge_altitude_totals(totals_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    increments_df = batch_df.filter(F.isnotnull("baro_altitude")).select(
        marts.altitude_range(),
        F.lit(1).alias("aircraft_count"),
        F.col("velocity_kmh").alias("speed_sum"),
        F.isnotnull("velocity_kmh").cast("long").alias("speed_count"),
    )
    return (
        increments_df.unionByName(totals_df.select(increments_df.columns))
        .groupBy("altitude_range")
        .agg(*(F.sum(name).alias(name) for name in increments_df.columns[1:]))
        .withColumn("avg_velocity_in_range", F.try_divide("speed_sum", "speed_count"))
    )


def _merge_country_counts(mart_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    finalized_df = mart_df.filter(~F.col("is_latest")).drop("country_total_weight")
    increments_df = staged_df.select(*marts.COUNTRY_KEYS, F.lit(1).alias("num_flights"))
    grouped = increments_df.unionByName(finalized_df).groupBy(*marts.COUNTRY_KEYS)
    return marts.with_country_weight(
        grouped.agg(F.sum("num_flights").alias("num_flights"))
    )
