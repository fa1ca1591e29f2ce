"""Incremental model updates whose cost scales with the micro-batch rather than the history."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airstate import schemas
from airstate.operators.staging import with_speed_kmh
from airstate.operators.tracks import (
    deduplicate_track_points,
    new_track_points,
    with_track_id,
)
from airstate.plans.increments import update_marts
from airstate.sources.landing import Landing
from airstate.sources.store import Store
from airstate.sources.tables import Load
from airstate.streaming import runner


def stream_tracks(
    store: Store, curated: Landing, every: int | None = None
) -> StreamingQuery:
    """Append track points with new keys, keeping the first to arrive. Keys never expire."""

    def to_track_points(states: DataFrame) -> DataFrame:
        return with_track_id(with_speed_kmh(states)).select(
            *schemas.TRACKS.names, "extracted_at"
        )

    def process_batch(points_df: DataFrame, load: Load) -> None:
        existing_df = store.tracks.read_dates_of(points_df)
        store.tracks.commit(
            new_track_points(deduplicate_track_points(points_df), existing_df), load
        )

    return runner.start(
        store,
        curated,
        every,
        job="tracks",
        target=store.tracks,
        prepare=to_track_points,
        apply=process_batch,
    )


def stream_marts(
    store: Store, curated: Landing, every: int | None = None
) -> StreamingQuery:
    """Update staging and the altitude, country and alert marts to match a full rebuild."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        update_marts(store, batch_df, load, replacing=not load.number)

    return runner.start(
        store, curated, every, job="marts", target=store.staging, apply=process_batch
    )
