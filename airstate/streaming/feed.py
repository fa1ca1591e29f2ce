"""Streaming jobs that ingest feed responses. Run only one of the two against a given store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airstate.operators.cleaning import curate
from airstate.plans.increments import merge_batch
from airstate.plans.ingest import ingest
from airstate.sources.feed import decode_states
from airstate.sources.landing import Landing
from airstate.sources.store import Store
from airstate.sources.tables import Load
from airstate.streaming import runner


def stream_curate(
    store: Store, payloads: Landing, every: int | None = None
) -> StreamingQuery:
    """Decode and clean incoming responses and append them to the curated history."""
    return runner.start(
        store,
        payloads,
        every,
        job="curate",
        target=store.curated,
        prepare=lambda df: curate(decode_states(df)),
        apply=store.curated.commit,
    )


def stream_refresh(
    store: Store, payloads: Landing, every: int | None = None
) -> StreamingQuery:
    """Run the full pipeline, including archives and models, on each micro-batch of responses.

    The first batch builds the models from the full history. Later batches merge incrementally,
    matching a full rebuild at a cost that does not grow with the history.
    """

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        ingest(store, batch_df, load)
        # No load is committed if every payload in the batch was already ingested.
        batch_loads = [load] if store.curated.has(load) else []
        curated_df = (
            store.curated.read_loads(*batch_loads)
            if load.number
            else store.curated.read()
        )
        merge_batch(store, curated_df, load, replacing=not load.number)

    return runner.start(
        store, payloads, every, job="refresh", target=store.staging, apply=process_batch
    )
