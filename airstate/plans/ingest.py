"""Exactly-once ingestion of landed responses into both archives and the curated history.

Each batch of payloads is decoded into the raw archive, then committed by recording its IDs in the
ingestion log. A restart reprocesses an uncommitted batch. After the commit, the normalized and
curated rows are derived from the raw archive, so recovery only needs the store.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.json_values import MAX_DOCUMENT_BYTES
from airstate.functions.times import fits_timestamp
from airstate.operators.cleaning import curate, has_position, normalize
from airstate.operators.skew import broadcast_if_small, prefilter_by_keys
from airstate.session import materialize, run_concurrently
from airstate.sources.feed import (
    FAILED_STATUSES,
    decode_with_status,
    filter_failed_payloads,
    read_payloads,
    repartition_payloads,
)
from airstate.sources.store import Store
from airstate.sources.tables import Load, Table

logger = logging.getLogger(__name__)

SOURCE = "feed"


def ingest(store: Store, payloads_df: DataFrame, load: Load | None = None) -> None:
    """Ingest new payloads and complete any interrupted ingestion.

    Rows are written to every table as ``load``, which defaults to the feed's next load.
    """
    write_raw(store, payloads_df, load)
    run_concurrently(
        store.spark, lambda: write_normalized(store), lambda: write_curated(store)
    )


def ingest_files(store: Store, input_dir: str) -> DataFrame:
    """Ingest a directory of response files and return each file's status, even if already ingested.

    The result contains ``file_name``, ``n_bytes`` and the payload's ingestion log columns.
    """
    payloads_df = read_payloads(store.spark, input_dir)
    ingest(store, payloads_df)
    file_sizes_df = payloads_df.select(
        "payload_id", "file_name", F.octet_length("body").cast("long").alias("n_bytes")
    )
    return file_sizes_df.join(store.ingested.read(), "payload_id").drop("payload_id")


def write_raw(store: Store, payloads_df: DataFrame, load: Load | None = None) -> None:
    """Decode new payloads into the raw archive and quarantine the failed ones."""
    new_payloads_df = _filter_new_payloads(store, payloads_df)
    if new_payloads_df is None:
        logger.info("No new payloads")
    else:
        load = load or store.ingested.next_load(SOURCE)
        if store.ingested.has(load):
            raise ValueError(f"Load {load} already holds other payloads")
        decoded_df = materialize(decode_with_status(new_payloads_df))
        run_concurrently(
            store.spark,
            lambda: store.raw.write(decoded_df.filter(F.col("status") == "ok"), load),
            lambda: store.quarantine.write(filter_failed_payloads(decoded_df), load),
            lambda: store.ingested.write(_summarize_payloads(decoded_df), load),
            lambda: _warn_oversized_payloads(decoded_df),
        )
        store.ingested.mark(load)
        logger.info("Archived new payloads as load %s", load)

    for table in (store.raw, store.quarantine):
        for pending_load in _pending_loads(store, table):
            table.mark(pending_load)


def write_normalized(store: Store) -> None:
    """Normalize pending raw loads and append them to the normalized archive."""
    _process_pending_loads(store, store.normalized, normalize)


def write_curated(store: Store) -> None:
    """Clean pending raw loads and append them to the curated history."""
    _process_pending_loads(store, store.curated, curate)


def _summarize_payloads(decoded_df: DataFrame) -> DataFrame:
    snapshot_time = F.when(
        ~F.col("status").isin(*FAILED_STATUSES), F.col("snapshot_time")
    )
    return decoded_df.groupBy(
        "payload_id", "status", snapshot_time.alias("snapshot_time")
    ).agg(
        F.count_if(F.col("status") == "ok").alias("n_states"),
        F.count_if(has_position()).alias("curated_rows"),
    )


def _warn_oversized_payloads(decoded_df: DataFrame) -> None:
    invalid_timestamp_count, oversized_count = decoded_df.agg(
        F.count_if(has_position() & ~fits_timestamp(F.col("snapshot_time"))),
        F.count_if(F.octet_length("body") > MAX_DOCUMENT_BYTES // 2),
    ).first()
    if invalid_timestamp_count:
        logger.warning(
            "%d rows get no extracted_at: no timestamp holds their time",
            invalid_timestamp_count,
        )
    if oversized_count:
        logger.warning(
            "%d quarantined bodies may be valid, but too large to parse",
            oversized_count,
        )


def _filter_new_payloads(store: Store, payloads_df: DataFrame) -> DataFrame | None:
    """Return the payloads not yet ingested, or None if there are none. Compares IDs, not bodies.

    A cycle has few incoming IDs, so the ingestion log is prefiltered by them to avoid shuffling it.
    """
    if not store.ingested.exists():
        return repartition_payloads(payloads_df)
    incoming_ids_df = materialize(payloads_df.select("payload_id"))
    existing_ids_df = prefilter_by_keys(
        store.ingested.read().select("payload_id"), incoming_ids_df
    )
    new_ids_df = broadcast_if_small(
        incoming_ids_df.join(existing_ids_df, "payload_id", "left_anti")
    )
    return (
        None
        if new_ids_df.isEmpty()
        else repartition_payloads(
            payloads_df.join(new_ids_df, "payload_id", "left_semi")
        )
    )


def _pending_loads(store: Store, table: Table) -> list[Load]:
    return sorted(set(store.ingested.loads()) - set(table.loads()))


def _process_pending_loads(
    store: Store, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    for load in _pending_loads(store, table):
        table.commit(transform(store.raw.read_loads(load)), load)
