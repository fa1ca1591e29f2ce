"""Queries that load states into a store: ingestion, validation, backfill, import and compaction."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.numbers import total
from airstate.operators import cleaning, quality
from airstate.plans import history
from airstate.plans.ingest import ingest
from airstate.queries import shared_sql as sql
from airstate.session import materialize
from airstate.sources import feed, inputs
from airstate.sources.store import Store
from airstate.sources.tables import PartitionSpec


def ingest_snapshots(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Decode, archive and clean all landed payloads; return the curated history."""
    store = Store(spark, root)
    ingest(store, inputs.PAYLOADS.read(spark, data_dir))
    return store.curated.read()


INGEST_SNAPSHOTS_SQL = f"SELECT * FROM {sql.curated(sql.DECODED_STATES)}"


def archive_raw_states(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Decode the feed's positional arrays and archive them unchanged; return the archive."""
    archive = Store(spark, root).raw
    payloads = inputs.PAYLOADS.read(spark, data_dir)
    archive.commit(
        feed.decode_states(feed.repartition_payloads(payloads)), inputs.INPUT_LOAD
    )
    return archive.read()


ARCHIVE_RAW_STATES_SQL = f"SELECT * FROM {sql.DECODED_STATES}"


def archive_normalized_states(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Normalize (trim, fill nulls, clamp) and archive every raw row; return the archive."""
    archive = Store(spark, root).normalized
    archive.commit(
        cleaning.normalize(inputs.RAW.read(spark, data_dir)), inputs.INPUT_LOAD
    )
    return archive.read()


ARCHIVE_NORMALIZED_STATES_SQL = f"SELECT * FROM {sql.normalized('raw_states')}"


def validate_payloads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign each payload a validation status, flag duplicate bodies and quarantine failures."""
    assessed = materialize(feed.assess_payloads(inputs.PAYLOADS.read(spark, data_dir)))
    Store(spark, root).quarantine.commit(
        feed.filter_failed_payloads(assessed), inputs.INPUT_LOAD
    )
    return quality.payload_report(assessed)


VALIDATE_PAYLOADS_SQL = f"""
    SELECT payload_id, status, len(entries) AS n_states,
           len(list_filter(entries, lambda e: json_array_length(e) <> 17)) AS n_misshapen,
           body IS NOT NULL AND payload_id > min(payload_id) OVER (PARTITION BY body) AS is_repeat
    FROM (
        SELECT *, if(status = 'ok', json_extract(doc, '$.states[*]'), []) AS entries
        FROM {sql.PARSED_PAYLOADS}
    )"""


def backfill_curated(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the curated history from the raw archive and return it."""
    curated = Store(spark, root).curated
    history.backfill(curated, inputs.RAW.read(spark, data_dir))
    return curated.read()


BACKFILL_CURATED_SQL = f"SELECT * FROM {sql.curated('raw_states')}"


def import_legacy_states(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import legacy snapshots with schema drift into the curated history and return it."""
    curated = Store(spark, root).curated
    history.import_legacy(curated, inputs.LEGACY.read(spark, data_dir))
    return curated.read()


# Detect NaN by casting to string: DuckDB's isnan can miss it when Parquet statistics omit it.
_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}"
    for name in ("longitude", "latitude", "baro_altitude", "velocity", "true_track")
)

IMPORT_LEGACY_STATES_SQL = f"""
    SELECT * EXCLUDE (extracted_at_ns)
               REPLACE (TRY_CAST(trunc(time_position) AS BIGINT) AS time_position, {_NAN_TO_NULL_COLUMNS}),
           make_timestamp((extracted_at_ns - (extracted_at_ns % 1000 + 1000) % 1000) // 1000)
               AS extracted_at
    FROM legacy_states"""


def compact_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the history partitioned by poll, then compact it; return daily control totals."""
    curated = Store(spark, root).curated
    per_poll = replace(
        curated, split_by=PartitionSpec("poll", lambda: F.xxhash64("extracted_at"))
    )
    states = inputs.CURATED.read(spark, data_dir).hint("rebalance", "extracted_at")
    per_poll.commit(states, inputs.INPUT_LOAD)

    history.compact(curated)
    grouped_by_date = curated.read().groupBy(
        F.to_date("extracted_at").alias("snapshot_date")
    )
    return grouped_by_date.agg(
        F.count_distinct("extracted_at").alias("polls"),
        F.count("*").alias("row_count"),
        F.count_distinct("icao24").alias("aircraft"),
        total("baro_altitude").alias("altitude_sum"),
    )


COMPACT_HISTORY_SQL = """
    SELECT extracted_at::DATE AS snapshot_date, count(DISTINCT extracted_at) AS polls,
           count(*) AS row_count, count(DISTINCT icao24) AS aircraft,
           coalesce(sum(baro_altitude), 0) AS altitude_sum
    FROM curated_states GROUP BY ALL"""
