"""Gap-based sessionization of aircraft messages. Late data can extend or merge sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstate.functions.times import MAX_GAP_SECONDS, seconds_to_date
from airstate.schemas import BIGINT, DOUBLE, STRING, schema
from airstate.sources.landing import Landing
from airstate.sources.store import Store
from airstate.sources.tables import Dates, Load, PartitionSpec, VersionedTable
from airstate.streaming import runner

SESSIONS = schema(
    icao24=STRING,
    session_start=BIGINT,
    session_end=BIGINT,
    observations=BIGINT,
    max_altitude=DOUBLE,
)


def contact_sessions(store: Store) -> VersionedTable:
    partition_spec = PartitionSpec(
        "end_date", lambda: seconds_to_date(F.col("session_end"))
    )
    return store.table(
        "contact_sessions", SESSIONS, VersionedTable, dated_by=partition_spec
    )


def stream_contact_sessions(
    store: Store,
    curated: Landing,
    every: int | None = None,
    max_gap: int = MAX_GAP_SECONDS,
) -> StreamingQuery:
    """Merge each micro-batch's messages into the stored sessions, including open ones.

    Sessions that ended more than ``max_gap`` seconds before the batch's earliest message cannot
    change, so earlier partitions are neither read nor rewritten.
    """
    table = contact_sessions(store)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        affected_dates = _get_affected_dates(table, batch_df, max_gap)
        # Pre-aggregate: messages in the same bucket of max_gap seconds always share a session.
        partial_sessions = _aggregate_sessions(
            batch_df, F.floor(F.col("session_start") / max_gap)
        )
        merged_df = merge_sessions(
            partial_sessions.unionByName(table.read(affected_dates)), max_gap
        )
        table.restate(merged_df, affected_dates, load)

    return runner.start(
        store,
        curated,
        every,
        job=table.name,
        target=table,
        prepare=_messages_to_sessions,
        apply=process_batch,
    )


def _messages_to_sessions(states: DataFrame) -> DataFrame:
    """Convert each message to a single-observation session."""
    return states.dropna(subset=["icao24", "last_contact"]).select(
        "icao24",
        F.col("last_contact").alias("session_start"),
        F.col("last_contact").alias("session_end"),
        F.lit(1).alias("observations"),
        F.col("baro_altitude").alias("max_altitude"),
    )


def _get_affected_dates(
    table: VersionedTable, messages: DataFrame, max_gap: int
) -> Dates:
    """Return the session end-date partitions that ``messages`` could affect."""
    time_bounds = F.array(
        F.try_subtract("session_start", F.lit(max_gap)), "session_end"
    )
    batch_dates = table.dates_of(
        messages.select(F.explode(time_bounds).alias("session_end"))
    )
    existing_dates = table.dates()
    # Out-of-range timestamps have a null date, which cannot be ordered, so skip partition pruning.
    if None in batch_dates | existing_dates:
        return batch_dates | existing_dates
    return batch_dates | {
        day for day in existing_dates if batch_dates and day >= min(batch_dates)
    }


def merge_sessions(
    partial_sessions: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``max_gap`` seconds apart.

    Pre-aggregated input has at most a few dozen rows per aircraft per day at any message volume.
    """
    aircraft_window = Window.partitionBy("icao24").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions.withColumn(
        "after_gap", F.try_subtract("session_start", prev_max_end) > max_gap
    )
    return _aggregate_sessions(
        flagged_df, F.count_if("after_gap").over(aircraft_window)
    )


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_sessions.withColumn("group", group_key)
        .groupBy("icao24", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("observations").alias("observations"),
            F.max("max_altitude").alias("max_altitude"),
        )
        .drop("group")
    )
