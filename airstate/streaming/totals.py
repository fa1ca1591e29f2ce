"""Running totals per aircraft and per country window.

Each observation is converted to a single-row aggregate. An upsert is then one aggregation over the
batch and the stored totals, which allows partial aggregation before the shuffle and avoids a join.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstate.functions.fleet_totals import airborne_speed
from airstate.functions.ordering import descending_key, sort_key
from airstate.functions.times import (
    POLL_INTERVAL_SECONDS,
    descending_time_key,
    seconds_to_timestamp,
)
from airstate.operators.fixes import filter_identified_states
from airstate.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema
from airstate.sources.landing import Landing
from airstate.sources.store import Store
from airstate.sources.tables import Load, PartitionSpec, VersionedTable
from airstate.streaming import runner

AIRCRAFT = schema(
    icao24=STRING,
    first_seen=BIGINT,
    last_seen=BIGINT,
    observations=BIGINT,
    callsign=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
)

COUNTRY_WINDOWS = schema(
    window_start=TIMESTAMP,
    origin_country=STRING,
    observations=BIGINT,
    airborne=BIGINT,
    mean_speed_kmh=DOUBLE,
)

# The files include internal state columns for incremental updates, which are hidden from readers.
_AIRCRAFT_STATE = schema(AIRCRAFT, extracted_at=TIMESTAMP)
_WINDOW_STATE = schema(COUNTRY_WINDOWS, speed_sum=DOUBLE, speed_count=BIGINT)

WINDOW_SECONDS = 1_800


def aircraft(store: Store) -> VersionedTable:
    return store.table("aircraft", AIRCRAFT, VersionedTable)


def country_windows(store: Store) -> VersionedTable:
    partition_spec = PartitionSpec("window_date", lambda: F.to_date("window_start"))
    return store.table(
        "country_windows", COUNTRY_WINDOWS, VersionedTable, dated_by=partition_spec
    )


def stream_aircraft_upsert(
    store: Store, curated: Landing, every: int | None = None
) -> StreamingQuery:
    """Upsert one record per aircraft. Late rows are counted but never replace a newer position."""
    table = replace(aircraft(store), schema=_AIRCRAFT_STATE)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        table.commit(_merge_aircraft_records(batch_df.unionByName(table.read())), load)

    return runner.start(
        store,
        curated,
        every,
        job=table.name,
        target=table,
        prepare=_to_aircraft_records,
        apply=process_batch,
    )


def _to_aircraft_records(states: DataFrame) -> DataFrame:
    position_time = F.col("time_position")
    initial_totals = {
        "first_seen": position_time,
        "last_seen": position_time,
        "observations": F.lit(1),
    }
    return (
        filter_identified_states(states)
        .withColumns(initial_totals)
        .select(_AIRCRAFT_STATE.names)
    )


def _merge_aircraft_records(records: DataFrame) -> DataFrame:
    value_cols = ("longitude", "latitude", "callsign")
    recency_key = sort_key(
        descending_key("last_seen"),
        descending_time_key(F.col("extracted_at")),
        *value_cols,
    )
    merged_df = records.groupBy("icao24").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("observations").alias("observations"),
        F.min_by(F.struct(*value_cols, "extracted_at"), recency_key).alias("newest"),
    )
    return merged_df.select("*", "newest.*")


def stream_country_windows(
    store: Store, curated: Landing, every: int | None = None
) -> StreamingQuery:
    """Aggregate traffic per country over 30-minute windows that slide every 10 minutes."""
    table = replace(country_windows(store), schema=_WINDOW_STATE)

    def process_batch(windowed_df: DataFrame, load: Load) -> None:
        existing_df = table.read_dates_of(windowed_df).select(windowed_df.columns)
        table.commit(_merge_windows(windowed_df.union(existing_df)), load)

    return runner.start(
        store,
        curated,
        every,
        job=table.name,
        target=table,
        prepare=_assign_windows,
        apply=process_batch,
    )


def _assign_windows(states: DataFrame) -> DataFrame:
    window = F.window(
        "position_time", f"{WINDOW_SECONDS} seconds", f"{POLL_INTERVAL_SECONDS} seconds"
    )
    return states.withColumn(
        "position_time", seconds_to_timestamp(F.col("time_position"))
    ).select(
        window["start"].alias("window_start"),
        "origin_country",
        F.lit(1).alias("observations"),
        F.col("on_ground").eqNullSafe(False).cast("long").alias("airborne"),
        airborne_speed().alias("speed_sum"),
        airborne_speed().isNotNull().cast("long").alias("speed_count"),
    )


def _merge_windows(windowed_df: DataFrame) -> DataFrame:
    group_keys = ("window_start", "origin_country")
    sum_exprs = [
        F.sum(name).alias(name) for name in windowed_df.drop(*group_keys).columns
    ]
    mean_speed = F.try_divide("speed_sum", "speed_count")
    return (
        windowed_df.groupBy(*group_keys)
        .agg(*sum_exprs)
        .withColumn("mean_speed_kmh", mean_speed)
    )
