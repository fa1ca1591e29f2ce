"""Detect when contact with an airborne aircraft is lost and when it is regained.

Whether an observation marks a contact loss depends only on the next three polls. Each micro-batch
therefore reprocesses its own polls and the previous three; for older losses, only ``regained_at``
can change. Late or partial polls are handled the same way, at a cost that grows with their delay.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstate.functions.times import timestamp_literal
from airstate.operators.timelines import poll_window
from airstate.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema
from airstate.sources.landing import Landing
from airstate.sources.store import Store
from airstate.sources.tables import Load, PartitionSpec, VersionedTable
from airstate.streaming import runner

MISSED_POLLS_THRESHOLD = 3

CONTACT_LOSSES = schema(
    icao24=STRING, last_seen_at=TIMESTAMP, last_altitude=DOUBLE, regained_at=TIMESTAMP
)
POLLS = schema(
    extracted_at=TIMESTAMP, last_batch=BIGINT, later_polls=BIGINT, affects=TIMESTAMP
)


def losses(store: Store) -> VersionedTable:
    """Return the contact loss table. ``regained_at`` is null while an aircraft is still missing."""
    partition_spec = PartitionSpec("regained_date", lambda: F.to_date("regained_at"))
    return store.table(
        "lost_contact", CONTACT_LOSSES, VersionedTable, dated_by=partition_spec
    )


def get_polls_table(store: Store) -> VersionedTable:
    """Return the table of known polls, each with the earliest poll whose losses it ``affects``."""
    return store.table("lost_contact_polls", POLLS, VersionedTable)


def stream_lost_contact(
    store: Store, curated: Landing, every: int | None = None
) -> StreamingQuery:
    """Record a contact loss after three missed polls and close it when the aircraft reappears."""
    losses_table = losses(store)
    polls_table = get_polls_table(store)

    def process_batch(poll_times: DataFrame, load: Load) -> None:
        polls_table.commit(
            _merge_polls(polls_table.read(), poll_times, load.number), load
        )
        batch_polls = polls_table.read().filter(F.col("last_batch") == load.number)
        since = batch_polls.agg(F.min("affects")).first()[0]
        if since is not None:
            _recompute_contact_losses(
                losses_table, curated, polls_table.read(), since, load
            )

    return runner.start(
        store,
        curated,
        every,
        job=losses_table.name,
        target=losses_table,
        prepare=_select_poll_times,
        apply=process_batch,
    )


def _recompute_contact_losses(
    table: VersionedTable,
    curated: Landing,
    polls: DataFrame,
    since: datetime,
    load: Load,
) -> None:
    """Recompute contact losses and recoveries from ``since`` onward, preserving earlier ones."""
    cutoff = timestamp_literal(since)
    recent_states = curated.everything(since.date()).filter(
        F.col("extracted_at") >= cutoff
    )
    affected_dates = {
        day for day in table.dates() if day is None or day >= since.date()
    }
    prior_losses = table.read(affected_dates).filter(F.col("last_seen_at") < cutoff)
    is_closed = (F.col("regained_at") < cutoff).eqNullSafe(True)
    recomputed_losses = find_contact_losses(
        recent_states, polls, missing=prior_losses.filter(~is_closed)
    )
    table.restate(
        prior_losses.filter(is_closed).unionByName(recomputed_losses),
        affected_dates,
        load,
    )


def find_contact_losses(
    states: DataFrame, polls: DataFrame, missing: DataFrame
) -> DataFrame:
    """Find contact losses in the latest ``polls``, for which ``states`` must be complete.

    ``missing`` holds earlier open losses, which are also returned with ``regained_at`` updated.
    """
    is_airborne = ~F.col("on_ground")
    observations = (
        states.filter(F.isnotnull("icao24"))
        .join(polls, "extracted_at")
        .groupBy("icao24", "later_polls", F.col("extracted_at").alias("last_seen_at"))
        .agg(
            F.bool_or(is_airborne).alias("airborne"),
            F.max(F.when(is_airborne, F.col("baro_altitude"))).alias("last_altitude"),
        )
    )
    open_losses = missing.drop("regained_at").withColumn("is_known_loss", F.lit(True))

    # The aggregation bounds each aircraft's window partition to one observation per poll.
    aircraft_window = Window.partitionBy("icao24").orderBy("last_seen_at")
    missed_polls = (
        F.col("later_polls")
        - F.lead("later_polls", default=-1).over(aircraft_window)
        - 1
    )
    return (
        observations.unionByName(open_losses, allowMissingColumns=True)
        .withColumns(
            {
                "silent": missed_polls,
                "regained_at": F.lead("last_seen_at").over(aircraft_window),
            }
        )
        .filter(
            F.col("is_known_loss")
            | (F.col("airborne") & (F.col("silent") >= MISSED_POLLS_THRESHOLD))
        )
        .select(CONTACT_LOSSES.names)
    )


def _select_poll_times(states: DataFrame) -> DataFrame:
    return states.select("extracted_at")


def _merge_polls(
    existing_polls: DataFrame, poll_times: DataFrame, batch_id: int
) -> DataFrame:
    descending_window = poll_window(newest_first=True)
    lookback_window = descending_window.rowsBetween(0, MISSED_POLLS_THRESHOLD)
    return (
        poll_times.withColumn("last_batch", F.lit(batch_id))
        .union(existing_polls.select("extracted_at", "last_batch"))
        .groupBy("extracted_at")
        .agg(F.max("last_batch").alias("last_batch"))
        .withColumn(
            "later_polls", F.row_number().over(descending_window).cast("long") - 1
        )
        .withColumn("affects", F.min("extracted_at").over(lookback_window))
    )
