"""Streaming alert feed, deduplicated because stale positions repeat alerts in later polls."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airstate.functions.alerts import is_alert
from airstate.operators.fixes import filter_identified_states
from airstate.operators.marts import classify_alert
from airstate.operators.staging import with_speed_kmh
from airstate.schemas import BIGINT, STRING, schema
from airstate.sources.landing import Landing
from airstate.sources.store import BY_POSITION_TIME, Store
from airstate.sources.tables import Load, Table
from airstate.streaming import runner

ALERT_FEED = schema(icao24=STRING, time_position=BIGINT, alert_level=STRING)


def alert_feed(store: Store) -> Table:
    return store.table("alert_feed", ALERT_FEED, dated_by=BY_POSITION_TIME)


def stream_alert_feed(
    store: Store, curated: Landing, every: int | None = None
) -> StreamingQuery:
    """Append each micro-batch's distinct alerts that are not already in the feed."""
    feed = alert_feed(store)

    def process_batch(alerts_df: DataFrame, load: Load) -> None:
        existing_df = feed.read_dates_of(alerts_df)
        feed.commit(
            alerts_df.distinct().join(existing_df, ALERT_FEED.names, "left_anti"), load
        )

    return runner.start(
        store,
        curated,
        every,
        job=feed.name,
        target=feed,
        prepare=_detect_alerts,
        apply=process_batch,
    )


def _detect_alerts(states: DataFrame) -> DataFrame:
    return classify_alert(
        with_speed_kmh(filter_identified_states(states)).filter(is_alert())
    ).select(ALERT_FEED.names)
