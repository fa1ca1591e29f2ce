"""Batch processing of dashboard request logs.

The history is always reduced to one row per lookup key first, so a popular callsign or country
never causes a many-to-many join between its requests and observations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions import fleet_totals, times
from airstate.functions.alerts import is_alert
from airstate.functions.numbers import total
from airstate.functions.ordering import descending_key, sort_key
from airstate.functions.text import normalize_search_callsign
from airstate.operators.skew import prefilter_by_keys, salted_join, split_hot_keys
from airstate.operators.tracks import track_summary

POSITION_COLUMNS = ("extracted_at", "icao24", "time_position", "longitude", "latitude")
TIE_BREAKERS = ("icao24", "longitude", "latitude")


def _extract_searches(requests: DataFrame) -> DataFrame:
    """Return requests with non-empty search text, adding the normalized ``callsign``."""
    searches = requests.filter(F.col("callsign_text") != "")
    return searches.withColumn(
        "callsign", normalize_search_callsign(F.col("callsign_text"))
    )


def answer_track_requests(requests: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the trajectory panel metrics for each callsign search."""
    metric_cols = ("n_points", "last_altitude_m", "last_speed_kmh")
    searches = _extract_searches(requests).select("request_id", "callsign")
    searched_tracks = prefilter_by_keys(tracks, searches.select("callsign"))
    summaries = track_summary(searched_tracks).select("callsign", *metric_cols)
    joined = salted_join(searches, summaries, ["callsign"], "left")
    return joined.select("request_id", "callsign", *metric_cols).fillna(0, "n_points")


def answer_overview_requests(
    requests: DataFrame, current_states: DataFrame
) -> DataFrame:
    """Return current fleet counts, alerts and mean speed for each request's country filter."""
    # The prefix stops the all-countries wildcard from colliding with any name, even an empty one.
    wildcard, prefix = F.lit("*"), F.lit("=")
    country_key = F.concat(prefix, "origin_country")
    totals = (
        current_states.withColumn("choice", F.explode(F.array(wildcard, country_key)))
        .groupBy("choice")
        .agg(*fleet_totals.build_aggregates(), F.count_if(is_alert()).alias("alerts"))
    )
    selected_keys = F.transform(
        F.array_distinct("countries"), lambda name: F.concat(prefix, name)
    )
    filter_keys = F.when(F.size("countries") > 0, selected_keys).otherwise(
        F.array(wildcard)
    )
    request_filters = requests.select(
        "request_id", F.explode(filter_keys).alias("choice")
    )
    return (
        salted_join(request_filters, totals, ["choice"], "left")
        .groupBy("request_id")
        .agg(
            *(
                total(name).alias(name)
                for name in (*fleet_totals.TOTAL_COLUMNS, "alerts")
            )
        )
        .select(
            "request_id",
            *fleet_totals.COUNT_COLUMNS,
            "alerts",
            fleet_totals.mean_speed(),
        )
    )


def position_as_of_request(requests: DataFrame, curated: DataFrame) -> DataFrame:
    """Return the last known position of each searched callsign as of the request time.

    Uses the callsign's latest poll at or before the request. Within a poll, selects the most recent
    position, breaking ties by the smallest address and coordinates.
    """
    searches = _extract_searches(requests).select(
        "callsign", "request_id", "requested_at"
    )
    states = prefilter_by_keys(
        curated.filter(F.col("callsign") != ""), searches.select("callsign")
    )
    events = states.select("callsign", *POSITION_COLUMNS).unionByName(
        searches, allowMissingColumns=True
    )
    regular, hot = split_hot_keys(events, "callsign")
    results = _as_of_join_by_window(regular)
    if hot is not None:
        results = results.union(_as_of_join_by_hour(hot))
    return results.select("request_id", "position.*")


def _is_search() -> Column:
    return F.isnotnull("request_id")


def _as_of_join_by_window(events: DataFrame) -> DataFrame:
    """Order each callsign's searches and states by time, and forward-fill the last state."""
    callsign_window = Window.partitionBy("callsign").orderBy(
        F.coalesce("extracted_at", "requested_at"),
        _is_search(),
        F.asc_nulls_first("time_position"),
        *map(F.desc_nulls_first, TIE_BREAKERS),
    )
    fill_window = callsign_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_position = F.last(
        F.when(~_is_search(), F.struct(*POSITION_COLUMNS)), ignorenulls=True
    ).over(fill_window)
    return events.select("request_id", last_position.alias("position")).filter(
        _is_search()
    )


def _as_of_join_by_hour(events: DataFrame) -> DataFrame:
    """Run the as-of join as an equi-join on callsign and hour, so it can be split across tasks.

    Each hourly bucket with a search holds the callsign's positions from that hour's few polls, plus
    the last known position from earlier hours.
    """
    bucketed = events.withColumn(
        "hour", times.to_epoch_hour(F.coalesce("extracted_at", "requested_at"))
    )
    searches = bucketed.filter(_is_search()).drop(*POSITION_COLUMNS)
    order_key = sort_key(descending_key("time_position"), *TIE_BREAKERS)
    positions = (
        bucketed.filter(~_is_search())
        .groupBy("callsign", "hour", "extracted_at")
        .agg(F.min_by(F.struct(*POSITION_COLUMNS), order_key).alias("position"))
    )
    lookback_window = Window.partitionBy("callsign").orderBy("hour")
    lookback_window = lookback_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_position = F.max(F.array_max("known")).over(lookback_window)
    hourly_positions = (
        positions.unionByName(searches, allowMissingColumns=True)
        .groupBy("callsign", "hour")
        .agg(
            F.collect_list("position").alias("known"),
            F.bool_or(_is_search()).alias("searched"),
        )
        .withColumn("known", F.array_append("known", prev_position))
        .filter("searched")
    )
    candidates = F.filter(
        "known", lambda position: position["extracted_at"] <= F.col("requested_at")
    )
    joined = salted_join(searches, hourly_positions, ["callsign", "hour"], "left")
    return joined.select("request_id", F.array_max(candidates).alias("position"))
