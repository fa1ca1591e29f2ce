"""Aircraft identity operators: latest states, callsign history and shared callsigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.operators.fixes import filter_identified_states
from airstate.operators.graph import connected_components
from airstate.operators.skew import first_per_key, salted_join
from airstate.operators.staging import max_position_time, with_speed_kmh
from airstate.operators.timelines import Timelines
from airstate.session import materialize

# Callsigns that transponders send when none is set.
PLACEHOLDER_CALLSIGNS = ("", "00000000")


def latest_state_per_aircraft(curated: DataFrame) -> DataFrame:
    """Return each aircraft's latest state and its age relative to the latest position overall."""
    position_cols = ("longitude", "latitude", "baro_altitude")
    identity_cols = ("callsign", "origin_country")
    tiebreakers = map(
        F.asc_nulls_last, (*position_cols, "velocity", "on_ground", *identity_cols)
    )
    sort_order = [F.desc("time_position"), F.desc("extracted_at"), *tiebreakers]
    latest_states = with_speed_kmh(
        first_per_key(filter_identified_states(curated), ["icao24"], sort_order)
    )
    age = F.try_subtract(max_position_time(curated), "time_position").alias(
        "age_seconds"
    )
    output_cols = (
        *identity_cols,
        "time_position",
        *position_cols,
        "on_ground",
        "velocity_kmh",
    )
    return latest_states.select("icao24", *output_cols, age)


def _filter_identified(curated: DataFrame) -> DataFrame:
    return curated.filter(F.isnotnull("icao24") & (F.col("callsign") != ""))


def shared_callsigns(curated: DataFrame) -> DataFrame:
    """Find callsigns used by two or more aircraft in the same poll."""
    identified = _filter_identified(curated)
    shared = (
        identified.groupBy("callsign", "extracted_at")
        .agg(F.count_distinct("icao24").alias("at_once"))
        .filter(F.col("at_once") > 1)
        .groupBy("callsign")
        .agg(
            F.count("*").alias("shared_polls"),
            F.min("extracted_at").alias("first_shared"),
            F.max("extracted_at").alias("last_shared"),
            F.max("at_once").alias("max_at_once"),
        )
    )
    aircraft_counts = identified.groupBy("callsign").agg(
        F.count_distinct("icao24").alias("aircraft")
    )
    return shared.join(aircraft_counts, "callsign")


def callsign_history(curated: DataFrame) -> DataFrame:
    """Build each aircraft's callsign history (SCD Type 2). The latest period is open-ended."""
    callsigns = _filter_identified(curated).select("icao24", "extracted_at", "callsign")
    periods = (
        Timelines.of(callsigns, "icao24", "extracted_at")
        .with_previous("callsign")
        .with_run_start(F.col("previous.callsign") == F.col("callsign"), "valid_from")
        .points()
        .groupBy("icao24", "valid_from", "callsign")
        .agg(F.count("*").alias("polls"))
    )
    # The window is bounded even for skewed keys: an aircraft starts at most one period per poll.
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("icao24").orderBy("valid_from")
    )
    return periods.select(
        "icao24", "valid_from", valid_to.alias("valid_to"), "callsign", "polls"
    )


def aircraft_callsign_groups(curated: DataFrame) -> DataFrame:
    """Group aircraft into fleets using connected components over shared callsigns.

    Aircraft are linked to the minimum ``icao24`` for each callsign rather than pairwise, so the
    graph has at most one edge per (aircraft, callsign) pair.
    """
    valid_callsign = F.when(
        ~F.col("callsign").isin(*PLACEHOLDER_CALLSIGNS), F.col("callsign")
    )
    identified = curated.filter(F.isnotnull("icao24"))
    aircraft_callsigns = materialize(
        identified.select("icao24", valid_callsign.alias("callsign")).distinct()
    )

    min_aircraft_ids = aircraft_callsigns.groupBy("callsign").agg(
        F.min("icao24").alias("least_user")
    )
    edges = salted_join(aircraft_callsigns.dropna(), min_aircraft_ids, ["callsign"])
    components = connected_components(edges, "icao24", "least_user").toDF(
        "icao24", "group_id"
    )

    singletons = aircraft_callsigns.select("icao24", F.col("icao24").alias("group_id"))
    members = (
        components.unionByName(singletons)
        .groupBy("icao24")
        .agg(F.min("group_id").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(members, group_sizes, ["group_id"]).select(
        "icao24", "group_id", "group_size"
    )
