"""Flight trajectory analysis: position changes, legs, take-offs, landings and trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions import geo, times
from airstate.functions.alerts import DEFAULT_THRESHOLDS
from airstate.functions.numbers import total
from airstate.functions.times import MAX_GAP_SECONDS
from airstate.operators.fixes import (
    COORDINATES,
    position_fixes,
    seconds_since_previous,
    status_fixes,
)
from airstate.operators.timelines import Timelines

LEG_KEYS = ("icao24", "start_time")

# About the width of the largest airports.
MAX_TAXI_KM = 10.0


def _step_distance_km() -> Column:
    return geo.distance_km(F.col("previous"), geo.position())


def position_jumps(
    curated: DataFrame, max_kmh: float = DEFAULT_THRESHOLDS.sensor_error_kmh
) -> DataFrame:
    """Find steps between an aircraft's consecutive fixes that imply a speed above ``max_kmh``."""
    steps = position_fixes(curated).with_previous(*COORDINATES).points()
    distance = _step_distance_km()
    return steps.select(
        "icao24",
        "time_position",
        F.col("previous.time_position").alias("previous_time"),
        distance.alias("distance_km"),
        (distance / (seconds_since_previous() / times.HOUR)).alias("implied_kmh"),
    ).filter(F.col("implied_kmh") > max_kmh)


def leg_fixes(
    states: DataFrame, *extra_cols: str, max_gap: int = MAX_GAP_SECONDS
) -> Timelines:
    """Return airborne fixes with ``extra_cols`` and their leg's ``start_time`` and ``previous`` fix.

    A leg ends at any on-ground fix or any gap of more than ``max_gap`` seconds.
    """
    same_leg = F.col("previous.in_air") & (seconds_since_previous() <= max_gap)
    return (
        status_fixes(states, *extra_cols)
        .with_previous("in_air", *COORDINATES)
        .filter("in_air")
        .with_columns(previous=F.when(same_leg, F.col("previous")))
        .with_run_start(continues=F.isnotnull("previous"))
    )


def leg_aggregates() -> list[Column]:
    """Return the per-leg aggregate expressions for ``leg_fixes`` grouped by ``LEG_KEYS``."""
    return [
        F.max("time_position").alias("end_time"),
        F.count("*").alias("n_points"),
        total(_step_distance_km()).alias("distance_km"),
    ]


def flight_legs(curated: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Sessionize each aircraft's airborne fixes into legs, with the distance flown in each."""
    return (
        leg_fixes(curated, max_gap=max_gap)
        .points()
        .groupBy(*LEG_KEYS)
        .agg(*leg_aggregates())
    )


def aircraft_utilization(
    curated: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Compute legs started and observed flight time and distance per aircraft and UTC day.

    A step between two fixes is attributed to the day on which it ends.
    """
    flight_date = times.seconds_to_date(F.col("time_position")).alias("flight_date")
    fixes = leg_fixes(curated, max_gap=max_gap).points()
    return fixes.groupBy("icao24", flight_date).agg(
        F.count_if(F.isnull("previous")).alias("legs"),
        total(seconds_since_previous()).alias("airborne_seconds"),
        total(_step_distance_km()).alias("distance_km"),
    )


def takeoffs_and_landings(
    curated: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Detect ground status transitions between consecutive fixes, located at the on-ground fix."""
    steps = status_fixes(curated).with_previous("in_air", *COORDINATES).points()
    in_air = F.col("in_air")
    previous = F.col("previous")
    transitions = steps.filter(
        (in_air != previous["in_air"]) & (seconds_since_previous() <= max_gap)
    )
    return transitions.select(
        "icao24",
        F.col("time_position").alias("time_after"),
        previous["time_position"].alias("time_before"),
        F.when(in_air, "takeoff").otherwise("landing").alias("movement"),
        *(
            F.when(in_air, previous[c]).otherwise(F.col(c)).alias(c)
            for c in COORDINATES
        ),
    )


def trips(curated: DataFrame) -> DataFrame:
    """Return the on-ground fixes before and after each flight as ``origin`` and ``destination``."""
    in_air = F.col("in_air")
    fix = F.struct("time_position", *COORDINATES)
    fixes = (
        status_fixes(curated)
        .carry(origin=F.when(~in_air, fix), was_in_air=in_air)
        .points()
    )
    arrivals = fixes.filter(~in_air & F.col("was_in_air") & F.isnotnull("origin"))
    return arrivals.select("icao24", "origin", fix.alias("destination"))


def turnarounds(curated: DataFrame, max_km: float = MAX_TAXI_KM) -> DataFrame:
    """Return each ground interval between two flights, from its first to its last on-ground fix.

    Intervals where the aircraft departs more than ``max_km`` from its arrival position are
    excluded, as they imply an unobserved flight in between.
    """
    in_air = F.col("in_air")
    arrival = F.col("arrival")
    departure = F.col("previous")
    landing_fix = F.when(
        ~in_air & F.col("previous.in_air"), F.struct("time_position", *COORDINATES)
    )
    fixes = (
        status_fixes(curated)
        .with_previous("in_air", *COORDINATES)
        .carry(arrival=landing_fix)
    )
    is_takeoff = in_air & ~departure["in_air"]
    ground_intervals = fixes.points().filter(
        is_takeoff & (geo.distance_km(arrival, departure) <= max_km)
    )
    return ground_intervals.select(
        "icao24",
        arrival["time_position"].alias("arrival_time"),
        departure["time_position"].alias("departure_time"),
        *(arrival[name].alias(name) for name in COORDINATES),
    ).withColumn("ground_seconds", F.try_subtract("departure_time", "arrival_time"))


def resample_tracks(
    curated: DataFrame,
    interval: int = times.POLL_INTERVAL_SECONDS,
    max_gap: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Resample positions at multiples of ``interval`` seconds, interpolating only short gaps."""
    steps = position_fixes(curated).with_previous(*COORDINATES).points()
    step_end = F.col("time_position")
    tick = F.col("tick")
    step_start = F.when(
        seconds_since_previous() <= max_gap, F.col("previous.time_position")
    )

    # Each step generates the ticks in the half-open range (step_start, step_end].
    last_tick = step_end - F.pmod(step_end, F.lit(interval))
    n_ticks = F.ceil((last_tick - F.coalesce(step_start, step_end - 1)) / interval)
    ticks = F.sequence(last_tick - (n_ticks - 1) * interval, last_tick, F.lit(interval))

    interpolated = geo.interpolate(
        F.col("previous"), geo.position(), (tick - step_start) / (step_end - step_start)
    )
    return (
        steps.filter(n_ticks > 0)
        .withColumn("tick", F.explode(ticks))
        .withColumn(
            "at", F.when(tick == step_end, geo.position()).otherwise(interpolated)
        )
        .select("icao24", "tick", "at.*", (tick != step_end).alias("interpolated"))
    )
