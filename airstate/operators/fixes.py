"""Deduplicate states into fixes: one position per aircraft and second.

The history contains repeated stale positions and sometimes conflicting rows for the same second,
so every job that tracks an aircraft over time first deduplicates to one row per second.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.operators.timelines import Timelines

COORDINATES = ("longitude", "latitude")


def filter_identified_states(states: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``icao24`` and ``time_position``."""
    return states.filter(F.isnotnull("icao24") & F.isnotnull("time_position"))


def deduplicate_per_second(
    states: DataFrame, *columns: Column | str, max_rows: int | None = None
) -> Timelines:
    """Keep the first row per aircraft and second, in ascending order of ``columns``."""
    rows = filter_identified_states(states).select("icao24", "time_position", *columns)
    return Timelines.of(rows, "icao24", "time_position", max_rows)


def position_fixes(states: DataFrame, max_rows: int | None = None) -> Timelines:
    """Return one position per aircraft and second, choosing the lowest longitude, then latitude."""
    return deduplicate_per_second(states, *COORDINATES, max_rows=max_rows)


def status_fixes(states: DataFrame, *extra_cols: str) -> Timelines:
    """Return fixes with a non-null status as ``in_air``, preferring on-ground rows on conflict."""
    with_status = states.filter(F.isnotnull("on_ground"))
    return deduplicate_per_second(
        with_status, (~F.col("on_ground")).alias("in_air"), *COORDINATES, *extra_cols
    )


def seconds_since_previous() -> Column:
    return F.try_subtract("time_position", "previous.time_position")
