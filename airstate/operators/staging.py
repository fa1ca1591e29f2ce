"""Staging: the curated history with speed in km/h and a flag for the latest position time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.numbers import speed_kmh


def with_speed_kmh(states: DataFrame) -> DataFrame:
    """Add the unrounded ``velocity_kmh``."""
    return states.withColumn("velocity_kmh", speed_kmh())


def max_position_time(states: DataFrame) -> Column:
    """Return the maximum ``time_position`` as a scalar subquery.

    Unlike a global window, this avoids shuffling the table, and filters on it are pushed down.
    """
    return states.agg(F.max("time_position")).scalar()


def flag_latest(states: DataFrame) -> DataFrame:
    """Add a non-null ``is_latest`` flag, true for rows at the table's maximum ``time_position``.

    An aircraft whose position is one second older is not flagged, even in the latest poll.
    """
    time = F.col("time_position")
    max_time = max_position_time(states)
    return states.withColumn("is_latest", time.isNotNull() & time.eqNullSafe(max_time))


def stage_states(curated: DataFrame) -> DataFrame:
    """Add ``velocity_kmh`` and ``is_latest`` to every curated row."""
    return curated.transform(with_speed_kmh).transform(flag_latest)


def filter_ground_status(states: DataFrame, on_ground: bool) -> DataFrame:
    """Filter to grounded or airborne rows. Rows with a null status are always dropped."""
    return states.filter(F.col("on_ground") == on_ground)


def airborne(states: DataFrame) -> DataFrame:
    return filter_ground_status(states, on_ground=False)


def filter_countries(states: DataFrame, countries: Sequence[str] = ()) -> DataFrame:
    """Filter to ``countries`` by exact match, or return all rows if none are given."""
    return (
        states.filter(F.col("origin_country").isin(*countries)) if countries else states
    )


def current_states(staged: DataFrame, countries: Sequence[str] = ()) -> DataFrame:
    """Return the rows at the latest position time, determined before filtering by country."""
    return filter_countries(staged.filter("is_latest"), countries)
