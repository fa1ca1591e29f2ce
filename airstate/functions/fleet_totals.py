"""Additive aggregates for rolling up fleet counts and mean airborne speed across groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstate.functions.numbers import speed_kmh

COUNT_COLUMNS = ("active", "airborne", "grounded")
TOTAL_COLUMNS = (*COUNT_COLUMNS, "speed_sum", "speed_count")


def airborne_speed() -> Column:
    return F.when(~F.col("on_ground"), speed_kmh())


def counts() -> list[Column]:
    """Return count aggregates by ground status. A null status counts only towards ``active``."""
    return [
        F.count("*").alias("active"),
        F.count_if(~F.col("on_ground")).alias("airborne"),
        F.count_if("on_ground").alias("grounded"),
    ]


def build_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``TOTAL_COLUMNS`` for a group of states."""
    speed = airborne_speed()
    return [
        *counts(),
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("speed_count"),
    ]


def mean_speed() -> Column:
    """Compute mean speed from totals: 0 for an empty group, null if it has no airborne speeds."""
    mean = F.try_divide("speed_sum", "speed_count")
    return F.when(F.col("active") == 0, 0.0).otherwise(mean).alias("mean_speed_kmh")
