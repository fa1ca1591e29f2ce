"""Unit conversion, binning and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KMH_PER_MPS = 3.6


def speed_kmh() -> Column:
    """Convert the ``velocity`` column from metres per second to km/h."""
    return F.col("velocity") * KMH_PER_MPS


def floor_to_bin(value: Column, bin_width: int) -> Column:
    """Round ``value`` down to a multiple of ``bin_width``, as a double."""
    return F.floor(value / bin_width).cast("double") * bin_width


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clamped_bin_index(
    value: Column, bin_width: float, low: float, high: float
) -> Column:
    """Return the bin index of ``value``, assigning out-of-range values to the first or last bin.

    A table grouped by these bins has a bounded row count and is therefore safe to broadcast.
    """
    return F.floor((clamp(value, low, high) - low) / bin_width)


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def truncate_to_long(value: Column) -> Column:
    """Truncate a double to a long, returning null if it is NaN or does not fit in 64 bits."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("long"))


def format_rounded(value: Column, decimals: int) -> Column:
    """Round ``value`` half away from zero and format it as fixed-point with one decimal place."""
    return F.format_string("%.1f", F.round(value, decimals))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
