"""Clean raw state vectors into the curated history. All steps are row-level, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate import schemas
from airstate.functions import text, times
from airstate.functions.numbers import clamp, nan_to_null, truncate_to_long

# The plausible range of barometric altitudes, in metres.
MIN_ALTITUDE = 0.0
MAX_ALTITUDE = 22_000.0


def is_null_on_ground(column: str) -> Column:
    return F.col("on_ground") & F.col(column).isNull()


def has_position() -> Column:
    return F.col("longitude").isNotNull() & F.col("latitude").isNotNull()


def _fill_zero_on_ground(raw: DataFrame, column: str) -> DataFrame:
    return raw.withColumn(
        column, F.when(is_null_on_ground(column), 0.0).otherwise(F.col(column))
    )


def trim_callsign(raw: DataFrame) -> DataFrame:
    """Trim padding from callsigns. Blank values become empty strings and nulls are preserved."""
    return raw.withColumn("callsign", text.strip(F.col("callsign")))


def fill_ground_altitude(raw: DataFrame) -> DataFrame:
    """Fill null altitudes with 0 for aircraft on the ground."""
    return _fill_zero_on_ground(raw, "baro_altitude")


def fill_ground_velocity(raw: DataFrame) -> DataFrame:
    """Fill null velocities with 0 for aircraft on the ground, preserving reported taxi speeds."""
    return _fill_zero_on_ground(raw, "velocity")


def clamp_altitude(
    raw: DataFrame, lo: float = MIN_ALTITUDE, hi: float = MAX_ALTITUDE
) -> DataFrame:
    """Clamp altitudes to the plausible range ``[lo, hi]``, preserving nulls."""
    return raw.withColumn("baro_altitude", clamp(F.col("baro_altitude"), lo, hi))


def drop_unused_columns(raw: DataFrame) -> DataFrame:
    """Drop the archive-only columns."""
    return raw.drop(*schemas.ARCHIVE_ONLY_COLUMNS)


def require_position(raw: DataFrame) -> DataFrame:
    """Drop rows with a null longitude or latitude."""
    return raw.filter(has_position())


def add_extracted_at(raw: DataFrame) -> DataFrame:
    """Add ``extracted_at``, derived from the snapshot time so reprocessing is deterministic."""
    return raw.withColumn(
        "extracted_at", times.seconds_to_timestamp(F.col("snapshot_time"))
    )


def normalize(raw: DataFrame) -> DataFrame:
    """Normalize values without dropping rows or columns. This operation is idempotent."""
    return (
        raw.transform(trim_callsign)
        .transform(fill_ground_altitude)
        .transform(fill_ground_velocity)
        .transform(clamp_altitude)
    )


def curate(raw: DataFrame) -> DataFrame:
    """Curate raw rows: require a position, normalize and timestamp. Duplicates are kept."""
    cleaned = (
        raw.transform(require_position)
        .transform(drop_unused_columns)
        .transform(normalize)
    )
    return add_extracted_at(cleaned).select(schemas.CURATED.names)


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Conform legacy snapshots with schema drift to the curated schema.

    Legacy files use NaN for missing doubles, store ``time_position`` as a double and record the
    poll time in nanoseconds.
    """
    double_cols = [
        field.name for field in schemas.CURATED if field.dataType == schemas.DOUBLE
    ]
    conversions = {name: nan_to_null(F.col(name)) for name in double_cols} | {
        "time_position": truncate_to_long(F.col("time_position")),
        "extracted_at": times.nanos_to_timestamp(F.col("extracted_at_ns")),
    }
    return legacy.withColumns(conversions).select(schemas.CURATED.names)
