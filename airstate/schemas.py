"""Schemas for all stored tables.

Types are always declared and never inferred, so a malformed poll cannot cause schema drift.
Timestamps are naive and in UTC; ``bigint`` times are epoch seconds unless named otherwise.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema(base: StructType = StructType(), **columns: DataType | None) -> StructType:
    """Derive a schema from ``base`` by adding, retyping or (if None) dropping columns, in order."""
    types = {field.name: field.dataType for field in base} | columns
    return StructType(
        [StructField(name, dtype) for name, dtype in types.items() if dtype is not None]
    )


PAYLOADS = schema(payload_id=BIGINT, fetched_at=TIMESTAMP, body=STRING)
QUARANTINE = schema(PAYLOADS, status=STRING)
INGESTED_PAYLOADS = schema(
    payload_id=BIGINT,
    status=STRING,
    snapshot_time=BIGINT,
    n_states=BIGINT,
    curated_rows=BIGINT,
)

# The fields of one feed response entry, in the order the feed sends them.
STATE_VECTOR = schema(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=BIGINT,
    last_contact=BIGINT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=ArrayType(BIGINT),
    geo_altitude=DOUBLE,
    squawk=STRING,
    spi=BOOLEAN,
    position_source=BIGINT,
)

# Columns retained in the archives but dropped from the curated history.
ARCHIVE_ONLY_COLUMNS = ("vertical_rate", "sensors", "geo_altitude", "squawk")

RAW = schema(STATE_VECTOR, snapshot_time=BIGINT)
CURATED = schema(
    STATE_VECTOR, **dict.fromkeys(ARCHIVE_ONLY_COLUMNS), extracted_at=TIMESTAMP
)
LEGACY = schema(
    CURATED, time_position=DOUBLE, extracted_at=None, extracted_at_ns=BIGINT
)
STAGING = schema(CURATED, velocity_kmh=DOUBLE, is_latest=BOOLEAN)

ALTITUDE_MART = schema(
    altitude_range=DOUBLE, aircraft_count=BIGINT, avg_velocity_in_range=DOUBLE
)

COUNTRY_MART = schema(
    origin_country=STRING,
    on_ground=BOOLEAN,
    is_latest=BOOLEAN,
    num_flights=BIGINT,
    country_total_weight=BIGINT,
)

ALERT_MART = schema(
    callsign=STRING,
    origin_country=STRING,
    velocity_kmh=DOUBLE,
    baro_altitude=DOUBLE,
    is_latest=BOOLEAN,
    alert_level=STRING,
)

TRACKS = schema(
    track_id=STRING,
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    baro_altitude=DOUBLE,
    velocity_kmh=DOUBLE,
    time_position=BIGINT,
)

REQUESTS = schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    countries=ArrayType(STRING),
    callsign_text=STRING,
)
