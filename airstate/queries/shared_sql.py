"""DuckDB SQL fragments shared by the reference queries.

They favour straightforward logic over performance, to verify the Spark code independently.
"""

from airstate import schemas

WHITE_SPACE = r"[\pZ\t-\r\x{85}]"
STRIPPED_CALLSIGN = (
    f"regexp_replace(callsign, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"
)

PARSED_PAYLOADS = f"""(
    SELECT *, CASE
        WHEN body IS NULL OR regexp_full_match(body, '{WHITE_SPACE}*') THEN 'no_body'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN coalesce(json_type(doc, '$.time'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_time'
        WHEN coalesce(json_array_length(doc, '$.states'), 0) = 0 THEN 'no_states'
        ELSE 'ok' END AS status
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM feed_payloads)
)"""


def _json_value(value: str, data_type: str) -> str:
    text = f"json_extract_string({value}, '$')"
    number = f"TRY_CAST({text} AS DOUBLE)"
    if data_type == "array<bigint>":
        item = _json_value("item", "bigint")
        items = f"list_transform(json_extract({value}, '$[*]'), lambda item: {item})"
        return f"CASE WHEN json_type({value}) = 'ARRAY' THEN {items} END"
    return {
        "string": f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {text} END",
        "boolean": f"CASE WHEN json_type({value}) = 'BOOLEAN' THEN {text} = 'true' END",
        "double": f"CASE WHEN isfinite({number}) THEN {number} END",
        "bigint": f"CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS BIGINT) END",
    }[data_type]


_STATE_FIELDS = ", ".join(
    _json_value(f"json_extract(entry, '$[{index}]')", field.dataType.simpleString())
    + f" AS {field.name}"
    for index, field in enumerate(schemas.STATE_VECTOR)
)

# Raw rows with the fetch date of their payload.
LANDED_STATES = f"""(
    SELECT {_STATE_FIELDS}, snapshot_time, landed_on
    FROM (
        SELECT unnest(json_extract(doc, '$.states[*]')) AS entry, fetched_at::DATE AS landed_on,
               TRY_CAST(json_extract_string(doc, '$.time') AS BIGINT) AS snapshot_time
        FROM {PARSED_PAYLOADS} WHERE status = 'ok'
    )
)"""

DECODED_STATES = f"(SELECT * EXCLUDE (landed_on) FROM {LANDED_STATES})"


def fill_zero_on_ground(column: str) -> str:
    return f"coalesce({column}, CASE WHEN on_ground THEN 0 END)"


def clamped(altitude: str) -> str:
    return f"CASE WHEN {altitude} IS NOT NULL THEN least(greatest({altitude}, 0), 22000) END"


def normalized(raw: str) -> str:
    return f"""(
        SELECT * REPLACE (
            {STRIPPED_CALLSIGN} AS callsign,
            {clamped(fill_zero_on_ground("baro_altitude"))} AS baro_altitude,
            {fill_zero_on_ground("velocity")} AS velocity
        ) FROM {raw}
    )"""


def curated(raw: str) -> str:
    return f"""(
        SELECT * EXCLUDE (vertical_rate, sensors, geo_altitude, squawk, snapshot_time),
               make_timestamp(snapshot_time * 1000000) AS extracted_at
        FROM {normalized(raw)} WHERE longitude IS NOT NULL AND latitude IS NOT NULL
    )"""


def staged(history: str) -> str:
    return f"""(
        SELECT *, velocity * 3.6 AS velocity_kmh,
               (time_position = (SELECT max(time_position) FROM {history})) IS TRUE AS is_latest
        FROM {history}
    )"""


STAGED = staged("curated_states")
CURRENT_STATES = f"(SELECT * FROM {STAGED} WHERE is_latest)"
IDENTIFIED_STATES = (
    f"(SELECT * FROM {STAGED} WHERE icao24 IS NOT NULL AND time_position IS NOT NULL)"
)

ALERT_KIND = """CASE
    WHEN velocity_kmh > 1500 THEN 'sensor_error'
    WHEN velocity_kmh > 1200 THEN 'unusual_speed'
    WHEN baro_altitude > 13000 THEN 'extreme_altitude'
    WHEN baro_altitude < 500 AND velocity_kmh > 450 THEN 'low_fast'
    ELSE 'normal' END"""

IS_ALERT = f"(on_ground IS FALSE AND {ALERT_KIND} <> 'normal')"

_SPEED = "round(velocity_kmh, 1)"
_ALTITUDE = "round(baro_altitude)"
ALERT_LEVEL = f"""CASE {ALERT_KIND}
    WHEN 'sensor_error' THEN printf('Posible Error de sensor %.1f km/h', {_SPEED})
    WHEN 'unusual_speed' THEN printf('Velocidad inusual %.1f km/h', {_SPEED})
    WHEN 'extreme_altitude' THEN printf('Altitud técnica extrema %.1f m', {_ALTITUDE})
    WHEN 'low_fast'
        THEN printf('Descenso a alta velocidad %.1f m - %.1f km/h', {_ALTITUDE}, {_SPEED})
    ELSE 'Normal' END"""


def active_alerts(staging: str) -> str:
    return f"""
        SELECT callsign, {ALERT_LEVEL} AS alert_level, velocity_kmh
        FROM {staging} WHERE is_latest AND {IS_ALERT}"""


def country_counts(staging: str) -> str:
    return f"""(
        SELECT origin_country, on_ground, is_latest, count(*) AS num_flights
        FROM {staging} GROUP BY ALL
    )"""


COUNTRY_MART = f"""
    WITH counts AS {country_counts(STAGED)}
    SELECT *, (
        SELECT count(*) FROM counts other
        WHERE other.origin_country IS NOT DISTINCT FROM counts.origin_country
    ) AS country_total_weight
    FROM counts"""


def track_points(staging: str) -> str:
    return f"""(
        SELECT printf('%s_%d', icao24, time_position) AS track_id, icao24, callsign, origin_country,
               latitude, longitude, baro_altitude, velocity_kmh, time_position
        FROM {staging} WHERE callsign IS NOT NULL
    )"""


def extended_tracks(staging: str) -> str:
    return f"""(
        SELECT * FROM stored_tracks
        UNION ALL
        SELECT * FROM {track_points(staging)} ANTI JOIN stored_tracks USING (track_id)
        WHERE track_id IS NOT NULL
    )"""


def _control_totals_sql(
    name: str, source: str, latest: bool = False, altitude: bool = True
) -> str:
    latest_rows = "count(*) FILTER (is_latest)" if latest else "NULL::BIGINT"
    altitude_sum = "coalesce(sum(baro_altitude), 0)" if altitude else "NULL::DOUBLE"
    return f"""
        SELECT '{name}' AS table_name, count(*) AS row_count,
               {latest_rows} AS latest_rows, {altitude_sum} AS altitude_sum FROM {source}"""


# Control totals per model. Requires tables named staging and tracks.
MODEL_TOTALS = " UNION ALL ".join(
    [
        _control_totals_sql("stg_flights", "staging", latest=True),
        _control_totals_sql(
            "fct_altitude_buckets",
            "(SELECT DISTINCT floor(baro_altitude / 2000) AS band FROM staging) WHERE band NOTNULL",
            altitude=False,
        ),
        _control_totals_sql(
            "fct_country_traffic",
            country_counts("staging"),
            latest=True,
            altitude=False,
        ),
        _control_totals_sql(
            "fct_flight_alerts", "staging WHERE NOT on_ground", latest=True
        ),
        _control_totals_sql("fct_flight_tracks", "tracks"),
    ]
)

# Control totals for the whole store. Also requires tables named raw and history.
STORE_TOTALS = " UNION ALL ".join(
    [
        _control_totals_sql("raw", "raw"),
        _control_totals_sql("normalized", normalized("raw")),
        _control_totals_sql("curated", "history"),
        MODEL_TOTALS,
    ]
)


def first_per_second(source: str, order_by: str) -> str:
    return f"""(
        SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY {order_by}) = 1
    )"""


POSITION_FIXES = first_per_second(IDENTIFIED_STATES, "longitude, latitude")
STATUS_FIXES = first_per_second(
    f"{IDENTIFIED_STATES} WHERE on_ground IS NOT NULL",
    "on_ground DESC, longitude, latitude",
)


def steps(fixes: str) -> str:
    """Build an as-of join of each fix (``b``) to the aircraft's previous fix (``a``), if any."""
    return f"""{fixes} b ASOF LEFT JOIN {fixes} a
        ON a.icao24 = b.icao24 AND a.time_position < b.time_position"""


# Great-circle (haversine) distance between the rows aliased a and b.
DISTANCE_KM = """2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

POINT_ORDER = "time_position, icao24, longitude, latitude, baro_altitude, velocity_kmh"

NUMBERED_POINTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY callsign) AS n_points,
           row_number() OVER (PARTITION BY callsign ORDER BY {POINT_ORDER}, origin_country)
               AS point_no
    FROM stored_tracks
)"""

TRACK_METRICS = f"""(
    SELECT callsign, n_points, trunc(baro_altitude)::BIGINT AS last_altitude_m,
           round_even(velocity_kmh, 1) AS last_speed_kmh
    FROM {NUMBERED_POINTS} WHERE point_no = n_points
)"""


def string_literal_list(values: tuple[str, ...]) -> str:
    return "(" + ", ".join(f"$${value}$$" for value in values) + ")"
