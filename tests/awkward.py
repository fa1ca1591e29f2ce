"""Generate a small synthetic dataset that covers the boundary conditions of every query.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are common.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from airstate.sources import inputs
from tests.support import DAY, T0, make_arrow_table, at, payload, make_state

POLL_OFFSETS = [
    0,
    600,
    1200,
    1800,
    3000,
    3601,
    5401,
    DAY - 900,
    DAY - 1,
    DAY,
    DAY + 899,
    DAY + 1800,
]
POLL_OFFSETS += [
    3 * DAY - 600,
    3 * DAY + 0.5,
    3 * DAY + 600,
    3 * DAY + 1200,
    3 * DAY + 1805,
]

AIRCRAFT = [None, "", "A00001", *(f"a0000{digit}" for digit in range(10))]
CALLSIGNS = [
    None,
    "",
    "",
    "00000000",
    "QZX101",
    "qzx101",
    "AB C",
    "STRASSE",
    "Ñ1",
    "X'%",
]
COUNTRIES = [
    None,
    "",
    "*",
    "Veldoria",
    "veldoria",
    "Veldoria ",
    "Côte d'Ulmère",
    "Énsavia",
]
COUNTRIES += [
    "E\N{COMBINING ACUTE ACCENT}nsavia",
    "\N{AIRPLANE DEPARTURE}",
    "\N{FULLWIDTH TILDE}",
]
COORDINATES = [
    (0.0, 0.0),
    (179.99, 10.0),
    (-179.99, 10.0),
    (45.0, 89.99),
    (-135.0, 89.99),
]
COORDINATES += [(-16.0, -4.0)]
COORDINATE_OFFSETS = [0.0, 0.0, 0.01, -0.01, 0.003, -0.0071]
ALTITUDES = [
    None,
    0.0,
    0.5,
    299.9,
    300.0,
    499.5,
    500.0,
    2000.0,
    13000.0,
    13000.5,
    16000.0,
    22000.0,
]
SPEEDS = [None, 0.0, 125.0, 125.125, 250.0, 333.33, 333.34, 416.66, 416.67, 1e9]

# Synthetic response bodies that are intentionally malformed.
MALFORMED_BODIES = [
    None,
    None,
    "",
    " \n\t",
    "<html>down</html>",
    "null",
    "[1, 2]",
    '{"time": 1, "states": [["a"',
    '{"time": 1, "states": [["a"]]} trailing',
    '{"time": 1, "states": [["a"]]}, {}',
    '{"time": 1, "states": [["a"]]}]',
    "{'time': 1, 'states': [['a']]}",
    '{"error": "busy"}',
    '{"time": "1704067200", "states": [["a"]]}',
    '{"time": 1704067200.5, "states": [["a"]]}',
    '{"time": true, "states": [["a"]]}',
    '{"time": 1704067200}',
    '{"time": 1704067200, "states": null}',
    '{"time": 1704067200, "states": []}',
    '{"time": 1704067200, "states": "[[1]]"}',
    '{"time": 1704067200, "states": {"a": [1]}}',
]

EDGE_CASE_ENTRIES = [
    None,
    [],
    7,
    "[1]",
    {"icao24": "a"},
    [
        "b00001",
        'Q"\\\t',
        "Énsavia",
        T0 + 0.0,
        str(T0),
        "1.5",
        "-2",
        "NaN",
        "true",
        "12f",
    ],
    [
        1,
        2,
        True,
        1.5,
        "x",
        3,
        4e0,
        [],
        1,
        {},
        True,
        "1e999",
        [1, None, "2", 2.5, [3]],
        "",
        421,
        0,
    ],
    [
        "b00002",
        None,
        None,
        "7.0",
        None,
        1,
        1,
        -5,
        True,
        None,
        0,
        0,
        "[1]",
        0,
        "0421",
        False,
        3,
        9,
    ],
]


def _generate_states(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        poll_offset, (lon, lat) = rng.choice(POLL_OFFSETS), rng.choice(COORDINATES)
        delay = rng.choice([None, 0, 0, 0, 0, 1, -2, 30, 31, 600, 1800])
        on_ground = rng.choice([None, True, True, False, False, False, False])
        altitude = rng.choice(ALTITUDES)
        velocity = rng.choice(SPEEDS)
        row = make_state(
            rng.choice(AIRCRAFT),
            None if delay is None else int(poll_offset) - delay,
            lon + rng.choice(COORDINATE_OFFSETS),
            lat + rng.choice(COORDINATE_OFFSETS),
            poll_offset,
            callsign=rng.choice(CALLSIGNS),
            origin_country=rng.choice(COUNTRIES),
            on_ground=on_ground,
            baro_altitude=(altitude or 0.0) if on_ground else altitude,
            velocity=(velocity or 0.0) if on_ground else velocity,
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 5])
    return [*rows, make_state(None, None, poll=2 * DAY)]


def _generate_raw_states(rng: random.Random, count: int) -> list[dict]:
    padding = ["", "  ", "\t", "\N{NO-BREAK SPACE}\N{EM SPACE}", "\n"]
    return [
        row
        | {
            "callsign": row["callsign"]
            and row["callsign"].join(rng.choices(padding, k=2)),
            "longitude": rng.choice([None, *[row["longitude"]] * 6]),
            "latitude": rng.choice([None, *[row["latitude"]] * 6]),
            "baro_altitude": rng.choice([-50.0, 22000.5, *ALTITUDES]),
            "velocity": rng.choice(SPEEDS),
            "vertical_rate": rng.choice([None, -3.0, 0.0, 2.5]),
            "sensors": rng.choice(
                [None, [], [None], [1], [1, 1, None], [2, 1], [3, 2, 1]]
            ),
            "geo_altitude": rng.choice([1e300, *ALTITUDES]),
            "squawk": rng.choice([None, "0421", "7500", "7600", "7700", "7700 "]),
        }
        for row in _generate_states(rng, count)
    ]


def _generate_payloads(rng: random.Random) -> list[dict]:
    bodies = [
        payload(0, int(poll_offset), _generate_raw_states(rng, 12))["body"]
        for poll_offset in POLL_OFFSETS
    ]
    bodies += [bodies[0], bodies[0], *MALFORMED_BODIES]
    bodies.append(
        json.dumps(
            {"extra": {"time": 1}, "states": EDGE_CASE_ENTRIES, "time": T0}, indent=1
        )
    )
    rng.shuffle(bodies)
    return [
        {
            "payload_id": index - 5,
            "fetched_at": at(rng.randrange(2 * DAY)),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]


def _generate_legacy_states(rng: random.Random) -> list[dict]:
    nan = float("nan")
    return [
        row
        | {
            "time_position": rng.choice(
                [None, nan, T0 + 0.9, -1.9, 1e19, -1e19, 2.0**63]
            ),
            "velocity": rng.choice([None, nan, 1.5]),
            "true_track": rng.choice([None, nan, 1.5]),
            "extracted_at_ns": rng.choice([T0 * 10**9, T0 * 10**9 + 1_999, -1, -1_000]),
        }
        for row in _generate_states(rng, 40)
    ]


def _generate_stored_tracks(rng: random.Random, history: list[dict]) -> list[dict]:
    def to_track_point(row: dict) -> dict:
        has_key = row["icao24"] is not None and row["time_position"] is not None
        speed_kmh = None if row["velocity"] is None else row["velocity"] * 3.6
        return row | {
            "track_id": f"{row['icao24']}_{row['time_position']}" if has_key else None,
            "velocity_kmh": rng.choice([speed_kmh, speed_kmh, 0.25, 0.75]),
        }

    rows = rng.sample(history, 150) + _generate_states(rng, 30)
    return [to_track_point(row) for row in rows if row["callsign"] is not None]


def _generate_requests(rng: random.Random) -> list[dict]:
    search_terms = [*CALLSIGNS, "straße", "ñ1", " QZX101", "qzx", "%"]
    return [
        {
            "request_id": request_id,
            "requested_at": at(
                rng.choice(POLL_OFFSETS) + rng.choice([-0.000001, 0, 0.25, 7200])
            ),
            "countries": rng.choice(
                [None, rng.choices([*COUNTRIES, "?"], k=rng.randrange(5))]
            ),
            "callsign_text": rng.choice(search_terms),
        }
        for request_id in range(200)
    ]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in inputs.ALL_TABLES:
        pq.write_table(
            make_arrow_table(rows_by_table.get(table.name, []), table.schema),
            table.path(output_dir),
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = _generate_states(rng, 400)
    return {
        inputs.PAYLOADS.name: _generate_payloads(rng),
        inputs.RAW.name: _generate_raw_states(rng, 300),
        inputs.CURATED.name: history,
        inputs.LEGACY.name: _generate_legacy_states(rng),
        inputs.TRACKS.name: _generate_stored_tracks(rng, history),
        inputs.REQUESTS.name: _generate_requests(rng),
    }
