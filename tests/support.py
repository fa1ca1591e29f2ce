"""Test helpers for building small synthetic tables and comparing results."""

import json
import math
import shutil
import sys
from collections import Counter
from collections.abc import Iterable
from concurrent.futures import Executor, Future
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstate import schemas
from airstate.queries import catalog
from airstate.sources import inputs
from airstate.sources.tables import Table

# 2024-01-01 00:00:00 UTC in epoch seconds.
T0 = 1_704_067_200
DAY = 86_400

QUERIES = catalog()


def at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after ``T0``."""
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


def make_state(icao24="a00001", t=0, lon=0.0, lat=0.0, poll=None, **overrides) -> dict:
    """Build a default airborne state ``t`` seconds after ``T0``, usable with any state table schema."""
    poll = (t or 0) if poll is None else poll
    event_time = None if t is None else T0 + t
    return {
        "icao24": icao24,
        "callsign": "TST1",
        "origin_country": "Veldoria",
        "time_position": event_time,
        "last_contact": event_time,
        "longitude": lon,
        "latitude": lat,
        "baro_altitude": 10_000.0,
        "on_ground": False,
        "velocity": 250.0,
        "velocity_kmh": 900.0,
        "true_track": 90.0,
        "snapshot_time": T0 + int(poll),
        "extracted_at": at(poll),
    } | overrides


def payload(
    payload_id: int, poll: int, states: Iterable[dict], fetch_offset: int | None = None
) -> dict:
    state_vectors = [
        [row.get(name) for name in schemas.STATE_VECTOR.names] for row in states
    ]
    return {
        "payload_id": payload_id,
        "fetched_at": at(poll if fetch_offset is None else fetch_offset),
        "body": json.dumps({"time": T0 + poll, "states": state_vectors}),
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema=schemas.CURATED
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = result.select(list(columns)) if columns else result
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _order(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        (i, round(value, 6)) for i, value in enumerate(row) if isinstance(value, float)
    ]
    return exact, rounded


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_rows_equal(
    actual: DataFrame | list, expected: DataFrame | Iterable, ordered=False
) -> None:
    """Assert that the rows match, including duplicate counts, within floating-point tolerance."""
    row_lists = [
        collect_tuples(s) if isinstance(s, DataFrame) else list(s)
        for s in (actual, expected)
    ]
    if not ordered and Counter(map(repr, row_lists[0])) == Counter(
        map(repr, row_lists[1])
    ):
        return
    actual_rows, expected_rows = (
        row_lists if ordered else (sorted(rows, key=_order) for rows in row_lists)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in inputs.ALL_TABLES:
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{table.path(data_dir)}'")
    return connection


class Results:
    """Cache of named query results, each computed once. Call ``start`` to prefetch concurrently."""

    def __init__(self, spark: SparkSession, pool: Executor):
        self._spark, self._pool = spark, pool
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, name: str, folder: str) -> Future:
        if (name, folder) not in self._started:
            self._started[name, folder] = self._pool.submit(self._compute, name, folder)
        return self._started[name, folder]

    def table(self, name: str, folder: str) -> pa.Table:
        return self.start(name, folder).result()

    def _compute(self, name: str, folder: str) -> pa.Table:
        # Run each query in its own session to isolate its temporary views.
        return QUERIES[name](self._spark.newSession(), folder).toArrow()


def get_reference_sql(query) -> str | None:
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def great_circle_km(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    """Compute great-circle distance from chord length, independently of the library's formula."""

    def to_unit_vector(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                math.dist(to_unit_vector(lon1, lat1), to_unit_vector(lon2, lat2)) / 2, 1
            )
        )
    )


def fail_before_commit(monkeypatch, table_name: str) -> None:
    """Inject a failure after a job writes a table's files but before it commits them."""
    original_mark = Table.mark

    def failing_mark(table, load, replacing=False):
        if table.name == table_name:
            raise OSError("stopped")
        original_mark(table, load, replacing)

    monkeypatch.setattr(Table, "mark", failing_mark)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def expire(table: Table) -> None:
    """Simulate a retention job by deleting a test table's superseded files and directories."""
    for path in map(Path, table.superseded()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
