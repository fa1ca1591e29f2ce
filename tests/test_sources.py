"""Tests for feed decoding, snapshot schema drift and table recovery after interrupted writes."""

import gzip
import json
import os
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airstate import schemas
from airstate.operators.tracks import with_track_id
from airstate.session import run_concurrently, get_shared_dir, create_work_dir
from airstate.sources import feed, inputs
from airstate.sources.legacy import read_with_schema_drift
from airstate.sources.store import BY_EXTRACTED_AT, Store
from airstate.sources.tables import Load, VersionedTable
from tests.support import (
    DAY,
    T0,
    make_arrow_table,
    assert_rows_equal,
    at,
    expire,
    make_df,
    payload,
    make_state,
    fail_before_commit,
    collect_tuples,
)


def decoded(spark, *bodies: str) -> list[dict]:
    payloads = make_df(spark, [{"body": body} for body in bodies], schemas.PAYLOADS)
    return feed.decode_states(payloads).toArrow().to_pylist()


# Synthetic values with deliberate type mismatches.
@pytest.mark.parametrize(
    "column, cases",
    [
        ("squawk", {'"0421"': "0421", "421": None, '"\\u00e9\\"\\n"': 'é"\n'}),
        ("squawk", {'""': "", "[]": None}),
        (
            "time_position",
            {"7.0": 7, '"7"': 7, "7.5": None, "true": None, str(2**63): None},
        ),
        ("last_contact", {str(2**63 - 1): 2**63 - 1, "-3": -3, '"x"': None}),
        ("last_contact", {"1.7e9": 1_700_000_000}),
        (
            "velocity",
            {'"1.5"': 1.5, "2": 2.0, "1e-2": 0.01, '"NaN"': None, "1e999": None},
        ),
        (
            "latitude",
            {'"12f"': None, '""': None, "false": None, '"Infinity"': None, "[1]": None},
        ),
        ("on_ground", {"true": True, "false": False, '"true"': None, "1": None}),
        (
            "sensors",
            {
                "[2,2,null]": [2, 2, None],
                "[]": [],
                '["1",1.5]': [1, None],
                '"[1]"': None,
            },
        ),
    ],
)
def test_values_are_cast_or_set_to_null(spark, column, cases):
    padding = "null," * schemas.STATE_VECTOR.names.index(column)
    entries = ",".join(f"[{padding}{value}]" for value in cases)
    rows = decoded(spark, f'{{"time": 5, "states": [{entries}]}}')
    assert [row[column] for row in rows] == list(cases.values())


def test_null_and_empty_entries_decode_to_null_rows(spark):
    rows = decoded(spark, '{"states": [null, [], 3], "time": 5}')
    assert (
        rows == [dict.fromkeys(schemas.STATE_VECTOR.names) | {"snapshot_time": 5}] * 3
    )


def test_snapshot_time_accepts_extreme_integers(spark):
    times = [2**62, -(2**62), 1000 * T0, 5]
    bodies = [json.dumps({"time": time, "states": [None]}) for time in times]
    assert [row["snapshot_time"] for row in decoded(spark, *bodies)] == times
    assessed = feed.assess_payloads(
        make_df(spark, [{"body": b} for b in bodies], schemas.PAYLOADS)
    )
    assert_rows_equal(assessed.select("status"), [("ok",)] * 4)


def test_duplicate_json_keys_are_accepted_regardless_of_session_config(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = '{"x": 1, "x": {"y": 1, "y": 2}, "time": 4, "time": 5, "states": [["a"]]}'
    assert [
        (row["icao24"], row["snapshot_time"]) for row in decoded(strict_session, body)
    ] == [("a", 5)]


def test_multi_megabyte_response_is_fully_decoded(spark):
    body = payload(1, 0, [make_state(f"{i:06x}") for i in range(20_000)])["body"]
    assert len({row["icao24"] for row in decoded(spark, body)}) == 20_000


def test_response_files_have_stable_unique_payload_ids(spark, tmp_path):
    body = json.dumps(json.loads(payload(1, 0, [make_state()])["body"]), indent=2)
    (tmp_path / "first.json").write_text(body)
    before = collect_tuples(feed.read_payloads(spark, str(tmp_path)))
    (tmp_path / "second.json").write_text(body)
    after = feed.read_payloads(spark, str(tmp_path))
    assert (
        before[0] in collect_tuples(after)
        and len(set(collect_tuples(after, "payload_id"))) == 2
    )
    assert feed.decode_states(after).count() == 2


def test_small_response_files_are_packed_into_few_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    bodies = {
        f"{n}.json": json.dumps({"time": n}) if n % 10 else ""
        for n in range(150 * cores)
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    payloads = feed.read_payloads(spark, str(tmp_path))
    assert payloads.rdd.getNumPartitions() <= 2 * cores + 1
    assert_rows_equal(payloads.select("file_name", "body"), bodies.items())
    open_cost_key = "spark.sql.files.openCostInBytes"
    assert payloads.sparkSession is spark
    assert spark.conf.getAll.get(open_cost_key) == original_conf.get(open_cost_key)


def test_response_files_are_opened_only_once(spark, tmp_path):
    files = [
        ("latest.json", '{"time": 5}', at(0)),
        ("a b.json", "", at(1)),
        ("c.json", "", at(2)),
    ]
    for mtime, (name, body, _) in enumerate(files, T0):
        (tmp_path / name).write_text(body)
        os.utime(tmp_path / name, (mtime, mtime))
    payloads = feed.read_payloads(spark, str(tmp_path))
    (tmp_path / "latest.json").write_text('{"time": 6}')
    assert_rows_equal(payloads.select("file_name", "body", "fetched_at"), files)


@pytest.mark.parametrize("suffix, pack", [("json", bytes), ("json.gz", gzip.compress)])
def test_batch_and_streaming_response_readers_match(spark, tmp_path, suffix, pack):
    # Synthetic bodies covering a byte order mark, line breaks and invalid UTF-8.
    for i, body in enumerate(
        [b'{"time": 5}', b'\xef\xbb\xbf{\r\n"time": 5}\n', b"\xff\0{"]
    ):
        (tmp_path / f"{i}.{suffix}").write_bytes(pack(body))
    columns = ("payload_id", "fetched_at", "hex(body)", "file_name")
    assert_rows_equal(
        feed.read_payloads(spark, str(tmp_path)).selectExpr(*columns),
        feed.read_payload_files(spark, spark.read, str(tmp_path)).selectExpr(*columns),
    )


def test_snapshots_with_schema_drift_are_read_as_one_table(spark, tmp_path):
    rows = [make_state(), make_state(t=None, poll=600, callsign=None, velocity=None)]
    column_overrides = [
        {
            "baro_altitude": pa.array([10_000]),
            "extracted_at": pa.array([T0], pa.timestamp("s")),
        },
        {
            "time_position": pa.array([float("nan")]),
            "last_contact": pa.array([float("nan")]),
            "velocity": pa.array([float("nan")]),
            "callsign": pa.nulls(1),
            "extracted_at": pa.array([(T0 + 600) * 10**9], pa.timestamp("ns")),
        },
    ]
    for i, (row, overrides) in enumerate(zip(rows, column_overrides)):
        table = make_arrow_table([row], schemas.CURATED)
        columns = dict(zip(table.column_names, table.columns)) | overrides
        pq.write_table(pa.table(columns), tmp_path / f"poll [{i}].parquet")
    assert_rows_equal(
        read_with_schema_drift(spark, str(tmp_path)), make_df(spark, rows)
    )


def collect_aircraft_ids(table) -> list[str]:
    return sorted(icao24 for icao24, in collect_tuples(table.read(), "icao24"))


def test_uncommitted_load_is_invisible_and_moved_out_on_next_append(spark, store):
    table = store.curated
    table.append(make_df(spark, [make_state("kept")]), "test")
    table.write(make_df(spark, [make_state("half", t=DAY)]), table.next_load("test"))
    assert collect_aircraft_ids(table) == ["kept"]
    table.append(make_df(spark, [make_state("again")]), "test")
    assert collect_aircraft_ids(table) == ["again", "kept"]
    assert spark.read.parquet(table.path).count() == 2


def test_commit_is_idempotent_per_load(spark, store):
    for icao24 in ("first", "second"):
        store.curated.commit(make_df(spark, [make_state(icao24)]), Load("test", 7))
    assert collect_aircraft_ids(store.curated) == ["first"]


def test_read_by_date_prunes_partitions(spark, tmp_path):
    table = Store(spark, str(tmp_path / "odd name")).tracks
    rows = [
        make_state("one"),
        make_state("two", t=DAY),
        make_state("undated", t=None),
        make_state(time_position=2**62),
    ]
    table.append(with_track_id(make_df(spark, rows, schemas.TRACKS)), "test")
    assert table.dates() == {date(2024, 1, 1), date(2024, 1, 2), None}
    second_day = table.read([date(2024, 1, 2)])
    assert (
        collect_tuples(second_day, "icao24") == [("two",)]
        and len(second_day.inputFiles()) == 1
    )
    assert table.read().count() == 4


def test_replace_overwrites_all_existing_rows(spark, store):
    store.staging.replace(
        make_df(spark, [make_state("old", is_latest=True)], schemas.STAGING)
    )
    store.staging.replace(
        make_df(spark, [make_state("new", is_latest=False)], schemas.STAGING)
    )
    assert collect_aircraft_ids(store.staging) == ["new"]
    store.staging.replace(make_df(spark, [], schemas.STAGING))
    assert store.staging.exists() and collect_aircraft_ids(store.staging) == []


def test_replaced_version_stays_readable_until_expired(spark, store, monkeypatch):
    table = store.staging
    old_df, new_df = (
        make_df(spark, [make_state(icao24, is_latest=True)], table.schema)
        for icao24 in "ab"
    )
    table.replace(old_df)
    snapshot_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit(patch, table.name)
        table.replace(new_df)
    assert_rows_equal(table.read(), old_df)

    table.replace(new_df)
    assert_rows_equal(snapshot_df, old_df)
    expire(table)
    assert_rows_equal(table.read(), new_df)
    assert table.superseded() == [] and spark.read.parquet(table.path).count() == 1


def test_versioned_table_overwrites_only_affected_partitions(spark, store):
    table = store.table(
        "versions", schemas.CURATED, VersionedTable, dated_by=BY_EXTRACTED_AT
    )
    initial_rows = [
        make_state(None),
        make_state("stays"),
        make_state("other day", t=DAY),
    ]
    first_day_update = [
        make_state(None, lon=5.0),
        make_state("stays"),
        make_state("new"),
    ]
    for rows in (initial_rows, first_day_update):
        table.append(make_df(spark, rows), "test")
    assert_rows_equal(table.read(), make_df(spark, initial_rows[2:] + first_day_update))
    assert table.superseded() == [
        f"{table.path}/load=test-000000/snapshot_date=2024-01-01"
    ]

    table.restate(make_df(spark, []), [date(2024, 1, 1)], Load("test", 2))
    assert collect_aircraft_ids(table) == ["other day"]
    expire(table)
    assert collect_aircraft_ids(table) == ["other day"]
    assert table.loads() == [Load("test", 0), Load("test", 2)]


def test_store_root_is_readable_as_input_dir(spark, store):
    store.curated.append(make_df(spark, [make_state()]), "test")
    assert_rows_equal(
        inputs.CURATED.read(spark, store.root), store.read_table("curated")
    )
    assert spark.table("curated").count() == 1
    assert not inputs.TRACKS.exists(spark, store.root)


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = create_work_dir(spark)
    second_dir = create_work_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(9).count())
        )
    assert finished == [9]
