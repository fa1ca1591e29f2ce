"""Tests for store maintenance: file ingestion, incremental refresh, backfill, expiry, migration."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airstate import schemas
from airstate.plans import history
from airstate.plans.ingest import ingest, ingest_files
from airstate.plans.migration import migrate
from airstate.plans.models import build_models
from airstate.plans.refresh import CycleFailed, refresh
from airstate.sources import feed
from airstate.sources.store import Store
from airstate.sources.tables import Load
from tests.support import (
    T0,
    make_arrow_table,
    assert_rows_equal,
    make_df,
    payload,
    make_state,
    fail_before_commit,
    collect_tuples,
)


def poll(spark, poll_index: int, rows: int = 1):
    states = [
        make_state(str(i), 600 * poll_index - i, poll=600 * poll_index)
        for i in range(rows)
    ]
    return make_df(
        spark, [payload(poll_index, 600 * poll_index, states)], schemas.PAYLOADS
    )


def assert_matches_full_rebuild(store: Store) -> None:
    rebuilt = Store(store.spark)
    build_models(rebuilt, store.curated.read())
    for table, expected in zip(store.models, rebuilt.models):
        assert_rows_equal(table.read(), expected.read())


def test_response_files_are_deduplicated_by_name_and_content(store, tmp_path):
    landing_dir = tmp_path / "landing zone"
    first_body = payload(0, 0, [make_state(), make_state(lon=None)])["body"]
    (landing_dir / "a+b %20").mkdir(parents=True)
    for name, body in {
        "latest.json": first_body,
        "a+b %20/é.json": first_body,
        "no body.json": "",
    }.items():
        (landing_dir / name).write_text(body)
    expected = [
        (name, len(first_body), "ok", T0, 2, 1)
        for name in ("latest.json", "a+b %20/é.json")
    ]
    expected.append(("no body.json", 0, "no_body", None, 0, 0))
    for source_dir in (
        landing_dir,
        shutil.copytree(landing_dir, tmp_path / "deeper" / "copy"),
    ):
        assert_rows_equal(ingest_files(store, str(source_dir)), expected)
    assert store.raw.read().count() == 4
    assert collect_tuples(store.quarantine.read(), "status") == [("no_body",)]

    (landing_dir / "latest.json").write_text(
        payload(0, 600, [make_state(t=600)])["body"]
    )
    ingest_files(store, str(landing_dir))
    assert_rows_equal(
        store.curated.read().select("time_position"), zip([T0, T0, T0 + 600])
    )


def test_ingest_parses_once_and_keeps_polls_with_extreme_timestamps(
    spark, store, monkeypatch, caplog
):
    original_parse = feed.parse_payloads
    parse_calls = []
    monkeypatch.setattr(
        feed,
        "parse_payloads",
        lambda rows: parse_calls.append(rows) or original_parse(rows),
    )
    polls = [
        payload(n, time - T0, [make_state()], 0)
        for n, time in enumerate([T0, 1000 * T0, 2**62])
    ]
    ingest(store, make_df(spark, polls, schemas.PAYLOADS))
    assert len(parse_calls) == 1
    assert_rows_equal(
        store.raw.read().select("snapshot_time"), zip([T0, 1000 * T0, 2**62])
    )
    assert_rows_equal(
        store.curated.read().selectExpr("year(extracted_at)"), zip([2024, 55_969, None])
    )
    assert (
        len(store.curated.dates()) == 2 and "1 rows get no extracted_at" in caplog.text
    )


def test_refresh_writes_only_new_and_reflagged_rows_even_after_failure(
    spark, store, monkeypatch
):
    refresh(store, poll(spark, 0, rows=50))
    refresh(store, poll(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(CycleFailed):
        fail_before_commit(patch, store.country_mart.name)
        refresh(store, poll(spark, 2))
    history.backfill(
        store.curated, make_df(spark, [make_state("late", -600)], schemas.RAW)
    )
    refresh(store, poll(spark, 3))
    for table in (store.staging, store.alert_mart):
        assert (
            len(history.compact_finalized_loads(table)) == 3
            and history.compact_finalized_loads(table) == []
        )
    refresh(store, poll(spark, 4))

    assert store.staging.read_loads(store.staging.loads()[-1]).count() == 2
    assert len(store.staging.read_provisional().inputFiles()) == 1
    totals = collect_tuples(history.expire(store.models), "row_count", "rows_in_files")
    assert totals[0] == (55, 55) and all(
        row_count == rows_in_files for row_count, rows_in_files in totals
    )
    assert_matches_full_rebuild(store)


def test_refresh_falls_back_to_full_rebuild_if_new_rows_or_models_were_rewritten(
    spark, store
):
    refresh(store, poll(spark, 0))
    ingest(store, poll(spark, 1))
    history.compact(store.curated)
    store.curated.expire()
    refresh(store, poll(spark, 2))
    assert store.staging.read().count() == 3
    build_models(store, store.curated.read().limit(1))
    refresh(store, poll(spark, 2))
    assert_matches_full_rebuild(store)


def test_expire_removes_only_files_written_by_the_same_run(spark, store):
    df = make_df(spark, [make_state(is_latest=False)], schemas.STAGING)
    Store(spark, store.root).staging.replace(df)
    unrelated_file = Path(store.staging.path, "notes.txt")
    unrelated_file.write_text("kept")
    store.staging.replace(df, Load("marts", 0))
    store.staging.commit(df, Load("marts", 1))
    history.compact_finalized_loads(store.staging)
    store.staging.replace(df)

    assert store.staging.read_files().count() == 5
    assert store.staging.expire() > 0 and store.staging.expire() == 0
    assert store.staging.read_files().count() == 2 and unrelated_file.exists()
    assert store.staging.superseded()[0].endswith("load=build-000000")
    assert_rows_equal(store.staging.read(), df)


def test_expire_after_refresh_leaves_one_copy_of_each_table(results, awkward_dir):
    expiry_report = collect_tuples(results.table("expire_superseded", awkward_dir))
    refresh_report = collect_tuples(results.table("refresh_cycle", awkward_dir))
    assert_rows_equal([row[:4] for row in expiry_report[:-1]], refresh_report[:-1])
    assert all(row[1] == row[4] for row in expiry_report)
    assert [row[5] > 0 for row in expiry_report] == [False] * 3 + [True] * 4 + [False]


def test_backfill_completes_partially_loaded_poll(spark, store):
    rows = [make_state("a"), make_state("a"), make_state("b"), make_state("c", 600)]
    store.curated.append(
        make_df(spark, [rows[0], make_state("other response", 600)]), "test"
    )
    for _ in range(2):
        history.backfill(store.curated, make_df(spark, rows, schemas.RAW))
        assert_rows_equal(
            store.curated.read(),
            make_df(spark, [*rows, make_state("other response", 600)]),
        )


def test_migration_rekeys_tracks_and_is_idempotent(spark, store, tmp_path):
    polls_dir = tmp_path / "polls"
    legacy_tracks_path = tmp_path / "tracks.parquet"
    polls_dir.mkdir()
    rows = [make_state(last_contact=2**62 + 1), make_state(t=600, last_contact=None)]
    first_poll, second_poll = (make_arrow_table([row], schemas.CURATED) for row in rows)
    second_poll = second_poll.set_column(3, "time_position", pa.array([T0 + 600.5]))
    pq.write_table(
        first_poll, polls_dir / "0.parquet", use_deprecated_int96_timestamps=True
    )
    pq.write_table(second_poll, polls_dir / "1.parquet")
    point = make_state(lon=9.0, track_id=f"a00001_{T0}.0")
    pq.write_table(make_arrow_table([point], schemas.TRACKS), legacy_tracks_path)

    for _ in range(2):
        totals = migrate(store, str(polls_dir), str(legacy_tracks_path))
        assert collect_tuples(totals)[0] == ("curated", 2, None, 20_000.0, 1)
    assert_rows_equal(store.curated.read(), make_df(spark, rows))
    tracks_df = store.tracks.read().select("track_id", "longitude")
    assert_rows_equal(tracks_df, [(f"a00001_{T0}", 9.0), (f"a00001_{T0 + 600}", 0.0)])
