"""Tests for streaming jobs with late data, replayed batches and mid-batch failures."""

import random
import time
from operator import attrgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airstate import schemas
from airstate.plans.history import compact
from airstate.plans.models import build_models
from airstate.plans.refresh import refresh
from airstate.queries import models as model_queries
from airstate.sources import inputs
from airstate.sources.landing import (
    ParquetLanding,
    ResponseLandingSource,
    TableLandingSource,
)
from airstate.sources.store import Store
from airstate.sources.tables import Load
from airstate.streaming import alerts, feed, lost_contact, models, sessions, totals
from airstate.streaming.runner import replay
from tests.awkward import generate_edge_case_tables
from tests.support import (
    DAY,
    QUERIES,
    T0,
    assert_rows_equal,
    at,
    connect_duckdb,
    expire,
    make_df,
    payload,
    get_reference_sql,
    make_state,
    fail_before_commit,
)

TABLES = generate_edge_case_tables()


@pytest.fixture
def landing(spark, tmp_path) -> ParquetLanding:
    return ParquetLanding(spark, str(tmp_path / "landing"), schemas.CURATED)


def append_to_landing(landing, rows) -> None:
    make_df(landing.spark, rows, landing.schema).write.parquet(
        landing.path, mode="append"
    )


def run_batch(job, store, landing, rows) -> None:
    append_to_landing(landing, rows)
    job(store, landing).awaitTermination()


def delete_last_checkpoint_commit(store) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    (commits_dir,) = Path(store.root).glob("stream_checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.mark.parametrize(
    "job, source, table_of",
    [
        (feed.stream_curate, inputs.PAYLOADS, attrgetter("curated")),
        (feed.stream_refresh, inputs.PAYLOADS, attrgetter("staging")),
        (models.stream_marts, inputs.CURATED, attrgetter("country_mart")),
        (alerts.stream_alert_feed, inputs.CURATED, alerts.alert_feed),
        (totals.stream_aircraft_upsert, inputs.CURATED, totals.aircraft),
        (totals.stream_country_windows, inputs.CURATED, totals.country_windows),
        (sessions.stream_contact_sessions, inputs.CURATED, sessions.contact_sessions),
        (lost_contact.stream_lost_contact, inputs.CURATED, lost_contact.losses),
    ],
)
def test_output_is_unaffected_by_arrival_order_replays_and_failures(
    spark, store, tmp_path, monkeypatch, awkward_dir, job, source, table_of
):
    sql = get_reference_sql(QUERIES[job.__name__])
    landing = ParquetLanding(spark, str(tmp_path / "landing"), source.schema)
    rows = random.Random(3).sample(TABLES[source.name], len(TABLES[source.name]))
    run_batch(job, store, landing, rows[0::3])
    run_batch(job, store, landing, rows[1::3])
    delete_last_checkpoint_commit(store)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        fail_before_commit(patch, table_of(store).name)
        run_batch(job, store, landing, rows[2::3])
    run_batch(job, store, landing, [])

    expected = {table_of(store).name: (table_of(store), sql)}
    if job is models.stream_marts:
        expected["staging"] = store.staging, model_queries.BUILD_STAGING_SQL
        expected["altitudes"] = (
            store.altitude_mart,
            model_queries.BUILD_ALTITUDE_MART_SQL,
        )
        expected["alerts"] = store.alert_mart, model_queries.BUILD_ALERT_MART_SQL
    with connect_duckdb(awkward_dir) as connection:
        for table, statement in expected.values():
            assert_rows_equal(table.read(), connection.sql(statement).fetchall())


def test_track_deduplication_keeps_first_arrival_regardless_of_delay(store, landing):
    run_batch(
        models.stream_tracks,
        store,
        landing,
        [make_state(lon=2.0), make_state(lon=1.0, poll=600)],
    )
    delete_last_checkpoint_commit(store)
    late_rows = [
        make_state(lon=0.0, poll=90 * DAY),
        make_state(t=-DAY, lon=3.0, poll=90 * DAY),
    ]
    run_batch(models.stream_tracks, store, landing, late_rows)
    tracks_df = store.tracks.read().select("time_position", "longitude")
    assert_rows_equal(tracks_df, [(T0, 2.0), (T0 - DAY, 3.0)])


def test_newer_on_ground_position_clears_is_latest_on_alerts(store, landing):
    run_batch(models.stream_marts, store, landing, [make_state(velocity=500.0)])
    assert_rows_equal(store.alert_mart.read().select("is_latest"), [(True,)])
    run_batch(models.stream_marts, store, landing, [make_state(t=600, on_ground=True)])
    assert_rows_equal(store.alert_mart.read().select("is_latest"), [(False,)])


def test_mart_stream_fails_after_batch_rebuild(spark, store, landing):
    run_batch(models.stream_marts, store, landing, [make_state()])
    build_models(store, make_df(spark, [make_state(), make_state(t=600)]))
    with pytest.raises(StreamingQueryException, match="rebuilt by another job"):
        run_batch(models.stream_marts, store, landing, [make_state(t=600)])


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, store, landing):
    store.tracks.commit(make_df(spark, [], schemas.TRACKS), Load("tracks", 4))
    with pytest.raises(StreamingQueryException, match="ahead of the checkpoint"):
        run_batch(models.stream_tracks, store, landing, [make_state()])


def test_late_message_merges_sessions_across_midnight(store, landing):
    job = sessions.stream_contact_sessions
    table = sessions.contact_sessions(store)
    run_batch(job, store, landing, [make_state(t=DAY - 1800), make_state(t=DAY + 1800)])
    assert table.read().count() == 2
    run_batch(job, store, landing, [make_state(t=DAY, baro_altitude=11_000.0)])
    assert_rows_equal(
        table.read(), [("a00001", T0 + DAY - 1800, T0 + DAY + 1800, 3, 11_000.0)]
    )


def test_contact_loss_opens_on_third_missed_poll_and_closes_on_return(store, landing):
    def process_batch(*rows):
        run_batch(lost_contact.stream_lost_contact, store, landing, rows)
        return lost_contact.losses(store).read()

    assert_rows_equal(
        process_batch(
            make_state("gone"),
            make_state("parked", on_ground=True),
            make_state(None, 600),
        ),
        [],
    )
    assert_rows_equal(process_batch(make_state(None, 1200)), [])
    delete_last_checkpoint_commit(store)
    assert_rows_equal(process_batch(), [])
    assert_rows_equal(
        process_batch(make_state(None, 1800)), [("gone", at(0), 10_000.0, None)]
    )
    assert_rows_equal(
        process_batch(make_state("gone", 2 * DAY)),
        [("gone", at(0), 10_000.0, at(2 * DAY))],
    )
    # A late row from an earlier poll shows that contact was never lost, so the loss is retracted.
    assert_rows_equal(process_batch(make_state("gone", 1200)), [])


def test_late_poll_updates_contact_losses_without_reading_older_partitions(
    spark, store
):
    def process_batch(*rows):
        store.curated.append(make_df(spark, rows), "test")
        lost_contact.stream_lost_contact(
            store, TableLandingSource(store.curated)
        ).awaitTermination()
        return lost_contact.losses(store).read().drop("last_altitude")

    other_polls = [make_state(None, DAY + 600 * i) for i in range(1, 8)]
    initial_df = process_batch(
        make_state("gone"),
        make_state("brief", DAY + 3000),
        *other_polls,
        make_state("gone", 3 * DAY),
    )
    assert_rows_equal(
        initial_df, [("gone", at(0), at(3 * DAY)), ("brief", at(DAY + 3000), None)]
    )

    # Corrupt the first day's partition so that any attempt to read it fails.
    for path in Path(store.curated.path).glob("*/snapshot_date=2024-01-01/*.parquet"):
        path.write_text("unreadable")
    late_offset = DAY + 3300
    updated_df = process_batch(
        make_state("gone", late_offset), make_state("brief", late_offset)
    )
    assert_rows_equal(
        updated_df, [("gone", at(0), at(late_offset)), ("brief", at(late_offset), None)]
    )


def test_processing_time_trigger_picks_up_new_files(spark, store, tmp_path):
    landing = ParquetLanding(spark, str(tmp_path / "landing"), schemas.PAYLOADS)
    append_to_landing(landing, [payload(1, 0, [make_state()])])
    stream = feed.stream_curate(store, landing, every=1)
    try:
        stream.processAllAvailable()
        append_to_landing(landing, [payload(2, 600, [make_state(t=600)])])
        deadline = time.monotonic() + 60
        while store.curated.read().count() < 2 and time.monotonic() < deadline:
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows_equal(
        store.curated.read(), make_df(spark, [make_state(), make_state(t=600)])
    )


def test_replay_delivers_complete_polls_in_order(spark, store):
    rows = [make_state(icao24, poll) for poll in range(0, 3600, 600) for icao24 in "ab"]
    replay(make_df(spark, rows), "extracted_at", models.stream_tracks, store, batches=3)
    batches = [store.tracks.read_loads(load).collect() for load in store.tracks.loads()]
    times = [sorted(row.time_position - T0 for row in batch) for batch in batches]
    assert times == [
        [0, 0, 600, 600],
        [1200, 1200, 1800, 1800],
        [2400, 2400, 3000, 3000],
    ]


def test_incremental_refresh_from_response_files_matches_full_rebuild(
    spark, store, tmp_path
):
    rebuilt = Store(spark, str(tmp_path / "rebuilt"))
    response_dir = tmp_path / "responses"
    landing = ResponseLandingSource(spark, str(response_dir))
    response_dir.mkdir()
    for target_store in (store, rebuilt):
        target_store.curated.append(
            make_df(spark, [make_state("old", t=-DAY)]), "earlier"
        )

    polls = {
        0: [make_state(velocity=400.0)] * 2,
        600: [make_state(lon=1.0), make_state("new", t=600)],
    }
    for poll, states in polls.items():
        (response_dir / f"{poll}.json").write_text(payload(0, poll, states)["body"])
        feed.stream_refresh(store, landing).awaitTermination()
        refresh(rebuilt, landing.everything())

    for name, table in store.by_name.items():
        assert_rows_equal(table.read(), rebuilt.by_name[name].read())
    last_load_df = store.staging.read_loads(store.staging.loads()[-1])
    assert last_load_df.filter("icao24 = 'old'").isEmpty()


def test_table_source_processes_committed_rows_exactly_once(spark, store):
    history = store.curated

    def upsert_and_count_observations() -> int:
        totals.stream_aircraft_upsert(
            store, TableLandingSource(history)
        ).awaitTermination()
        return totals.aircraft(store).read().first().observations

    history.append(make_df(spark, [make_state()]), "test")
    compact(history)
    expire(history)
    history.write(make_df(spark, [make_state(t=600)]), history.next_load("test"))
    assert upsert_and_count_observations() == 1
    history.append(make_df(spark, [make_state(t=600)]), "test")
    compact(history)
    assert upsert_and_count_observations() == 2
