"""Test batch job idempotency, recovery from interrupted writes, and failure handling."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airstate import schemas
from airstate.operators.cleaning import normalize
from airstate.plans import history
from airstate.plans.audit import audit_models
from airstate.plans.checks import DEFAULT_CHECKS, Check, run_checks
from airstate.plans.ingest import ingest, write_raw
from airstate.plans.models import append_tracks, build_models, compute_control_totals
from airstate.plans.publish import DATASETS, publish_from_store
from airstate.plans.refresh import CycleFailed, refresh
from airstate.sources.store import Store
from airstate.sources.tables import VersionedTable
from tests.support import (
    DAY,
    T0,
    assert_rows_equal,
    at,
    expire,
    make_df,
    payload,
    make_state,
    fail_before_commit,
    collect_tuples,
)

FIRST_POLL_STATES = [make_state("a"), make_state("a"), make_state("b", velocity=400.0)]
SECOND = [
    make_state("a", lon=1.0, poll=DAY),
    make_state("b", t=DAY, origin_country="Ostrakand"),
]

# The second payload simulates an HTML error page.
PAYLOADS = [
    payload(1, 0, FIRST_POLL_STATES),
    {"payload_id": 2, "fetched_at": at(5), "body": "<html>"},
    payload(3, DAY, SECOND),
]


def payloads(spark, *ids):
    return make_df(
        spark, [row for row in PAYLOADS if row["payload_id"] in ids], schemas.PAYLOADS
    )


@pytest.mark.parametrize(
    "table", ["raw", "quarantine", "ingested_payloads", "normalized", "curated"]
)
def test_ingest_is_exactly_once_after_any_failed_commit(
    spark, store, monkeypatch, table
):
    ingest(store, payloads(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit(patch, table)
        ingest(store, payloads(spark, 2, 3))
    ingest(Store(spark, store.root), payloads(spark, 1, 2, 3))

    raw = make_df(spark, FIRST_POLL_STATES + SECOND, schemas.RAW)
    assert_rows_equal(store.raw.read(), raw)
    assert_rows_equal(store.normalized.read(), normalize(raw))
    assert_rows_equal(store.curated.read(), make_df(spark, FIRST_POLL_STATES + SECOND))
    assert_rows_equal(store.quarantine.read(), [(2, at(5), "<html>", "not_json")])


def test_ingest_resumes_from_store_without_original_payloads(spark, store):
    write_raw(store, payloads(spark, 1))
    ingest(store, payloads(spark))
    assert_rows_equal(store.curated.read(), make_df(spark, FIRST_POLL_STATES))


def test_refresh_is_incremental_and_idempotent(spark, store):
    refresh(store, payloads(spark, 1))
    assert refresh(store, payloads(spark, 2, 3)) > 0
    rows_before = [
        collect_tuples(table.read()) for table in store.history + store.models
    ]
    paths_before = set(Path(store.root).rglob("*"))
    refresh(store, payloads(spark, 1, 2, 3))

    assert set(Path(store.root).rglob("*")) == paths_before
    for table, rows in zip(store.history + store.models, rows_before):
        assert_rows_equal(table.read(), rows)
    assert_rows_equal(
        spark.sql("SELECT icao24 FROM stg_flights WHERE is_latest"), [("b",)]
    )
    first_cycle_points = spark.sql(
        "SELECT longitude FROM fct_flight_tracks WHERE icao24 = 'a'"
    )
    assert_rows_equal(first_cycle_points, [(0.0,), (0.0,)])


def test_ingest_failure_aborts_refresh_before_model_build(spark, store, monkeypatch):
    fail_before_commit(monkeypatch, "curated")
    with pytest.raises(CycleFailed) as exc_info:
        refresh(store, payloads(spark, 1))
    assert exc_info.value.step == "ingest" and exc_info.value.seconds > 0
    assert not any(table.exists() for table in store.models)


def test_refresh_raises_on_model_failure_and_recovers_on_retry(
    spark, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        CycleFailed, match="model build"
    ):
        fail_before_commit(patch, "fct_flight_tracks")
        refresh(store, payloads(spark, 1))
    refresh(store, payloads(spark, 1))
    assert_rows_equal(
        compute_control_totals([store.tracks]),
        [("fct_flight_tracks", 3, None, 30_000.0)],
    )
    assert store.staging.superseded() == []


def test_append_tracks_skips_existing_key_with_different_timestamp(spark, store):
    key = f"a00001_{T0}"
    existing_df = make_df(spark, [make_state(t=9 * DAY, track_id=key)], schemas.TRACKS)
    store.tracks.append(existing_df, "test")
    append_tracks(
        store.tracks, make_df(spark, [make_state(track_id=key)], schemas.TRACKS)
    )
    assert_rows_equal(store.tracks.read(), existing_df)


def test_backfill_adds_only_missing_polls(spark, store):
    for rows in (
        FIRST_POLL_STATES,
        FIRST_POLL_STATES + SECOND,
        FIRST_POLL_STATES + SECOND,
    ):
        history.backfill(store.curated, make_df(spark, rows, schemas.RAW))
        assert_rows_equal(store.curated.read(), make_df(spark, rows))


def test_legacy_import_is_idempotent(spark, store):
    legacy = make_df(
        spark,
        [row | {"extracted_at_ns": T0 * 10**9} for row in FIRST_POLL_STATES],
        schemas.LEGACY,
    )
    for _ in range(2):
        history.import_legacy(store.curated, legacy)
        assert_rows_equal(store.curated.read(), make_df(spark, FIRST_POLL_STATES))


def test_compaction_recovers_from_failure_and_rewrites_only_changed_days(
    spark, store, monkeypatch
):
    curated = store.curated
    rows = [*FIRST_POLL_STATES, make_state(t=600), *SECOND]
    for poll in (FIRST_POLL_STATES, [make_state(t=600)], SECOND):
        curated.append(make_df(spark, poll), "test")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit(patch, curated.compacted.name)
        history.compact(curated)
    assert_rows_equal(curated.read(), make_df(spark, rows))

    days = [date(2024, 1, 1), date(2024, 1, 2)]
    assert history.compact(curated) == days
    assert history.compact(curated) == []
    rows.append(make_state(t=1200))
    curated.append(make_df(spark, rows[-1:]), "test")
    assert_rows_equal(curated.read(), make_df(spark, rows))
    assert history.compact(curated) == days[:1]

    assert_rows_equal(curated.read(), make_df(spark, rows))
    assert len(curated.read().inputFiles()) == 2


def test_refresh_succeeds_after_superseded_directories_expire(spark, store):
    refresh(store, payloads(spark, 1))
    for table in (store.curated, store.tracks):
        history.compact(table)
        assert len(table.superseded()) == 1
        expire(table)
    refresh(store, payloads(spark, 1, 3))
    assert_rows_equal(store.curated.read(), make_df(spark, FIRST_POLL_STATES + SECOND))
    assert store.tracks.read().count() == 4


def test_compaction_with_row_loss_is_not_visible_to_readers(spark, store, monkeypatch):
    store.curated.append(make_df(spark, FIRST_POLL_STATES), "test")
    original_write = VersionedTable.write
    monkeypatch.setattr(
        VersionedTable,
        "write",
        lambda self, df, by: original_write(self, df.limit(1), by),
    )
    with pytest.raises(history.CompactionError):
        history.compact(store.curated)
    assert_rows_equal(store.curated.read(), make_df(spark, FIRST_POLL_STATES))


def test_audit_reports_models_out_of_sync_with_history(spark, store):
    refresh(store, payloads(spark, 1))
    assert audit_models(store).filter("NOT passed").isEmpty()

    store.curated.append(
        make_df(spark, [make_state("c", t=-5, on_ground=True)]), "test"
    )
    store.tracks.append(
        make_df(spark, [make_state(track_id="wrong")], schemas.TRACKS), "test"
    )
    expected = [
        ("staging_rows", 4, 3, False),
        ("altitude_mart_observations", 4, 3, False),
        ("country_mart_observations", 4, 3, False),
        ("missing_track_points", 0, 1, False),
        ("malformed_track_ids", 0, 1, False),
    ]
    assert_rows_equal(audit_models(store).filter("NOT passed"), expected)


def test_failing_check_does_not_abort_remaining_checks(spark, store, tmp_path):
    build_models(store, make_df(spark, SECOND))
    failing_checks = (
        Check("unknown", "SELECT * FROM nowhere"),
        Check("raising", "SELECT 1 / id FROM range(1)"),
    )
    report = run_checks(store, str(tmp_path / "out"), failing_checks + DEFAULT_CHECKS)
    expected = [
        ("unknown", "error", None, None),
        ("raising", "error", None, None),
        ("speed_sample", "ok", 2, 2),
        ("top_countries", "ok", 2, 2),
        ("alert_sample", "empty", 0, 0),
        ("altitude_density", "ok", 1, 2),
    ]
    assert_rows_equal(report, expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/altitude_density")), [(10_000.0, 2)]
    )

    empty_store_report = run_checks(
        Store(spark, str(tmp_path / "unbuilt")), str(tmp_path / "other")
    )
    assert set(collect_tuples(empty_store_report, "status")) == {("error",)}


def test_publish_reports_missing_tables_and_does_not_modify_store(
    spark, store, tmp_path
):
    output = str(tmp_path / "page")
    assert_rows_equal(
        publish_from_store(store, output), [(name, None, None) for name in DATASETS]
    )

    build_models(
        store,
        make_df(
            spark,
            [
                *FIRST_POLL_STATES,
                make_state("c", callsign="", origin_country="Ostrakand"),
            ],
        ),
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(store.root).rglob("*")
    }
    for countries, search, num_points, num_matches in (
        ((), "", 4, 0),
        (["Ostrakand"], "tst1", 1, 3),
    ):
        output = str(tmp_path / f"page of {num_points}")
        report = publish_from_store(store, output, countries, search)
        counts = dict(collect_tuples(report, "dataset", "observations"))
        assert (counts["radar_points"], counts["track_lookup"]) == (
            num_points,
            num_matches,
        )
        assert counts["country_list"] == 2
        overview = spark.read.parquet(f"{output}/dashboard_overview")
        assert overview.select(F.sum("active")).first()[0] == num_points
    assert {
        path: path.stat().st_mtime_ns for path in Path(store.root).rglob("*")
    } == mtimes_before


@pytest.mark.parametrize("job", [run_checks, publish_from_store])
def test_rejects_non_empty_output_directory(store, tmp_path, job):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        job(store, str(tmp_path))
