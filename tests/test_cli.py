"""End-to-end CLI tests, from ingesting response files to publishing a page."""

import pytest

from airstate.cli import main
from airstate.sources import inputs
from tests.support import QUERIES, payload, make_state


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, failure=None) -> str:
        assert main([str(arg) for arg in args], spark) == failure
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == sorted(QUERIES)


def test_end_to_end_from_ingest_to_publish(spark, run, store, tmp_path):
    landing_dir = tmp_path / "landing"
    root = store.root
    landing_dir.mkdir()
    (landing_dir / "1.json").write_text(payload(1, 0, [make_state()])["body"])
    run("ingest", root, landing_dir, "--json")
    run("check", root, tmp_path / "unbuilt", failure="A check could not run")
    run("audit", root, failure="The models do not match the history")
    run("build", root)
    overspeed_state = make_state(t=600, lon=1.0, velocity=350.0)
    (landing_dir / "2.json").write_text(payload(2, 600, [overspeed_state])["body"])
    run("refresh", root, landing_dir, "--json")

    assert "Velocidad inusual 1260.0 km/h" in run("check", root, tmp_path / "checks")
    assert "fct_flight_tracks" in run("status", root)
    assert "2024-01-01" in run("compact", root)
    assert f"{root}/curated/load=feed-000000" in run("superseded", root).splitlines()
    assert "[[0.0, 0.0], [1.0, 0.0]]" in run("paths", root)
    assert "[[0.0, 0.0], [1.0, 0.0]]" in run("panel", root, "tst1")
    assert "111.19" in run("query", root, "flight_legs")

    run("publish", root, tmp_path / "page", "--country", "Veldoria", "--search", "tst1")
    assert spark.read.parquet(str(tmp_path / "page/track_lookup")).count() == 2

    run("stream", root, "alert-feed", "--once")
    statement = "SELECT alert_level FROM alert_feed JOIN stg_flights USING (icao24) WHERE is_latest"
    assert "Velocidad inusual" in run("sql", root, statement)


def test_curated_row_count_equals_backfill_plus_legacy_import(
    spark, run, store, data_dir, results
):
    run("backfill", store.root, inputs.RAW.path(data_dir))
    run("import-legacy", store.root, inputs.LEGACY.path(data_dir))
    expected_tables = [
        results.table(name, data_dir)
        for name in ("backfill_curated", "import_legacy_states")
    ]
    assert store.curated.read().count() == sum(map(len, expected_tables))
