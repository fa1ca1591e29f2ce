"""Aircraft position analytics on Spark: run a job on a store, or a query on a data folder."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airstate import schemas
from airstate.functions.times import POLL_INTERVAL_SECONDS
from airstate.operators.tracks import path_lists, path_parts, track_panel, track_path
from airstate.plans import (
    audit,
    checks,
    history,
    ingest,
    migration,
    models,
    publish,
    refresh,
)
from airstate.queries import catalog
from airstate.session import build_session
from airstate.sources.inputs import read_parquet
from airstate.sources.landing import (
    Landing,
    ParquetLanding,
    ResponseLandingSource,
    TableLandingSource,
)
from airstate.sources.legacy import read_with_schema_drift
from airstate.sources.store import Store
from airstate.sources.tables import Table
from airstate.streaming import alerts, feed, lost_contact, sessions, totals
from airstate.streaming.models import stream_marts, stream_tracks

PAYLOAD_STREAM_STARTERS = {"curate": feed.stream_curate, "refresh": feed.stream_refresh}
HISTORY_STREAM_STARTERS = {
    "tracks": stream_tracks,
    "marts": stream_marts,
    "alert-feed": alerts.stream_alert_feed,
    "aircraft": totals.stream_aircraft_upsert,
    "country-windows": totals.stream_country_windows,
    "contact-sessions": sessions.stream_contact_sessions,
    "lost-contact": lost_contact.stream_lost_contact,
}


def _get_payload_source(spark: SparkSession, path: str, is_json: bool) -> Landing:
    if is_json:
        return ResponseLandingSource(spark, path)
    return ParquetLanding(spark, path, schemas.PAYLOADS)


def _read_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    return _get_payload_source(spark, args.payloads, args.json).everything()


def _get_all_tables(store: Store) -> list[Table]:
    return [
        *store.by_name.values(),
        store.ingested,
        alerts.alert_feed(store),
        totals.aircraft(store),
        totals.country_windows(store),
        sessions.contact_sessions(store),
        lost_contact.losses(store),
        lost_contact.get_polls_table(store),
    ]


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _ingest(store: Store, args: Namespace) -> None:
    """Archive and clean the responses that the store has not seen."""
    if args.json:
        _write_or_show(
            ingest.ingest_files(store, args.payloads).groupBy("status").count()
        )
    else:
        ingest.ingest(store, _read_payloads(store.spark, args))


def _build(store: Store, args: Namespace) -> None:
    """Rebuild staging and the marts, and extend the tracks."""
    models.build_models(store)


def _refresh(store: Store, args: Namespace) -> None:
    """Run one whole cycle: ingest, then fold the new rows into the models."""
    refresh.refresh(store, _read_payloads(store.spark, args))


def _status(store: Store, args: Namespace) -> None:
    """Show the control totals of the history and the models."""
    _write_or_show(models.compute_control_totals(store.history + store.models))


def _backfill(store: Store, args: Namespace) -> None:
    """Rebuild missing polls of the history from a raw archive."""
    history.backfill(store.curated, read_parquet(store.spark, args.raw, schemas.RAW))


def _import_legacy(store: Store, args: Namespace) -> None:
    """Add old snapshots to the history."""
    if args.drifting:
        snapshots = read_with_schema_drift(store.spark, args.snapshots)
        history.append_missing_rows(store.curated, snapshots, "legacy")
    else:
        legacy = read_parquet(store.spark, args.snapshots, schemas.LEGACY)
        history.import_legacy(store.curated, legacy)


def _migrate(store: Store, args: Namespace) -> None:
    """Take over the history files and the track table of a single-machine installation."""
    _write_or_show(migration.migrate(store, args.history, args.tracks))


def _compact(store: Store, args: Namespace) -> None:
    """Rewrite the small files of the history, staging, alerts and tracks as a few large ones."""
    for table in (store.curated, store.tracks):
        print(f"Compacted days of {table.name}:", *history.compact(table) or ["none"])
    for table in (store.staging, store.alert_mart):
        print(
            f"Compacted loads of {table.name}:",
            len(history.compact_finalized_loads(table)),
        )


def _superseded(store: Store, args: Namespace) -> None:
    """List the paths that builds, streams and compaction have replaced, for a retention job."""
    for table in _get_all_tables(store):
        for folder in table.superseded():
            print(folder)


def _check(store: Store, args: Namespace) -> str | None:
    """Run the standing checks and show their rows."""
    report = checks.run_checks(store, args.output).collect()
    for check in report:
        print(f"{check.check_name}: {check.status}")
        if check.status == "ok":
            _write_or_show(
                store.spark.read.parquet(f"{args.output}/{check.check_name}")
            )
    return (
        "A check could not run"
        if any(check.status == "error" for check in report)
        else None
    )


def _audit(store: Store, args: Namespace) -> str | None:
    """Compare the totals of the models with those that the history implies."""
    report = sorted(audit.audit_models(store).collect())
    for row in report:
        print(f"{row.rule}: expected {row.expected}, found {row.found}")
    return (
        None
        if all(row.passed for row in report)
        else "The models do not match the history"
    )


def _publish(store: Store, args: Namespace) -> None:
    """Write the data sets of one dashboard page."""
    _write_or_show(
        publish.publish_from_store(store, args.output, args.country, args.search)
    )


def _paths(store: Store, args: Namespace) -> None:
    """Give every callsign's path as a drawable list of coordinates."""
    as_lists = path_parts if args.parts else path_lists
    _write_or_show(as_lists(track_path(store.tracks.read())), args.output)


def _panel(store: Store, args: Namespace) -> None:
    """Give the figures, centre, path and last point of one searched callsign."""
    _write_or_show(track_panel(store.tracks.read(), args.search), args.output)


def _sql(store: Store, args: Namespace) -> None:
    """Run SQL over the store's tables by name."""
    store.register(*_get_all_tables(store))
    _write_or_show(store.spark.sql(args.statement), args.output)


def _stream(store: Store, args: Namespace) -> str | None:
    """Keep a table current as files land."""
    if args.job in PAYLOAD_STREAM_STARTERS:
        if not args.landing:
            return f"The {args.job} stream needs --landing, the folder in which payloads arrive"
        landing = _get_payload_source(store.spark, args.landing, args.json)
    elif args.landing:
        landing = ParquetLanding(store.spark, args.landing, schemas.CURATED)
    elif store.curated.exists():
        landing = TableLandingSource(store.curated)
    else:
        return "The store has no history to follow yet"
    job = (PAYLOAD_STREAM_STARTERS | HISTORY_STREAM_STARTERS)[args.job]
    job(store, landing, None if args.once else args.every).awaitTermination()


def _query(store: Store, args: Namespace) -> None:
    """Run a named query on a folder of input tables, or on a store."""
    _write_or_show(catalog()[args.name](store.spark, store.root), args.output)


def _get_doc_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airstate", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(run) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=_get_doc_summary(run), description=_get_doc_summary(run)
        )
        sub.add_argument("root", help="the folder to work on")
        sub.set_defaults(run=run)
        return sub

    for sub in map(command, (_ingest, _refresh)):
        sub.add_argument(
            "payloads", help="Parquet table of payload_id, fetched_at and body"
        )
        sub.add_argument(
            "--json", action="store_true", help="payloads are JSON files instead"
        )
    for run in (_build, _status, _audit, _compact, _superseded):
        command(run)
    command(_backfill).add_argument("raw", help="Parquet table of raw states")
    command(_check).add_argument("output", help="new folder for each check's rows")

    legacy = command(_import_legacy)
    legacy.add_argument("snapshots", help="Parquet table of legacy states")
    legacy.add_argument(
        "--drifting", action="store_true", help="types differ from file to file"
    )

    old = command(_migrate)
    old.add_argument("history", help="folder with one Parquet file per poll")
    old.add_argument("tracks", help="Parquet table of track points")

    page = command(_publish)
    page.add_argument("output", help="new folder for the data sets")
    page.add_argument(
        "--country", action="append", default=[], help="repeatable; default is all"
    )
    page.add_argument(
        "--search", default="", help="callsign whose trajectory to publish"
    )

    stream = command(_stream)
    stream.add_argument(
        "job", choices=[*PAYLOAD_STREAM_STARTERS, *HISTORY_STREAM_STARTERS]
    )
    stream.add_argument(
        "--landing", help="folder to follow; by default the curated history"
    )
    stream.add_argument(
        "--json", action="store_true", help="payloads land as JSON files"
    )
    stream.add_argument(
        "--every",
        type=int,
        default=POLL_INTERVAL_SECONDS,
        help="seconds between batches",
    )
    stream.add_argument(
        "--once", action="store_true", help="process what has landed, then stop"
    )

    paths, panel, sql, query = map(command, (_paths, _panel, _sql, _query))
    paths.add_argument(
        "--parts", action="store_true", help="cut long paths into several rows"
    )
    panel.add_argument("search", help="the callsign, in any case")
    sql.add_argument("statement")
    query.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="see: airstate list"
    )
    for sub in (paths, panel, sql, query):
        sub.add_argument(
            "--output", help="new folder to write Parquet to, instead of showing rows"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> str | None:
    """Run one command. The result suits ``sys.exit``: None on success, else what went wrong."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(catalog().items()):
            print(f"{name:28}{_get_doc_summary(query)}")
        return None
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airstate").setLevel(logging.INFO)
    try:
        return args.run(Store(spark or build_session(args.master), args.root), args)
    except (refresh.CycleFailed, history.CompactionError, FileExistsError) as failure:
        return str(failure)
