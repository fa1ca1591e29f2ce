"""Catalog of the archive, curated, staging and mart tables under one root directory."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstate import schemas
from airstate.functions import times
from airstate.session import create_work_dir
from airstate.sources.files import CreatedPaths
from airstate.sources.tables import (
    CompactableTable,
    PartitionSpec,
    Table,
    VersionedTable,
)

T = TypeVar("T", bound=Table)

BY_SNAPSHOT_TIME = PartitionSpec(
    "snapshot_date", lambda: times.seconds_to_date(F.col("snapshot_time"))
)
BY_EXTRACTED_AT = PartitionSpec("snapshot_date", lambda: F.to_date("extracted_at"))
BY_POSITION_TIME = PartitionSpec(
    "position_date", lambda: times.seconds_to_date(F.col("time_position"))
)

# Derive the date from the key so that rows with the same key always share a partition.
BY_TRACK_ID = PartitionSpec(
    "position_date",
    lambda: times.seconds_to_date(
        F.substring_index("track_id", "_", -1).try_cast("long")
    ),
)


class Store:
    """The tables under ``root``. Table directories are created on first write.

    If ``root`` is omitted, an empty, session-scoped store is created on shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = create_work_dir(spark) if root is None else root.rstrip("/")
        self._own_files = CreatedPaths()

        table = self.table
        self.ingested = table("ingested_payloads", schemas.INGESTED_PAYLOADS)
        self.quarantine = table("quarantine", schemas.QUARANTINE)
        self.raw = table("raw", schemas.RAW, dated_by=BY_SNAPSHOT_TIME)
        self.normalized = table("normalized", schemas.RAW, dated_by=BY_SNAPSHOT_TIME)
        self.curated = table(
            "curated", schemas.CURATED, CompactableTable, dated_by=BY_EXTRACTED_AT
        )

        provisional_options = {"kind": CompactableTable, "provisional": "is_latest"}
        self.staging = table("stg_flights", schemas.STAGING, **provisional_options)
        self.altitude_mart = table(
            "fct_altitude_buckets", schemas.ALTITUDE_MART, VersionedTable
        )
        self.country_mart = table(
            "fct_country_traffic", schemas.COUNTRY_MART, VersionedTable
        )
        self.alert_mart = table(
            "fct_flight_alerts", schemas.ALERT_MART, **provisional_options
        )
        self.tracks = table(
            "fct_flight_tracks",
            schemas.TRACKS,
            CompactableTable,
            dated_by=BY_TRACK_ID,
            sorted_by=("callsign", "track_id"),
        )

        self.history = (self.raw, self.normalized, self.curated)
        self.models = (
            self.staging,
            self.altitude_mart,
            self.country_mart,
            self.alert_mart,
            self.tracks,
        )
        self.by_name = {
            tbl.name: tbl for tbl in (self.quarantine, *self.history, *self.models)
        }

    def table(
        self, name: str, schema: StructType, kind: type[T] = Table, **options
    ) -> T:
        """Return the table ``name`` under this root. See ``Table`` for the layout ``options``."""
        return kind(
            self.spark,
            f"{self.root}/{name}",
            schema,
            own_files=self._own_files,
            **options,
        )

    def stream_checkpoint(self, job: str) -> str:
        """Return a job's checkpoint path, kept in the store so it stays in sync with the data."""
        return f"{self.root}/stream_checkpoints/{job}"

    def read_table(self, name: str) -> DataFrame:
        """Read a history or model table and register it as a temp view of the same name."""
        df = self.by_name[name].read()
        df.createOrReplaceTempView(name)
        return df

    def register(self, *tables: Table) -> None:
        """Register ``tables`` (default: all) as temp views, dropping views of unbuilt tables."""
        for table in tables or self.by_name.values():
            if table.exists():
                table.read().createOrReplaceTempView(table.name)
            else:
                self.spark.catalog.dropTempView(table.name)
