"""Input tables, each read from ``<name>.parquet`` in a data directory with an explicit schema.

A store's root can also be used as a data directory for the tables that the store contains.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airstate import schemas
from airstate.sources import files
from airstate.sources.store import Store
from airstate.sources.tables import Load, Table

# Fixed load identifier that makes ingesting a full input table into a store idempotent.
INPUT_LOAD = Load("input")


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: StructType
    name_in_store: str | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return files.exists(spark, self.path(data_dir)) or bool(
            self._stored(spark, data_dir)
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        path = self.path(data_dir)
        stored_table = (
            None if files.exists(spark, path) else self._stored(spark, data_dir)
        )
        return (
            stored_table.read()
            if stored_table
            else read_parquet(spark, path, self.schema)
        )

    def _stored(self, spark: SparkSession, data_dir: str) -> Table | None:
        table = Store(spark, data_dir).by_name.get(self.name_in_store)
        return table if table and table.exists() else None


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet path with exactly the columns of ``schema``, regardless of partitioning."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


PAYLOADS = InputTable("feed_payloads", schemas.PAYLOADS)
RAW = InputTable("raw_states", schemas.RAW, "raw")
CURATED = InputTable("curated_states", schemas.CURATED, "curated")
LEGACY = InputTable("legacy_states", schemas.LEGACY)
TRACKS = InputTable("stored_tracks", schemas.TRACKS, "fct_flight_tracks")
REQUESTS = InputTable("dashboard_requests", schemas.REQUESTS)

ALL_TABLES = (PAYLOADS, RAW, CURATED, LEGACY, TRACKS, REQUESTS)
