"""Streaming sources backed by a landing directory or by a table's committed loads."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from airstate.sources.feed import read_payload_files, read_payloads
from airstate.sources.tables import Load, Table

BatchTransform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, int], None]


class Landing(Protocol):
    def everything(self, start_date: date = date.min) -> DataFrame:
        """Read all available rows as a batch. Rows dated before ``start_date`` may be pruned."""

    def each_batch(
        self, transform: BatchTransform, handler: BatchHandler
    ) -> DataStreamWriter:
        """Return a writer that calls ``handler(transform(batch_df), batch_id)`` per micro-batch."""


def _create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default the file source skips files that are a week older than the newest it has seen.
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


@dataclass(frozen=True)
class ParquetLanding:
    """A landing directory of Parquet files with a common schema, read recursively."""

    spark: SparkSession
    path: str
    schema: StructType

    def everything(self, start_date: date = date.min) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def each_batch(
        self, transform: BatchTransform, handler: BatchHandler
    ) -> DataStreamWriter:
        stream_df = (
            _create_file_stream_reader(self.spark)
            .schema(self.schema)
            .parquet(self.path)
        )
        return transform(stream_df).writeStream.foreachBatch(handler)


@dataclass(frozen=True)
class ResponseLandingSource:
    """A landing directory with one JSON file per feed response.

    Streaming reads detect only new file names and skip empty files. ``everything`` reads all files.
    """

    spark: SparkSession
    path: str

    def everything(self, start_date: date = date.min) -> DataFrame:
        return read_payloads(self.spark, self.path)

    def each_batch(
        self, transform: BatchTransform, handler: BatchHandler
    ) -> DataStreamWriter:
        payloads = read_payload_files(
            self.spark, _create_file_stream_reader(self.spark), self.path
        )
        return transform(payloads).writeStream.foreachBatch(handler)


@dataclass(frozen=True)
class TableLandingSource:
    """A source backed by a table that other jobs append to.

    The stream tracks commit markers rather than data files, so it never reads an uncommitted load
    or reprocesses compacted data. The first micro-batch is a full snapshot of the table.
    """

    table: Table

    def everything(self, start_date: date = date.min) -> DataFrame:
        dates = [day for day in self.table.dates() if day is None or day >= start_date]
        return self.table.read(dates)

    def each_batch(
        self, transform: BatchTransform, handler: BatchHandler
    ) -> DataStreamWriter:
        def process_loads(markers: DataFrame, batch_id: int) -> None:
            loads = [Load.named(marker.value) for marker in markers.collect()]
            batch_df = (
                self.table.read_loads(*loads)
                if batch_id
                else self.table.read(loads=loads)
            )
            handler(transform(batch_df), batch_id)

        markers = _create_file_stream_reader(self.table.spark).text(
            self.table.marker_folder
        )
        return markers.writeStream.foreachBatch(process_loads)
