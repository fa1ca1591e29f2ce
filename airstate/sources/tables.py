"""Parquet tables with idempotent writes that can be retried without data loss or duplicates.

Each write is a *load* with its own directory, ``load=<source>-<number>``, and becomes visible only
once its commit marker is written. Readers skip uncommitted loads, and recommitting a load is a
no-op. Replacing a table starts a new generation of markers, so the overwrite is atomic for readers.
Writes never delete data. ``superseded`` lists the paths that are safe to delete, and ``expire``
deletes those that were created by the current run.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstate import schemas
from airstate.sources import files

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

Dates = Collection[date | None]


class Load(NamedTuple):
    """Identifier of a single write: the source job and a per-job sequence number."""

    source: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.source}-{self.number:06d}"

    @classmethod
    def named(cls, name: str) -> "Load":
        source, _, number = name.removeprefix("load=").rpartition("-")
        return cls(source, int(number))


class PartitionSpec(NamedTuple):
    """A partition column within a load and the expression that derives its value."""

    column: str
    value: Callable[[], Column]


@dataclass(frozen=True)
class Table:
    """A table made up of all its committed loads. Concurrent writers are not supported.

    ``dated_by`` partitions each load by date, and ``split_by`` adds an optional subpartition.
    ``sorted_by`` range-partitions and sorts files by the given columns to enable data skipping.
    Alternatively, ``provisional`` names a boolean partition column flagging rows that the next load
    supersedes, such as ``is_latest``. Those rows are visible only while their load is the latest.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: PartitionSpec | None = None
    split_by: PartitionSpec | None = None
    sorted_by: tuple[str, ...] = ()
    provisional: str | None = None
    own_files: files.CreatedPaths = field(default_factory=files.CreatedPaths)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def marker_folder(self) -> str:
        """Directory of ``<generation>.<load>`` commit markers, each containing its load's name."""
        return f"{self.path}/_commits"

    def loads(self) -> list[Load]:
        """Return the loads committed since the table was last replaced, in sorted order."""
        markers = self._markers()
        return [load for generation, load in markers if generation == markers[-1][0]]

    def has(self, load: Load) -> bool:
        return load in self.loads()

    def exists(self) -> bool:
        return bool(self._markers())

    def next_load(self, source: str) -> Load:
        numbers = [load.number for _, load in self._markers() if load.source == source]
        return Load(source, max(numbers, default=-1) + 1)

    def dates(self, loads: Sequence[Load] | None = None) -> set[date | None]:
        """Return the partition dates of the table, or of ``loads`` if given."""
        folders = self._folders(self.loads()) if loads is None else self._written(loads)
        return set(map(_parse_partition_date, folders))

    def day(self) -> Column:
        """Return the partition date expression, which is null outside the years 1 to 9999."""
        partition_date = self.dated_by.value()
        return F.when(
            F.year(partition_date).between(date.min.year, date.max.year), partition_date
        )

    def dates_of(self, df: DataFrame) -> set[date | None]:
        """Collect the distinct partition dates of ``df``: at most one value per calendar day."""
        return {row[0] for row in df.select(self.day()).distinct().collect()}

    def read(
        self, dates: Dates | None = None, loads: Sequence[Load] | None = None
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written.

        ``dates`` prunes the scan to those partitions. ``loads`` reads the snapshot of those loads.
        """
        folders = self._folders(self.loads() if loads is None else loads)
        if dates is not None:
            folders = [
                folder for folder in folders if _parse_partition_date(folder) in dates
            ]
        return self._scan(folders)

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions for the dates in ``df``."""
        return self.read(self.dates_of(df) if self.exists() else ())

    def read_loads(self, *loads: Load) -> DataFrame:
        """Read the rows written by ``loads``, whether or not they are committed."""
        return self._scan([self._folder(load) for load in loads])

    def read_provisional(self) -> DataFrame:
        """Read the rows that the next load will supersede, scanning only their partition."""
        folders = self._written(self.loads()[-1:])
        return self._scan([folder for folder in folders if folder.endswith("=true")])

    def append(self, df: DataFrame, source: str) -> None:
        self.commit(df, self.next_load(source))

    def commit(self, df: DataFrame, load: Load, replacing: bool = False) -> None:
        """Write and commit ``df`` as ``load``, unless that load is already committed."""
        if not self.has(load):
            self.write(df, load)
            self.mark(load, replacing)

    def replace(self, df: DataFrame, load: Load | None = None) -> None:
        """Atomically overwrite the table with ``df``. A failure leaves existing data intact."""
        self.commit(df, load or self.next_load("build"), replacing=True)

    def write(self, df: DataFrame, load: Load) -> None:
        """Write the data for an uncommitted ``load``, moving aside any earlier attempt's files."""
        folder = self._folder(load)
        if files.exists(self.spark, folder):
            abandoned_path = f"{self.path}/_abandoned-{uuid.uuid4().hex}"
            files.move(self.spark, folder, abandoned_path)
            if folder in self.own_files:
                self.own_files.add(abandoned_path)
        self.own_files.add(folder)

        partition_exprs = {self.dated_by.column: self.day()} if self.dated_by else {}
        if self.split_by:
            partition_exprs[self.split_by.column] = self.split_by.value()
        partition_cols = (
            [self.provisional] if self.provisional else list(partition_exprs)
        )
        df = df.select(self.schema.names).withColumns(partition_exprs)
        if self.sorted_by:
            # Salt with the input partition ID so duplicate rows can span several range partitions.
            sort_cols = [*partition_cols, *self.sorted_by]
            salt = F.spark_partition_id()
            df = df.withColumn("_origin", salt).repartitionByRange(
                *sort_cols, "_origin"
            )
            df = df.drop("_origin").sortWithinPartitions(*sort_cols)
        df.write.parquet(folder, partitionBy=partition_cols)

    def mark(self, load: Load, replacing: bool = False) -> None:
        """Write the commit marker for ``load``, superseding earlier loads if ``replacing``."""
        generation = max((generation for generation, _ in self._markers()), default=0)
        marker = self._marker(generation + 1 if replacing else generation, load)
        files.write_text(self.spark, marker, str(load))
        self.own_files.add(marker)

    def superseded(self) -> list[str]:
        """Return the unreferenced paths that a retention job can safely delete."""
        markers = self._markers()
        loads = self._needed_loads()
        stale_markers = [
            (generation, load) for generation, load in markers if load not in loads
        ]
        abandoned_folders = files.find(self.spark, self.path, "_abandoned-*")
        paths = [f"{self.path}/{name}" for name in abandoned_folders] + self._unread(
            loads
        )
        paths += [self._folder(load) for _, load in stale_markers]
        paths += [self._marker(*marker) for marker in stale_markers]
        return [path for path in paths if files.exists(self.spark, path)]

    def expire(self) -> int:
        """Delete the superseded paths created by this run and return the number of bytes freed.

        Live data is never touched, so this is safe to interrupt.
        """
        return sum(
            self.own_files.remove(self.spark, path) for path in self.superseded()
        )

    def read_files(self) -> DataFrame:
        """Return a zero-column DataFrame with one row per stored row, live or not."""
        patterns = (
            "load=*",
            "_abandoned-*/*",
            "_compacted/load=*",
            "_compacted/_abandoned-*/*",
        )
        matches = [
            name
            for pattern in patterns
            for name in files.find(self.spark, self.path, pattern)
        ]
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{name}" for name in matches)).select()

    def _folder(self, load: Load) -> str:
        return f"{self.path}/load={load}"

    def _marker(self, generation: int, load: Load) -> str:
        return f"{self.marker_folder}/{generation:06d}.{load}"

    def _markers(self) -> list[tuple[int, Load]]:
        names = files.find(self.spark, self.marker_folder, "[0-9]*")
        parts = (name.split(".", 1) for name in names)
        return sorted((int(generation), Load.named(load)) for generation, load in parts)

    def _written(self, loads: Sequence[Load]) -> list[str]:
        """List the directories of ``loads``, oldest first, per date or flag partition if any."""
        partition_col = self.dated_by.column if self.dated_by else self.provisional
        if not partition_col or not loads:
            return [self._folder(load) for load in loads]
        load_names = ",".join(map(str, loads))
        folders = files.find(
            self.spark, self.path, f"load={{{load_names}}}/{partition_col}=*"
        )
        folders.sort(key=lambda folder: Load.named(folder.partition("/")[0]))
        return [f"{self.path}/{folder}" for folder in folders]

    def _folders(self, loads: Sequence[Load]) -> list[str]:
        """Return the live directories in the snapshot defined by ``loads``."""
        provisional_suffix = f"/{self.provisional}=true"
        return [
            folder
            for folder in self._written(loads)
            if not folder.endswith(provisional_suffix)
            or folder == self._folder(loads[-1]) + provisional_suffix
        ]

    def _needed_loads(self) -> list[Load]:
        """Return the loads whose commit markers must be retained."""
        return self.loads()

    def _unread(self, loads: Sequence[Load]) -> list[str]:
        """Return the directories of ``loads`` that the table no longer references."""
        return sorted(set(self._written(loads)) - set(self._folders(loads)))

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        if not self.provisional:
            return self.spark.read.schema(self.schema).parquet(
                *folders, recursiveFileLookup=True
            )
        reader = self.spark.read.schema(
            schemas.schema(self.schema, load=schemas.STRING)
        )
        return (
            reader.option("basePath", self.path)
            .parquet(*folders)
            .select(self.schema.names)
        )


class VersionedTable(Table):
    """A table where each load overwrites its date partitions, or everything if unpartitioned.

    The previous version stays intact while the next is written, which makes updates safe to retry.
    """

    def restate(self, df: DataFrame, dates: Dates, load: Load) -> None:
        """Overwrite the ``dates`` partitions with ``df``, emptying any that it has no rows for."""
        if not self.has(load):
            self.write(df, load)
            for day in dates:
                folder = f"{self.dated_by.column}={day or _NULL_FOLDER}"
                files.make_folder(self.spark, f"{self._folder(load)}/{folder}")
            self.mark(load)

    def _folders(self, loads: Sequence[Load]) -> list[str]:
        if not self.dated_by:
            return self._written(loads[-1:])
        return list(
            {
                _parse_partition_date(folder): folder for folder in self._written(loads)
            }.values()
        )

    def _needed_loads(self) -> list[Load]:
        loads = self.loads()
        load_names = {
            folder.removeprefix(self.path).split("/")[1]
            for folder in self._folders(loads)
        }
        return sorted({*map(Load.named, load_names), *loads[-1:]})


class CompactableTable(Table):
    """A table that is read from a compacted copy plus any loads committed since compaction.

    The copy is overwritten per partition for date-partitioned tables and is append-only otherwise.
    """

    @property
    def compacted(self) -> Table:
        table_cls = VersionedTable if self.dated_by else Table
        return table_cls(
            **vars(self) | {"path": f"{self.path}/_compacted", "split_by": None}
        )

    def uncompacted(self, loads: Sequence[Load]) -> list[Load]:
        """Return the ``loads`` that are not included in the compacted copy."""
        return self._copy_and_rest(loads)[1]

    def switch_to(self, compaction: Load, source_loads: Sequence[Load]) -> None:
        """Commit a written ``compaction`` so that readers use it instead of ``source_loads``."""
        files.write_text(
            self.spark, self._manifest(compaction), "\n".join(map(str, source_loads))
        )
        self.compacted.mark(
            compaction, replacing=self.uncompacted(source_loads) == list(source_loads)
        )

    def _manifest(self, compaction: Load) -> str:
        return f"{self.compacted._folder(compaction)}/_loads"

    def _copy_and_rest(self, loads: Sequence[Load]) -> tuple[list[Load], list[Load]]:
        """Return compactions up to the latest built only from ``loads``, and uncompacted loads."""
        compactions = self.compacted.loads()
        while compactions:
            load_names = files.read_text(
                self.spark, self._manifest(compactions[-1])
            ).splitlines()
            compacted_loads = set(map(Load.named, load_names))
            if compacted_loads <= set(loads):
                return compactions, [
                    load for load in loads if load not in compacted_loads
                ]
            compactions.pop()
        return [], list(loads)

    def _folders(self, loads: Sequence[Load]) -> list[str]:
        compactions, uncompacted_loads = self._copy_and_rest(loads)
        return self.compacted._folders(compactions) + super()._folders(
            uncompacted_loads
        )

    def _unread(self, loads: Sequence[Load]) -> list[str]:
        compactions, uncompacted_loads = self._copy_and_rest(loads)
        compacted_table = self.compacted
        compacted_loads = sorted(set(loads) - set(uncompacted_loads))
        paths = [
            *map(self._folder, compacted_loads),
            *super()._unread(uncompacted_loads),
            *compacted_table.superseded(),
        ]
        if not compactions:
            # The table was replaced after compaction. Markers go first because readers follow them.
            for generation, load in compacted_table._markers():
                paths += [
                    compacted_table._marker(generation, load),
                    compacted_table._folder(load),
                ]
        return list(dict.fromkeys(paths))

    def _scan(self, folders: list[str]) -> DataFrame:
        compacted_folders = {
            folder for folder in folders if folder.startswith(f"{self.compacted.path}/")
        }
        if not self.provisional or not compacted_folders:
            return super()._scan(folders)
        uncompacted_folders = [
            folder for folder in folders if folder not in compacted_folders
        ]
        return self.compacted._scan(sorted(compacted_folders)).union(
            super()._scan(uncompacted_folders)
        )


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_FOLDER else date.fromisoformat(value)
