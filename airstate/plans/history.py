"""Idempotent store maintenance jobs: backfill, legacy import, compaction and expiration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.operators.cleaning import conform_legacy, curate
from airstate.operators.skew import broadcast_if_small
from airstate.plans.models import compute_control_totals
from airstate.session import materialize, run_concurrently
from airstate.sources.tables import CompactableTable, Load, Table


class CompactionError(RuntimeError):
    """Raised when a compacted copy's row count differs from its source. The copy is not used."""


def backfill(history: Table, raw_df: DataFrame) -> None:
    """Backfill missing history rows from a raw archive."""
    append_missing_rows(history, curate(raw_df), "backfill")


def import_legacy(history: Table, legacy_df: DataFrame) -> None:
    """Import missing history rows from legacy snapshots with schema drift."""
    append_missing_rows(history, conform_legacy(legacy_df), "legacy")


def append_missing_rows(history: Table, incoming_df: DataFrame, source: str) -> None:
    """Append rows missing from the history. Rows have no key, so duplicates count individually.

    Polls are compared by checksum first. Only mismatched polls are compared row by row.
    """
    if history.exists():
        existing_df = history.read_dates_of(incoming_df)
        checksums_df = materialize(
            _poll_checksums(incoming_df, "offered").join(
                _poll_checksums(existing_df, "held"), "poll"
            )
        )
        join_condition = F.xxhash64("extracted_at") == F.col("poll")
        mismatched_polls_df = broadcast_if_small(
            checksums_df.filter(checksums_df.offered != checksums_df.held).select(
                "poll"
            )
        )
        incoming_subset_df, existing_subset_df = (
            df.join(mismatched_polls_df, join_condition, "left_semi")
            for df in (incoming_df, existing_df)
        )
        unmatched_df = incoming_df.join(
            broadcast_if_small(checksums_df.select("poll")), join_condition, "left_anti"
        )
        incoming_df = unmatched_df.union(
            incoming_subset_df.exceptAll(existing_subset_df)
        )
    history.append(incoming_df, source)


def _poll_checksums(curated_df: DataFrame, output_col: str) -> DataFrame:
    row_hash = F.xxhash64(*curated_df.columns, *map(F.isnull, curated_df.columns)).cast(
        "decimal(20)"
    )
    grouped = curated_df.groupBy(F.xxhash64("extracted_at").alias("poll"))
    return grouped.agg(
        F.struct(F.count("*").alias("rows"), F.sum(row_hash).alias("sum")).alias(
            output_col
        )
    )


def compact(table: CompactableTable) -> list[date | None]:
    """Compact each date that has new loads into a few large files, and return those dates.

    Adaptive query execution sizes the files: it coalesces a small date partition into one file and
    splits a large one across tasks. Readers switch to the new files atomically, after each date's
    row count has been verified. The old files are retained and listed by ``table.superseded()``.
    """
    loads = table.loads()
    dates = table.dates(table.uncompacted(loads))
    if dates:
        _write_compacted_copy(
            table, table.read(dates, loads), table.day(), holding=loads
        )
    return sorted(dates, key=str)


def compact_finalized_loads(table: CompactableTable) -> list[Load]:
    """Compact the staging or alert mart rows whose flags are final, and return their loads.

    This covers every load except the latest. Previously compacted rows are not rewritten.
    """
    finalized_loads = table.loads()[:-1]
    pending_loads = table.uncompacted(finalized_loads)
    if pending_loads:
        finalized_df = table.read_loads(*pending_loads).filter(
            ~F.col(table.provisional)
        )
        _write_compacted_copy(
            table, finalized_df, F.col(table.provisional), holding=finalized_loads
        )
    return pending_loads


def expire(tables: Sequence[Table]) -> DataFrame:
    """Delete files in ``tables`` that this run wrote and superseded, then return control totals.

    The totals include ``rows_in_files`` (visible to readers or not) and ``freed_bytes``. Files
    from earlier runs are retained and listed by each table's ``superseded()``.
    """
    freed_bytes_by_table = {table.name: table.expire() for table in tables}
    return compute_control_totals(
        tables,
        rows_in_files=lambda table: F.lit(table.read_files().count()),
        freed_bytes=lambda table: F.lit(freed_bytes_by_table[table.name]),
    )


def _write_compacted_copy(
    table: CompactableTable,
    source_df: DataFrame,
    partition_col: Column,
    holding: Sequence[Load],
) -> None:
    compaction_load = table.compacted.next_load("compaction")
    # Sorted tables are range-partitioned on write, so they skip the rebalance.
    rebalanced_df = source_df.withColumn("part", partition_col).hint(
        "rebalance", "part"
    )
    output_df = source_df if table.sorted_by else rebalanced_df
    expected_counts, _ = run_concurrently(
        table.spark,
        lambda: _count_rows_per_partition(source_df, partition_col),
        lambda: table.compacted.write(output_df, compaction_load),
    )
    actual_counts = _count_rows_per_partition(
        table.compacted.read_loads(compaction_load), partition_col
    )
    if actual_counts != expected_counts:
        raise CompactionError(
            f"Wrote {actual_counts} rows instead of {expected_counts}"
        )
    table.switch_to(compaction_load, holding)


def _count_rows_per_partition(df: DataFrame, partition_col: Column) -> dict:
    return dict(df.groupBy(partition_col).count().collect())
