"""Per-key time series that never send the full history of a hot key to a single task.

Ordinary keys are shuffled once, and every later step is a window that reuses the same sort. Hot
keys, detected by row count, get the same result from a different plan: they are deduplicated before
the shuffle and partitioned into blocks of a few hours that exchange only a summary row.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airstate import schemas
from airstate.functions import times
from airstate.operators.skew import first_per_key, split_hot_keys
from airstate.session import materialize

BLOCK_SECONDS = 6 * times.HOUR

# Each carry() reads the hot-key points twice, so without checkpoints the work grows exponentially.
CARRIES_PER_CHECKPOINT = 2


@dataclass(frozen=True)
class Timelines:
    """Time series points, unique by ``key`` and ``time``. ``hot`` is None if no key is hot."""

    key: str
    time: str
    ordinary: DataFrame
    hot: DataFrame | None
    backwards: bool = False
    carries: int = 0

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, time: str, max_rows: int | None = None
    ) -> Self:
        """Build timelines by deduplicating on ``key`` and ``time``, which must not be null.

        Keeps the row that sorts first by the remaining columns, left to right with nulls last.
        A key with more than ``max_rows`` rows is hot.
        """
        tiebreakers = [
            F.asc_nulls_last(name) for name in rows.columns if name not in (key, time)
        ]
        ordinary, hot = split_hot_keys(rows, key, max_rows)
        previous_time = F.lag(time).over(
            Window.partitionBy(key).orderBy(time, *tiebreakers)
        )
        flagged = ordinary.withColumn(
            "_is_first", ~F.col(time).eqNullSafe(previous_time)
        )
        return cls(
            key,
            time,
            flagged.filter("_is_first").drop("_is_first"),
            (
                None
                if hot is None
                else first_per_key(hot, [key, time], [time, *tiebreakers])
            ),
        )

    def points(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def reversed(self) -> Self:
        """Reverse the sort order. In descending order, "previous" means later in time."""
        return replace(self, backwards=not self.backwards)

    def filter(self, condition: Column | str) -> Self:
        return self._each(lambda points: points.filter(condition))

    def with_columns(self, **columns: Column) -> Self:
        return self._each(lambda points: points.withColumns(columns))

    def with_previous(self, *columns: str) -> Self:
        """Add ``previous``: the previous point's time and ``columns``, regardless of the gap."""
        return self.carry(previous=F.struct(self.time, *columns))

    def with_run_start(self, continues: Column, name: str = "start_time") -> Self:
        """Add each run's start time. A run starts wherever ``continues`` is false or null."""
        run_start = F.when(~continues.eqNullSafe(True), F.col(self.time))
        return self.carry(**{name: run_start}).with_columns(
            **{name: F.coalesce(run_start, name)}
        )

    def carry(self, **values: Column) -> Self:
        """Add each named expression's last non-null value over the key's preceding points."""
        window = self._in_order(self.time, self.key)
        last_values = {
            name: _last_before(value, window) for name, value in values.items()
        }
        hot = None if self.hot is None else self._carry_across_blocks(values)
        ordinary = self.ordinary.withColumns(last_values)
        return replace(self, ordinary=ordinary, hot=hot, carries=self.carries + 1)

    def _carry_across_blocks(self, values: Mapping[str, Column]) -> DataFrame:
        """Carry values forward within each block, falling back to those of preceding blocks."""
        block_keys = [self.key, "_block"]
        points = self.hot.withColumn("_block", _block(self.hot, self.time))
        if self.carries % CARRIES_PER_CHECKPOINT == 0:
            points = materialize(points)

        def last_non_null(value: Column) -> Column:
            last_by = F.min_by if self.backwards else F.max_by
            return last_by(value, F.when(value.isNotNull(), F.col(self.time)))

        key_window = self._in_order("_block", self.key)
        block_window = self._in_order(self.time, *block_keys)
        summaries = points.groupBy(*block_keys).agg(
            *(last_non_null(v).alias(name) for name, v in values.items())
        )
        carryover = F.struct(
            *(_last_before(F.col(name), key_window).alias(name) for name in values)
        )
        last_values = {
            name: F.coalesce(
                _last_before(value, block_window), F.col("_handed_on")[name]
            )
            for name, value in values.items()
        }
        joined = points.join(
            summaries.select(*block_keys, carryover.alias("_handed_on")), block_keys
        )
        return joined.withColumns(last_values).drop("_block", "_handed_on")

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        hot = None if self.hot is None else transform(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot)

    def _in_order(self, column: str, *keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            F.desc(column) if self.backwards else column
        )


def _last_before(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _block(points: DataFrame, time: str) -> Column:
    is_timestamp = points.schema[time].dataType == schemas.TIMESTAMP
    seconds = times.epoch_seconds(F.col(time)) if is_timestamp else F.col(time)
    return F.floor(seconds / BLOCK_SECONDS)


def with_overlapping_blocks(points: DataFrame, time: str, reach: int) -> DataFrame:
    """Add ``block``, replicating points near a boundary so that per-block windows can span it.

    Each point's own block includes all points within ``reach`` seconds of it. ``is_copy`` marks the
    replicated rows to drop after applying the window.
    """
    seconds = F.col(time).cast("double")
    first, last = (
        F.floor((seconds + offset) / BLOCK_SECONDS) for offset in (-reach, reach)
    )
    replicated = points.withColumn("block", F.explode(F.sequence(first, last)))
    return replicated.withColumn("is_copy", F.col("block") != _block(points, time))


def poll_window(newest_first: bool = False) -> WindowSpec:
    """Return a global window ordered by poll time, for tables aggregated to one row per poll.

    A single partition is safe because such tables grow by 144 rows a day regardless of traffic.
    """
    return Window.orderBy(F.desc("extracted_at") if newest_first else "extracted_at")
