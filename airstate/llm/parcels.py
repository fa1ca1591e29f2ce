"""Shuffle billions of keys by compressing integer columns into one row, or parcel, per destination.

One Spark row per n-gram would take several times the space and time. Records are instead held in
[column, row] integer arrays whose first column is the key, and a ``kind`` tag identifies the layout.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airstate.llm.tasks import run_starts, splitmix64

PARCELS = "shard int, kind int, rows int, columns int, content binary"

# Maximum number of parcels a task splits its rows into, which keeps parcels large at any scale.
FAN_OUT = 256

_GATHERED_ROWS = 1_000_000
_SUMMED_KEYS = _GATHERED_ROWS // 10


class ShuffleRoute:
    """Routes rows to shards by ``hash_fn(kind, rows)``, which defaults to hashing the key.

    Up to ``FAN_OUT`` shards need one shuffle. Beyond that, keys are first routed to a range of
    shards, and each further shuffle narrows the range by that factor. If it saves a shuffle, routing
    stops at a range of up to ``reach`` shards, which the receiver splits with ``by_shard``.
    """

    def __init__(
        self,
        shards: int,
        hash_fn: Callable = lambda kind, rows: splitmix64(rows[0]),
        reach: int = 1,
    ):
        self._shards = shards
        self._hashed = hash_fn
        self.hops = 1
        while FAN_OUT**self.hops * reach < shards:
            self.hops += 1
        last_span = -(-shards // FAN_OUT**self.hops)
        self._spans = [
            last_span * FAN_OUT**hops_left for hops_left in reversed(range(self.hops))
        ]

    def send(self, kind: int, rows: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Partition rows into one compressed parcel per destination, each sorted by key."""
        destinations = self._shards_of(kind, rows) // self._spans[hop]
        order = np.argsort(rows[0])
        order = order[np.argsort(destinations[order], kind="stable")]
        starts = np.flatnonzero(run_starts(destinations[order]))
        groups = np.split(order, starts)[1:]
        return pa.record_batch(
            {
                "shard": destinations[order[starts]].astype(np.int32),
                "kind": np.full(len(groups), kind, np.int32),
                "rows": np.array([len(group) for group in groups], np.int32),
                "columns": np.full(len(groups), len(rows), np.int32),
                "content": pa.array(
                    [_compress_rows(rows.take(group, 1)) for group in groups],
                    pa.binary(),
                ),
            }
        )

    def forward(self, parcels: DataFrame) -> DataFrame:
        """Apply the intermediate shuffles, leaving the final shuffle to the caller."""
        for hop in range(1, self.hops):
            parcels = shuffle_and_process(
                parcels, lambda _, *args, hop=hop: self.send(*args, hop), PARCELS
            )
        return parcels

    def by_shard(self, kind: int, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(shard_id, rows)`` for each shard that has rows, preserving row order."""
        shard_ids = self._shards_of(kind, rows)
        for shard_id in range(int(shard_ids.min()), int(shard_ids.max()) + 1):
            if (mask := shard_ids == shard_id).any():
                yield shard_id, rows.compress(mask, axis=1)

    def _shards_of(self, kind: int, rows: np.ndarray) -> np.ndarray:
        shard_ids = self._hashed(kind, rows) % self._shards
        return shard_ids.astype(np.min_scalar_type(self._shards))


def plan_aggregation_route(n_keys: int, n_source_shards: int) -> ShuffleRoute:
    """Plan a route for aggregating ``n_keys`` distinct keys from ``n_source_shards`` shards.

    It only needs enough destinations for keys to repeat within each coalesced batch, which takes
    fewer shuffles than one destination per source shard.
    """
    return ShuffleRoute(max(min(n_source_shards, FAN_OUT), -(-n_keys // _SUMMED_KEYS)))


def shuffle_and_process(
    parcels: DataFrame, handler: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Shuffle parcels and call ``handler(shard, kind, rows)`` on batches of bounded size.

    Skewed shards are split across partitions.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (handler(*group) for group in coalesce_parcels(batches))

    shuffled = parcels.hint("rebalance", "shard").sortWithinPartitions("shard", "kind")
    return shuffled.mapInArrow(process_partition, schema)


def coalesce_parcels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Decompress and merge adjacent parcels into ``(shard, kind, rows)`` batches of bounded size."""
    parcels = (
        parcel.as_py() for batch in batches for parcel in batch.to_struct_array()
    )
    for group_key, group in groupby(
        parcels, lambda parcel: (parcel["shard"], parcel["kind"])
    ):
        buffer, row_count = [], 0
        for parcel in group:
            if row_count >= _GATHERED_ROWS:
                yield *group_key, np.hstack(buffer)
                buffer, row_count = [], 0
            buffer.append(_decompress_rows(parcel))
            row_count += parcel["rows"]
        yield *group_key, np.hstack(buffer)


def sum_by_key(*parts: np.ndarray) -> np.ndarray:
    """Group rows by key and sum the other columns. The result is sorted by key."""
    rows = np.hstack(parts)
    order = np.argsort(rows[0])
    starts = np.flatnonzero(run_starts(rows[0][order]))
    sums = (np.add.reduceat(column[order], starts) for column in rows[1:])
    return np.stack([rows[0][order[starts]], *sums])


def _compress_rows(rows: np.ndarray) -> bytes:
    """Delta-encode the keys in place, then compress each column's byte planes with zstd."""
    rows[0, 1:] = np.diff(rows[0])
    codec = pa.Codec("zstd")
    byte_view = rows.view(np.uint8).reshape(*rows.shape, 8)
    return b"".join(
        codec.compress(plane.tobytes()) for column in byte_view for plane in column.T
    )


def _decompress_rows(parcel: dict) -> np.ndarray:
    shape = parcel["columns"], 8, parcel["rows"]
    content = pa.Codec("zstd").decompress(parcel["content"], int(np.prod(shape)))
    rows = np.frombuffer(content, np.uint8).reshape(shape).transpose(0, 2, 1).copy()
    rows = rows.view(np.int64)[..., 0]
    np.cumsum(rows[0], out=rows[0])
    return rows
