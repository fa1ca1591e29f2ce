"""Hamming similarity self-join of 64-bit fingerprints by the pigeonring principle.

Arrange the segments of a fingerprint in a ring (Qin and Xiao, 2018). If two fingerprints differ in
at most ``t`` bits over ``m`` segments, there is a start segment from which every chain of ``n``
consecutive segments differs in at most ``n * t / m`` bits. This is a much stronger filter than the
pigeonhole principle, which is the case ``n = 1``.

The principle is applied twice. Short chains become bucket keys, so Spark only co-locates candidate
pairs. Within a bucket, longer chains prune candidates before the full Hamming distance is computed.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.tasks import run_starts
from airstate.operators.skew import broadcast_if_small

TILE_SIDE = 1024

# Use longer keys once the expected number of random collisions per fingerprint exceeds this.
_EXPECTED_RANDOM_COLLISIONS = 32


class Ring:
    """A ring of ``max_distance + 1`` segments; a chain of ``n`` may differ in ``n - 1`` bits."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < 32:
            raise ValueError("The distance must be from 0 to 31 bits.")
        self.max_distance = max_distance
        self.segments = max_distance + 1
        bounds = [
            64 * half // (2 * self.segments) for half in range(2 * self.segments + 1)
        ]
        self._halves = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> list[int]:
        """Return the bit masks of a chain, two per segment."""
        return (self._halves * 2)[2 * start : 2 * (start + length)]

    def key_masks(self, length: int) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` pairs that define the bucket keys.

        Each mask covers a chain except for the half-segments allowed to differ. Two fingerprints
        within a chain's distance budgets match on at least one mask for that start segment.
        """
        exclusions = [
            halves
            for halves in combinations(range(2 * length), self.budget(length))
            if all(
                count <= self.budget(half // 2 + 1)
                for count, half in enumerate(halves, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    half
                    for n, half in enumerate(self.chain(start, length))
                    if n not in excluded
                ),
            )
            for start in range(self.segments)
            for excluded in exclusions
        ]

    def key_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length with few random collisions. Any length is exact."""
        for length in range(1, self.segments):
            key_bits = 32 * (length + 1) / self.segments
            if num_fingerprints <= _EXPECTED_RANDOM_COLLISIONS * 2**key_bits:
                return length
        return self.segments

    def close_pairs(self, differences: np.ndarray, start: int) -> np.ndarray:
        """Return the indices of pairs within the budget of every chain from ``start``.

        The last chain checks the full Hamming distance.
        """
        indices = np.arange(len(differences))
        for length in range(2, self.segments + 1):
            distances = np.bitwise_count(
                differences & np.uint64(sum(self.chain(start, length)))
            )
            within_budget = distances <= self.budget(length)
            indices = indices[within_budget]
            differences = differences[within_budget]
        return indices


def find_spanning_edges(
    nodes: DataFrame,
    max_distance: int,
    key_length: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``(node, other)`` edges spanning the graph of fingerprints within ``max_distance``.

    ``nodes`` has one ``node`` per distinct ``fingerprint``. Skewed buckets are split into parts of
    about ``tile_side`` rows, and each pair of parts is compared in its own tile. Each tile emits a
    spanning forest of its matches, so the output grows with the number of fingerprints, not pairs.
    """
    ring = Ring(max_distance)
    masks = ring.key_masks(key_length or ring.key_length(nodes.count()))
    starts = [start for start, _ in masks]
    signed_masks = np.array([mask for _, mask in masks], np.uint64).view(np.int64)
    keyed = nodes.select(
        "node", "fingerprint", F.posexplode(F.lit(signed_masks)).alias("chain", "mask")
    )
    entries = keyed.withColumn("key", keyed.fingerprint.bitwiseAND(keyed.mask)).drop(
        "mask"
    )

    part_counts = entries.groupBy("chain", "key").agg(
        F.ceil(F.count("*") / tile_side).alias("parts")
    )
    skewed_buckets = broadcast_if_small(part_counts.filter(F.col("parts") > 2))
    part_id = F.pmod(F.xxhash64("fingerprint"), "parts")
    tiles = F.transform(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), part_id),
        lambda other: F.least(part_id, other) * F.col("parts")
        + F.greatest(part_id, other),
    )
    tiled = entries.join(skewed_buckets, ["chain", "key"], "left").select(
        "chain",
        "key",
        F.explode(F.ifnull(tiles, F.lit([0]))).alias("tile"),
        "node",
        "fingerprint",
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            for chunk in np.split(
                rows, np.flatnonzero(run_starts(rows[0]))[1:], axis=1
            ):
                chains, _, _, node_ids, fingerprints = chunk
                roots = _link_tiles(
                    fingerprints, _tile_ids(chunk), ring, starts[chains[0]]
                )
                linked = roots != np.arange(len(roots))
                yield pa.record_batch(
                    {"node": node_ids[linked], "other": node_ids[roots[linked]]}
                )

    tile_keys = ["chain", "key", "tile"]
    # Set the partition count so AQE does not coalesce these small but CPU-heavy partitions.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = tiled.repartition(num_partitions, *tile_keys).sortWithinPartitions(
        *tile_keys, "node"
    )
    return sorted_df.mapInArrow(emit_edges, "node long, other long")


def _tile_ids(rows: np.ndarray) -> np.ndarray:
    return np.cumsum(run_starts(rows[0]) | run_starts(rows[1]) | run_starts(rows[2]))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into [column, row] arrays that end on tile boundaries."""
    buffer = np.empty((5, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        tiles = _tile_ids(buffer)
        complete, buffer = np.split(buffer, [np.searchsorted(tiles, tiles[-1])], axis=1)
        if complete.size:
            yield complete
    if buffer.size:
        yield buffer


def _link_tiles(
    fingerprints: np.ndarray, tiles: np.ndarray, ring: Ring, start: int
) -> np.ndarray:
    """Run union-find within each tile and return the lowest index in each entry's component.

    Iteration ``n`` compares entries ``n`` positions apart, which avoids materializing all pairs.
    """
    fingerprints = fingerprints.astype(np.uint64)
    roots = np.arange(len(tiles))
    remaining = np.searchsorted(tiles, tiles, side="right") - roots
    left = roots.copy()
    for step in range(1, remaining.max()):
        left = left[remaining[left] > step]
        matches = left[
            ring.close_pairs(fingerprints[left] ^ fingerprints[left + step], start)
        ]
        while len(matches := matches[roots[matches] != roots[matches + step]]):
            root_pairs = roots[matches], roots[matches + step]
            np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    return roots
