"""NumPy kernels for three sequential algorithms that cannot be written as column expressions.

Spark partitions the data and bounds its size; these functions process one batch at a time. Paths
are concatenated in flat arrays. ``offsets`` holds each path's start index, then the total length.
"""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from airstate.functions.geo import EARTH_RADIUS_KM
from airstate.functions.times import HOUR

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOOK_AHEAD = 64
_BATCHES_PER_SHORTCUT = 100


def _segment_distance(x, y, point_idx, start, end) -> np.ndarray:
    segment_dx = x[end] - x[start]
    segment_dy = y[end] - y[start]
    point_dx = x[point_idx] - x[start]
    point_dy = y[point_idx] - y[start]
    squared_length = segment_dx * segment_dx + segment_dy * segment_dy
    projection = (point_dx * segment_dx + point_dy * segment_dy) / np.where(
        squared_length > 0, squared_length, 1
    )
    fraction = np.clip(projection, 0, 1)
    residual_x = point_dx - fraction * segment_dx
    residual_y = point_dy - fraction * segment_dy
    return np.sqrt(residual_x * residual_x + residual_y * residual_y)


def douglas_peucker(offsets, x, y, tolerance: float) -> np.ndarray:
    """Return a mask of points to keep. Each pass splits the pending segments of all paths at once."""
    keep_mask = np.zeros(len(x), bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    point_idx = np.flatnonzero(~keep_mask)
    path_idx = np.searchsorted(offsets, point_idx, side="right") - 1
    start = offsets[path_idx]
    end = offsets[path_idx + 1] - 1

    while len(point_idx):
        distance = _segment_distance(x, y, point_idx, start, end)
        segment_offsets = np.flatnonzero(np.diff(start, prepend=-1))
        segment_sizes = np.diff(segment_offsets, append=len(point_idx))
        max_distance = np.repeat(
            np.maximum.reduceat(distance, segment_offsets), segment_sizes
        )
        farthest_idx = np.where(distance == max_distance, point_idx, len(x))
        pivot = np.repeat(
            np.minimum.reduceat(farthest_idx, segment_offsets), segment_sizes
        )

        split_mask = max_distance > tolerance
        keep_mask[pivot[split_mask]] = True
        start = np.where(point_idx > pivot, pivot, start)
        end = np.where(point_idx < pivot, pivot, end)
        pending_mask = split_mask & (point_idx != pivot)
        point_idx = point_idx[pending_mask]
        start = start[pending_mask]
        end = end[pending_mask]
    return keep_mask


def find_reachable_fixes(
    offsets, seconds, longitude, latitude, max_kmh: float
) -> np.ndarray:
    """Return a mask of fixes reachable from the last accepted fix without exceeding ``max_kmh``.

    The first fix of a path is always accepted. Consecutive fixes are checked in one vectorized
    pass. A sequential scan runs only after a speed violation, until it finds a reachable fix.
    """
    lon = np.radians(longitude)
    lat = np.radians(latitude)

    def is_reachable(start, end):
        sin_half_dlat = np.sin((lat[end] - lat[start]) / 2)
        sin_half_dlon = np.sin((lon[end] - lon[start]) / 2)
        haversine = (
            sin_half_dlat**2 + np.cos(lat[start]) * np.cos(lat[end]) * sin_half_dlon**2
        )
        distance_km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        return distance_km / ((seconds[end] - seconds[start]) / HOUR) <= max_kmh

    keep_mask = np.ones(len(seconds), bool)
    step_ends = np.delete(np.arange(len(seconds)), offsets[:-1])
    jump_indices = step_ends[~is_reachable(step_ends - 1, step_ends)]
    resume_idx = -1
    for jump_idx, path_end in zip(
        jump_indices, offsets[np.searchsorted(offsets, jump_indices, side="right")]
    ):
        if jump_idx > resume_idx:
            resume_idx = path_end
            for chunk_start in range(jump_idx + 1, path_end, _LOOK_AHEAD):
                reachable_mask = is_reachable(
                    jump_idx - 1,
                    slice(chunk_start, min(chunk_start + _LOOK_AHEAD, path_end)),
                )
                if reachable_mask.any():
                    resume_idx = chunk_start + reachable_mask.argmax()
                    break
            keep_mask[jump_idx:resume_idx] = False
    return keep_mask


def shortcut_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each ``node`` to the minimum ID in its connected component, per bounded batch group."""
    for batch_group in batched(batches, _BATCHES_PER_SHORTCUT):
        edges = pa.Table.from_batches(batch_group)
        node_ids = (
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
            .unique()
            .sort()
        )
        src, dst = (
            pc.index_in(edges[column], node_ids).to_numpy()
            for column in ("node", "root")
        )

        parent = np.arange(len(node_ids))
        while not np.array_equal(parent[src], parent[dst]):
            edge_roots = parent[src], parent[dst]
            np.minimum.at(parent, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while not np.array_equal(parent[parent], parent):
                parent = parent[parent]

        non_root_idx = np.flatnonzero(parent != np.arange(len(node_ids)))
        yield pa.record_batch(
            [node_ids.take(non_root_idx), node_ids.take(parent[non_root_idx])],
            schema=edges.schema,
        )
