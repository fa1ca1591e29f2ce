"""Shared helpers for Python tasks: size-bounded Arrow batches, per-worker state and file I/O."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession

BLOCK_BYTES = 8 << 20

# Cap on the task count. Above it, each task processes several size-bounded groups sequentially.
MAX_TASKS = 100_000


class WorkerSingleton:
    """An object built lazily, once per Python worker, from size-bounded broadcast arguments."""

    def __init__(self, spark: SparkSession, build: Callable, *arguments):
        self._build = build
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def block_bounds(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return row slices that split ``texts`` into blocks of roughly equal byte size.

    A block exceeds ``block_bytes`` by at most the size of its first text.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    n_blocks = -(-sizes.sum() // block_bytes)
    splits = np.searchsorted(
        np.cumsum(sizes), np.arange(1, n_blocks) * sizes.sum() // max(n_blocks, 1)
    )
    return [
        slice(*bounds) for bounds in pairwise(sorted({0, *splits.tolist(), len(texts)}))
    ]


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the byte size of ``text``, regardless of Spark's batch size."""
    for batch in batches:
        for rows in block_bounds(batch["text"], block_bytes):
            yield batch[rows]
            pa.default_memory_pool().release_unused()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, arrow_type=pa.binary()
) -> pa.Array:
    """Build a binary or string array from ``data`` and its ``offsets`` without copying the data."""
    offset_buf = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offset_buf, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and a path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:/{rest}")


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so tasks can safely fail or run twice."""
    filesystem, target = resolve_filesystem(path)
    temp_path = f"{target.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, target)
