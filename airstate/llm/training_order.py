"""Write token ids to pre-shuffled binary shards that a trainer can read sequentially.

Documents are concatenated in ``doc_id`` order, each followed by an end token, and the stream is
split into fixed-length sequences. A keyed permutation assigns each sequence a slot, and each range
of slots is one file of fixed-stride records. The slot number determines the shard and byte offset,
so it is all a reader needs to resume. With unique ids, the output bytes do not depend on input
partitioning.

A null or empty text produces only the end token. Each row is included once, without deduplication.
Rows with a null id come first, and rows that share an id may appear out of id order. An empty table
produces a layout with no shards.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstate.llm.columns import select_text_columns
from airstate.llm.feistel import Permutation
from airstate.llm.storage import create_output_dir, materialize_to_parquet
from airstate.llm.tasks import (
    BLOCK_BYTES,
    from_byte_buffer,
    resolve_filesystem,
    positions_within_runs,
    to_byte_buffer,
    run_starts,
    text_blocks,
    whole_file,
)
from airstate.llm.tokenizing import Tokenizer
from airstate.operators.skew import broadcast_if_small
from airstate.session import materialize
from airstate.sources import files

LAYOUT_FILE = "layout.json"

# Zstandard levels. The staged and the shuffled ids are both on disk while the shards are written.
_STAGED_LEVEL, _SHUFFLED_LEVEL = 7, 3


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. Written last, so it also acts as a completion marker."""

    key: str
    dtype: str
    end_id: int
    tokens: int
    sequence_tokens: int
    shard_sequences: int

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def order(self) -> Permutation:
        return Permutation(self.sequences, self.key)

    def slots_of(self, shard: int) -> range:
        return range(self.sequences)[shard * self.shard_sequences :][
            : self.shard_sequences
        ]


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


def write_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    key: str,
    folder: str | None = None,
    end_id: int | None = None,
    sequence_tokens: int = 4096,
    shard_sequences: int = 4096,
) -> str:
    """Write the shards and their layout to a new directory and return its path.

    ``end_id`` defaults to the first id after the vocabulary and also pads the last sequence. Texts
    are tokenized once. Each task holds one shard in memory, and the token data is never sorted.
    """
    spark = docs.sparkSession
    folder = create_output_dir(spark, folder)
    end_id = tokenizer.vocabulary_size if end_id is None else end_id
    dtype = "<u2" if max(end_id + 1, tokenizer.vocabulary_size) <= 1 << 16 else "<u4"

    encoded = materialize_to_parquet(
        _encode_in_runs(docs, tokenizer, end_id, dtype), _STAGED_LEVEL
    )
    shifts, stream_bytes = _compute_run_shifts(encoded)
    n_tokens = stream_bytes // np.dtype(dtype).itemsize
    layout = ShardLayout(key, dtype, end_id, n_tokens, sequence_tokens, shard_sequences)
    if layout.shards:
        stream = _to_stream_offsets(encoded, shifts)
        ranges = _split_into_slots(stream, layout).repartitionById(
            layout.shards, F.col("shard")
        )
        if (
            _write_shard_partitions(ranges, layout, folder)
            .agg(F.sum("size"))
            .first()[0]
            != stream_bytes
        ):
            raise RuntimeError(
                f"The shards in {folder} do not hold every token exactly once."
            )
    files.write_text(
        spark, f"{folder}/{LAYOUT_FILE}", json.dumps(asdict(layout), indent=2)
    )
    return folder


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    return ShardLayout(**json.loads(files.read_text(spark, f"{folder}/{LAYOUT_FILE}")))


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Seek directly to ``first_slot`` and read the remaining records sequentially.

    Each row has its ``slot``, ``shard``, ``byte_offset``, pre-shuffle ``sequence_id``, ``n_tokens``
    excluding padding, and ``ids`` as raw bytes.
    """
    layout = read_layout(spark, folder)
    batch_size = max(1, BLOCK_BYTES // layout.stride)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            filesystem, path = resolve_filesystem(shard_path(folder, shard))
            shard_slots = layout.slots_of(shard)
            with filesystem.open_input_file(path) as file:
                if file.size() != len(shard_slots) * layout.stride:
                    raise OSError(
                        f"{path} does not have the size that its layout gives."
                    )
                for start in range(
                    max(shard_slots.start, first_slot), shard_slots.stop, batch_size
                ):
                    slots = np.arange(start, min(start + batch_size, shard_slots.stop))
                    offsets = (slots - shard_slots.start) * layout.stride
                    data = np.frombuffer(
                        file.read_at(len(slots) * layout.stride, offsets[0]), "u1"
                    )
                    sequence_ids = layout.order.inverse(slots)
                    remaining_tokens = (
                        layout.tokens - sequence_ids * layout.sequence_tokens
                    )
                    yield pa.record_batch(
                        {
                            "slot": slots,
                            "shard": np.full(len(slots), shard),
                            "byte_offset": offsets,
                            "sequence_id": sequence_ids,
                            "n_tokens": np.minimum(
                                remaining_tokens, layout.sequence_tokens
                            ),
                            "ids": from_byte_buffer(
                                data, np.arange(len(slots) + 1) * layout.stride
                            ),
                        }
                    )

    first_shard = min(first_slot // layout.shard_sequences, layout.shards)
    shards = spark.range(
        first_shard, layout.shards, 1, max(1, layout.shards - first_shard)
    )
    return shards.mapInArrow(
        read_records,
        "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, ids binary",
    )


def _encode_in_runs(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, dtype: str
) -> DataFrame:
    """Tokenize each document into ``ids`` with a byte ``offset`` within its partition (``part``).

    Consecutive doc ids form a ``run``, identified by its start offset. Only runs need sorting.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_bytes = 0
        for block in text_blocks(batches):
            ids, offsets = tokenizer.terminated(block["text"], end_id)
            ids = ids.astype(dtype)
            byte_offsets = encoded_bytes + offsets * ids.itemsize
            doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            rows = np.arange(len(block))
            run_start_idx = np.maximum.accumulate(
                np.where(run_starts(doc_ids - rows), rows, 0)
            )
            yield pa.record_batch(
                {
                    "first_id": doc_ids[run_start_idx],
                    "part": np.full(len(block), partition_id),
                    "run": byte_offsets[run_start_idx],
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "ids": from_byte_buffer(ids, offsets),
                }
            )
            encoded_bytes += ids.nbytes

    schema = "first_id long, part long, run long, offset long, size long, ids binary"
    return select_text_columns(docs).mapInArrow(encode_partition, schema)


def _compute_run_shifts(encoded: DataFrame) -> tuple[DataFrame, int]:
    """Return each run's ``shift`` from partition to stream offsets, and the stream size in bytes.

    Uses a prefix sum over range partitions, collecting only one total per partition to the driver.
    """
    order = ["first_id", "part", "run"]
    run_sizes = (
        encoded.groupBy(order)
        .agg(F.sum("size").alias("size"))
        .repartitionByRange(*order)
    )
    partitioned = materialize(run_sizes.withColumn("slice", F.spark_partition_id()))
    sizes = dict(partitioned.groupBy("slice").sum("size").collect())
    offsets = np.cumsum(
        [0, *(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))]
    )
    running_total = F.sum("size").over(Window.partitionBy("slice").orderBy(order))
    shift = (
        F.get(F.lit(offsets), "slice") + running_total - F.col("size") - F.col("run")
    )
    return partitioned.select("part", "run", shift.alias("shift")), int(offsets[-1])


def _to_stream_offsets(encoded: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return each document's ``ids`` with their byte ``offset`` in the global stream.

    If the corpus is stored in id order, all runs in a partition share a shift, even when filtering
    has left gaps. One default per partition plus any overrides is then small enough to broadcast,
    which avoids shuffling the token ids.
    """
    defaults = broadcast_if_small(
        shifts.groupBy("part").agg(F.min("shift").alias("usual"))
    )
    overrides = (
        shifts.join(defaults, "part")
        .filter(F.col("shift") != F.col("usual"))
        .drop("usual")
    )
    joined = encoded.join(defaults, "part").join(
        broadcast_if_small(overrides), ["part", "run"], "left"
    )
    return joined.select(
        (F.col("offset") + F.coalesce("shift", "usual")).alias("offset"), "ids"
    )


def _split_into_slots(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split the stream at sequence boundaries and assign each chunk a shard and byte offset."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", _SHUFFLED_LEVEL)
        for batch in batches:
            data, offsets = to_byte_buffer(batch["ids"])
            # Merge adjacent rows that are also contiguous in the stream before splitting.
            shifts = batch["offset"].to_numpy() - offsets[:-1]
            start_rows = np.flatnonzero(run_starts(shifts))
            shifts = shifts[start_rows]
            starts = offsets[start_rows] + shifts
            ends = offsets[np.append(start_rows[1:], len(batch))] + shifts
            counts = (ends - 1) // layout.stride - starts // layout.stride + 1
            sequence_ids = np.repeat(
                starts // layout.stride, counts
            ) + positions_within_runs(counts)
            chunk_starts = np.maximum(
                np.repeat(starts, counts), sequence_ids * layout.stride
            )
            chunks = np.split(data, (chunk_starts - np.repeat(shifts, counts))[1:])
            shards, record_idx = np.divmod(
                layout.order.forward(sequence_ids), layout.shard_sequences
            )
            yield pa.record_batch(
                {
                    "shard": shards.astype(np.int32),
                    "place": record_idx * layout.stride + chunk_starts % layout.stride,
                    "size": [len(chunk) for chunk in chunks],
                    "packed": [codec.compress(chunk, asbytes=True) for chunk in chunks],
                }
            )

    return stream.mapInArrow(
        split_batches, "shard int, place long, size long, packed binary"
    )


def _write_shard_partitions(
    ranges: DataFrame, layout: ShardLayout, folder: str
) -> DataFrame:
    """Write each partition to the shard with the same id and return its unpadded byte ``size``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        shard = TaskContext.get().partitionId()
        total_bytes = 0
        n_tokens = len(layout.slots_of(shard)) * layout.sequence_tokens
        buffer = np.full(n_tokens, layout.end_id, layout.dtype).view(np.uint8)
        for batch in batches:
            for offset, size, chunk in zip(
                *batch.drop_columns("shard").to_pydict().values()
            ):
                buffer[offset : offset + size] = np.frombuffer(
                    codec.decompress(chunk, size), "u1"
                )
                total_bytes += size
        with whole_file(shard_path(folder, shard)) as file:
            file.write(buffer)
        yield pa.record_batch({"size": [total_bytes]})

    return ranges.mapInArrow(write_partition, "size long")
