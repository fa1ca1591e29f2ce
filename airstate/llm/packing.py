"""Pack documents into fixed-size context windows using minimum bin slack (Gupta and Ho, 1999).

A document is split only if it is longer than a window. The resulting pieces are hash-partitioned
into pools of bounded size, and each pool is packed from its length histogram: a bitset subset-sum
search finds the multiset of remaining lengths that leaves the least unused space in a window.

A null or empty text yields only the end token. Every row is packed, including duplicates and rows
with a null ``doc_id``. Ties on length are broken by ``doc_id`` and ``start``, so the result is
independent of input partitioning unless rows that share an id overflow a pool. The rows of such a
skewed pool are redistributed across all pools by row position.
"""

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstate.llm.columns import select_text_columns
from airstate.llm.storage import materialize_to_parquet
from airstate.llm.tasks import (
    MAX_TASKS,
    from_byte_buffer,
    lengths_to_offsets,
    positions_within_runs,
    text_blocks,
)
from airstate.llm.tokenizing import Tokenizer
from airstate.operators.skew import broadcast_if_small

WINDOW = 2048
POOL_PIECES = 20_000


def chunk_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    window: int = WINDOW,
    narrow: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full windows and any remainder.

    Each piece has its ``doc_id``, its ``start`` in the document, its ``length``, the document's
    ``doc_tokens``, and its ``ids`` as little-endian uint32. With ``narrow``, ids are stored as
    uint16 whenever all ids in a text block fit. Only ``pack_sequences`` converts those back.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            ids, offsets = tokenizer.terminated(block["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // window)
            doc_indices = np.repeat(np.arange(len(block)), piece_counts)
            starts = positions_within_runs(piece_counts) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            id_dtype = "<u2" if narrow and ids.max() < 1 << 16 else "<u4"
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": from_byte_buffer(
                        ids.astype(id_dtype), lengths_to_offsets(lengths)
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_text_columns(docs).mapInArrow(chunk_partition, schema)


def pack(
    pieces: DataFrame, window: int = WINDOW, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Pieces need a ``doc_id``, a ``start`` and a ``length`` from 1 to ``window``. All other columns
    are shuffled too, so drop ``ids`` first if you only need the packing plan. Sequence ids are
    interleaved across pools, which leaves a few gaps among the highest ids.
    """
    pieces = materialize_to_parquet(pieces.drop("sequence_id", "offset"))
    null_long = F.lit(None).cast("long")
    schema = pieces.withColumns({"sequence_id": null_long, "offset": null_long}).schema
    return _pack_pools(pieces, window, pool_pieces, lambda pool: pool, schema)


def pack_sequences(
    pieces: DataFrame,
    pad_id: int = 0,
    window: int = WINDOW,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the ``pieces`` it contains.

    For pieces from ``chunk_documents``, the ids match ``assemble(pack(pieces))`` but are shuffled
    only once, because each pool assembles its own sequences. Pieces created with ``narrow`` are
    staged and shuffled without widening, and produce the same 32-bit sequences.
    """
    fields = ["doc_id", "start", "length", "doc_tokens", "offset"]

    def assemble_pool(pool: pa.Table) -> pa.Table:
        offsets = pool["offset"].to_numpy()
        lengths = pool["length"].to_numpy()
        seq_ids, seq_indices = np.unique(
            pool["sequence_id"].to_numpy(), return_inverse=True
        )
        seq_lengths = np.bincount(seq_indices, lengths).astype(np.int64)
        seq_offsets = lengths_to_offsets(
            np.where(np.bitwise_count(seq_lengths) == 1, seq_lengths, window)
        )
        ids = np.full(seq_offsets[-1], pad_id, "<u4")
        for piece, start, length in zip(
            pool["ids"], seq_offsets[seq_indices] + offsets, lengths
        ):
            buffer = piece.as_buffer()
            ids[start : start + length] = np.frombuffer(
                buffer, f"<u{buffer.size // length}"
            )
        sorted_pieces = (
            pool.select(fields)
            .take(np.lexsort([offsets, seq_indices]))
            .to_struct_array()
        )
        piece_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(seq_indices)), sorted_pieces.combine_chunks()
        )
        padded_ids = from_byte_buffer(ids, seq_offsets)
        return pa.table(
            {"sequence_id": seq_ids, "ids": padded_ids, "pieces": piece_lists}
        )

    piece_schema = ", ".join(f"{name}: long" for name in fields)
    schema = f"sequence_id long, ids binary, pieces array<struct<{piece_schema}>>"
    staged = materialize_to_parquet(pieces.select(*fields[:-1], "ids"))
    return _pack_pools(staged, window, pool_pieces, assemble_pool, schema)


def _pack_pools(
    pieces: DataFrame,
    window: int,
    pool_pieces: int,
    finalize_fn: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Pack each pool of the materialized ``pieces``, then apply ``finalize_fn`` to it."""
    n_pools = max(1, -(-pieces.count() // pool_pieces))

    def pack_pool(key: tuple, rows: pa.Table) -> pa.Table:
        pool = pa.Table.from_struct_array(rows["piece"])
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "start")]
        )
        seq_indices, offsets = place_pieces(pool["length"].to_numpy(), window)
        pool = pool.append_column(
            "sequence_id", pa.array(seq_indices * n_pools + key[0].as_py())
        )
        return finalize_fn(pool.append_column("offset", pa.array(offsets)))

    assigned = _in_pools(pieces, n_pools, 2 * pool_pieces)
    by_pool = assigned.repartitionById(min(n_pools, MAX_TASKS), F.col("pool")).groupBy(
        "pool"
    )
    return by_pool.applyInArrow(pack_pool, schema)


def _in_pools(pieces: DataFrame, pools: int, most_pieces: int) -> DataFrame:
    """Assign each ``piece`` to a ``pool`` by hash, redistributing pools larger than ``most_pieces``.

    ``pieces`` must be materialized so that row positions are stable across task retries.
    """
    primary_pool = F.pmod(F.xxhash64("doc_id", "start"), F.lit(pools)).alias("own")
    fallback_pool = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(pools)
    ).alias("spare")
    skewed_pools = (
        pieces.groupBy(primary_pool).count().filter(F.col("count") > most_pieces)
    )
    pool = F.when(F.isnull("count"), F.col("own")).otherwise(F.col("spare"))
    return (
        pieces.select(primary_pool, fallback_pool, F.struct("*").alias("piece"))
        .join(broadcast_if_small(skewed_pools), "own", "left")
        .select(pool.cast("int").alias("pool"), "piece")
    )


def assemble(packed: DataFrame, pad_id: int = 0, window: int = WINDOW) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, ``doc_ids`` and piece ``lengths``.

    A sequence is padded to ``window`` unless its length is already a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("filled")
    )
    pad_length = F.when(F.bit_count("filled") == 1, 0).otherwise(
        window - F.col("filled")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    unpadded_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(unpadded_ids, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def place_pieces(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window index and offset of each piece in a pool. ``lengths`` must be ascending."""
    if not 1 <= lengths[0] <= lengths[-1] <= window:
        raise ValueError(f"Every piece must have from 1 to {window} tokens.")
    remaining = Counter(lengths[::-1].tolist())
    windows = []
    while remaining:
        pattern = find_best_window_fill(remaining, window)
        repeats = min(remaining[length] // count for length, count in pattern.items())
        windows += [sorted(pattern.elements(), reverse=True)] * repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]

    slot_lengths = np.concatenate(windows)
    slot_counts = [len(slots) for slots in windows]
    window_indices = np.repeat(np.arange(len(windows)), slot_counts)
    pool_offsets = lengths_to_offsets(slot_lengths)
    offsets = (
        pool_offsets[:-1]
        - pool_offsets[lengths_to_offsets(slot_counts)[window_indices]]
    )
    order = np.argsort(slot_lengths, kind="stable")
    return window_indices[order], offsets[order]


def find_best_window_fill(length_counts: dict[int, int], window: int) -> Counter:
    """Return the multiset of lengths that best fills a window, given counts by descending length.

    The longest piece is always included (Fleszar and Hindi, 2002). Ties favor the fewest short
    pieces, which later windows need to fill their gaps.
    """
    max_length = next(iter(length_counts))
    capacity = window - max_length
    capacity_mask = (2 << capacity) - 1
    reachable_sums, history = 1, []
    for length, available in length_counts.items():
        if reachable_sums >> capacity:
            break
        if length <= capacity:
            history.append((length, reachable_sums))
            for _ in range(min(available - (length == max_length), capacity // length)):
                reachable_sums |= reachable_sums << length & capacity_mask

    pattern = Counter([max_length])
    target_sum = reachable_sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        while not prev_sums >> target_sum & 1:
            pattern[length] += 1
            target_sum -= length
    return pattern
