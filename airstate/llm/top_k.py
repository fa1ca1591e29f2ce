"""Exact top-k inner product search on a bit-sliced index.

Candidates and queries are each hash-partitioned into size-bounded blocks, and every pair of blocks
(a tile) is one task. Neither side is broadcast or collected. A task emits only the top ``k`` rows
per query, regardless of ties.

Vectors of different lengths are treated as zero-padded. Ties are broken by ascending ``vec_id``.
Duplicate candidate rows are kept, while queries that share an id are deduplicated to the smallest
vector. With no queries or no candidates, the result is empty.

Pairs that could overflow 64 bits are multiplied using arbitrary-precision integers. Ranks are
always exact, and a ``score`` is null only if that inner product does not fit in a long.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.bit_slices import SlicedBlock, restore_rows, slice_attributes
from airstate.llm.tasks import MAX_TASKS, positions_within_runs
from airstate.operators.skew import top_k_per_key

# Vector components per block, e.g. 8,192 rows x 64 dimensions. Bounds task memory at any dimension.
BLOCK_COMPONENTS = 1 << 19

# An inner product is encoded as a ``score`` clamped to the long range plus the ``excess`` over it.
# The excess is an order-preserving byte string: one sign byte followed, if nonzero, by enough bytes
# for any inner product of doubles.
_FOUND = ["query_id", "vec_id", "score", "excess"]
_NO_EXCESS = b"\1"
_EXCESS_BYTES = 264


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    The integers are stored as doubles because the largest floats overflow a long. Rows are dropped
    if their id or vector is null, or if any component is null or non-finite.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    vector = F.transform(
        scaled, lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x)).otherwise(x)
    )
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Rows with the query's own id are excluded. Both inputs must be in ``quantise``'s output format.
    """
    unique_queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    index_schema = (
        "ids binary, least binary, slices binary, large_ids binary, large {vector}"
    )
    index, n_index_blocks = _group_into_blocks(
        vectors, block_components, _index_block, index_schema
    )
    query_blocks, n_query_blocks = _group_into_blocks(
        unique_queries,
        block_components,
        _build_query_block,
        "query_ids binary, weights {vector}",
    )

    def assign_tiles(
        blocks: DataFrame, stride: int, n_copies: int, copy_stride: int
    ) -> DataFrame:
        start = F.col("block").cast("long") * stride
        tile_ids = F.sequence(
            start, start + (n_copies - 1) * copy_stride, F.lit(copy_stride)
        )
        n_tasks = min(n_index_blocks * n_query_blocks, MAX_TASKS)
        tiled = blocks.withColumn("tile", F.explode(tile_ids)).drop("block")
        tiled = tiled.withColumn("task", (F.col("tile") % n_tasks).cast("int"))
        return tiled.repartitionById(n_tasks, F.col("task"))

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            yield from _search_tile(tile, k)

    tiles = assign_tiles(index, n_query_blocks, n_query_blocks, 1).join(
        assign_tiles(query_blocks, 1, n_index_blocks, n_query_blocks).hint("merge"),
        ["task", "tile"],
    )
    matches = tiles.mapInArrow(
        search_tiles, "query_id long, vec_id long, score long, excess binary"
    )
    order = [F.desc("score"), F.desc("excess"), "vec_id"]
    ranked = top_k_per_key(matches, ["query_id"], order, k, "rank")
    score = F.when(F.col("excess") == F.lit(_NO_EXCESS), F.col("score"))
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _search_tile(tile: pa.StructScalar, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` per query, separately for a tile's bit-sliced and overflow-prone rows."""
    ids, min_values, slices, large_ids, query_ids = (
        np.frombuffer(tile[name].as_py(), np.int64)
        for name in ("ids", "least", "slices", "large_ids", "query_ids")
    )
    weights = tile["weights"].values.to_numpy().reshape(len(query_ids), -1)
    if len(large_ids):
        large_rows = tile["large"].values.to_numpy().reshape(len(large_ids), -1)
        yield from _top_k_bigint(query_ids, weights, large_ids, large_rows, k)
    if not len(ids):
        return
    slices = slices.view(np.uint64).reshape(-1, len(min_values), -(-len(ids) // 64))
    is_large = _may_overflow(weights)
    if is_large.any():
        rows = restore_rows(min_values, slices, len(ids))
        yield from _top_k_bigint(query_ids[is_large], weights[is_large], ids, rows, k)
    if not is_large.all():
        int64_queries = query_ids[~is_large], weights[~is_large].astype(np.int64)
        matches = [
            *map(
                np.concatenate,
                zip(*SlicedBlock(ids, min_values, slices).top(*int64_queries, k)),
            )
        ]
        yield pa.record_batch(
            [*matches, pa.repeat(_NO_EXCESS, len(matches[0]))], _FOUND
        )


def _may_overflow(matrix: np.ndarray) -> np.ndarray:
    """Flag rows whose squared norm is near or above 2 ** 63.

    The inner product of any two unflagged rows fits in an int64.
    """
    return (
        np.square(matrix.astype(float).clip(-(2.0**32), 2.0**32)).sum(axis=1) >= 2.0**62
    )


def _top_k_bigint(
    query_ids: np.ndarray,
    weights: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows per query using arbitrary-precision integers.

    Rows with the query's own id are excluded. ``ids`` must be sorted.
    """
    dim = min(weights.shape[1], rows.shape[1])
    to_bigint = np.frompyfunc(int, 1, 1)
    rows, matches = to_bigint(rows[:, :dim]), []
    for query_id, query in zip(query_ids, weights[:, :dim]):
        products = rows @ to_bigint(query)
        order = np.argsort(-products, kind="stable")
        for row in order[ids[order] != query_id][:k]:
            matches.append((query_id, ids[row], *_split_score_overflow(products[row])))
    if matches:
        yield pa.record_batch([*map(pa.array, zip(*matches))], _FOUND)


def _split_score_overflow(product: int) -> tuple[int, bytes]:
    score = min(max(product, -(1 << 63)), (1 << 63) - 1)
    if score == product:
        return score, _NO_EXCESS
    sign = b"\2" if product > 0 else b"\0"
    return score, sign + (product - score).to_bytes(_EXCESS_BYTES, signed=True)


def _group_into_blocks(
    vectors: DataFrame,
    block_components: int,
    build_fields: Callable[..., dict],
    schema: str,
) -> tuple[DataFrame, int]:
    """Group vectors into blocks, returning one row per ``block`` and the block count.

    ``build_fields`` builds each row from the block's ids and matrix. In ``schema``, ``{vector}`` is
    a placeholder for the data type of the vector column.
    """
    schema = schema.format(vector=dict(vectors.dtypes)["vector"])
    n_rows, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = max(1, -(-n_rows * (max_dim or 1) // block_components))

    def pack_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        vector_col = block["vector"].combine_chunks()
        lengths = vector_col.value_lengths().to_numpy()
        values = vector_col.flatten().to_numpy()
        matrix = np.zeros((len(block), max(1, lengths.max())), values.dtype)
        matrix[
            np.repeat(np.arange(len(block)), lengths), positions_within_runs(lengths)
        ] = values
        fields = build_fields(block["vec_id"].to_numpy(), matrix)
        return pa.table(
            {"block": [key[0]]} | {name: [value] for name, value in fields.items()}
        )

    # Block assignment does not affect the result. Hashing the vector and partition id as well
    # spreads duplicate ids and duplicate rows across blocks.
    salt = F.xxhash64("vec_id", "vector", F.spark_partition_id())
    block_id = F.pmod(salt, F.lit(n_blocks)).cast("int")
    assigned = vectors.select(block_id.alias("block"), "vec_id", "vector")
    by_block = assigned.repartitionById(
        min(n_blocks, MAX_TASKS), F.col("block")
    ).groupBy("block")
    return by_block.applyInArrow(pack_block, f"block int, {schema}"), n_blocks


def _index_block(ids: np.ndarray, matrix: np.ndarray) -> dict:
    is_large = _may_overflow(matrix)
    int64_rows = matrix[~is_large].astype(np.int64)
    min_values, slices = (
        slice_attributes(int64_rows) if len(int64_rows) else (int64_rows, int64_rows)
    )
    return {
        "ids": ids[~is_large].tobytes(),
        "least": min_values.tobytes(),
        "slices": slices.tobytes(),
        "large_ids": ids[is_large].tobytes(),
        "large": matrix[is_large].ravel(),
    }


def _build_query_block(ids: np.ndarray, matrix: np.ndarray) -> dict:
    return {"query_ids": ids.tobytes(), "weights": matrix.ravel()}
