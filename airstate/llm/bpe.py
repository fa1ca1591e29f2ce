"""Byte-level BPE encoding and decoding of whole documents, without a shuffle.

Each input row produces one output row, including duplicates and rows with a null ``doc_id``. Null
or empty text produces no token ids. Special token strings are encoded as ordinary text.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.columns import select_text_columns
from airstate.llm.rank_queue import Merges
from airstate.llm.tasks import (
    WorkerSingleton,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    text_blocks,
)
from airstate.llm.tokenizing import Tokenizer, WordEncoder

# Pre-tokenization pattern. Merges are applied within each pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteCodec:
    """Encodes and decodes Arrow arrays using a vocabulary that maps byte strings to ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._merges = Merges(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._by_words = WordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._by_words.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        data, byte_offsets = to_byte_buffer(
            self._tokens.take(masked_ids).fill_null("\ufffd".encode())
        )
        return from_byte_buffer(
            data, byte_offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))]
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        pre_tokens = pa.array(map(self._split, words), pa.list_(pa.binary()))
        merged_ids, offsets = self._merges.apply(*to_byte_buffer(pre_tokens.values))
        # A pre-token found in the vocabulary maps directly to its id, even if no merges produce it.
        vocab_ids = pc.index_in(pre_tokens.values, self._tokens)
        ids = pc.if_else(
            vocab_ids.is_valid(),
            pa.ListArray.from_arrays(
                np.arange(len(vocab_ids) + 1), vocab_ids.fill_null(0)
            ),
            pa.ListArray.from_arrays(offsets, merged_ids),
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file. Each line has a Base64 token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks some of the 256 single bytes.")
    return ranks


def load_rank_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a tokenizer from a rank file."""
    ranks = read_ranks(path)
    return Tokenizer(WorkerSingleton(spark, ByteCodec, ranks), max(ranks.values()) + 1)


def encode(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document, returning its ``doc_id`` and token ``ids``.

    If ``round_trip`` is set, also decode the ids into a binary ``decoded`` column in the same pass.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            codec = tokenizer.encoder.get()
            columns = {"doc_id": block["doc_id"], "ids": codec.encode(block["text"])}
            if round_trip:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return select_text_columns(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, returning its ``doc_id`` and ``decoded`` bytes.

    The output is binary because a token sequence may end mid-character. A null list decodes to
    empty bytes, and a null or out-of-vocabulary id decodes to U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = tokenizer.encoder.get().decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids_df = encoded.select(F.col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")
