import zlib
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from airstate.llm import bpe, queries, training_order
from airstate.llm.feistel import Permutation
from airstate.llm.storage import resolve_tokenizer_path
from airstate.llm.tasks import text_blocks
from airstate.operators.skew import broadcast_if_small
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    byte_encoding,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples

END = 50_256


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.load_rank_tokenizer(
        spark, resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
    )


def build_sequences(
    texts, seq_len: int, end_id: int = END, dtype: str = "<u2"
) -> np.ndarray:
    ids = [
        token_id
        for text in texts
        for token_id in [*byte_encoding().encode_ordinary(text or ""), end_id]
    ]
    return np.array(ids + [end_id] * (-len(ids) % seq_len), dtype).reshape(-1, seq_len)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_slots_form_an_invertible_permutation(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices)
    assert np.array_equal(permutation.inverse(slots), indices)


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    slots_a, slots_b = (Permutation(len(indices), key).forward(indices) for key in "ab")
    correlations = np.corrcoef([indices, slots_a, np.roll(slots_a, 1), slots_b])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_shards_store_sequences_in_slot_order_and_resume_mid_shard(
    spark, tokenizer, tmp_path
):
    texts = EDGE_CASE_TEXTS + [generate_text(seed, 80) for seed in range(30)]
    ids = [None, *range(-3, 17), *range(100, 300, 10)]
    docs = with_conflicting_columns(documents(spark, texts, ids)).repartition(
        2, "doc_id"
    )
    shard_dir = training_order.write_shards(
        docs,
        tokenizer,
        "k",
        str(tmp_path / "a b"),
        sequence_tokens=64,
        shard_sequences=150,
    )
    expected = build_sequences(texts, 64)
    paths = sorted(Path(shard_dir).glob("*.bin"))
    written = np.concatenate([np.fromfile(path, "<u2") for path in paths]).reshape(
        -1, 64
    )
    slots = Permutation(len(expected), "k").forward(np.arange(len(expected)))
    assert np.array_equal(written[slots], expected) and len(written) == len(expected)
    assert {path.stat().st_size for path in paths[:-1]} == {150 * 64 * 2}

    resumed_df = training_order.read_shards(spark, shard_dir, first_slot=170)
    remaining_rows = [
        (slot, written[slot].tobytes()) for slot in range(170, len(written))
    ]
    assert collect_tuples(resumed_df, "slot", "ids") == remaining_rows
    with pytest.raises(FileExistsError):
        training_order.write_shards(docs, tokenizer, "k", shard_dir)


def test_non_contiguous_ids_broadcast_one_row_per_task(spark, tokenizer, monkeypatch):
    broadcast_row_counts = []

    def spy_on_broadcast(df):
        broadcast_row_counts.append(df.count())
        return broadcast_if_small(df)

    monkeypatch.setattr(training_order, "broadcast_if_small", spy_on_broadcast)
    monkeypatch.setattr(
        training_order, "text_blocks", partial(text_blocks, block_bytes=2_000)
    )
    texts = [generate_text(seed, 20) for seed in range(200)]
    docs = documents(spark, texts, range(0, 600, 3))
    sorted_docs = docs.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    shard_dir = training_order.write_shards(
        sorted_docs, tokenizer, "k", sequence_tokens=64
    )
    records = sorted(
        collect_tuples(
            training_order.read_shards(spark, shard_dir), "sequence_id", "ids"
        )
    )
    assert b"".join(ids for _, ids in records) == build_sequences(texts, 64).tobytes()
    assert sum(broadcast_row_counts) == 3


def test_shards_support_duplicate_rows_and_32_bit_token_ids(spark, tokenizer):
    docs = documents(spark, ["again"] * 3, [4, 4, 4]).coalesce(1)
    shard_dir = training_order.write_shards(
        docs, tokenizer, "k", end_id=70_000, sequence_tokens=4
    )
    records = sorted(
        collect_tuples(
            training_order.read_shards(spark, shard_dir), "sequence_id", "ids"
        )
    )
    expected = build_sequences(["again"] * 3, 4, 70_000, "<u4")
    assert b"".join(ids for _, ids in records) == expected.tobytes()


def test_empty_input_produces_no_shards(spark, tokenizer):
    shard_dir = training_order.write_shards(documents(spark, []), tokenizer, "k")
    assert training_order.read_layout(spark, shard_dir).shards == 0
    assert training_order.read_shards(spark, shard_dir).isEmpty()


def test_shuffled_shards_query_returns_every_sequence(spark, data_dir):
    expected = build_sequences(
        [text for _, text in sorted(read_texts(data_dir).items())], 4096
    )
    actual = collect_tuples(
        queries.shuffled_shards(spark, data_dir), "sequence_id", "ids_crc32"
    )
    assert_rows_equal(actual, enumerate(map(zlib.crc32, expected)))
