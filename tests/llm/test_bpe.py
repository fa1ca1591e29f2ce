import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstate.llm import bpe, queries, tokenizing
from airstate.llm.rank_queue import NO_MERGE, RankQueue
from airstate.llm.storage import resolve_tokenizer_path
from airstate.llm.tasks import block_bounds
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    byte_encoding,
    documents,
    build_encoding,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples


@pytest.fixture(scope="module")
def codec() -> bpe.ByteCodec:
    return bpe.ByteCodec(
        bpe.read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.load_rank_tokenizer(
        spark, resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
    )


def test_rank_queue_pops_whole_buckets_in_ascending_rank_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, NO_MERGE, 0, 64, 4096]), np.arange(6))
    popped = []
    while queue:
        rank, bucket = queue.pop()
        popped.append((rank, sorted(bucket)))
    assert popped == [(0, [3]), (64, [1, 4]), (4096, [5]), (299_999, [0])]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ast'le Z.\n\t1é日\xa0\u2003\u3000\x1c\x85—!", max_size=30), max_size=6
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [byte_encoding().encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(25))
def test_merges_lowest_rank_then_leftmost_with_random_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(chars)
        for size in range(2, 6)
        for chars in itertools.product(b"ab", repeat=size)
    ]
    vocabulary = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 40)
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    texts = [
        "".join(rng.choices("aaab"[seed % 3 :], k=rng.randint(1, 40)))
        for _ in range(200)
    ]
    expected = build_encoding(ranks).encode_ordinary_batch(texts)
    assert bpe.ByteCodec(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_million_byte_pre_token_round_trips(codec):
    text = "".join(filter(str.isalpha, generate_text(0, 220_000)))
    ids = codec.encode(pa.array([text, text[:30_000]]))
    assert ids[1].as_py() == byte_encoding().encode_ordinary(text[:30_000])
    assert codec.decode(ids)[0].as_py() == text.encode()


def test_full_word_cache_does_not_affect_encoding(codec, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2_000)
    for seed in range(4):
        text = generate_text(seed, 500)
        assert codec.encode(pa.array([text]))[
            0
        ].as_py() == byte_encoding().encode_ordinary(text)


def test_blocks_cover_all_rows_and_have_bounded_size():
    texts = pa.array(["x" * size for size in [0, 50, 3, 400, 0, 60, 60, 60, 1]])
    blocks = [texts[row_slice].to_pylist() for row_slice in block_bounds(texts, 100)]
    assert sum(blocks, []) == texts.to_pylist()
    assert all(sum(map(len, block[1:])) <= 100 for block in blocks)


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer):
    doc_ids = [None, 7, 7, *range(len(EDGE_CASE_TEXTS) - 3)]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, doc_ids)
    ).coalesce(2)
    encoded = bpe.encode(docs, tokenizer)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert_rows_equal(
        encoded, zip(doc_ids, map(byte_encoding().encode_ordinary, texts))
    )
    assert_rows_equal(
        bpe.decode(encoded, tokenizer), zip(doc_ids, map(str.encode, texts))
    )
    assert "Exchange" not in get_executed_plan(encoded)
    assert bpe.encode(docs.limit(0), tokenizer).isEmpty()


def test_unknown_ids_decode_to_replacement_character(codec):
    letter_id = byte_encoding().encode_single_token("a")
    ids = pa.array([None, [letter_id, None, -1, 60_000]], tokenizing.IDS)
    assert codec.decode(ids).to_pylist() == [b"", "a\ufffd\ufffd\ufffd".encode()]


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, data_dir):
    expected = []
    for doc_id, text in read_texts(data_dir).items():
        ids = byte_encoding().encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(collect_tuples(queries.bpe_round_trip(spark, data_dir)), expected)
