import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from airstate.llm import packing, queries, tokenizing
from airstate.llm.storage import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
    encode_words,
)
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def tokenizer(spark):
    return tokenizing.load_json_tokenizer(
        spark, resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )


def validate_plan_and_get_padding(chunks: list[tuple], texts: dict) -> float:
    """Assert that each token is in exactly one chunk and sequences have no gaps; return the padding ratio."""
    token_ids = {
        doc_id: np.array(encode_words(text), "<u4") for doc_id, text in texts.items()
    }
    covered_tokens = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(chunks):
        assert start == covered_tokens[doc_id] and doc_tokens == len(token_ids[doc_id])
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        covered_tokens[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert covered_tokens == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(sequence_lengths.values()) <= 2048
    return 1 - sequence_lengths.total() / (2048 * len(sequence_lengths))


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_window_fill_is_optimal_given_longest_chunk(lengths):
    longest, *rest = lengths = sorted(lengths, reverse=True)
    subset_sums = {
        sum(subset)
        for size in range(len(lengths))
        for subset in combinations(rest, size)
    }
    selected = packing.find_best_window_fill(Counter(lengths), 30)
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        longest + total for total in subset_sums if longest + total <= 30
    )


def test_minimum_slack_uses_fewer_windows_than_first_fit():
    windows, _ = packing.place_pieces(np.array([3, 3, 3, 3, 4, 4]), 10)
    assert windows.max() == 1


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("aSt'le <|>.\n\t1éΣ\u0301\u0338\xa0\u2003\x1c", max_size=30), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    ids, _ = tokenizer.terminated(pa.array(texts, pa.string()), 1)
    assert ids.tolist() == [
        token_id for text in texts for token_id in encode_words(text)
    ]


def test_context_dependent_tokenizer_encodes_full_text(spark, tmp_path):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    hf_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    hf_tokenizer.save(path := str(tmp_path / "prefixed.json"))
    ids, _ = tokenizing.load_json_tokenizer(spark, path).terminated(
        pa.array(["Yes, sir."]), 0
    )
    assert ids.tolist() == [*hf_tokenizer.encode("Yes, sir.").ids, 0]


def test_edge_case_rows_are_packed_without_token_loss(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).coalesce(2)
    validate_plan_and_get_padding(
        collect_tuples(queries.packing_plan(docs)), dict(enumerate(EDGE_CASE_TEXTS))
    )
    assert queries.packing_plan(docs.limit(0)).isEmpty()


def test_pools_assemble_into_padded_sequences_regardless_of_partitioning(
    spark, tokenizer
):
    texts = [generate_text(seed, seed % 23) for seed in range(60)] + [
        "twice",
        "twice",
        "nameless",
    ]
    docs = documents(spark, texts, [*range(61), 60, None]).coalesce(1)
    chunks = packing.chunk_documents(docs, tokenizer, 1, window=32)
    packed = packing.pack(chunks, window=32, pool_pieces=30)
    assert_rows_equal(
        packing.pack(chunks.repartition(5), window=32, pool_pieces=30), packed
    )

    expected = defaultdict(bytes)
    for sequence_id, _, ids in sorted(
        collect_tuples(packed, "sequence_id", "offset", "ids")
    ):
        expected[sequence_id] += ids
    assert sum(map(len, expected.values())) == 4 * sum(
        len(encode_words(text)) for text in texts
    )
    for sequence_id, ids in collect_tuples(
        packing.assemble(packed, 9, window=32), "sequence_id", "ids"
    ):
        content = expected.pop(sequence_id)
        pad_length = 0 if len(content).bit_count() == 1 else 32 - len(content) // 4
        assert ids == content + b"\x09\0\0\0" * pad_length
    assert not expected
    assert_rows_equal(
        packing.pack_sequences(chunks, 9, window=32, pool_pieces=30).select(
            "sequence_id", "ids"
        ),
        packing.assemble(packed, 9, window=32).select("sequence_id", "ids"),
    )


@pytest.mark.parametrize("end_id, id_bytes", [(1, 2), (65_535, 2), (65_536, 4)])
def test_narrow_token_dtype_produces_identical_sequences(
    spark, tokenizer, end_id, id_bytes
):
    docs = documents(
        spark, [generate_text(seed, seed % 23) for seed in range(40)]
    ).coalesce(2)
    wide_chunks = packing.chunk_documents(docs, tokenizer, end_id, window=32)
    narrow_chunks = packing.chunk_documents(
        docs, tokenizer, end_id, window=32, narrow=True
    )
    assert all(
        len(ids) == id_bytes * length
        for ids, length in collect_tuples(narrow_chunks, "ids", "length")
    )
    actual, expected = (
        packing.pack_sequences(chunks, 70_000, window=32, pool_pieces=30).orderBy(
            "sequence_id"
        )
        for chunks in (narrow_chunks, wide_chunks)
    )
    assert actual.collect() == expected.collect()


def test_corpus_is_staged_and_shuffled_at_two_bytes_per_token(spark, monkeypatch):
    original_in_pools = packing._in_pools
    captured = []
    monkeypatch.setattr(
        packing,
        "_in_pools",
        lambda *args: captured.append(args[0]) or original_in_pools(*args),
    )
    queries.packing_plan(documents(spark, EDGE_CASE_TEXTS).coalesce(2))
    shuffled_bytes = sum(len(ids) for ids, in collect_tuples(captured[0], "ids"))
    assert shuffled_bytes == 2 * sum(
        len(encode_words(text)) for text in EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_skewed_doc_id_does_not_overfill_pools(spark, hot_id):
    doc_id_expr = f"IF(id % 3 = 0, {hot_id}, id) AS doc_id"
    chunks = spark.range(0, 3_000, 1, 2).selectExpr(
        doc_id_expr, "0L AS start", "8L AS length"
    )
    packed = packing.pack(chunks, window=32, pool_pieces=100).toArrow()
    assert_rows_equal(collect_tuples(packed, "doc_id", "start", "length"), chunks)
    positions = collect_tuples(packed, "sequence_id", "offset")
    assert len(set(positions)) == 3_000 and {offset for _, offset in positions} == {
        0,
        8,
        16,
        24,
    }
    assert (
        max(Counter(sequence_id % 30 for sequence_id, _ in positions).values()) <= 200
    )


def test_corpus_packs_with_under_one_percent_padding(spark, data_dir):
    plan = collect_tuples(queries.packed_pieces(spark, data_dir))
    assert validate_plan_and_get_padding(plan, read_texts(data_dir)) < 0.01
