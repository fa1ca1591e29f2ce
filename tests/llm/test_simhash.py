import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from airstate.llm import queries, simhash
from airstate.llm.pigeonring import Ring
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples


def plain_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    is_close = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, next_labels := np.where(is_close, labels, len(values)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def test_fingerprints_match_reference_implementation():
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "a b c d e",
        "x y " * 40_000,
        generate_text(0, 300),
    ]:
        assert simhash.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 5), st.sets(st.integers(0, 63), max_size=7))
def test_every_key_length_finds_exactly_the_pairs_within_hamming_distance(
    max_distance, flipped_bits
):
    ring = Ring(max_distance)
    xor_diff = sum(1 << bit for bit in flipped_bits)
    for key_length in range(1, ring.segments + 1):
        starts = {
            start for start, mask in ring.key_masks(key_length) if not xor_diff & mask
        }
        is_match = any(
            len(ring.close_pairs(np.array([xor_diff], np.uint64), start))
            for start in starts
        )
        assert is_match == (len(flipped_bits) <= max_distance)


def test_key_length_grows_with_corpus_size():
    assert [Ring(4).key_length(10**power) for power in (3, 6, 9, 11, 14)] == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("key_length", [1, 3])
def test_skewed_buckets_and_long_chains_match_brute_force(spark, key_length):
    rng, values = random.Random(1), [0, 2**64 - 1]

    def flip_random_bits(value: int, num_bits: int, bit_width: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    for _ in range(150):
        values.append(flip_random_bits(values[-1], rng.choice([4] * 20 + [5]), 64))
    values += [flip_random_bits(0xABCD << 48, 7, 30) for _ in range(400)] + [
        values[9]
    ] * 300
    rng.shuffle(values)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_values)), "doc_id long, fingerprint long"
    )
    groups = simhash.group_fingerprints(
        fingerprints_df, key_length=key_length, tile_side=40
    )
    assert_rows_equal(
        collect_tuples(groups, "doc_id", "component_id"),
        enumerate(reference_components(values, 4)),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 50)
    texts = [
        text + " more",
        text,
        text,
        other_text,
        other_text,
        None,
        "",
        " ",
        "alone",
        other_text,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [3, 1, 2, 4, 4, 5, 6, 7, 8, None])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        collect_tuples(deduplicated_df, "doc_id"), [(1,), (4,), (5,), (8,), (None,)]
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(*sorted(read_texts(data_dir).items()))
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = [ids[i] for i in reference_components(fingerprints, 4)]
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), component_ids
    )
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir), expected)
