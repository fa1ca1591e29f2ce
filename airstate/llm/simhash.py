"""Near-duplicate detection with SimHash (Charikar, 2002), exact for a given Hamming distance.

Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
more than half of the XXH64 hashes of the text's shingles, including repeats. Text shorter than a
shingle is treated as a single shingle. Null, empty or blank text has fingerprint 0, which is
matched like any other.

Fingerprints are deduplicated before the search, so exact duplicates, including repeated rows, add
no search cost. A row with a null ``doc_id`` adds no edges: it gets the component of a document with
the same fingerprint, or null if there is none.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airstate.llm.columns import select_text_columns
from airstate.llm.pigeonring import TILE_SIDE, find_spanning_edges
from airstate.operators.graph import connected_components
from airstate.operators.skew import broadcast_if_small, first_per_key, salted_join
from airstate.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Largest batch of hashes that cannot overflow a 16-bit counter.
_VOTE_BATCH_SIZE = 0xFFFF


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``fingerprint`` as a long."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            values = pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in texts], "int64"
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": values})

    return select_text_columns(docs).mapInArrow(
        hash_partition, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    key_length: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each fingerprint's connected component.

    ``key_length`` and ``tile_side`` tune ``pigeonring.find_spanning_edges`` and do not affect results.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = materialize(nodes.dropna())
    edges = materialize(find_spanning_edges(nodes, max_distance, key_length, tile_side))
    components = nodes.join(
        connected_components(edges, "node", "other"), "node", "left"
    ).select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    grouped = salted_join(fingerprints, components, ["fingerprint"], "left")
    return grouped.select("doc_id", "fingerprint", "component_id")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` without shuffling text."""
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all its columns.

    Ties on id are broken by ascending text. All rows with a null id are kept.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"),
        F.bool_or(groups.doc_id == groups.component_id).alias("stays"),
    )
    affected_ids = materialize(
        id_stats.dropna().filter(~F.col("stays") | (F.col("rows") > 1))
    )
    wrapped = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = wrapped.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = affected_ids.filter("stays")
    if not duplicate_ids.isEmpty():
        candidates = wrapped.join(duplicate_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            first_per_key(candidates, ["doc_id"], ["row.text"])
        )
    return deduplicated.select("row.*")
