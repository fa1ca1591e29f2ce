"""A trigram model shard, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The trigram (w1, w2, w3) is stored under the path (w2, w3, w1). Paths are hash-partitioned by the
bigram (w2, w3), so a single traversal finds the longest known n-gram ending in a token.

Smoothing is hierarchical Dirichlet (MacKay and Peto, 1995): ``P(w | h) = (c(hw) + m P(w | h')) /
(c(h) + m)``, where ``h'`` is the shorter context. A bigram's backoff weight ``m / (c(h) + m)`` is
applied one token early, at the token that completes the bigram (Heafield et al., 2012). Each node
then needs only one quantized value and no cross-shard lookup, and a text's total is unchanged.

That value is relative to the score of an unseen bigram, which factors into one term for the
context's count and one for the word's. A shard therefore needs no data about the words of bigrams
it does not store.

Frequent words have small ids shared by all shards, and rare words have arbitrary negative 64-bit
ids. Each shard maps its rare words to local ids. ``paths`` are arrays of global word ids with the
layout [context, word, prev_context].
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airstate.llm.elias_fano import EliasFano, pack_bits, unpack_bits
from airstate.llm.tasks import resolve_filesystem, run_starts, whole_file

VALUE_BITS = 12

# Reserved ids for the start-of-text and end-of-text tokens. Frequent word ids follow these.
START, END = range(2)

# The quantization code for the value 1 (log10 = 0), a third of the way up the code range.
_ZERO_POINT = (1 << VALUE_BITS) // 3

# Heaps' law exponent: vocabulary size grows roughly as the token count to this power.
_VARIETY = 0.8


def argsort_paths(paths: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``paths`` into trie order."""
    local_ids = _to_local_ids(paths, np.unique(paths[paths < 0]))
    vocab_size = int(local_ids.max(initial=0)) + 1
    if vocab_size**3 >= 1 << 63:
        return np.lexsort(local_ids[::-1])
    return np.argsort(
        (local_ids[0] * vocab_size + local_ids[1]) * vocab_size + local_ids[2]
    )


def _to_local_ids(ids: np.ndarray, rare_ids: np.ndarray) -> np.ndarray:
    """Map to local ids: 0 for unknown words, the sorted ``rare_ids`` from 1, then frequent words."""
    local_ids = ids + (1 + len(rare_ids))
    is_rare = ids < 0
    query_ids = ids[is_rare]
    ranks = np.searchsorted(rare_ids, query_ids, side="right")
    local_ids[is_rare] = (
        ranks * (rare_ids[ranks - 1] == query_ids) if len(rare_ids) else 0
    )
    return local_ids


class Unigrams:
    """Statistics shared by all shards: frequent word ``counts`` and the weights derived from counts.

    Probabilities use add-0.5 smoothing over all known words plus one unknown word.
    """

    def __init__(
        self, counts: np.ndarray, rare_words: int, rare_tokens: int, strength: float
    ):
        self.counts, self._strength = counts, strength
        self.tokens = int(counts[END:].sum()) + rare_tokens
        self._mass = self.tokens + 0.5 * (
            np.count_nonzero(counts[END:]) + rare_words + 1
        )
        # The log10 quantization step, sized to cover any counts in a corpus of this many tokens.
        self.step = np.log10(self._mass + 10) / _ZERO_POINT

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / self._mass

    def prior(
        self, counts: np.ndarray, prev_counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a context's prior weight ``m``, which grows with its expected distinct successors."""
        expected_counts = (
            counts if prev_counts is None else counts * (prev_counts / self._mass)
        )
        return self._strength * (1 + expected_counts) ** _VARIETY

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        """Return ``P(word | context) / P(word)`` for an unseen bigram, given the context's count."""
        prior = self.prior(counts)
        return prior / (counts + prior)

    def quantise(self, values: np.ndarray) -> np.ndarray:
        codes = np.rint(np.log10(values) / self.step) + _ZERO_POINT
        return codes.clip(0, (1 << VALUE_BITS) - 1).astype(np.int64)


class TrieLevel(NamedTuple):
    """The nodes at one trie depth. ``pointers`` holds the offsets of each parent's child range.

    ``words`` stores each node's word id offset by the last value of the previous range, so all
    ranges form one increasing sequence. It starts with a sentinel 0.
    """

    pointers: EliasFano
    words: EliasFano
    values: np.ndarray

    @classmethod
    def of(
        cls, parents: np.ndarray, n_parents: int, words: np.ndarray, codes: np.ndarray
    ):
        """Encode nodes that are sorted by parent and word."""
        pointers = np.append(0, np.cumsum(np.bincount(parents, minlength=n_parents)))
        deltas = np.where(run_starts(parents), words + 1, np.diff(words, prepend=0))
        prefix_sums = np.append(0, np.cumsum(deltas))
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(prefix_sums),
            pack_bits(codes, VALUE_BITS),
        )

    def find(
        self, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching queries and their nodes. Input must be sorted by parent."""
        is_new_parent = run_starts(parents)
        unique_parents = parents[is_new_parent]
        parent_indices = np.cumsum(is_new_parent) - 1
        base = self.words.at(self.pointers.at(unique_parents))[parent_indices]
        positions, is_match = self.words.successor(base + 1 + words)
        matches = np.flatnonzero(
            is_match
            & (positions <= self.pointers.at(unique_parents + 1)[parent_indices])
        )
        return matches, positions[matches] - 1

    def codes(self, nodes: np.ndarray) -> np.ndarray:
        return unpack_bits(self.values, VALUE_BITS, nodes)


class Shard(NamedTuple):
    """The bigram and trigram levels, plus sorted ids and exact counts for the shard's rare words."""

    pairs: TrieLevel
    triples: TrieLevel
    rare_ids: np.ndarray
    rare_counts: np.ndarray

    @classmethod
    def of(cls, paths, counts, rare_ids, rare_counts, unigrams: Unigrams) -> "Shard":
        """Build a shard by smoothing and encoding sorted, distinct ``paths`` and their counts.

        ``paths`` must include all paths for each of its bigrams, and ``rare_ids`` must include
        every rare word in ``paths``.
        """
        word_counts = np.concatenate([[0], rare_counts, unigrams.counts])
        is_new_bigram = run_starts(paths[0]) | run_starts(paths[1])
        parents = np.cumsum(is_new_bigram) - 1
        prev_context = _to_local_ids(paths[2], rare_ids)
        context, word = _to_local_ids(
            paths[:2].compress(is_new_bigram, axis=1), rare_ids
        )
        bigram_counts = np.bincount(parents, counts)
        backoff_probs = (
            unigrams.backoff(word_counts)[context]
            * unigrams.probability(word_counts)[word]
        )
        bigram_probs = (
            backoff_probs
            + bigram_counts / (word_counts + unigrams.prior(word_counts))[context]
        )
        prior = unigrams.prior(word_counts[word], word_counts[context])
        scale = (
            np.where(paths[1][is_new_bigram] == END, 1, prior / (bigram_counts + prior))
            / backoff_probs
        )
        bigram_level = TrieLevel.of(
            context, len(word_counts), word, unigrams.quantise(bigram_probs * scale)
        )
        del bigram_counts, backoff_probs, prior, word

        # A text's first word has only START as context, so it gets no trigram term.
        trigram_terms = (
            counts
            / unigrams.prior(word_counts[context][parents], word_counts[prev_context])
            * (paths[0] != START)
        )
        codes = unigrams.quantise(
            (trigram_terms + bigram_probs[parents]) * scale[parents]
        )
        return cls(
            bigram_level,
            TrieLevel.of(parents, len(context), prev_context, codes),
            rare_ids,
            rare_counts,
        )

    def steps(self, paths: np.ndarray) -> np.ndarray:
        """Return the log10 value of each path's longest match in quantization steps, or 0 if none."""
        context, word, prev_context = _to_local_ids(paths, self.rare_ids)
        codes = np.full(len(word), _ZERO_POINT)
        bigram_matches, nodes = self.pairs.find(context, word)
        codes[bigram_matches] = self.pairs.codes(nodes)
        trigram_matches, nodes = self.triples.find(nodes, prev_context[bigram_matches])
        codes[bigram_matches[trigram_matches]] = self.triples.codes(nodes)
        return codes - _ZERO_POINT

    def counts_of_rare(self, ids: np.ndarray) -> np.ndarray:
        return np.append(0, self.rare_counts)[_to_local_ids(ids, self.rare_ids)]

    def save(self, path: str) -> None:
        """Write the arrays to a single-row Arrow file, which aligns them for memory mapping."""
        row = pa.RecordBatch.from_struct_array(_as_row(self))
        with whole_file(path) as file, pa.ipc.new_file(file, row.schema) as writer:
            writer.write_batch(row)

    @classmethod
    def open(cls, path: str) -> "Shard":
        """Memory-map a local shard, or read it into memory from any other filesystem."""
        fs, path = resolve_filesystem(path)
        file = (
            pa.memory_map(path) if fs.type_name == "local" else fs.open_input_file(path)
        )
        with file:
            return _from_row(
                pa.ipc.open_file(file).get_batch(0).to_struct_array()[0], cls
            )


def _as_row(value) -> pa.Array:
    if isinstance(value, tuple):
        return pa.StructArray.from_arrays(
            [_as_row(field) for field in value], value._fields
        )
    if isinstance(value, np.ndarray):
        return pa.LargeListArray.from_arrays([0, len(value)], value)
    return pa.array([value])


def _from_row(row: pa.Scalar, target_type: type):
    if issubclass(target_type, tuple):
        return target_type(
            *(
                _from_row(row[name], field_type)
                for name, field_type in target_type.__annotations__.items()
            )
        )
    return row.values.to_numpy() if target_type is np.ndarray else row.as_py()
