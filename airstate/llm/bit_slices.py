"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, 2001) for one block of rows.

A column of unsigned integers is stored as an array of bitmaps: the first axis is the bit position,
least significant first, and the last axis packs one bit per row into 64-bit words. Intermediate
axes batch multiple columns so they can be added in one vectorized operation.
"""

from collections.abc import Iterator

import numpy as np

_ATTRIBUTES_PER_GROUP = 8
_QUERY_BATCH_SIZE = 16


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into zero-padded 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    words[..., : packed.shape[-1]] = packed
    return words.view("<u8")


def slice_attributes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each attribute's minimum and the slices [bit, attribute, word] of offsets from it."""
    minimums = vectors.min(axis=0)
    offsets = (vectors - minimums).T
    bit_width = max(1, int(offsets.max()).bit_length())
    return minimums, np.stack(
        [pack_bitmaps(offsets >> bit & 1) for bit in range(bit_width)]
    )


def restore_rows(least: np.ndarray, slices: np.ndarray, num_rows: int) -> np.ndarray:
    """Reconstruct the first ``num_rows`` vectors from the output of ``slice_attributes``."""
    bits = np.unpackbits(slices.view(np.uint8), axis=-1, bitorder="little")[
        ..., :num_rows
    ]
    return least + sum(
        plane.T.astype(np.int64) << bit for bit, plane in enumerate(bits)
    )


def add(left: np.ndarray, right: np.ndarray, shift: int = 0) -> np.ndarray:
    """Compute ``left + (right << shift)`` by ripple carry. ``left`` must not be the wider term."""
    result = np.empty((shift + len(right) + 1, *left.shape[1:]), np.uint64)
    result[:shift] = left[:shift]
    carry = np.zeros_like(left[0])
    for bit, right_plane in enumerate(right, shift):
        left_plane = left[bit] if bit < len(left) else 0
        partial_sum = left_plane ^ right_plane
        np.bitwise_xor(partial_sum, carry, out=result[bit])
        carry &= partial_sum
        carry |= left_plane & right_plane
    result[-1] = carry
    return result


class SlicedBlock:
    """A bit-sliced block of rows, sorted by id, that can be scored against any weights.

    Subset sums are precomputed for each group of eight attributes. Each bit position of a query's
    weights then needs one lookup per group instead of summing the attributes again.
    """

    def __init__(self, ids: np.ndarray, least: np.ndarray, slices: np.ndarray):
        self._ids, self._least = ids, least
        slices = np.pad(
            slices, [(0, 0), (0, -len(least) % _ATTRIBUTES_PER_GROUP), (0, 0)]
        )
        groups = slices.reshape(
            len(slices), -1, _ATTRIBUTES_PER_GROUP, 1, slices.shape[-1]
        )
        bit_width = len(slices) + (_ATTRIBUTES_PER_GROUP - 1).bit_length()
        groups = np.pad(groups, [(0, bit_width - len(slices))] + [(0, 0)] * 4)
        sums = np.zeros_like(groups[:, :, 0])
        for attribute in range(_ATTRIBUTES_PER_GROUP):
            sums = np.concatenate(
                [sums, add(sums, groups[:, :, attribute])[:bit_width]], axis=2
            )
        self._subset_sums = sums

    def top(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query ids, row ids and inner products of each query's top ``k`` rows.

        Rows with the same id as the query are excluded.
        """
        num_dims = len(self._least)
        weights = np.pad(
            weights[:, :num_dims], [(0, 0), (0, max(0, num_dims - weights.shape[1]))]
        )
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            sums, offsets = self._weighted_sums(weights[batch])
            queries, rows = _select_top_k(
                sums, pack_bitmaps(query_ids[batch, None] != self._ids), k
            )
            bits = sums[:64, queries, rows // 64] >> (rows % 64).astype(np.uint64) & 1
            values = (bits << np.arange(len(bits), dtype=np.uint64)[:, None]).sum(
                axis=0
            )
            scores = values.view(np.int64) + offsets[queries]
            yield query_ids[batch][queries], self._ids[rows], scores

    def _weighted_sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return slices [bit, query, word] and per-query offsets that sum to the inner products.

        The sign bit of a two's complement weight has a negative place value. Its term is added as
        a bitwise complement, and the offset corrects for that, modulo 2 ** 64.
        """
        sign_bit = int(np.abs(weights).max()).bit_length()
        sums = None
        for bit in range(sign_bit + 1):
            subsets = np.packbits(weights >> bit & 1, axis=1, bitorder="little").T
            terms = self._subset_sums[:, np.arange(len(subsets))[:, None], subsets]
            while terms.shape[1] > 1:
                if terms.shape[1] % 2:
                    terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
                terms = add(*np.split(terms, 2, axis=1))
            term = ~terms[:, 0] if bit == sign_bit else terms[:, 0]
            sums = term if sums is None else add(sums, term, bit)
        complement_bias = np.uint64((2 ** len(term) - 1 << sign_bit) % 2**64).view(
            np.int64
        )
        return sums, weights @ self._least - complement_bias


def _select_top_k(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of the ``k`` largest sums among the rows set in ``candidates``.

    Rows are selected or pruned from the most significant bit down. The remaining candidates are
    tied at the cutoff score and fill any remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    for plane in sums[::-1]:
        with_bit_set = candidates & plane
        within_k = (
            np.bitwise_count(selected | with_bit_set).sum(axis=1, keepdims=True) <= k
        )
        selected = np.where(within_k, selected | with_bit_set, selected)
        candidates = np.where(within_k, candidates & ~plane, with_bit_set)
    remaining_slots = k - np.bitwise_count(selected).sum(axis=1).astype(np.int64)
    (queries, rows), (tied_queries, tied_rows) = _find_set_bits(
        selected
    ), _find_set_bits(candidates)
    tie_rank = np.arange(len(tied_queries)) - np.searchsorted(
        tied_queries, tied_queries
    )
    keep_mask = tie_rank < remaining_slots[tied_queries]
    return np.append(queries, tied_queries[keep_mask]), np.append(
        rows, tied_rows[keep_mask]
    )


def _find_set_bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    queries, word_indices = words.nonzero()
    bits = np.unpackbits(
        words[queries, word_indices].view(np.uint8), bitorder="little"
    ).nonzero()[0]
    return queries[bits // 64], word_indices[bits // 64] * 64 + bits % 64
