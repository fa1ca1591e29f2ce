"""Rank-ordered byte-pair merging, using a bucket queue indexed by a hierarchical bitmap.

The tokens of many pre-tokens form one linked list. Each mergeable adjacent pair is enqueued, as the
position of its left token, in the bucket for its merge rank. The lowest-ranked bucket is merged in
one vectorized step. Deletion is lazy: buckets are never searched, and stale entries whose tokens
have changed are skipped. The cost per byte therefore does not grow with pre-token length.
"""

import numpy as np

from airstate.llm.tasks import run_starts

NO_MERGE = np.iinfo(np.int32).max


class RankQueue:
    """Bucket queue of positions by rank. Each bitmap bit marks a non-zero 64-bit word below it."""

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NO_MERGE`` entries."""
        order = ranks.argsort()[: np.count_nonzero(ranks != NO_MERGE)]
        ranks, positions = ranks[order], positions[order]
        starts = run_starts(ranks).nonzero()[0].tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its bucket, using top-down find-first-set."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit


class Merges:
    """BPE merge table for a vocabulary whose token ids are its merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._size = max(ranks.values()) + 1
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs[np.iinfo(np.int64).max] = NO_MERGE
        self._pairs, self._ranks = np.array(sorted(pairs.items())).T.copy()
        self._of_two_bytes = self._rank(self._of_byte[:, None], self._of_byte)

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty pre-tokens, returning token ids and pre-token offsets.

        Within each pre-token, the lowest-ranked pair merges first, with ties broken left to right.
        """
        sentinel = len(
            data
        )  # Extra position that borders every pre-token and never merges.
        tokens = np.append(self._of_byte[data], self._size)
        prev_pos = np.arange(-1, sentinel)
        next_pos = np.arange(1, sentinel + 2)
        prev_pos[offsets], next_pos[offsets[1:] - 1] = sentinel, sentinel
        pair_ranks = np.full(sentinel + 1, NO_MERGE)
        pair_ranks[:-2] = self._of_two_bytes[data[:-1], data[1:]]
        pair_ranks[offsets[1:] - 1] = NO_MERGE

        queue = RankQueue(self._size)
        queue.push(pair_ranks, np.arange(sentinel + 1))
        while queue:
            rank, bucket = queue.pop()
            pos = np.sort(bucket[pair_ranks[bucket] == rank])
            if not len(pos):
                continue
            pos = _drop_overlapping_pairs(pos, next_pos)
            left = prev_pos[pos]
            right = next_pos[next_pos[pos]]
            left_tokens = tokens[left]
            adjacent = (right[:-1] == pos[1:]).nonzero()[0]
            left[adjacent + 1], left_tokens[adjacent + 1] = pos[adjacent], rank
            left_rank = self._rank(left_tokens, rank)
            right_rank = self._rank(rank, tokens[right])

            # A new lower-ranked pair must merge first, so requeue later pairs in its pre-token.
            has_lower_rank = np.minimum(left_rank, right_rank) < rank
            if has_lower_rank.any():
                ready = _mask_through_first_flag(
                    has_lower_rank, np.searchsorted(offsets, pos, side="right")
                )
                queue.push(pair_ranks[pos[~ready]], pos[~ready])
                overlapped = next_pos[pos[~ready]]
                overlapped = overlapped[pair_ranks[overlapped] == rank]
                queue.push(pair_ranks[overlapped], overlapped)
                pos = pos[ready]
                left = left[ready]
                right = right[ready]
                left_rank = left_rank[ready]
                right_rank = right_rank[ready]

            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = rank, -1
            next_pos[pos], prev_pos[right] = right, pos
            pair_ranks[removed_pos], pair_ranks[pos] = NO_MERGE, right_rank
            pair_ranks[left] = left_rank
            queue.push(
                np.concatenate([left_rank, right_rank]), np.concatenate([left, pos])
            )

        remaining_pos = np.flatnonzero(tokens[:sentinel] >= 0)
        return tokens[remaining_pos].astype(np.int32), np.searchsorted(
            remaining_pos, offsets
        )

    def _rank(self, left, right) -> np.ndarray:
        pair = left << 32 | right
        index = self._pairs.searchsorted(pair)
        return np.where(self._pairs[index] == pair, self._ranks[index], NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run, as in ``aaaa``, starting with the leftmost."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    start_indices = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return positions[(indices - start_indices) % 2 == 0]


def _mask_through_first_flag(flags: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of items up to and including the first flag in each run of ``groups``."""
    prior_counts = np.cumsum(flags) - flags
    return prior_counts == np.maximum.accumulate(
        np.where(run_starts(groups), prior_counts, 0)
    )
