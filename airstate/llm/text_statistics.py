"""Document-level features that separate prose from low-quality text, computed block by block."""

import string

import numpy as np
import pyarrow as pa

from airstate.llm.tasks import block_bounds, to_byte_buffer, run_starts, splitmix64

FEATURE_NAMES = (
    "log_words",
    "log_word_bytes",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "short_words",
    "letterless_words",
    "echoed_words",
    "repeated_words",
    "repeated_pairs",
    "commonest_word",
)

_BLOCK_BYTES = 2 << 20
_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _LINE_BREAK, _SPACE = range(7)


def _build_byte_classes() -> bytes:
    """Build the byte-to-character-class lookup table. Non-ASCII bytes count as letters."""
    classes = np.full(256, _LETTER, np.uint8)
    classes[:128] = _SYMBOL
    characters_by_class = {
        _LETTER: string.ascii_lowercase,
        _CAPITAL: string.ascii_uppercase,
        _DIGIT: string.digits,
        _PUNCTUATION: ".,;:?'\"()-",
        _SPACE: string.whitespace,
        _LINE_BREAK: "\n",
    }
    for byte_class, characters in characters_by_class.items():
        classes[list(characters.encode())] = byte_class
    return classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


def compute_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` per non-null text. Empty texts yield all zeros.

    The first two features are log-scaled. The rest are square roots of ratios, normalized by byte
    count up to and including ``line_breaks`` and by word count after it.
    """
    blocks = [
        _compute_block_features(texts[rows])
        for rows in block_bounds(texts, _BLOCK_BYTES)
    ]
    return np.concatenate([np.empty((0, len(FEATURE_NAMES))), *blocks])


def _compute_block_features(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    content = data.tobytes()
    classes = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8)
    byte_counts = [
        np.diff(np.searchsorted(np.flatnonzero(classes == byte_class), offsets))
        for byte_class in (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _LINE_BREAK)
    ]

    starts, ends = _word_bounds(classes < _LINE_BREAK, offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))
    text_idx = np.repeat(np.arange(len(texts)), n_words)
    word_hashes = _hash_words(content, starts, ends)
    has_previous = ~run_starts(text_idx)
    starts_with_letter = classes[starts] <= _CAPITAL

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts))

    repeated_words, max_repeats = _count_repeats(text_idx, word_hashes, len(texts))
    bigram_hashes = splitmix64(np.roll(word_hashes, 1)) + word_hashes
    word_counts = [
        sum_per_text(starts_with_letter & (ends - starts <= 3)),
        sum_per_text(~starts_with_letter),
        sum_per_text(has_previous & ~run_starts(word_hashes)),
        repeated_words,
        _count_repeats(text_idx[has_previous], bigram_hashes[has_previous], len(texts))[
            0
        ],
        max_repeats,
    ]
    word_divisor = np.maximum(n_words, 1)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(sum_per_text(ends - starts) / word_divisor),
            *np.sqrt(byte_counts / np.maximum(np.diff(offsets), 1)),
            *np.sqrt(word_counts / word_divisor),
        ]
    )


def _word_bounds(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_boundary = np.append(run_starts(in_word), True)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & in_word),
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
    )


def _hash_words(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    windows = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=1)
    lengths = (ends - starts).astype(np.uint64)
    shift = 64 - 8 * np.minimum(lengths, 8)
    prefix = windows[starts] << shift
    suffix = windows[np.maximum(starts, ends - 8)] << shift
    return splitmix64(splitmix64(prefix + lengths) + suffix)


def _count_repeats(
    text_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-hash repeat counts, excluding first occurrences."""
    keys, counts = np.unique(
        text_idx << 40 | (hashes >> 24).astype(np.int64), return_counts=True
    )
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys >> 40, counts - 1)
    return np.bincount(keys >> 40, counts - 1, n_texts), max_repeats
