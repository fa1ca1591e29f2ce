"""Tokenizers for Spark tasks that cache token ids per word to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from airstate.llm.tasks import WorkerSingleton, from_byte_buffer, to_byte_buffer

IDS = pa.list_(pa.int32())

_CACHE_BYTES = 48 << 20

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

# Sample text that covers every type of word boundary.
_PROBE = "It's  a test.\nOne, two3 4 été(x)--y \n\n z\tend  "


class Tokenizer:
    """A handle that tasks use to encode texts as token ids below ``vocabulary_size``."""

    def __init__(self, encoder: WorkerSingleton, vocabulary_size: int):
        self.encoder = encoder
        self.vocabulary_size = vocabulary_size

    def terminated(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, append ``end_id`` to each, and return the flattened ids and offsets."""
        ids = self.encoder.get().encode(texts)
        offsets = ids.offsets.to_numpy()
        flat_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return flat_ids, offsets + np.arange(len(offsets))


class WordEncoder:
    """Splits texts into words at boundaries no token can span, and caches each word's token ids.

    A word begins at a space that precedes a visible character, and at any ASCII character that
    follows an ASCII letter and is neither a letter nor in ``no_split_chars``. When the cache
    exceeds its size limit, the newer half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        no_split_chars: bytes = b"",
    ):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], IDS)
        byte = np.arange(256)
        is_letter = ((byte | 32) >= ord("a")) & ((byte | 32) <= ord("z"))
        is_delimiter = (byte < 128) & ~is_letter & ~np.isin(byte, list(no_split_chars))
        is_visible = (byte > 32) & ~np.isin(byte, _WIDE_SPACE_LEADS)
        # Adjacent bytes mark a boundary when their flags share a bit: 1 splits before the second
        # byte, 2 splits before the first.
        self._as_first = (is_letter + 2 * (byte == 32)).astype(np.uint8).tobytes()
        self._as_second = (is_delimiter + 2 * is_visible).astype(np.uint8).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        content = data.tobytes()
        pair_flags = (
            np.frombuffer(content.translate(self._as_first), np.uint8)[:-1]
            & np.frombuffer(content.translate(self._as_second), np.uint8)[1:]
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = pair_flags == 1
        is_start[:-2] |= pair_flags == 2
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return from_byte_buffer(data, starts, pa.string()), np.searchsorted(
            starts, offsets
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self._words, words)
        slots = np.full(len(words), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        ids = self._ids.take(slots)
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids


class _LibraryEncoder:
    """Wraps a ``tokenizers`` definition, encoding word by word where possible.

    Falls back to whole-text encoding if the two methods disagree on a probe text.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        added_tokens = "".join(
            token["content"] for token in json.loads(definition)["added_tokens"]
        )
        word_encoder = WordEncoder(self._encode_whole, added_tokens.encode())
        probe = [_PROBE + added_tokens]
        encodings_match = word_encoder.encode(pa.array(probe)).equals(
            self._encode_whole(probe)
        )
        self._by_words = word_encoder if encodings_match else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_words:
            return self._by_words.encode(texts)
        return self._encode_whole(texts.to_pylist())

    def _encode_whole(self, texts: list[str], batch_size: int = 256) -> pa.ListArray:
        batches = (
            self._library.encode_batch_fast(
                texts[i : i + batch_size], add_special_tokens=False
            )
            for i in range(0, len(texts), batch_size)
        )
        return pa.concat_arrays(
            [pa.array([enc.ids for enc in batch], IDS) for batch in batches]
        )


def load_json_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a tokenizer from a local ``tokenizers`` JSON file. It does not add special tokens."""
    definition = Path(path).read_text(encoding="utf-8")
    vocabulary_size = tokenizers.Tokenizer.from_str(definition).get_vocab_size()
    return Tokenizer(
        WorkerSingleton(spark, _LibraryEncoder, definition), vocabulary_size
    )
