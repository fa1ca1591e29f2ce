"""Train a trigram language model on a full corpus and score documents with it.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
Words are identified by a 63-bit hash. Nothing is pruned, so the model grows with the corpus. It is
sharded on shared storage, and scoring shuffles n-grams to the shards instead of moving the model.

Every word has its own id and n-grams. The most frequent words have small ids, which are broadcast
with their counts. Any other word's id is the bitwise NOT of its hash, and the shards store its count.

A null or empty text yields only the end token. Training rows are not deduplicated. In scoring,
rows that share a ``doc_id``, including null, are aggregated as one document. A model trained on
no rows has an empty vocabulary and assigns probability 1 to every token.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from airstate.llm.columns import select_text_columns
from airstate.llm.ngram_trie import END, START, Shard, Unigrams, argsort_paths
from airstate.llm.parcels import (
    PARCELS,
    ShuffleRoute,
    coalesce_parcels,
    shuffle_and_process,
    sum_by_key,
    plan_aggregation_route,
)
from airstate.llm.storage import create_output_dir, materialize_to_parquet
from airstate.llm.tasks import (
    WorkerSingleton,
    lengths_to_offsets,
    run_starts,
    splitmix64,
    text_blocks,
)
from airstate.sources import files

MODEL_FILE = "model.json"

_BLOCK_BYTES = 6 << 20
_TRIGRAMS, _RARE_WORDS, _TOTALS = range(3)
_NO_ID = np.iinfo(np.int64).min

# The per-document sums that each kind of response contributes to. Scores that depend only on
# unigram counts are shuffled as fixed-point integers, in multiples of _SCORE_UNIT.
_REPLIES = {
    _TRIGRAMS: ("steps",),
    _RARE_WORDS: ("known", "base", "backoff"),
    _TOTALS: ("tokens", "known", "base", "backoff"),
}
_SUMS = sorted({name for names in _REPLIES.values() for name in names})
_SCORE_UNIT = 2.0**-34

_KEYS_PER_SEARCH = 1 << 15

# A trie is much smaller than the counts it is built from, so one task can query several.
_OPEN_TRIES = 16

# Sentinel hash for the end token. It is the hash of a space, which no word can contain.
_END_HASH = xxh3_64_intdigest(b" ") >> 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's directory and metadata. The metadata file is written last."""

    folder: str
    shards: int
    strength: float
    documents: int
    rare_words: int
    rare_tokens: int

    @property
    def vocabulary_path(self) -> str:
        return f"{self.folder}/vocabulary"

    def shard_path(self, shard: int) -> str:
        return f"{self.folder}/trie-{shard:07d}.arrow"

    def shard_of(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return the id of the shard that stores all trigrams ending in these two words."""
        return (
            splitmix64(splitmix64(context).view(np.int64) ^ word) % self.shards
        ).astype(np.int32)

    def route(self, reach: int = 1) -> ShuffleRoute:
        """Route trigrams by their last two words, and other rows by their shard id column."""
        return ShuffleRoute(
            self.shards,
            lambda kind, rows: (
                self.shard_of(*rows[:2]) if kind == _TRIGRAMS else rows[0]
            ),
            reach,
        )


def fit(
    docs: DataFrame,
    folder: str | None = None,
    strength: float = 8.0,
    frequent_words: int = 1 << 20,
    shard_tokens: int = 2_000_000,
) -> LanguageModel:
    """Count all words and trigrams in ``docs`` and write the sharded trie to a new directory.

    ``strength`` controls smoothing towards shorter contexts. At most ``frequent_words`` words are
    broadcast; this limit does not affect scores. The memory needed to build a shard is
    proportional to ``shard_tokens``.
    """
    spark = docs.sparkSession
    folder = create_output_dir(spark, folder)
    token_counts = materialize_to_parquet(_count_words(docs))
    is_end = F.col("hash") == _END_HASH
    word_counts = token_counts.filter(~is_end)
    doc_count = token_counts.filter(is_end).first()
    doc_count = doc_count["count"] if doc_count else 0

    # Safe to collect: n tokens have fewer than sqrt(2 n) distinct counts. Words with the same
    # count fall on the same side of the frequency cutoff.
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
    )
    counts, bin_sizes = np.array(histogram.collect(), np.int64).reshape(-1, 2).T
    is_rare = np.cumsum(bin_sizes) > frequent_words
    rare_filter = F.col("count") <= int(counts[is_rare].max(initial=0))
    model = LanguageModel(
        folder=folder,
        shards=max(1, -(-int(counts @ bin_sizes + doc_count) // shard_tokens)),
        strength=strength,
        documents=doc_count,
        rare_words=int(bin_sizes[is_rare].sum()),
        rare_tokens=int(counts[is_rare] @ bin_sizes[is_rare]),
    )
    word_counts.filter(~rare_filter).write.parquet(model.vocabulary_path)
    _write_shards(docs, word_counts.filter(rare_filter), model)
    files.write_text(
        spark, f"{folder}/{MODEL_FILE}", json.dumps(asdict(model), indent=2)
    )
    return model


def load(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that ``fit`` wrote to ``folder``."""
    metadata = json.loads(files.read_text(spark, f"{folder}/{MODEL_FILE}"))
    return LanguageModel(**metadata | {"folder": folder})


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score documents, returning one row per ``doc_id``.

    Each row has ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    ``score`` is the text's log10 probability, and ``base_score`` is its unigram-only equivalent.
    """
    lexicon, unigrams = _broadcast_lexicon(docs.sparkSession, model)
    request_route = model.route(_OPEN_TRIES)
    response_route = plan_aggregation_route(docs.count(), model.shards)
    shard_cache = _TrieShardCache(model)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            for request in _build_lookup_requests(block, lexicon.get(), model):
                yield request_route.send(*request)

    def handle_requests(
        destination: int, kind: int, rows: np.ndarray
    ) -> pa.RecordBatch:
        if kind == _TOTALS:
            return response_route.send(kind, rows[1:])
        shard_scores = (
            _score_requests(
                kind,
                shard_rows,
                shard_cache.get(destination, shard),
                lexicon.get().unigrams,
            )
            for shard, shard_rows in request_route.by_shard(kind, rows)
        )
        return response_route.send(kind, sum_by_key(*shard_scores))

    def aggregate_responses(_: int, kind: int, rows: np.ndarray) -> pa.RecordBatch:
        # Sum as doubles: fixed-point integers would overflow if very many rows share a doc_id.
        doc_ids, doc_indices = np.unique(rows[0], return_inverse=True)
        sums = {
            name: np.bincount(doc_indices, terms)
            for name, terms in zip(_REPLIES[kind], rows[1:])
        }
        zeros = dict.fromkeys(_SUMS, np.zeros(len(doc_ids)))
        return pa.record_batch({"doc_id": doc_ids} | zeros | sums)

    requests = request_route.forward(
        select_text_columns(docs).mapInArrow(emit_requests, PARCELS)
    )
    responses = response_route.forward(
        shuffle_and_process(requests, handle_requests, PARCELS)
    )
    partial_sums = shuffle_and_process(
        responses,
        aggregate_responses,
        ", ".join(["doc_id long", *map("{} double".format, _SUMS)]),
    )
    sums = partial_sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )

    total_score = (sums.base + sums.backoff) * _SCORE_UNIT + sums.steps * float(
        unigrams.step
    )
    return sums.select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
        sums.tokens.cast("long").alias("n_tokens"),
        sums.known.cast("long").alias("n_known"),
        F.lit(unigrams.tokens).cast("long").alias("train_tokens"),
        (sums.base * _SCORE_UNIT).alias("base_score"),
        F.least(total_score, F.lit(0.0)).alias("score"),
    )


class _TrieShardCache:
    """Caches the shards of a task's current destination so that each is loaded only once."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._destination = None
        self._open = {}

    def get(self, destination: int, shard: int) -> Shard:
        if destination != self._destination:
            self._destination, self._open = destination, {}
        if shard not in self._open:
            self._open[shard] = Shard.open(self._model.shard_path(shard))
        return self._open[shard]


class _Lexicon:
    """Lookup table for the ids and counts of frequent words."""

    def __init__(self, hashes: np.ndarray, *unigram_args):
        self._ids = pd.Index(np.append(_END_HASH, hashes))
        self.unigrams = Unigrams(*unigram_args)

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._ids.get_indexer(hashes)
        return np.where(indices < 0, ~hashes, indices + END)


def _broadcast_lexicon(
    spark: SparkSession, model: LanguageModel
) -> tuple[WorkerSingleton, Unigrams]:
    vocab = (
        spark.read.schema("hash long, count long")
        .parquet(model.vocabulary_path)
        .toArrow()
    )
    vocab = vocab.sort_by([("count", "descending"), ("hash", "ascending")])
    counts = np.append([model.documents, model.documents], vocab["count"].to_numpy())
    unigram_args = counts, model.rare_words, model.rare_tokens, model.strength
    lexicon = WorkerSingleton(spark, _Lexicon, vocab["hash"].to_numpy(), *unigram_args)
    return lexicon, Unigrams(*unigram_args)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and token counts per text."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = split_texts.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    end_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(split_texts.value_lengths())[1:]
    ]
    encoded = tokens.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = (np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64) >> 1).astype(
        np.int64
    )
    indices = np.insert(encoded.indices.to_numpy()[is_word], end_offsets, len(hashes))
    return np.append(hashes, _END_HASH), indices, np.diff(end_offsets, prepend=0) + 1


def _paths(texts: pa.Array, lexicon: _Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's trie path, padded with ``START`` as needed, and token counts per text."""
    hashes, indices, lengths = _tokens(texts)
    ids = lexicon.ids_of(hashes)[indices]
    context = np.roll(ids, 1)
    context[context == END] = START
    return (
        np.stack(
            [context, ids, np.where(context == START, START, np.roll(context, 1))]
        ),
        lengths,
    )


def _unigram_paths(ids: np.ndarray) -> np.ndarray:
    """Build unigram paths using ``END`` as the context, which never occurs in real text."""
    end_ids = np.full_like(ids, END)
    return np.stack([end_ids, ids, end_ids])


def _sum_by_path(paths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sorted distinct paths, with their summed counts stacked as the last array row."""
    order = argsort_paths(paths)
    paths = paths.take(order, axis=1)
    starts = np.flatnonzero(np.any([run_starts(ids) for ids in paths], axis=0))
    return np.vstack(
        [paths.take(starts, axis=1), np.add.reduceat(counts[order], starts)]
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 2 * _BLOCK_BYTES):
            hashes, indices, _ = _tokens(block["text"])
            counts = np.bincount(indices, minlength=len(hashes))
            yield pa.record_batch(
                {"hash": hashes[counts > 0], "count": counts[counts > 0]}
            )

    partial_counts = select_text_columns(docs).mapInArrow(
        count_partition, "hash long, count long"
    )
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


def _rare_words_by_shard(
    docs: DataFrame,
    rare_words: DataFrame,
    lexicon: WorkerSingleton,
    model: LanguageModel,
) -> DataFrame:
    """Replicate each rare ``word`` and its ``count`` to its unigram shard and trigram shards."""

    def emit_shard_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            paths, _ = _paths(block["text"], lexicon.get())
            paths = np.hstack([paths, _unigram_paths(paths[1][paths[1] < 0])])
            shard_ids = np.broadcast_to(model.shard_of(*paths[:2]), paths.shape)
            yield pa.record_batch(
                {"shard": shard_ids[paths < 0], "word": paths[paths < 0]}
            )

    shard_words = (
        select_text_columns(docs)
        .mapInArrow(emit_shard_words, "shard int, word long")
        .distinct()
    )
    counts = rare_words.select(F.bitwise_not("hash").alias("word"), "count")
    return shard_words.join(counts, "word").select("shard", "word", "count")


def _write_shards(docs: DataFrame, rare_words: DataFrame, model: LanguageModel) -> None:
    """Pre-aggregate trigram counts per block, then merge, encode and write one shard per task."""
    lexicon, _ = _broadcast_lexicon(docs.sparkSession, model)
    route = model.route()

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            paths, _ = _paths(block["text"], lexicon.get())
            yield route.send(_TRIGRAMS, _sum_by_path(paths, np.ones_like(paths[0])))

    def route_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, 100):
            columns = [
                column.to_numpy()
                for column in pa.Table.from_batches(batch_group).columns
            ]
            yield route.send(_RARE_WORDS, np.stack(columns))

    def write_shard(shard_id: int, batches: Iterable[pa.RecordBatch]) -> None:
        trigrams = np.empty((4, 0), np.int64)
        word_counts = np.empty((2, 0), np.int64)
        for _, kind, rows in coalesce_parcels(batches):
            if kind == _TRIGRAMS:
                rows = np.hstack([trigrams, rows])
                trigrams = _sum_by_path(rows[:3], rows[3])
            else:
                word_counts = sum_by_key(word_counts, rows[1:])
        shard = Shard.of(
            trigrams[:3], trigrams[3], *word_counts, lexicon.get().unigrams
        )
        shard.save(model.shard_path(shard_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_shard(TaskContext.get().partitionId(), batches)
        yield from ()

    if not model.documents:
        # Write from the driver, since Spark may not run any tasks for an empty DataFrame.
        return write_shard(0, [])
    parcels = select_text_columns(docs).mapInArrow(count_trigrams, PARCELS)
    if model.rare_words:
        rare_counts = _rare_words_by_shard(docs, rare_words, lexicon, model)
        parcels = parcels.union(rare_counts.mapInArrow(route_rare_words, PARCELS))
    parcels = route.forward(parcels)
    shuffled = parcels.repartitionById(
        model.shards, F.col("shard")
    ).sortWithinPartitions("kind")
    shuffled.mapInArrow(write_partition, "written int").write.format("noop").mode(
        "append"
    ).save()


def _quantize_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / _SCORE_UNIT).astype(np.int64)


def _unigram_score_terms(counts: np.ndarray, unigrams: Unigrams) -> np.ndarray:
    """Return the ``known``, ``base`` and ``backoff`` terms for words with these counts.

    The end token accounts for the start token's backoff weight.
    """
    scores = unigrams.probability(counts), unigrams.backoff(counts)
    return np.stack([counts > 0, *map(_quantize_log_probs, scores)])


def _build_lookup_requests(
    block: pa.RecordBatch, lexicon: _Lexicon, model: LanguageModel
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield trigram and rare-word requests tagged by document, then totals that need no lookup."""
    paths, lengths = _paths(block["text"], lexicon)
    doc_ids = block["doc_id"].fill_null(_NO_ID).to_numpy()
    token_doc_ids = np.repeat(doc_ids, lengths)
    ids = paths[1]
    yield _TRIGRAMS, np.vstack([paths, token_doc_ids])
    rare_ids = ids[ids < 0]
    yield _RARE_WORDS, np.stack(
        [
            model.shard_of(*_unigram_paths(rare_ids)[:2]),
            rare_ids,
            token_doc_ids[ids < 0],
        ]
    )

    terms = _unigram_score_terms(lexicon.unigrams.counts, lexicon.unigrams)[
        :, ids.clip(0)
    ] * (ids >= 0)
    sums = np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1], axis=1)
    yield _TOTALS, np.vstack([model.shard_of(doc_ids, doc_ids), doc_ids, lengths, sums])


def _score_requests(
    kind: int, rows: np.ndarray, shard: Shard, unigrams: Unigrams
) -> np.ndarray:
    """Return the document id and score terms for each request."""
    if kind == _RARE_WORDS:
        return np.vstack(
            [rows[2], _unigram_score_terms(shard.counts_of_rare(rows[1]), unigrams)]
        )
    rows = rows.take(argsort_paths(rows[:3]), axis=1)
    chunks = np.array_split(rows[:3], -(-rows.shape[1] // _KEYS_PER_SEARCH), axis=1)
    return np.stack([rows[3], np.concatenate([shard.steps(chunk) for chunk in chunks])])
