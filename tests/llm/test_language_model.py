import zlib
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstate.llm import language_model, parcels, queries
from airstate.llm.elias_fano import EliasFano
from airstate.llm.ngram_trie import Shard, Unigrams, argsort_paths
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    """Dictionary-based reference for the n-gram smoothing, without quantization or precomputation."""

    def __init__(self, texts: list):
        self.counts = Counter(token for text in texts for token in tokenize(text))
        self.mass = self.counts.total() + 0.5 * (len(self.counts) + 1)
        self.grams, self.contexts = Counter(), Counter()
        for text in texts:
            sequence = ["start", *tokenize(text)]
            for ngram in [
                *zip(sequence, sequence[1:]),
                *zip(sequence, sequence[1:], sequence[2:]),
            ]:
                self.grams[ngram] += 1
                self.contexts[ngram[:-1]] += 1

    def alone(self, word) -> float:
        return (self.counts[word] + 0.5) / self.mass

    def probability(self, history: list, word) -> float:
        history, prob = tuple(history), self.alone(word)
        expected_count = self.mass
        for context in (history[-size:] for size in range(1, len(history) + 1)):
            expected_count *= self.contexts[context[:1]] / self.mass
            prior = 8 * (1 + expected_count) ** 0.8
            prob = (self.grams[*context, word] + prior * prob) / (
                self.contexts[context] + prior
            )
        return prob

    def check(self, text, n_tokens, n_known, train_tokens, base_score, score) -> None:
        tokens = tokenize(text)
        assert (n_tokens, train_tokens) == (len(tokens), self.counts.total())
        assert n_known == sum(token in self.counts for token in tokens)
        assert isclose(
            base_score, sum(log10(self.alone(token)) for token in tokens), abs_tol=1e-9
        )
        sequence = ["start", *tokens]
        ngrams = (
            (sequence[max(0, i - 2) : i], sequence[i]) for i in range(1, len(sequence))
        )
        assert (
            abs(score - sum(log10(self.probability(*ngram)) for ngram in ngrams))
            < 0.003 * n_tokens
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**50), min_size=1, max_size=300))
def test_elias_fano_returns_values_and_successors(numbers):
    values = np.sort(numbers)
    sequence = EliasFano.of(values)
    assert np.array_equal(sequence.at(np.arange(len(values))), values)
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**60]])
    indices, is_equal = sequence.successor(targets)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))


def test_elias_fano_has_low_bit_overhead_per_value():
    sequence = EliasFano.of(
        np.cumsum(np.random.default_rng(0).integers(0, 64, 100_000))
    )
    assert 8 * sum(part.nbytes for part in sequence[1:]) / 100_000 < 5 + 4


def test_parcels_coalesce_into_bounded_chunks_and_sum_by_key(monkeypatch):
    monkeypatch.setattr(parcels, "_GATHERED_ROWS", 5)
    keys = np.array([-(2**63), 5, 2**62, 2**63 - 1])
    counts = np.array([1, -2, 3, 2**40])
    batch = parcels.ShuffleRoute(1).send(0, np.stack([keys, counts])[:, ::-1])
    chunks = [rows for _, _, rows in parcels.coalesce_parcels([batch] * 3)]
    assert [chunk.shape for chunk in chunks] == [(2, 8), (2, 4)]
    assert np.array_equal(parcels.sum_by_key(*chunks), [keys, 3 * counts])


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(seed, 200) for seed in range(5)])
    for history in (["start"], ["start", b"ta"], [b"ta", b"on"], [b"never", b"seen"]):
        assert isclose(
            sum(model.probability(history, word) for word in [*model.counts, b"?"]), 1
        )


def test_requests_and_responses_each_take_one_shuffle_with_thousands_of_shards():
    exact_route = parcels.ShuffleRoute(4_000)
    grouped_route = parcels.ShuffleRoute(4_000, reach=16)
    assert (
        exact_route.hops,
        grouped_route.hops,
        parcels.plan_aggregation_route(20_000_000, 4_000).hops,
    ) == (2, 1, 1)
    keys, received = np.arange(-5_000, 5_000)[None], {}
    for _, kind, rows in parcels.coalesce_parcels([grouped_route.send(0, keys)]):
        keys_by_shard = {
            shard: shard_keys.tolist()
            for shard, shard_keys in grouped_route.by_shard(kind, rows)
        }
        assert len(keys_by_shard) <= 16
        received |= keys_by_shard
    assert received == {
        shard: shard_keys.tolist()
        for shard, shard_keys in exact_route.by_shard(0, keys)
    }
    assert sum(len(shard_keys[0]) for shard_keys in received.values()) == keys.size


@pytest.mark.parametrize(
    "frequent_words, fan_out, open_tries", [(1 << 20, 256, 16), (25, 2, 1), (25, 2, 16)]
)
def test_sharded_model_matches_reference_probabilities(
    spark, tmp_path, monkeypatch, frequent_words, fan_out, open_tries
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "_SUMMED_KEYS", 15 * open_tries)
    monkeypatch.setattr(language_model, "_OPEN_TRIES", open_tries)
    train_texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, 150) for seed in range(30)]
        + ["ta on " * 2_000]
    )
    model = language_model.fit(
        with_conflicting_columns(documents(spark, train_texts)).coalesce(3),
        str(tmp_path / "model"),
        frequent_words=frequent_words,
        shard_tokens=3_000,
    )
    assert model.shards == 3 and model == language_model.load(spark, model.folder)
    texts = train_texts + [generate_text(99, 300), "wholly unheard"]
    reference = ReferenceModel(train_texts)
    scores = collect_tuples(
        language_model.score(documents(spark, texts).coalesce(3), model)
    )
    assert sorted(row[0] for row in scores) == list(range(len(texts)))
    for doc_id, *metrics in scores:
        reference.check(texts[doc_id], *metrics)


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    # The name is fictional.
    train_texts = [generate_text(seed, 150) for seed in range(30)] + [
        "zorba quill vexley"
    ]
    texts = [
        "zorba quill vexley",
        "vexley zorba quill",
        "ta unheard on",
        generate_text(99, 300),
        *train_texts,
    ]

    def fit_and_score(**fit_options) -> list[tuple]:
        docs = documents(spark, train_texts).coalesce(2)
        model = language_model.fit(docs, shard_tokens=2_000, **fit_options)
        return sorted(
            collect_tuples(
                language_model.score(documents(spark, texts).coalesce(2), model)
            )
        )

    scores = fit_and_score(frequent_words=25)
    assert scores[0][-1] > scores[1][-1] + 1
    assert (
        scores
        == fit_and_score(frequent_words=0)
        == fit_and_score(frequent_words=1 << 40)
    )


def test_shard_distinguishes_millions_of_word_ids():
    unigrams = Unigrams(np.ones(5_000_000, np.int64), 2, 2, 8.0)
    rare_words = np.array([-(2**63), -7])
    paths = np.array(
        [[4_999_999, 5, -7], [-7, 4_999_999, 9], [rare_words[0], -7, 2**22]]
    ).T
    assert argsort_paths(paths).tolist() == [2, 1, 0]
    shard = Shard.of(
        paths[:, ::-1], np.ones(3), rare_words, np.ones(2, np.int64), unigrams
    )
    unseen_paths = np.array(
        [[4_999_999 - 2**21, 5, -7], [-8, 4_999_999, 9], [rare_words[0], -7, -8]]
    ).T
    assert shard.steps(unseen_paths)[:2].tolist() == [0, 0]
    assert 0 < shard.steps(unseen_paths)[2] < shard.steps(paths).min()


def test_empty_model_has_no_known_tokens_and_scores_aggregate_by_doc_id(spark):
    model = language_model.fit(documents(spark, []))
    assert language_model.score(documents(spark, []), model).collect() == []
    (row,) = collect_tuples(
        language_model.score(documents(spark, ["a b", None], [None, None]), model)
    )
    assert row[:5] == (None, 4, 0, 0, 0.0) and -0.01 < row[5] <= 0


def test_score_does_not_overflow_with_many_rows_per_doc_id(spark, monkeypatch):
    # At this fixed-point scale, a thousand tokens are equivalent to two billion at the default scale.
    monkeypatch.setattr(language_model, "_SCORE_UNIT", 2.0**-55)
    docs = documents(spark, ["a b c"] * 500, [7] * 500).coalesce(1)
    (row,) = language_model.score(docs, language_model.fit(docs)).collect()
    assert row.n_tokens == 2_000 and isclose(
        row.base_score, 2_000 * log10(500.5 / 2_002.5)
    )


def test_query_trains_on_80_percent_and_beats_unigram_baseline_on_holdout(
    spark, data_dir
):
    texts = read_texts(data_dir)
    holdout_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in holdout_ids]
    )
    rows = collect_tuples(queries.language_scores(spark, data_dir))
    for doc_id, held_out, *metrics in rows:
        assert held_out == (doc_id in holdout_ids)
        reference.check(texts.pop(doc_id), *metrics)
    base_score, score = np.sum([row[-2:] for row in rows if row[1]], axis=0)
    assert not texts and score > 0.9 * base_score
