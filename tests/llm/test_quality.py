import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from airstate.llm import quality, queries
from airstate.llm.text_statistics import FEATURE_NAMES, compute_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_features_match_hand_computed_values_regardless_of_adjacent_rows():
    text = "Go go go 12,\nextraordinary #"
    byte_ratios = [count / 28 for count in (1, 2, 1, 1, 1)]
    word_ratios = [count / 6 for count in (3, 2, 1, 1, 0, 1)]
    expected = [math.log(7), math.log1p(23 / 6), *np.sqrt(byte_ratios + word_ratios)]
    features = compute_features(pa.array(["Go", text, "", text, "#"]))
    assert np.allclose(features[[1, 3]], expected) and not features[2].any()
    assert compute_features(pa.array([], pa.string())).shape == (0, len(FEATURE_NAMES))


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 0.5])
    features = quality.FourierMap.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    assert np.abs(features @ features.T - 1 - kernel).max() < 0.03


def test_isotonic_regression_pools_by_weight():
    fitted = quality.fit_isotonic(
        np.array([0, 1, 0, 2, 1.0]), np.array([2, 1, 3, 2, 2])
    )
    assert fitted.tolist() == [0, 0.25, 0.25, 0.75, 0.75]


def test_distributed_fit_matches_local_ridge_and_filters_low_quality_text(spark):
    good_texts = [generate_text(seed, 40 + seed) for seed in range(60)]
    # Synthetic low-quality text: all caps with exclamation marks, or a single repeated word.
    bad_texts = [text.upper().replace(" ", "!! ") for text in good_texts[:15]]
    bad_texts += [f"spam{seed} " * (30 + seed) for seed in range(15)]
    texts = good_texts + bad_texts + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(documents(spark, texts))
    valid_labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 90, 2)]
    ignored_labels = [valid_labels[0], (1, None), (3, 7), (999, 0), (None, 0)]
    labels = spark.createDataFrame(valid_labels + ignored_labels, LABELS_SCHEMA)
    model = quality.fit(quality.compute_document_statistics(docs), labels)

    features = model.features(compute_features(pa.array(texts[:90:2])))
    residuals = (
        np.array([label for _, label in valid_labels]) - features @ model.weights
    )
    assert np.allclose(features.T @ residuals, 0.01 * model.weights, atol=1e-8)
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(
        doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id") if doc_id < 90
    ) == list(range(60))
    assert all(
        0 <= score <= 1 for (score,) in collect_tuples(docs.select(model.score_text()))
    )


def test_empty_training_set_keeps_all_documents(spark):
    statistics = quality.compute_document_statistics(documents(spark, []))
    model = quality.fit(statistics, spark.createDataFrame([], LABELS_SCHEMA))
    assert quality.filter_by_quality(
        documents(spark, EDGE_CASE_TEXTS), model
    ).count() == len(EDGE_CASE_TEXTS)


def test_held_out_labels_are_predicted_and_excluded_from_training(spark, data_dir):
    table = pq.read_table(f"{data_dir}/labels.parquet").drop_null().to_pydict()
    labels = dict(zip(table["doc_id"], table["quality"]))
    training_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            queries.training_labels(spark, data_dir), "doc_id"
        )
    }
    correct_by_label = {0: [], 1: []}
    for doc_id, held_out, score, predicted in collect_tuples(
        queries.quality_scores(spark, data_dir)
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert predicted == (score >= 0.7)
        if held_out and doc_id in labels:
            assert doc_id not in training_ids
            correct_by_label[labels[doc_id]].append(predicted == labels[doc_id])
    assert np.mean(correct_by_label[1]) >= 0.98 and np.mean(correct_by_label[0]) >= 0.9


def test_training_statistics_include_only_labelled_documents(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    labels = spark.createDataFrame(
        [(0, 0), (6, 1), (6, 1), (None, 1)], "doc_id int, quality int"
    )
    expected = (
        quality.compute_document_statistics(docs).filter("doc_id IN (0, 6)").collect()
    )
    assert sorted(
        quality.compute_training_statistics(docs, labels).collect()
    ) == sorted(expected)
