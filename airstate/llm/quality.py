"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations
are summed per partition and then aggregated, so training uses every labelled document while
collecting only one small matrix. Calibration uses each training row's leave-one-out score, which
has a closed form in ridge regression, so no holdout set is needed.

Scores depend only on the text, so identical texts get identical scores. Null and empty texts are
scored like any other. Labels that are null, not 0 or 1, or have no matching document are ignored.
Multiple labels for a document are averaged into one example. Without training data, all scores are 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.columns import select_text_columns, sanitize_text
from airstate.llm.text_statistics import FEATURE_NAMES, compute_features
from airstate.operators.skew import prefilter_by_keys
from airstate.session import materialize

THRESHOLD = 0.7

# Standard deviation floor, so a near-constant feature does not turn every deviation into an outlier.
_MIN_SPREAD = 0.1

# Ridge scores are clipped to 0..1 and rounded to this many decimals to limit the calibration bins.
_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier feature map that approximates a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, length_scales: np.ndarray, size: int, seed: int) -> "FourierMap":
        """Sample a feature map. ``length_scales`` is the kernel's standard deviation per input."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), size)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, size))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a calibration curve from ridge score to probability of good quality."""

    features: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    shares: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.shares
        )

    def score_statistics(self, statistics: Column | str = "statistics") -> Column:
        """Return a score from 0 to 1 for a column produced by ``compute_document_statistics``."""

        @F.arrow_udf("double")
        def quality_score(lists: pa.Array) -> pa.Array:
            return pa.array(self.predict(_lists_to_matrix(lists, len(FEATURE_NAMES))))

        return quality_score(statistics)

    def score_text(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1 for a text column."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(compute_features(texts)))

        return quality_score(sanitize_text(text))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, in ``text_statistics.FEATURE_NAMES`` order."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = _matrix_to_lists(compute_features(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    return select_text_columns(docs).mapInArrow(
        featurize, "doc_id long, statistics array<double>"
    )


def compute_training_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the document statistics for ``fit``, covering at least every labelled document.

    Unlabelled documents are skipped when the labels are small enough to broadcast.
    """
    doc_id = F.col("doc_id").cast("long")
    return compute_document_statistics(
        prefilter_by_keys(docs.select(doc_id, "text"), labels.select(doc_id))
    )


def fit(
    statistics: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 5.0,
    reg_param: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts the ``quality`` of ``labels`` (1 is good) from document statistics.

    ``bandwidth`` is the kernel's width in standard deviations of each statistic.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    examples = materialize(
        statistics.join(targets, "doc_id").select("statistics", "label")
    )
    stddevs = examples.select(
        [F.stddev_pop(examples.statistics[i]) for i in range(len(FEATURE_NAMES))]
    )
    scales = np.array([max(stddev or 0, _MIN_SPREAD) for stddev in stddevs.first()])
    feature_map = FourierMap.draw(bandwidth * scales, num_features, seed)

    equations = _build_normal_equations(examples, feature_map)
    # Avoid LU decomposition: OpenBLAS can deadlock in it after a fork, and starting Spark forks.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues.clip(0) + reg_param) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    bins = _compute_leave_one_out_scores(
        examples, feature_map, weights, inverse
    ).groupBy("score")
    totals = sorted(bins.agg(F.sum("label"), F.count("*")).collect()) or [(0.0, 1.0, 1)]
    knots, label_sums, counts = np.array(totals).T
    return QualityModel(feature_map, weights, knots, fit_isotonic(label_sums, counts))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, with all columns. Does not shuffle."""
    return docs.filter(model.score_text() >= threshold)


def fit_isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing values to ``sums / counts`` with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_sums, pooled_counts, pool_sizes = np.array(pools).T
    return np.repeat(pooled_sums / pooled_counts, pool_sizes.astype(int))


def _lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _build_normal_equations(examples: DataFrame, feature_map: FourierMap) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` with ``X.T @ y`` appended as the last column."""
    size = len(feature_map.phases) + 1
    schema = "row long, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            features = feature_map(
                _lists_to_matrix(batch["statistics"], len(FEATURE_NAMES))
            )
            sums += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        if sums.any():
            yield pa.record_batch(
                {"row": np.arange(size), "sums": _matrix_to_lists(sums)}
            )

    def sum_row(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            _lists_to_matrix(batch["sums"], size + 1).sum(axis=0, keepdims=True)
            for batch in batches
        )
        yield pa.record_batch({"row": [key[0]], "sums": _matrix_to_lists(sums)})

    rows = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(sum_row, schema)
    )
    equations = np.zeros((size, size + 1))
    for row, sums in rows.collect():
        equations[row] = sums
    return equations


def _compute_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierMap,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> DataFrame:
    """Return each example's leave-one-out ridge ``score`` and its ``label``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = feature_map(
                _lists_to_matrix(batch["statistics"], len(FEATURE_NAMES))
            )
            labels = batch["label"].to_numpy()
            leverage = (features @ inverse * features).sum(axis=1)
            scores = (features @ weights - leverage * labels) / (1 - leverage)
            scores = scores.clip(0, 1).round(_SCORE_DECIMALS)
            yield pa.record_batch({"score": scores, "label": labels})

    return examples.mapInArrow(score_partition, "score double, label double")
