"""Predict ground status from speed, altitudes and vertical rate with a decision tree.

Missing values are informative too: grounded aircraft rarely report a vertical rate.
"""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.numbers import clamped_bin_index
from airstate.learning.holdout import is_held_out
from airstate.session import materialize

MISSING_BIN = -1


def _bin_features() -> list[Column]:
    """Bin the features, with fine resolution where grounded and airborne states overlap."""
    bins = (
        clamped_bin_index(F.col("velocity"), 5, 0, 120),
        clamped_bin_index(F.col("baro_altitude"), 250, 0, 5_000),
        clamped_bin_index(F.col("geo_altitude"), 250, 0, 5_000),
        clamped_bin_index(F.abs("vertical_rate"), 1, 0, 5),
    )
    return [
        F.coalesce(bin_index, F.lit(MISSING_BIN)).alias(f"band{i}")
        for i, bin_index in enumerate(bins)
    ]


def fit(
    train_df: DataFrame, max_depth: int = 5
) -> DecisionTreeClassificationModel | None:
    """Fit a tree on labelled rows with balanced class weights. Return None for empty input.

    Rows are counted per combination of bins in one pass, and the tree is trained on those counts.
    """
    counts_df = train_df.groupBy(
        *_bin_features(), F.col("on_ground").cast("double").alias("label")
    ).count()
    examples_df = materialize(
        counts_df.select(
            array_to_vector(F.array(*counts_df.columns[:-2])).alias("features"),
            "label",
            (F.col("count") / F.sum("count").over(Window.partitionBy("label"))).alias(
                "weight"
            ),
        )
    )
    if examples_df.isEmpty():
        return None
    classifier = DecisionTreeClassifier(
        weightCol="weight", maxDepth=max_depth, minWeightFractionPerNode=0.0005, seed=0
    )
    return classifier.fit(examples_df)


def predict(
    model: DecisionTreeClassificationModel | None, states_df: DataFrame
) -> DataFrame:
    """Add ``ground_probability`` and ``predicted_on_ground``. Without a model, predict airborne."""
    scored_df, probability = states_df, F.lit(0.0)
    if model:
        scored_df = model.transform(
            states_df.withColumn("features", array_to_vector(F.array(*_bin_features())))
        )
        probability = F.coalesce(
            F.get(vector_to_array(F.col("probability")), 1), probability
        )
    predictions_df = scored_df.select(
        *states_df.columns, probability.alias("ground_probability")
    )
    return predictions_df.withColumn(
        "predicted_on_ground", F.col("ground_probability") >= 0.5
    )


def learn_ground_status(raw: DataFrame) -> DataFrame:
    """Predict ground status for rows that lack it or belong to held-out polls."""
    is_train = F.isnotnull("on_ground") & ~is_held_out(F.col("snapshot_time"))
    return predict(fit(raw.filter(is_train)), raw.filter(~is_train)).select(
        "icao24",
        "snapshot_time",
        "on_ground",
        "ground_probability",
        "predicted_on_ground",
    )
