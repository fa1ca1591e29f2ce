"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names. Null text is treated as empty
and stays null, and empty input produces empty output. See each operator for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from airstate.llm import pii, quality, queries, simhash
from airstate.llm.storage import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    labels = queries.training_labels(spark, sf_dir)
    return quality.filter_by_quality(
        docs, quality.fit(quality.compute_training_statistics(docs, labels), labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders without dropping any documents."""
    return pii.redact(docs)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write padded 2,048-token sequences and return the packing plan with each chunk's position."""
    return queries.packing_plan(docs, folder=folder)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet on shared storage.

    Sequences are written to ``folder``, which must not exist yet. If it is omitted, they are kept
    only for the lifetime of the Spark application.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return materialize_to_parquet(pack_sequences(spark, docs, sf_dir, folder))
