"""Write datasets for downstream consumers, with a summary computed from the written files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.numbers import total
from airstate.sources import files
from airstate.sources.inputs import read_parquet


def require_empty_output(spark: SparkSession, output: str) -> None:
    """Raise if ``output`` is not empty, to avoid overwriting or mixing with existing data."""
    if files.find(spark, output, "*"):
        raise FileExistsError(f"{output} is not empty")


def write_dataset(
    df: DataFrame, path: str, count_column: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return its ``row_count`` and ``observations``."""
    df.write.parquet(path)
    observations = total(count_column) if count_column else F.count("*")
    written = read_parquet(df.sparkSession, path, df.schema)
    return written.agg(
        F.count("*").alias("row_count"), observations.alias("observations")
    )


def empty_write_summary(spark: SparkSession) -> DataFrame:
    """Return a write summary with null counts, for a dataset that could not be produced."""
    null_count = F.lit(None).cast("long")
    return spark.range(1, numPartitions=1).select(
        null_count.alias("row_count"), null_count.alias("observations")
    )
