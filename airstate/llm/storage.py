"""Directory and file helpers for the corpus operators, on any file system that Spark supports."""

import os

from pyspark.sql import DataFrame, SparkSession

from airstate.session import create_work_dir
from airstate.sources import files


def create_output_dir(spark: SparkSession, path: str | None) -> str:
    """Create an output directory. Without ``path``, it lasts only as long as the application."""
    if path is None:
        return create_work_dir(spark)
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists; earlier output is never overwritten.")
    files.make_folder(spark, path)
    return path.rstrip("/")


def materialize_to_parquet(df: DataFrame, compression_level: int = 3) -> DataFrame:
    """Materialize a large DataFrame as zstd-compressed Parquet in the shared work directory."""
    spark = df.sparkSession
    path = f"{create_work_dir(spark)}/rows"
    writer = df.write.option("parquet.compression.codec.zstd.level", compression_level)
    writer.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, name)
