"""Read legacy Parquet files from a single-node writer that inferred column types per file.

A column may be integer, double or null-typed depending on the file, and timestamps may be in
nanoseconds. Spark cannot read these mixed types in one scan, so files are grouped by their footer
schema, and each group is read and cast separately. Only the footers are processed in Python.
"""

import json
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from airstate import schemas
from airstate.functions import times
from airstate.functions.numbers import nan_to_null, truncate_to_long
from airstate.sources import files

# Spark read type for each Parquet physical type or timestamp unit.
_PARQUET_TO_SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "int",
    "INT64": "long",
    "INT96": "timestamp",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BYTE_ARRAY": "string",
    "milliseconds": "long",
    "microseconds": "long",
    "nanoseconds": "long",
}


def read_with_schema_drift(
    spark: SparkSession, path: str, schema: StructType = schemas.CURATED
) -> DataFrame:
    """Read all Parquet files under ``path`` and cast them to ``schema``.

    NaNs, missing columns and values that fail to cast become null. Integer casts truncate.
    A timestamp may also be stored as epoch nanoseconds in a column with the ``_ns`` suffix.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.option("pathGlobFilter", "*.parquet").load(path)
    schema_groups = (
        files_df.groupBy(_column_types(F.col("content")))
        .agg(F.collect_list("path"))
        .collect()
    )

    def read_group(types_json: str, paths: list[str]) -> DataFrame:
        source_types = {
            name: dtype
            for name, dtype in json.loads(types_json).items()
            if dtype in _PARQUET_TO_SPARK_TYPES
        }
        schema_ddl = ", ".join(
            f"`{name}` {_PARQUET_TO_SPARK_TYPES[dtype]}"
            for name, dtype in source_types.items()
        )
        df = spark.read.schema(schema_ddl).parquet(*map(files.literal, paths))
        return df.select(
            [_cast_field(field, source_types).alias(field.name) for field in schema]
        )

    empty_df = spark.range(0).select(
        [_cast_field(field, {}).alias(field.name) for field in schema]
    )
    return reduce(
        DataFrame.union, (read_group(*group) for group in schema_groups), empty_df
    )


def _column_types(content: Column) -> Column:
    """Return a Parquet file's column types as a JSON object, skipping nested and null types."""

    def parse_footer(footer: bytes) -> str:
        source_types = {}
        for column in pq.read_metadata(pa.BufferReader(b"PAR1" + footer)).schema:
            if column.path == column.name and str(column.logical_type) != "Null":
                unit = json.loads(column.logical_type.to_json()).get("timeUnit")
                source_types[column.name] = unit or column.physical_type
        return json.dumps(source_types, sort_keys=True)

    @F.arrow_udf("string")
    def column_types(footers: pa.Array) -> pa.Array:
        return pa.array(map(parse_footer, footers.to_pylist()), pa.string())

    # A Parquet file ends with the footer, its 4-byte little-endian length, and the magic bytes.
    length_bytes = F.concat(
        *(F.substring(content, -5 - offset, 1) for offset in range(4))
    )
    tail_length = F.conv(F.hex(length_bytes), 16, 10).cast("int") + 8
    return column_types(F.substring(content, -tail_length, tail_length))


def _cast_field(field: StructField, source_types: dict[str, str]) -> Column:
    value = F.col(field.name)
    source_type = source_types.get(field.name)
    if source_type is None and f"{field.name}_ns" in source_types:
        value = F.col(f"{field.name}_ns")
        source_type = "nanoseconds"
    match source_type:
        case None:
            value = F.lit(None)
        case "nanoseconds":
            value = times.nanos_to_timestamp(value)
        case "microseconds" | "milliseconds":
            value = times.micros_to_timestamp(
                value * (1_000 if source_type == "milliseconds" else 1)
            )
        case "INT96":
            value = times.micros_to_timestamp(F.unix_micros(value))
        case "FLOAT" | "DOUBLE":
            value = (
                truncate_to_long(value)
                if field.dataType == schemas.BIGINT
                else nan_to_null(value)
            )
    return value.try_cast(field.dataType)
