"""Read and parse feed responses: ``{"time": <epoch seconds>, "states": [[17 values], ...]}``.

A payload is one landed response with an ID. Payloads may be malformed, but never fail a job.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from airstate import schemas
from airstate.functions import json_values, text, times
from airstate.session import clone_session, create_work_dir
from airstate.sources import files

# Statuses of failed responses. A valid response with no aircraft is not a failure.
FAILED_STATUSES = ("no_body", "not_json", "no_time")

# Spark's default 4 MB file open cost limits each task to 32 responses, however small they are.
_SMALL_FILES = {"spark.sql.files.openCostInBytes": "8k"}

_COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zstd?)$"


def _relative_file_path(spark: SparkSession, folder: str, uri: Column | str) -> Column:
    """Convert a file URI listed by Spark to a path relative to ``folder``."""
    prefix_regex = f"^[^/]*(//[^/]*)?(/[^/]+){{0,{files.depth(spark, folder)}}}/"
    return F.url_decode(
        F.replace(F.regexp_replace(uri, prefix_regex, ""), F.lit("+"), F.lit("%2B"))
    )


def _file_payload_columns(
    name: Column, body: Column, landed_at: Column
) -> list[Column]:
    return [
        F.xxhash64(name, body).alias("payload_id"),
        times.seconds_to_timestamp(landed_at).alias("fetched_at"),
        body.alias("body"),
        name.alias("file_name"),
    ]


def _payloads_from_scan(
    spark: SparkSession, scan: DataFrame, folder: str, body: Column
) -> DataFrame:
    name = _relative_file_path(spark, folder, "_metadata.file_path")
    landed_at = F.unix_seconds("_metadata.file_modification_time")
    return scan.select(_file_payload_columns(name, body, landed_at))


def read_payload_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read non-empty files as payloads (see ``read_payloads``), in batch or streaming mode."""
    files_df = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    return _payloads_from_scan(spark, files_df, folder, F.col("value"))


def _read_payload_files_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Read the same rows as ``read_payload_files`` with much less overhead per file.

    The text reader is slow to open files, so it is only used if ``folder`` has compressed files.
    """
    tuned_spark = clone_session(spark, _SMALL_FILES)
    files_df = tuned_spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    if files.list_input_files(files_df).filter(F.col("uri").rlike(_COMPRESSED)).count():
        return read_payload_files(spark, tuned_spark.read, folder)
    return _payloads_from_scan(spark, files_df, folder, F.col("content").cast("string"))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read each JSON response file as a payload, with its ``file_name`` relative to ``folder``.

    The ID is a hash of the file name and body, so copying the directory preserves IDs and changing
    a file's content produces a new one. Files prefixed with ``_`` or ``.`` are considered incomplete.

    Each file is read once, eagerly. The result is backed by a compacted, compressed copy that
    remains in the shared directory until the application exits.
    """
    source_df = _read_payload_files_bulk(spark, folder)
    compacted_path = f"{create_work_dir(spark)}/payloads"
    source_df.write.parquet(compacted_path, compression="zstd")
    non_empty_df = spark.read.schema(source_df.schema).parquet(compacted_path)
    # Spark lists zero-byte files, but its scans return no rows for them.
    listing_df = files.list_input_files(source_df).withColumn(
        "file_name", _relative_file_path(spark, folder, "uri")
    )
    empty_files = listing_df.join(
        non_empty_df.select("file_name"), "file_name", "left_anti"
    ).toArrow()
    if not empty_files:
        return non_empty_df
    landed_at = files.get_modification_times(
        spark, folder, empty_files["uri"].to_pylist()
    )
    empty_files_df = spark.createDataFrame(
        pa.table({"name": empty_files["file_name"], "landed_at": landed_at})
    )
    return non_empty_df.union(
        empty_files_df.select(
            _file_payload_columns(
                empty_files_df.name, F.lit(""), empty_files_df.landed_at
            )
        )
    )


def repartition_payloads(payloads: DataFrame) -> DataFrame:
    """Repartition payloads across all cores if there are fewer input files than cores.

    Decoding a body costs far more than shuffling it, and one file may hold a whole cycle's responses.
    """
    parallelism = payloads.sparkSession.sparkContext.defaultParallelism
    if len(payloads.inputFiles()) >= parallelism:
        return payloads
    return payloads.repartition(parallelism, "payload_id")


def _with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so later filters do not recompute them.

    Spark pushes a filter through a projection by inlining expressions, but not through a generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_columns, F.inline(F.array(F.struct(*columns)))
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each response, adding ``snapshot_time``, ``status`` and ``entries`` (variant arrays).

    The status is the first of ``no_body``, ``not_json``, ``no_time`` and ``no_states`` that
    applies, otherwise ``ok``.
    """
    json_values.allow_duplicate_keys(payloads.sparkSession)
    body, document = F.col("body"), F.col("document")
    snapshot_time = json_values.strict_integer(json_values.get_field(document, "time"))
    is_blank = F.coalesce(text.strip(body), F.lit("")) == ""
    parse_error_status = F.when(is_blank, "no_body").otherwise("not_json")
    status = (
        F.when(~json_values.is_complete_object(document, body), parse_error_status)
        .when(F.isnull("snapshot_time"), "no_time")
        .when(json_values.get_field(document, "states[0]").isNull(), "no_states")
        .otherwise("ok")
    )
    entries = json_values.get_field(document, "states", "array<array<variant>>")
    return (
        _with_columns_no_pushdown(payloads, document=json_values.parse(body))
        .withColumn("snapshot_time", snapshot_time)
        .withColumn("status", status)
        .withColumn("entries", entries)
        .drop("document")
    )


def decode_states(payloads: DataFrame) -> DataFrame:
    """Explode valid responses into one raw row per entry, typed but not cleaned.

    Missing, mistyped and NaN values become null and extra values are ignored. There is no shuffle,
    so this also works on a streaming DataFrame.
    """
    entries_df = parse_payloads(payloads).select(
        "snapshot_time", F.explode(_valid_entries()).alias("entry")
    )
    return _decode_entries(entries_df).select(schemas.RAW.names)


def decode_with_status(payloads: DataFrame) -> DataFrame:
    """Return the ``decode_states`` rows plus one per payload that yields none, parsing only once.

    Each row includes its payload's quarantine columns; ``body`` is null unless the payload failed.
    """
    parsed_df = parse_payloads(payloads).withColumn("body", _failed_body())
    entry = F.explode_outer(_valid_entries()).alias("entry")
    return _decode_entries(
        parsed_df.select(*schemas.QUARANTINE.names, "snapshot_time", entry)
    )


def _valid_entries() -> Column:
    return F.when(F.col("status") == "ok", F.col("entries"))


def _failed_body() -> Column:
    return F.when(F.col("status").isin(*FAILED_STATUSES), F.col("body"))


def _decode_entries(entries_df: DataFrame) -> DataFrame:
    names = schemas.STATE_VECTOR.names
    values_df = entries_df.withColumns(
        {name: F.get("entry", i) for i, name in enumerate(names)}
    )
    return _with_columns_no_pushdown(values_df.drop("entry"), **_typed_state_columns())


@cache
def _typed_state_columns() -> dict[str, Column]:
    """Build the variant cast expression for each state column, cached for reuse across cycles."""
    return {
        f.name: json_values.cast_variant(F.col(f.name), f.dataType)
        for f in schemas.STATE_VECTOR
    }


def assess_payloads(payloads: DataFrame) -> DataFrame:
    """Compute each payload's ``snapshot_time``, ``status``, entry counts and ``body_hash``.

    Only failed payloads keep their ``body``, so the result is small enough to store or shuffle.
    """
    is_valid = F.col("status") == "ok"
    num_fields = len(schemas.STATE_VECTOR)
    malformed_entries = F.filter(
        "entries", lambda entry: ~F.size(entry).eqNullSafe(num_fields)
    )
    return parse_payloads(payloads).select(
        "payload_id",
        "fetched_at",
        "snapshot_time",
        "status",
        F.when(is_valid, F.size("entries")).otherwise(0).cast("long").alias("n_states"),
        F.when(is_valid, F.size(malformed_entries))
        .otherwise(0)
        .cast("long")
        .alias("n_misshapen"),
        F.sha2("body", 256).alias("body_hash"),
        _failed_body().alias("body"),
    )


def filter_failed_payloads(df: DataFrame) -> DataFrame:
    """Filter assessed payloads to the failed ones to quarantine, with their body and status."""
    return df.filter(F.col("status").isin(*FAILED_STATUSES)).select(
        schemas.QUARANTINE.names
    )
