"""Approximate aggregations using fixed-size sketches that each task builds before the shuffle."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.numbers import speed_kmh
from airstate.operators.marts import altitude_range
from airstate.operators.staging import airborne

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

SPEED_QUANTILES = {"p50_kmh": 0.5, "p95_kmh": 0.95, "p99_kmh": 0.99}

# Caps the partial sketches merged by the final task, regardless of the input partition count.
MERGE_GROUPS = 64


def daily_aircraft_sketches(curated: DataFrame) -> DataFrame:
    """Count observations and build a HyperLogLog ``sketch`` of aircraft per country and day."""
    return (
        curated.filter(F.isnotnull("icao24"))
        .groupBy("origin_country", F.to_date("extracted_at").alias("snapshot_date"))
        .agg(
            F.count("*").alias("observations"),
            F.hll_sketch_agg(F.xxhash64("icao24"), HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself, because an unmerged sketch's estimate depends on row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct aircraft per country from daily sketches."""
    cumulative_window = Window.partitionBy("origin_country").orderBy("snapshot_date")
    return sketches.withColumn(
        "so_far", F.hll_union_agg("sketch").over(cumulative_window)
    ).select(
        "origin_country",
        "snapshot_date",
        "observations",
        _estimate_cardinality(F.col("sketch")).alias("aircraft"),
        _estimate_cardinality(F.col("so_far")).alias("aircraft_to_date"),
    )


def speed_percentiles(curated: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate airborne speed quantiles per altitude band, with rank error <= 1 / ``accuracy``."""
    quantiles = F.percentile_approx(
        speed_kmh(), list(SPEED_QUANTILES.values()), accuracy
    )
    return (
        airborne(curated)
        .filter(F.isnotnull("baro_altitude") & F.isnotnull("velocity"))
        .groupBy(altitude_range())
        .agg(
            F.count("*").alias("observations"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SPEED_QUANTILES)
            ),
        )
    )


def frequent_callsigns(curated: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find callsigns with at least ``min_share`` of the non-null callsign rows, in a single pass.

    A frequent-items sketch has an error of at most 3.5 * row count / sketch size. The size is
    chosen to keep that below a quarter of ``min_share``, so a threshold of 0.75 * ``min_share``
    gives no false negatives and excludes every callsign below half of ``min_share``.
    """
    sketch_size = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    accumulated = F.call_function(
        "approx_top_k_accumulate", F.col("callsign"), F.lit(sketch_size)
    )
    combined = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(sketch_size)
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    return (
        curated.filter(F.isnotnull("callsign"))
        .select(
            "callsign",
            F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merger"),
        )
        .groupBy("merger")
        .agg(accumulated.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy(F.lit("all"))
        .agg(combined.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(F.inline(top_k).alias("callsign", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
