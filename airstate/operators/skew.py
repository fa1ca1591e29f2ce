"""Skew-resistant joins and rankings for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.session import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 100_000
MAX_LISTED_KEYS = 1_000

# Shards beyond a large cluster's core count would only add replication.
MAX_SHARDS = 10_000

# A key with at most this many rows is always processed by a single task.
MAX_ROWS_PER_KEY = 50_000

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLED_ROWS_PER_KEY = 100


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within ``max_rows``."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` to reduce a later shuffle, if the keys fit in a broadcast.

    Only key hashes are broadcast, so key width does not matter.
    """
    key_hash = F.xxhash64(*keys.columns)
    distinct_hashes = materialize(keys.select(key_hash.alias("_wanted")).distinct())
    if distinct_hashes.count() > max_rows:
        return rows
    return rows.join(
        F.broadcast(distinct_hashes), key_hash == F.col("_wanted"), "left_semi"
    )


def fair_share(rows: DataFrame) -> int:
    """Return the row count per shuffle partition, assuming an even distribution."""
    return rows.count() // int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def sample_hot_keys(rows: DataFrame, key: str) -> list:
    """Return a bounded list of likely hot, non-null keys. Only a small sample is shuffled."""
    sample = (
        rows.select(key)
        .dropna()
        .sample(min(1.0, _SAMPLED_ROWS_PER_KEY / MAX_ROWS_PER_KEY), 0)
    )
    hot_keys = (
        sample.groupBy(key).count().filter(F.col("count") > _SAMPLED_ROWS_PER_KEY)
    )
    return [row[key] for row in hot_keys.orderBy(F.desc("count")).take(MAX_LISTED_KEYS)]


def split_hot_keys(
    rows: DataFrame, key: str, max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into ordinary-key rows and hot-key rows (None if no key is hot).

    A key is hot if it has more than ``max_rows`` rows. Detection costs one count over the key
    column, which must not be null, and lets a job use its cheapest plan for most rows and handle
    skew only for hot keys. By default a hot key must also exceed the average shuffle partition's
    row count, so many equally large keys are all treated as ordinary.
    """
    counts, limit = rows.groupBy(key).count(), max_rows or MAX_ROWS_PER_KEY
    candidates = (
        counts.filter(F.col("count") > limit)
        .orderBy(F.desc("count"))
        .take(MAX_LISTED_KEYS + 1)
    )
    if candidates and not max_rows:
        limit = max(limit, fair_share(rows))
    hot_keys = [value for value, count in candidates if count > limit]
    if not hot_keys:
        return rows, None
    if len(hot_keys) <= MAX_LISTED_KEYS:
        is_hot = F.col(key).isin(hot_keys)
        return rows.filter(~is_hot), rows.filter(is_hot)
    hot_keys_df = broadcast_if_small(counts.filter(F.col("count") > limit).select(key))
    return rows.join(hot_keys_df, key, "left_anti"), rows.join(
        hot_keys_df, key, "left_semi"
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_shard: int | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting the hot keys of ``skewed_df`` across tasks.

    Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a
    shuffle, so it misses the common case of joining rows to an aggregate on the same key. Here each
    hot key is salted into shards and the matching ``lookup_df`` rows are replicated to every shard.

    The hot-key list is bounded, so it is safe to broadcast. It only affects partitioning: a key
    beyond the limit is still joined in full, and holds a negligible share of the rows.
    """
    required_shards = F.ceil(F.count("*") / (rows_per_shard or MAX_ROWS_PER_KEY))
    hot_keys = F.broadcast(
        skewed_df.groupBy(*keys)
        .agg(F.least(required_shards, F.lit(MAX_SHARDS)).alias("_shards"))
        .filter(F.col("_shards") > 1)
        .orderBy(F.desc("_shards"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_shards = F.coalesce("_shards", F.lit(1))
    # The partition id separates duplicate rows. Null keys never match, so they can go to any shard.
    salt = F.xxhash64(F.spark_partition_id(), *skewed_df.columns)
    has_null_key = F.array_contains(F.array(*(F.isnull(key) for key in keys)), True)
    shard = F.when(has_null_key, salt).otherwise(F.pmod(salt, num_shards))

    salted = skewed_df.join(hot_keys, list(keys), "left").withColumn("_shard", shard)
    replicated = lookup_df.join(hot_keys, list(keys), "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [*keys, "_shard"], how)
        .drop("_shard")
    )


def top_k_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``rank_column``.

    Spark plans this pattern as a window group limit both before and after the shuffle, so each
    task shuffles at most ``k`` rows per key regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Each task shuffles at most one row per key."""
    return top_k_per_key(rows, keys, order, 1, "_place").drop("_place")


def row_number_per_key(
    rows: DataFrame, key: str, order: Sequence[Column], number: str
) -> DataFrame:
    """Number all rows of each non-null key from 1, without sorting a hot key in a single task."""
    ordinary_rows, hot_rows = split_hot_keys(rows, key)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    numbered = ordinary_rows.withColumn(number, row_number.cast("long"))
    if hot_rows is None:
        return numbered
    return numbered.unionByName(
        _row_number_by_range_partition(hot_rows, key, order, number)
    )


def _row_number_by_range_partition(
    rows: DataFrame, key: str, order: Sequence[Column], number: str
) -> DataFrame:
    """Range-partition the rows and number them per key within each partition.

    A key that spans partitions is offset by its row count in the preceding partitions.
    """
    partitioned = materialize(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(key, *order, "_origin")
        .withColumn("_slice", F.spark_partition_id())
        .drop("_origin")
    )
    offset_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one offset per partition: only its first key can continue from an earlier one.
    offsets = (
        partitioned.groupBy(key, "_slice")
        .count()
        .select(key, "_slice", F.sum("count").over(offset_window).alias("_offset"))
        .dropna(subset="_offset")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(key, "_slice").orderBy(*order)
    )
    return (
        partitioned.join(F.broadcast(offsets), [key, "_slice"], "left")
        .withColumn(number, F.coalesce("_offset", F.lit(0)) + local_row_number)
        .drop("_slice", "_offset")
    )
