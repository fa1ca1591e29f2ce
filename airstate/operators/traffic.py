"""Traffic aggregations over the full history, by time, country and location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions import fleet_totals, geo, times
from airstate.functions.numbers import speed_kmh
from airstate.operators.dashboard import (
    HISTOGRAM_BIN_WIDTH_M,
    NUM_HISTOGRAM_BINS,
    histogram_bucket,
)
from airstate.operators.skew import broadcast_if_small
from airstate.operators.timelines import Timelines, poll_window

SAMPLE_SLICES = 4_096


def replay_dashboard_history(curated: DataFrame) -> DataFrame:
    """Compute the dashboard's headline metrics as of each poll.

    Only rows at a poll's latest position time can ever be current, so each poll is aggregated to
    the totals for that second before the polls are sorted.
    """
    per_second = curated.groupBy("extracted_at", "time_position").agg(
        *fleet_totals.build_aggregates()
    )
    polls = per_second.groupBy("extracted_at").agg(
        F.sum("active").alias("poll_rows"),
        F.max("time_position").alias("newest"),
        *(
            F.max_by(name, "time_position").alias(name)
            for name in fleet_totals.TOTAL_COLUMNS
        ),
    )
    is_current = F.col("newest") == F.col("last_update")
    update_window = Window.partitionBy("last_update").orderBy("extracted_at")
    totals = {
        name: F.coalesce(
            F.sum(F.when(is_current, F.col(name))).over(update_window), F.lit(0)
        )
        for name in fleet_totals.TOTAL_COLUMNS
    }
    metrics = (*fleet_totals.COUNT_COLUMNS, fleet_totals.mean_speed(), "poll_rows")
    return (
        polls.withColumn("last_update", F.max("newest").over(poll_window()))
        .withColumns(totals)
        .select("extracted_at", "last_update", *metrics)
    )


def hourly_top_countries(curated: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest countries per hour, with their share and previous-hour rank."""
    hour = times.to_epoch_hour(F.col("extracted_at")).alias("hour")
    hour_window = Window.partitionBy("hour")
    rank_window = hour_window.orderBy(F.desc("observations"), "origin_country")
    previous_hour_window = (
        Window.partitionBy("origin_country").orderBy("hour").rangeBetween(-1, -1)
    )
    return (
        curated.filter(F.isnotnull("origin_country"))
        .groupBy(hour, "origin_country")
        .agg(F.count("*").alias("observations"))
        .withColumn("country_rank", F.row_number().over(rank_window))
        .withColumn(
            "share", F.col("observations") / F.sum("observations").over(hour_window)
        )
        .select(
            times.epoch_hour_to_timestamp(F.col("hour")).alias("hour_start"),
            "country_rank",
            "origin_country",
            "observations",
            "share",
            F.min("country_rank").over(previous_hour_window).alias("previous_rank"),
        )
        .filter(F.col("country_rank") <= k)
    )


def hourly_altitude_profile(
    curated: DataFrame,
    width: int = HISTOGRAM_BIN_WIDTH_M,
    bins: int = NUM_HISTOGRAM_BINS,
) -> DataFrame:
    """Build an altitude histogram per clock hour, zero-filling empty bins and missing hours."""
    hour = times.to_epoch_hour(F.col("extracted_at")).alias("hour")
    counts = curated.groupBy(hour, histogram_bucket(width)).agg(
        F.count("*").alias("observations")
    )
    start_hour, end_hour = (
        curated.select(hour).agg(F.min("hour"), F.max("hour") + 1).first()
    )
    hours = curated.sparkSession.range(start_hour or 0, end_hour or 0).toDF("hour")
    grid = hours.withColumn(
        "alt_low", F.explode(F.lit([band * width for band in range(bins)]))
    )
    hourly_total = F.sum("observations").over(Window.partitionBy("hour"))
    return (
        grid.join(counts, ["hour", "alt_low"], "left")
        .fillna(0, "observations")
        .select(
            times.epoch_hour_to_timestamp(F.col("hour")).alias("hour_start"),
            F.col("alt_low").cast("long"),
            "observations",
            F.try_divide("observations", hourly_total).alias("share"),
        )
    )


def traffic_rollup(curated: DataFrame) -> DataFrame:
    """Roll up observations, exact distinct aircraft and mean speed by day, country, ground status.

    ``depth`` is the number of grouping keys that apply to a row. Rows are pre-aggregated per
    aircraft, so the rollup expands that much smaller table instead of the full history.
    """
    keys = ("snapshot_date", "origin_country", "on_ground")
    per_aircraft = (
        curated.withColumn("snapshot_date", F.to_date("extracted_at"))
        .groupBy(*keys, "icao24")
        .agg(
            F.count("*").alias("observations"),
            F.sum(speed_kmh()).alias("speed_sum"),
            F.count("velocity").alias("speed_count"),
        )
    )
    rolled_up = per_aircraft.rollup(*keys).agg(
        (len(keys) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("observations").alias("observations"),
        F.count_distinct("icao24").alias("aircraft"),
        F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("mean_speed_kmh"),
    )
    return rolled_up.select(
        "depth", *keys, "observations", "aircraft", "mean_speed_kmh"
    )


def traffic_density_tiles(
    curated: DataFrame, cell_sizes: Sequence[float] = (16.0, 4.0, 1.0, 0.25)
) -> DataFrame:
    """Aggregate traffic per grid cell at several sizes, each an integer multiple of the smallest.

    The history is scanned once to build the finest grid per aircraft; coarser grids derive from it.
    """
    min_size = min(cell_sizes)
    if any(size % min_size for size in cell_sizes):
        raise ValueError(f"Cell sizes must be multiples of the smallest: {cell_sizes}")
    per_aircraft = curated.groupBy(
        *geo.grid_cell(geo.position(), min_size), "icao24"
    ).agg(
        F.count("*").alias("observations"),
        F.count_if("on_ground").alias("grounded"),
        F.sum("baro_altitude").alias("altitude_sum"),
        F.count("baro_altitude").alias("altitude_count"),
    )
    cell_keys = [
        F.floor(F.col(name) / (F.col("cell_size") / min_size)).cast("int").alias(name)
        for name in ("cell_row", "cell_col")
    ]
    return (
        per_aircraft.withColumn(
            "cell_size", F.explode(F.lit([float(s) for s in cell_sizes]))
        )
        .groupBy("cell_size", *cell_keys)
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("grounded").alias("grounded"),
            F.count_distinct("icao24").alias("aircraft"),
            F.try_divide(F.sum("altitude_sum"), F.sum("altitude_count")).alias(
                "mean_altitude"
            ),
        )
    )


def fleet_turnover(curated: DataFrame) -> DataFrame:
    """Count aircraft per poll, and how many appeared, disappeared or were first seen."""
    rows = curated.select("icao24", "extracted_at")
    has_icao24 = F.isnotnull("icao24")
    timelines = Timelines.of(rows.filter(has_icao24), "icao24", "extracted_at")
    # Rows with a null icao24 are added back but not counted, so that every poll is in the result.
    cohorts = (
        timelines.carry(seen_at=F.col("extracted_at"))
        .points()
        .unionByName(rows.filter(~has_icao24), allowMissingColumns=True)
        .groupBy("extracted_at", "seen_at")
        .agg(F.count("icao24").alias("aircraft"))
    )
    polls = cohorts.groupBy("extracted_at").agg(
        F.sum("aircraft").alias("aircraft"),
        F.sum(F.when(F.isnull("seen_at"), F.col("aircraft")).otherwise(0)).alias(
            "first_seen"
        ),
        F.max(F.struct("seen_at", "aircraft")).alias("most_recent"),
    )
    from_previous_poll = F.col("most_recent.seen_at") == F.lag("extracted_at").over(
        poll_window()
    )
    retained_count = F.when(
        from_previous_poll, F.col("most_recent.aircraft")
    ).otherwise(0)
    return polls.select(
        "extracted_at",
        "aircraft",
        (F.col("aircraft") - retained_count).alias("appeared"),
        (F.lag("aircraft", default=0).over(poll_window()) - retained_count).alias(
            "vanished"
        ),
        "first_seen",
    )


def sample_map_points(
    curated: DataFrame, per_cell: int = 20, cell_size: float = 4.0, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``per_cell`` rows from each map cell, independent of input order.

    Each cell's rows are ordered by a hash of their values, and indices into that order are sampled.
    Row counts per hash bucket locate the bucket for each index, so only rows in those few buckets
    are shuffled. Duplicate rows each get their own index.
    """
    point_columns = ("icao24", "extracted_at", "longitude", "latitude")
    cell_keys = ["cell_row", "cell_col"]
    bucket_keys = ["cell_row", "cell_col", "slice"]
    hash_bucket = F.pmod(F.xxhash64(*point_columns), F.lit(SAMPLE_SLICES)).alias(
        "slice"
    )
    rows = curated.select(
        *geo.grid_cell(geo.position(), cell_size), hash_bucket, *point_columns
    )

    cell_total = F.col("cell_observations")
    count = F.col("count")
    bucket_offset = F.col("before")
    cell_window = Window.partitionBy(*cell_keys)
    buckets = (
        rows.groupBy(*bucket_keys)
        .count()
        .withColumn("before", F.sum(count).over(cell_window.orderBy("slice")) - count)
        .groupBy(*cell_keys)
        .agg(
            F.sum(count).alias("cell_observations"),
            F.collect_list(F.struct("before", "slice")).alias("slices"),
        )
    )
    indices = _sample_distinct_indices(
        cell_total, per_cell, F.xxhash64(F.lit(seed), *cell_keys)
    )
    target_bucket = F.array_max(
        F.filter("slices", lambda bucket: bucket.before <= F.col("place"))
    )
    indices_by_bucket = (
        buckets.select("*", F.posexplode(indices).alias("draw", "place"))
        .select(
            *cell_keys, cell_total, "draw", "place", F.inline(F.array(target_bucket))
        )
        .withColumn("place", F.col("place") - bucket_offset)
        .groupBy(*bucket_keys, cell_total)
        .agg(F.collect_list(F.struct("draw", "place")).alias("draws"))
    )

    end_offset = F.sum(count).over(
        Window.partitionBy(*bucket_keys).orderBy(*point_columns)
    )
    return (
        rows.join(broadcast_if_small(indices_by_bucket), bucket_keys)
        .groupBy(*bucket_keys, cell_total, "draws", *point_columns)
        .count()
        .withColumn("end", end_offset)
        .select("*", F.inline("draws"))
        .filter(F.col("place").between(F.col("end") - count, F.col("end") - 1))
        .select(
            *cell_keys,
            (F.col("draw") + 1).alias("sample_no"),
            cell_total,
            *point_columns,
        )
    )


def _sample_distinct_indices(size: Column, num_samples: int, seed: Column) -> Column:
    """Sample up to ``num_samples`` distinct integers in ``[0, size)`` using Floyd's algorithm."""

    def sample_next(acc: Column, bound: Column) -> Column:
        index = F.pmod(F.xxhash64(seed, bound), bound + 1)
        return F.array_append(
            acc, F.when(F.array_contains(acc, index), bound).otherwise(index)
        )

    upper_bounds = F.sequence(F.greatest(size - num_samples, F.lit(0)), size - 1)
    return F.aggregate(upper_bounds, F.array().cast("array<long>"), sample_next)
