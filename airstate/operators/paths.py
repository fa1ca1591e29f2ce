"""Flight path cleaning with sequential algorithms, where each decision depends on earlier ones.

A path of up to ``max_fixes`` fixes is processed in a single task. Longer paths, such as that of an
address shared by many transponders, are first split into chunks of at most that size by distributed
passes that give exactly the same result.
"""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.alerts import DEFAULT_THRESHOLDS
from airstate.functions.kernels import douglas_peucker, find_reachable_fixes
from airstate.functions.numbers import clamp
from airstate.operators.fixes import position_fixes
from airstate.operators.skew import MAX_ROWS_PER_KEY, broadcast_if_small
from airstate.operators.timelines import Timelines
from airstate.session import materialize

# Each split costs a pass over the path, so simplification uses larger chunks of about 10 MB.
MAX_FIXES_TO_SIMPLIFY = 300_000

FIX_COLUMNS = ("time_position", "longitude", "latitude")
CHUNK_KEYS = ["icao24", "piece"]
FIRST_CHUNK_ID = -(2**63)


def _single_chunk_paths(curated: DataFrame, max_fixes: int) -> Timelines:
    """Assign each path to a single chunk. Only hot keys can have more than ``max_fixes`` fixes."""
    fixes = position_fixes(curated, min(max_fixes, MAX_ROWS_PER_KEY))
    return fixes.with_columns(piece=F.lit(FIRST_CHUNK_ID))


def _collect_paths(fixes: DataFrame) -> DataFrame:
    """Collect each chunk's fixes into a time-ordered array. Callers must bound the chunk size."""
    return fixes.groupBy(*CHUNK_KEYS).agg(
        F.sort_array(F.collect_list(F.struct(*FIX_COLUMNS))).alias("path")
    )


def _evaluate_path_rule(rule: Callable, path: Column) -> Column:
    """Apply ``rule(offsets, times, lons, lats)`` and pair each ``fix`` with its ``passed`` flag."""

    @F.arrow_udf("array<boolean>")
    def apply_rule(paths: pa.Array) -> pa.Array:
        offsets = paths.offsets.to_numpy() - paths.offsets[0].as_py()
        columns = [column.to_numpy() for column in paths.flatten().flatten()]
        return pa.ListArray.from_arrays(offsets, rule(offsets, *columns))

    return F.arrays_zip(path.alias("fix"), apply_rule(path).alias("passed"))


def simplify_tracks(
    curated: DataFrame, tolerance: float = 0.05, max_fixes: int = MAX_FIXES_TO_SIMPLIFY
) -> DataFrame:
    """Simplify each aircraft's path with Douglas-Peucker and return the retained fixes.

    ``tolerance`` is in degrees, with longitude and latitude treated as planar coordinates.
    """
    paths = _single_chunk_paths(curated, max_fixes)
    fixes = paths.ordinary
    if paths.hot is not None:
        fixes = fixes.unionByName(
            _split_at_farthest(paths.hot, tolerance, max(max_fixes, 2))
        )
    results = _evaluate_path_rule(
        lambda offsets, _, x, y: douglas_peucker(offsets, x, y, tolerance),
        F.col("path"),
    )
    # A chunk's id is the time of its split point. The previous chunk ends with the same fix, so
    # drop the duplicate.
    return (
        _collect_paths(fixes)
        .select(*CHUNK_KEYS, F.inline(results))
        .filter(F.col("passed") & (F.col("fix.time_position") != F.col("piece")))
        .select("icao24", "fix.*")
    )


def _split_at_farthest(fixes: DataFrame, tolerance: float, max_fixes: int) -> DataFrame:
    """Run the first Douglas-Peucker splits as aggregations until no chunk exceeds ``max_fixes``."""
    time = F.col("time_position")
    fix = F.struct(*FIX_COLUMNS)
    pivot = F.col("pivot")
    is_endpoint = (fix == F.col("start")) | (fix == F.col("end"))
    distance = F.when(
        ~is_endpoint, _segment_distance(fix, F.col("start"), F.col("end"))
    )
    farthest = F.max(F.struct(distance.alias("distance"), (-time).alias("earliness")))
    chunk_ids = (
        F.when(time == pivot, F.array("piece", pivot))
        .when(time > pivot, F.array(pivot))
        .when((time < pivot) | is_endpoint, F.array("piece"))
    )

    completed_chunks = []
    while True:
        fixes = materialize(fixes.hint("rebalance"))
        oversized_chunks = broadcast_if_small(
            fixes.groupBy(*CHUNK_KEYS)
            .agg(
                F.count("*").alias("size"),
                F.min(fix).alias("start"),
                F.max(fix).alias("end"),
            )
            .filter(F.col("size") > max_fixes)
        )
        if oversized_chunks.isEmpty():
            return reduce(DataFrame.unionByName, completed_chunks, fixes)
        completed_chunks.append(fixes.join(oversized_chunks, CHUNK_KEYS, "left_anti"))

        fixes_to_split = fixes.join(oversized_chunks, CHUNK_KEYS)
        split_time = F.when(farthest["distance"] > tolerance, -farthest["earliness"])
        pivots = broadcast_if_small(
            fixes_to_split.groupBy(*CHUNK_KEYS).agg(split_time.alias("pivot"))
        )
        fixes = fixes_to_split.join(pivots, CHUNK_KEYS).select(
            "icao24", *FIX_COLUMNS, F.explode(chunk_ids).alias("piece")
        )


def _segment_distance(point: Column, start: Column, end: Column) -> Column:
    segment_dx, segment_dy = (
        end[axis] - start[axis] for axis in ("longitude", "latitude")
    )
    point_dx, point_dy = (
        point[axis] - start[axis] for axis in ("longitude", "latitude")
    )
    squared_length = segment_dx * segment_dx + segment_dy * segment_dy
    projection = F.try_divide(
        point_dx * segment_dx + point_dy * segment_dy, squared_length
    )
    fraction = clamp(F.coalesce(projection, F.lit(0.0)), 0.0, 1.0)
    offset_x = point_dx - fraction * segment_dx
    offset_y = point_dy - fraction * segment_dy
    return F.sqrt(offset_x * offset_x + offset_y * offset_y)


def despike_tracks(
    curated: DataFrame,
    max_kmh: float = DEFAULT_THRESHOLDS.sensor_error_kmh,
    max_fixes: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Flag each fix as ``accepted`` if it is reachable at ``max_kmh`` from the last accepted one."""
    paths = _single_chunk_paths(curated, max_fixes)
    anchor = F.col("anchor")
    anchored_path = F.when(anchor.isNull(), F.col("path")).otherwise(
        F.array_prepend("path", anchor)
    )
    results = _evaluate_path_rule(
        lambda *arrays: find_reachable_fixes(*arrays, max_kmh), anchored_path
    )

    chunks = _with_null_anchors(_collect_paths(paths.ordinary))
    if paths.hot is not None:
        chunked_fixes = paths.hot.withColumn(
            "piece", F.floor(F.col("time_position") / max_fixes)
        )
        chunks = chunks.unionByName(
            _with_anchors(_collect_paths(chunked_fixes), results)
        )
    return (
        chunks.select("icao24", "anchor", F.inline(results))
        .filter(~F.col("fix").eqNullSafe(anchor))
        .select("icao24", "fix.*", F.col("passed").alias("accepted"))
    )


def _with_null_anchors(chunks: DataFrame) -> DataFrame:
    fix_type = chunks.schema["path"].dataType.elementType
    return chunks.withColumn("anchor", F.lit(None).cast(fix_type))


def _with_anchors(chunks: DataFrame, rule_results: Column) -> DataFrame:
    """Add each chunk's ``anchor``: the last fix accepted before the chunk begins.

    All chunks are evaluated in parallel, assuming the previous chunk ends with an accepted fix.
    Only those for which the assumption fails are re-evaluated, until the anchors converge.
    """
    chunks = materialize(chunks)
    prev_accepted = F.lag("last_accepted").over(
        Window.partitionBy("icao24").orderBy("piece")
    )
    last_accepted = F.array_max(
        F.filter(rule_results, lambda result: result["passed"])
    )["fix"]
    chunk_state = _with_null_anchors(chunks).select(
        *CHUNK_KEYS,
        "anchor",
        F.array_max("path").alias("last_accepted"),
        F.lit(False).alias("settled"),
    )
    while True:
        is_converged = F.col("settled") & prev_accepted.eqNullSafe(F.col("anchor"))
        chunk_state = materialize(
            chunk_state.withColumns({"settled": is_converged, "anchor": prev_accepted})
        )
        pending = chunk_state.filter(~F.col("settled"))
        if pending.isEmpty():
            return chunks.join(chunk_state.select(*CHUNK_KEYS, "anchor"), CHUNK_KEYS)
        evaluated = chunks.join(pending, CHUNK_KEYS).withColumns(
            {"last_accepted": last_accepted, "settled": F.lit(True)}
        )
        chunk_state = chunk_state.filter("settled").unionByName(evaluated.drop("path"))
