"""Cluster flight legs with a similar path and direction into air corridors.

Each leg is resampled to a fixed number of waypoints. Legs with the same start, middle and end grid
cells are aggregated into a bundle, so a busy route is one row regardless of its leg count. Each
bundle then links to its densest neighbour of similar shape. Bundles whose links lead to the same
density peak form a corridor, so the number of corridors is determined by the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions import geo
from airstate.operators.flights import LEG_KEYS, leg_fixes
from airstate.operators.graph import resolve_roots
from airstate.operators.proximity import find_pairs_within_radius
from airstate.operators.skew import salted_join
from airstate.session import materialize

NUM_WAYPOINTS = 9
WIDTH_KM = 150.0
MIN_LEGS = 3

AXES = ("x", "y", "z")


def resample_legs(curated_df: DataFrame) -> DataFrame:
    """Resample each leg to a ``shape`` array of positions evenly spaced in time, or its only fix."""
    fix_time = F.col("time_position")
    prev_time = F.col("previous.time_position")

    def to_fractional_index(seconds: Column) -> Column:
        scaled_elapsed = (seconds - F.col("start_time")) * (NUM_WAYPOINTS - 1)
        return scaled_elapsed / F.greatest(
            F.col("end_time") - F.col("start_time"), F.lit(1)
        )

    first_idx = F.coalesce(F.floor(to_fractional_index(prev_time)) + 1, F.lit(0))
    last_idx = F.floor(to_fractional_index(fix_time))
    fraction = F.try_divide(
        F.col("waypoint") - to_fractional_index(prev_time),
        to_fractional_index(fix_time) - to_fractional_index(prev_time),
    )
    interpolated = geo.interpolate(F.col("previous"), geo.position(), fraction)
    position = (
        F.when(prev_time.isNull(), geo.position()).otherwise(interpolated).alias("at")
    )
    return (
        leg_fixes(curated_df)
        .reversed()
        .carry(leg_after=F.col("start_time"))
        .with_run_start(F.col("leg_after") == F.col("start_time"), "end_time")
        .points()
        .filter(first_idx <= last_idx)
        .withColumn("waypoint", F.explode(F.sequence(first_idx, last_idx)))
        .groupBy("icao24", "start_time", "end_time")
        .agg(
            F.sort_array(F.collect_list(F.struct("waypoint", position)))["at"].alias(
                "shape"
            )
        )
    )


def assign_corridors(shapes_df: DataFrame, width_km: float = WIDTH_KM) -> DataFrame:
    """Add ``corridor_id`` to legs whose endpoints are at least ``width_km`` apart.

    The ID is derived from one of the corridor's legs. Shorter legs, such as airfield circuits,
    are dropped because they have no meaningful direction at that resolution.
    """
    anchor_indices = {
        "start": 0,
        "middle": NUM_WAYPOINTS // 2,
        "end": NUM_WAYPOINTS - 1,
    }
    anchors = {anchor: F.get("shape", idx) for anchor, idx in anchor_indices.items()}
    coordinates = {
        f"{anchor}_{axis}": value
        for anchor, position in anchors.items()
        for axis, value in zip(AXES, geo.cartesian_km(position))
    }
    bundle_key = F.xxhash64(
        *(F.floor(value / width_km) for value in coordinates.values())
    )
    meets_min_distance = geo.distance_km(anchors["start"], anchors["end"]) >= width_km
    legs_df = shapes_df.filter(anchors["end"].isNotNull() & meets_min_distance)
    legs_df = materialize(legs_df.withColumn("bundle", bundle_key))

    bundles_df = materialize(
        legs_df.groupBy("bundle").agg(
            F.min(F.concat_ws("_", "icao24", F.col("start_time").cast("string"))).alias(
                "node"
            ),
            F.count("*").alias("legs"),
            *(F.avg(value).alias(name) for name, value in coordinates.items()),
        )
    )
    roots_df = resolve_roots(_link_to_densest_neighbour(bundles_df, width_km))
    corridors_df = bundles_df.join(roots_df, "node").select(
        "bundle", F.col("root").alias("corridor_id")
    )
    return salted_join(legs_df, corridors_df, ["bundle"]).drop("bundle")


def _link_to_densest_neighbour(bundles_df: DataFrame, width_km: float) -> DataFrame:
    """Set each bundle's ``root`` to its densest neighbour, which may be the bundle itself.

    Bundles are neighbours if their start, middle and end points are each within ``width_km``.
    Density is the total number of legs in a bundle's neighbourhood.
    """

    def is_within_radius(anchor: str) -> Column:
        deltas = [
            F.col(f"seeker.{anchor}_{axis}") - F.col(f"other.{anchor}_{axis}")
            for axis in AXES
        ]
        return sum(delta * delta for delta in deltas) <= width_km**2

    start = geo.from_cartesian(*(F.col(f"start_{axis}") for axis in AXES))
    coordinate_cols = [
        f"{anchor}_{axis}" for anchor in ("middle", "end") for axis in AXES
    ]
    points_df = bundles_df.withColumn("start", start).select(
        "node", "legs", "start.*", *coordinate_cols
    )
    neighbours_df = materialize(
        find_pairs_within_radius(
            points_df,
            points_df,
            width_km,
            ranges={f"end_{axis}": width_km for axis in AXES},
        )
        .filter(is_within_radius("middle") & is_within_radius("end"))
        .select("seeker.node", "seeker.legs", F.col("other.node").alias("root"))
    )
    density_df = neighbours_df.groupBy("root").agg(F.sum("legs").alias("density"))
    densest_neighbour = F.max_by("root", F.struct("density", "root")).alias("root")
    return neighbours_df.join(density_df, "root").groupBy("node").agg(densest_neighbour)


def corridor_legs(
    curated_df: DataFrame, width_km: float = WIDTH_KM, min_legs: int = MIN_LEGS
) -> DataFrame:
    """Return every leg with its ``corridor_id``, as used in ``learn_route_corridors``.

    Unassigned legs get a ``reason`` instead: ``single_fix``, ``too_short`` (endpoints less than
    ``width_km`` apart) or ``rare_route`` (fewer than ``min_legs`` legs in the corridor).
    """
    shapes_df = materialize(resample_legs(curated_df))
    assigned_df = assign_corridors(shapes_df, width_km).select(*LEG_KEYS, "corridor_id")
    with_counts_df = salted_join(
        assigned_df, assigned_df.groupBy("corridor_id").count(), ["corridor_id"]
    )
    reason = (
        F.when(F.col("start_time") == F.col("end_time"), "single_fix")
        .when(F.isnull("corridor_id"), "too_short")
        .when(F.col("count") < min_legs, "rare_route")
    )
    corridor_id = F.when(reason.isNull(), F.col("corridor_id")).alias("corridor_id")
    legs_df = shapes_df.join(with_counts_df, list(LEG_KEYS), "left")
    return legs_df.select(*LEG_KEYS, "end_time", corridor_id, reason.alias("reason"))


def learn_route_corridors(
    curated_df: DataFrame, width_km: float = WIDTH_KM, min_legs: int = MIN_LEGS
) -> DataFrame:
    """Return the mean path of each corridor with at least ``min_legs`` legs, one row per waypoint.

    ``spread_km`` is the root mean square distance of the corridor's legs from the waypoint.
    """
    legs_df = assign_corridors(resample_legs(curated_df), width_km)
    usage_df = legs_df.groupBy("corridor_id").agg(
        F.count("*").alias("legs"), F.count_distinct("icao24").alias("aircraft")
    )
    coordinates = dict(zip(AXES, geo.cartesian_km(F.col("at"))))
    return (
        legs_df.select("corridor_id", F.posexplode("shape").alias("place", "at"))
        .withColumns(coordinates)
        .groupBy("corridor_id", (F.col("place") + 1).alias("waypoint_no"))
        .agg(
            geo.from_cartesian(*map(F.avg, coordinates)).alias("typical"),
            F.sqrt(sum(map(F.var_pop, coordinates))).alias("spread_km"),
        )
        .join(usage_df.filter(F.col("legs") >= min_legs), "corridor_id")
        .select(
            "corridor_id", "waypoint_no", "typical.*", "spread_km", "legs", "aircraft"
        )
    )
