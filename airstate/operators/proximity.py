"""Aircraft proximity search using grid equi-joins instead of comparing all pairs.

The grid is three-dimensional and Earth-centred, so the antimeridian and the poles need no special
handling. Chord distance never exceeds great-circle distance, so no pair in range can be missed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions import geo, times
from airstate.functions.alerts import DEFAULT_THRESHOLDS, AlertThresholds, is_alert
from airstate.operators.skew import salted_join, split_hot_keys, top_k_per_key
from airstate.operators.staging import airborne, with_speed_kmh
from airstate.session import materialize

# Cell width as a multiple of the search range. Wider cells mean fewer copies but more candidates.
RANGES_PER_CELL = 6
ROWS_PER_SHARD = 2_000

# An aircraft with more rows than this in one poll is a hot key and is never joined to itself.
MAX_ROWS_PER_SIGHTING = 1_000

# A cell with more query sites than this is searched at a smaller radius first.
CROWDED_SITES = 64
SMALLEST_RADIUS_KM = 1e-6

POLL = ["extracted_at"]
SITE = [*POLL, "longitude", "latitude"]


def _grid_axes(radius_km: float, ranges: Mapping[str, float]) -> list[Column]:
    """Return a row's coordinate on each grid axis, in units of cell width."""
    axes = [(axis, radius_km) for axis in geo.cartesian_km(geo.position())]
    axes += [(F.col(name), max_delta) for name, max_delta in ranges.items()]
    return [axis / (max_delta * RANGES_PER_CELL) for axis, max_delta in axes]


def _with_grid_cell(
    rows: DataFrame, join_keys: Sequence[str], axes: list[Column]
) -> DataFrame:
    return rows.withColumn("cell", F.xxhash64(*join_keys, *map(F.floor, axes)))


def _explode_search_cells(
    rows: DataFrame, join_keys: Sequence[str], axes: list[Column]
) -> DataFrame:
    """Replicate each row to every cell that its search range overlaps: one or two per axis."""
    radius_in_cells = (1 + 1e-6) / RANGES_PER_CELL
    axis_cols = [f"_axis{i}" for i in range(len(axes))]
    exploded = rows.withColumns(dict(zip(axis_cols, axes)))
    for name in axis_cols:
        cell_range = F.sequence(
            F.floor(F.col(name) - radius_in_cells),
            F.floor(F.col(name) + radius_in_cells),
        )
        exploded = exploded.withColumn(name, F.explode(cell_range))
    return exploded.select(
        *rows.columns, F.xxhash64(*join_keys, *axis_cols).alias("cell")
    )


def find_pairs_within_radius(
    left_df: DataFrame,
    right_df: DataFrame,
    radius_km: float,
    join_keys: Sequence[str] = (),
    ranges: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return the pairs of rows that match on ``join_keys`` and are at most ``radius_km`` apart.

    ``ranges`` maps additional columns to their maximum allowed difference; each becomes another
    grid axis. The left and right rows are returned as the structs ``seeker`` and ``other``, with
    ``distance_km``. Dense cells are salted across several tasks.
    """
    ranges = ranges or {}
    axes = _grid_axes(radius_km, ranges)
    probes = _explode_search_cells(left_df, join_keys, axes)
    targets = _with_grid_cell(right_df, join_keys, axes)
    candidates = salted_join(
        targets.select("cell", F.struct(*right_df.columns).alias("other")),
        probes.select("cell", F.struct(*left_df.columns).alias("seeker")),
        ["cell"],
        rows_per_shard=ROWS_PER_SHARD,
    )
    left, right = F.col("seeker"), F.col("other")
    is_match = F.lit(True)
    for name in join_keys:
        is_match &= left[name] == right[name]
    for name, max_delta in ranges.items():
        is_match &= F.abs(F.try_subtract(left[name], right[name])) <= max_delta
    return (
        candidates.filter(is_match)
        .select(left, right, geo.distance_km(left, right).alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
    )


def close_encounters(
    curated: DataFrame,
    radius_km: float = 9.26,
    vertical_m: float = 300.0,
    seconds: int = 30,
) -> DataFrame:
    """Find airborne aircraft pairs that lost separation in each poll, with their minimum distance.

    The default radius is five nautical miles. A gap of exactly ``vertical_m`` counts as separated.
    """
    # Most positions are within seconds of their poll. Centring a cell on the poll time avoids
    # replicating them along the time axis.
    cell_start = (
        times.epoch_seconds(F.col("extracted_at")) - seconds * RANGES_PER_CELL // 2
    )
    time_offset = F.try_subtract("time_position", cell_start).alias("clock")
    valid_states = airborne(curated).dropna(
        subset=["icao24", "time_position", "baro_altitude"]
    )
    positions = materialize(
        valid_states.select(*SITE, "icao24", "baro_altitude", time_offset).distinct()
    )

    a, b = F.col("seeker"), F.col("other")
    return (
        _find_aircraft_pairs(
            positions, radius_km, {"baro_altitude": vertical_m, "clock": seconds}
        )
        .filter(F.abs(a["baro_altitude"] - b["baro_altitude"]) < vertical_m)
        .groupBy(
            a["extracted_at"].alias("extracted_at"),
            F.least(a["icao24"], b["icao24"]).alias("icao24_a"),
            F.greatest(a["icao24"], b["icao24"]).alias("icao24_b"),
        )
        .agg(F.min("distance_km").alias("distance_km"))
    )


def _find_aircraft_pairs(
    positions: DataFrame, radius_km: float, ranges: Mapping[str, float]
) -> DataFrame:
    """Find each in-range pair of deduplicated positions from different aircraft in a poll, once.

    An address shared by many transponders can be a hot key within a poll, and a self-join would
    pair all of its positions only to discard them. Hot keys are therefore joined separately: to the
    regular rows, and to other hot keys by adding each address in range of the cell to the join key.
    """
    keyed_positions = positions.withColumn("sighting", F.xxhash64(*POLL, "icao24"))
    regular, hot = split_hot_keys(keyed_positions, "sighting", MAX_ROWS_PER_SIGHTING)
    regular = regular.drop("sighting")
    pairs = find_pairs_within_radius(regular, regular, radius_km, POLL, ranges)
    pairs = pairs.filter(F.col("seeker.icao24") < F.col("other.icao24"))
    if hot is None:
        return pairs

    hot = hot.drop("sighting")
    targets = hot.withColumn("sought", F.col("icao24"))
    axes = _grid_axes(radius_km, ranges)
    nearby_addresses = (
        _explode_search_cells(targets, POLL, axes).select("cell", "sought").distinct()
    )
    probes = salted_join(
        _with_grid_cell(hot, POLL, axes), nearby_addresses, ["cell"]
    ).drop("cell")
    probes = probes.filter(F.col("icao24") < F.col("sought"))
    hot_pairs = find_pairs_within_radius(
        probes, targets, radius_km, [*POLL, "sought"], ranges
    )
    mixed_pairs = find_pairs_within_radius(regular, hot, radius_km, POLL, ranges)
    return pairs.union(mixed_pairs).unionByName(hot_pairs, allowMissingColumns=True)


def nearest_traffic_to_alerts(
    curated: DataFrame,
    k: int = 3,
    radius_km: float = 50.0,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    crowded_sites: int = CROWDED_SITES,
) -> DataFrame:
    """Find the ``k`` nearest airborne neighbours within range of each alerted aircraft, per poll.

    The search runs once per site (a position in a poll) and fetches ``k + 1`` neighbours, since one
    of them may be the alerted aircraft itself.
    """
    aircraft = materialize(
        with_speed_kmh(airborne(curated))
        .filter(F.isnotnull("icao24"))
        .groupBy("extracted_at", "icao24")
        .agg(
            F.min(geo.position()).alias("at"),
            F.bool_or(is_alert(thresholds)).alias("alerted"),
        )
        .select("extracted_at", "icao24", "at.*", "alerted")
    )
    alerted = materialize(aircraft.filter("alerted").select(*SITE, "icao24"))
    traffic = aircraft.select(*SITE, "icao24")
    nearest = _find_k_nearest(
        alerted.select(*SITE).distinct(), traffic, k + 1, radius_km, crowded_sites
    )

    neighbours = salted_join(alerted, nearest, SITE)
    neighbours = neighbours.filter(F.col("icao24") != F.col("neighbour_icao24"))
    keys = ["extracted_at", "icao24"]
    order_by = ["distance_km", "neighbour_icao24"]
    ranked = top_k_per_key(neighbours, keys, order_by, k, "neighbour_rank")
    return ranked.select(*keys, "neighbour_rank", "neighbour_icao24", "distance_km")


def _find_k_nearest(
    sites: DataFrame, traffic: DataFrame, k: int, radius_km: float, crowded_sites: int
) -> DataFrame:
    """Find the ``k`` nearest aircraft in range of each site, with their distance rank in ``place``.

    In dense cells, pairing every site with all traffic in range would be quadratic. Those sites
    recursively search an eighth of the radius first, and stop if that finds ``k`` neighbours. The
    remaining sites are sparse, so each aircraft is a candidate for a bounded number of them.
    """
    axes = _grid_axes(radius_km, {})
    indexed_sites = _with_grid_cell(sites, POLL, axes)
    dense_cells = (
        indexed_sites.groupBy("cell").count().filter(F.col("count") > crowded_sites)
    )
    if radius_km < SMALLEST_RADIUS_KM or dense_cells.isEmpty():
        return _find_k_nearest_in_radius(sites, traffic, k, radius_km)

    dense_sites = materialize(
        salted_join(indexed_sites, dense_cells, ["cell"]).select(*SITE)
    )
    search_cells = (
        _explode_search_cells(dense_sites, POLL, axes).select("cell").distinct()
    )
    candidates = salted_join(
        _with_grid_cell(traffic, POLL, axes), search_cells, ["cell"]
    )
    nearest = _find_k_nearest(
        dense_sites,
        materialize(candidates.drop("cell")),
        k,
        radius_km / 8,
        crowded_sites,
    )
    nearest = materialize(nearest)

    resolved_sites = nearest.filter(F.col("place") == k).select(*SITE)
    fallback = _find_k_nearest_in_radius(
        sites.join(resolved_sites, SITE, "left_anti"), traffic, k, radius_km
    )
    return nearest.join(resolved_sites, SITE, "left_semi").unionByName(fallback)


def _find_k_nearest_in_radius(
    sites: DataFrame, traffic: DataFrame, k: int, radius_km: float
) -> DataFrame:
    candidates = find_pairs_within_radius(sites, traffic, radius_km, POLL).select(
        "seeker.*", F.col("other.icao24").alias("neighbour_icao24"), "distance_km"
    )
    return top_k_per_key(
        candidates, SITE, ["distance_km", "neighbour_icao24"], k, "place"
    )
