"""Flight network analysis: airfields, routes between places, and hubs.

A place is a cell of a quarter-degree grid, so there are at most about a million of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions import geo, times
from airstate.operators import graph
from airstate.operators.fixes import COORDINATES
from airstate.operators.flights import takeoffs_and_landings, trips
from airstate.operators.skew import salted_join
from airstate.session import materialize

PLACE_CELL_DEGREES = 1 / 4
AIRFIELD_CELL_DEGREES = 1 / 64
MIN_AIRCRAFT_PER_CELL = 2

ROUTE_KEYS = ["from_row", "from_col", "to_row", "to_col"]

# Upper bound on the absolute row and column index of any grid used here.
_GRID_OFFSET = 2**20

# (row, column) offsets for four of a cell's eight neighbours; symmetry covers the other four.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _cell_id(point: Column, degrees: float) -> Column:
    """Encode a point's grid cell as a non-negative id that sorts by row, then column."""
    row, col = (
        index.cast("long") + _GRID_OFFSET for index in geo.grid_cell(point, degrees)
    )
    return row * (2 * _GRID_OFFSET) + col


def _decode_cell_id(id_col: str, prefix: str) -> list[Column]:
    row = F.floor(F.col(id_col) / (2 * _GRID_OFFSET))
    col = F.col(id_col) % (2 * _GRID_OFFSET)
    return [
        (row - _GRID_OFFSET).cast("int").alias(f"{prefix}_row"),
        (col - _GRID_OFFSET).cast("int").alias(f"{prefix}_col"),
    ]


def route_counts(curated: DataFrame) -> DataFrame:
    """Compute trip count, aircraft count and exact median duration per origin and destination.

    The median comes from a histogram of durations, so a busy route's trips are never collected.
    """
    route_trips = materialize(
        trips(curated).select(
            *geo.grid_cell(F.col("origin"), PLACE_CELL_DEGREES, "from"),
            *geo.grid_cell(F.col("destination"), PLACE_CELL_DEGREES, "to"),
            "icao24",
            F.try_subtract("destination.time_position", "origin.time_position").alias(
                "seconds"
            ),
        )
    )
    counts = route_trips.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("trips"), F.count_distinct("icao24").alias("aircraft")
    )
    return counts.join(_median_seconds(route_trips, ROUTE_KEYS), ROUTE_KEYS)


def _median_seconds(durations: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys)
    midpoint_offset = 2 * F.sum("count").over(window.orderBy("seconds")) - F.sum(
        "count"
    ).over(window)
    lower = F.min(F.when(F.col("past_half") >= 0, F.col("seconds")))
    upper = F.min(F.when(F.col("past_half") > 0, F.col("seconds")))
    return (
        durations.groupBy(*keys, "seconds")
        .count()
        .withColumn("past_half", midpoint_offset)
        .groupBy(*keys)
        .agg((lower / 2 + upper / 2).alias("median_seconds"))
    )


def build_route_edges(curated: DataFrame) -> DataFrame:
    """Build ``source`` to ``target`` edges with trip count as ``weight``, excluding self-loops."""
    endpoints = trips(curated).select(
        _cell_id(F.col("origin"), PLACE_CELL_DEGREES).alias("source"),
        _cell_id(F.col("destination"), PLACE_CELL_DEGREES).alias("target"),
    )
    trips_by_edge = endpoints.filter(F.col("source") != F.col("target")).groupBy(
        "source", "target"
    )
    return materialize(trips_by_edge.agg(F.count("*").alias("weight")))


def rank_hubs(
    curated: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every place in the route graph. The scores sum to 1."""
    scores = graph.page_rank(build_route_edges(curated), iterations, damping)
    return scores.select(*_decode_cell_id("node", "place"), "score")


def hops_from_busiest_hub(curated: DataFrame) -> DataFrame:
    """Return each place's minimum hops from the hub with most departures; null if unreachable."""
    edges = build_route_edges(curated)
    departures = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("trips")
    )
    hub = departures.orderBy(F.desc("trips"), "node").limit(1)
    return graph.hop_counts(edges, hub).select(
        *_decode_cell_id("node", "place"), "hops"
    )


def _airfield_cell() -> Column:
    return _cell_id(geo.position(), AIRFIELD_CELL_DEGREES).alias("node")


def _aggregate_ground_observations(curated: DataFrame) -> DataFrame:
    """Count on-ground observations and sum their coordinates per cell (``node``) and aircraft."""
    ground_states = curated.filter(F.col("on_ground") & F.isnotnull("icao24"))
    return ground_states.groupBy(_airfield_cell(), "icao24").agg(
        F.count("*").alias("observations"),
        *(F.sum(name).alias(name) for name in COORDINATES),
    )


def _airfield_cells(ground_stats: DataFrame, min_aircraft: int) -> DataFrame:
    """Map each cell with enough aircraft (``node``) to its airfield's smallest cell (``root``)."""
    dense_cells = (
        ground_stats.groupBy("node")
        .count()
        .filter(F.col("count") >= min_aircraft)
        .select("node")
    )
    neighbour_ids = [
        F.col("node") + row * 2 * _GRID_OFFSET + col for row, col in _NEIGHBOUR_OFFSETS
    ]
    edges = dense_cells.withColumn(
        "neighbour", F.explode(F.array(*neighbour_ids))
    ).join(dense_cells.toDF("neighbour"), "neighbour", "left_semi")
    roots = graph.connected_components(edges, "node", "neighbour")
    return dense_cells.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def discover_airfields(
    curated: DataFrame, min_aircraft: int = MIN_AIRCRAFT_PER_CELL
) -> DataFrame:
    """Find airfields: adjacent cells that each saw at least ``min_aircraft`` on-ground aircraft."""
    ground_stats = materialize(_aggregate_ground_observations(curated))
    joined = salted_join(
        ground_stats, _airfield_cells(ground_stats, min_aircraft), ["node"]
    )
    return joined.groupBy(*_decode_cell_id("root", "cell")).agg(
        F.count_distinct("node").alias("cells"),
        F.sum("observations").alias("observations"),
        F.count_distinct("icao24").alias("aircraft"),
        (F.sum("latitude") / F.sum("observations")).alias("latitude"),
        (F.sum("longitude") / F.sum("observations")).alias("longitude"),
    )


def airfield_movements(
    curated: DataFrame, min_aircraft: int = MIN_AIRCRAFT_PER_CELL
) -> DataFrame:
    """Count take-offs and landings per discovered airfield and UTC day of their later fix."""
    cells = _airfield_cells(
        materialize(_aggregate_ground_observations(curated)), min_aircraft
    )
    movement_date = times.seconds_to_date(F.col("time_after")).alias("movement_date")
    movements = takeoffs_and_landings(curated).select(
        _airfield_cell(), movement_date, "icao24", "movement"
    )
    joined = salted_join(movements, cells, ["node"])
    return joined.groupBy(*_decode_cell_id("root", "cell"), "movement_date").agg(
        F.count_if(F.col("movement") == "takeoff").alias("takeoffs"),
        F.count_if(F.col("movement") == "landing").alias("landings"),
        F.count_distinct("icao24").alias("aircraft"),
    )
