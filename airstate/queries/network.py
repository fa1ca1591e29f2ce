"""Queries that derive airfields, routes and hubs from ground and airborne positions."""

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import network
from airstate.queries import shared_sql as sql
from airstate.queries.flights import TAKEOFFS_AND_LANDINGS_SQL
from airstate.sources import inputs


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of all observed trips."""
    return network.route_counts(inputs.CURATED.read(spark, data_dir))


ROUTE_COUNTS_SQL = f"""
    WITH stops AS (
        SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position) AS fix_no
        FROM {sql.STATUS_FIXES} QUALIFY on_ground AND fix_no > 0
    )
    SELECT floor(a.latitude * 4)::INT AS from_row, floor(a.longitude * 4)::INT AS from_col,
           floor(b.latitude * 4)::INT AS to_row, floor(b.longitude * 4)::INT AS to_col,
           count(*) AS trips, count(DISTINCT b.icao24) AS aircraft,
           median(b.time_position - a.time_position) AS median_seconds
    FROM {sql.steps("stops")} WHERE b.fix_no > a.fix_no + 1 GROUP BY ALL"""


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields as connected components of grid cells with aircraft on the ground."""
    return network.discover_airfields(inputs.CURATED.read(spark, data_dir))


_CELL = "[floor(latitude * 64), floor(longitude * 64)]::INT[] AS cell"

_AIRFIELDS_CTE = f"""
    WITH RECURSIVE stands AS (
        SELECT *, {_CELL} FROM curated_states WHERE on_ground AND icao24 NOTNULL
    ), busy AS (
        SELECT cell FROM stands GROUP BY cell HAVING count(DISTINCT icao24) >= 2
    ), reached(cell, member) AS (
        SELECT cell, cell FROM busy
        UNION
        SELECT r.cell, b.cell FROM reached r JOIN busy b
            ON abs(b.cell[1] - r.member[1]) <= 1 AND abs(b.cell[2] - r.member[2]) <= 1
    ), airfields AS (
        SELECT cell, min(member) AS corner FROM reached GROUP BY cell
    )"""

DISCOVER_AIRFIELDS_SQL = f"""{_AIRFIELDS_CTE}
    SELECT corner[1] AS cell_row, corner[2] AS cell_col, count(DISTINCT cell) AS cells,
           count(*) AS observations, count(DISTINCT icao24) AS aircraft,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM stands JOIN airfields USING (cell) GROUP BY corner"""


def airfield_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily take-offs and landings at each detected airfield."""
    return network.airfield_movements(inputs.CURATED.read(spark, data_dir))


AIRFIELD_MOVEMENTS_SQL = f"""{_AIRFIELDS_CTE}
    SELECT corner[1] AS cell_row, corner[2] AS cell_col,
           make_timestamp(time_after * 1000000)::DATE AS movement_date,
           count(*) FILTER (movement = 'takeoff') AS takeoffs,
           count(*) FILTER (movement = 'landing') AS landings, count(DISTINCT icao24) AS aircraft
    FROM (SELECT *, {_CELL} FROM ({TAKEOFFS_AND_LANDINGS_SQL})) JOIN airfields USING (cell)
    GROUP BY ALL"""


def rank_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by centrality in the graph of observed trips."""
    return network.rank_hubs(inputs.CURATED.read(spark, data_dir))


def hops_from_busiest_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from the busiest hub to each location."""
    return network.hops_from_busiest_hub(inputs.CURATED.read(spark, data_dir))
