"""Compute anomaly scores for whole flights relative to other traffic.

Three baselines are learned from all airborne fixes: heading by location, altitude by speed, and
speed by altitude. Each lookup table is bounded in size.
A fourth is learned from whole legs: the ratio of flown distance to direct distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions import geo, times
from airstate.functions.alerts import DEFAULT_THRESHOLDS
from airstate.functions.numbers import clamped_bin_index, total
from airstate.operators.fixes import seconds_since_previous
from airstate.operators.flights import LEG_KEYS, leg_aggregates, leg_fixes
from airstate.operators.staging import with_speed_kmh
from airstate.session import materialize

SCORE_COMPONENTS = ("route", "altitude", "speed", "detour")

# A leg with n fixes is weighted by n / (n + PRIOR_FIXES), so one bad reading does not flag it.
PRIOR_FIXES = 4

# Distance allowance for departure and approach turns.
MANOEUVRE_KM = 100.0

ROUTE_CELL_DEGREES = 2.0
NUM_HEADING_SECTORS = 8

# Lower bounds on spread: smaller differences are noise, however uniform the traffic is.
MIN_ALTITUDE_SPREAD_M = 150.0
MIN_SPEED_SPREAD_KMH = 20.0
MIN_DEVIATION_SPREAD = 0.25

# Larger values are clamped into the top bin, so outliers are compared against a populated bin.
MAX_SPEED_BIN_KMH = 900
MAX_ALTITUDE_BIN_M = 11_000


def learn_unusual_flights(curated: DataFrame, unusual_share: float = 0.01) -> DataFrame:
    """Return each flight leg with component scores, an overall ``score`` and its main ``reason``.

    A component scores 0 at or below the median and up to 1 at the 90th percentile. The overall
    score is the L2 norm of the four components, and ``unusual`` flags the top ``unusual_share``.
    """
    fixes_by_leg = leg_fixes(with_speed_kmh(curated), "baro_altitude", "velocity_kmh")
    fixes = materialize(fixes_by_leg.points())
    altitude = F.col("baro_altitude")
    speed = F.col("velocity_kmh")
    speed_bin = clamped_bin_index(speed, 50, 0, MAX_SPEED_BIN_KMH)
    altitude_bin = clamped_bin_index(altitude, 500, 0, MAX_ALTITUDE_BIN_M)

    scored_fixes = _with_route_rarity(fixes, "route")
    scored_fixes = _with_deviation(
        scored_fixes, fixes, "altitude", altitude, speed_bin, MIN_ALTITUDE_SPREAD_M
    )
    scored_fixes = _with_deviation(
        scored_fixes, fixes, "speed", speed, altitude_bin, MIN_SPEED_SPREAD_KMH
    )
    means = [F.avg(name).alias(name) for name in ("route", "altitude", "speed")]
    legs = materialize(
        scored_fixes.groupBy(*LEG_KEYS).agg(
            *leg_aggregates(), *means, _log_detour_ratio().alias("detour")
        )
    )

    quantiles = legs.agg(
        *(F.percentile_approx(name, [0.5, 0.9]) for name in SCORE_COMPONENTS)
    ).first()
    scores = {
        name: _normalize_score(F.col(name), *(bounds or (0, 0)))
        for name, bounds in zip(SCORE_COMPONENTS, quantiles)
    }
    top_component = F.greatest(
        *(
            F.struct(scores[name].alias("score"), F.lit(name).alias("name"))
            for name in SCORE_COMPONENTS
        )
    )
    scored_legs = legs.select(
        *legs.drop(*SCORE_COMPONENTS).columns,
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        F.sqrt(sum(score * score for score in scores.values())).alias("score"),
        F.when(top_component["score"] > 0, top_component["name"]).alias("reason"),
    )
    threshold = scored_legs.agg(
        F.percentile_approx("score", 1 - unusual_share)
    ).scalar()
    return scored_legs.withColumn("unusual", F.col("score") > threshold)


def _log_detour_ratio() -> Column:
    """Return an aggregate expression for the log ratio of a leg's flown to direct distance.

    Impossibly fast steps are treated as position errors and excluded from the flown distance.
    """
    step_km = geo.distance_km(F.col("previous"), geo.position())
    max_step_km = (
        DEFAULT_THRESHOLDS.sensor_error_kmh * seconds_since_previous() / times.HOUR
    )
    start, end = (
        geo.position(
            agg_fn("longitude", "time_position"), agg_fn("latitude", "time_position")
        )
        for agg_fn in (F.min_by, F.max_by)
    )
    flown_km = total(F.when(step_km <= max_step_km, step_km))
    direct_km = geo.distance_km(start, end)
    return F.log((flown_km + MANOEUVRE_KM) / (direct_km + MANOEUVRE_KM))


def _with_route_rarity(fixes: DataFrame, output_col: str) -> DataFrame:
    """Add the negative log of the distinct aircraft count for each grid cell and heading sector."""
    row, col = geo.grid_cell(geo.position(), ROUTE_CELL_DEGREES)
    sector = F.floor(
        geo.bearing(F.col("previous"), geo.position()) / 360 * NUM_HEADING_SECTORS + 0.5
    )
    route_keys = {
        "cell_row": row,
        "cell_col": col,
        "sector": sector % NUM_HEADING_SECTORS,
    }
    keyed_fixes = fixes.withColumns(route_keys)
    rarity = keyed_fixes.groupBy(*route_keys).agg(
        (-F.log(F.count_distinct("icao24"))).alias(output_col)
    )
    return keyed_fixes.join(F.broadcast(rarity), list(route_keys), "left").drop(
        *route_keys
    )


def _with_deviation(
    df: DataFrame,
    fixes: DataFrame,
    output_col: str,
    value: Column,
    band: Column,
    min_spread: float,
) -> DataFrame:
    """Add the log-scaled deviation of ``value`` from its band's median, in interquartile ranges.

    Log scaling prevents a single spike from outweighing a sustained deviation.
    """
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    band_quartiles = fixes.groupBy(band.alias("band")).agg(
        F.percentile_approx(value, [0.25, 0.5, 0.75], 1_000).alias("quartiles")
    )
    deviation = F.log1p(F.abs(value - median) / F.greatest(q3 - q1, F.lit(min_spread)))
    joined = df.withColumn("band", band).join(
        F.broadcast(band_quartiles), "band", "left"
    )
    return joined.withColumn(output_col, deviation).drop("band", "quartiles")


def _normalize_score(value: Column, median: float, p90: float) -> Column:
    excess = F.greatest(
        (value - median) / max(p90 - median, MIN_DEVIATION_SPREAD), F.lit(0.0)
    )
    return excess * F.col("n_points") / (F.col("n_points") + PRIOR_FIXES)
