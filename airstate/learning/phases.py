"""Identify typical flight phases with k-means over altitude, speed and climb rate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.alerts import DEFAULT_THRESHOLDS
from airstate.operators.cleaning import MAX_ALTITUDE, MIN_ALTITUDE
from airstate.operators.staging import airborne, with_speed_kmh
from airstate.session import materialize, run_concurrently

FEATURE_COLUMNS = ("baro_altitude", "velocity_kmh", "vertical_rate")

# Grid cell width, in standard deviations, used to pre-aggregate rows before clustering.
CELL_SIZE = 0.2


def learn_flight_phases(raw: DataFrame, k: int = 5, restarts: int = 3) -> DataFrame:
    """Return ``k`` centroids in original units with their cluster sizes, by ascending altitude.

    Features are standardized. The archive is scanned three times regardless of the number of
    k-means iterations: for scaling statistics, for the weighted grid cells, and for exact counts.
    """
    points = (
        with_speed_kmh(airborne(raw))
        .filter(F.col("baro_altitude").between(MIN_ALTITUDE, MAX_ALTITUDE))
        .filter(F.col("velocity_kmh") <= DEFAULT_THRESHOLDS.sensor_error_kmh)
        .filter(F.isnotnull("vertical_rate"))
    )
    means, stddevs = points.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]
    centroids = (
        _fit_centroids(points, scaled, k, restarts)
        if any(stddevs)
        else [[0.0] * len(FEATURE_COLUMNS)]
    )

    distances = F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(scaled, centroid))
            for centroid in centroids
        )
    )
    assigned = points.select(
        F.array_position(distances, F.array_min(distances)).alias("nearest")
    )

    def summarize_phase(phase: int, centroid: list[float]) -> Column:
        features = [
            (F.lit(mean) + F.lit(stddev) * value).alias(name)
            for name, mean, stddev, value in zip(
                FEATURE_COLUMNS, means, stddevs, centroid
            )
        ]
        observations = F.count_if(F.col("nearest") == phase).alias("observations")
        return F.struct(F.lit(phase).alias("phase"), *features, observations)

    phases = F.array(
        *(
            summarize_phase(phase, centroid)
            for phase, centroid in enumerate(centroids, start=1)
        )
    )
    return assigned.agg(F.when(F.count("*") > 0, phases).alias("phases")).select(
        F.inline("phases")
    )


def _fit_centroids(
    points: DataFrame, scaled: list[Column], k: int, restarts: int
) -> list[list[float]]:
    """Return the sorted centroids of the lowest-cost k-means run, in standardized units."""

    def aggregate_cells(cell_keys: list[Column]) -> DataFrame:
        centroid = array_to_vector(F.array(*map(F.avg, scaled))).alias("features")
        cells = points.groupBy(*cell_keys).agg(
            centroid, F.count("*").cast("double").alias("weight")
        )
        return materialize(cells.select("features", "weight"))

    cells = aggregate_cells([F.floor(feature / CELL_SIZE) for feature in scaled])
    if cells.count() < k:
        cells = aggregate_cells([F.col(name) for name in FEATURE_COLUMNS])
    estimators = [
        KMeans(k=k, weightCol="weight", seed=seed) for seed in range(restarts)
    ]
    fit_jobs = [partial(estimator.fit, cells) for estimator in estimators]
    best_model = min(
        run_concurrently(points.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
