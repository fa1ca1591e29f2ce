"""Publish all datasets for a dashboard page."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.operators import dashboard
from airstate.operators.marts import flight_alerts
from airstate.operators.staging import current_states
from airstate.operators.tracks import track_lookup
from airstate.plans.delivery import (
    write_dataset,
    require_empty_output,
    empty_write_summary,
)
from airstate.session import materialize, run_concurrently
from airstate.sources.store import Store

logger = logging.getLogger(__name__)

# Maps each dataset on a page to its observation count column, or None if it has none.
DATASETS = {
    "dashboard_overview": "active",
    "radar_points": None,
    "active_alerts": None,
    "top_countries_current": "num_flights",
    "altitude_histogram": "aircraft_count",
    "country_list": None,
    "track_lookup": None,
}


def publish_page(
    spark: SparkSession,
    staged_df: DataFrame | None,
    tracks_df: DataFrame | None,
    output: str,
    countries: Sequence[str] = (),
    search_text: str = "",
) -> DataFrame:
    """Write the page's datasets to ``<output>/<dataset>`` and return the counts for each.

    Pass None for a table that has not been built yet. Datasets that depend on it are reported with
    null counts, and the others are still written.
    """
    require_empty_output(spark, output)
    datasets = {}
    if staged_df is not None:
        current_df = materialize(current_states(staged_df, countries).hint("rebalance"))
        datasets = {
            "dashboard_overview": dashboard.overview(current_df),
            "radar_points": dashboard.radar_points(current_df),
            "active_alerts": dashboard.active_alerts(flight_alerts(current_df)),
            "top_countries_current": dashboard.top_countries_current(current_df),
            "altitude_histogram": dashboard.altitude_histogram(current_df),
            "country_list": dashboard.country_list(staged_df),
        }
    if tracks_df is not None:
        # An empty search returns no rows instead of matching every aircraft without a callsign.
        datasets["track_lookup"] = track_lookup(
            tracks_df if search_text else tracks_df.limit(0), search_text
        )

    def publish_dataset(name: str) -> DataFrame:
        if name in datasets:
            summary_df = write_dataset(
                datasets[name], f"{output}/{name}", DATASETS[name]
            )
        else:
            logger.warning(
                "Data set %s is not published: its table is not built yet", name
            )
            summary_df = empty_write_summary(spark)
        return summary_df.select(F.lit(name).alias("dataset"), "*")

    summary_dfs = run_concurrently(
        spark, *(partial(publish_dataset, name) for name in DATASETS)
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def publish_from_store(
    store: Store, output: str, countries: Sequence[str] = (), search_text: str = ""
) -> DataFrame:
    """Run ``publish_page`` on a store's staging and track tables."""
    staged_df, tracks_df = (
        t.read() if t.exists() else None for t in (store.staging, store.tracks)
    )
    return publish_page(
        store.spark, staged_df, tracks_df, output, countries, search_text
    )
