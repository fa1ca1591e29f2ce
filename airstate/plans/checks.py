"""SQL sanity checks that query the built tables by name."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.plans.delivery import (
    write_dataset,
    require_empty_output,
    empty_write_summary,
)
from airstate.session import run_concurrently
from airstate.sources.store import Store

logger = logging.getLogger(__name__)


class Check(NamedTuple):
    """A named SQL check. ``count_column`` holds the observations per result row (1 if unset)."""

    name: str
    sql: str
    count_column: str | None = None


DEFAULT_CHECKS = (
    Check(
        "speed_sample",
        """SELECT callsign, origin_country, velocity, velocity_kmh AS kmh
           FROM stg_flights WHERE velocity IS NOT NULL LIMIT 5""",
    ),
    Check(
        "top_countries",
        """SELECT origin_country, count(*) AS total FROM stg_flights
           GROUP BY origin_country ORDER BY total DESC, origin_country NULLS LAST LIMIT 5""",
        count_column="total",
    ),
    Check(
        "alert_sample",
        "SELECT callsign, alert_level FROM fct_flight_alerts WHERE alert_level <> 'Normal' LIMIT 5",
    ),
    Check(
        "altitude_density",
        """SELECT floor(baro_altitude / 5000) * 5000D AS altitude_floor, count(*) AS aircraft_count
           FROM stg_flights GROUP BY altitude_floor""",
        count_column="aircraft_count",
    ),
)


def run_checks(
    store: Store, output: str, checks: Sequence[Check] = DEFAULT_CHECKS
) -> DataFrame:
    """Write each check's result to ``<output>/<name>`` and report its status: ok, empty or error.

    A check that cannot run, for example because its table is not built, does not stop the others.
    """
    require_empty_output(store.spark, output)
    store.register()

    def run_check(check: Check) -> DataFrame:
        try:
            summary = write_dataset(
                store.spark.sql(check.sql), f"{output}/{check.name}", check.count_column
            )
        except (PySparkException, Py4JJavaError) as error:
            logger.error("Check %s could not run: %s", check.name, error)
            summary = empty_write_summary(store.spark)
        row_count = F.col("row_count")
        status = (
            F.when(row_count > 0, "ok").when(row_count == 0, "empty").otherwise("error")
        )
        return summary.select(
            F.lit(check.name).alias("check_name"), status.alias("status"), "*"
        )

    reports = run_concurrently(
        store.spark, *(partial(run_check, check) for check in checks)
    )
    return reduce(DataFrame.unionByName, reports)
