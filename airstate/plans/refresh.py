"""The refresh cycle: ingest new responses, then incrementally update the models."""

import logging
import time

from pyspark.sql import DataFrame

from airstate.plans.increments import update_models
from airstate.plans.ingest import ingest
from airstate.sources.store import Store

logger = logging.getLogger(__name__)


class CycleFailed(RuntimeError):
    """Raised when a cycle fails at ``step``. A rerun resumes it without data loss or duplicates."""

    def __init__(self, step: str, seconds: float):
        super().__init__(f"Cycle failed in the {step} after {seconds:.1f} s")
        self.step = step
        self.seconds = seconds


def refresh(store: Store, payloads_df: DataFrame) -> float:
    """Run one cycle and return its duration in seconds. Models are unchanged if ingestion fails."""
    start_time = time.monotonic()
    steps = {
        "ingest": lambda: ingest(store, payloads_df),
        "model build": lambda: update_models(store),
    }
    for name, step in steps.items():
        try:
            step()
        except Exception as error:
            cycle_error = CycleFailed(name, time.monotonic() - start_time)
            logger.error("%s: %s", cycle_error, error)
            raise cycle_error from error
    elapsed_seconds = time.monotonic() - start_time
    logger.info("Cycle succeeded in %.1f s", elapsed_seconds)
    return elapsed_seconds
