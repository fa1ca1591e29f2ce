"""Shared streaming setup: checkpoints, triggers, and committing micro-batches as table loads.

No stream sets a watermark, because polls can arrive hours late and must still be processed.
Without one, Spark's state store could never evict a key, so state is kept in tables instead and
each batch reads only the date partitions it affects.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstate.functions import times
from airstate.session import create_work_dir
from airstate.sources import files
from airstate.sources.landing import Landing, ParquetLanding, BatchTransform
from airstate.sources.store import Store
from airstate.sources.tables import Load, Table

logger = logging.getLogger(__name__)

StreamJob = Callable[[Store, Landing], StreamingQuery]


def start(
    store: Store,
    source: Landing,
    every: int | None,
    *,
    job: str,
    target: Table,
    apply: Callable[[DataFrame, Load], None],
    prepare: BatchTransform = lambda df: df,
) -> StreamingQuery:
    """Start a streaming query that calls ``apply(batch_df, load)`` for each micro-batch.

    ``every`` is the trigger interval in seconds, or None to process the available data and stop.
    ``prepare`` holds the row-level transformations, so it determines which columns are read.
    ``apply`` must commit ``load`` to ``target``. A batch replayed after a restart reuses its load,
    and commits are idempotent, which gives exactly-once semantics.
    """
    checkpoint = store.stream_checkpoint(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if any(
            load.source == job and load.number > batch_id for load in target.loads()
        ):
            raise RuntimeError(
                f"{target.path} is ahead of the checkpoint in {checkpoint}"
            )
        apply(batch_df, Load(job, batch_id))
        logger.info("Stream %s has finished batch %d", job, batch_id)

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    writer = source.each_batch(prepare, process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def replay(
    df: DataFrame, timestamp_col: str, job: StreamJob, store: Store, batches: int = 3
) -> None:
    """Replay ``df`` through a new stream in ``batches`` equal intervals of ``timestamp_col``.

    Rows with the same timestamp stay in the same batch. The data is partitioned in one pass, then
    moved to the landing directory one partition at a time, restarting from the checkpoint for each.
    """
    spark = store.spark
    seconds = times.epoch_seconds(F.col(timestamp_col))
    min_time, max_time = df.agg(
        *map(times.epoch_seconds, (F.min(timestamp_col), F.max(timestamp_col)))
    ).first()
    if min_time is None:
        return
    staging_dir = create_work_dir(spark)
    source = ParquetLanding(spark, create_work_dir(spark), df.schema)
    partitioned_df = df.withColumn(
        "part", F.floor((seconds - min_time) * batches / (max_time - min_time + 1))
    )
    partitioned_df.write.parquet(staging_dir, "append", ["part"])
    for partition in (f"part={index}" for index in range(batches)):
        if files.exists(spark, f"{staging_dir}/{partition}"):
            files.move(
                spark, f"{staging_dir}/{partition}", f"{source.path}/{partition}"
            )
            job(store, source).awaitTermination()
