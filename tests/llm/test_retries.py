"""Tasks that write files directly must produce the same results when retried after a failure."""

import uuid
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from airstate.llm import bpe, language_model, queries, training_order, warc
from airstate.llm.storage import resolve_tokenizer_path
from airstate.session import build_session, run_concurrently
from tests.llm.support import documents, generate_text
from tests.support import assert_rows_equal, collect_tuples


def write_and_read(spark: SparkSession) -> list[list[tuple]]:
    docs = documents(
        spark, [generate_text(seed % 15, 300) for seed in range(20)]
    ).coalesce(2)

    def round_trip_shards():
        tokenizer = bpe.load_rank_tokenizer(
            spark, resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
        )
        shard_dir = training_order.write_shards(docs, tokenizer, "k", shard_sequences=2)
        return collect_tuples(training_order.read_shards(spark, shard_dir))

    def round_trip_archives():
        pages = docs.selectExpr(
            "doc_id AS page_id", "'about:blank' AS url", "text AS html"
        )
        archive_dir = warc.write_archives(pages, segment_bytes=500)
        return collect_tuples(
            warc.summarize_captures(warc.read_archives(spark, archive_dir))
        )

    def fit_and_score_language_model():
        return collect_tuples(
            language_model.score(docs, language_model.fit(docs, shard_tokens=4_000))
        )

    return run_concurrently(
        spark, round_trip_shards, round_trip_archives, fit_and_score_language_model
    )


def write_and_read_with_failures(record: Path) -> list[list[tuple]]:
    """Run ``write_and_read``, failing the first attempt of every ``mapInArrow`` task.

    Even partitions fail at the end of their input, odd ones after producing all their output.
    Each injected failure leaves a marker file in the ``record`` directory.
    """
    original_map_in_arrow = DataFrame.mapInArrow

    def yield_then_fail(batches):
        yield from batches
        (record / uuid.uuid4().hex).touch()
        raise OSError("A failure made up for the test")

    def flaky_map_in_arrow(df, func, schema):
        def run_attempt(batches):
            context = TaskContext.get()
            if context.attemptNumber():
                return func(batches)
            return (
                yield_then_fail(func(batches))
                if context.partitionId() % 2
                else func(yield_then_fail(batches))
            )

        return original_map_in_arrow(df, run_attempt, schema)

    DataFrame.mapInArrow = flaky_map_in_arrow
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[4,2]", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        return write_and_read(spark)


def test_shard_archive_and_trie_writes_are_idempotent_on_retry(spark, tmp_path):
    # Use a subprocess: the shared session never retries tasks, and a process allows one SparkContext.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(write_and_read_with_failures, tmp_path)
        for expected, actual in zip(
            write_and_read(spark), retry_future.result(), strict=True
        ):
            assert expected
            assert_rows_equal(actual, expected)
    assert len(list(tmp_path.iterdir())) >= 20
