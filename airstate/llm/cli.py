"""Prepare a text corpus for training: each command reads one folder and writes a new one."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airstate.llm import (
    bpe,
    language_model,
    merkle,
    packing,
    pii,
    quality,
    simhash,
    tokenizing,
    top_k,
    training_order,
    warc,
)
from airstate.session import build_session
from airstate.sources import files


def _filter(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that a classifier, fitted on the labelled ones, takes for good."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    model = quality.fit(quality.compute_training_statistics(docs, labels), labels)
    quality.filter_by_quality(docs, model, args.threshold).write.parquet(args.output)


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep the document with the least id of each group of near duplicates."""
    docs = spark.read.parquet(args.input)
    kept = simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)
    kept.write.parquet(args.output)


def _redact(spark: SparkSession, args: Namespace) -> None:
    """Put placeholders in place of personal data."""
    pii.redact(spark.read.parquet(args.input), args.min_score).write.parquet(
        args.output
    )


def _fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Write the Merkle tree of each document."""
    merkle.compute_fingerprints(spark.read.parquet(args.input)).write.parquet(
        args.output
    )


def _edits(spark: SparkSession, args: Namespace) -> None:
    """List the paragraphs that were added or removed since earlier fingerprints."""
    old = spark.read.parquet(args.since)
    new = spark.read.parquet(args.input)
    merkle.locate_edits(old, new).write.parquet(args.output)


def _encode(spark: SparkSession, args: Namespace) -> None:
    """Write the byte-level BPE ids of each document."""
    tokenizer = bpe.load_rank_tokenizer(spark, args.ranks)
    bpe.encode(spark.read.parquet(args.input), tokenizer).write.parquet(args.output)


def _decode(spark: SparkSession, args: Namespace) -> None:
    """Write the bytes that each list of byte-level BPE ids stands for."""
    tokenizer = bpe.load_rank_tokenizer(spark, args.ranks)
    bpe.decode(spark.read.parquet(args.input), tokenizer).write.parquet(args.output)


def _shards(spark: SparkSession, args: Namespace) -> None:
    """Write the corpus as binary token shards in the order of a key."""
    docs = spark.read.parquet(args.input)
    tokenizer = bpe.load_rank_tokenizer(spark, args.ranks)
    training_order.write_shards(
        docs, tokenizer, args.key, args.output, sequence_tokens=args.window
    )


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Write padded sequences of ids, each filled with whole documents as far as they fit."""
    docs = spark.read.parquet(args.input)
    tokenizer = tokenizing.load_json_tokenizer(spark, args.tokenizer)
    pieces = packing.chunk_documents(docs, tokenizer, args.end_id, args.window)
    sequences = packing.assemble(
        packing.pack(pieces, args.window), args.pad_id, args.window
    )
    sequences.write.parquet(args.output)


def _fit(spark: SparkSession, args: Namespace) -> None:
    """Write a trigram model of the corpus."""
    language_model.fit(spark.read.parquet(args.input), args.output)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Write each document's log10 probability under a trigram model."""
    model = language_model.load(spark, args.model)
    language_model.score(spark.read.parquet(args.input), model).write.parquet(
        args.output
    )


def _search(spark: SparkSession, args: Namespace) -> None:
    """Find the embeddings that have the greatest inner products with each query."""

    def vectors(path: str) -> DataFrame:
        return top_k.quantise(spark.read.parquet(path))

    top_k.search(vectors(args.input), vectors(args.queries), args.k).write.parquet(
        args.output
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages as web archives, in which large payloads are not repeated."""
    warc.write_archives(spark.read.parquet(args.input), args.output)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Read web archives into the table records/, with very large payloads in payloads/."""
    records = warc.read_archives(
        spark, args.input, payload_folder=f"{args.output}/payloads"
    )
    records.write.parquet(f"{args.output}/records")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m airstate.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run, reads: str = "Parquet table of doc_id and text"
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__.strip("_"), help=summary, description=summary
        )
        sub.add_argument("input", help=reads)
        sub.add_argument("output", help="new folder for the result")
        sub.set_defaults(run=run)
        return sub

    good = command(_filter)
    good.add_argument(
        "--labels", required=True, help="Parquet table of doc_id and quality"
    )
    good.add_argument(
        "--threshold", type=float, default=quality.THRESHOLD, help="least score"
    )

    near = command(_deduplicate)
    near.add_argument("--shingle-words", type=int, default=simhash.SHINGLE_WORDS)
    near.add_argument(
        "--max-distance", type=int, default=simhash.MAX_DISTANCE, help="in bits"
    )

    command(_redact).add_argument("--min-score", type=float, default=pii.MIN_SCORE)
    command(_fingerprint)
    edits = command(_edits, "output of fingerprint")
    edits.add_argument("--since", required=True, help="earlier output of fingerprint")

    encode = command(_encode)
    decode = command(_decode, "output of encode")
    shards = command(_shards)
    for sub in (encode, decode, shards):
        sub.add_argument(
            "--ranks", required=True, help="local file of tokens and their ranks"
        )
    shards.add_argument(
        "--key", required=True, help="any text; each gives another order"
    )
    shards.add_argument("--window", type=int, default=4096, help="tokens in a sequence")

    pack = command(_pack)
    pack.add_argument(
        "--tokenizer", required=True, help="local JSON file of a tokenizer"
    )
    pack.add_argument(
        "--end-id", type=int, required=True, help="the id after each document"
    )
    pack.add_argument("--pad-id", type=int, default=0)
    pack.add_argument(
        "--window", type=int, default=packing.WINDOW, help="tokens in a sequence"
    )

    command(_fit)
    command(_score).add_argument("--model", required=True, help="output of fit")

    search = command(_search, "Parquet table of vec_id and embedding")
    search.add_argument(
        "--queries", required=True, help="table with the columns of the input"
    )
    search.add_argument("-k", type=int, default=5, help="results per query")

    command(_archive, "Parquet table of page_id, url and html")
    command(_extract, "folder of .warc and .warc.gz files")
    return parser


def main(
    argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> str | None:
    """Run one command. The result suits ``sys.exit``: None on success, else what went wrong."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(args.master)
    if files.exists(spark, args.output):
        return f"{args.output} exists; earlier output is never overwritten."
    return args.run(spark, args)
