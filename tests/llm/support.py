"""Synthetic test corpora and reference implementations of the operators."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from airstate.llm import bpe, queries
from airstate.llm.storage import resolve_tokenizer_path

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "one",
    "It's  THE end,\r\n\r\nisn't it?  We'll see…\t\x0b\x0c \x1c\x85\xa0 x \u2003 y\u3000",
    "Été ÉTÉ straße İstanbul ΟΔΟΣ e\u0301 a<\u0338 日本語のテキスト 😀👍🏽 \ufeff\x00",
    "a <|endoftext|> b<|startoftext|>c 1234567 3.14 x'll 'sx ' s",
    "a" * 20_001,
    "ab" * 9_000 + " " * 3_000 + "9" * 5_000 + "!?" * 2_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences and paragraphs with a mix of frequent and rare words."""
    rng = random.Random(seed)
    syllables = ["ta", "on", "er", "is", "lu", "men", "sto", "ria", "é", "a"]
    separators = [" "] * 24 + [", ", ". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        + rng.choice(separators)
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use internally."""
    names = "ids score spans row clean tree start length fingerprint node count shard content"
    return docs.selectExpr("*", *(f"'other' AS {name}" for name in names.split()))


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


@cache
def byte_encoding() -> tiktoken.Encoding:
    return build_encoding(
        bpe.read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))
    )


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _load_word_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )


def encode_words(text: str | None) -> list[int]:
    return [*_load_word_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]
