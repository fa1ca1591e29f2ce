"""Corpus operators exposed as ``(spark, data_dir)`` queries with their production settings.

``data_dir`` contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each stored as
``<name>.parquet``. Large outputs are returned as digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm import (
    bpe,
    language_model,
    packing,
    pii,
    quality,
    simhash,
    tokenizing,
    top_k,
    training_order,
    warc,
)
from airstate.llm.columns import in_fold
from airstate.llm.storage import create_output_dir, resolve_tokenizer_path
from airstate.session import materialize

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    tokenizer = bpe.load_rank_tokenizer(
        spark, resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer, round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", encoded.ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    key: str = "epoch-0",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as shuffled token shards, then read back each record with its checksum."""
    tokenizer = bpe.load_rank_tokenizer(
        spark, resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    shard_dir = training_order.write_shards(
        read_table(spark, data_dir, "documents"), tokenizer, key
    )
    records = training_order.read_shards(spark, shard_dir)
    return records.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for every fiftieth embedding."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"))
    return top_k.search(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read back and summarize them."""
    archive_dir = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.summarize_captures(warc.read_archives(spark, archive_dir)).drop("url")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
    FROM pages
), judged AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id < newest THEN newest END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
       NULL::VARCHAR AS problem
FROM judged
"""


def _is_quality_holdout() -> Column:
    return in_fold(4, 2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the 25% held out to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on 75% of the labels."""
    statistics = materialize(
        quality.compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    model = quality.fit(statistics, training_labels(spark, data_dir))
    scored = statistics.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        model.score_statistics().alias("score"),
    )
    return scored.withColumn(
        "predicted", (scored.score >= quality.THRESHOLD).cast("int")
    )


def packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write ``docs`` as padded 2,048-token sequences, then read back one row per chunk.

    ``folder`` must not exist yet. If omitted, the output lasts only as long as the application.
    """
    spark = docs.sparkSession
    tokenizer = tokenizing.load_json_tokenizer(
        spark, resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    folder = create_output_dir(spark, folder)
    chunks = packing.chunk_documents(docs, tokenizer, WORD_END_ID, narrow=True)
    sequences = packing.pack_sequences(chunks)
    sequences.write.parquet(folder, mode="append", compression="zstd")
    written = spark.read.schema(sequences.schema).parquet(folder)
    pieces = written.select("sequence_id", "ids", F.inline("pieces"))
    ids = F.substring(
        "ids", (4 * F.col("offset") + 1).cast("int"), (4 * pieces.length).cast("int")
    )
    return pieces.withColumn("ids_crc32", F.crc32(ids)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each chunk's position and checksum."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its component (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 1)
    scores = language_model.score(docs, language_model.fit(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
