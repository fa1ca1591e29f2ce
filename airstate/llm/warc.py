"""Write pages as WARC files and read them back, reassembling segmented and chunked records.

Tasks stream their files, holding a bounded batch of records in memory rather than a full archive.
On read, only segmented records are shuffled. Their segments are decoded sequentially, so a record
may be larger than memory. Corrupt data does not fail the job: it is returned as a row with an
error code in ``problem``.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airstate.llm.columns import sanitize_text
from airstate.llm.storage import create_output_dir
from airstate.llm.tasks import BLOCK_BYTES, resolve_filesystem, whole_file
from airstate.llm.warc_format import (
    FormatError,
    parse_http_message,
    build_http_response,
    joined,
    read_records,
    serialize_record,
)
from airstate.operators.skew import first_per_key, salted_join
from airstate.session import materialize

PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_SEGMENT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "fields": _FIELDS_TYPE,
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "fields": _FIELDS_TYPE,
        "http_status": pa.int32(),
        "payload": pa.binary(),
        "payload_file": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

# Characters that would break a header line or be stripped from it.
_UNSAFE_URI_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    archive_bytes: int = 512 << 20,
) -> str:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder; return its path.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is written as a response and the others as revisits. A response over ``segment_bytes`` is
    segmented, with its continuation records in a second file. Each task writes at most roughly
    ``archive_bytes`` of payload.

    Null ``html`` is written as empty and a null ``url`` as ``about:blank``. A page without an ID is
    always a response. Rows with the same ID and HTML produce duplicate records with the same record
    ID. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = create_output_dir(spark, folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    page_metadata = materialize(
        pages.select("page_id", "content", F.length("payload").alias("size"))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        with ExitStack() as open_files:

            @cache
            def open_archive(is_continuation: bool) -> pa.NativeFile:
                name = f"pages-{partition_id:06d}-{int(is_continuation)}.warc.gz"
                return open_files.enter_context(whole_file(f"{folder}/{name}"))

            for page in (page for batch in batches for page in batch.to_pylist()):
                records = _build_page_records(
                    page, warc_date, segment_bytes, chunk_bytes
                )
                for index, (fields, block) in enumerate(records):
                    open_archive(index > 0).write(serialize_record(fields, block))
        yield from ()

    total_bytes = page_metadata.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        -(-total_bytes // archive_bytes), spark.sparkContext.defaultParallelism
    )
    join_keys = ["page_id", "content"]
    revisits = _find_revisits(page_metadata.filter(F.col("size") >= min_revisit_bytes))
    pages_to_write = pages.repartition(num_partitions, *join_keys).join(
        revisits.repartition(num_partitions, *join_keys)
        .distinct()
        .hint("shuffle_hash"),
        join_keys,
        "left",
    )
    pages_to_write.mapInArrow(write_partition, "written int").write.format("noop").mode(
        "append"
    ).save()
    return folder


def read_archives(
    spark: SparkSession,
    folder: str,
    max_inline_bytes: int = 64 << 20,
    payload_folder: str | None = None,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder``, one row per logical record.

    Each row has the ``archive`` where the record begins, its ``fields`` keyed by lowercase name,
    its ``http_status`` and its ``payload``: the dechunked HTTP body, or the raw block for non-HTTP
    records. A payload over ``max_inline_bytes`` is spilled to a ``payload_file`` in the newly
    created ``payload_folder``. In both cases, ``payload_bytes`` and ``payload_digest`` (hex SHA-1)
    are populated.

    Segments may appear in any file and in any order, and are deduplicated. Rows with a ``problem``
    have a null payload. Record-level errors are ``missing_segment``, ``length_mismatch``,
    ``bad_chunking`` and ``stray_segment`` (no origin ID or no valid segment number). File-level
    errors are ``truncated``, ``bad_compression``, ``bad_length`` and ``not_a_record``; records read
    before the error are kept.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    archives = (
        reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder).select("path")
    )
    decoder = _RecordDecoder(max_inline_bytes, create_output_dir(spark, payload_folder))

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (
                record
                if "problem" in record
                else decoder.decode(record, iter([record["block"]]))
            )
            for record in _scan(batches)
            if "origin" not in record
        )
        return _to_record_batches(records, _RECORD_SCHEMA)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (record for record in _scan(batches) if "origin" in record), _SEGMENT_SCHEMA
        )

    unsegmented = archives.mapInArrow(
        read_unsegmented, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = archives.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    return unsegmented.unionByName(_reassemble(segments, decoder))


def summarize_captures(records: DataFrame) -> DataFrame:
    """Summarize the full payload of each response or revisit returned by ``read_archives``.

    Each row has ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``,
    ``refers_to`` (for a revisit, the page ID of its response), ``url`` and ``problem``. A revisit
    inherits its payload size and digest from the referenced response. If that response is missing,
    ``problem`` is ``missing_response``.
    """
    fields = F.col("fields")
    summaries = materialize(
        records.filter(fields["warc-type"].isin("response", "revisit")).select(
            fields["warc-record-id"].alias("record_id"),
            fields["warc-refers-to"].alias("response_id"),
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            fields["warc-type"].alias("record_type"),
            F.lit(None).cast("long").alias("refers_to"),
            fields["warc-target-uri"].alias("url"),
            "problem",
        )
    )
    is_response = F.col("record_type") == "response"
    inherited_cols = ["payload_bytes", "payload_digest", "refers_to"]
    responses = summaries.filter(is_response & F.isnull("problem"))
    response_lookup = responses.withColumns(
        {"response_id": F.col("record_id"), "refers_to": F.col("page_id")}
    )
    response_lookup = response_lookup.select("response_id", *inherited_cols).distinct()
    revisits = salted_join(
        summaries.filter(~is_response).drop(*inherited_cols),
        response_lookup,
        ["response_id"],
        "left",
    ).withColumn("problem", F.when(F.isnull("payload_digest"), "missing_response"))
    resolved = summaries.filter(is_response).unionByName(revisits)
    return resolved.distinct().drop("record_id", "response_id")


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    """Find duplicate pages by ``content`` hash, with the largest matching ID as ``original``."""
    originals = page_metadata.groupBy("content").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_hashes = originals.filter(F.col("copies") > 1).drop("copies")
    duplicates = salted_join(
        page_metadata.select("page_id", "content"), duplicate_hashes, ["content"]
    )
    return duplicates.filter(F.col("page_id") != F.col("original"))


def _record_id(
    page_id: int | None, content_hash: bytes, segment_number: int = 1
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash.hex()}/{segment_number}').urn}>"


def _build_page_records(
    page: dict, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield ``(fields, block)`` for a page's record, followed by any continuation records."""
    record_id = _record_id(page["page_id"], page["content"])
    common_fields = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_URI_PATTERN.sub(
            lambda match: quote(match[0]), page["url"]
        ),
    }
    digest = base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode()
    fields = {
        "WARC-Type": "response" if page["original"] is None else "revisit",
        "WARC-Record-ID": record_id,
        **common_fields,
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"] is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], page["content"])
        yield fields, build_http_response(None, chunk_bytes)
        return

    block = build_http_response(page["payload"], chunk_bytes)
    segments = [
        block[offset : offset + segment_bytes]
        for offset in range(0, len(block), segment_bytes)
    ]
    yield fields | {"WARC-Segment-Number": 1 if segments[1:] else None}, segments[0]
    for number, segment in enumerate(segments[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page["page_id"], page["content"], number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number == len(segments) else None
            ),
        }
        yield continuation_fields, segment


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield records and error rows from the listed files. Segments include an ``origin`` key."""
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            for fields, block in _read_archive_records(archive):
                yield {
                    "archive": archive,
                    "fields": fields,
                    "block": block,
                } | _parse_segment_info(fields)
        except FormatError as error:
            yield {"archive": archive, "fields": {}, "problem": str(error)}


def _parse_segment_info(fields: dict[str, str]) -> dict:
    """Parse the segmentation headers. Return an empty dict for an unsegmented record."""

    def parse_int_field(name: str) -> int | None:
        return (
            int(fields[name])
            if re.fullmatch("[0-9]{1,18}", fields.get(name, ""))
            else None
        )

    if "warc-segment-number" not in fields:
        return {}
    number = parse_int_field("warc-segment-number")
    origin_id = fields.get(
        "warc-record-id" if number == 1 else "warc-segment-origin-id"
    )
    if not (origin_id and number):
        return {"problem": "stray_segment"}
    return {
        "origin": origin_id,
        "number": number,
        "total": parse_int_field("warc-segment-total-length"),
    }


def _read_archive_records(archive: str) -> Iterator[tuple[dict[str, str], bytes]]:
    fs, path = resolve_filesystem(archive)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as stream:
        is_compressed = stream.peek(2).startswith(b"\x1f\x8b")
        try:
            yield from read_records(
                gzip.GzipFile(fileobj=stream) if is_compressed else stream
            )
        except EOFError as error:
            raise FormatError("truncated") from error
        except (gzip.BadGzipFile, zlib.error) as error:
            raise FormatError("bad_compression") from error


@dataclass(frozen=True)
class _RecordDecoder:
    """Decodes a record's blocks into a row, spilling oversized payloads to ``folder``."""

    max_inline_bytes: int
    folder: str

    def decode(self, record: dict, blocks: Iterator[bytes]) -> dict:
        fields = dict(record["fields"])
        row = {"archive": record["archive"], "fields": fields}
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        try:
            try:
                status, parts = (
                    parse_http_message(joined(blocks)) if is_http else (None, blocks)
                )
                return row | {"http_status": status} | self._payload(parts)
            finally:
                # Drain the iterator to finish segment validation. A segment error takes
                # precedence because it is the root cause of any framing error.
                deque(blocks, maxlen=0)
        except FormatError as error:
            return row | {"problem": str(error)}

    def _payload(self, parts: Iterator[bytes]) -> dict:
        buffer = bytearray()
        while (
            len(buffer) <= self.max_inline_bytes
            and (part := next(parts, None)) is not None
        ):
            buffer += part
        digest, size = hashlib.sha1(buffer), len(buffer)
        if size <= self.max_inline_bytes:
            payload = {"payload": bytes(buffer)}
        else:
            payload = {"payload_file": f"{self.folder}/{uuid.uuid4().hex}"}
            with whole_file(payload["payload_file"]) as file:
                file.write(buffer)
                for part in parts:
                    size += file.write(part)
                    digest.update(part)
        return payload | {"payload_bytes": size, "payload_digest": digest.hexdigest()}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("block") or row.get("payload") or b"") + 200 * len(
            row["fields"]
        )
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _reassemble(segments: DataFrame, decoder: _RecordDecoder) -> DataFrame:
    """Group segments by origin ID, sort and validate them, and decode the reassembled block."""

    def decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for _, group in groupby(rows, itemgetter("origin")):
            first_segment = next(group)
            yield decoder.decode(
                first_segment, _iter_verified_blocks(chain([first_segment], group))
            )

    deduplicated = first_per_key(segments, ["origin", "number"], ["archive"])
    sorted_segments = deduplicated.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return sorted_segments.mapInArrow(
        lambda batches: _to_record_batches(decode_records(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _iter_verified_blocks(segments: Iterable[dict]) -> Iterator[bytes]:
    """Yield the blocks of sorted segments, validating numbering from 1 and the declared length."""
    actual_length, declared_length = 0, None
    for expected_number, segment in enumerate(segments, 1):
        if segment["number"] != expected_number:
            raise FormatError("missing_segment")
        actual_length = actual_length + len(segment["block"])
        declared_length = segment["total"]
        yield segment["block"]
    if declared_length != actual_length:
        raise FormatError(
            "missing_segment" if declared_length is None else "length_mismatch"
        )
