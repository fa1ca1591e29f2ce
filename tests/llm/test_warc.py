import gzip
import hashlib
from pathlib import Path

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airstate.llm import queries, warc
from airstate.llm.warc_format import (
    FormatError,
    dechunk,
    parse_http_message,
    build_http_response,
    joined,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 404 Gone\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_warc_record(block: bytes, **fields) -> bytes:
    lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return f"{header}\r\n".encode() + block + b"\r\n\r\n"


def segments(record_id: str, block: bytes, total_length: int) -> list[bytes]:
    continuation_fields = dict(Type="continuation", Segment_Origin_ID=record_id)
    return [
        make_warc_record(
            block[:20], Type="response", Record_ID=record_id, Segment_Number=1
        ),
        make_warc_record(block[20:56], Segment_Number=2, **continuation_fields),
        make_warc_record(
            block[56:],
            Segment_Number=3,
            Segment_Total_Length=total_length,
            **continuation_fields,
        ),
    ]


def cut(block: bytes, size: int) -> list[bytes]:
    return [block[offset : offset + size] for offset in range(0, len(block), size)]


@given(st.binary(), st.integers(1, 40), st.integers(1, 200))
def test_chunked_encoding_round_trips(payload, chunk_bytes, segment_bytes):
    status, parts = parse_http_message(
        joined(cut(build_http_response(payload, chunk_bytes), segment_bytes))
    )
    assert (status, b"".join(parts)) == (200, payload)


def test_chunk_extensions_and_trailers_are_skipped():
    body = joined(
        [b"A;x=1\r\n0\r\n\r\nabcde\r", b"", b"\n1\nf\n0\r\nExpires: never\r\n\r\n"]
    )
    assert b"".join(dechunk(body)) == b"0\r\n\r\nabcdef"


def test_large_chunk_is_streamed_in_bounded_parts():
    sizes = list(
        map(
            len, dechunk(joined([b"4000000\r\n", *[bytes(1 << 20)] * 64, b"\r\n0\r\n"]))
        )
    )
    assert sum(sizes) == 64 << 20 and max(sizes) <= 1 << 16


@pytest.mark.parametrize(
    "body", [b"5\r\nab", b"1\r\nab\r\n0\r\n", b"x\r\n", b"1\r\na\r\n"]
)
def test_malformed_chunked_encoding_raises_format_error(body):
    with pytest.raises(FormatError):
        list(dechunk(joined([body])))


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    block = CHUNKED_RESPONSE_HEADER + b"5\r\nhello\r\n6\r\n world\r\n0\r\n\r\n"
    # Synthetic archives, most of them deliberately corrupted.
    complete, no_middle, no_last = (
        segments(name, block, len(block)) for name in ("whole", "gap", "end")
    )
    too_short = segments("short", block, len(block) + 1)
    plain = make_warc_record(
        b"HTTP/1.0 200 OK\r\n\r\nplain", Type="response", Record_ID="plain"
    )
    bad_chunking = make_warc_record(
        CHUNKED_RESPONSE_HEADER + b"zz", Type="response", Record_ID="unframed"
    )
    orphan = make_warc_record(
        CHUNKED_RESPONSE_HEADER,
        Type="revisit",
        Record_ID="lonely",
        Refers_To="elsewhere",
    )
    archives = {
        "a b%20.warc": complete[2]
        + no_middle[0]
        + complete[0]
        + too_short[1]
        + no_last[0]
        + no_last[1]
        + plain
        + orphan,
        "b.warc.gz": b"".join(
            map(
                gzip.compress,
                [complete[1], no_middle[2], complete[2], too_short[0], too_short[2]],
            )
        ),
        "cut.warc.gz": gzip.compress(bad_chunking) + gzip.compress(plain)[:40],
        "junk.warc": b"no archive",
        "empty.warc": b"",
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)

    records = warc.read_archives(spark, str(tmp_path))
    assert_rows_equal(
        records.selectExpr(
            "fields['warc-record-id']", "http_status", "payload", "problem"
        ),
        [
            ("whole", 404, b"hello world", None),
            ("plain", 200, b"plain", None),
            ("lonely", 404, b"", None),
            ("gap", None, None, "missing_segment"),
            ("end", None, None, "missing_segment"),
            ("short", None, None, "length_mismatch"),
            ("unframed", None, None, "bad_chunking"),
            (None, None, None, "truncated"),
            (None, None, None, "not_a_record"),
        ],
    )
    revisits = warc.summarize_captures(records).filter("record_type = 'revisit'")
    assert collect_tuples(revisits, "payload_bytes", "problem") == [
        (None, "missing_response")
    ]


def test_reports_each_orphan_segment(spark, tmp_path):
    # Synthetic segments with a deliberately missing origin ID or invalid segment number.
    missing_origin = [
        make_warc_record(b"x", Type="continuation", Segment_Number=number)
        for number in (1, 2, 2)
    ]
    invalid_number = [
        make_warc_record(b"x", Segment_Origin_ID="a", Segment_Number=n)
        for n in ("two", 0, 10**30)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(missing_origin + invalid_number))
    assert (
        collect_tuples(warc.read_archives(spark, str(tmp_path)), "problem")
        == [("stray_segment",)] * 6
    )


@pytest.mark.parametrize("segment_bytes", [700, 1 << 20])
def test_oversized_payload_spills_to_file_intact(spark, tmp_path, segment_bytes):
    large = generate_text(1, 40_000).encode()
    small = b"x" * 2_000
    pages = spark.createDataFrame(
        [(1, "", large.decode()), (2, "", small.decode())], PAGES_SCHEMA
    )
    archive_dir = warc.write_archives(pages, segment_bytes=segment_bytes)
    records = warc.read_archives(
        spark, archive_dir, len(small), str(tmp_path / "payloads")
    )
    inline, spilled = sorted(records.collect(), key=lambda row: row.payload_bytes)
    assert (inline.payload, inline.payload_file) == (small, None)
    assert (spilled.payload, Path(spilled.payload_file).read_bytes()) == (None, large)
    assert spilled.payload_bytes == len(large)
    assert spilled.payload_digest == hashlib.sha1(large).hexdigest()


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    long_html = generate_text(0, 3_000)
    framing_html = "é" * 495 + "\r\n0\r\n\r\nWAR"
    htmls = [
        long_html,
        long_html,
        long_html,
        framing_html,
        framing_html,
        framing_html[1:],
        framing_html[1:],
        None,
        "",
    ]
    rows = [
        (i, [None, "http://x.test/\r\nWARC-Type: a"][i % 2], html)
        for i, html in enumerate(htmls)
    ]
    pages = spark.createDataFrame(
        [*rows, rows[0], rows[2], rows[5], (None, "", long_html)], PAGES_SCHEMA
    )
    archive_dir = warc.write_archives(
        with_conflicting_columns(pages), str(tmp_path / "w"), segment_bytes=900
    )

    expected = []
    for page_id, html in [*enumerate(htmls), (None, long_html)]:
        payload = (html or "").encode()
        original_id = {0: 2, 1: 2, 3: 4}.get(page_id)
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
                None,
            )
        )
    assert_rows_equal(
        warc.summarize_captures(warc.read_archives(spark, archive_dir)).drop("url"),
        expected,
    )
    written = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(archive_dir).iterdir()
    )
    assert written.count(b"WARC-Type: continuation\r\n") > 20
    assert b"\r\nWARC-Type: a" not in written


def test_empty_input_produces_no_records(spark):
    archive_dir = warc.write_archives(spark.createDataFrame([], PAGES_SCHEMA))
    assert (
        warc.summarize_captures(warc.read_archives(spark, archive_dir)).collect() == []
    )


def test_archived_pages_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
    expected = connection.execute(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert_rows_equal(queries.archived_pages(spark, data_dir), expected)
