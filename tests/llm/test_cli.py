"""CLI tests using synthetic documents, pages and addresses."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airstate.llm import queries
from airstate.llm.cli import main
from airstate.llm.storage import resolve_tokenizer_path
from tests.llm.support import byte_encoding, generate_text, encode_words


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(command: str, source, *options):
        output = tmp_path_factory.mktemp(command) / "output"
        assert main([*map(str, (command, source, output, *options))], spark) is None
        return output

    return run_command


@pytest.fixture
def table(tmp_path_factory):
    def write_table(**columns):
        path = tmp_path_factory.mktemp("input") / "table.parquet"
        pq.write_table(pa.table(columns), path)
        return path

    return write_table


def rows(path, *columns: str) -> list[tuple]:
    return sorted(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def test_filter_deduplicate_redact_and_pack_end_to_end(run, table):
    texts = [generate_text(seed, 150) for seed in range(8)] + [
        "#$ " * (90 + n) for n in range(8)
    ]
    texts += [texts[0], generate_text(8, 150) + " Write to pat@example.org"]
    labels = table(doc_id=range(18), quality=[1] * 8 + [0] * 8 + [1, 1])
    filtered = run("filter", table(doc_id=range(18), text=texts), "--labels", labels)
    redacted = run("redact", run("deduplicate", filtered))
    expected_texts = dict(enumerate(texts[:8])) | {
        17: texts[17].replace("pat@example.org", "<EMAIL>")
    }
    assert dict(rows(redacted, "doc_id", "text")) == expected_texts

    tokenizer = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    packed = run("pack", redacted, "--tokenizer", tokenizer, "--end-id", 1)
    for doc_ids, ids in rows(packed, "doc_ids", "ids"):
        expected_ids = [
            token_id
            for doc_id in doc_ids
            for token_id in encode_words(expected_texts.pop(doc_id))
        ]
        assert np.trim_zeros(np.frombuffer(ids, "<u4"), "b").tolist() == expected_ids
    assert not expected_texts


def test_encoding_round_trips_and_shards_are_padded(run, table):
    docs = table(doc_id=[3], text=["Un été"])
    ranks = resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
    decoded = run("decode", run("encode", docs, "--ranks", ranks), "--ranks", ranks)
    assert rows(decoded, "doc_id", "decoded") == [(3, "Un été".encode())]
    (shard,) = run("shards", docs, "--ranks", ranks, "--key", "k", "--window", 8).glob(
        "*.bin"
    )
    ids = byte_encoding().encode_ordinary("Un été")
    assert np.fromfile(shard, "<u2").tolist() == ids + [50_256] * (8 - len(ids))


def test_stored_fingerprints_locate_edits(run, table):
    old, new = (
        run("fingerprint", table(doc_id=[1], text=[text])) for text in ("a\nb", "a\ncd")
    )
    edits = rows(run("edits", new, "--since", old), "change", "start", "end")
    assert edits == [("added", 2, 4), ("removed", 2, 3)]


def test_saved_model_scores_training_word_order_higher(run, table):
    model = run("fit", table(doc_id=[1], text=["a b c " * 50]))
    scores = run(
        "score", table(doc_id=[1, 2], text=["a b c", "c b a"]), "--model", model
    )
    assert [doc_id for _, doc_id in rows(scores, "score", "doc_id")] == [2, 1]


def test_search_reads_queries_from_separate_table(run, table):
    vectors = table(vec_id=[1, 2], embedding=[[1.0, 0.0], [0.0, 0.5]])
    neighbors = run(
        "search",
        vectors,
        "--queries",
        table(vec_id=[9], embedding=[[0.0, 1.0]]),
        "-k",
        1,
    )
    assert rows(neighbors, "query_id", "vec_id", "score") == [(9, 2, 128 * 256)]


def test_archive_and_extract_round_trip(run, table):
    pages = table(page_id=[1], url=["https://example.org/"], html=["<p>é</p>" * 9_000])
    records = run("extract", run("archive", pages)) / "records"
    assert rows(records, "payload", "problem") == [("<p>é</p>".encode() * 9_000, None)]


def test_existing_output_is_not_overwritten(spark, tmp_path):
    assert "exists" in main(["redact", "documents", str(tmp_path)], spark)
