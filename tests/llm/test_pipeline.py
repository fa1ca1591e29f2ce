import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from airstate.llm import queries
from airstate.llm.storage import materialize_to_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    encode_words,
)
from tests.llm.test_packing import validate_plan_and_get_padding
from tests.llm.test_pii import base_spans
from tests.llm.test_simhash import reference_components, plain_fingerprint
from tests.support import collect_tuples


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    edge_case_docs = documents(spark, EDGE_CASE_TEXTS, range(-len(EDGE_CASE_TEXTS), 0))
    corpus = queries.read_table(spark, data_dir, "documents")
    docs = with_conflicting_columns(
        corpus.unionByName(edge_case_docs, allowMissingColumns=True)
    ).coalesce(2)
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            {
                doc_id: text or ""
                for doc_id, text in sorted(collect_tuples(docs, "doc_id", "text"))
            }
        )
    filtered, deduplicated, redacted = stage_outputs

    labels = pq.read_table(f"{data_dir}/labels.parquet").drop_null().to_pylist()
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) >= 0.99 * len(labels)
    component_ids = reference_components(
        list(map(plain_fingerprint, filtered.values())), 4
    )
    assert list(deduplicated) == [
        doc_id for i, doc_id in enumerate(filtered) if component_ids[i] == i
    ]
    assert list(redacted) == list(deduplicated) and not any(
        map(base_spans, redacted.values())
    )
    assert all(
        (redacted[doc_id] != text) == bool(base_spans(text))
        for doc_id, text in deduplicated.items()
    )
    validate_plan_and_get_padding(
        collect_tuples(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)), redacted
    )


def test_packing_stage_writes_padded_sequences_matching_plan(spark, data_dir, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS).coalesce(2)
    output_dir = str(tmp_path / "sequences")
    plan = corpus_pipeline.pack_sequences(spark, docs, data_dir, output_dir)
    token_ids = [encode_words(text) for text in EDGE_CASE_TEXTS]
    expected = {}
    for row in plan.orderBy("offset").collect():
        expected.setdefault(row.sequence_id, []).extend(
            token_ids[row.doc_id][row.start :][: row.length]
        )
    assert sum(map(len, expected.values())) == sum(map(len, token_ids))
    for sequence_id, written_ids in collect_tuples(
        spark.read.parquet(output_dir), "sequence_id", "ids"
    ):
        content = expected.pop(sequence_id)
        pad_length = 0 if len(content).bit_count() == 1 else 2048 - len(content)
        assert np.frombuffer(written_ids, "<u4").tolist() == content + [0] * pad_length
    assert not expected


def test_empty_corpus_returns_empty_plan(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
