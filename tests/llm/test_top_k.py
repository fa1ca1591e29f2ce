import math

import duckdb
import numpy as np
import pytest

from airstate.llm import queries, top_k
from airstate.llm.bit_slices import SlicedBlock, slice_attributes
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    matches = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, row)), vec_id)
            for vec_id, row in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        matches += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return [
        (*row, score if -(2**63) <= score < 2**63 else None) for *row, score in matches
    ]


@pytest.mark.parametrize(
    "rows, width, spread",
    [(1, 1, 5), (3, 2, 1), (200, 3, 2), (130, 21, 200), (70, 6, 10**9)],
)
def test_block_returns_top_k_and_breaks_ties_by_lowest_id(rows, width, spread):
    vectors = np.random.default_rng(rows).integers(-spread, spread, (rows, width))
    ids = 3 * np.arange(rows)
    batches = SlicedBlock(ids, *slice_attributes(vectors)).top(ids, vectors, 5)
    actual = [
        row for batch in batches for row in zip(*(column.tolist() for column in batch))
    ]
    input_rows = list(zip(ids.tolist(), vectors.tolist()))
    assert_rows_equal(
        actual,
        [
            (query, *rest)
            for query, _, *rest in brute_force_top_k(input_rows, input_rows, 5)
        ],
    )


def test_multi_block_search_with_duplicates_and_edge_cases_matches_brute_force(spark):
    vectors = (np.random.default_rng(0).integers(-300, 300, (150, 6)) / 512).tolist()
    rows = [
        (i, vectors[0] if i % 3 == 0 else vector) for i, vector in enumerate(vectors)
    ]
    rows += [
        rows[5],
        (-5, [1.0]),
        (200, []),
        (201, [0.5] * 9),
        (320, [float(np.float32(3e38))]),
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf]]
    input_rows = [
        *rows,
        (None, [9.0]),
        *((300 + 5 * i, vector) for i, vector in enumerate(invalid_vectors)),
    ]
    quantised_df = top_k.quantise(
        with_conflicting_columns(spark.createDataFrame(input_rows, EMBEDDINGS_SCHEMA))
    )
    actual = top_k.search(
        quantised_df, quantised_df.filter("vec_id % 5 = 0"), 4, block_components=190
    )

    exact_rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector)) for vec_id, vector in rows
    ]
    assert_rows_equal(
        actual,
        brute_force_top_k(
            exact_rows, {row for row in exact_rows if row[0] % 5 == 0}, 4
        ),
    )
    assert "Broadcast" not in get_executed_plan(
        actual
    ) and "Cartesian" not in get_executed_plan(actual)


@pytest.mark.parametrize("block_components", [3, 100])
def test_large_vectors_rank_exactly_and_only_overflowing_scores_are_null(
    spark, block_components
):
    huge = 2.0**100
    vectors = [
        [1.0],
        [2e7],
        [0.5, 0.5],
        [huge, -huge, 1.0],
        [huge, huge, 2.0],
        [-huge],
        [-4e7],
    ]
    quantised_df = top_k.quantise(
        spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA)
    )
    exact_rows = list(
        enumerate([math.floor(256 * x) for x in vector] for vector in vectors)
    )
    expected = brute_force_top_k(exact_rows, exact_rows, 5)
    assert {(0, 3, 1, 256 * 256 * 20_000_000), (0, 1, 3, None)} <= set(expected)
    assert_rows_equal(
        top_k.search(quantised_df, quantised_df, 5, block_components), expected
    )


def test_duplicate_ids_do_not_exceed_block_size_limit(spark, monkeypatch):
    original_index_block = top_k._index_block

    def index_block_with_limit(ids: np.ndarray, matrix: np.ndarray) -> dict:
        if len(ids) > 100:
            raise MemoryError(f"A block of {len(ids)} rows")
        return original_index_block(ids, matrix)

    monkeypatch.setattr(top_k, "_index_block", index_block_with_limit)
    rows = [(7 if i % 3 == 0 else i, [i % 41, -i]) for i in range(600)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    actual = top_k.search(
        vectors, vectors.filter("vec_id < 3"), 5, block_components=100
    )
    assert_rows_equal(actual, brute_force_top_k(rows, rows[1:3], 5))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_produces_no_matches(spark, rows):
    vectors = top_k.quantise(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    assert top_k.search(vectors, vectors, 5).collect() == []


def test_top_inner_products_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    expected = connection.execute(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert_rows_equal(queries.top_inner_products(spark, data_dir), expected)
