"""Test that every query that writes to a store is idempotent when rerun on the same store."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import QUERIES, assert_rows_equal, collect_tuples

WRITE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "root" in inspect.signature(query).parameters
]


@pytest.fixture(scope="module")
def two_runs(spark, awkward_dir, tmp_path_factory):
    stores_dir = tmp_path_factory.mktemp("stores")

    def run_twice(name: str) -> list[list[tuple]]:
        session = spark.newSession()
        root = str(stores_dir / name)
        return [
            collect_tuples(QUERIES[name](session, awkward_dir, root=root))
            for _ in range(2)
        ]

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_twice, name) for name in WRITE_QUERIES}


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_write_query_is_idempotent(two_runs, name):
    first, second = two_runs[name].result()
    assert first
    assert_rows_equal(second, first)
