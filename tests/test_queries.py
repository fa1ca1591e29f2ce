"""Test each named query against its reference SQL on realistic, edge-case and empty tables."""

from configparser import ConfigParser
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tests.support import (
    QUERIES,
    assert_rows_equal,
    connect_duckdb,
    get_reference_sql,
    collect_tuples,
)

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

PUBLISHED_CONFIG = ConfigParser()
PUBLISHED_CONFIG.read(Path(__file__).with_name("result_columns.ini"))

ORDERED_QUERIES = {
    "altitude_density",
    "altitude_histogram",
    "build_altitude_mart",
    "build_country_mart",
    "country_list",
    "top_countries_current",
    "top_countries_history",
}


@pytest.fixture(scope="module", autouse=True)
def start_selected_queries(request, results):
    for item in request.session.items:
        if item.module is request.module:
            params = item.callspec.params
            results.start(params["name"], request.getfixturevalue(params["tables"]))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    input_dir = request.getfixturevalue(tables)
    actual = results.table(name, input_dir)
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(get_reference_sql(QUERIES[name]))
        assert actual.column_names == list(expected.columns)
        assert_rows_equal(
            collect_tuples(actual), expected.fetchall(), ordered=name in ORDERED_QUERIES
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_finite_numbers(
    request, results, name, tables
):
    rows = collect_tuples(results.table(name, request.getfixturevalue(tables)))
    numbers = [value for row in rows for value in row if isinstance(value, float)]
    assert all(abs(number) < float("inf") for number in numbers)
    if tables == "empty_dir" and name == "expire_superseded":
        assert [(row[1], row[4]) for row in rows] == [(0, 0)] * 8
    elif tables == "empty_dir":
        assert rows == []


@pytest.mark.parametrize("tables", ["awkward_dir"])
@pytest.mark.parametrize("name", PUBLISHED_CONFIG["columns"])
def test_query_matches_published_schema(request, results, name, tables):
    actual = from_arrow_schema(
        results.table(name, request.getfixturevalue(tables)).schema, True
    )
    assert (
        actual.simpleString()
        == StructType.fromDDL(PUBLISHED_CONFIG["columns"][name]).simpleString()
    )
