"""Test every catalogue query against its reference DuckDB SQL on typical, edge-case and undated input."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from quayside.queries.catalogue import get_all_queries
from tests.helpers import CLUSTER_LIKE_SETTINGS, SCHEMAS, assert_same_rows, rows

QUERIES = get_all_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}

# Expected output for the single line in the undated dataset, from queries that account for every input row.
EXPECTED_UNDATED_LINE_AUDIT_ROWS = {
    "consolidated_shipments": [("table", "undated", "UNDATED", 1, 100.0, 0)]
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a (dtypes, rows) future per selected case. Queries run concurrently, as each leaves most cores idle."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        cluster_like_session.conf.set(key, value)

    def run_query(folder, name, data_dir):
        result_df = QUERIES[name](
            cluster_like_session if folder == "odd_dir" else spark, data_dir
        )
        return dict(result_df.dtypes), rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["folder"], case["name"]): pool.submit(
            run_query, **case, data_dir=request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "undated_dir"])
def test_query_matches_reference_sql(results, request, folder, name):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(
                f"{request.getfixturevalue(folder)}/{table_name}.parquet"
            ).create_view(table_name)
        expected = connection.sql(SQL_BY_QUERY[name])
        dtypes, actual = results[folder, name].result()
        assert list(dtypes) == expected.columns
        assert not [dtype for dtype in dtypes.values() if dtype.startswith("decimal")]
        assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL_BY_QUERY[name]])
@pytest.mark.parametrize("folder", ["odd_dir", "undated_dir"])
def test_query_without_sql_handles_edge_case_and_undated_input(results, folder, name):
    dtypes, actual = results[folder, name].result()
    assert set(dtypes.values()) <= {"string", "int", "bigint", "double", "date"}
    assert len(set(actual)) == len(actual)
    if folder == "undated_dir":
        assert actual == EXPECTED_UNDATED_LINE_AUDIT_ROWS.get(name, [])
