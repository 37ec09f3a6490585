"""Check every query that has a reference SQL statement against DuckDB's result for it."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from codeledger.queries import get_all_queries
from tests.support.compare import assert_same_rows, connect_duckdb, statement_of

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since one query on small data leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.dtypes, result_df.collect()

    tests = (test for test in request.session.items if test.module is request.module)
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", list(filter(statement_of, get_all_queries().values()))
)
def test_query_matches_reference_sql(data_dir, results, query):
    dtypes, rows = results[query].result()
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(statement_of(query))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(rows, expected.fetchall())
