"""Check each query that has reference SQL against DuckDB on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from meterwell import expected_sql
from meterwell.catalog import all_queries
from tests.comparing import assert_matches_sql, get_physical_plan

CASES = [
    (name, tables)
    for name in all_queries()
    for tables in ("sample_dir", "odd_dir", "empty_dir")
    if expected_sql.has_statement(name) or tables == "empty_dir"
]


def _check_query_result(spark, name: str, data_dir: str) -> None:
    result_df = all_queries()[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    if expected_sql.has_statement(name):
        assert_matches_sql(result_df, data_dir, expected_sql.statement(name))
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(spark, request):
    """Yield a future per selected case, run concurrently as small queries leave most cores idle."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_cases = [item.callspec.params for item in module_items]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                _check_query_result,
                spark,
                case["name"],
                request.getfixturevalue(case["tables"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_returns_expected_result(checks, name, tables):
    checks[name, tables].result()
