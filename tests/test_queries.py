"""Run every catalog query on sample, edge-case and empty tables, comparing with reference SQL where available."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from rainledger.queries.catalog import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


def check(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    if sql := get_reference_sql(name):
        assert_matches_sql(result_df, sql, folder)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases in a thread pool, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward_tables", "empty_tables"])
def test_query(outcomes, name, tables):
    outcomes[name, tables].result()
