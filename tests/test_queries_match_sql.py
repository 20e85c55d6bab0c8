"""Test that each query with a reference SQL statement returns exactly the same result."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from repostnet import queries
from tests.support import assert_matches_sql


def find_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for attr_name, statement in vars(module).items():
            if attr_name.endswith("_SQL"):
                query_name = attr_name.removesuffix("_SQL").lower()
                yield pytest.param(
                    getattr(module, query_name), statement, id=query_name
                )


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test. Small queries mostly wait, so six run concurrently."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = {item: item.callspec.params for item in selected}
    with ThreadPoolExecutor(6) as pool:
        yield {
            item: pool.submit(
                run_query, case["query"], request.getfixturevalue(case["warehouse"])
            )
            for item, case in cases.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(find_queries_with_sql()))
def test_query_matches_reference_sql(request, results, warehouse, query, statement):
    assert_matches_sql(results[request.node].result(), statement, warehouse)
