"""Query result tests, with queries grouped by whether they have a DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratemill import statements
from ratemill.queries import QUERIES

QUERIES_WITH_REFERENCE = [name for name in QUERIES if name in statements.names()]
QUERIES_WITHOUT_REFERENCE = [
    name for name in QUERIES if name not in QUERIES_WITH_REFERENCE
]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Cases run concurrently because no single query saturates the machine."""

    def run_query(name, kind):
        return QUERIES[name](spark, folders[kind]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["kind"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_REFERENCE)
@pytest.mark.parametrize("kind", ["empty"])
def test_empty_input_returns_expected_row_count(results, kind, name):
    expected_counts = {
        "raw_column_profile": 13,
        "fx_fixed_effects": 3,
        "fx_robust_regression": 1,
    }
    assert results[name, kind].result().num_rows == expected_counts.get(name, 0)
