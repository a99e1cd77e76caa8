"""Test built-in queries against their reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import QUERIES, assert_same_rows
from tickerloom.plans.statements import has_sql_statement

SETUPS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "split": ("splitting_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
SQL_QUERY_NAMES = [name for name in QUERIES if has_sql_statement(name)]
MODEL_QUERY_NAMES = [name for name in QUERIES if not has_sql_statement(name)]


@pytest.fixture(scope="module")
def result_of(request):
    """Yield a result lookup by query and setup, prefetching for selected tests in a thread pool."""
    setups = {
        key: [request.getfixturevalue(f) for f in names]
        for key, names in SETUPS.items()
    }
    pool, futures = ThreadPoolExecutor(4), {}

    def get_or_submit(name, setup):
        if (name, setup) not in futures:
            futures[name, setup] = pool.submit(
                lambda: QUERIES[name](*setups[setup]).toArrow()
            )
        return futures[name, setup]

    for test in request.session.items:
        if (
            test.module is request.module
            and {"name", "setup"} <= test.callspec.params.keys()
        ):
            get_or_submit(**test.callspec.params)
    yield lambda name, setup: get_or_submit(name, setup).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", ["split"])
@pytest.mark.parametrize("name", MODEL_QUERY_NAMES)
def test_hot_key_splitting_preserves_model_fit(result_of, name, setup):
    unsplit_result = result_of(name, "awkward")
    assert unsplit_result.num_rows > 0
    assert_same_rows(result_of(name, setup), unsplit_result)


@pytest.mark.parametrize("setup", ["empty"])
@pytest.mark.parametrize("name", MODEL_QUERY_NAMES)
def test_no_model_is_fitted_on_empty_tables(result_of, name, setup):
    rows = result_of(name, setup).to_pylist()
    if name == "next_close_direction_model":
        assert [(row["coefficient"], row["cases"]) for row in rows] == [(0, 0)] * 4
    else:
        assert rows == []
