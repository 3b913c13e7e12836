"""Compare every query with its reference SQL on the sample tables, edge-case rows and an empty backlog.

Physical plans for both results and intermediate writes must not use Cartesian products, nested loop joins or Python UDFs.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from linentrace.queries.catalog import QUERIES
from linentrace.sources.store import Store
from linentrace.sources.tables import GATE_READERS
from tests.support import assert_equals_sql, get_reference_sql

UNSCALABLE_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "Python",
    "InArrow",
    "InPandas",
)


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plan]


def assert_query_matches_sql(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_equals_sql(result_df, data_dir, get_reference_sql(name))
    assert_scalable(result_df)


@pytest.fixture(scope="module")
def inspected_writes():
    """Patch ``Store.write`` to check each physical plan for unscalable nodes before writing."""
    original_write = Store.write

    def check_plan_and_write(store, table, df, path):
        assert_scalable(df)
        original_write(store, table, df, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "write", check_plan_and_write)
        yield


@pytest.fixture(scope="module", params=["sample", "odd", "idle"])
def comparisons(request, spark, inspected_writes):
    """Yield a future per selected query on one dataset, run concurrently because each leaves most cores idle."""
    if request.param == "sample":
        data_dir = request.getfixturevalue("sample_dirs") / "sf0.001"
    else:
        data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(assert_query_matches_sql, spark, str(data_dir), name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_plan_check_detects_cross_join_in_write(store_of, inspected_writes):
    store = store_of({GATE_READERS: [("G1",), ("G2",)]})
    with pytest.raises(AssertionError), store.step("pairs") as step:
        step.replace(
            GATE_READERS, step.read(GATE_READERS).crossJoin(store.spark.range(2))
        )
