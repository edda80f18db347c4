"""Run every catalog query on typical, edge-case and empty tables, comparing with reference SQL where available."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.samples import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    get_reference_sql,
    write_data_folder,
)
from unspent.queries import catalog

QUERIES = catalog()
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "ordinary":
        return str(data_root / "sf0.001")
    tables = make_edge_case_tables() if request.param == "awkward" else {}
    return write_data_folder(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def checked_writes():
    """Check intermediate Parquet writes for the same unscalable operators as the final query plan."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert not UNSCALABLE_OPERATORS.search(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def runs(request, spark, data_dir, checked_writes):
    """Yield (rows, plan) futures for the selected queries, run concurrently as each uses one core on small tables."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    query_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_scalable_plan_and_matches_reference_sql(runs, data_dir, name):
    rows, plan = runs[name].result()
    assert not UNSCALABLE_OPERATORS.search(plan)
    sql = get_reference_sql(QUERIES[name])
    if sql:
        assert_matches_sql(rows, sql, data_dir)
