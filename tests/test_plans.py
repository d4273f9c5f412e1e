"""Check each plan's output against its reference SQL query, where one exists."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_SCALE_CONF, assert_matches_sql, physical_plan, settings
from tieout.plans.catalog import PLANS


def get_expected_sql(name: str) -> str | None:
    module_name = f"{PLANS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def check_plan(spark, name: str, folder) -> None:
    result_df = PLANS[name](spark, str(folder))
    plan = physical_plan(result_df)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
    assert_matches_sql(result_df, folder, get_expected_sql(name))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark):
    """Yield a future per selected plan. Checks run concurrently because small jobs mostly wait."""
    folder = request.getfixturevalue(f"{request.param}_folder")
    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if "checks" in test.fixturenames
    ]
    plan_names = [case["name"] for case in cases if case["checks"] == request.param]
    with settings(spark, LARGE_SCALE_CONF if request.param == "awkward" else {}):
        pool = ThreadPoolExecutor(5)
        yield {
            name: pool.submit(check_plan, spark, name, folder) for name in plan_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in PLANS if get_expected_sql(name)])
def test_plan_matches_reference_sql(checks, name):
    checks[name].result()


@pytest.mark.parametrize("name", [name for name in PLANS if not get_expected_sql(name)])
def test_plan_without_reference_sql_handles_empty_tables(spark, empty_folder, name):
    expected_counts = {"approx_column_profile": 10, "sampled_difference_rate": 4}
    assert len(PLANS[name](spark, str(empty_folder)).collect()) == expected_counts.get(
        name, 0
    )
