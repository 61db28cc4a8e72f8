"""Physical-plan checks: no row-at-a-time Python, no cartesian products,
windows partitioned, date bounds pushed into the scan."""

import os
import re

import pytest

from searchlake.plans import reports

JOBS = sorted(reports.expected_sql())


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS + ["approx_duplicate_audit"])
def test_no_python_udfs_or_cartesian_products(spark, tables, name):
    plan = plan_of(getattr(reports, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("name", JOBS)
def test_windows_are_partitioned(spark, tables, name):
    plan = plan_of(getattr(reports, name)(spark, tables))
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        if name == "recent_progress":
            continue    # ranks the n rows left after the top-n limit
        assert not spec.startswith(("specifiedwindowframe", "row_number")), spec
        assert "ASC" in spec or "DESC" in spec or "," in spec


def test_date_range_pushes_into_scan(spark, tables):
    plan = plan_of(reports.explicit_date_range(spark, tables, as_of="2025-06-10"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(data_date", plan)


def test_decode_reads_only_needed_columns(spark, tables):
    plan = plan_of(reports.daily_search_aggregate(spark, tables))
    schema = re.search(r"ReadSchema: struct<(\S*)", plan).group(1)
    assert "row_limit" not in schema and "body" in schema
