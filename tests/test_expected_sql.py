"""Every job against the DuckDB query stating its result over the same tables."""

import os

import pytest

from searchlake.plans import ingest, maintenance, reports
from tests.compare import assert_same

READ_ONLY = sorted(reports.expected_sql())
WRITING = sorted((m.__name__, name) for m in (ingest, maintenance) for name in m.expected_sql())
MODULES = {m.__name__: m for m in (ingest, maintenance)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", READ_ONLY)
def test_report(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(reports, name)(spark, tables), tables, reports.expected_sql()[name])


@pytest.mark.parametrize("module,name", WRITING)
def test_writing_job(spark, module, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    mod = MODULES[module]
    assert_same(getattr(mod, name)(spark, tables), tables, mod.expected_sql()[name])
