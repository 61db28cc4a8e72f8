import os

import pytest

from searchlake.operators.audit import approx_duplicate_audit, duplicate_key_audit
from searchlake.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_within_five_percent_of_exact(spark, folder):
    facts = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).search_facts
    exact = {(r.site_id, r.data_date): r.distinct_keys
             for r in duplicate_key_audit(facts).collect()}
    approx = {(r.site_id, r.data_date): r.approx_distinct_keys
              for r in approx_duplicate_audit(facts).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        if n == 0:
            assert approx[key] == 0
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_sketches_are_made_after_rows_are_dealt_out_by_date(spark):
    facts = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).search_facts
    plan = approx_duplicate_audit(facts)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate(") < plan.index("Exchange hashpartitioning")
