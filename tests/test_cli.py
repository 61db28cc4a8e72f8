import os
import tempfile

import pytest

from searchlake.__main__ import find_job, main
from searchlake.sources.workspace import Workspace


def test_runs_a_job_and_writes_parquet(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="searchlake-cli-"), "freshness")
    main(["fact_freshness", tables, "--as-of", "2025-07-01", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.lag == 6 for r in rows)


def test_rejects_unknown_jobs_and_parameters():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        main(["latest_status", "/nowhere", "--as-of", "2025-07-01"])


def test_runs_on_permanent_tables_go_on_from_the_last(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    database = Workspace(spark, "cli").database
    skipped = []
    for n, run in enumerate(("2025-07-01T09:00", "2025-07-01T10:00")):
        out = os.path.join(tempfile.mkdtemp(prefix="searchlake-cli-"), f"summary{n}")
        main(["continue_ingest", tables, "--as-of", "2025-07-01", "--now", run, "--out", out,
              "--set", f"fact_table={database}.facts", "--set", f"progress_table={database}.progress"])
        skipped.append(spark.read.parquet(out).where("status = 'skipped'").count())
    assert skipped[0] == 0 < skipped[1]
