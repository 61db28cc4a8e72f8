"""Run one job from the command line.

    python -m searchlake daily_ingest /data/search --as-of 2025-07-01 \\
        --out /data/out/daily_ingest

or, on a cluster, ``spark-submit --py-files searchlake.zip searchlake/__main__.py``
with the same arguments.

``--set name=value`` gives any other parameter of the job. ``continue_ingest`` runs on
permanent tables of the catalog, so that each day goes on from the last:

    python -m searchlake continue_ingest /data/search \\
        --set fact_table=prod.search_facts --set progress_table=prod.progress_log

Without ``--out`` the first rows are shown.  Parameters a job does not take
are rejected.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from searchlake.plans import ingest, maintenance, performance, repair, reports

MODULES = (reports, performance, ingest, maintenance, repair)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"]:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="searchlake", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--now")
    parser.add_argument("--set", dest="others", action="append", default=[], metavar="NAME=VALUE",
                        help="another parameter of the job; whole numbers are passed as such")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    accepted = inspect.signature(job).parameters
    params = {k: v for k, v in (("as_of", args.as_of), ("now", args.now)) if v is not None}
    for name, _, value in (pair.partition("=") for pair in args.others):
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    unknown = [k for k in params if k not in accepted]
    if unknown:
        raise SystemExit(f"{args.job} does not take {', '.join(unknown)}")
    spark = SparkSession.builder.appName(f"searchlake-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
