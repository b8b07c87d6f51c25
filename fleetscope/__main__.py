"""Run one job from the command line and write its result as Parquet.

    python -m fleetscope list
    python -m fleetscope backup_freshness_report /data/exports --out /data/reports/freshness
    spark-submit --py-files fleetscope.zip fleetscope/__main__.py index_report /data/exports --out /data/reports/indexes

Jobs are the functions of ``fleetscope.plans`` taking (spark, export folder).
Stream jobs here process every landed file and stop (available-now); run
``fleetscope.streaming.jobs`` directly for a continuous stream.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from fleetscope.plans import audit, backups, compliance, constraints, failover, indexes, recovery, scorecard, storage, streams, telemetry, timeline

MODULES = (compliance, audit, backups, constraints, failover, indexes, recovery, scorecard, storage, streams, telemetry, timeline)


def available_jobs() -> dict:
    """Public job functions of the plans modules whose first two parameters are (spark, root)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("exports", nargs="?", help="folder holding the exported tables")
    parser.add_argument("--out", help="where to write the result as Parquet (omit to print a sample)")
    parser.add_argument("--as-of", help="report time, e.g. 2027-01-01T00:00:00 (jobs that take one)")
    parser.add_argument("--master", help="Spark master (default: from spark-submit or the environment)")
    parser.add_argument("--tables", help="folder where jobs keep their tables (history, reports, outbox) between runs")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.exports:
        parser.error(f"unknown job {args.job!r} or missing export folder; try 'list'")

    from fleetscope.session import build_session

    spark = build_session(args.master, **({"spark.fleetscope.tables": args.tables} if args.tables else {}))
    fn = jobs[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = datetime.fromisoformat(args.as_of)
    result = fn(spark, args.exports, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
