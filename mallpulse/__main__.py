"""Command line: run one job over a folder of source tables.

    python -m mallpulse tenant_report --tables /data/loyalty --end 2015-12-14 --days 7 \\
        --out /data/out/tenant_report.parquet

Without ``--out`` the first rows are printed. ``--list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs


def _job_names() -> list[str]:
    return sorted(jobs.__all__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mallpulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tables", help="folder holding the source tables")
    parser.add_argument("--end", help="exclusive end of the reporting period (YYYY-MM-DD)")
    parser.add_argument("--days", type=int, help="length of the reporting period in days")
    parser.add_argument("--first-end", help="first period end of a backfill")
    parser.add_argument("--last-end", help="last period end of a backfill")
    parser.add_argument("--run-date", help="date the published reports are filed under")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", help="Spark master, such as local[8]")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        try:
            for name in _job_names():
                doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
                print(f"{name:34s} {doc}")
        except BrokenPipeError:
            # The reader stopped early (as `| head` does); nothing is left to report.
            sys.stderr.close()
        return 0
    if args.job not in jobs.__all__:
        parser.error(f"unknown job {args.job}; see --list")
    if not args.tables:
        parser.error("--tables is required")

    from .session import build_session

    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    options = {"end": args.end, "days": args.days, "first_end": args.first_end, "last_end": args.last_end,
               "run_date": args.run_date}
    kwargs = {k: v for k, v in options.items() if v is not None and k in accepted}
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
