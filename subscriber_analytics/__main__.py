"""Run one job over a folder of extracts.

    python -m subscriber_analytics --list
    python -m subscriber_analytics weekly_revenue_by_brand /data/extracts --show 20
    python -m subscriber_analytics master_table /data/extracts --output /data/out/master --format parquet
"""

from __future__ import annotations

import argparse

from .plans.catalog import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="subscriber_analytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("extracts", nargs="?", help="folder holding crm_raw, device_raw, revenue_raw, revenue_feed")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name, job in JOBS.items():
            summary = (job.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return
    if args.job not in JOBS or not args.extracts:
        parser.error("give a job from --list and the extract folder")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.extracts)
    if args.output:
        result.write.mode("errorifexists").format(args.format).option("header", "true").save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
