"""Command line: run the batch refresh or any single job.

    python -m kennel refresh SOURCE_DIR [--output ROOT] [--master URL]
    python -m kennel run JOB SOURCE_DIR [--output ROOT] [--master URL] [--show N]
"""

from __future__ import annotations

import argparse

from kennel import jobs
from kennel.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kennel", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="land, validate, stage, build the warehouse, publish marts, audit")
    refresh.add_argument("source_dir")
    run = sub.add_parser("run", help="run one job and show its result")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--show", type=int, default=20)
    for p in (refresh, run):
        p.add_argument("--output", help="root folder of the output tables (spark.kennel.outputRoot)")
        p.add_argument("--master", help="Spark master URL; omit when launched by spark-submit")
    args = parser.parse_args(argv)

    conf = {"spark.kennel.outputRoot": args.output} if args.output else {}
    spark = build_session("kennel", master=args.master, conf=conf)
    if args.command == "refresh":
        jobs.full_refresh_run(spark, args.source_dir).show(truncate=False)
    else:
        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job!r}")
        job(spark, args.source_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
