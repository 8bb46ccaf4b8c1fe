"""Command line: run one job over a tables folder.

    python -m ledgerspark list
    python -m ledgerspark run analytic_table /data/bank --out /data/out/analytic
    python -m ledgerspark run count_by_status /data/bank --show 20

With ``spark-submit`` the master and resources come from the submit command;
``--master`` is only for local use.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerspark import jobs
from ledgerspark.operators.clients import PurgeRefused


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--root", help="folder of earlier runs to go on from, for the jobs that load in steps")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        names = job_names()
        width = max(map(len, names))
        for name in names:
            summary = (inspect.getdoc(getattr(jobs, name)) or "").split("\n", 1)[0]
            print(f"{name:<{width}}  {summary}")
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")

    from ledgerspark.session import build_session

    spark = build_session(args.master)
    job = getattr(jobs, args.job)
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --root")
    try:
        df = job(spark, args.tables_dir, **({"root": args.root} if args.root else {}))
    except PurgeRefused as refused:
        print(refused, file=sys.stderr)
        if args.out:
            refused.blocking.write.mode("overwrite").parquet(args.out)
            print(f"all of them are listed in {args.out}", file=sys.stderr)
        return 1
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
