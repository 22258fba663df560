"""Run one job from the command line and save its result.

    python -m flowcast report_daily /data/telemetry --out /shared/out/report_daily --master local[8]

The result is written as Parquet to ``--out`` (or only counted when it is
not given); ``--checkpoint-dir`` names the shared folder for run tables
when the session does not set ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from flowcast.plans import model_jobs, profile_jobs, report_jobs, step_jobs, telemetry_jobs
from flowcast.session import build_session
from flowcast.sources import ingest_jobs

MODULES = [telemetry_jobs, report_jobs, profile_jobs, model_jobs, step_jobs, ingest_jobs]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flowcast", description="Run one flowcast job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = find_job(args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        print(f"{args.job}: {df.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
