"""Run one job from the command line.

    python -m skillstat JOB FOLDER [--out PATH] [--master local[*]] [--show N]

JOB is the name of a job function in ``skillstat.plans`` (for example
``eoi_top_occupations`` or ``portal_status_report``); FOLDER holds the landed
Parquet tables.  The result is written as Parquet to PATH, or shown.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session

MODULES = ["eoi", "eoi_incremental", "eoi_model", "harvest", "nero", "portal", "quota"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"skillstat.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skillstat", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    try:
        result = job(spark, args.folder)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=60)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
