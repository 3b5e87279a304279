"""Run one job, report or stream from the command line.

    python -m cartwheel run_daily_chain /data/shop
    python -m cartwheel revenue_by_category /data/shop --show 20
    python -m cartwheel build_silver_day /data/shop --master yarn --shuffle-partitions 2000
    python -m cartwheel run_daily_chain /data/shop --day 2026-03-11

The result is printed (``--show`` rows) or written as Parquet (``--out``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from cartwheel.plans import jobs, reports, streams
from cartwheel.session import build_session


def _catalog() -> dict:
    """Every public function of the report, job and stream modules that takes (spark, root)."""
    out = {}
    for module in (reports, jobs, streams):
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]):
                out.setdefault(name, fn)
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the named job or report, and show or save its result."""
    catalog = _catalog()
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("name", choices=sorted(catalog), metavar="name",
                        help="job, report or stream: " + ", ".join(sorted(catalog)))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=None, help="defaults to Spark's own setting on a cluster, 8 on a local master")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--day", type=dt.date.fromisoformat,
                        help="processing day (YYYY-MM-DD) for jobs that take one, e.g. run_daily_chain")
    parser.add_argument("--folder", help="lasting output folder of a job; runs that share it skip finished work")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master, f"cartwheel-{args.name}", args.shuffle_partitions or (8 if args.master.startswith("local") else 200))
    fn = catalog[args.name]
    kwargs = {}
    if args.day is not None:
        if "day" not in inspect.signature(fn).parameters:
            parser.error(f"{args.name} does not take a processing day")
        kwargs["day"] = args.day
    if args.folder is not None:
        if "folder" not in inspect.signature(fn).parameters:
            parser.error(f"{args.name} does not write to a folder")
        kwargs["folder"] = args.folder
    df = fn(spark, args.root, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
