"""Run a job or report from the command line.

    python -m dockstat list
    python -m dockstat hourly_usage_summary /data/bikeshare --show 50
    python -m dockstat analytics_report_job /data/bikeshare --work-dir hdfs:///shared/dockstat
    python -m dockstat station_weather_detail /data/bikeshare --output /data/out/detail

A report's rows are shown (``--show``) or written as Parquet to a new
folder (``--output``); jobs write their own outputs under the work folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import analytics, forecast, jobs, loads, readings, streams
from .session import build_session, ensure_work_root

MODULES = (analytics, readings, forecast, loads, jobs, streams)


def runnable() -> dict:
    """Every public ``(spark, tables_dir)`` function of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ \
                    and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dockstat",
                                     description=__doc__.split("\n")[0])
    parser.add_argument("name", help="job or report name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder of the message-log tables")
    parser.add_argument("--master", default=None,
                        help="Spark master (default: local[*])")
    parser.add_argument("--work-dir", default=None,
                        help="shared folder for outputs, when spark.checkpoint.dir is unset")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", default=None,
                        help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    table = runnable()
    if args.name == "list":
        for name in sorted(table):
            print(name)
        return 0
    if args.name not in table or not args.tables_dir:
        parser.error(f"unknown name {args.name!r} or missing tables_dir; try 'list'")
    spark = build_session(args.master) if args.master else build_session()
    if args.work_dir:
        ensure_work_root(spark, args.work_dir)
    result = table[args.name](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
