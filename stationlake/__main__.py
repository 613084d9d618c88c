"""Command line: run one named job over a folder of tables and save or show its result.

    spark-submit --py-files stationlake.zip stationlake/__main__.py ingest_and_process \\
        --tables /data/weather --output /data/weather/out/stats

or, where the package is installed, ``python -m stationlake <job> --tables ...``.

``--store`` names a folder that keeps the stored table between runs: ingest
into it, then process it, today or later. ``--max-records`` bounds an ingest
and ``--station-id`` picks the station of a single-station job.

``--output`` writes the result as Parquet (replacing what is there);
without it the first rows are printed. Jobs write their own intermediate
tables under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stationlake.plans import jobs, upkeep
from stationlake.session import apply_job_conf


def available_jobs() -> dict[str, object]:
    found = {}
    functions = inspect.getmembers(jobs, inspect.isfunction) + inspect.getmembers(upkeep, inspect.isfunction)
    for name, fn in functions:
        if fn.__module__ not in (jobs.__name__, upkeep.__name__) or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="stationlake", description="Run a station analytics job.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("--tables", required=True, help="folder holding readings, stations, messages, lookups")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--store", help="folder of a stored table that outlasts this run")
    parser.add_argument("--max-records", type=int, help="stop the ingest after this many accepted readings")
    parser.add_argument("--station-id", help="station to look up")
    parser.add_argument("--keep-running", action="store_true", default=None, help="wait for more readings until interrupted")
    args = parser.parse_args(argv)
    given = {k: getattr(args, k) for k in ("store", "max_records", "station_id", "keep_running") if getattr(args, k) is not None}
    unknown = set(given) - set(inspect.signature(catalog[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"stationlake-{args.job}").getOrCreate()
    apply_job_conf(spark)
    result = catalog[args.job](spark, args.tables, **given)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
