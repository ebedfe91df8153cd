"""Run one job from the command line and write its result as Parquet.

    python -m marquee <job> <data_dir> <output_dir>
    python -m marquee <live job> <source> <target> --state <folder> [--interval "1 second"]
    python -m marquee --list

Jobs are the functions of ``marquee.plans`` that take ``(spark, data_dir)``. Live jobs, those
of ``marquee.plans.live``, run until they are stopped, or once without an interval.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee.plans import batch, exports, live, models, streams
from marquee.streaming.runner import stream_session


def jobs() -> dict:
    found = {}
    for module in (batch, streams, exports, models):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--state", help="folder for a live job's checkpoints and tables")
    parser.add_argument("--interval", help="time between a live job's batches; without it, one run over what is there")
    args = parser.parse_args(argv)
    available = jobs() | live.JOBS
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.data_dir or not args.output_dir:
        parser.error("give a job from --list, a data folder and an output folder")
    if args.job in live.JOBS and not args.state:
        parser.error("a live job needs --state")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"marquee {args.job}").getOrCreate()
    if args.job in live.JOBS:
        session = stream_session(spark)
        live.JOBS[args.job](session, args.data_dir, args.output_dir, args.state, args.interval)
        if args.interval:
            session.streams.awaitAnyTermination()
        return 0
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
