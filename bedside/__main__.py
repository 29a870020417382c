"""Command line: run a job over a data folder, or start the live monitor.

    python -m bedside jobs
    python -m bedside run sustained_alerts --data /data/monitor --out /data/out/alerts
    python -m bedside explain sustained_alerts --data /data/monitor
    python -m bedside prepare --workbooks /data/intake --out /data/prepared
    python -m bedside replay --readings /data/prepared/readings --out /landing/inbox [--all]
    python -m bedside monitor --source /landing/inbox --out /data/monitor-run [--live]

``run`` writes the job's result as parquet.  ``prepare`` turns a folder of intake
workbooks into the readings CSV for replay and prints its profile.  ``replay`` writes
that CSV as tick files, the end markers last: at most 60 ticks, or with ``--all`` every
reading.  ``monitor`` processes what has landed and stops, or with ``--live`` keeps
running on the 5-second trigger and prints each batch's report lines and alert messages.
With ``--check-clocks`` it sets readings aside that are dated after their file.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from bedside import settings
from bedside.plans import console_run, events, history, lines, quality, replay_jobs, stream_audit, vitals
from bedside.session import use_utc

JOB_MODULES = (vitals, events, history, quality, lines, stream_audit, replay_jobs, console_run)


def jobs() -> dict:
    """Every job function ``(spark, data_dir)`` of the plans, by name."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = getattr(fn, "__code__", None)
            if params and params.co_argcount == 2 and params.co_varnames[:2] == ("spark", "data_dir"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it."""
    parser = argparse.ArgumentParser(prog="bedside")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as parquet")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the <table>.parquet data sets")
    run.add_argument("--out", required=True)
    exp = sub.add_parser("explain", help="print a job's formatted physical plan")
    exp.add_argument("job")
    exp.add_argument("--data", required=True, help="folder holding the <table>.parquet data sets")
    prep = sub.add_parser("prepare", help="turn intake workbooks into the readings CSV for replay")
    prep.add_argument("--workbooks", required=True, help="folder of .xlsx files")
    prep.add_argument("--out", required=True)
    rep = sub.add_parser("replay", help="write prepared readings as tick files for the monitor")
    rep.add_argument("--readings", required=True, help="readings folder that 'prepare' wrote")
    rep.add_argument("--out", required=True, help="watched folder of the monitor")
    rep.add_argument("--all", action="store_true", help="replay every reading, not only the first 60 ticks")
    mon = sub.add_parser("monitor", help="run the live monitor over a watched folder")
    mon.add_argument("--source", required=True)
    mon.add_argument("--out", required=True)
    mon.add_argument("--live", action="store_true", help="keep running on the 5-second trigger")
    mon.add_argument("--check-clocks", action="store_true", help="set readings aside that are dated after their file")
    args = parser.parse_args(argv)

    known = jobs()
    if args.command == "jobs":
        for name, fn in sorted(known.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    spark = use_utc(SparkSession.builder.appName(f"bedside-{args.command}").getOrCreate())
    if args.command in ("run", "explain"):
        if args.job not in known:
            parser.error(f"unknown job {args.job!r}; see 'python -m bedside jobs'")
        result = known[args.job](spark, args.data)
        if args.command == "explain":
            result.explain("formatted")
        else:
            result.write.mode("overwrite").parquet(args.out)
        return 0
    if args.command == "prepare":
        replay_jobs.prepare_workbooks(spark, args.workbooks, args.out)
        for row in spark.read.json(f"{args.out}/profile").toLocalIterator():
            print(" ".join(f"{name}={value}" for name, value in row.asDict().items()))
        return 0
    if args.command == "replay":
        limit = {} if not args.all else {"max_ticks": None, "part_ticks": replay_jobs.PART_TICKS}
        print(replay_jobs.write_replay(spark, args.readings, folder=args.out, **limit))
        return 0
    from bedside.streaming.monitor import MonitorSettings, run_monitor, start_set_aside

    cfg = MonitorSettings(arrival="_metadata.file_modification_time" if args.check_clocks else None)
    if args.live:
        from bedside.streaming.console import start_console_monitor

        if cfg.arrival:
            start_set_aside(spark, args.source, args.out, cfg, trigger={"processingTime": settings.TRIGGER})
        start_console_monitor(spark, args.source, args.out, cfg).awaitTermination()
        return 0
    result = run_monitor(spark, args.source, args.out, cfg)
    print(f"batches={result.batches} report={result.report_dir} alerts={result.alerts_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
