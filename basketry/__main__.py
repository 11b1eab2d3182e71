"""Run one job from the command line.

    python -m basketry <job> <folder> [--run-date DAY] [--first-day DAY] [--last-day DAY] [--as-of TIME]
                       [--out PATH] [--format parquet|csv] [--show N]
    python -m basketry stream <stream-job> <landing-root> <out-root> [--show N]

``<job>`` is any job of ``basketry.plans`` (for example ``review_ratings``
or ``warehouse_daily_load``); ``<folder>`` holds the stored tables.  The
result is written to ``--out`` or, without it, its first rows are printed.
Loads take the landing day or range and the load time; by default they take the
latest day or all days.
``stream`` runs a streaming job (category_sentiment, daily_revenue,
weekly_revenue, dedup_lines) over every file landed so far and resumes
from ``<out-root>``'s checkpoint on the next call.
``python -m basketry --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from basketry.plans import csv_loads, facts, files, lake, landing, loads, purchases, quality, sql_steps
from basketry.session import build_session
from basketry.streaming import jobs as stream_jobs

STREAM_JOBS = {
    "category_sentiment": stream_jobs.category_sentiment,
    "daily_revenue": stream_jobs.daily_revenue,
    "weekly_revenue": stream_jobs.weekly_revenue,
    "dedup_lines": stream_jobs.dedup_lines,
}

_MODULES = (facts, lake, landing, purchases, quality, loads, csv_loads, sql_steps, files)


def _utc_time(text: str) -> dt.datetime:
    """A time; one without a zone is UTC."""
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


# Options that a job takes if it has a parameter of that name.
JOB_OPTIONS = {
    "run_date": dt.date.fromisoformat,
    "first_day": dt.date.fromisoformat,
    "last_day": dt.date.fromisoformat,
    "as_of": _utc_time,
}


def _is_job(fn) -> bool:
    """A job takes a session and a folder, and all else it takes is optional."""
    parameters = list(inspect.signature(fn).parameters.values())
    names = [p.name for p in parameters[:2]]
    return names == ["spark", "folder"] and all(p.default is not p.empty for p in parameters[2:])


def jobs() -> dict:
    """Job name -> function for every job in ``basketry.plans``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (
                inspect.isfunction(fn)
                and fn.__module__ == module.__name__
                and not name.startswith("_")
                and _is_job(fn)
            ):
                found[name] = fn
    return found


def _summary(fn) -> str:
    """First sentence of a job's docstring, on one line."""
    text = " ".join((fn.__doc__ or "").split())
    return text.split(". ")[0].rstrip(".")


def run_stream(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m basketry stream")
    parser.add_argument("job", choices=sorted(STREAM_JOBS))
    parser.add_argument("landing_root")
    parser.add_argument("out_root")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(f"basketry-stream-{args.job}")
    STREAM_JOBS[args.job](spark, args.landing_root, args.out_root).show(args.show, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stream"]:
        return run_stream(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m basketry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    for name, kind in JOB_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind)
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name:36s} {_summary(available[name])}")
        for name in sorted(STREAM_JOBS):
            print(f"{'stream ' + name:36s} {_summary(STREAM_JOBS[name])}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    options = {name: getattr(args, name) for name in JOB_OPTIONS if getattr(args, name) is not None}
    unknown = options.keys() - inspect.signature(available[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no --{sorted(unknown)[0].replace('_', '-')}")
    spark = build_session(f"basketry-{args.job}")
    result = available[args.job](spark, args.folder, **options)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
