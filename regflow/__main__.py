"""Run one registry job from the command line and store its result.

    python -m regflow JOB BASE_DIR OUTPUT [--set NAME=VALUE ...] [--format parquet] [--master local[*]]

BASE_DIR holds the stored tables; the job's rows are written to OUTPUT, replacing what
was there. ``--set period=2025-08`` gives a job one of its own parameters; times are ISO 8601,
in UTC unless they say otherwise. ``python -m regflow --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from regflow.plans import analytics, cleaning, history, landing, pipeline, rollups, storage, streams
from regflow.session import build_session
from regflow.sinks.files import replace_table

MODULES = (cleaning, history, rollups, landing, storage, pipeline, analytics, streams)


def jobs() -> dict:
    """Every public job of the plan modules: functions taking (spark, base_dir, ...)."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                out[name] = fn
    return out


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _flag(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"{text!r} is neither true nor false")
    return text.lower() == "true"


READERS = {"str": str, "int": int, "float": float, "bool": _flag, "dt.datetime": _instant,
           "Sequence[str]": lambda text: text.split(",")}


def settings(job, given: list[str]) -> dict:
    """``NAME=VALUE`` texts as keyword arguments of ``job``, in the types it declares."""
    own = dict(list(inspect.signature(job).parameters.items())[2:])
    out = {}
    for item in given:
        name, _, text = item.partition("=")
        if name not in own:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it has: {', '.join(own) or 'none'}")
        out[name] = READERS[own[name].annotation.removesuffix(" | None")](text)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m regflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not (args.base_dir and args.output):
        parser.error(f"usage: JOB BASE_DIR OUTPUT, JOB one of: {', '.join(sorted(available))}")
    job = available[args.job]
    try:
        own = settings(job, args.set)
    except ValueError as problem:
        parser.error(str(problem))
    spark = build_session(args.master)
    replace_table(job(spark, args.base_dir, **own), args.output, args.format)


if __name__ == "__main__":
    main()
