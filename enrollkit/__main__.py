"""Run one job from the command line.

    python -m enrollkit JOB DATA_DIR [--out PATH] [--show N] [--master URL]

``JOB`` is any job name (``python -m enrollkit --list`` prints them).  The
result is written as Parquet to ``--out`` (replacing it) or its first
``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from enrollkit.plans import catalog, landing, publish, reports, run, store
from enrollkit.streaming import intake

_MODULES = (reports, landing, store, publish, catalog, run, intake)


def jobs() -> dict:
    """Every public job ``(spark, data_dir, ...)`` of the plans and streaming modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "data_dir"] and optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m enrollkit", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    from enrollkit.session import build_session

    spark = build_session(args.master, app_name=f"enrollkit {args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
