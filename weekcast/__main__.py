"""Run one job from the command line and write its result as Parquet.

    python -m weekcast <job> <data_dir> <output> [--master local[8]]
    python -m weekcast --list

``data_dir`` holds the input tables; the result replaces any table at ``output``.
"""

from __future__ import annotations

import argparse
import inspect

from weekcast.plans import accuracy, encodings, extracts, forecasts, profiles, quality, refresh, statistics
from weekcast.session import build_session


def available_jobs() -> dict:
    """Public job functions of the plan modules, by name."""
    jobs = {}
    for module in (statistics, encodings, profiles, quality, extracts, forecasts, refresh, accuracy):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [q.name for q in params]
            if names[:2] == ["spark", "data_dir"] and all(q.default is not q.empty for q in params[2:]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weekcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error(f"need a job ({', '.join(sorted(jobs))}), a data folder and an output path")
    spark = build_session(args.master)
    jobs[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
