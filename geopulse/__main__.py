"""Run one job from the command line.

    python -m geopulse daily_stability_index /data/feeds --out /data/gold/index
    python -m geopulse --list

Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from geopulse.plans import documents, events, forecasts, ingest, models, refresh, series, themes

_MODULES = [events, documents, series, forecasts, models, themes, ingest, refresh]


def jobs() -> dict:
    """Every public function of the plan modules callable as (spark, root)."""
    found = {}
    for m in _MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "root"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geopulse", description="Run a geopulse job on a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, for example daily_stability_index")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    from geopulse.session import build_session
    spark = build_session(args.master)
    result = table[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
