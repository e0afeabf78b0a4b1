"""Run one job from the command line.

    python -m touchline league_table /data/league
    python -m touchline season_league_table /data/league --out /data/reports/standings
    python -m touchline --list

Jobs are the ``run_<name>`` functions of the plan and streaming modules;
each reads the tables of the given folder.  Without ``--out`` the first rows
are printed; with it the whole result is written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = [
    "touchline.plans.rankings", "touchline.plans.results", "touchline.plans.players", "touchline.plans.squads",
    "touchline.plans.integrity", "touchline.plans.loading", "touchline.plans.extraction", "touchline.plans.ingest",
    "touchline.plans.models", "touchline.plans.corrections", "touchline.plans.impact", "touchline.plans.adjusted_impact",
    "touchline.plans.forecasts", "touchline.plans.memberships", "touchline.plans.page_ledger",
    "touchline.plans.assignment", "touchline.plans.cleaning", "touchline.plans.influence", "touchline.plans.venue_links", "touchline.streaming.pages", "touchline.streaming.league",
]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.startswith("run_") and attr != "run_to_end":
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m touchline", description="Run a league job on a data folder.")
    parser.add_argument("job", nargs="?", help="job name, e.g. league_table")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")

    from touchline.session import league_session

    spark = league_session(f"touchline-{args.job}", master=args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
