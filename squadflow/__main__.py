"""Run one roster job from the command line and write its result as Parquet.

    python -m squadflow JOB FOLDER OUTPUT [--cores N]

FOLDER holds the roster_raw, roster_deltas and formations tables; OUTPUT is
replaced with the job's rows.  ``python -m squadflow --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from squadflow.plans import budget_lineups, budget_lineups, club_totals, clubs, daily_run, deltas, export, ingest, learning, lineups, players
from squadflow.plans import questions, similarity, transfers
from squadflow.streaming import hourly_changes

MODULES = (questions, lineups, budget_lineups, club_totals, clubs, players, ingest, deltas, transfers, export, daily_run,
           learning, similarity, hourly_changes)


def jobs() -> dict:
    """Every public ``job(spark, folder)`` function of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="squadflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    catalogue = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(catalogue)))
        return
    if not (args.folder and args.output):
        parser.error("JOB, FOLDER and OUTPUT are required")
    from squadflow.session import local_session
    from squadflow.sources.files import write_parquet

    spark = local_session(args.cores)
    write_parquet(catalogue[args.job](spark, args.folder), args.output)


if __name__ == "__main__":
    main()
