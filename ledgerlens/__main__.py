"""Run one job over a folder of landed tables and write its result.

    python -m ledgerlens JOB FOLDER OUTPUT [--format parquet|csv]
                         [--checkpoint-dir DIR] [--master URL]
    python -m ledgerlens --list

JOB is a job of ``ledgerlens.plans`` (for example ``flag_suspicious_transactions``).
The result is written to OUTPUT, which must not exist yet. Intermediate
tables go under ``spark.checkpoint.dir``, which ``--checkpoint-dir`` sets for
this run.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

PLAN_MODULES = ("screening", "ledger", "reports", "quality", "messages", "ingest",
                "exports", "investigation", "labelling", "model")


def jobs() -> dict[str, Callable]:
    """Every job ``(spark, folder) -> DataFrame`` of the plan modules, by name."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"ledgerlens.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2:
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("JOB, FOLDER and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; --list shows them")

    from ledgerlens.session import build_session
    from ledgerlens.sources.csv_io import write_csv

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(f"ledgerlens-{args.job}", master=args.master, conf=conf)
    result = available[args.job](spark, args.folder)
    if args.format == "csv":
        write_csv(result, args.output, mode="errorifexists")
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
