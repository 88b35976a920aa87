"""Command line: run one report, or one publishing job, over a table root.

    python -m revlens list
    python -m revlens <report or job> <table root> <output folder> [--master local[8]]
        [--start 2024-01-01] [--end 2024-01-31] [--seller ID ...] [--tam NAME] [--month 2024-01] [--program ID]

Reports are the ``run_<name>`` functions of the report modules; their result is written as
Parquet.  Jobs are the ``publish_<name>`` functions, named ``publish_<name>`` here too: they
keep tables up to date partition by partition.  Each takes those options that it has a use for.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from datetime import date

from revlens.plans import (
    account_reports, analytics, catalog_report, change_drivers, corrections, experiments, log_history, market,
    newsletter_history, presentation, publish, quality, reporting, uplift,
)
from revlens.sources import registry
from revlens.sources.tables import Scope
from revlens.streaming import ingest

MODULES = [uplift, reporting, market, quality, presentation, analytics, registry, ingest, account_reports, catalog_report,
           change_drivers, corrections, experiments, log_history, newsletter_history, publish]


def _named(prefix: str, keep: int) -> dict[str, Callable]:
    return {name[keep:]: fn for m in MODULES for name, fn in inspect.getmembers(m, inspect.isfunction)
            if name.startswith(prefix) and fn.__module__ == m.__name__}


def reports() -> dict[str, Callable]:
    """Report name -> function of (spark, root)."""
    return _named("run_", len("run_"))


def jobs() -> dict[str, Callable]:
    """Job name -> function of (spark, root, out)."""
    return {name: fn for name, fn in _named("publish_", 0).items()
            if list(inspect.signature(fn).parameters)[:3] == ["spark", "root", "out"]}


def _day(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _month(text: str) -> str:
    return _day(f"{text}-01")[:7]


def _options(args: argparse.Namespace, parameters: set[str]) -> dict:
    """The given options as arguments of a function; a period and sellers go into a scope where it takes one."""
    given = {"start": args.start, "end": args.end, "sellers": tuple(args.seller), "tam": args.tam, "month": args.month,
             "program": args.program, "quarantine_out": args.quarantine, "validation_out": args.validation}
    given = {name: value for name, value in given.items() if value}
    limits = {"start", "end", "sellers"} & given.keys()
    if "scope" in parameters and limits:
        given["scope"] = Scope(**{name: given.pop(name) for name in limits})
    return given


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.split("\n")[0])
    parser.add_argument("report", help="report or job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="output folder (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; the default uses the platform's session")
    parser.add_argument("--start", type=_day, help="first day of an auction log report")
    parser.add_argument("--end", type=_day, help="last day of an auction log report")
    parser.add_argument("--seller", action="append", default=[], help="seller id; may be given several times")
    parser.add_argument("--tam", help="account manager whose sellers to report on")
    parser.add_argument("--month", type=_month, help="month of a newsletter or mailing")
    parser.add_argument("--program", help="program id of a newsletter")
    parser.add_argument("--quarantine", help="folder for rejected log lines")
    parser.add_argument("--validation", help="folder for the validation results of log files")
    args = parser.parse_args(argv)
    known = reports() | jobs()
    if args.report == "list":
        print("\n".join(sorted(known)))
        return 0
    if args.report not in known or not args.root or not args.out:
        parser.error("give a known report or job, a table root and an output folder")
    parameters = inspect.signature(known[args.report]).parameters
    options = _options(args, set(parameters))
    for name in options.keys() - parameters.keys():
        parser.error(f"{args.report} takes no {'period or sellers' if name in ('start', 'end', 'sellers') else name}")
    for name, p in list(parameters.items())[2:]:
        if p.default is p.empty and name != "out" and name not in options:
            parser.error(f"{args.report} needs {name}")
    from pyspark.sql import SparkSession
    from revlens.session import build_session
    spark = build_session(master=args.master) if args.master else SparkSession.builder.getOrCreate()
    if args.report in jobs():
        known[args.report](spark, args.root, args.out, **options)
    else:
        known[args.report](spark, args.root, **options).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
