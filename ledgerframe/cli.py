"""Command-line runner: ``python -m ledgerframe REPORT INPUT OUTPUT`` (or via spark-submit).

Runs one report with its standard parameters over the extract folder INPUT
and writes the result to OUTPUT as Parquet (or JSON for nested reports if
asked).  ``python -m ledgerframe --list`` prints the report names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

import ledgerframe.plans
import ledgerframe.streaming


def catalog() -> dict[str, Callable]:
    """Every public report function of the form ``f(spark, source)`` in the plan modules."""
    found: dict[str, Callable] = {}
    for package in (ledgerframe.plans, ledgerframe.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if fn.__module__ != module.__name__ or name.startswith("_"):
                    continue
                if list(inspect.signature(fn).parameters) == ["spark", "source"]:
                    found[name.removesuffix("_query")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerframe", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet extracts")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="print the report names and exit")
    args = parser.parse_args(argv)
    reports = catalog()
    if args.list:
        print("\n".join(reports))
        return 0
    if not (args.report and args.input and args.output):
        parser.error("REPORT, INPUT and OUTPUT are required")
    if args.report not in reports:
        parser.error(f"unknown report {args.report}; see --list")
    from ledgerframe.session import build_session

    spark = build_session()
    df = reports[args.report](spark, args.input)
    writer = df.write
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0
