"""Command-line interface: `python -m rxledger PLAN SOURCE [options]`.

Each plan's parameters are exposed as options with the same defaults, except that the output
directory is always required.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from rxledger.plans import (
    baskets,
    customers,
    ingestion,
    live,
    margins,
    planning,
    publishing,
    quality,
    revenue,
    stock,
    suppliers,
)
from rxledger.session import build_session
from rxledger.sources.csv_files import write_csv

PLAN_MODULES = (
    revenue,
    margins,
    stock,
    suppliers,
    quality,
    planning,
    baskets,
    customers,
    ingestion,
    publishing,
    live,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def day_or_time(text: str) -> date:
    """Parse an ISO date or datetime."""
    return date.fromisoformat(text) if len(text) <= 10 else datetime.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per plan."""
    parser = argparse.ArgumentParser(
        prog="rxledger", description="Pharmacy analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        summary = inspect.getdoc(plan).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _, source, *params = inspect.signature(plan).parameters.values()
        subparser.add_argument(source.name)
        for param in params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_argparse_kwargs(param)
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument("--format", choices=["csv", "parquet"], default="csv")
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=50, help="rows to print"
        )
    return parser


def _argparse_kwargs(param: inspect.Parameter) -> dict:
    param_type = (get_args(param.annotation) or [param.annotation])[0]
    if param.name == "today":
        return {"type": date.fromisoformat, "default": date.today()}
    if get_origin(param.annotation) is Sequence:
        return {"type": day_or_time, "nargs": "+", "default": param.default}
    if param_type is date:
        return {"type": day_or_time, "required": param.default is param.empty}
    if param.name == "out_dir" or param.default is param.empty:
        return {"type": param_type, "required": True}
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": param.default}
    return {
        "type": param_type,
        "default": param.default,
        "help": "default: %(default)s",
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one plan, and print or save its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    plan, save_dir, file_format, num_rows = map(
        options.pop, ("plan", "save", "format", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rxledger").setLevel(logging.INFO)
    try:
        result = PLANS[plan](build_session(), **options)
    except (ValueError, LookupError) as error:
        parser.exit(2, f"rxledger: {error}\n")
    if save_dir is None:
        result.show(num_rows, truncate=60)
    elif file_format == "csv":
        write_csv(result, save_dir)
    else:
        result.write.parquet(save_dir)
