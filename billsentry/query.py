"""CLI for running queries against a data directory: ``python -m billsentry.query --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from billsentry.plans import (
    alerts,
    estimates,
    intake,
    invoices,
    models,
    stored,
    streams,
    vendors,
)
from billsentry.session import build_session

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given ``billsentry.plans`` modules, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    alerts, intake, vendors, invoices, stored, streams, estimates, models
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query over a folder of Parquet tables, and show or save its result."""
    arguments = vars(_build_parser().parse_args(argv))
    query = QUERIES[arguments.pop("query")]
    result_path = arguments.pop("save")
    result = query(build_session(), **arguments)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="billsentry.query", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        _add_options(subparser, query)
    return parser


def _add_options(subparser: argparse.ArgumentParser, query: Query) -> None:
    """Add the common options, plus one for each query parameter that has a default."""
    subparser.add_argument(
        "--data_dir", required=True, help="folder with the input tables"
    )
    subparser.add_argument(
        "--save", metavar="PATH", help="new folder for the result, as Parquet"
    )
    for name, parameter in inspect.signature(query).parameters.items():
        if parameter.default is not parameter.empty:
            parse = date.fromisoformat if isinstance(parameter.default, date) else str
            display_default = (
                parameter.default or "a new folder under spark.checkpoint.dir"
            )
            subparser.add_argument(
                f"--{name}",
                type=parse,
                default=parameter.default,
                help=f"default: {display_default}",
            )


if __name__ == "__main__":
    main()
