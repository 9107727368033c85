"""Command-line interface that exposes each query as a subcommand and its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from funnelboard.catalog import discover_queries
from funnelboard.session import build_session
from funnelboard.settings import DEFAULT_SPEC, DateRange, ReportSpec


def date_range(text: str) -> DateRange:
    """Parse a ``FIRST..LAST`` range of ISO dates."""
    first, last = text.split("..")
    return DateRange(date.fromisoformat(first), date.fromisoformat(last))


def region(text: str) -> ReportSpec:
    """Parse a region name followed by optional comma-separated aliases used in the order data."""
    return DEFAULT_SPEC.for_region(*text.split(","))


# argparse settings keyed by the query parameter's type annotation.
_OPTIONS_BY_TYPE = {
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    "Sequence[datetime]": {
        "type": datetime.fromisoformat,
        "metavar": "YYYY-MM-DDTHH:MM",
        "nargs": "+",
    },
    "DateRange": {"type": date_range, "metavar": "FIRST..LAST"},
    "ReportSpec": {"type": region, "metavar": "NAME[,LABEL...]"},
    "str | None": {"metavar": "FOLDER"},
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
}


def build_parser(
    queries: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``queries``, defaulting to the sales report queries."""
    parser = argparse.ArgumentParser(
        prog="funnelboard", description="Sales-funnel reporting on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in (queries or discover_queries()).items():
        description = inspect.getdoc(query).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            query,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    queries: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one query. Failures exit with a non-zero status so the scheduler can detect them."""
    options = vars(build_parser(queries).parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    result = query(build_session(), **options)
    if output_path is None:
        result.show(num_rows, truncate=False)
    else:
        result.write.parquet(output_path)


def _add_options(
    subparser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    subparser.set_defaults(query=query)
    subparser.add_argument("data_dir", help="the folder that holds the source tables")
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet to a new folder"
    )
    subparser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print otherwise"
    )
    for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
        if parameter.annotation in _OPTIONS_BY_TYPE:
            flag = "--region" if name == "spec" else f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                dest=name,
                default=argparse.SUPPRESS,
                **_OPTIONS_BY_TYPE[parameter.annotation],
            )
