"""Command-line interface: each query and job is a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.operators.risk_model import MODELS
from holdings_spark.plans import (
    book,
    cleaning,
    folders,
    ingest,
    merge,
    profiling,
    refresh,
    reports,
    segments,
    trends,
    views,
)
from holdings_spark.schemas import DOLLARS, PESOS
from holdings_spark.session import build_session
from holdings_spark.streaming import jobs

LOADS = (refresh, folders, ingest)
MODULES = (
    *LOADS,
    profiling,
    cleaning,
    merge,
    views,
    reports,
    trends,
    book,
    segments,
    jobs,
)


def _assignment(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


# argparse settings for parameters that are not plain strings.
OPTIONS = {
    **dict.fromkeys(["client", "n", "k", "seed", "starts"], {"type": int}),
    **dict.fromkeys(["files_per_batch", "partitions"], {"type": int}),
    **dict.fromkeys(["clients", "ks"], {"type": int, "nargs": "+"}),
    **dict.fromkeys(
        ["start", "end"], {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    ),
    **dict.fromkeys(
        ["strict", "overwrite"], {"action": argparse.BooleanOptionalAction}
    ),
    **dict.fromkeys(
        ["parameters", "encodings"],
        {"type": _assignment, "nargs": "+", "metavar": "NAME=VALUE"},
    ),
    **dict.fromkeys(["share", "tolerance", "lead"], {"type": float}),
    "model": {"choices": MODELS},
    "currency": {"choices": [PESOS, DOLLARS]},
    "stream": {"choices": list(jobs.STREAMS)},
}


def discover_commands(
    modules: Iterable[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def build_parser(modules: Iterable[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdings-spark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            arg_options = OPTIONS.get(parameter.name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, default=parameter.default, **arg_options)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        subparser.set_defaults(command=function)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a command and either save its result or show the first rows."""
    options = dict(vars(args))
    command = options.pop("command")
    output_path = options.pop("save")
    result = command(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def main(modules: Iterable[ModuleType] = MODULES) -> None:
    args = build_parser(modules).parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(f"holdings-spark {args.command.__name__}") as spark:
        run(spark, args)
