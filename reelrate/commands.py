"""Command-line interface for running any query or job by name.

python -m reelrate                                   # list available commands
python -m reelrate NAME DATA_DIR [OUTPUT_DIR] [--set OPTION=VALUE ...]
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from reelrate import plans, queries, streaming
from reelrate.session import get_session


def find_commands() -> dict[str, Callable[..., DataFrame]]:
    """Discover the ratings queries, batch jobs and streaming jobs, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming, queries)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return collect_commands(*modules)


def collect_commands(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions with the signature ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the command named in ``argv`` and show the first rows of its result."""
    commands = commands or find_commands()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.name is None:
        print(
            "\n".join(
                f"{name:30} {inspect.getdoc(command).splitlines()[0]}"
                for name, command in commands.items()
            )
        )
        return
    if args.name not in commands or args.data_dir is None:
        parser.error(
            "give one of the names that a run without arguments lists, and a data folder"
        )

    command = commands[args.name]
    settings = dict(args.settings)
    signature = inspect.signature(command)
    accepts_output_dir = "output_dir" in signature.parameters
    if accepts_output_dir:
        settings["output_dir"] = args.output_dir
    try:
        signature.bind(None, args.data_dir, **settings)
    except TypeError as exc:
        parser.error(f"{args.name} {exc}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrate").setLevel(logging.INFO)
    spark = get_session(args.master)
    result = command(spark, args.data_dir, **settings)
    if args.output_dir and not accepts_output_dir:
        result.write.parquet(args.output_dir)
        result = spark.read.parquet(args.output_dir)
    result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelrate", description="Run a query or job on Spark."
    )
    parser.add_argument(
        "name", nargs="?", help="the query or job; leave it out for a list"
    )
    parser.add_argument(
        "data_dir",
        nargs="?",
        help="the folder with the input tables or the text export",
    )
    parser.add_argument(
        "output_dir",
        nargs="?",
        help="where to write; a job resumes if it finds its own work there",
    )
    parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_setting,
        metavar="OPTION=VALUE",
        help="as in k=20",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def _setting(text: str) -> tuple[str, object]:
    """Parse ``OPTION=VALUE``, decoding the value as JSON (numbers, lists, mappings) or falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected OPTION=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value
