"""The command line: one subcommand per job, for cron or any other scheduler."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from lakeward import scratch
from lakeward.cli.commands import COMMANDS, KEY_VALUE_ARG
from lakeward.jobs.consolidation import NoDataError
from lakeward.jobs.moves import MoveError
from lakeward.lakehouse import Lakehouse
from lakeward.session import start_session
from lakeward.settings import DEFAULTS, ConfigurationError, Settings

log = logging.getLogger("lakeward")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 on a configuration or move error, missing data or a failed check."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = _settings(options)
        lake = Lakehouse.at(
            start_session(settings, dict(options.conf)), options.root, settings
        )
        with scratch.scope():
            result = options.command(lake, options)
            if isinstance(result, DataFrame):
                _output_report(result, options)
    except (ConfigurationError, MoveError, NoDataError) as error:
        log.error("%s", error)
        return 1
    return 1 if result is False else 0


def _output_report(report_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        report_df.write.parquet(options.save)
    else:
        report_df.show(options.show, truncate=False)


def _settings(options: argparse.Namespace) -> Settings:
    kwargs = {field.name: getattr(options, field.name) for field in fields(Settings)}
    kwargs["store_options"] = dict(options.store_options)
    if not options.warehouse and not options.metastore_uri:
        # Without a metastore, later runs need a fixed warehouse path to find the table.
        kwargs["warehouse"] = f"{options.root.rstrip('/')}/warehouse"
    return Settings(**kwargs)


def _get_env_option(name: str, default: object) -> object:
    return os.environ.get(f"LAKEWARD_{name.upper()}", default)


def _resolve_root(root: str) -> str:
    return os.path.abspath(root) if root and "://" not in root else root


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeward", description=__doc__)
    root = _get_env_option("root", None)
    parser.add_argument(
        "--root",
        default=root,
        required=not root,
        type=_resolve_root,
        help="the store: a bucket or folder",
    )
    parser.add_argument("--conf", help="a Spark option", **KEY_VALUE_ARG)
    parser.add_argument(
        "--store-option",
        dest="store_options",
        help="a Hadoop file system option",
        **KEY_VALUE_ARG,
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how much of a report to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole report as Parquet to this new folder",
    )
    for name, default in vars(DEFAULTS).items():
        if name != "store_options":
            option = f"--{name.replace('_', '-')}"
            arg_type = int if isinstance(default, int) else str
            parser.add_argument(
                option,
                default=_get_env_option(name, default),
                type=arg_type,
                help="now: %(default)s",
            )

    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, command_options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option, kwargs in command_options.items():
            subparser.add_argument(option, **kwargs)
    return parser
