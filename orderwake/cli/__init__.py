"""Run the shop's ingest, table and report jobs. Spark settings come from spark-submit."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderwake.cli import ingest, lake, queries, tables
from orderwake.cli.options import UsageError
from orderwake.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderwake", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (ingest, lake, tables, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderwake").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except UsageError as error:
        parser.error(str(error))
