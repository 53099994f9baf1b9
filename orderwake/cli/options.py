"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import Action, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderwake.schemas import ENTITIES, ENTITY_BY_NAME, Entity
from orderwake.sources.change_log import ChangeLog, FileLog, KafkaLog
from orderwake.sources.database import SourceDatabase
from orderwake.sources.shop import ShopData


class UsageError(Exception):
    """Raised when command-line options are invalid or incompatible."""


def add_command(
    subparsers: Action, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand named after `handler`, using its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def entity(name: str) -> Entity:
    if name not in ENTITY_BY_NAME:
        raise ArgumentTypeError(f"{name!r} is none of {', '.join(ENTITY_BY_NAME)}")
    return ENTITY_BY_NAME[name]


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def add_tables_option(parser: ArgumentParser) -> None:
    help_text = f"some of {', '.join(ENTITY_BY_NAME)}; by default all"
    parser.add_argument(
        "--tables", type=entity, nargs="+", default=ENTITIES, help=help_text
    )


def add_store_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="folder for the tables that are written"
    )


def add_log_options(parser: ArgumentParser) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the change log"
    )
    input_group.add_argument("--log", help="Parquet file or folder with the change log")
    add_key_value_option(parser, "--kafka-option", "an option for Spark's Kafka source")
    parser.add_argument(
        "--group", default=KafkaLog.group, help="name of the consumer groups"
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        help="most records (Kafka) or bytes (files) of a micro-batch",
    )


def log(spark: SparkSession, args: Namespace) -> ChangeLog:
    if args.kafka:
        batch_records = args.batch_size or KafkaLog.batch_records
        return KafkaLog(
            spark, args.kafka, dict(args.kafka_option), args.group, batch_records
        )
    return FileLog(spark, args.log, batch_bytes=args.batch_size or FileLog.batch_bytes)


def add_source_options(parser: ArgumentParser, required: bool = True) -> None:
    help_text = "JDBC URL or folder of the bronze tables"
    parser.add_argument("--source", required=required, help=help_text)
    add_key_value_option(
        parser, "--jdbc-option", "an option for the database connection"
    )


def source(spark: SparkSession, args: Namespace) -> SourceDatabase | ShopData:
    if not args.source:
        raise UsageError("this job reads the bronze tables, so it needs --source")
    if args.source.startswith("jdbc:"):
        return SourceDatabase(spark, args.source, dict(args.jdbc_option))
    return ShopData(spark, args.source)


def add_output_option(parser: ArgumentParser) -> None:
    help_text = (
        "new Parquet folder for the whole result; without it, the first rows are shown"
    )
    parser.add_argument("--output", help=help_text)


def write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
