"""Commands for data lake maintenance."""

from argparse import Action, ArgumentParser, Namespace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderwake.cli import options
from orderwake.jobs import dead_letters, lake_gaps, lake_maintenance
from orderwake.schemas import get_topics
from orderwake.sources.lake import Lake, filter_committed, read_line_tree
from orderwake.sources.store import Store


def add_commands(subparsers: Action) -> None:
    for command in (compact_lake, erase_deleted, replace_lake):
        parser = _add_line_tree_options(options.add_command(subparsers, command))
        parser.add_argument(
            "--target", required=True, help="new folder for the published lake"
        )
        options.add_store_option(parser)
        options.add_output_option(parser)
        if command is not compact_lake:
            options.add_log_options(parser)
        if command is not erase_deleted:
            help_text = "first ingest date that is still being written"
            parser.add_argument(
                "--open-from", type=date.fromisoformat, required=True, help=help_text
            )

    parser = _add_line_tree_options(options.add_command(subparsers, lake_tables))
    options.add_store_option(parser)

    parser = _add_line_tree_options(options.add_command(subparsers, audit_lake))
    options.add_source_options(parser)
    parser.add_argument("--since", type=datetime.fromisoformat, required=True)
    options.add_output_option(parser)

    parser = options.add_command(subparsers, repair_lake)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    options.add_source_options(parser)
    parser.add_argument("--since", type=datetime.fromisoformat, required=True)

    parser = options.add_command(subparsers, replay_dead_letters)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument("--ingest-date", type=date.fromisoformat, required=True)


def _add_line_tree_options(parser: ArgumentParser) -> ArgumentParser:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--lake", help="root folder of a lake that the ingest job wrote"
    )
    input_group.add_argument(
        "--tree", help="root of a plain lake of <folder>/<ingest date>/ files"
    )
    return parser


def _read_committed_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.lake:
        return Lake(spark, args.lake).numbered_lines()
    return filter_committed(read_line_tree(spark, args.tree))


def compact_lake(spark: SparkSession, args: Namespace) -> None:
    """Rewrite closed ingest dates into few files, without repeated or corrupt lines."""
    store = Store(spark, args.store)
    lines = _read_committed_lines(spark, args)
    options.write_or_show(
        lake_maintenance.compact(store, lines, args.open_from, args.target), args
    )


def erase_deleted(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the lake without the lines of deleted rows."""
    store = Store(spark, args.store)
    records = options.log(spark, args).read(get_topics())
    report = lake_maintenance.erase_deleted(
        store, _read_committed_lines(spark, args), records, args.target
    )
    options.write_or_show(report, args)


def replace_lake(spark: SparkSession, args: Namespace) -> None:
    """Erase and compact in one run, and publish a whole lake that can take the old one's place."""
    store = Store(spark, args.store)
    records = options.log(spark, args).read(get_topics())
    report = lake_maintenance.publish_replacement(
        store, _read_committed_lines(spark, args), records, args.open_from, args.target
    )
    options.write_or_show(report, args)


def lake_tables(spark: SparkSession, args: Namespace) -> None:
    """Turn the lake into five current-state tables, laid out by business day."""
    lake_maintenance.build_current_tables(
        Store(spark, args.store), _read_committed_lines(spark, args)
    )


def audit_lake(spark: SparkSession, args: Namespace) -> None:
    """Find the hours in which the lake lacks or repeats rows of the source tables."""
    raw_tables = options.source(spark, args).raw_tables()
    options.write_or_show(
        lake_gaps.audit_gaps(
            _read_committed_lines(spark, args), raw_tables, args.since
        ),
        args,
    )


def repair_lake(spark: SparkSession, args: Namespace) -> None:
    """Add the rows that the lake lacks from the source tables."""
    lake = Lake(spark, args.lake)
    raw_tables = options.source(spark, args).raw_tables()
    now = datetime.now(timezone.utc)
    lake_gaps.repair_gaps(lake, lake.numbered_lines(), raw_tables, args.since, now)


def replay_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Add the ingest job's dead letters that only lacked the payload wrapper to the lake."""
    lake = Lake(spark, args.lake)
    dead_letters.replay_dead_letters(lake, lake.dead_letters(), args.ingest_date)
