"""Commands that consume the change log: the ingest job and streaming analytics."""

from argparse import Action, ArgumentParser, ArgumentTypeError, Namespace
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession

from orderwake.cli import options
from orderwake.operators.versions import get_current_rows
from orderwake.schemas import CUSTOMER, LIVE_DATABASE, PRODUCT, get_topics
from orderwake.sources.lake import Lake, stream_line_tree
from orderwake.sources.store import Store
from orderwake.streaming import monitoring, orders, sales, tables
from orderwake.streaming.board import LakeOrderBoard
from orderwake.streaming.ingest import (
    BACKFILL,
    NORMAL,
    IngestConfig,
    ingest_databases,
    ingest_with_snapshot,
    run_ingest,
    start_ingest,
)
from orderwake.streaming.runtime import StreamJob, await_all

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "distinct-events": tables.DistinctEvents,
    "upsert-tables": tables.UpsertTables,
    "evolving-tables": tables.EvolvingTables,
    "ingest-metrics": monitoring.IngestMetrics,
    "live-gmv": sales.LiveGmv,
    "provisional-gmv": sales.ProvisionalGmv,
    "gmv-alerts": sales.GmvAlerts,
    "hourly-sales": sales.HourlySales,
    "sliding-sales": sales.SlidingSales,
    "sales-by-category-and-city": sales.SalesByCategoryAndCity,
    "top-products": sales.TopProducts,
    "active-orders": sales.ActiveOrders,
    "enriched-sales": orders.EnrichedSales,
    "payment-matches": orders.PaymentMatches,
    "order-stages": orders.OrderStages,
    "stage-transitions": orders.StageTransitions,
    "stalled-shipments": orders.StalledShipments,
}

_BOOLEAN_FLAGS = {
    "from_start": "at the first start, also read what the log already holds",
    "debug": "print every sound record, unrouted ones included",
    "roll_over": "take each batch's own day as the ingest date",
    "hourly_folders": "add a folder for the hour of writing",
    "accept_bare": "also take payloads that lack the envelope's wrapper",
}


def add_commands(subparsers: Action) -> None:
    _add_ingest_options(options.add_command(subparsers, ingest))

    parser = options.add_command(subparsers, stream)
    parser.add_argument("job", choices=STREAM_JOBS)
    options.add_log_options(parser)
    options.add_source_options(parser, required=False)
    parser.add_argument(
        "--database", default=LIVE_DATABASE, help="whose topics to follow"
    )
    parser.add_argument(
        "--topics", nargs="+", help="topics to read instead of those of --database"
    )
    parser.add_argument(
        "--copy-memory-days",
        type=int,
        help="forget records after this long, to bound the state",
    )
    _add_job_options(parser)

    parser = options.add_command(subparsers, follow_lake)
    parser.add_argument(
        "--tree", required=True, help="root of the <folder>/<ingest date>/ files"
    )
    _add_job_options(parser)


def _add_job_options(parser: ArgumentParser) -> None:
    parser.add_argument("--folder", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--checkpoint", help="where to keep the checkpoint, if not in --folder"
    )
    parser.add_argument(
        "--lanes",
        type=int,
        default=StreamJob.lanes,
        help="tasks that share one key's events",
    )
    parser.add_argument(
        "--once", action="store_true", help="catch up, show the result and end"
    )
    options.add_output_option(parser)


def _add_ingest_options(parser: ArgumentParser) -> None:
    options.add_log_options(parser)
    options.add_tables_option(parser)
    parser.add_argument(
        "--topics", nargs="+", help="topics to read instead of those of --tables"
    )
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument("--checkpoint", help="folder from which a later start resumes")
    parser.add_argument("--mode", choices=(NORMAL, BACKFILL), default=NORMAL)
    parser.add_argument(
        "--day", type=date.fromisoformat, help="business day to backfill"
    )
    parser.add_argument(
        "--hour", type=int, default=0, help="hour from which a backfill reads"
    )
    parser.add_argument(
        "--zone", type=_parse_timezone, default=timezone.utc, help="time zone of --hour"
    )
    parser.add_argument(
        "--ingest-date", type=date.fromisoformat, help="by default today, in UTC"
    )
    parser.add_argument("--once", action="store_true", help="end once the log is read")
    parser.add_argument(
        "--write-tasks", type=int, help="most files per folder and batch"
    )
    for name, help_text in _BOOLEAN_FLAGS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )

    exclusive_group = parser.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--databases", nargs="+", help="ingest each into its own lake"
    )
    exclusive_group.add_argument(
        "--snapshot", action="store_true", help="start with the rows of --source"
    )
    exclusive_group.add_argument(
        "--progress", metavar="STORE", help="folder for each batch's health"
    )
    options.add_source_options(parser, required=False)


def _parse_timezone(name: str) -> ZoneInfo:
    try:
        return ZoneInfo(name)
    except ZoneInfoNotFoundError as error:
        raise ArgumentTypeError(f"{name!r} is no known time zone") from error


def _build_config(args: Namespace, now: datetime) -> IngestConfig:
    if args.mode == BACKFILL and (args.snapshot or args.progress):
        raise options.UsageError("--snapshot and --progress are for normal mode")
    if args.databases and args.topics:
        raise options.UsageError("--databases takes its topics from --tables")
    try:
        return IngestConfig(
            checkpoint=args.checkpoint,
            mode=args.mode,
            topics=tuple(args.topics or get_topics(args.tables)),
            ingest_date=args.ingest_date or now.date(),
            follow=not args.once,
            day=args.day,
            hour=args.hour,
            zone=args.zone,
            write_tasks=args.write_tasks,
            **{name: getattr(args, name) for name in _BOOLEAN_FLAGS},
        )
    except ValueError as error:
        raise options.UsageError(str(error)) from error


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Write the change topics to the lake, or backfill one business day."""
    now = datetime.now(timezone.utc)
    change_log = options.log(spark, args)
    lake = Lake(spark, args.lake)
    config = _build_config(args, now)
    if args.databases:
        ingest_databases(change_log, lake, config, args.databases, args.tables)
    elif args.snapshot:
        raw_tables = options.source(spark, args).raw_tables(args.tables)
        ingest_with_snapshot(change_log, lake, config, raw_tables, now)
    elif args.progress:
        queries = start_ingest(change_log, lake, config)
        monitoring.record_progress(
            queries[0], change_log, config, Store(spark, args.progress)
        )
        await_all(queries)
    else:
        run_ingest(change_log, lake, config)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the live tables up to date, resuming where the job last stopped."""
    job_class, inputs = STREAM_JOBS[args.job], []
    if job_class is tables.UpsertTables:
        inputs = [options.source(spark, args).raw_tables()]
    elif job_class is sales.SalesByCategoryAndCity:
        raw_tables = options.source(spark, args).raw_tables([PRODUCT, CUSTOMER])
        inputs = [
            get_current_rows(raw_df, entity) for entity, raw_df in raw_tables.items()
        ]
    job = job_class(spark, args.folder, *inputs)
    if args.copy_memory_days:
        job.copy_memory = timedelta(days=args.copy_memory_days)
    topics = args.topics or get_topics(job.entities, [args.database])
    _run_job(job, options.log(spark, args).stream(topics), args)


def follow_lake(spark: SparkSession, args: Namespace) -> None:
    """Keep a board of orders by day and stage up to date from a lake's files."""
    _run_job(
        LakeOrderBoard(spark, args.folder), stream_line_tree(spark, args.tree), args
    )


def _run_job(job: StreamJob, records: DataFrame, args: Namespace) -> None:
    job.checkpoint_folder, job.lanes = (
        args.checkpoint or job.checkpoint_folder,
        args.lanes,
    )
    await_all(job.start_on(records, follow=not args.once))
    if job.last_batch is not None:
        options.write_or_show(job.result(), args)
