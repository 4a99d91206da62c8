"""The command line: ``python -m quayside <command> --help`` describes each job."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.periods import GRANULARITIES
from quayside.operators.slicing import Slice
from quayside.plans import (
    bronze,
    dashboard,
    editions,
    gold,
    insights,
    layout,
    medallion,
    profiles,
    refresh,
    silver,
)
from quayside.queries.catalog import WORST_FIRST_SORT_KEYS, all_queries
from quayside.queries.defaults import MAIN_PLANTS
from quayside.schemas import EXPORT_FILES, INVENTORY_UPDATES, ORDER_UPDATES, Dataset
from quayside.session import build_session
from quayside.sources.csv_exports import CsvExports
from quayside.sources.extract import ParquetExtract
from quayside.sources.lake import Lake
from quayside.streaming import alerts, orders
from quayside.streaming.job import FILES_PER_BATCH

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]

_STREAMING_JOBS = {
    job.table.removeprefix("live/"): job
    for job in (
        orders.DAILY_ORDERS,
        orders.DISTINCT_ORDERS,
        orders.ORDER_STATE,
        orders.ROLLING_OTIF,
        alerts.STOCKOUT_ALERTS,
        alerts.IMBALANCE_ALERTS,
    )
}


def _read_parquet(
    spark: SparkSession, path: str | None, dataset: Dataset
) -> DataFrame | None:
    return spark.read.schema(dataset.ddl).parquet(path) if path else None


def _resolve_source(spark: SparkSession, args: Arguments) -> medallion.Source:
    if args.csv:
        return CsvExports(args.csv)
    return (
        ParquetExtract(args.parquet)
        if args.parquet
        else _read_parquet(spark, args.inbox, EXPORT_FILES)
    )


def _build_slice(args: Arguments) -> Slice:
    return Slice(args.regions, args.products, args.first_day, args.last_day)


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build bronze, silver and gold, or finish a run that stopped."""
    lake = Lake(spark, args.lake)
    (medallion.resume if args.resume else medallion.run)(
        lake, _resolve_source(spark, args)
    )
    return medallion.stored_totals(lake)


def _bronze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load and type the inputs, and report on their quality."""
    lake = Lake(spark, args.lake)
    medallion.load_bronze(lake, _resolve_source(spark, args))
    return bronze.quality_metrics(lake)


def _silver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean the stored bronze layer."""
    lake = Lake(spark, args.lake)
    silver.transform(lake, drop_order_copies=args.drop_order_copies)
    return silver.build_dedup_report(lake)


def _gold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the one big table from the stored silver layer."""
    return gold.build(Lake(spark, args.lake))


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge change feeds into silver and gold, and on request into a new edition of the reports."""
    feeds = _read_parquet(spark, args.orders, ORDER_UPDATES), _read_parquet(
        spark, args.inventory, INVENTORY_UPDATES
    )
    (editions.update if args.reports else refresh.refresh_gold)(
        Lake(spark, args.lake), *feeds
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Put the gold table as plain Parquet at the lake's fixed path for other tools, and print that path."""
    print(gold.publish(Lake(spark, args.lake)))


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the figures of the four dashboard tabs for one slice."""
    return dashboard.refresh(
        Lake(spark, args.lake), _build_slice(args), args.granularity, args.name
    )


def _insights(spark: SparkSession, args: Arguments) -> None:
    """Store the findings report and print its summary."""
    lake = Lake(spark, args.lake)
    insights.report(lake)
    print(lake.snapshot().read_document(insights.SUMMARY))


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the profile of one layer."""
    return profiles.profile(Lake(spark, args.lake), args.layer, args.plants)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL. The gold table is obt, and a table such as silver/orders is silver_orders."""
    stored = Lake(spark, args.lake).snapshot()
    for table in stored.tables():
        view = gold.VIEW if table == layout.OBT else table.replace("/", "_")
        if view.lower() in args.statement.lower():
            (
                layout.read_current_gold(stored)
                if table == layout.OBT
                else stored.read(table)
            ).createOrReplaceTempView(view)
    return spark.sql(args.statement)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the Parquet files that land in a folder."""
    _STREAMING_JOBS[args.job].start(
        Lake(spark, args.lake), args.folder, args.files_per_batch, args.every
    ).awaitTermination()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Fold merged changes into their tables, so that readers no longer have to."""
    with Lake(spark, args.lake).commit() as commit:
        for table in args.tables or commit.tables():
            commit.compact(table)


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """List the paths that no current table uses, for a retention job."""
    for path in Lake(spark, args.lake).superseded_paths():
        print(path)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query over a Parquet extract."""
    query = all_queries()[args.name]
    given = {
        "lake_dir": args.lake,
        "selection": None if _build_slice(args) == Slice() else _build_slice(args),
    }
    options = {name: value for name, value in given.items() if value is not None}
    unknown = sorted(options.keys() - inspect.signature(query).parameters.keys())
    if unknown:
        raise SystemExit(f"{args.name} takes no {' or '.join(unknown)}")
    result = query(spark, args.data, **options)
    if args.name in WORST_FIRST_SORT_KEYS and not args.output:
        return result.orderBy(
            F.expr(WORST_FIRST_SORT_KEYS[args.name]).asc_nulls_last(), *result.columns
        )
    return result


def _add_source_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--csv", help="folder with orders.csv, production.csv and inventory.csv"
    )
    source.add_argument("--parquet", help="folder of a Parquet extract")
    source.add_argument("--inbox", help="Parquet table of sent-in CSV texts")


def _add_slice_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--regions", nargs="*", help="default: all")
    command.add_argument("--products", nargs="*", help="default: all")
    command.add_argument(
        "--first-day", type=dt.date.fromisoformat, metavar="YYYY-MM-DD"
    )
    command.add_argument("--last-day", type=dt.date.fromisoformat, metavar="YYYY-MM-DD")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Order fulfilment, stock and production analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(handler: Handler, needs_lake: bool = True) -> argparse.ArgumentParser:
        command = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(handler=handler)
        command.add_argument(
            "--lake", required=needs_lake, help="root folder of the stored tables"
        )
        command.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="result rows to print"
        )
        command.add_argument(
            "--output",
            help="write the whole result as Parquet to this new folder instead",
        )
        return command

    run = add(_run)
    _add_source_options(run)
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep the layers that the last run finished",
    )
    _add_source_options(add(_bronze))
    add(_silver).add_argument(
        "--drop-order-copies",
        action="store_true",
        help="remove exact copies of order rows",
    )
    add(_gold)
    feeds = add(_refresh)
    feeds.add_argument("--orders", help="Parquet feed of order changes")
    feeds.add_argument("--inventory", help="Parquet feed of stock changes")
    feeds.add_argument(
        "--reports",
        action="store_true",
        help="also store the dashboard and the findings anew",
    )
    add(_publish)
    tabs = add(_dashboard)
    _add_slice_options(tabs)
    tabs.add_argument("--granularity", choices=GRANULARITIES, default="quarter")
    tabs.add_argument(
        "--name", default="dashboard", help="name under which this slice is stored"
    )
    add(_insights)
    profile = add(_profile)
    profile.add_argument("layer", choices=layout.LAYERS)
    profile.add_argument(
        "--plants",
        nargs="*",
        default=MAIN_PLANTS,
        help="plants with a column in the plant matrix",
    )
    add(_sql).add_argument("statement")
    stream = add(_stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("folder")
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--every",
        help='keep running at an interval such as "1 minute"; default: stop when caught up',
    )
    add(_compact).add_argument(
        "tables", nargs="*", help="such as gold/obt; default: all"
    )
    add(_superseded)
    query = add(_query, needs_lake=False)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--data", required=True, help="folder of the Parquet extract")
    _add_slice_options(query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    result = args.handler(SparkSession.getActiveSession() or build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=60)
