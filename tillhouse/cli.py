"""The command line: build, follow, check and query a warehouse, or run any job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import kpis, products
from tillhouse.catalog import QUERIES
from tillhouse.layers.settings import SettingsError
from tillhouse.layers.silver import SILVER, read_silver_lines
from tillhouse.plans.build import build_warehouse, loaded_tables
from tillhouse.plans.compaction import compact_tables
from tillhouse.plans.export import EXPORT_NAME, export_flat_sales
from tillhouse.plans.metastore import create_analyst_session, register_warehouse
from tillhouse.plans.reports import run_reports
from tillhouse.quality.integrity import (
    IntegrityError,
    raise_on_violations,
    row_counts,
    star_violations,
)
from tillhouse.rules import Cleaning
from tillhouse.runtime import create_session
from tillhouse.schemas import BRONZE_SALES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star
from tillhouse.streaming.ingest import start_warehouse_refresh_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print or save its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result = args.command(create_session(), args)
    except (
        AnalysisException,
        FileNotFoundError,
        IntegrityError,
        SettingsError,
    ) as error:
        log.error("%s", error)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


def build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV extracts and rebuild silver and the star."""
    history = (
        spark.read.schema(BRONZE_SALES.ddl).parquet(args.history)
        if args.history
        else None
    )
    return build_warehouse(
        spark,
        args.extracts,
        args.warehouse,
        history,
        _parse_cleaning_settings(args),
        args.schema_prefix,
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge CSV extracts into all layers as they land in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    start_warehouse_refresh_stream(
        warehouse, args.extracts, args.every, _parse_cleaning_settings(args)
    ).awaitTermination()
    return row_counts(loaded_tables(warehouse))


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fail if the star breaks a unique key, a required column or a foreign key."""
    warehouse = _open_existing_warehouse(spark, args)
    raise_on_violations(star_violations(Star.in_warehouse(warehouse)))
    tables = {table.path: warehouse.read(table) for table in warehouse.tables()}
    return row_counts({**tables, SILVER.path: read_silver_lines(warehouse)})


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Consolidate the files of all tables, and list the folders that are no longer in use."""
    warehouse = _open_existing_warehouse(spark, args)
    compact_tables(warehouse)
    for table in warehouse.tables():
        warehouse.compact(table)
    return spark.createDataFrame(warehouse.unused_folders(), "string").toDF(
        "unused_folder"
    )


def reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the 18 standard reports, each to a folder of its own."""
    return run_reports(_load_star(spark, args), args.output)


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the star as one wide table, by year and month."""
    return row_counts(
        {EXPORT_NAME: export_flat_sales(_load_star(spark, args), args.output)}
    )


def period(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the KPIs of a date range and its growth over the period before."""
    return kpis.period_kpis(_load_star(spark, args), args.start_date, args.end_date)


def top_products(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the most profitable products."""
    return products.top_by_profit(_load_star(spark, args), args.n, args.category)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the warehouse in the catalog and run a SQL statement in its gold schema."""
    register_warehouse(_open_existing_warehouse(spark, args), args.schema_prefix)
    return create_analyst_session(spark, args.schema_prefix).sql(args.statement)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job by name on a folder of Parquet tables."""
    job = QUERIES[args.job]
    if args.warehouse is None:
        return job(spark, args.tables)
    if "root" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} does not work in a lasting warehouse")
    return job(spark, args.tables, root=args.warehouse)


def _parse_cleaning_settings(args: argparse.Namespace) -> Cleaning | None:
    """The settings asked for; none, so that the stored ones apply, if no option names any."""
    if args.date_format or args.ignore_case:
        return Cleaning(
            date_formats=tuple(args.date_format), ignore_case=args.ignore_case
        )
    return None


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    """A mistyped path must not pass for a warehouse without sales."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.tables():
        raise FileNotFoundError(f"There is no warehouse at {warehouse.root}")
    return warehouse


def _load_star(spark: SparkSession, args: argparse.Namespace) -> Star:
    return Star.in_warehouse(_open_existing_warehouse(spark, args))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *positionals: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for positional in positionals:
            options.add_argument(positional)
        options.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        options.add_argument(
            "--show", type=int, default=100, metavar="N", help="rows to print"
        )
        return options

    building, following = (
        add(command, "extracts", "warehouse") for command in (build, follow)
    )
    for loading in (building, following):
        loading.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="a further date pattern to accept",
        )
        loading.add_argument(
            "--ignore-case",
            action="store_true",
            help="take text differing only in case as equal",
        )
    building.add_argument(
        "--history", help="a Parquet table of raw rows to start bronze from"
    )
    following.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    add(check, "warehouse")
    add(compact, "warehouse")
    add(reports, "warehouse", "output")
    add(export, "warehouse", "output")

    dates = add(period, "warehouse")
    for option in ("--start-date", "--end-date"):
        dates.add_argument(
            option, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
        )

    ranking = add(top_products, "warehouse")
    ranking.add_argument("-n", type=int, default=5, help="how many products")
    ranking.add_argument("--category", help="only this category")

    for registering in (building, add(sql, "warehouse", "statement")):
        registering.add_argument(
            "--schema-prefix", default="", help="text before the schema names"
        )

    running = add(run)
    running.add_argument(
        "job", choices=sorted(QUERIES), metavar="job", help="one of %(choices)s"
    )
    running.add_argument("tables", help="the folder that holds the NAME.parquet tables")
    running.add_argument(
        "--warehouse", help="where to keep the job's tables, instead of scratch"
    )
    return parser
