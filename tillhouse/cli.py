"""Run the warehouse's jobs and queries from the command line."""

from __future__ import annotations

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboards.model_import import import_model
from tillhouse.dashboards.pages import PAGES
from tillhouse.dashboards.refresh import refresh_dashboards
from tillhouse.measures.catalog import MEASURES
from tillhouse.measures.evaluate import evaluate
from tillhouse.measures.subtotals import Totals
from tillhouse.operators.profile import row_counts
from tillhouse.plans.etl import run_etl
from tillhouse.plans.load import summarize_load, load_warehouse
from tillhouse.plans.nightly import run_nightly
from tillhouse.plans.product_dimension import ProductDimension
from tillhouse.plans.transfer import send_star
from tillhouse.plans.warehouse_products import (
    merge_products,
    count_product_references,
    rebuild_facts,
)
from tillhouse.quality.constraints import ConstraintError
from tillhouse.quality.validation import validate
from tillhouse.registry import all_queries
from tillhouse.reporting.refresh import refresh_reporting_layer
from tillhouse.reporting.views import register_views
from tillhouse.session import build_session
from tillhouse.settings import DEFAULT_SETTINGS, Period, Settings
from tillhouse.sources.csv_files import GZIP, PLAIN, extract_csv
from tillhouse.sources.jdbc import Database, TransferError
from tillhouse.sources.manifest import SourceError
from tillhouse.sources.separate_systems import extract_separate_systems
from tillhouse.sources.tables import Sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import StoredStar
from tillhouse.star.slicers import NO_SLICERS, Slicers
from tillhouse.star.storage import open_star

PASSWORD_ENV_VAR = "TILLHOUSE_JDBC_PASSWORD"

# Errors caused by bad input data or arguments, where a stack trace would not help.
_USER_ERRORS = (
    SourceError,
    ConstraintError,
    TransferError,
    ValueError,
    AnalysisException,
    IllegalArgumentException,
)

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show or save its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in all_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result_df = args.command(build_session(), args)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.rows, truncate=False)
    except _USER_ERRORS as error:
        print(
            f"tillhouse: {str(error).strip()}",
            *getattr(error, "__notes__", ()),
            sep="\n",
            file=sys.stderr,
        )
        return 1
    return 0


def _etl(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the star schema from CSV sources and export it as CSV."""
    settings = Settings(
        args.exchange_rate, args.year_shift, Period.years(*args.calendar)
    )
    extract = extract_separate_systems if args.separate_systems else extract_csv
    directories = (args.source_dir, args.export_dir, args.report_dir)
    return run_etl(spark, *directories, settings, extract, args.compression)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load an export into the warehouse, quarantining rows that violate key constraints."""
    warehouse = _open_warehouse(spark, args)
    load_warehouse(args.export_dir, warehouse)
    return summarize_load(warehouse).orderBy("table_name", "outcome", "year")


def _nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run etl, load, validate, refresh and model as one job, and reconcile revenue across stages."""
    return run_nightly(spark, args.source_dir, args.output_dir, args.database)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the product_changes CSV source into the product dimension, preserving surrogate keys."""
    warehouse = _open_warehouse(spark, args)
    merge_products(
        warehouse,
        extract_csv(spark, args.source_dir, ["product_changes"])["product_changes"],
    )
    if args.rebuild:
        rebuild_facts(warehouse, extract_csv(spark, args.source_dir))
    return count_product_references(warehouse)


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the warehouse's row counts and control totals."""
    return validate(_star(spark, args), args.report_dir)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the thirteen summary tables."""
    return row_counts(
        refresh_reporting_layer(_star(spark, args), _open_warehouse(spark, args))
    )


def _model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the denormalized reporting table of sales lines."""
    return import_model(_star(spark, args), _open_warehouse(spark, args))


def _dashboards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the datasets for all visuals and slicers."""
    warehouse = _open_warehouse(spark, args)
    selections = {
        name: _slicers(getattr(args, name), page.saved) for name, page in PAGES.items()
    }
    return row_counts(refresh_dashboards(_star(spark, args), warehouse, selections))


def _measure(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate measures, grouped by attributes and filtered by slicers."""
    star = _star(spark, args)
    result_df = evaluate(
        star, args.measures, args.by, _slicers(args.where), Totals[args.totals.upper()]
    )
    return result_df.orderBy(*result_df.columns)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the warehouse's tables, summaries and views."""
    warehouse = _open_warehouse(spark, args)
    star = _star(spark, args)
    for name in warehouse.table_names():
        table_df = star.tables[name] if name in star.tables else warehouse.read(name)
        table_df.createOrReplaceTempView(name)
    register_views(star)
    return spark.sql(args.statement)


def _transfer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the star schema tables into a relational database."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        args.url,
        {key: value for key, value in credentials.items() if value},
        args.connections,
    )
    tables = _star(spark, args).tables
    send_star(spark, tables, database)
    return row_counts(tables)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of Parquet sources."""
    query = all_queries()[args.name]
    if args.output_dir is None:
        return query(spark, args.data_dir)
    if "output_dir" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} stores no tables; use --save to keep its result")
    return query(spark, args.data_dir, output_dir=args.output_dir)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse_dir, args.database)


def _star(spark: SparkSession, args: Namespace) -> StoredStar:
    star = open_star(_open_warehouse(spark, args))
    return (
        ProductDimension(Sources(spark), args.products).applied_to(star)
        if args.products
        else star
    )


def _slicers(filter_args: Iterable[str], defaults: Slicers = NO_SLICERS) -> Slicers:
    """Parse `attribute=value` filters as overrides of `defaults`. `from` and `to` set the date range."""
    choices: dict[str, list[str]] = {}
    for filter_arg in filter_args:
        name, separator, value = filter_arg.partition("=")
        if not separator:
            raise ValueError(f"expected attribute=value, got {filter_arg!r}")
        choices.setdefault(name, []).append(value)
    raw_bounds = {"first": choices.pop("from", None), "last": choices.pop("to", None)}
    bounds = {
        key: date.fromisoformat(values[-1])
        for key, values in raw_bounds.items()
        if values
    }
    return Slicers(
        Period(**bounds) if bounds else defaults.period,
        **{**defaults.choices, **choices},
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    filter_kwargs = {"nargs": "+", "default": [], "metavar": "ATTRIBUTE=VALUE"}

    def add_command(
        name: str, command: Command, uses_warehouse: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to show"
        )
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result as Parquet instead"
        )
        if uses_warehouse:
            subparser.add_argument("warehouse_dir")
            subparser.add_argument(
                "--database", help="the catalog database to register tables in"
            )
        if uses_warehouse and command not in (_load, _merge):
            subparser.add_argument(
                "--products",
                metavar="DIR",
                help="a maintained product dimension to use",
            )
        return subparser

    etl = add_command("etl", _etl, uses_warehouse=False)
    etl.add_argument("source_dir")
    etl.add_argument("export_dir")
    etl.add_argument("--report-dir")
    etl.add_argument(
        "--compression",
        choices=(GZIP, PLAIN),
        default=GZIP,
        help="of the exported files",
    )
    etl.add_argument(
        "--separate-systems",
        action="store_true",
        help="shop, ERP and CRM files are unmerged",
    )
    etl.add_argument(
        "--exchange-rate", type=Decimal, default=DEFAULT_SETTINGS.exchange_rate
    )
    etl.add_argument("--year-shift", type=int, default=DEFAULT_SETTINGS.year_shift)
    years = (DEFAULT_SETTINGS.calendar.first.year, DEFAULT_SETTINGS.calendar.last.year)
    etl.add_argument(
        "--calendar",
        type=int,
        nargs=2,
        default=years,
        metavar=("FIRST_YEAR", "LAST_YEAR"),
    )

    nightly = add_command("nightly", _nightly, uses_warehouse=False)
    nightly.add_argument("source_dir")
    nightly.add_argument("output_dir")
    nightly.add_argument(
        "--database", help="the catalog database to register tables in"
    )

    merge = add_command("merge", _merge)
    merge.add_argument("source_dir")
    merge.add_argument(
        "--rebuild", action="store_true", help="also rebuild the facts from the sources"
    )

    add_command("load", _load).add_argument("export_dir")
    add_command("validate", _validate).add_argument("report_dir")
    add_command("refresh", _refresh)
    add_command("model", _model)
    add_command("sql", _sql).add_argument("statement")

    dashboards = add_command("dashboards", _dashboards)
    for page in PAGES:
        dashboards.add_argument(
            f"--{page}", **filter_kwargs, help=f"slicers for the {page} page"
        )

    measure = add_command("measure", _measure)
    measure.add_argument(
        "measures", nargs="+", choices=MEASURES, metavar="MEASURE", help="%(choices)s"
    )
    measure.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    measure.add_argument("--where", **filter_kwargs, help="also from=DATE and to=DATE")
    measure.add_argument(
        "--totals", choices=[mode.name.lower() for mode in Totals], default="none"
    )

    transfer = add_command("transfer", _transfer)
    transfer.add_argument(
        "url", help=f"a JDBC URL; the password is read from {PASSWORD_ENV_VAR}"
    )
    transfer.add_argument("--user")
    transfer.add_argument("--connections", type=int, default=Database.connections)

    query = add_command("query", _query, uses_warehouse=False)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("data_dir")
    query.add_argument(
        "--output-dir", help="where the query keeps the tables that it stores"
    )
    return parser
