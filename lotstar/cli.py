"""Load, query and export a warehouse of production batch results."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotstar.catalog import QUERIES
from lotstar.operators.name_rules import NameRules, build_standard_rules
from lotstar.plans import star
from lotstar.plans.backfill import append_backfill
from lotstar.plans.backlog import load_backlog
from lotstar.plans.deliveries import load_deliveries
from lotstar.plans.export import export_star, publish_csv
from lotstar.plans.merge import mart_table, merge_star
from lotstar.schema import (
    FACT_BACKFILL,
    FACTS,
    NAME_RULES,
    PLANTS,
    PRODUCTS,
    RAW_EXTRACT,
    STAR,
)
from lotstar.session import build_session
from lotstar.sources.compaction import compact_warehouse
from lotstar.sources.scratch import materialize
from lotstar.sources.tables import (
    copy_tables,
    publish_table,
    read_star,
    read_table,
    read_tables,
)
from lotstar.sources.warehouse import Load, Warehouse, read_parquet
from lotstar.streaming import loading, monitors, totals
from lotstar.synthetic.defects import DEFAULT_SEED
from lotstar.synthetic.planned import build_planned_extract

STREAM_JOBS = ("files", "clean", "star", "totals", "defects", "alerts", "outages")


def generate(warehouse: Warehouse, options: Namespace) -> None:
    """Write a dirty CSV extract for the plants, products and rules in a folder of tables, and print its folder."""
    extract = build_planned_extract(
        warehouse.spark,
        options.source,
        options.first_day,
        options.last_day,
        options.seed,
    )
    print(publish_csv(warehouse, "planned_extract_csv", extract, options.to))


def refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild staging and the star from a folder of CSV files."""
    rules = _load_rules(warehouse.spark, options)
    _print_rows_written(
        star.refresh_from_csv(warehouse, options.source, rules, strict=options.strict)
    )


def adopt(warehouse: Warehouse, options: Namespace) -> None:
    """Start from the five star tables in a folder, without copying or ever changing them."""
    copy_tables(options.source, warehouse, *STAR)


def load(warehouse: Warehouse, options: Namespace) -> None:
    """Insert the absent members and facts of a Parquet extract."""
    raw = read_parquet(warehouse.spark, RAW_EXTRACT, [options.source])
    _print_rows_written(
        star.load_extract(
            warehouse, raw, _load_rules(warehouse.spark, options), strict=options.strict
        )
    )


def deliver(warehouse: Warehouse, options: Namespace) -> None:
    """Insert the absent members and facts of new CSV files, and of those that a stream has staged."""
    rules = _load_rules(warehouse.spark, options)
    _print_rows_written(
        load_deliveries(warehouse, options.source, rules, strict=options.strict)
    )


def merge(warehouse: Warehouse, options: Namespace) -> None:
    """Merge the five `mart_` tables of a folder, another star with ids of its own, by natural key."""
    mart = read_tables(warehouse.spark, options.source, *map(mart_table, STAR))
    _print_rows_written(merge_star(warehouse, dict(zip(STAR, mart))))


def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Merge the small pieces that loads have left, and store an adopted star by month."""
    _print_rows_written(compact_warehouse(warehouse))


def backlog(warehouse: Warehouse, options: Namespace) -> None:
    """Load a Parquet extract quarter by quarter, resuming where an earlier run stopped."""
    raw = read_parquet(warehouse.spark, RAW_EXTRACT, [options.source])
    load_backlog(warehouse, raw, _load_rules(warehouse.spark, options))


def backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Insert Parquet fact rows that another system has keyed."""
    _print_rows_written(
        append_backfill(
            warehouse, read_parquet(warehouse.spark, FACT_BACKFILL, [options.source])
        )
    )


def export(warehouse: Warehouse, options: Namespace) -> None:
    """Write the star as a CSV extract, and print its folder."""
    print(
        export_star(
            warehouse, read_star(warehouse.spark, options.warehouse), options.to
        )
    )


def register(warehouse: Warehouse, options: Namespace) -> None:
    """Point views in a catalog namespace at the published tables."""
    warehouse.current().register(options.namespace)


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming job on what arrives in a folder: CSV files for the job `files`, else Parquet extracts."""
    spark = warehouse.spark
    rules = _load_rules(spark, options)
    history = options.star or options.warehouse
    raw = spark.readStream.schema(RAW_EXTRACT.ddl).parquet(options.source)
    match options.job:
        case "files":
            job = loading.ingest_folder(options.source, warehouse)
        case "clean":
            job = loading.feed_clean_rows(raw, warehouse, rules)
        case "star":
            job = loading.load_star_continuously(raw, warehouse, rules)
        case "totals":
            job = totals.maintain_daily_totals(raw, warehouse, rules)
        case "defects":
            job = monitors.monitor_defects(raw, warehouse)
        case "alerts":
            limits = materialize(
                monitors.compute_score_limits(
                    *read_tables(spark, history, FACTS, PRODUCTS)
                )
            )
            job = monitors.alert_on_low_scores(raw, warehouse, limits)
        case "outages":
            job = monitors.detect_outages(
                raw, warehouse, rules, read_table(spark, history, PLANTS)
            )
    job.start(options.every).awaitTermination()


def query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a named query on a warehouse or on a folder of `<table>.parquet` files."""
    _publish_or_show(
        QUERIES[options.name](warehouse.spark, options.warehouse), options.name, options
    )


def sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a Spark SQL statement over the published tables."""
    warehouse.current().create_views()
    _publish_or_show(warehouse.spark.sql(options.statement), "sql_result", options)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lotstar").setLevel(logging.INFO)
    options.run(Warehouse(build_session(), options.warehouse), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lotstar", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[[Warehouse, Namespace], None],
        *,
        source: bool = False,
        rules: bool = False,
    ):
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument("warehouse", help="the warehouse's folder")
        if source:
            options.add_argument("source", help="the path to read")
        if rules:
            options.add_argument(
                "--rules",
                help="a Parquet table of name rules (default: the standard rules)",
            )
        return options

    generating = command(generate, source=True)
    delivering = command(deliver, rules=True)
    generating.add_argument("--first-day", type=date.fromisoformat, required=True)
    generating.add_argument("--last-day", type=date.fromisoformat, required=True)
    generating.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for exporting in (generating, command(export)):
        exporting.add_argument(
            "--to", help="a new folder to write to (default: one inside the warehouse)"
        )
    delivering.add_argument(
        "source", nargs="?", help="a folder of CSV files (default: only what is staged)"
    )
    for cleaning in (
        command(refresh, source=True, rules=True),
        command(load, source=True, rules=True),
        delivering,
    ):
        cleaning.add_argument(
            "--strict",
            action="store_true",
            help="fail on impossible dates and oversized numbers",
        )
    command(adopt, source=True)
    command(backlog, source=True, rules=True)
    command(backfill, source=True)
    command(merge, source=True)
    command(compact)
    command(register).add_argument("namespace")
    streaming = command(stream, source=True, rules=True)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--star",
        help="where alerts and outages find the star (default: in the warehouse)",
    )
    streaming.add_argument(
        "--every",
        help="keep running, with an interval such as '5 minutes' (default: catch up)",
    )
    querying, asking = command(query), command(sql)
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    asking.add_argument("statement")
    for answering in (querying, asking):
        answering.add_argument(
            "--into",
            help="publish the result in this warehouse instead of showing its first rows",
        )
    return parser


def _load_rules(spark: SparkSession, options: Namespace) -> NameRules:
    return NameRules(
        read_parquet(spark, NAME_RULES, [options.rules])
        if options.rules
        else build_standard_rules(spark)
    )


def _print_rows_written(finished: Load) -> None:
    for table in finished.tables():
        print(f"{table.name}: {finished.added(table).count()} rows written")


def _publish_or_show(result: DataFrame, name: str, options: Namespace) -> None:
    if options.into:
        publish_table(Warehouse(result.sparkSession, options.into), name, result)
    else:
        result.show(truncate=False)
