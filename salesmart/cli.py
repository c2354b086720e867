"""The command line, for a scheduler or a shell: ``python -m salesmart --help``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas
from salesmart.catalogue import all_queries
from salesmart.functions.dates import utc_now
from salesmart.plans import gold, imports, merge, publish, quarantine, refresh, silver
from salesmart.plans.bronze import BRONZE, load_bronze
from salesmart.session import build_session
from salesmart.sources.database import Database
from salesmart.sources.landing import LandingStream, read_landing_folder
from salesmart.sources.states import read_states_or_default
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import records, snapshots, totals
from salesmart.streaming.streams import UNTIL_CAUGHT_UP, watch_folder

logger = logging.getLogger(__name__)

# The exit status of a run whose input was refused. Running it again will not help.
EXIT_REJECTED = 3

# Each streaming job, and the schema of the Parquet files that it takes.
STREAMS = {
    "bronze": (snapshots.keep_bronze_loaded, schemas.PAYLOADS_SCHEMA),
    "gold": (snapshots.keep_gold_fresh, schemas.PAYLOADS_SCHEMA),
    "feed-health": (totals.watch_feed_health, schemas.PAYLOADS_SCHEMA),
    "current-sales": (records.keep_sales_current, schemas.RAW_RECORDS_SCHEMA),
    "duplicates": (records.monitor_duplicates, schemas.RAW_RECORDS_SCHEMA),
    "category-mart": (totals.keep_category_mart, schemas.SILVER_SCHEMA),
    "weekly-sales": (totals.keep_weekly_sales, schemas.SILVER_SCHEMA),
}


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _read_payloads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.landing:
        return read_landing_folder(spark, args.landing, args.day)
    return silver.filter_by_load_day(
        spark.read.schema(schemas.PAYLOADS_SCHEMA).parquet(args.payloads), args.day
    )


def _read_states(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.states:
        return spark.read.schema(schemas.STATES_SCHEMA).parquet(args.states)
    return read_states_or_default(_warehouse(spark, args))


def _get_database(spark: SparkSession) -> Database:
    if database := Database.from_session(spark):
        return database
    raise SystemExit("name the database in the setting spark.salesmart.jdbc.url")


def _read_bronze_days(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    bronze = warehouse.read(BRONZE)
    return bronze.filter(bronze.data_particao.isin(args.days)) if args.days else bronze


def _output_result(rows: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    report = refresh.refresh(
        _warehouse(spark, args),
        _read_payloads(spark, args),
        profile=args.profile,
        load_day=args.day,
        run_time=utc_now(),
        states=_read_states(spark, args),
        keep_extras=args.keep_extras,
        database=_get_database(spark) if args.publish else None,
        stop_after=args.stop_after,
        retry_pause_seconds=args.retry_pause,
    )
    print(json.dumps(asdict(report), default=str))
    return 0 if report.situacao in ("ok", "stopped") else EXIT_REJECTED


def _merge(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, args)
    run_time = utc_now()
    if not load_bronze(warehouse, _read_payloads(spark, args), run_time).loaded:
        raise refresh.NoSnapshot(f"load day {args.day} has no accepted snapshot")
    has_geography = (
        "regiao"
        in warehouse.read(
            silver.SILVER_TABLE, if_absent=schemas.GEOGRAPHY_SCHEMA
        ).columns
    )
    merge.merge_day(
        warehouse,
        warehouse.read(BRONZE),
        args.day,
        run_time,
        states=_read_states(spark, args) if has_geography else None,
        keep_extras=args.keep_extras,
    )
    print(
        json.dumps({"meses_reescritos": merge.update_monthly_mart(warehouse, run_time)})
    )
    return 0


def _gold(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, args)
    sales = warehouse.read(silver.SILVER_TABLE)
    tables = gold.ALL_MARTS if "regiao" in sales.columns else gold.SALES_MARTS
    print(
        json.dumps(
            {"tabelas_criadas": gold.build_gold(warehouse, sales, tables, utc_now())}
        )
    )
    return 0


def _upgrade(spark: SparkSession, args: argparse.Namespace) -> int:
    silver.upgrade_silver_to_geo(_warehouse(spark, args), _read_states(spark, args))
    return _gold(spark, args)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, args)
    states = _read_states(spark, args)
    refused = silver.backfill_silver(
        warehouse,
        _read_bronze_days(warehouse, args),
        states,
        utc_now(),
        keep_extras=args.keep_extras,
    )
    print(json.dumps({"dias_recusados": refused}, default=str))
    return 0


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, args)
    quarantine.quarantine_bronze(
        warehouse, _read_bronze_days(warehouse, args), utc_now()
    )
    reasons = warehouse.read(quarantine.QUARANTINE_TABLE).groupBy("destino").count()
    print(json.dumps({"em_quarentena": dict(reasons.collect())}))
    return 0


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, args)
    database = _get_database(spark)
    published = [mart.name for mart in publish.publish_gold(warehouse, database)]
    if args.with_silver:
        publish.publish_silver(warehouse.read(silver.SILVER_TABLE), database)
        published.append(silver.SILVER_TABLE.name)
    print(json.dumps({"tabelas": published}))
    return 0


def _import(spark: SparkSession, args: argparse.Namespace) -> int:
    done = imports.import_from_database(
        _warehouse(spark, args), _get_database(spark), args.table
    )
    print(json.dumps(asdict(done), default=str))
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    job, schema = STREAMS[args.job]
    if args.landing and args.job not in ("bronze", "gold"):
        raise SystemExit("only the bronze and gold jobs take --landing")
    if args.keep_extras and args.job != "current-sales":
        raise SystemExit("only the current-sales job takes --keep-extras")
    if args.landing:
        rows = LandingStream(spark, args.landing, args.files_per_batch)
    else:
        rows = watch_folder(spark, args.source, schema, args.files_per_batch)
    trigger = {"processingTime": args.every} if args.every else UNTIL_CAUGHT_UP
    options = {"keep_extras": True} if args.keep_extras else {}
    job(_warehouse(spark, args), rows, trigger, **options).awaitTermination()
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(gold.query_gold(_warehouse(spark, args), args.question), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(all_queries()[args.name](spark, args.data), args)


def _build_parser() -> argparse.ArgumentParser:
    shared = [argparse.ArgumentParser(add_help=False) for _ in range(6)]
    target, feed, days, lookup, extras, result = shared
    target.add_argument(
        "--warehouse", required=True, help="root folder of the three layers"
    )
    target.add_argument(
        "--prefix", default="", help="prefix of the layers' names in the catalog"
    )
    source = feed.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder of <day>/<fetch>/<id>.json files")
    source.add_argument("--payloads", help="Parquet table with one row per landed file")
    feed.add_argument(
        "--day", type=date.fromisoformat, required=True, help="load day, YYYY-MM-DD"
    )
    days.add_argument(
        "--days", type=date.fromisoformat, nargs="+", help="load days; default: all"
    )
    lookup.add_argument(
        "--states", help="Parquet state lookup; default: stored, else built-in"
    )
    extras.add_argument(
        "--keep-extras", action="store_true", help="keep undeclared JSON keys"
    )
    result.add_argument("--output", help="write the result to this new Parquet folder")
    result.add_argument("--rows", type=int, default=50, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="salesmart", description="Retail sales analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run, summary: str, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=summary, description=summary, parents=options
        )
        added.set_defaults(run=run)
        return added

    daily = command(_refresh, "run or resume one day", target, feed, lookup, extras)
    daily.add_argument("--profile", choices=refresh.PROFILES, default="geo")
    daily.add_argument(
        "--publish", action="store_true", help="end in the dashboard database"
    )
    daily.add_argument(
        "--stop-after", choices=refresh.PROFILES["geo"], help="last stage to run"
    )
    daily.add_argument(
        "--retry-pause", type=float, default=300, help="seconds before a retry"
    )

    command(
        _merge,
        "merge one day into silver and the monthly mart",
        target,
        feed,
        lookup,
        extras,
    )
    command(_gold, "rebuild the gold tables from stored silver", target)
    command(
        _upgrade,
        "add geography to stored silver and build all gold tables",
        target,
        lookup,
    )
    command(
        _backfill,
        "rebuild silver as it stood on past load days",
        target,
        days,
        lookup,
        extras,
    )
    command(
        _quarantine,
        "clean load days leniently, setting bad records aside",
        target,
        days,
    )

    database = command(
        _publish, "copy the gold tables to the dashboard database", target
    )
    database.add_argument(
        "--with-silver", action="store_true", help="copy silver as well"
    )

    copy = command(_import, "copy new and reloaded bronze days from a database", target)
    copy.add_argument(
        "--table", default=BRONZE.name, help="the database's bronze table"
    )

    stream = command(
        _stream, "keep a table current as files land in a folder", target, extras
    )
    stream.add_argument("job", choices=STREAMS)
    folder = stream.add_mutually_exclusive_group(required=True)
    folder.add_argument("--landing", help="folder of <day>/<fetch>/<id>.json files")
    folder.add_argument("--source", help="folder of Parquet files")
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )

    question = command(
        _sql, "answer a SQL question over the stored tables", target, result
    )
    question.add_argument("question")

    named = command(
        _query, "run a named job, audit, report or model on a data folder", result
    )
    named.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    named.add_argument(
        "--data", required=True, help="folder of the input tables, or a warehouse"
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command on a session and return its exit status."""
    try:
        return args.run(spark, args)
    except (refresh.NoSnapshot, silver.MalformedDates) as refusal:
        logger.error("refused: %s", refusal)
        return EXIT_REJECTED
    except (AnalysisException, FileNotFoundError) as mistake:
        logger.error("%s", str(mistake).splitlines()[0])
        return 1


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Read the command line. A mistake in it exits before Spark has to start."""
    return _build_parser().parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a session of its own and return the exit status."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    spark = build_session("salesmart")
    try:
        return run(spark, args)
    finally:
        spark.stop()
