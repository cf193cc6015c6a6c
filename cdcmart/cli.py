"""Build, maintain and query a retail warehouse from a change-data-capture feed."""

import logging
import re
from argparse import SUPPRESS, ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession

from cdcmart.analyses import ANALYSES, run_analysis
from cdcmart.models.catalog import MODELS
from cdcmart.models.rules import require_valid_rows
from cdcmart.plans.refresh import catch_up
from cdcmart.plans.requests import read_requests_since, process_requests
from cdcmart.plans.runner import run
from cdcmart.plans.scope import InvalidScope, Scope, resolve_scope_key
from cdcmart.plans.strategies import RunOptions
from cdcmart.plans.warehouse import Warehouse
from cdcmart.session import build_session
from cdcmart.sinks.upkeep import compact, list_expired_files
from cdcmart.sources.feed import Sources
from cdcmart.sources.landing import load_deliveries
from cdcmart.streaming.tables import stream_tables

_RUN_OPTIONS = {
    "apply_deletes": "let bronze merges remove deleted records and stores",
    "backfill_by_record": "bring each record that a range touches to its latest state",
    "replace_window": "let silver follow every change of bronze, and replace whole days of gold",
    "hold_watermark": "keep repairs and backfills from moving bronze's watermarks",
}

# The dates that analyses take, and how each is written.
_PERIOD_OPTION_PARSERS = {
    "first_day": date.fromisoformat,
    "last_day": date.fromisoformat,
    "last_training_day": date.fromisoformat,
    "settled_before": datetime.fromisoformat,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Carry out one command. Faulty arguments are refused before Spark starts."""
    parser = _build_parser()
    chosen = parser.parse_args(arguments)
    if "scope" in chosen:
        try:
            chosen.scope = _parse_scope(chosen.scope, chosen.time_zone)
        except (InvalidScope, ZoneInfoNotFoundError) as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cdcmart").setLevel(logging.INFO)
    chosen.command(Warehouse(spark or build_session(), chosen.warehouse), chosen)


def _load(warehouse: Warehouse, chosen: Namespace) -> None:
    """load newly delivered JSON line files into the staging table"""
    load_deliveries(warehouse.spark, chosen.landing, chosen.sources)


def _run(warehouse: Warehouse, chosen: Namespace) -> None:
    """bring the tables up to date for one scope"""
    audited = (
        replace(warehouse, audit=require_valid_rows) if chosen.strict else warehouse
    )
    sources = Sources.open(warehouse.spark, chosen.sources)
    run(
        audited,
        sources,
        chosen.scope,
        chosen.tables,
        _build_run_options(chosen),
        resume=chosen.resume,
    )


def _queue(warehouse: Warehouse, chosen: Namespace) -> None:
    """work through the runs that were requested from a moment on"""
    waiting = read_requests_since(warehouse.spark, chosen.sources, chosen.since)
    process_requests(
        warehouse,
        Sources.open(warehouse.spark, chosen.sources),
        waiting,
        _build_run_options(chosen),
    )


def _catch_up(warehouse: Warehouse, chosen: Namespace) -> None:
    """apply all changes that are new or were passed over, deletes included, however old the rows they affect"""
    catch_up(warehouse, Sources.open(warehouse.spark, chosen.sources), chosen.tables)


def _stream(warehouse: Warehouse, chosen: Namespace) -> None:
    """keep the tables current from the change stream"""
    stream_tables(warehouse, chosen.sources, chosen.tables, chosen.every)


def _analyse(warehouse: Warehouse, chosen: Namespace) -> None:
    """run a check, monitor, report or estimate"""
    period = {
        name: value
        for name, value in vars(chosen).items()
        if name in _PERIOD_OPTION_PARSERS
    }
    _write_or_show(
        run_analysis(chosen.name, warehouse, chosen.sources, **period), chosen.out
    )


def _sql(warehouse: Warehouse, chosen: Namespace) -> None:
    """query the stored tables in Spark SQL"""
    mentioned = MODELS.keys() & re.findall(r"\w+", chosen.query.lower())
    warehouse.create_views(mentioned if chosen.validate else MODELS, chosen.validate)
    _write_or_show(warehouse.spark.sql(chosen.query), chosen.out)


def _log(warehouse: Warehouse, chosen: Namespace) -> None:
    """show the run log, newest run first"""
    _write_or_show(
        warehouse.run_log().orderBy("run_id", "table_name", ascending=[False, True]),
        chosen.out,
    )


def _compact(warehouse: Warehouse, chosen: Namespace) -> None:
    """rewrite tables in full, ordered files"""
    for name in chosen.tables:
        compact(warehouse.table(name))


def _expired_files(warehouse: Warehouse, chosen: Namespace) -> None:
    """list the files that recent versions no longer need; nothing is removed"""
    for name in chosen.tables:
        for path in list_expired_files(warehouse.table(name), chosen.keep):
            print(path)


def _build_run_options(chosen: Namespace) -> RunOptions:
    return RunOptions(
        **{option.name: getattr(chosen, option.name) for option in fields(RunOptions)}
    )


def _write_or_show(rows: DataFrame, out: str | None) -> None:
    if out:
        rows.write.parquet(out, mode="errorifexists")
    else:
        rows.show(100, truncate=False)


def _parse_scope(key: str, time_zone: str | None) -> Scope:
    return (
        Scope.looking_back()
        if key == "lookback"
        else Scope.of(resolve_scope_key(key, time_zone, datetime.now(UTC)))
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cdcmart", description=__doc__)
    parser.add_argument(
        "--sources", required=True, help="the folder of the source tables"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    tables, options, output = (ArgumentParser(add_help=False) for _ in range(3))
    tables.add_argument(
        "--tables",
        nargs="+",
        choices=MODELS,
        default=list(MODELS),
        metavar="TABLE",
        help="only these",
    )
    for option, text in _RUN_OPTIONS.items():
        options.add_argument(
            _to_cli_flag(option),
            action=BooleanOptionalAction,
            default=option == "hold_watermark",
            help=text,
        )
    output.add_argument(
        "--out",
        help="write all rows to this new Parquet folder instead of showing the first",
    )

    def add(
        command: Callable[[Warehouse, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=shared
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_load).add_argument("landing", help="the folder that files are delivered to")
    runs = add(_run, tables, options)
    runs.add_argument(
        "scope",
        help="full, incr:DAY, daily:DAY, range:DAY:N, store:ID, org:ID, lookback",
    )
    runs.add_argument(
        "--time-zone",
        help="let a bare incr or daily stand for today in this zone, such as Europe/Oslo",
    )
    runs.add_argument(
        "--strict",
        action="store_true",
        help="publish no table that breaks its row rules",
    )
    runs.add_argument(
        "--resume",
        action="store_true",
        help="if this run has just stopped, write only what it left",
    )
    add(_queue, options).add_argument(
        "since",
        type=datetime.fromisoformat,
        help="a UTC time, such as 2024-02-28T06:00",
    )
    add(_catch_up, tables)
    add(_stream, tables).add_argument(
        "--every",
        help="go on at this interval, such as '1 minute', instead of stopping",
    )
    analyses = add(_analyse, output)
    analyses.add_argument(
        "name", choices=ANALYSES, metavar="NAME", help=", ".join(ANALYSES)
    )
    for setting, parse in _PERIOD_OPTION_PARSERS.items():
        analyses.add_argument(
            _to_cli_flag(setting), type=parse, default=SUPPRESS, metavar="DATE"
        )
    queries = add(_sql, output)
    queries.add_argument("query")
    queries.add_argument(
        "--validate",
        action="store_true",
        help="refuse tables that break their schema or row rules",
    )
    add(_log, output)
    add(_compact, tables)
    add(_expired_files, tables).add_argument(
        "--keep", type=int, default=100, help="how many versions stay readable"
    )
    return parser


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
