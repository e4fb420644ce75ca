"""Command-line interface: one subcommand per scheduled job, plus ``query`` for ad hoc queries."""

from __future__ import annotations

import argparse
import inspect
import os
import sys
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tellerlake import catalog
from tellerlake.fraud.rules import DEFAULT_RULES, Rule, build_rules
from tellerlake.monitoring import consumer, health
from tellerlake.plans import layers, shared_run
from tellerlake.plans.batch_load import fill_in_history, run_batch_load
from tellerlake.plans.change_load import run_change_load
from tellerlake.schemas import (
    BROKER_OFFSET,
    CARD,
    CDC_MESSAGE,
    CONNECTOR_PROBE,
    TERMINAL,
)
from tellerlake.session import build_session, scratch_scope
from tellerlake.sources import Source
from tellerlake.sources.broker import MESSAGES_PER_BATCH, broker_stream, checked_topics
from tellerlake.sources.database import DatabaseSource
from tellerlake.sources.parquet import (
    FILES_PER_BATCH,
    ParquetSource,
    read_tables,
    stream_table,
)
from tellerlake.streaming.alerts import fraud_mart_stream
from tellerlake.streaming.job import StreamJob
from tellerlake.streaming.loads import landing_stream
from tellerlake.warehouse import MissingInputError, Warehouse, tables

ALARM_EXIT_STATUS = 3

# Read credentials from the environment to keep them out of the process list.
_CREDENTIAL_ENV_VARS = {
    "user": "TELLERLAKE_DB_USER",
    "password": "TELLERLAKE_DB_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.run is _list_queries:
        return _list_queries()
    with scratch_scope(_get_session(options)):
        try:
            return options.run(options) or 0
        except MissingInputError as error:
            print(error, file=sys.stderr)
            return 1


def _run(options: argparse.Namespace) -> None:
    """Run all or selected stages on one warehouse: copy, landing, CDC load and fraud detection."""
    inputs = _get_warehouse(options), _source(options), lambda: _read_messages(options)
    shared_run.run_stages(*inputs, options.stages, options.rules)


def _batch_load(options: argparse.Namespace) -> None:
    """Refresh the dimensions, load new transactions and rebuild the fact table."""
    run_batch_load(_get_warehouse(options), _source(options))


def _layers(options: argparse.Namespace) -> None:
    """Reload staging if a source is given, then build all or the selected models."""
    warehouse = _get_warehouse(options)
    if options.source:
        fill_in_history(warehouse, _source(options))
        layers.reload_staging(warehouse, _source(options))
    built_models = layers.build_models(warehouse, options.select, options.rules)
    layers.describe_models(warehouse, built_models).show(
        len(built_models), truncate=False
    )


def _change_load(options: argparse.Namespace) -> None:
    """Load landed events into the transaction, card history and fact tables."""
    run_change_load(_get_warehouse(options), _get_dimension_warehouse(options))


def _land(options: argparse.Namespace) -> None:
    """Append change events to the landing tables."""
    warehouse = _get_warehouse(options)
    messages = _read_messages(options)
    _run_stream(
        landing_stream(warehouse, messages, options.topics, options.dead_letters),
        options,
    )


def _watch(options: argparse.Namespace) -> None:
    """Update the fraud alerts and the daily mart from the CDC stream."""
    dimension_warehouse = _get_dimension_warehouse(options)
    layouts = [tables.DIMENSION[entity] for entity in (CARD, TERMINAL)]
    dimension_warehouse.require(*layouts)

    def read_dimensions() -> list[DataFrame]:
        return [dimension_warehouse[layout].read() for layout in layouts]

    job = fraud_mart_stream(
        _get_warehouse(options), read_dimensions, _read_messages(options), options.rules
    )
    _run_stream(job, options)


def _monitor(options: argparse.Namespace) -> int:
    """Record connector health and consumer lag; exit with status 3 on a new alarm."""
    warehouse = _get_warehouse(options)
    probes, broker_offsets = read_tables(
        warehouse.spark, options.source, CONNECTOR_PROBE, BROKER_OFFSET
    )
    if options.own_offsets:
        broker_offsets = consumer.with_landing_offsets(warehouse, broker_offsets)
    run = health.run_monitoring(
        warehouse, probes, broker_offsets, options.lag_limit, options.consumer_group
    )
    if alarm_count := run.alarms.count():
        print(f"{alarm_count} new alarms, the latest first:", file=sys.stderr)
        run.alarms.orderBy("ts", ascending=False).show(truncate=False)
    run.acknowledge()
    return ALARM_EXIT_STATUS if alarm_count else 0


def _compact(options: argparse.Namespace) -> None:
    """Compact small files in all tables and list the superseded paths."""
    warehouse = _get_warehouse(options)
    for layout in tables.ALL.values():
        table = warehouse[layout].compact(options.max_folders)
        for path in (*table.superseded_folders(), *table.superseded_versions()):
            print(path)


def _query(options: argparse.Namespace) -> None:
    """Run one query on a directory of Parquet tables."""
    query = catalog.queries()[options.name]
    query_kwargs = {
        name: value for setting in options.set for name, value in setting.items()
    }
    if "warehouse" in inspect.signature(query).parameters:
        query_kwargs["warehouse"] = options.warehouse
    result = query(_get_session(options), options.source, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_queries() -> int:
    """List the available queries."""
    for name, query in sorted(catalog.queries().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tellerlake", description="A bank's ATM warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, require_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        command_parser.add_argument(
            "--warehouse", required=require_warehouse, help="the warehouse's folder"
        )
        command_parser.add_argument(
            "--conf",
            action="append",
            type=_parse_setting,
            default=[],
            help="a Spark setting, name=value",
        )
        return command_parser

    source_help = "a folder of Parquet tables, or a JDBC address"
    add_command("batch-load", _batch_load).add_argument(
        "--source", required=True, help=source_help
    )
    change_load_parser = add_command("change-load", _change_load)

    run_parser = add_command("run", _run)
    run_parser.add_argument("--source", required=True, help=source_help)
    run_parser.add_argument(
        "--brokers", help="Kafka bootstrap servers; else the folder's messages"
    )
    run_parser.add_argument(
        "--stages", nargs="+", choices=shared_run.STAGES, default=shared_run.STAGES
    )

    layers_parser = add_command("layers", _layers)
    layers_parser.add_argument("--source", help=source_help)
    layers_parser.add_argument(
        "--select", nargs="+", default=(), help="names of models or layers"
    )

    land_parser = add_command("land", _land)
    watch_parser = add_command("watch", _watch)
    for subparser in (land_parser, watch_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--brokers", help="Kafka bootstrap servers")
        source_group.add_argument("--source", help="a folder with cdc_message.parquet")
        subparser.add_argument(
            "--every", help="keep running, with a batch every so often: '1 minute'"
        )
    for subparser in (land_parser, watch_parser, run_parser):
        subparser.add_argument(
            "--topics", required=True, type=checked_topics, help="comma-separated"
        )
        subparser.add_argument(
            "--batch-size", type=int, help="messages, or files, per batch"
        )
    for enrichment_parser in (change_load_parser, watch_parser):
        enrichment_parser.add_argument(
            "--dimensions", help="the copy job's warehouse, if it is another"
        )
    land_parser.add_argument(
        "--dead-letters", action="store_true", help="also store dropped messages"
    )
    for fraud_parser in (layers_parser, watch_parser, run_parser):
        fraud_parser.add_argument(
            "--rules",
            type=_load_rules_file,
            default=DEFAULT_RULES,
            help="a TOML file of thresholds",
        )

    monitor_parser = add_command("monitor", _monitor)
    monitor_parser.add_argument(
        "--source", required=True, help="a folder with the monitor's readings"
    )
    monitor_parser.add_argument(
        "--own-offsets",
        action="store_true",
        help="measure new readings against what 'land' saved",
    )
    monitor_parser.add_argument(
        "--lag-limit", type=int, default=health.DEFAULT_LAG_LIMIT
    )
    monitor_parser.add_argument(
        "--consumer-group", default=health.DEFAULT_CONSUMER_GROUP
    )

    add_command("compact", _compact).add_argument(
        "--max-folders",
        type=int,
        default=16,
        help="loads that a month or bucket may consist of",
    )

    query_parser = add_command("query", _query, require_warehouse=False)
    query_parser.add_argument(
        "name", choices=catalog.queries(), metavar="name", help="see 'list'"
    )
    query_parser.add_argument(
        "--source", required=True, help="a folder of Parquet tables"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        type=tomllib.loads,
        default=[],
        help="an argument, name=value",
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; else its top is printed"
    )

    subparsers.add_parser("list", help=_list_queries.__doc__).set_defaults(
        run=_list_queries
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _load_rules_file(path: str) -> list[Rule]:
    try:
        return build_rules(tomllib.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(error) from error


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings=dict(options.conf))


def _get_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(options), options.warehouse)


def _get_dimension_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(options), options.dimensions or options.warehouse)


def _source(options: argparse.Namespace) -> Source:
    if not options.source.startswith("jdbc:"):
        return ParquetSource(_get_session(options), options.source)
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return DatabaseSource(_get_session(options), options.source, options=credentials)


def _read_messages(options: argparse.Namespace) -> DataFrame:
    spark = _get_session(options)
    batch_size = options.batch_size
    if options.brokers:
        return broker_stream(
            spark, options.brokers, options.topics, batch_size or MESSAGES_PER_BATCH
        )
    messages = stream_table(
        spark, options.source, CDC_MESSAGE, batch_size or FILES_PER_BATCH
    )
    return messages.filter(messages["topic"].isin(options.topics))


def _run_stream(job: StreamJob, options: argparse.Namespace) -> None:
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
