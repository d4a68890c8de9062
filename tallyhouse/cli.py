"""Command-line entry points for a scheduler. A failed job ends with a non-zero exit status."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import MARKET_TIME_ZONE
from tallyhouse.jobs import (
    activity,
    bars,
    categorise,
    erase,
    ingest,
    nightly,
    rebuild,
    replicate,
    tables,
)
from tallyhouse.operators.events import BROKER_API_FILTER
from tallyhouse.plans import (
    accounts,
    engagement,
    event_logs,
    keys,
    market_data,
    operations,
    predictions,
    usage_tables,
)
from tallyhouse.session import build_session
from tallyhouse.sources import schemas
from tallyhouse.sources.bar_endpoint import configured_endpoint
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_with_inferred_schema
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.warehouse import TableSpec, Warehouse
from tallyhouse.streaming import alerts, loads, usage
from tallyhouse.streaming.runner import read_parquet_stream

QUERIES = {
    name: query
    for module in (
        accounts,
        engagement,
        event_logs,
        keys,
        market_data,
        operations,
        predictions,
        usage_tables,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

TABLES = {
    spec.name: spec for spec in vars(tables).values() if isinstance(spec, TableSpec)
}

STREAMS = {
    "event-files": loads.ingest_event_files,
    "bars": loads.insert_bars,
    "categorise": loads.categorise_requests,
    "dedupe": loads.dedupe_requests,
    "daily-counts": usage.count_closed_days,
    "active-users": usage.track_active_users,
    "shared-keys": alerts.alert_on_shared_keys,
    "request-rate": alerts.alert_on_request_rate,
}


def _input(warehouse: Warehouse, args: Arguments, name: str) -> DataFrame:
    rows = read_with_inferred_schema(warehouse.spark, args.data, name)
    schemas.require_columns(rows, schemas.INPUT_TABLES[name], name)
    return rows


def _ingest(warehouse: Warehouse, args: Arguments) -> None:
    """Load pending days of gzip event files into the request table."""
    ingest.ingest_logs(warehouse, args.log_root, args.path_filter or None)


def _replay(warehouse: Warehouse, args: Arguments) -> None:
    """Recover the sound lines of rejected event files."""
    ingest.replay_rejected_files(
        warehouse, args.log_root, args.path_filter or None, args.since
    )


def _reconcile(warehouse: Warehouse, args: Arguments) -> None:
    """Count the log's objects by what became of them."""
    ingest.reconcile_objects(warehouse, args.log_root).groupBy("outcome").count().show()


def _rebuild(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild all usage tables and the active-user reports."""
    names = ("access_log", "daily_balances", "account_owners")
    inputs = [_input(warehouse, args, name) for name in names]
    rebuild.rebuild_usage(warehouse, *inputs, args.today, args.time_zone)


def _from_files(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest events of every path and report daily active users from them alone."""
    rebuild.rebuild_from_files(warehouse, args.log_root).show()


def _extend(warehouse: Warehouse, args: Arguments) -> None:
    """Append new requests, extend the activity table and refresh the reports."""
    categorise.append_new_requests(warehouse, _input(warehouse, args, "access_log"))
    activity.extend_activity(warehouse, args.time_zone)
    inputs = [
        _input(warehouse, args, name) for name in ("daily_balances", "account_owners")
    ]
    rebuild.rebuild_reports(warehouse, *inputs, args.today)


def _merge(warehouse: Warehouse, args: Arguments) -> None:
    """Take in one day's delivery of requests, correcting earlier days for late ones."""
    requests = _input(warehouse, args, "access_log")
    delivery = requests.filter(requests["log_date"] == args.date)
    label = f"day-{args.date}"
    activity.merge_delivery(warehouse, delivery, label, args.time_zone)
    activity.merge_key_sightings(warehouse, delivery, label)


def _reclassify(warehouse: Warehouse, _args: Arguments) -> None:
    """Apply the pattern rules to all stored requests."""
    categorise.reclassify(warehouse)


def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Merge the pieces that appends have left in the days before today."""
    for name in args.names:
        warehouse.open(TABLES[name]).compact(args.today)


def _erase(warehouse: Warehouse, args: Arguments) -> None:
    """Delete the usage of the owners that account_owners has and account_owners_next lacks."""
    links = [
        _input(warehouse, args, name)
        for name in ("account_owners", "account_owners_next")
    ]
    erase.erase_owners(warehouse, erase.find_removed_owners(*links))


def _bars(warehouse: Warehouse, args: Arguments) -> None:
    """Fetch and load the last five days of bars, or those of one date."""
    bars.fetch_and_load(warehouse, day=args.date).show()


def _nightly(warehouse: Warehouse, args: Arguments) -> None:
    """Categorise and count new requests, and fetch and load bars."""
    nightly.run_nightly_jobs(
        warehouse, partial(_input, warehouse, args, "access_log")
    ).show()


def _snapshot(warehouse: Warehouse, args: Arguments) -> None:
    """Copy tables into a namespace, from --data or else from the configured database."""
    namespace = Namespace(warehouse, args.namespace)
    if args.data:
        replicate.replicate(args.data, args.tables, namespace, replicate.USER_CASTS)
    else:
        database = Database.configured(warehouse.spark)
        replicate.replicate_live(database, args.tables, namespace, replicate.USER_CASTS)


def _superseded(warehouse: Warehouse, args: Arguments) -> None:
    """Print the folders of the snapshots that a namespace no longer needs."""
    for folder in Namespace(warehouse, args.namespace).superseded(args.keep):
        print(folder)


def _publish(warehouse: Warehouse, args: Arguments) -> None:
    """Enter warehouse tables in the catalog, or bring their partitions up to date."""
    warehouse.publish([TABLES[name] for name in args.names], args.namespace)


def _export_bars(warehouse: Warehouse, _args: Arguments) -> None:
    """Replace the bar table of the configured database with the warehouse's."""
    bars.publish_bars(warehouse.read(tables.DAILY_BARS))


def _send_bars(warehouse: Warehouse, args: Arguments) -> None:
    """Fetch the last five days of bars, or one date, and add the absent ones to the database."""
    days = [args.date] if args.date else bars.lookback_days(datetime.now(timezone.utc))
    responses = configured_endpoint(warehouse.spark).fetch(warehouse.spark, days)
    bars.send_absent_bars(warehouse, responses)


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Work off the files that have landed since the stream last ran."""
    spark, job = warehouse.spark, STREAMS[args.name]
    if job is loads.ingest_event_files:
        job(
            warehouse,
            args.landing,
            files_per_batch=args.files_per_batch,
            late_days=args.late_days,
        )
        return
    columns = schemas.BAR_RESPONSES if job is loads.insert_bars else schemas.ACCESS_LOG
    source = read_parquet_stream(spark, args.landing, columns, args.files_per_batch)
    lookups = (
        ("access_keys", "account_owners") if job is usage.track_active_users else ()
    )
    if lookups and not args.data:
        raise SystemExit(f"stream {args.name} needs --data")
    job(warehouse, source, *(_input(warehouse, args, name) for name in lookups))


def _query(warehouse: Warehouse, args: Arguments) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    query = QUERIES[args.name]
    offered = {"today": args.today, "stored_in": args.warehouse}
    accepted = offered.keys() & inspect.signature(query).parameters.keys()
    result = query(
        warehouse.spark, args.data, **{name: offered[name] for name in accepted}
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets ``run`` to the function that carries it out."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    options = {
        "--warehouse": {"help": "folder of the warehouse tables"},
        "--data": {"help": "folder of the input tables"},
        "--log-root": {
            "help": "folder that holds the yyyy/MM/dd folders of event files"
        },
        "--path-filter": {
            "default": BROKER_API_FILTER,
            "help": "text that a path must contain",
        },
        "--since": day | {"help": "first folder to replay"},
        "--date": day,
        "--today": day | {"default": datetime.now(timezone.utc).date()},
        "--time-zone": {
            "default": MARKET_TIME_ZONE,
            "help": "zone of the activity days",
        },
        "--namespace": {"help": "catalog database to replace"},
        "--tables": {"nargs": "+", "default": replicate.ACCOUNT_TABLES},
        "--landing": {"help": "folder in which the stream's files land"},
        "--files-per-batch": {"type": int},
        "--late-days": {"type": int, "help": "how far back event files may still land"},
        "--keep": {"type": int, "default": 1, "help": "number of snapshots to keep"},
        "--output": {"help": "new folder for the result, as Parquet"},
    }

    def command(
        run: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run, warehouse=None)
        for flags, is_required in ((required, True), (optional, False)):
            for flag in flags.split():
                subparser.add_argument(flag, required=is_required, **options[flag])
        return subparser

    command(_ingest, "--warehouse --log-root", "--path-filter")
    command(_replay, "--warehouse --log-root", "--path-filter --since")
    command(_reconcile, "--warehouse --log-root")
    command(_rebuild, "--warehouse --data", "--today --time-zone")
    command(_from_files, "--warehouse --log-root")
    command(_extend, "--warehouse --data", "--today --time-zone")
    command(_merge, "--warehouse --data --date", "--time-zone")
    command(_reclassify, "--warehouse")
    command(_erase, "--warehouse --data")
    command(_bars, "--warehouse", "--date")
    command(_nightly, "--warehouse --data")
    command(_snapshot, "--warehouse --namespace", "--data --tables")
    command(_superseded, "--warehouse --namespace", "--keep")
    command(_export_bars, "--warehouse")
    command(_send_bars, "--warehouse", "--date")
    compact = command(_compact, "--warehouse", "--today")
    appended = [name for name, spec in TABLES.items() if spec.batched]
    compact.add_argument("names", nargs="+", choices=appended, metavar="table")
    publish = command(_publish, "--warehouse", "--namespace")
    publish.add_argument("names", nargs="+", choices=TABLES, metavar="table")
    stream = command(
        _stream, "--warehouse --landing", "--data --files-per-batch --late-days"
    )
    stream.add_argument("name", choices=STREAMS)
    query = command(_query, "--data", "--today --output --warehouse")
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args.run(Warehouse(build_session(), args.warehouse), args)
