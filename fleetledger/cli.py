"""Command-line interface for scheduled and manual runs. See `python -m fleetledger --help`."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from fleetledger.jobs import discover_jobs, accepts_as_of, get_job_description
from fleetledger.plans.histories import merge_snapshots
from fleetledger.plans.layers import Layer, refresh_layer
from fleetledger.plans.marts import build_marts
from fleetledger.plans.publish import publish
from fleetledger.plans.refresh import load_pending_extracts, refresh
from fleetledger.plans.report import Written, report
from fleetledger.plans.rollback import roll_back
from fleetledger.plans.staging import KeepPolicy, load_record_files
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import CAR, CLIENT, ENTITIES
from fleetledger.session import start_session
from fleetledger.sources.database import Database
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.table import Table
from fleetledger.streaming import entities, facts
from fleetledger.streaming.landing import LandingZone

_ENTITIES = {f"{entity.name}s": entity for entity in ENTITIES}

# Stream runners by name. Each takes the warehouse, the landing zone and the inputs for lookups.
_STREAMS: dict[str, Callable[[Warehouse, LandingZone, Inputs], Table]] = {
    "staging": lambda warehouse, landing, _: entities.follow_staging(
        warehouse, landing
    ),
    "lead-pages": lambda warehouse, landing, _: entities.follow_lead_pages(
        warehouse, landing
    ),
    "car-history": lambda warehouse, landing, _: entities.follow_history(
        warehouse, landing
    ),
    "status-changes": lambda warehouse, landing, _: facts.follow_status_changes(
        warehouse, landing
    ),
    "activity": lambda warehouse, landing, _: facts.follow_activity(warehouse, landing),
    "clients": lambda warehouse, landing, inputs: entities.follow_dimension(
        warehouse, landing, inputs.history(CLIENT)
    ),
    "fleet-usage": lambda warehouse, landing, inputs: facts.follow_fleet_usage(
        warehouse, landing, inputs.current(CAR)
    ),
    "rentals": lambda warehouse, landing, inputs: facts.follow_rentals(
        warehouse,
        landing,
        inputs.current(CAR),
        inputs.current(CLIENT),
        inputs.statuses(),
    ),
}

# Read credentials from the environment to keep them out of process lists and logs.
_CREDENTIAL_ENV_VARS = {
    "user": "FLEETLEDGER_DB_USER",
    "password": "FLEETLEDGER_DB_PASSWORD",
}


def _handle_adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    Warehouse(spark, args.warehouse).adopt(Inputs(spark, args.inputs))


def _handle_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    write_result = load_record_files(
        warehouse, _ENTITIES[args.entity], args.files, args.run
    )
    report(warehouse, args.run, [write_result])


def _handle_layer(spark: SparkSession, args: argparse.Namespace) -> None:
    responses = Inputs(spark, args.inputs).status_responses() if args.inputs else None
    refresh_layer(
        Warehouse(spark, args.warehouse), Layer(args.name), args.run, responses
    )


def _handle_rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    affected_rows = roll_back(Warehouse(spark, args.warehouse), args.cut)
    affected_rows.groupBy("table_name", "action").count().show(50, truncate=False)


def _handle_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    inputs = Inputs(spark, args.inputs)
    write_results = [
        Written(
            warehouse.history(e).name,
            merge_snapshots(warehouse, e, inputs.snapshots(e)),
        )
        for e in ENTITIES
    ]
    write_results += build_marts(warehouse, Inputs(spark, args.warehouse), args.run)
    report(warehouse, args.run, write_results)


def _handle_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    inputs = Inputs(spark, args.inputs)
    keep_policy = KeepPolicy(args.keep)
    if args.run:
        refresh(
            warehouse,
            inputs.responses(),
            inputs.status_responses(),
            args.run,
            keep_policy,
        )
    else:
        load_pending_extracts(warehouse, inputs, keep_policy)


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    landing = LandingZone(args.landing, args.files_per_batch)
    inputs = Inputs(spark, args.inputs or args.warehouse)
    _STREAMS[args.name](Warehouse(spark, args.warehouse), landing, inputs)


def _handle_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    publish(
        Warehouse(spark, args.warehouse),
        Database(spark, args.url, credentials, args.connections),
    )


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"as_of": args.as_of} if args.as_of else {}
    result = discover_jobs()[args.name](spark, args.inputs, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetledger", description="A car-rental data warehouse."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made jobs")

    command = commands.add_parser("run", help="run a ready-made job")
    command.add_argument("name", choices=discover_jobs(), metavar="name")
    command.add_argument(
        "--inputs", required=True, help="folder of input tables, or a warehouse"
    )
    command.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )
    command.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the job's cut-off date"
    )
    command.set_defaults(action=_handle_run)

    command = commands.add_parser(
        "adopt", help="start a warehouse from existing history, in place"
    )
    command.add_argument(
        "--inputs", required=True, help="folder with histories and status_dict"
    )
    command.add_argument("--warehouse", required=True)
    command.set_defaults(action=_handle_adopt)

    command = commands.add_parser(
        "stage", help="load JSON files of flat records into staging"
    )
    command.add_argument("entity", choices=_ENTITIES)
    command.add_argument("files", nargs="+", help="files, or folders of them")
    command.add_argument("--warehouse", required=True)
    command.add_argument(
        "--run", required=True, type=datetime.fromisoformat, help="load time"
    )
    command.set_defaults(action=_handle_stage)

    command = commands.add_parser(
        "layer", help="refresh one layer from the tables below it"
    )
    command.add_argument("name", choices=[layer.value for layer in Layer])
    command.add_argument("--warehouse", required=True)
    command.add_argument(
        "--run", required=True, type=datetime.fromisoformat, help="load time"
    )
    command.add_argument(
        "--inputs", help="folder with the status responses, for the dictionary"
    )
    command.set_defaults(action=_handle_layer)

    command = commands.add_parser("rollback", help="undo all loads from some moment on")
    command.add_argument("--warehouse", required=True)
    command.add_argument("--cut", required=True, type=datetime.fromisoformat)
    command.set_defaults(action=_handle_rollback)

    command = commands.add_parser(
        "merge", help="load snapshots into history, dimensions and facts"
    )
    command.add_argument("--inputs", required=True, help="folder with the snapshots")
    command.add_argument("--warehouse", required=True)
    command.add_argument(
        "--run", required=True, type=datetime.fromisoformat, help="load time"
    )
    command.set_defaults(action=_handle_merge)

    command = commands.add_parser(
        "refresh", help="load landed responses into every table"
    )
    command.add_argument(
        "--inputs", required=True, help="folder with the landed responses"
    )
    command.add_argument("--warehouse", required=True)
    command.add_argument(
        "--run", type=datetime.fromisoformat, help="by default all pending runs"
    )
    command.add_argument(
        "--keep",
        choices=[policy.value for policy in KeepPolicy],
        default=KeepPolicy.FIRST.value,
    )
    command.set_defaults(action=_handle_refresh)

    command = commands.add_parser(
        "stream", help="apply the files that landed since the last start"
    )
    command.add_argument("name", choices=_STREAMS)
    command.add_argument("--landing", required=True)
    command.add_argument("--warehouse", required=True)
    command.add_argument(
        "--inputs", help="where to look up history; by default the warehouse"
    )
    command.add_argument("--files-per-batch", type=int)
    command.set_defaults(action=_handle_stream)

    command = commands.add_parser(
        "publish", help="upsert dimensions and facts into a database"
    )
    command.add_argument("--warehouse", required=True)
    command.add_argument("--url", required=True, help="JDBC address of the database")
    command.add_argument("--connections", type=int, default=Database.connections)
    command.set_defaults(action=_handle_publish)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "run"
        and args.as_of
        and not accepts_as_of(discover_jobs()[args.name])
    ):
        parser.error(f"{args.name} has no cut-off date")
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{get_job_description(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(
        f"fleetledger {args.command}"
    )
    args.action(spark, args)
