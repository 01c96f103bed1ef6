"""Load staging tables from raw response pages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.crm.extracts import (
    EXTRACT_KEY,
    has_data,
    find_irregular_extracts,
    filter_valid_pages,
)
from fleetledger.crm.records import decode_pages
from fleetledger.functions.times import timestamp_lit
from fleetledger.operators.merge import find_changed_rows
from fleetledger.operators.rows import collect_run_times
from fleetledger.plans.loads import (
    to_quarantine_entries,
    attributes,
    insert_new,
    write_to_quarantine,
    upsert_runs,
)
from fleetledger.plans.report import Written, report_runs
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import CAR, CLIENT, LEAD, Entity
from fleetledger.session import run_concurrently
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.record_files import POSITION_COLUMNS, read_record_files
from fleetledger.sources.scratch import Scratch
from fleetledger.sources.table import Table

_ARRIVAL_ORDER = ("run_ts", "response_id", "pos")


class KeepPolicy(Enum):
    """Deduplication policy that determines which record staging keeps for each id."""

    FIRST = "first"
    """Keep the first record received. Later CRM updates never reach history."""

    LATEST = "latest"
    """Keep the first record from the latest run that contains the id."""


def build_decode_rejects(decoded: DataFrame) -> DataFrame:
    """Build quarantine entries for the pages and records that `decode_pages` flagged as invalid."""
    invalid = decoded.filter("problem IS NOT NULL")
    return to_quarantine_entries(
        invalid, F.col("problem"), "response_id", "pos", "id", "raw"
    )


def decode_responses(
    warehouse: Warehouse,
    entity: Entity,
    responses: DataFrame,
    irregular: DataFrame,
    runs: Sequence[datetime],
    scratch: Scratch,
) -> tuple[DataFrame, dict[datetime, int]]:
    """Return the entity's valid records and the extracted record count for each of `runs`.

    Response bodies are parsed once and the result is reused. Failed extracts, malformed pages and
    invalid records are quarantined, and valid records are written to each run's JSON snapshot.
    `irregular` is the materialized result of `find_irregular_extracts`.
    """
    matches_endpoint = F.col("endpoint") == entity.endpoint
    pages = filter_valid_pages(
        responses.filter(matches_endpoint & has_data()), irregular
    )
    count_exprs = (
        F.count(F.when(F.col("run_ts") == timestamp_lit(run), F.col("pos")))
        for run in runs
    )
    decoded, extracted_counts = scratch.hold_and_measure(
        decode_pages(pages, entity), F.array(*count_exprs)
    )
    valid_records = decoded.filter("problem IS NULL").drop("problem", "raw")
    failed_extracts = irregular.filter(
        matches_endpoint & F.col("error_status").isNotNull()
    )
    rejects = to_quarantine_entries(
        failed_extracts, "failed_extract", *EXTRACT_KEY, "error_status"
    )
    quarantine = warehouse.quarantine(warehouse.staging(entity))
    run_concurrently(
        warehouse.spark,
        lambda: write_to_quarantine(
            quarantine, rejects.union(build_decode_rejects(decoded))
        ),
        lambda: warehouse.snapshots(entity).write(valid_records),
    )
    return valid_records, dict(zip(runs, extracted_counts))


def stage_records(table: Table, records: DataFrame, keep: KeepPolicy) -> int:
    """Load decoded records into a staging table and return the number of rows written."""
    return (insert_new if keep is KeepPolicy.FIRST else upsert_runs)(
        table, records, _ARRIVAL_ORDER
    )


def stage_late_records(
    table: Table, quarantine: Table, records: DataFrame, keep: KeepPolicy
) -> int:
    """Stage records from a late-arriving run, inserting new ids only.

    With `KeepPolicy.LATEST`, records that differ from an already staged row are quarantined.
    """
    if keep is KeepPolicy.LATEST:
        staged = table.read_matching(records)
        matched = records.join(staged, table.key, "left_semi")
        outdated = find_changed_rows(staged, matched, table.key, attributes(table))
        write_to_quarantine(quarantine, to_quarantine_entries(outdated, "run_too_old"))
    return insert_new(table, records, _ARRIVAL_ORDER)


def load_staging(
    warehouse: Warehouse,
    entity: Entity,
    responses: DataFrame,
    keep: KeepPolicy = KeepPolicy.FIRST,
) -> Written:
    """Decode and stage the entity's pages from any number of runs, and report per-run counts."""
    table = warehouse.staging(entity)
    entity_responses = responses.filter(F.col("endpoint") == entity.endpoint)
    start_version = table.version
    with Scratch(warehouse.spark) as scratch:
        irregular = scratch.hold(find_irregular_extracts(entity_responses))
        runs = collect_run_times(entity_responses)
        records, extracted_counts = decode_responses(
            warehouse, entity, entity_responses, irregular, runs, scratch
        )
        total_written = stage_records(table, records, keep)
    written_counts = dict(
        table.read(since=start_version).groupBy("load_date").count().collect()
    )
    results_by_run = {
        run: [Written(table.name, written_counts.get(run, 0), n)]
        for run, n in extracted_counts.items()
    }
    report_runs(warehouse, results_by_run)
    return Written(table.name, total_written, sum(extracted_counts.values()))


def load_record_files(
    warehouse: Warehouse, entity: Entity, paths: Sequence[str], run_ts: datetime
) -> Written:
    """Stage the first record for each new id from JSON files; see `read_record_files`.

    Records with a null id are quarantined. All files are read before anything is written, so a
    malformed file leaves staging unchanged.
    """
    table = warehouse.staging(entity)
    with Scratch(warehouse.spark) as scratch:
        records, (read_count, non_null_id_count) = scratch.hold_and_measure(
            read_record_files(warehouse.spark, paths, entity.columns),
            F.array(F.count("*"), F.count("id")),
        )
        records = records.withColumn("run_ts", timestamp_lit(run_ts))
        if non_null_id_count < read_count:
            null_id_rejects = to_quarantine_entries(
                records.filter("id IS NULL"), "null_id", *entity.columns
            )
            write_to_quarantine(warehouse.quarantine(table), null_id_rejects, run_ts)
        inserted_count = insert_new(
            table, records.filter("id IS NOT NULL"), list(POSITION_COLUMNS)
        )
    return Written(table.name, inserted_count, read_count)


def _stage_all_runs(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.empty(spark)
    load_staging(warehouse, entity, Inputs(spark, data_dir).responses())
    return warehouse.staging(entity).read()


def stg_cars_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage cars from all landed responses, keeping the first valid record per id."""
    return _stage_all_runs(spark, data_dir, CAR)


def stg_clients_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage clients from all landed responses, keeping the first valid record per id."""
    return _stage_all_runs(spark, data_dir, CLIENT)


def stg_leads_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rental leads from all landed responses, keeping the first valid record per id."""
    return _stage_all_runs(spark, data_dir, LEAD)
