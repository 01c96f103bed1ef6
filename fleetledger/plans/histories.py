"""Merge snapshots into the SCD Type 2 history tables, and repair those tables."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.operators.history import (
    apply_corrections,
    compact_history,
    compute_period_corrections,
    build_history_from_observations,
    merge_history,
    deduplicate_per_run,
    preview_merge,
)
from fleetledger.operators.rows import first_per_key, scalar_aggregate, union_by_name
from fleetledger.plans.loads import (
    to_quarantine_entries,
    get_last_run,
    run_watermark,
    write_to_quarantine,
)
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import CAR, CLIENT, LEAD, VALIDITY_COLUMNS, Entity
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import materialize
from fleetledger.sources.table import Watermarks

_MERGED_RECORDS_WATERMARK = "merged records"


def merge_snapshots(
    warehouse: Warehouse,
    entity: Entity,
    snapshots: DataFrame,
    watermarks: Watermarks | None = None,
) -> int:
    """Merge snapshots into the entity's history and return the count of closed and opened versions.

    Records with a null id, or from a run no later than their id's latest version, are quarantined
    unless an earlier merge already processed them. Closed and opened versions are committed
    atomically in a single write.
    """
    table = warehouse.history(entity)
    existing = table.read_matching(snapshots, "id")
    merge_result = merge_history(
        existing, deduplicate_per_run(snapshots), entity.attributes
    )

    # Track the highest record_no merged for each run. There is only one run per day.
    offsets = json.loads(table.mark(_MERGED_RECORDS_WATERMARK) or "{}")
    offset_map = F.from_json(F.lit(json.dumps(offsets)), "map<string, bigint>")
    run_key = F.col("run_ts").cast("string")
    is_new = F.coalesce(
        F.col("record_no") > F.try_element_at(offset_map, run_key), F.lit(True)
    )
    runs = snapshots.groupBy("run_ts", run_key).agg(F.max("record_no")).collect()
    if not runs:
        return table.put(merge_result.versions, watermarks)

    null_id_rejects = to_quarantine_entries(snapshots.filter("id IS NULL"), "null_id")
    late_rejects = to_quarantine_entries(
        merge_result.too_old.filter(is_new), "run_too_old", *snapshots.columns
    )
    write_to_quarantine(
        warehouse.quarantine(table),
        null_id_rejects.union(late_rejects),
        min(runs).run_ts,
    )
    offsets |= {key: max(offset, offsets.get(key, offset)) for _, key, offset in runs}
    progress = {_MERGED_RECORDS_WATERMARK: json.dumps(offsets, sort_keys=True)}
    latest_run = max(max(runs).run_ts, get_last_run(table) or datetime.min)
    return table.put(
        merge_result.versions,
        {**progress, **run_watermark(latest_run), **(watermarks or {})},
    )


def backfill(history: DataFrame, snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Rebuild a history from its existing versions and snapshots, including late-arriving ones.

    If both have the same id and timestamp, the existing version takes precedence. `origin` records
    the source of each row.
    """
    history_rows = history.selectExpr(
        *entity.columns, "valid_from", "'history' AS origin"
    )
    snapshot_rows = deduplicate_per_run(snapshots).selectExpr(
        *entity.columns, "run_ts AS valid_from", "'snapshot' AS origin"
    )
    partitioned = union_by_name([history_rows, snapshot_rows]).repartition("id")
    observations = first_per_key(partitioned, ["id", "valid_from"], ["origin"])
    rebuilt = build_history_from_observations(observations, entity.attributes)
    return rebuilt.select(*entity.columns, *VALIDITY_COLUMNS, "origin")


def _build_merged_history(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    warehouse = Warehouse.empty(spark)
    inputs = Inputs(spark, data_dir)
    table = warehouse.history(entity)
    table.start_from(inputs.path(table.name))
    merge_snapshots(warehouse, entity, inputs.snapshots(entity))
    return table.read()


def ods_cars_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed car snapshots and return the full car history."""
    return _build_merged_history(spark, data_dir, CAR)


def ods_clients_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed client snapshots and return the full client history."""
    return _build_merged_history(spark, data_dir, CLIENT)


def ods_leads_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed lead snapshots and return the full lead history."""
    return _build_merged_history(spark, data_dir, LEAD)


def versions_to_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of the latest lead snapshot into history.

    Returns one row per `new` or `changed` lead, with the version to close and the changed
    columns.
    """
    inputs = Inputs(spark, data_dir)
    snapshots = inputs.snapshots(LEAD)
    latest_snapshot = snapshots.filter(
        F.col("run_ts") == scalar_aggregate(snapshots, F.max("run_ts"))
    )
    preview = preview_merge(
        inputs.history(LEAD), deduplicate_per_run(latest_snapshot), LEAD.attributes
    )
    return preview.select(
        "id", "kind", "record_no", "closes_valid_from", "changed_columns"
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of lead history, merging versions that differ only in `updated_at`."""
    compare_columns = [name for name in LEAD.attributes if name != "updated_at"]
    compacted = compact_history(Inputs(spark, data_dir).history(LEAD), compare_columns)
    return materialize(compacted, "lead-history-compacted")


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of lead history with late snapshots inserted between the existing versions."""
    inputs = Inputs(spark, data_dir)
    rebuilt = backfill(inputs.history(LEAD), inputs.snapshots(LEAD), LEAD)
    return materialize(rebuilt, "lead-history-backfilled")


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of lead history with gaps, overlaps and incorrect current flags fixed.

    The small set of corrections is computed from four narrow columns and materialized, so Spark can
    apply it without shuffling the wide rows.
    """
    history = Inputs(spark, data_dir).history(LEAD)
    corrections = materialize(
        compute_period_corrections(history), "lead-history-corrections"
    )
    return materialize(apply_corrections(history, corrections), "lead-history-repaired")
