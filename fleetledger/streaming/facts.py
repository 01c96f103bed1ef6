"""Streaming jobs that maintain fact tables from incoming lead snapshots.

Each job compares a batch with its lead state table, writes the fact table, and only then updates
the state. A batch retried after a failure therefore detects the same changes, and either rewrites
the same rows or skips the write because its watermark shows they are already committed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.functions.times import truncate_to_hour, rounded_seconds_between
from fleetledger.functions.values import sum_money
from fleetledger.operators.merge import find_new_rows, find_higher_ranked_rows
from fleetledger.operators.periods import add_date_span, total_by_span
from fleetledger.operators.rows import first_per_key, union_by_name
from fleetledger.plans.facts import (
    ambiguous_leads,
    fleet_usage,
    resolve_rentals,
    usage_by_car,
)
from fleetledger.plans.loads import attributes, write_to_quarantine
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import (
    CAR,
    CLIENT,
    LEAD,
    LOAD_COLUMNS,
    MONEY,
    RENTAL_SCHEMA,
    TIME,
)
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch
from fleetledger.sources.table import Table
from fleetledger.streaming.landing import (
    MicroBatch,
    LandingZone,
    process_available_files,
    replay,
)

_TRANSITION_SCHEMA = {
    "lead_id": "bigint",
    "change_ts": TIME,
    "from_status_id": "bigint",
    "to_status_id": "bigint",
    "seconds_in_status": "bigint",
}
_STATUS_STATE_SCHEMA = {
    "id": "bigint",
    "updated_at": TIME,
    "status_id": "bigint",
    "entered_at": TIME,
}
_USAGE_SCHEMA = {"usage_date": "date", "car_id": "bigint", "rentals_cnt": "bigint"}
_ACTIVITY_SCHEMA = {
    "window_start": TIME,
    "status_id": "bigint",
    "edits": "bigint",
    "new_leads": "bigint",
    "budget": MONEY,
}


def _get_lead_state_table(
    warehouse: Warehouse, fact_table: Table, extra_columns: Sequence[str] = ()
) -> Table:
    """Return the state table with each lead's latest applied record, including `extra_columns`."""
    columns = ("id", "updated_at", "record_no", *extra_columns)
    return warehouse.table(
        f"{fact_table.name}_leads", {n: LEAD.snapshot_columns[n] for n in columns}, "id"
    )


def _find_newer_records(state_table: Table, batch: MicroBatch) -> DataFrame:
    """Return each lead's latest record if it supersedes the stored one. Ties go to the first arrival."""
    recency = F.expr("struct(updated_at, ~record_no AS landed_first)")
    valid_df = batch.rows.filter("id IS NOT NULL")
    return find_higher_ranked_rows(
        state_table.read_matching(valid_df), valid_df, state_table.key, recency
    )


def _apply_increments_once(
    table: Table,
    increments_df: DataFrame,
    batch: MicroBatch,
    count_col: str,
    non_null_keys: Sequence[str],
) -> None:
    """Idempotently add a batch's increments, one per key, to the stored totals.

    Stored rows are looked up by `non_null_keys`. Rows whose `count_col` reaches 0 are deleted.
    """
    if batch.is_in(table):
        return
    measures = attributes(table)
    stored_struct = F.struct(*table.columns).alias("_old")
    stored_df = table.read_matching(increments_df, *non_null_keys).select(stored_struct)
    keys_match = F.expr(
        " AND ".join(f"`{name}` <=> _old.`{name}`" for name in table.key)
    )
    sums = {name: F.expr(f"`{name}` + coalesce(_old.`{name}`, 0)") for name in measures}
    totals_df = increments_df.join(stored_df, keys_match, "left").withColumns(sums)
    table.put(totals_df, batch.marks, remove=F.col(count_col) == 0)


def compute_status_transitions(state_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Advance each lead's status, accepting only records newer than all earlier arrivals.

    `state_df` holds each lead's previous state. The result has one row per accepted record, with
    the lead's new state and its previous status and `entered_at`.
    """
    edits_df = first_per_key(records_df, ["id", "updated_at"], ["record_no"])
    arrival_window = Window.partitionBy("id").orderBy(F.asc_nulls_first("record_no"))
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)

    is_same_status = F.lag("id").over(arrival_window).isNotNull() & F.expr(
        "status_id <=> from_status_id"
    )
    entry_ts = F.coalesce("entered_at", F.when(~is_same_status, F.col("updated_at")))
    return (
        union_by_name(
            [state_df, edits_df.select("id", "updated_at", "status_id", "record_no")]
        )
        .withColumn("seen_through", F.max("updated_at").over(preceding_window))
        .filter("seen_through IS NULL OR updated_at > seen_through")
        .withColumn("from_status_id", F.lag("status_id").over(arrival_window))
        .withColumn("entry", entry_ts)
        .withColumn("from_entered_at", F.max("entry").over(preceding_window))
        .withColumn("entered_at", F.coalesce("entry", "from_entered_at"))
        .filter("record_no IS NOT NULL")
        .select(*_STATUS_STATE_SCHEMA, "from_status_id", "from_entered_at")
    )


def follow_status_changes(warehouse: Warehouse, landing: LandingZone) -> Table:
    """Append each status transition exactly once, with the full time spent in the previous status."""
    table = warehouse.table(
        "live_status_changes", _TRANSITION_SCHEMA, "lead_id", "change_ts"
    )
    state_table = warehouse.table(f"{table.name}_leads", _STATUS_STATE_SCHEMA, "id")

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.filter("id IS NOT NULL")
        with Scratch(warehouse.spark) as scratch:
            updates_df = scratch.hold(
                compute_status_transitions(
                    state_table.read_matching(valid_df), valid_df
                )
            )
            changed_df = updates_df.filter(
                "from_status_id IS NOT NULL AND NOT from_status_id <=> status_id"
            )
            transitions_df = changed_df.select(
                F.col("id").alias("lead_id"),
                F.col("updated_at").alias("change_ts"),
                "from_status_id",
                F.col("status_id").alias("to_status_id"),
                rounded_seconds_between("from_entered_at", "updated_at").alias(
                    "seconds_in_status"
                ),
            )
            if not batch.is_in(table):
                table.append(transitions_df, batch.marks)
            state_table.put(
                first_per_key(updates_df, state_table.key, [F.desc("updated_at")])
            )

    process_available_files(table, landing, LEAD.snapshot_columns, process_batch)
    return table


def follow_fleet_usage(
    warehouse: Warehouse, landing: LandingZone, cars: DataFrame
) -> Table:
    """Maintain lead counts per car and date, retracting dates that a changed rental no longer covers.

    `cars` must have one row per id. Batches use the plates that the table was built with, so a
    rental is retracted from the car it was counted for. Changed cars are recomputed afterwards.
    """
    table = warehouse.table("live_fleet_usage", _USAGE_SCHEMA, "usage_date", "car_id")
    state_table = _get_lead_state_table(
        warehouse, table, ("plate", "rental_start", "rental_end")
    )
    plates_table = warehouse.table(
        f"{table.name}_plates", {"id": "bigint", "plate": "string"}, "id"
    )
    if not plates_table.version:
        plates_table.replace(cars)
    plates_df = plates_table.read()

    def process_batch(batch: MicroBatch) -> None:
        with Scratch(warehouse.spark) as scratch:
            updates_df = scratch.hold(
                _find_newer_records(state_table, batch).select(*state_table.columns)
            )
            retractions_df = state_table.read_matching(updates_df).withColumn(
                "sign", F.lit(-1)
            )
            signed_df = union_by_name(
                [updates_df.withColumn("sign", F.lit(1)), retractions_df]
            )
            spans_df = add_date_span(signed_df, "rental_start", "rental_end")
            span_totals_df = total_by_span(
                spans_df, ["plate"], "states", {"rentals_cnt": F.col("sign")}
            )
            increments_df = usage_by_car(
                span_totals_df.filter("rentals_cnt != 0"), plates_df
            ).select(*_USAGE_SCHEMA)
            _apply_increments_once(
                table, scratch.hold(increments_df), batch, "rentals_cnt", table.key
            )
            state_table.put(updates_df)

    process_available_files(table, landing, LEAD.snapshot_columns, process_batch)
    _apply_plate_changes(table, plates_table, state_table.read(), cars)
    return table


def _apply_plate_changes(
    usage_table: Table, plates_table: Table, leads_df: DataFrame, cars: DataFrame
) -> None:
    """Recompute usage for cars added, removed or given a new plate since `plates_table` was written."""
    pairs_df = (
        union_by_name([plates_table.read(), cars.select(*plates_table.columns)])
        .groupBy(*plates_table.columns)
        .count()
    )
    with Scratch(usage_table.spark) as scratch:
        changed_ids_df, count = scratch.hold_and_measure(
            pairs_df.filter("count = 1").select("id"), F.count("*")
        )
        if not count:
            return
        recomputed_df = scratch.hold(
            fleet_usage(leads_df, cars.join(changed_ids_df, "id", "left_semi"))
        )
        stored_df = usage_table.read_matching(changed_ids_df.toDF("car_id"), "car_id")
        deletes_df = stored_df.join(
            recomputed_df, usage_table.key, "left_anti"
        ).withColumn("void", F.lit(True))
        usage_table.put(
            union_by_name([recomputed_df, deletes_df]), remove=F.col("void")
        )
    plates_table.replace(cars)


def follow_rentals(
    warehouse: Warehouse,
    landing: LandingZone,
    cars: DataFrame,
    clients: DataFrame,
    statuses: DataFrame,
) -> Table:
    """Upsert each lead's latest state into the rentals fact; quarantine and delete ambiguous leads."""
    table = warehouse.table("live_rentals", RENTAL_SCHEMA | LOAD_COLUMNS, "lead_id")
    state_table = _get_lead_state_table(warehouse, table)

    def process_batch(batch: MicroBatch) -> None:
        updates_df = _find_newer_records(state_table, batch)
        with Scratch(warehouse.spark) as scratch:
            resolved_df = scratch.hold(
                resolve_rentals(updates_df, cars, clients, statuses)
            )
            write_to_quarantine(
                warehouse.quarantine(table), ambiguous_leads(resolved_df)
            )
            rentals_df = resolved_df.withColumnRenamed("run_ts", "load_date")
            table.put(rentals_df, remove=F.col("problem").isNotNull())
            state_table.put(resolved_df.withColumnRenamed("lead_id", "id"))

    process_available_files(table, landing, LEAD.snapshot_columns, process_batch)
    return table


def follow_activity(warehouse: Warehouse, landing: LandingZone) -> Table:
    """Count lead edits per hour and status. Duplicate and late edits are counted exactly once."""
    table = warehouse.table(
        "live_lead_activity", _ACTIVITY_SCHEMA, "window_start", "status_id"
    )
    edit_schema = {"id": "bigint", "updated_at": TIME}
    state_table = warehouse.table(f"{table.name}_edits", edit_schema, *edit_schema)

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.filter("id IS NOT NULL")
        new_df = find_new_rows(
            state_table.read_matching(valid_df),
            valid_df,
            state_table.key,
            ["record_no"],
        )
        with Scratch(warehouse.spark) as scratch:
            edits_df = scratch.hold(
                new_df.select(*edit_schema, "status_id", "created_at", "budget")
            )
            hourly_df = edits_df.withColumn(
                "window_start", truncate_to_hour("updated_at")
            )
            increments_df = hourly_df.groupBy(*table.key).agg(
                F.count("*").alias("edits"),
                F.count_if(F.col("updated_at") == F.col("created_at")).alias(
                    "new_leads"
                ),
                sum_money("budget").alias("budget"),
            )
            _apply_increments_once(
                table, increments_df, batch, "edits", ["window_start"]
            )
            state_table.append(edits_df)

    process_available_files(table, landing, LEAD.snapshot_columns, process_batch)
    return table


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lead snapshots as a stream and return the status transitions."""
    return replay(
        Inputs(spark, data_dir).snapshots(LEAD), "record_no", follow_status_changes
    )


def stream_fleet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lead snapshots as a stream and return daily fleet usage."""
    inputs = Inputs(spark, data_dir)
    run_stream = partial(follow_fleet_usage, cars=inputs.current(CAR))
    return replay(inputs.snapshots(LEAD), "record_no", run_stream)


def stream_fact_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lead snapshots as a stream and return the rentals fact table."""
    inputs = Inputs(spark, data_dir)
    cars = inputs.current(CAR)
    clients = inputs.current(CLIENT)
    run_stream = partial(
        follow_rentals, cars=cars, clients=clients, statuses=inputs.statuses()
    )
    return replay(inputs.snapshots(LEAD), "record_no", run_stream)


def stream_lead_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lead snapshots as a stream and return hourly edit totals."""
    return replay(Inputs(spark, data_dir).snapshots(LEAD), "record_no", follow_activity)
