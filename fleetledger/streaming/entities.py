"""Streaming jobs that maintain the lead, car and client tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.crm.extracts import has_data
from fleetledger.crm.records import decode_pages
from fleetledger.operators.history import build_history_from_observations
from fleetledger.operators.merge import find_changed_rows, find_higher_ranked_rows
from fleetledger.operators.rows import union_by_name
from fleetledger.operators.versions import current_versions
from fleetledger.plans.loads import (
    insert_new,
    write_to_quarantine,
    quarantine_null_keys,
)
from fleetledger.plans.staging import build_decode_rejects
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import (
    CAR,
    CLIENT,
    LEAD,
    RESPONSE_SCHEMA,
    TIME,
    VALIDITY_COLUMNS,
    Entity,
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

_LEAD_STATE_COLUMNS = (
    "id",
    "status_id",
    "updated_at",
    "plate",
    "license",
    "rental_start",
    "rental_end",
    "budget",
)


def follow_staging(
    warehouse: Warehouse, landing: LandingZone, entity: Entity = LEAD
) -> Table:
    """Stage the first record of each new id from incoming snapshots. Staging is insert-only."""
    table = warehouse.staging(entity)

    def process_batch(batch: MicroBatch) -> None:
        valid_df = quarantine_null_keys(table, warehouse.quarantine(table), batch.rows)
        insert_new(table, valid_df, ["record_no"])

    process_available_files(table, landing, entity.snapshot_columns, process_batch)
    return table


def follow_lead_pages(warehouse: Warehouse, landing: LandingZone) -> Table:
    """Decode incoming lead pages and upsert each lead, without waiting for the extract to finish.

    A record replaces the stored one only if it was updated later or, on a tie, arrived later.
    """
    columns = {name: LEAD.columns[name] for name in _LEAD_STATE_COLUMNS}
    table = warehouse.table(
        "live_leads", columns | {"response_id": "bigint", "pos": "int"}, "id"
    )
    lead = replace(LEAD, required=("id", "updated_at"))
    recency = F.struct("updated_at", "response_id", "pos")

    def process_batch(batch: MicroBatch) -> None:
        pages_df = batch.rows.filter(has_data() & (F.col("endpoint") == lead.endpoint))
        decoded_df = decode_pages(pages_df, lead, strict=False)
        with Scratch(warehouse.spark) as scratch:
            decoded_df = scratch.hold(
                decoded_df.select(*table.columns, "run_ts", "problem", "raw")
            )
            write_to_quarantine(
                warehouse.quarantine(table), build_decode_rejects(decoded_df)
            )
            valid_df = decoded_df.filter("problem IS NULL")
            table.put(
                find_higher_ranked_rows(
                    table.read_matching(valid_df), valid_df, table.key, recency
                )
            )

    process_available_files(table, landing, RESPONSE_SCHEMA, process_batch)
    return table


def follow_history(
    warehouse: Warehouse, landing: LandingZone, entity: Entity = CAR
) -> Table:
    """Maintain an SCD Type 2 history from incoming snapshots, including late-arriving runs.

    Every run's record of an id is stored, changed or not, because a late run with different values
    turns the next unchanged record into a new version. Only the ids in a batch are recomputed.
    """
    name = f"live_{entity.name}_history"
    table = warehouse.table(name, entity.columns | VALIDITY_COLUMNS, "id", "valid_from")
    observations = warehouse.table(
        f"{name}_sightings", entity.snapshot_columns, "id", "run_ts"
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = quarantine_null_keys(
            observations, warehouse.quarantine(table), batch.rows
        )
        existing_df = observations.read_matching(valid_df)
        earliest_first = F.bitwise_not("record_no")
        observations.put(
            find_higher_ranked_rows(
                existing_df, valid_df, observations.key, earliest_first
            )
        )

        observations_df = observations.read_matching(valid_df, "id").withColumnRenamed(
            "run_ts", "valid_from"
        )
        stored_df = table.read_matching(valid_df, "id")
        recomputed_df = build_history_from_observations(
            observations_df, entity.attributes
        )
        upserts_df = find_changed_rows(
            stored_df, recomputed_df, table.key, list(table.columns)
        )
        deletes_df = stored_df.join(recomputed_df, table.key, "left_anti").withColumn(
            "void", F.lit(True)
        )
        table.put(union_by_name([upserts_df, deletes_df]), remove=F.col("void"))

    process_available_files(table, landing, entity.snapshot_columns, process_batch)
    return table


def follow_dimension(
    warehouse: Warehouse,
    landing: LandingZone,
    history: DataFrame,
    entity: Entity = CLIENT,
) -> Table:
    """Maintain an SCD Type 1 dimension, seeded from the current versions in `history`.

    `as_of` is the latest run that contained the id, so a late run can't overwrite a newer one.
    """
    columns = entity.columns | {"as_of": TIME, "record_no": "bigint"}
    table = warehouse.table(f"live_dim_{entity.name}", columns, "id")
    if table.version == 0:
        seed_df = current_versions(history)
        table.replace(
            seed_df.selectExpr("*", "valid_from AS as_of", "NULL AS record_no")
        )
    rank = F.expr(
        "struct(as_of, record_no IS NULL AS from_history, ~record_no AS landed_first)"
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = quarantine_null_keys(table, warehouse.quarantine(table), batch.rows)
        updates_df = valid_df.withColumnRenamed("run_ts", "as_of")
        table.put(
            find_higher_ranked_rows(
                table.read_matching(updates_df), updates_df, table.key, rank
            )
        )

    process_available_files(table, landing, entity.snapshot_columns, process_batch)
    return table


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lead snapshots as a stream and return the lead staging table."""
    return replay(Inputs(spark, data_dir).snapshots(LEAD), "record_no", follow_staging)


def stream_decode_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the responses as a stream and return the latest state of each lead."""
    return replay(
        Inputs(spark, data_dir).responses(), "response_id", follow_lead_pages
    ).drop("pos")


def stream_cars_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the car snapshots as a stream, including the late run, and return the car history."""
    return replay(Inputs(spark, data_dir).snapshots(CAR), "record_no", follow_history)


def stream_dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the client snapshots as a stream and return the client dimension."""
    inputs = Inputs(spark, data_dir)
    run_stream = partial(follow_dimension, history=inputs.history(CLIENT))
    return replay(inputs.snapshots(CLIENT), "record_no", run_stream).drop("record_no")
