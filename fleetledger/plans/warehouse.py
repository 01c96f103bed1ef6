"""Warehouse table definitions, including their schemas and keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetledger.schema import (
    ENTITIES,
    FLEET_USAGE_SCHEMA,
    LOAD_COLUMNS,
    QUARANTINE_SCHEMA,
    RENTAL_SCHEMA,
    STATUS_SCHEMA,
    STATUS_CHANGE_SCHEMA,
    TIME,
    Columns,
    Entity,
)
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import new_output_path
from fleetledger.sources.snapshots import SnapshotStore
from fleetledger.sources.table import Table

LOAD_REPORT_SCHEMA = {
    "run_ts": TIME,
    "table_name": "string",
    "rows_written": "bigint",
    "records_extracted": "bigint",
}
APPLIED_EXTRACT_SCHEMA = {
    "endpoint": "string",
    "extract_id": "bigint",
    "run_ts": TIME,
    "responses": "bigint",
}


@dataclass(frozen=True)
class Warehouse:
    """A directory with one subdirectory per table. Tables are created on first write.

    The `before_commit` hook is passed to every table and can raise to abort a job at a safe point.
    """

    spark: SparkSession
    root: str
    before_commit: Callable[[Table], None] | None = None

    @classmethod
    def empty(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_output_path(spark, "warehouse"))

    def adopt(self, inputs: Inputs) -> Warehouse:
        """Initialize the history tables and status dictionary from existing files, in place."""
        for table in (*map(self.history, ENTITIES), self.status_dict):
            table.start_from(inputs.path(table.name))
        return self

    def table(self, name: str, columns: Columns, *key: str, **options: str) -> Table:
        path = f"{self.root}/{name}"
        return Table(
            self.spark, path, columns, key, before_commit=self.before_commit, **options
        )

    def snapshots(self, entity: Entity) -> SnapshotStore:
        """Return the store that holds each run's decoded records as flat JSON."""
        columns = {
            "run_ts": TIME,
            "response_id": "bigint",
            "pos": "int",
        } | entity.columns
        return SnapshotStore(
            self.spark, f"{self.root}/snapshots/{entity.name}s", columns
        )

    def staging(self, entity: Entity) -> Table:
        return self.table(f"stg_{entity.name}s", entity.columns | LOAD_COLUMNS, "id")

    def history(self, entity: Entity) -> Table:
        """Return the entity's SCD Type 2 history table. Closed versions are immutable."""
        name = f"{entity.name}_history"
        columns = entity.history_columns
        return self.table(name, columns, "id", "valid_from", mutable="is_current")

    def dimension(self, entity: Entity) -> Table:
        return self.table(f"dim_{entity.name}", entity.columns | LOAD_COLUMNS, "id")

    def quarantine(self, table: Table) -> Table:
        """Return the quarantine table holding records rejected from `table`, with their reasons."""
        return self.table(f"quarantine/{table.name}_rejects", QUARANTINE_SCHEMA)

    @property
    def status_staging(self) -> Table:
        return self.table("stg_statuses", STATUS_SCHEMA)

    @property
    def status_dict(self) -> Table:
        return self.table("status_dict", STATUS_SCHEMA | LOAD_COLUMNS, "status_id")

    @property
    def dim_status(self) -> Table:
        return self.table("dim_status", STATUS_SCHEMA | LOAD_COLUMNS, "status_id")

    @property
    def fact_rentals(self) -> Table:
        return self.table("fact_rentals", RENTAL_SCHEMA | LOAD_COLUMNS, "lead_id")

    @property
    def fact_status_change(self) -> Table:
        return self.table(
            "fact_lead_status_change",
            STATUS_CHANGE_SCHEMA | LOAD_COLUMNS,
            "lead_id",
            "change_ts",
        )

    @property
    def fact_fleet_usage(self) -> Table:
        return self.table(
            "fact_fleet_usage_day",
            FLEET_USAGE_SCHEMA | LOAD_COLUMNS,
            "usage_date",
            "car_id",
        )

    @property
    def applied_extracts(self) -> Table:
        """Extracts applied by the daily load, with their response counts at load time."""
        return self.table("applied_extracts", APPLIED_EXTRACT_SCHEMA | LOAD_COLUMNS)

    @property
    def load_report(self) -> Table:
        """Rows written per table and run."""
        return self.table("load_report", LOAD_REPORT_SCHEMA)
