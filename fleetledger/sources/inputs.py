"""Read the jobs' input tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators.versions import current_versions
from fleetledger.schema import (
    LOAD_COLUMNS,
    RESPONSE_SCHEMA,
    STATUS_SCHEMA,
    STATUS_RESPONSE_SCHEMA,
    Columns,
    Entity,
    to_ddl,
)
from fleetledger.sources.table import Table
from fleetledger.sources.versions import VersionLog


class Inputs:
    """Reader for a folder with one `<table>.parquet` file or folder per table.

    A warehouse root is also accepted, so every report can run on the loaded tables too.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def responses(self) -> DataFrame:
        """Read the raw HTTP responses of the car, client and lead extracts."""
        return self._read("crm_responses", RESPONSE_SCHEMA)

    def status_responses(self) -> DataFrame:
        """Read the raw HTTP responses containing the funnel and status hierarchy, one per run."""
        return self._read("status_responses", STATUS_RESPONSE_SCHEMA)

    def snapshots(self, entity: Entity) -> DataFrame:
        """Read the flat, unmerged records passed from extract to load."""
        return self._read(f"{entity.name}_snapshots", entity.snapshot_columns)

    def history(self, entity: Entity) -> DataFrame:
        """Read the SCD Type 2 history, with one row per id and `valid_from`."""
        name = f"{entity.name}_history"
        columns = entity.history_columns
        return self._read(name, columns, "id", "valid_from", mutable="is_current")

    def current(self, entity: Entity) -> DataFrame:
        """Read the current version of each id in the entity's history."""
        return current_versions(self.history(entity))

    def statuses(self) -> DataFrame:
        """Read the status lookup table."""
        return self._read("status_dict", STATUS_SCHEMA | LOAD_COLUMNS, "status_id")

    def _read(
        self, name: str, columns: Columns, *key: str, mutable: str | None = None
    ) -> DataFrame:
        table_root = f"{self._folder}/{name}"
        if key and VersionLog(self._spark, table_root).exists():
            return Table(self._spark, table_root, columns, key, mutable=mutable).read()
        return self._spark.read.schema(to_ddl(columns)).parquet(self.path(name))
