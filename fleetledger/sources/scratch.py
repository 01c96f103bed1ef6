"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. They outlive any executor, end the lineage of
iterative jobs, and tell the planner their true size, so it broadcasts them only if they are small.
"""

from __future__ import annotations

import json
import logging
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetledger.sources.files import RemovableFolder, unique_name

log = logging.getLogger(__name__)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. Only local mode may fall back to local disk."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetledger-"))
    return context.getCheckpointDir()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for output that outlives the call that writes it."""
    path = f"{get_shared_root(spark)}/{unique_name(purpose)}"
    log.info("writing %s to %s", purpose, path)
    return path


def write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write the rows to a new Parquet folder and read them back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write the rows as a new table in the shared folder and return that table."""
    return write_and_read(
        rows, new_output_path(rows.sparkSession, purpose), *partition_by
    )


class Scratch:
    """Context manager that stores intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = RemovableFolder(spark, get_shared_root(spark), "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder.path}/{unique_name('step')}"

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows so that later steps can reuse them without recomputation."""
        return write_and_read(rows, self.new_path())

    def hold_and_measure(
        self, rows: DataFrame, metric: Column
    ) -> tuple[DataFrame, Any]:
        """Materialize the rows and compute an aggregate metric in the same pass.

        The metric is deserialized from JSON: arrays become lists, and timestamps ISO-8601 strings.
        """
        observation = Observation()
        metric_json = F.to_json(
            F.array(metric), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
        materialized_df = self.hold(
            rows.observe(observation, metric_json.alias("measure"))
        )
        return materialized_df, json.loads(observation.get["measure"])[0]
