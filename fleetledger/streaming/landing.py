"""Incremental ingestion from a landing directory with an availableNow streaming trigger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import Columns, to_ddl
from fleetledger.sources.scratch import Scratch
from fleetledger.sources.table import Watermarks, Table


@dataclass(frozen=True)
class LandingZone:
    """A directory where Parquet files arrive, oldest first, with an optional per-batch file limit."""

    path: str
    files_per_batch: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. A failed batch is replayed with the same `number`."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> Watermarks:
        """Watermarks to pass to a write that must be applied only once, such as an increment."""
        return {f"stream {self.stream_id}": str(self.number)}

    def is_in(self, table: Table) -> bool:
        """Return whether a write with this batch's watermarks has been committed to `table`."""
        return all(table.mark(name) == value for name, value in self.marks.items())


def process_available_files(
    table: Table,
    landing: LandingZone,
    columns: Columns,
    process_batch: Callable[[MicroBatch], None],
) -> None:
    """Call `process_batch` on each micro-batch of files added since the last run, then return.

    The checkpoint is stored in the table's directory so that it always stays with the data.
    """
    spark = table.spark

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            MicroBatch(
                batch_df,
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )
        )

    reader = spark.readStream.schema(to_ddl(columns))
    if landing.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", landing.files_per_batch)
    query = (
        reader.parquet(landing.path)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{table.root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    archive_df: DataFrame,
    order_col: str,
    run_stream: Callable[[Warehouse, LandingZone], Table],
    num_runs: int = 2,
) -> DataFrame:
    """Replay archived rows through a streaming job in a new warehouse and return its output.

    Rows are written to the landing zone unchanged, in consecutive ranges of the integer column
    `order_col`. The job is restarted after each range to simulate scheduled runs.
    """
    spark = archive_df.sparkSession
    warehouse = Warehouse.empty(spark)
    low, high = (
        bound or 0
        for bound in archive_df.agg(F.min(order_col), F.max(order_col)).first()
    )
    boundaries = [low + (high - low + 1) * i // num_runs for i in range(num_runs + 1)]
    with Scratch(spark) as scratch:
        landing = LandingZone(scratch.new_path())
        for start, stop in pairwise(boundaries):
            batch_df = archive_df.filter(F.col(order_col).between(start, stop - 1))
            batch_df.write.mode("append").parquet(landing.path)
            table = run_stream(warehouse, landing)
    return table.read()
