"""Materialize each step of a job to shared storage so that its result survives executor loss."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.operators.joins import force_sort_merge_join, skew_safe_join
from fleetledger.sources.scratch import Scratch

# Maximum row count for broadcasting a step, assuming rows of only a few numeric columns.
BROADCAST_ROWS_CONF = "spark.fleetledger.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 250_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MaterializedStep:
    """A materialized intermediate result and its measured size."""

    rows: DataFrame
    size: int

    def join_to(
        self, left: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join this step to `left`, using a broadcast join if it is small and a skew-safe join if not.

        The step's join keys must not be null.
        """
        threshold = left.sparkSession.conf.get(
            BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS)
        )
        if self.size <= int(threshold):
            return left.join(F.broadcast(self.rows), list(join_keys), how)
        return skew_safe_join(force_sort_merge_join(left), self.rows, join_keys, how)


class StepStore(Scratch):
    """Scratch storage that cleans up a step's shuffle files as soon as it is materialized."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._settings = spark.conf

    def __enter__(self) -> StepStore:
        self._before = self._settings.get(_SHUFFLE_CLEANUP_CONF)
        self._settings.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._settings.set(_SHUFFLE_CLEANUP_CONF, self._before)
        super().__exit__(*exc_info)

    def store(self, df: DataFrame, size_expr: str = "count(*)") -> MaterializedStep:
        """Materialize `df` and measure its size with the SQL aggregate `size_expr`."""
        materialized_df, size = self.hold_and_measure(df, F.expr(size_expr))
        return MaterializedStep(materialized_df, size or 0)
